"""Result sinks: keyed tables, append-only batch tables, JDBC merge and console echo."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.sinks import keyed_table
from caseflow.sinks.append_table import BatchAppendTable
from caseflow.sinks.keyed_table import KeyedTable

__all__ = ["BatchAppendTable", "KeyedTable"]
