"""Consumer positions taken from the progress of a query that reads Kafka.

An aggregated batch has lost its records' offsets, but Spark reports, for every finished batch of a
query, up to where it has read each partition. A listener stores these ends in the position ledger
after the batch is done, so the ledger follows the results and never runs ahead of them.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from caseflow.schemas import LEDGER_DDL


def end_positions(progress, group: str) -> list[tuple[str, int, str, int]]:
    """Ledger rows of a batch: topic, partition, ``group`` and the next offset to read.

    Sources other than Kafka have no such positions; a source that has read nothing has no end yet.
    """
    ends = [json.loads(source.endOffset) for source in progress.sources if source.description.startswith("Kafka") and source.endOffset]
    return [(topic, int(partition), group, offset) for end in ends for topic, parts in (end or {}).items() for partition, offset in parts.items()]


class PositionListener(StreamingQueryListener):
    """Stores the positions of the query ``query_id`` for ``group`` in ``ledger``, a keyed table."""

    def __init__(self, spark: SparkSession, ledger, group: str, query_id: str):
        self._spark, self._ledger, self._group, self._query_id = spark, ledger, group, query_id

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if str(progress.id) != self._query_id:
            return
        rows = end_positions(progress, self._group)
        # Reports of idle triggers repeat the last batch, which the ledger then already has.
        if rows:
            self._ledger.upsert(self._spark.createDataFrame(rows, LEDGER_DDL), progress.batchId, stream_tag=self._query_id)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def follow_positions(spark: SparkSession, query: StreamingQuery, ledger, group: str) -> PositionListener:
    """Keep ``ledger`` up to date with what ``query`` has read from Kafka, until the listener is removed."""
    listener = PositionListener(spark, ledger, group, str(query.id))
    spark.streams.addListener(listener)
    return listener
