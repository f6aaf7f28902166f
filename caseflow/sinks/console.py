"""Console echo of result batches, cells untruncated, beside the table writes.

Printing is bounded: at most ``rows`` rows of each batch reach the driver. All rows of the batch
can also be kept in an append table, one JSON text per row, for later inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.sinks.append_table import BatchAppendTable

SHOWN_DDL = "result string, row_json string"


def show_batch(
    batch: DataFrame,
    batch_id: int,
    result: str,
    rows: int = 20,
    keep: BatchAppendTable | None = None,
) -> None:
    """Print up to ``rows`` rows of ``batch`` without truncating cells; optionally keep all."""
    print(f"-------- {result}: batch {batch_id} --------")
    batch.show(rows, truncate=False)
    if keep is not None:
        shown = batch.select(
            F.lit(result).alias("result"), F.to_json(F.struct(*batch.columns)).alias("row_json")
        )
        keep.append(shown, batch_id)
