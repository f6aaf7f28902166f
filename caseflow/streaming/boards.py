"""Live boards: three whole region results, printed in order after every batch.

The national summary, the national trend and the ranking of imported cases are aggregated in complete
mode, so each batch holds every row, not only the changed ones. A batch is stored, sorted over all
tasks and numbered there; the driver prints it row by row and never holds it whole.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow import paths
from caseflow.operators import regions
from caseflow.schemas import MEASURES
from caseflow.streaming.region_job import RegionTables, result_stream
from caseflow.streaming.runner import AVAILABLE_NOW, start_query

COUNTS = ["confirmedIncr", *MEASURES]
BOARD_DDL = "board string, position bigint, date string, provinceShortName string, pid int, " + ", ".join(f"{c} bigint" for c in COUNTS)
# Each board's result and its order; the ranking's is that of regions.imported_ranking.
BOARDS = {
    "national_summary": ("national_summary", lambda rows: rows.orderBy(F.col("datetime").asc_nulls_first())),
    "national_trend": ("national_trend", lambda rows: rows.orderBy(F.col("dateId").asc_nulls_first())),
    "imported_ranking": ("imported_totals", regions.imported_ranking),
}


# The boards' queries print from threads of their own; one board is printed at a time.
_printing = threading.Lock()


def with_positions(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``store_in_order`` wrote, with their ``position`` from 1.

    Each task's rows are counted on from those of the tasks before it.
    """
    stored = spark.read.parquet(path).withColumn("_task", F.shiftright("_row", 33))
    counts = stored.groupBy("_task").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(F.lit(0)).orderBy("_task")) - F.col("_rows")
    in_task = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    counted = stored.join(counts.select("_task", before.alias("_before")), "_task")
    return counted.withColumn("position", F.col("_before") + in_task + 1).drop("_task", "_row", "_before")


def store_in_order(ordered: DataFrame, path: str) -> None:
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)


def print_board(rows: DataFrame, board: str, batch_id: int, show: Callable[[str], None] = print) -> None:
    """Print all ``rows`` by position, cells untruncated."""
    columns = [c for c in rows.columns if c != "board"]
    show(f"-------- {board}: batch {batch_id} --------")
    show(" | ".join(columns))
    for row in rows.orderBy("position").toLocalIterator():
        show(" | ".join("" if row[c] is None else str(row[c]) for c in columns))


def _board_writer(folder: str, board: str, show: Callable[[str], None]):
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, run = batch.sparkSession, f"{folder}/{batch_id:012d}-{uuid.uuid4().hex}"
        # Stored first, so that sorting doesn't run the aggregation again.
        batch.write.parquet(f"{run}/totals")
        store_in_order(BOARDS[board][1](spark.read.schema(batch.schema).parquet(f"{run}/totals")), f"{run}/sorted")
        with _printing:
            print_board(with_positions(spark, f"{run}/sorted"), board, batch_id, show)
        paths.touch(spark, f"{run}/shown")
        made.append(run)
        while len(made) > 2:
            paths.delete_tree(spark, made.pop(0))

    return write


def start_live_boards(
    spark: SparkSession, tables: RegionTables, checkpoints: str, trigger: str = AVAILABLE_NOW,
    state_partitions: int | None = None, show: Callable[[str], None] = print,
) -> dict[str, StreamingQuery]:
    """Print every board whole after each batch of the region intake table, which a region job fills."""
    queries = {}
    for board, (result, _) in BOARDS.items():
        writer = (
            result_stream(tables.intake_stream(spark), result)
            .writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoints}/board-{board}")
            .foreachBatch(_board_writer(f"{tables.root}/boards/{board}", board, show))
        )
        queries[board] = start_query(writer, trigger, spark, state_partitions)
    return queries


def shown_boards(spark: SparkSession, tables: RegionTables) -> DataFrame:
    """The boards as they were last shown; only the ranking tells positions."""
    boards = spark.createDataFrame([], BOARD_DDL)
    for board in BOARDS:
        folder = f"{tables.root}/boards/{board}"
        runs = [run for run in sorted(paths.names(spark, folder)) if paths.exists(spark, f"{folder}/{run}/shown")]
        if runs:
            rows = with_positions(spark, f"{folder}/{runs[-1]}/sorted").withColumnsRenamed({"datetime": "date", "dateId": "date"})
            position = F.col("position") if board == "imported_ranking" else F.lit(None)
            boards = boards.unionByName(rows.withColumn("position", position.cast("bigint")).withColumn("board", F.lit(board)), allowMissingColumns=True)
    return boards
