"""Both jobs together: start every stream of both feeds and run until one of them stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseflow.streaming import region_job, supply_job


def start_all(
    region_source: DataFrame,
    supply_source: DataFrame,
    region_tables: region_job.RegionTables,
    supply_tables: supply_job.SupplyTables,
    checkpoints: str,
    group: str = "stock-sync",
    region_trigger: str = "0 seconds",
    supply_trigger: str = "5 seconds",
    console_rows: int | None = None,
    preview_rows: int | None = None,
    state_partitions: int | None = None,
) -> dict[str, StreamingQuery]:
    """Start the region job (batches back to back) and the supply job (every 5 s)."""
    queries = {
        f"region.{name}": query
        for name, query in region_job.start_region_job(
            region_source, region_tables, f"{checkpoints}/region", trigger=region_trigger, console_rows=console_rows,
            state_partitions=state_partitions,
        ).items()
    }
    queries.update({
        f"supply.{name}": query
        for name, query in supply_job.start_supply_job(
            supply_source, supply_tables, f"{checkpoints}/supply", group=group, trigger=supply_trigger,
            preview_rows=preview_rows, state_partitions=state_partitions,
        ).items()
    })
    return queries


def run_until_any_stops(spark: SparkSession, queries: dict[str, StreamingQuery]) -> None:
    """Block until any query stops; then stop the others and re-raise a failure, if any.

    Unlike waiting on one query only, a failure of any stream ends the whole job.
    """
    # Forget queries that ended before these started; a stop after the reset still counts.
    spark.streams.resetTerminated()
    waited_error = None
    try:
        if all(query.isActive for query in queries.values()):
            try:
                spark.streams.awaitAnyTermination()
            except Exception as error:  # kept, and raised below unless one of ours failed
                waited_error = error
    finally:
        for query in queries.values():
            if query.isActive:
                query.stop()
    for name, query in queries.items():
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"stream {name} failed") from error
    if waited_error is not None:
        raise waited_error
