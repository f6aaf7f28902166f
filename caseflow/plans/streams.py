"""Streaming plans over a folder of feed tables: each reads a feed as a stream, runs a job
to the end of the available input and returns what the job wrote, read back.

Every run gets a fresh folder under the shared working root (``spark.checkpoint.dir``)
holding its checkpoints and tables, so the returned DataFrame stays readable after the
call. The plans use the available-now trigger unless they exist to show another one.
"""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import paths
from caseflow.functions import parsing
from caseflow.operators import offsets
from caseflow.plans.batch import SUPPLY_GROUP, SUPPLY_TOPIC, region_feed, supply_feed, table_path
from caseflow.schemas import NATIONAL_TREND_DDL
from caseflow.sinks.append_table import BatchAppendTable
from caseflow.sources.feeds import read_feed, read_ledger, stream_feed
from caseflow.streaming import archive, boards, pipeline, region_job, supply_job
from caseflow.streaming.runner import AVAILABLE_NOW, await_all, drain_and_stop, with_trigger


def _feed_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return stream_feed(spark, table_path(folder, name))


def _state_partitions(spark: SparkSession) -> int:
    # These runs are finite and sized by the given tables: one state partition per core.
    return spark.sparkContext.defaultParallelism


def _region_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_stream(spark, folder, "region_feed")


def _supply_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_stream(spark, folder, "supply_feed")


def _run_region(spark: SparkSession, folder: str, name: str, results: tuple[str, ...],
                **options) -> region_job.RegionTables:
    run = paths.new_run_dir(spark, name)
    tables = region_job.RegionTables(f"{run}/tables")
    region_job.run_region_job(_region_stream(spark, folder), tables, f"{run}/checkpoints", results=results,
                              state_partitions=_state_partitions(spark), **options)
    return tables


def _run_supply(spark: SparkSession, folder: str, name: str, **options) -> supply_job.SupplyTables:
    run = paths.new_run_dir(spark, name)
    tables = supply_job.SupplyTables(f"{run}/tables")
    supply_job.run_supply_job(_supply_stream(spark, folder), tables, f"{run}/checkpoints", group=SUPPLY_GROUP,
                              state_partitions=_state_partitions(spark), **options)
    return tables


def _row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per table: result name and its row count, computed by Spark."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("result"), "rows")
              for name, df in named.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# ---- sources and quarantine -----------------------------------------------------------


def topic_source_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every region record, read as a stream with the declared envelope, written once."""
    run = paths.new_run_dir(spark, "topic_source")
    writer = (
        _region_stream(spark, folder)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .option("path", f"{run}/records")
    )
    await_all([with_trigger(writer, AVAILABLE_NOW).start()])
    return spark.read.parquet(f"{run}/records")


def _region_intake_only(spark: SparkSession, folder: str, name: str) -> region_job.RegionTables:
    run = paths.new_run_dir(spark, name)
    tables = region_job.RegionTables(f"{run}/tables")
    await_all([region_job.start_region_intake(_region_stream(spark, folder), tables, f"{run}/checkpoints")])
    return tables


def region_rejects_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined region records, written by the intake and read back."""
    return _region_intake_only(spark, folder, "region_rejects").rejects(spark)


def history_rejects_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Province reports with unusable histories, recorded by the intake and read back."""
    return _region_intake_only(spark, folder, "history_rejects").history_rejects(spark)


def supply_rejects_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined supply records, written by the intake and read back."""
    run = paths.new_run_dir(spark, "supply_rejects")
    tables = supply_job.SupplyTables(f"{run}/tables")
    await_all([supply_job.start_supply_intake(_supply_stream(spark, folder), tables, f"{run}/checkpoints")])
    return tables.rejects(spark)


def message_audit_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every consumed supply record, appended once to the intake (audit) table."""
    run = paths.new_run_dir(spark, "audit")
    tables = supply_job.SupplyTables(f"{run}/tables")
    await_all([supply_job.start_supply_intake(_supply_stream(spark, folder), tables, f"{run}/checkpoints")])
    return tables.audit(spark)


# ---- region result sinks --------------------------------------------------------------


def sink_national_summary_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _run_region(spark, folder, "national_summary", ("national_summary",)).national_summary.read(spark)


def sink_province_snapshot_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _run_region(spark, folder, "province_snapshot", ("province_snapshot",)).province_snapshot.read(spark)


def sink_national_trend_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _run_region(spark, folder, "national_trend", ("national_trend",)).national_trend.read(spark)


def sink_imported_ranking_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _run_region(spark, folder, "imported_totals", ("imported_totals",)).imported_totals.read(spark)


def city_case_map_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed cases per date and city, kept by a stream as a table for a map."""
    return _run_region(spark, folder, "city_cases", ("city_cases",)).city_cases.read(spark)


def region_job_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole region job; report the rows of each table it keeps."""
    tables = _run_region(spark, folder, "region_job", region_job.RESULTS)
    named = {r: tables.keyed(r).read(spark) for r in region_job.RESULTS}
    named["rejects"] = tables.rejects(spark)
    named["history_rejects"] = tables.history_rejects(spark)
    return _row_counts(named)


def console_sink_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Run the region job echoing every result batch to the console; return the rows of every batch."""
    tables = _run_region(spark, folder, "console", region_job.RESULTS, console_rows=20)
    return tables.shown_rows(spark)


def live_boards_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Print the whole national boards and the ordered ranking after every batch; return them as last shown."""
    run = paths.new_run_dir(spark, "boards")
    tables = region_job.RegionTables(f"{run}/tables")
    await_all([region_job.start_region_intake(_region_stream(spark, folder), tables, f"{run}/checkpoints")])
    await_all(boards.start_live_boards(spark, tables, f"{run}/checkpoints", state_partitions=_state_partitions(spark)).values())
    return boards.shown_boards(spark, tables)


def append_mode_rows_plan(spark: SparkSession, folder: str) -> DataFrame:
    run = paths.new_run_dir(spark, "snapshot_log")
    query = region_job.start_snapshot_log(_region_stream(spark, folder), f"{run}/snapshots", f"{run}/checkpoint")
    await_all([query])
    return spark.read.parquet(f"{run}/snapshots")


def complete_mode_totals_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The last complete emission of the national trend."""
    run = paths.new_run_dir(spark, "trend_emissions")
    table = BatchAppendTable(f"{run}/emissions", NATIONAL_TREND_DDL)
    await_all([region_job.start_trend_emissions(_region_stream(spark, folder), table, f"{run}/checkpoint",
                                                state_partitions=_state_partitions(spark))])
    emissions = table.read(spark, with_batch=True)
    last = emissions.agg(F.max("batch_id").alias("last"))
    return emissions.join(last, emissions["batch_id"] == last["last"], "left_semi").drop("batch_id")


# ---- supply job -----------------------------------------------------------------------


def sink_supply_balance_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _run_supply(spark, folder, "supply_balance", with_ledger=False).balances.read(spark)


def supply_job_plan(spark: SparkSession, folder: str) -> DataFrame:
    return _run_supply(spark, folder, "supply_job").balances.read(spark)


def balance_recovery_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Balances rebuilt from the checkpoint of a supply job that has stopped, without feed or old table."""
    run = paths.new_run_dir(spark, "recovery")
    supply_job.run_supply_job(_supply_stream(spark, folder), supply_job.SupplyTables(f"{run}/lost"), f"{run}/checkpoints",
                              group=SUPPLY_GROUP, state_partitions=_state_partitions(spark))
    rebuilt = supply_job.SupplyTables(f"{run}/rebuilt")
    supply_job.rebuild_tables(spark, rebuilt, f"{run}/checkpoints", SUPPLY_GROUP)
    return rebuilt.balances.read(spark)


def supply_subscription_start_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Where the supply group's subscription starts on every partition of its topic.

    The positions are stored first, then the stream starts from them and runs to the end of
    the feed, so what it reads and what is returned cannot differ.
    """
    run = paths.new_run_dir(spark, "subscription")
    feed = read_feed(spark, table_path(folder, "supply_feed"))
    ledger = read_ledger(spark, table_path(folder, "offset_ledger"))
    offsets.subscription_starts(feed, ledger, SUPPLY_GROUP, SUPPLY_TOPIC).write.parquet(f"{run}/starts")
    starts = spark.read.schema("partition int, start_offset bigint").parquet(f"{run}/starts")
    topic = _supply_stream(spark, folder).where(F.col("topic") == F.lit(SUPPLY_TOPIC))
    writer = (
        offsets.records_from(topic, starts)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .option("path", f"{run}/records")
    )
    await_all([with_trigger(writer, AVAILABLE_NOW).start()])
    return starts


# ---- both feeds -----------------------------------------------------------------------


def feed_archive_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the messages of both feeds by day, and list what the archives hold."""
    run = paths.new_run_dir(spark, "archive")
    kept = {name: archive.feed_archive(f"{run}/{name}") for name in ("region_feed", "supply_feed")}
    await_all([archive.start_archiving(_feed_stream(spark, folder, name), table, f"{run}/checkpoints/{name}") for name, table in kept.items()])
    region, supply = (archive.archive_contents(archive.archived_feed(spark, table)) for table in kept.values())
    return region.unionByName(supply)


def multi_result_start_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Start every stream of both feeds at once, run until the input is drained, stop, and
    report the rows each table holds. A deployed job instead blocks in
    :func:`caseflow.streaming.pipeline.run_until_any_stops` after starting them."""
    run = paths.new_run_dir(spark, "all_results")
    region_tables = region_job.RegionTables(f"{run}/region")
    supply_tables = supply_job.SupplyTables(f"{run}/supply")
    queries = pipeline.start_all(_region_stream(spark, folder), _supply_stream(spark, folder), region_tables,
                                 supply_tables, f"{run}/checkpoints", group=SUPPLY_GROUP,
                                 region_trigger="0 seconds", supply_trigger="0 seconds",
                                 state_partitions=_state_partitions(spark))
    intakes = [queries.pop("region.intake"), queries.pop("supply.intake")]
    drain_and_stop(intakes, list(queries.values()))
    named = {r: region_tables.keyed(r).read(spark) for r in region_job.RESULTS}
    named["supply_balances"] = supply_tables.balances.read(spark)
    named["supply_ledger"] = supply_tables.ledger.read(spark)
    named["supply_audit"] = supply_tables.audit(spark)
    return _row_counts(named)


def micro_batch_trigger_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Region batches back to back and supply batches every five seconds, until the input
    is drained; report the rows of the tables written under those triggers."""
    run = paths.new_run_dir(spark, "triggers")
    region_tables = region_job.RegionTables(f"{run}/region")
    supply_tables = supply_job.SupplyTables(f"{run}/supply")
    region = region_job.start_region_job(_region_stream(spark, folder), region_tables, f"{run}/checkpoints/region",
                                         trigger="0 seconds", results=("national_summary",),
                                         state_partitions=_state_partitions(spark))
    supply = supply_job.start_supply_job(_supply_stream(spark, folder), supply_tables, f"{run}/checkpoints/supply",
                                         group=SUPPLY_GROUP, trigger="5 seconds",
                                         state_partitions=_state_partitions(spark))
    drain_and_stop([region.pop("intake"), supply.pop("intake")], [*region.values(), *supply.values()])
    return _row_counts({"national_summary": region_tables.national_summary.read(spark),
                        "supply_balances": supply_tables.balances.read(spark)})


def strict_mode_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both feeds strictly. Each row tells whether the strict run failed on an
    invalid record and with what message; valid-only feeds give failed = false."""
    outcomes = []
    for feed, parse in (("region_feed", lambda: parsing.parse_region_report(region_feed(spark, folder), strict=True)),
                        ("supply_feed", lambda: parsing.parse_movement(supply_feed(spark, folder), strict=True))):
        try:
            parse().agg(F.count(F.lit(1))).collect()
            outcomes.append((feed, False, None))
        except PySparkException as error:
            # The record's error arrives wrapped by Spark; any other one is not about a record.
            found = re.search(r"invalid (?:region|supply) record at [^\n]*", str(error))
            if not found:
                raise
            outcomes.append((feed, True, found[0]))
    return spark.createDataFrame(outcomes, "feed string, failed boolean, error string")
