"""The region job: case-report messages into four keyed result tables.

Two stages, each a set of streaming queries with their own checkpoints:

1. ``intake`` parses every message once into the typed intake table (Parquet, partitioned
   by ``status``). The file sink commits each micro-batch exactly once. Rejected records,
   with their reasons and unchanged payloads, form the ``status=rejected`` quarantine; province
   reports whose history cannot be used keep the text and the reason under
   ``status=history_rejected``.
2. One query per result streams from the intake table, reading only the typed columns it
   needs, and upserts changed keys into a keyed table:

   * ``national_summary``: five measures summed per report date, keyed on datetime.
   * ``province_snapshot``: latest report per (datetime, locationId) by (partition, offset).
   * ``national_trend``: the stored histories summed per dateId.
   * ``imported_totals``: imported-case totals per (datetime, provinceShortName, pid); the
     ranking is the table read back in order.
   * ``city_cases``, on request: confirmed cases per date and city, the last report winning.

Aggregations run in update mode: a micro-batch emits only the keys it changed, with their
all-time totals, and the keyed sink replaces those rows. No watermark is used, so a late
report for an old date still updates that date.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow import paths, schemas
from caseflow.operators import intake as intake_ops
from caseflow.operators import regions
from caseflow.sinks.append_table import BatchAppendTable
from caseflow.sinks.console import SHOWN_DDL, show_batch
from caseflow.sinks.keyed_table import KeyedTable
from caseflow.streaming.runner import AVAILABLE_NOW, await_all, query_id, start_query, with_trigger

RESULTS = ("national_summary", "province_snapshot", "national_trend", "imported_totals")
# Results that use the histories nested in province reports.
HISTORY_RESULTS = {"national_trend"}


@dataclass
class RegionTables:
    """The region job's tables under one root folder.

    ``sinks`` may replace a result's keyed Parquet table by any object with the same
    ``upsert(rows, batch_id, stream_tag)`` method, such as a
    :class:`caseflow.sinks.jdbc.JdbcKeyedTable`.
    """

    root: str
    files: int = 4
    sinks: dict = field(default_factory=dict)

    @property
    def intake(self) -> str:
        return f"{self.root}/intake"

    @property
    def national_summary(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/national_summary", schemas.NATIONAL_SUMMARY_KEYS,
                          schemas.NATIONAL_SUMMARY_DDL, self.files)

    @property
    def province_snapshot(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/province_snapshot", schemas.PROVINCE_SNAPSHOT_KEYS,
                          schemas.PROVINCE_SNAPSHOT_DDL, self.files)

    @property
    def national_trend(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/national_trend", schemas.NATIONAL_TREND_KEYS,
                          schemas.NATIONAL_TREND_DDL, self.files)

    @property
    def imported_totals(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/imported_totals", schemas.IMPORTED_TOTALS_KEYS,
                          schemas.IMPORTED_TOTALS_DDL, self.files)

    @property
    def city_cases(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/city_cases", schemas.CITY_CASES_KEYS, schemas.CITY_CASES_DDL, self.files)

    def shown(self, result: str) -> BatchAppendTable:
        """Rows of ``result`` echoed to the console, one table per result."""
        return BatchAppendTable(f"{self.root}/console/{result}", SHOWN_DDL)

    def shown_rows(self, spark: SparkSession, results: tuple[str, ...] = RESULTS) -> DataFrame:
        """All echoed rows: result, row_json, batch_id."""
        tables = [self.shown(result).read(spark, with_batch=True) for result in results]
        out = tables[0]
        for table in tables[1:]:
            out = out.unionByName(table)
        return out

    def keyed(self, result: str) -> KeyedTable:
        return getattr(self, result)

    def sink(self, result: str):
        return self.sinks.get(result) or self.keyed(result)

    def intake_table(self, spark: SparkSession) -> DataFrame:
        """The intake table as committed so far (empty before the first batch)."""
        if not paths.exists(spark, self.intake):
            return spark.createDataFrame([], intake_ops.REGION_INTAKE_SCHEMA)
        return spark.read.schema(intake_ops.REGION_INTAKE_SCHEMA).parquet(self.intake)

    def intake_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(intake_ops.REGION_INTAKE_SCHEMA).parquet(self.intake)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return intake_ops.intake_rejects(self.intake_table(spark))

    def history_rejects(self, spark: SparkSession) -> DataFrame:
        return intake_ops.intake_history_rejects(self.intake_table(spark))


def result_stream(intake: DataFrame, result: str) -> DataFrame:
    """The aggregated stream behind one result table, over the intake stream."""
    if result == "national_summary":
        return regions.national_summary(intake_ops.intake_provinces(intake))
    if result == "province_snapshot":
        return regions.latest_province_snapshot(intake_ops.intake_provinces(intake))
    if result == "national_trend":
        return regions.national_trend(regions.unnest_stored_history(intake_ops.intake_provinces(intake)))
    if result == "imported_totals":
        cities = intake_ops.intake_cities(intake)
        return regions.imported_totals(cities.where(F.col("cityName") == F.lit(schemas.IMPORTED_LABEL)))
    if result == "city_cases":
        return regions.latest_city_cases(intake_ops.intake_cities(intake))
    raise ValueError(f"unknown region result {result!r}")


def _keyed_writer(table: KeyedTable, result: str, checkpoint: str, shown: BatchAppendTable | None, rows: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The upsert computes the batch once and stages it as files; the optional console
        # echo computes only its few shown rows again.
        if shown is not None:
            show_batch(batch, batch_id, result, rows, keep=shown)
        table.upsert(batch, batch_id, stream_tag=query_id(batch.sparkSession, checkpoint))

    return write


def start_region_intake(
    source: DataFrame, tables: RegionTables, checkpoints: str, trigger: str = AVAILABLE_NOW, strict: bool = False,
    histories: bool = True,
) -> StreamingQuery:
    """Parse the envelope stream ``source`` once into the intake table.

    With ``strict`` the query fails at the first invalid record instead of quarantining it.
    Without ``histories`` the nested histories are skipped.
    """
    writer = (
        intake_ops.region_intake(source, strict, histories)
        .writeStream.format("parquet")
        .partitionBy(intake_ops.STATUS)
        .option("checkpointLocation", f"{checkpoints}/intake")
        .option("path", tables.intake)
    )
    return with_trigger(writer, trigger).start()


def start_region_results(
    spark: SparkSession,
    tables: RegionTables,
    checkpoints: str,
    trigger: str = AVAILABLE_NOW,
    results: tuple[str, ...] = RESULTS,
    console_rows: int | None = None,
    state_partitions: int | None = None,
) -> dict[str, StreamingQuery]:
    """Start one query per result over the intake table.

    ``console_rows`` echoes that many rows of every result batch to stdout, cells
    untruncated, and keeps all its rows in a ``console`` table per result.
    ``state_partitions`` sizes the aggregation state of new checkpoints (default: the
    session's ``spark.sql.shuffle.partitions``).
    """
    queries: dict[str, StreamingQuery] = {}
    for result in results:
        checkpoint = f"{checkpoints}/{result}"
        shown = tables.shown(result) if console_rows else None
        writer = (
            result_stream(tables.intake_stream(spark), result)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_keyed_writer(tables.sink(result), result, checkpoint, shown,
                                        console_rows or 0))
        )
        queries[result] = start_query(writer, trigger, spark, state_partitions)
    return queries


def start_region_job(
    source: DataFrame,
    tables: RegionTables,
    checkpoints: str,
    trigger: str = "0 seconds",
    results: tuple[str, ...] = RESULTS,
    console_rows: int | None = None,
    strict: bool = False,
    state_partitions: int | None = None,
) -> dict[str, StreamingQuery]:
    """Start the intake and every result query at once, for a continuously running job.

    The default trigger runs batches back to back. Use :func:`run_region_job` to read the
    available input to the end and stop.
    """
    histories = not HISTORY_RESULTS.isdisjoint(results)
    queries = {"intake": start_region_intake(source, tables, checkpoints, trigger, strict, histories)}
    queries.update(start_region_results(source.sparkSession, tables, checkpoints, trigger, results, console_rows,
                                        state_partitions))
    return queries


def run_region_job(
    source: DataFrame,
    tables: RegionTables,
    checkpoints: str,
    results: tuple[str, ...] = RESULTS,
    console_rows: int | None = None,
    strict: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Read everything available now: the intake first, then the results, then stop."""
    histories = not HISTORY_RESULTS.isdisjoint(results)
    await_all([start_region_intake(source, tables, checkpoints, AVAILABLE_NOW, strict, histories)])
    if not paths.exists(source.sparkSession, tables.intake):
        return
    await_all(start_region_results(source.sparkSession, tables, checkpoints, AVAILABLE_NOW, results,
                                   console_rows, state_partitions).values())


def start_snapshot_log(source: DataFrame, path: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append each province report's snapshot row once, as it arrives, to a Parquet log.

    The file sink records every committed batch in its metadata log, so a restarted stream
    never emits a row twice and readers see only committed files.
    """
    provinces = intake_ops.intake_provinces(intake_ops.region_intake(source, histories=False))
    writer = (
        regions.province_snapshot(provinces)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    return with_trigger(writer, trigger).start()


def start_trend_emissions(
    source: DataFrame,
    table: BatchAppendTable,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Re-emit the whole national trend every trigger (complete mode), one emission per batch."""
    provinces = intake_ops.intake_provinces(intake_ops.region_intake(source))
    trend = regions.national_trend(regions.unnest_stored_history(provinces))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)

    writer = (
        trend.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    )
    return start_query(writer, trigger, source.sparkSession, state_partitions)
