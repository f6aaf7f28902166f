"""Physical plan shape: one JSON parse per payload, no Python UDFs, pruned scans."""

from caseflow.plans import batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_payload_parsed_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for plan in (batch.national_summary_plan, batch.imported_totals_plan, batch.supply_balance_plan,
                 batch.parse_region_report_plan):
        text = _optimized(plan(spark, folder))
        assert text.count("from_json(") == 1, plan.__name__


def test_history_parsed_once(spark, data_dir):
    text = _optimized(batch.national_trend_plan(spark, f"{data_dir}/sf0.001"))
    assert text.count("from_json(") == 2  # the payload once, then the nested history once


def test_no_python_udf(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for plan in (batch.national_trend_plan, batch.keyed_upsert_plan, batch.resumed_supply_balance_plan):
        text = _plan(plan(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = _plan(batch.national_summary_plan(spark, f"{data_dir}/sf0.001"))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "value" in schema and "timestamp" not in schema and "key:" not in schema


def test_aggregations_are_partial_before_shuffle(spark, data_dir):
    text = _plan(batch.supply_balance_plan(spark, f"{data_dir}/sf0.001"))
    assert "partial_sum" in text


def test_resume_broadcasts_small_ledger(spark, data_dir):
    text = _plan(batch.resume_from_offsets_plan(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text


def _stream_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "extended")


def _optimized_section(text: str) -> str:
    return text[text.index("== Optimized Logical Plan =="):text.index("== Physical Plan ==")]
