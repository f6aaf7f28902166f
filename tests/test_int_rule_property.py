"""The integer rule on generated field texts, against a plain-Python statement of it."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions.json_values import int_field_ok, int_field_value, int_fields_ok, required_int_ok


def expected(text):
    """(accepted as a count, value, accepted as a required count) for one field text."""
    if text is None or text == "":
        return True, 0, False
    if re.fullmatch(r"-?[0-9]+", text) and -2**31 <= int(text) < 2**31:
        return True, int(text), True
    return False, None, False


texts = st.one_of(
    st.none(),
    st.integers(min_value=-2**33, max_value=2**33).map(str),
    st.text(alphabet="0123456789-+. e", max_size=12),
    st.sampled_from(["", " 5", "5 ", "+5", "007", "-0", "1e3", "1.0", "2147483647", "2147483648",
                     "-2147483648", "-2147483649", "x", "null"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_int_rule_matches_plain_statement(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(
        int_field_ok(F.col("t")).alias("ok"),
        F.when(int_field_ok(F.col("t")), int_field_value(F.col("t"))).alias("value"),
        required_int_ok(F.col("t")).alias("required"),
        int_fields_ok([F.lit("12"), F.col("t"), F.lit(None).cast("string")]).alias("all_ok"),
    ).collect()
    for value, row in zip(values, got):
        ok, number, required = expected(value)
        assert row["ok"] == row["all_ok"] == ok, value
        assert row["required"] == required, value
        if ok:
            assert row["value"] == number, value
