"""Properties of the scores and cleaning steps over generated rows, and awkward schemas."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from medallion.config import RunClock, utc
from medallion.operators import clean
from medallion.plans import silver
from tests.compare import normalized

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("amount", T.DoubleType()),
])

rows_strategy = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from([None, "", " ", "ok", "OK ", "failed"]),
    st.sampled_from([None, "", "refund", "claim"]),
    st.one_of(st.none(), st.sampled_from([0.0, -1.0, 100.0, 1000.0, float("nan")]))), max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_fill_and_dedup_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = clean.fill_defaults(df)
    assert normalized(clean.fill_defaults(once).collect()) == normalized(once.collect())
    assert clean.dedup_exact(clean.dedup_exact(df)).count() == clean.dedup_exact(df).count()


def test_metadata_goes_to_sibling_folder(spark, tmp_path):
    summary = silver.run_summary(spark.createDataFrame([(1, "ok", "a", 1.0)], SCHEMA),
                                 silver.SilverOptions(clock=RunClock(utc(2024, 1, 1)))).first().asDict()
    from medallion.sources import writers
    target = str(tmp_path / "silver") + "/"
    writers.write_json_line(silver.metadata_frame(spark, summary), target.rstrip("/") + "_metadata")
    assert spark.read.json(str(tmp_path / "silver_metadata")).first().records_processed == 1
