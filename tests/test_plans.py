"""Properties of the physical plans that keep the jobs cheap on large inputs."""

from embudo.functions import parse_close_date
from embudo.plans.detail import detail_rows


def test_detail_deduplicates_the_export_once(spark, small):
    # The leading-zone totals and the detail rows share one dedup aggregate;
    # adaptive execution then reuses its shuffle instead of running it twice.
    df = detail_rows(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    reused = [line for line in plan.splitlines() if "ReusedExchange" in line]
    # The dedup shuffle is hash-partitioned on the compared columns (the
    # opportunity id first); the spread of a few-split scan is on `_seq`.
    assert any("hashpartitioning(IdOportunidad" in line for line in reused), reused


def test_close_dates_are_read_without_arrays_of_their_parts(spark):
    texts = spark.createDataFrame([("01/07/2022 18:10",)], "v string")
    plan = texts.select(parse_close_date("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "split" not in plan.lower(), plan
