"""Approximate jobs stay within their stated bounds, checked against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zipstead import jobs
from zipstead.plans import approximate
from zipstead.sources.tables import LandingFolder


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_zip_counts_within_five_percent_and_exact_when_small(spark, folder):
    got = {(r.source, r.year): r.approx_zips for r in jobs.approx_zip_count_by_source_year(spark, folder).collect()}
    s = LandingFolder(spark, folder)
    from zipstead.plans.home_values import home_values_long
    from zipstead.plans.listings import listing_rows_clean
    from zipstead.plans.sales import tracker_rows_clean

    exact = {}
    for source, df, date in [
        ("listing", listing_rows_clean(s.listings), "month"),
        ("tracker", tracker_rows_clean(s.tracker), "period_end"),
        ("home_value", home_values_long(s.home_values), "date"),
    ]:
        for r in df.groupBy(F.year(date).cast("long").alias("y")).agg(F.count_distinct("zip").alias("n")).collect():
            exact[(source, r.y)] = r.n
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_sketch_exact_below_a_hundred_on_made_up_keys(spark):
    df = spark.range(0, 20_000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 99).alias("z"))
    out = approximate.approx_distinct(df, ["g"], "z", "n").collect()
    assert all(r.n == 99 for r in out)


def exact_quantile(values: list[float], q: float) -> float:
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_quantiles_within_one_percent_of_rank(spark, folder):
    got = jobs.approx_sale_price_quantiles_by_state(spark, folder).collect()
    tracker = LandingFolder(spark, folder).tracker
    groups = (
        tracker.where(F.col("median_sale_price").isNotNull() & ~F.isnan("median_sale_price"))
        .groupBy("state_code", F.year(F.to_date("period_end")).cast("long").alias("year"))
        .agg(F.sort_array(F.collect_list("median_sale_price")).alias("v"))
        .collect()
    )
    by_key = {(r.state_code, r.year): r.v for r in groups}
    for r in got:
        v = by_key[(r.state_code, r.year)]
        assert r.row_count == len(v)
        for q, p in ((0.5, r.p50_sale_price), (0.9, r.p90_sale_price)):
            lo, hi = exact_quantile(v, max(q - 0.01, 1e-12)), exact_quantile(v, min(q + 0.01, 1.0))
            assert lo <= p <= hi


def test_heavy_hitters(spark, folder):
    got = {r.region: r for r in jobs.heavy_hitter_regions(spark, folder).collect()}
    tracker = LandingFolder(spark, folder).tracker
    n = tracker.count()
    counts = {r.region: r["count"] for r in tracker.groupBy("region").count().collect()}
    for region, c in counts.items():
        if c >= 0.01 * n:
            assert region in got
        if c < 0.009 * n:
            assert region not in got
    for region, r in got.items():
        assert abs(r.approx_rows - counts[region]) <= 0.001 * n
        assert abs(r.share - r.approx_rows / n) < 1e-12
