"""Jobs that also save: results against SQL, quarantines, reruns and merges in any order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connection
from zipstead import jobs, runs
from zipstead.plans import deliveries
from zipstead.plans.expected_sql import BY_RUN


@pytest.mark.parametrize("name", sorted(BY_RUN))
def test_run_matches_sql(spark, sf01, name):
    assert_same_rows(getattr(runs, name)(spark, sf01), duck_connection(sf01), BY_RUN[name])


def test_unreadable_rows_do_not_stop_the_fact_table(spark, data_dir, scratch):
    odd = str(data_dir / "odd")
    first = runs.house_price_table_with_quarantine(spark, odd, scratch)
    held = spark.read.parquet(f"{scratch}/quarantine/listing_metrics")
    assert first.where("active_list_count_realtor is not null").count() > 0
    assert held.where(F.array_contains("failed_checks", "postal_code_format")).count() > 0


def test_deliveries_merge_in_any_order(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/listing_deliveries.parquet")
    whole = runs.merge_listing_deliveries(spark, sf001, f"{scratch}/whole")
    early = F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0
    for part in (lines.where(~early), lines.where(early), lines.where(early)):
        stepwise = deliveries.merge_deliveries(spark, part, f"{scratch}/steps/history", f"{scratch}/steps/quarantine")
    assert whole.exceptAll(stepwise).isEmpty() and stepwise.exceptAll(whole).isEmpty()
    held = [spark.read.parquet(f"{scratch}/{name}/quarantine").select("file_name", "line_no", "copies") for name in ("whole", "steps")]
    assert held[0].exceptAll(held[1]).isEmpty() and held[0].count() == held[1].count()


def test_forecast_beats_the_last_value_and_ignores_the_year_it_forecasts(spark, data_dir):
    from zipstead.plans.home_value_history import home_value_forecast
    from zipstead.sources.tables import LandingFolder

    index = LandingFolder(spark, str(data_dir / "sf0.1")).home_values
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")) / F.col("actual"))
    rows = home_value_forecast(index)
    forecast, last = rows.agg(error("forecast"), error("last_value")).first()
    assert forecast <= 0.8 * last
    # Made-up values for 2024.
    changed = index.withColumns({c: F.lit(7.0) for c in index.columns if c.startswith("zhvi_2024")})
    again = {r.zip: r.forecast for r in home_value_forecast(changed).collect()}
    assert all(again[r.zip] == pytest.approx(r.forecast, rel=1e-12) for r in rows.collect())


def test_a_zip_that_never_falls_or_recovers_has_no_such_dates(spark):
    from zipstead.plans.home_value_history import home_value_worst_fall

    months = ["zhvi_2024_01_31", "zhvi_2024_02_29", "zhvi_2024_03_31"]
    index = spark.createDataFrame([(1, 10.0, 11.0, 12.0), (2, 10.0, 8.0, 9.0), (3, 10.0, 5.0, 10.0)], ["RegionName", *months])
    got = {r[0]: (round(r[1], 6), *(d and d.month for d in r[2:])) for r in home_value_worst_fall(index).collect()}
    assert got == {1: (0.0, None, None, None), 2: (0.2, 1, 2, None), 3: (0.5, 1, 2, 3)}
