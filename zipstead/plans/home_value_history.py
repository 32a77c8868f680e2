"""Analyses of the home value index over time: falls, metro price index, forecast, gaps filled from neighbours.

The months of an index row are a fixed set of columns, so the history of one
ZIP is short and its windows stay small, however many ZIPs there are.  The
rows are dealt by ZIP while they are still wide; every later step per ZIP
then works without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipstead.functions import is_missing, year_of
from zipstead.operators import broadcast_if_small
from zipstead.plans.home_values import (
    home_value_by_zip_year, home_values_long, month_columns, months_array, zip_metro_lookup,
)
from zipstead.schemas import HOME_VALUE_COLUMN


def _monthly_values(hvi: DataFrame) -> DataFrame:
    """zip, pos (the month's place among all months, from 0) and the mean of the ZIP's values above 0."""
    values, _ = months_array(month_columns(hvi))
    rows = hvi.where(F.col("RegionName").isNotNull()).repartition("RegionName")
    cells = rows.select(F.col("RegionName").alias("zip"), F.posexplode(values).alias("pos", "value"))
    return cells.where((F.col("value") > 0) & ~is_missing("value")).groupBy("zip", "pos").agg(F.avg("value").alias("value"))


def home_value_worst_fall(hvi: DataFrame) -> DataFrame:
    """The deepest fall of each ZIP's value from a month to any later month, and when it was made up for.

    At equal falls the earliest peak wins, then the earliest trough.  A ZIP
    that never falls has fall 0 and no dates.
    """
    _, dates = months_array(month_columns(hvi))
    by_zip = Window.partitionBy("zip")
    earlier = by_zip.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    # The deepest fall to a month starts at the highest value before it.  Negated places let the earliest win.
    peak = F.max(F.struct("value", (-F.col("pos")).alias("pos"))).over(earlier)
    falls = _monthly_values(hvi).withColumn("peak", peak).withColumn("fall", F.lit(1.0) - F.col("value") / F.col("peak.value"))
    pair = F.struct("fall", F.col("peak.pos").alias("peak"), (-F.col("pos")).alias("trough"), F.col("peak.value").alias("level"))
    deepest = falls.withColumn("worst", F.max(F.when(F.col("fall") > 0, pair)).over(by_zip))
    recovered = (F.col("pos") > -F.col("worst.trough")) & (F.col("value") >= F.col("worst.level"))
    found = deepest.groupBy("zip").agg(F.max("worst").alias("worst"), F.min(F.when(recovered, F.col("pos"))).alias("recovered"))
    return found.select(
        "zip",
        F.coalesce("worst.fall", F.lit(0.0)).alias("fall"),
        # With get() a missing place gives no date; [] would take it for a number.
        F.get(dates, -F.col("worst.peak")).alias("peak_month"),
        F.get(dates, -F.col("worst.trough")).alias("trough_month"),
        F.get(dates, F.col("recovered")).alias("recovered_month"),
    )


def metro_home_price_index(hvi: DataFrame) -> DataFrame:
    """Monthly price index per metro area, 100 in its first month.

    Each step compares the same ZIPs in two months, so a ZIP that enters the
    data does not move the index.  Months without a value take the ZIP's last one.
    """
    months = month_columns(hvi)
    _, dates = months_array(months)
    in_order = Window.partitionBy("zip").orderBy("pos")
    seen = _monthly_values(hvi).select(
        "zip", "pos", "value",
        F.lag("value").over(in_order).alias("before"),
        F.coalesce(F.lead("pos").over(in_order), F.lit(len(months))).alias("until"),
    )
    metros = zip_metro_lookup(hvi).where(F.col("metro").isNotNull()).select("zip", "metro")
    carried = seen.join(broadcast_if_small(metros), "zip").select(
        "metro", "pos", "value", "before", F.explode(F.sequence("pos", F.col("until") - 1)).alias("at")
    )
    previous = F.when(F.col("at") > F.col("pos"), F.col("value")).otherwise(F.col("before"))
    sums = carried.withColumn("previous", previous).groupBy("metro", "at").agg(
        F.count(F.lit(1)).alias("zip_count"),
        F.sum(F.when(F.col("previous").isNotNull(), F.col("value"))).alias("now"),
        F.sum("previous").alias("then"),
    )
    so_far = Window.partitionBy("metro").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.sum(F.coalesce(F.ln(F.col("now") / F.col("then")), F.lit(0.0))).over(so_far)
    return sums.select("metro", dates[F.col("at")].alias("month"), "zip_count", (F.lit(100.0) * F.exp(growth)).alias("price_index"))


def home_value_forecast(hvi: DataFrame, last_year: int = 2023) -> DataFrame:
    """Next year's home value per ZIP, forecast from the years up to ``last_year``, beside the actual one.

    How far a year's latest month stands above the year's mean tells where the
    next year's mean will be.  That relation is a straight line between
    logarithms, fitted over all ZIPs and earlier years.  One year of history is
    enough for a forecast.
    """
    cells = home_values_long(hvi).where(F.col("zip").isNotNull())
    latest = F.max(F.struct("date", HOME_VALUE_COLUMN))[HOME_VALUE_COLUMN]
    yearly = cells.groupBy("zip", year_of("date").alias("year")).agg(F.avg(HOME_VALUE_COLUMN).alias("value"), latest.alias("latest"))
    in_order = Window.partitionBy("zip").orderBy("year")
    following = F.when(F.lead("year").over(in_order) == F.col("year") + 1, F.lead("value").over(in_order))
    log_ratio = lambda a, b: F.when((F.col(a) > 0) & (F.col(b) > 0), F.ln(F.col(a) / F.col(b)))
    rows = yearly.withColumn("actual", following).withColumns(
        {"ahead": F.coalesce(log_ratio("latest", "value"), F.lit(0.0)), "growth": log_ratio("actual", "value")}
    )
    line = F.struct(F.regr_slope("growth", "ahead").alias("slope"), F.regr_intercept("growth", "ahead").alias("base"))
    fitted = rows.where(F.col("year") < last_year).agg(line.alias("line")).scalar()
    known = rows.where((F.col("year") == last_year) & (F.col("value") > 0) & (F.col("actual") > 0)).withColumn("line", fitted)
    growth = F.coalesce(F.col("line.base") + F.col("line.slope") * F.col("ahead"), F.lit(0.0))
    return known.select("zip", F.col("value").alias("last_value"), (F.col("value") * F.exp(growth)).alias("forecast"), "actual")


NEIGHBOURS = 5
#: Groups into which the ZIPs to fill are dealt.  Each meets all ZIPs with a
#: value: five digits allow 100,000 of them at most.
BLOCKS = 16


def _from_neighbours(wanted: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The mean of the nearest known ZIPs for each wanted (zip, year)."""
    zips, first, row = np.unique(known["known_zip"].to_numpy(), return_index=True, return_inverse=True)
    years, column = np.unique(known["known_year"].to_numpy(), return_inverse=True)
    values = np.full((len(zips), len(years)), np.nan)
    values[row, column] = known["known_value"].to_numpy()
    lat, lon = (np.radians(known[c].to_numpy()[first]) for c in ("known_latitude", "known_longitude"))

    def filled() -> Iterator[tuple]:
        for (code, y, x), group in wanted.groupby(["zip", "latitude", "longitude"]):
            y, x = np.radians(y), np.radians(x)
            # The haversine grows with the great-circle distance; equal ones stay in ZIP order.
            distance = np.sin((lat - y) / 2) ** 2 + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2
            order = np.argsort(distance, kind="stable")
            for year in group["year"]:
                at = np.searchsorted(years, year)
                near = values[order, at] if at < len(years) and years[at] == year else values[:0, 0:1].ravel()
                near = near[~np.isnan(near)][:NEIGHBOURS]
                yield code, year, near.mean() if len(near) else None, len(near)

    return pd.DataFrame(list(filled()), columns=["zip", "year", "home_value", "neighbour_count"])


def home_value_filled_by_neighbours(hvi: DataFrame, us_postal: DataFrame) -> DataFrame:
    """Yearly home value of every US ZIP; a missing one is the mean of the five nearest ZIPs that have one.

    Filled values never fill others.  ZIPs without coordinates stay null.
    """
    yearly = home_value_by_zip_year(hvi).withColumnRenamed(HOME_VALUE_COLUMN, "value")
    both = ~is_missing("latitude") & ~is_missing("longitude")
    places = us_postal.where(F.col("zip").isNotNull()).groupBy("zip").agg(
        *[F.avg(F.when(both, F.col(c))).alias(c) for c in ("latitude", "longitude")]
    )
    years = yearly.agg(F.collect_set("year")).scalar()
    rows = places.withColumn("year", F.explode(years)).join(yearly, ["zip", "year"], "left")
    fill = F.col("value").isNull() & F.col("latitude").isNotNull()
    done = rows.where(~fill).select("zip", "year", F.col("value").alias("home_value"), F.lit(0).cast("long").alias("neighbour_count"))
    wanted = rows.where(fill).withColumn("block", F.pmod(F.xxhash64("zip"), F.lit(BLOCKS)).cast("int"))
    # Renamed, so that the two sides have no column in common.
    known = yearly.join(places.where(F.col("latitude").isNotNull()), "zip").select(
        F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("known_block"),
        *[F.col(c).alias(f"known_{c}") for c in ("zip", "year", "value", "latitude", "longitude")],
    )
    filled = wanted.select("block", "zip", "year", "latitude", "longitude").groupBy("block").cogroup(known.groupBy("known_block")).applyInPandas(
        _from_neighbours, "zip long, year long, home_value double, neighbour_count long"
    )
    return done.unionByName(filled)
