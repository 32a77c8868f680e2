"""Appraisal statistics per ZIP code and year.

Appraisal statistics are delivered per 2020 census tract.  They reach ZIP
codes through two crosswalks, each forced from one-to-many to many-to-one by
keeping its first listed row: 2020 tract -> 2010 tract -> ZIP.  The
crosswalks are bounded geography tables (one row per tract), so the mapping
is built once and broadcast to the appraisal rows, which are never shuffled
for the join.  The five kept series are then pivoted to one row per ZIP and
year in a single grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipstead.functions import is_missing
from zipstead.operators import broadcast_if_small, keep_first, pivot_series
from zipstead.schemas import (
    APPRAISAL_ANCHOR,
    APPRAISAL_COLUMNS,
    APPRAISAL_PURPOSE,
    APPRAISAL_SERIES,
    APPRAISAL_SERIES_CODES,
)


def first_tract_mapping(tract_map: DataFrame) -> DataFrame:
    """One row per 2020 tract: its first listed relationship row (smallest line_no).

    The 2010 tract of that row is kept even when null; later rows never
    replace it.
    """
    rows = tract_map.select("GEOID_TRACT_20", "GEOID_TRACT_10", "line_no")
    return keep_first(rows, "GEOID_TRACT_20", "line_no")


def first_zip_per_tract(tract_zip: DataFrame) -> DataFrame:
    """One row per 2010 tract: its first listed crosswalk row, even if its ZIP is null."""
    rows = tract_zip.select("tract", "zip", "tot_ratio", "line_no")
    return keep_first(rows, "tract", "line_no")


def tract20_to_zip(tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Each 2020 tract mapped to one ZIP through its 2010 tract.

    Only tracts that map all the way appear: the first relationship row must
    name a 2010 tract, and that tract's first crosswalk row must name a ZIP.
    """
    to_2010 = first_tract_mapping(tract_map).where(F.col("GEOID_TRACT_10").isNotNull())
    to_zip = first_zip_per_tract(tract_zip).where(F.col("zip").isNotNull()).select("tract", "zip")
    joined = to_2010.join(broadcast_if_small(to_zip), to_2010.GEOID_TRACT_10 == to_zip.tract)
    return joined.select("GEOID_TRACT_20", "GEOID_TRACT_10", "zip")


def _mapped(uad: DataFrame, tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    mapping = tract20_to_zip(tract_map, tract_zip)
    return uad.join(broadcast_if_small(mapping), uad.TRACT == mapping.GEOID_TRACT_20, "inner")


def _used_rows(uad: DataFrame, purpose: bool) -> DataFrame:
    cond = ~is_missing("VALUE") & F.col("SERIESID").isin(APPRAISAL_SERIES_CODES)
    if purpose:
        cond = cond & (F.col("PURPOSE") == F.lit(APPRAISAL_PURPOSE))
    return uad.where(cond)


def appraisal_zip_long(uad: DataFrame, tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Appraisal rows of the five used series, each tagged with its tracts and ZIP.

    Rows need a value and a full tract-to-ZIP mapping; purpose is not
    filtered and a null year is kept.
    """
    rows = _used_rows(uad, purpose=False)
    return _mapped(rows, tract_map, tract_zip).select(
        "SERIESID", "PURPOSE", "YEAR", "VALUE", "GEOID_TRACT_10", "GEOID_TRACT_20", "zip"
    )


def appraisal_by_zip_year(uad: DataFrame, tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """One row per ZIP and year with at least one COUNT row (purpose 'Both').

    VALUE_count sums the COUNT values; the mean, median and quartile columns
    are unweighted means of those series' values, null when absent.
    """
    rows = _used_rows(uad, purpose=True).where(F.col("YEAR").isNotNull())
    mapped = _mapped(rows, tract_map, tract_zip).select(
        "zip", F.col("YEAR").alias("year"), "SERIESID", "VALUE"
    )
    wide = pivot_series(mapped, ["zip", "year"], "SERIESID", "VALUE", APPRAISAL_SERIES, APPRAISAL_ANCHOR)
    return wide.select("zip", "year", *APPRAISAL_COLUMNS)


def zip_shares(tract_zip: DataFrame) -> DataFrame:
    """Each 2010 tract's ZIPs with their share of its residential addresses; shares of a tract add up to 1."""
    rows = keep_first(tract_zip.select("tract", "zip", "res_ratio", "line_no"), ["tract", "zip"], "line_no")
    rows = rows.where(F.col("zip").isNotNull() & ~is_missing("res_ratio") & (F.col("res_ratio") > 0))
    total = F.sum("res_ratio").over(Window.partitionBy("tract"))
    return rows.select("tract", "zip", (F.col("res_ratio") / total).alias("share"))


def appraisal_by_zip_year_weighted(uad: DataFrame, tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """As :func:`appraisal_by_zip_year`, with each tract split over all its ZIPs by residential share.

    Counts are split, so they add up to the tracts' counts; the other
    statistics are means weighted by share.
    """
    to_2010 = first_tract_mapping(tract_map).where(F.col("GEOID_TRACT_10").isNotNull())
    shares = zip_shares(tract_zip)
    mapping = to_2010.join(shares, to_2010.GEOID_TRACT_10 == shares.tract).select("GEOID_TRACT_20", "zip", "share")
    rows = _used_rows(uad, purpose=True).where(F.col("YEAR").isNotNull()).select("TRACT", "YEAR", "SERIESID", "VALUE")
    mapped = rows.join(broadcast_if_small(mapping), rows.TRACT == mapping.GEOID_TRACT_20)
    columns = []
    for code, how, name in APPRAISAL_SERIES:
        of_series = lambda c: F.sum(F.when(F.col("SERIESID") == code, c))
        total = of_series(F.col("VALUE") * F.col("share"))
        columns.append((total if how == "sum" else total / of_series(F.col("share"))).alias(name))
    counted = F.count(F.when(F.col("SERIESID") == APPRAISAL_ANCHOR, 1)).alias("_counted")
    wide = mapped.groupBy("zip", F.col("YEAR").alias("year")).agg(*columns, counted)
    return wide.where(F.col("_counted") > 0).select("zip", "year", *APPRAISAL_COLUMNS)


def appraisal_by_zip_year_purpose(uad: DataFrame, tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """As :func:`appraisal_by_zip_year`, keyed also by the loan purpose text as delivered."""
    rows = _used_rows(uad, purpose=False).where(F.col("YEAR").isNotNull())
    mapped = _mapped(rows, tract_map, tract_zip).select(
        "zip", F.col("YEAR").alias("year"), F.col("PURPOSE").alias("purpose"), "SERIESID", "VALUE"
    )
    wide = pivot_series(
        mapped, ["zip", "year", "purpose"], "SERIESID", "VALUE", APPRAISAL_SERIES, APPRAISAL_ANCHOR
    )
    return wide.select("zip", "year", "purpose", *APPRAISAL_COLUMNS)


def appraisal_pivot_by_tract(uad: DataFrame) -> DataFrame:
    """Purpose 'Both' statistics pivoted per 2020 tract and year, without ZIP mapping."""
    rows = _used_rows(uad, purpose=True).where(F.col("YEAR").isNotNull())
    rows = rows.select("TRACT", F.col("YEAR").alias("year"), "SERIESID", "VALUE")
    wide = pivot_series(rows, ["TRACT", "year"], "SERIESID", "VALUE", APPRAISAL_SERIES, APPRAISAL_ANCHOR)
    return wide.select("TRACT", "year", *APPRAISAL_COLUMNS)


DROP_STAGES = [
    "input", "value_present", "tract_mapped", "zip_mapped", "series_kept", "purpose_kept", "year_present",
]


def appraisal_drop_report(uad: DataFrame, tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Rows surviving each step of the ZIP-year appraisal build, cumulatively.

    One pass over the appraisal rows: both first-row mappings are broadcast
    as lookups and every stage is a conditional count.
    """
    to_2010 = first_tract_mapping(tract_map).select("GEOID_TRACT_20", "GEOID_TRACT_10")
    to_zip = first_zip_per_tract(tract_zip).select(F.col("tract").alias("_t10"), F.col("zip").alias("_zip"))
    looked = uad.join(
        broadcast_if_small(to_2010), uad.TRACT == to_2010.GEOID_TRACT_20, "left"
    )
    looked = looked.join(
        broadcast_if_small(to_zip), looked.GEOID_TRACT_10 == to_zip._t10, "left"
    )
    conds = [
        F.lit(True),
        ~is_missing("VALUE"),
        F.col("GEOID_TRACT_10").isNotNull(),
        F.col("_zip").isNotNull(),
        F.col("SERIESID").isin(APPRAISAL_SERIES_CODES),
        F.col("PURPOSE") == F.lit(APPRAISAL_PURPOSE),
        F.col("YEAR").isNotNull(),
    ]
    cumulative, counts = F.lit(True), []
    for stage, cond in zip(DROP_STAGES, conds):
        cumulative = cumulative & F.coalesce(cond, F.lit(False))
        counts.append(F.count(F.when(cumulative, 1)).alias(stage))
    wide = looked.agg(*counts)
    pairs = ", ".join(f"{i + 1}L, '{s}', `{s}`" for i, s in enumerate(DROP_STAGES))
    return wide.selectExpr(f"stack({len(DROP_STAGES)}, {pairs}) AS (stage_order, stage, row_count)")


def crosswalk_fanout(mapping: DataFrame, name: str, key: str, target: str, order: str = "line_no") -> DataFrame:
    """How one-to-many a crosswalk is, and how many keys lose their first mapping."""
    per_key = mapping.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(target).alias("_targets"),
        F.min_by(F.struct(F.col(target).alias("t")), F.col(order)).alias("_first"),
    )
    return per_key.agg(
        F.lit(name).alias("crosswalk"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("key_count"),
        F.count(F.when(F.col("_targets") >= 2, 1)).alias("multi_target_keys"),
        F.count(F.when(F.col("_first.t").isNull(), 1)).alias("first_null_keys"),
    )


def crosswalk_fanout_report(tract_map: DataFrame, tract_zip: DataFrame) -> DataFrame:
    """Fan-out and first-row losses of both tract crosswalks, one row each."""
    return crosswalk_fanout(tract_map, "tract_relationship", "GEOID_TRACT_20", "GEOID_TRACT_10").unionByName(
        crosswalk_fanout(tract_zip, "tract_zip_crosswalk", "tract", "zip")
    )
