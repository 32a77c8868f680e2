"""Monthly listing metrics rolled up to ZIP code and calendar year.

Each delivered listings file ends with a summary row that is dropped without
being checked, also where one stored file holds several deliveries.  The per-file last positions are one row per file and are
broadcast back, so the rows are never sorted or shuffled to find them; the
strict ZIP and month casts are guarded by the keep flag so that the summary
row cannot fail them even when a later filter is pushed below the drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipstead.functions import guarded, missing_as_null, parse_year_month, to_long_strict
from zipstead.operators import KEPT, drop_last_row_per_file, yearly_rollup
from zipstead.schemas import LISTING_COLUMNS, LISTING_MEASURE_INPUTS, LISTING_ROLLUP
from zipstead.sources.tables import FILE, POS


#: What a summary row has in place of a month.
SUMMARY_MONTH = "Total"


def without_summary_rows(listings: DataFrame, file_col: str = FILE, pos_col: str = POS) -> DataFrame:
    """Listing rows without the last row of each delivery, as :func:`drop_last_row_per_file` marks them."""
    return drop_last_row_per_file(listings, file_col, pos_col, F.col("month_date_yyyymm") == SUMMARY_MONTH)


def listing_rows_clean(listings: DataFrame, file_col: str = FILE, pos_col: str = POS) -> DataFrame:
    """Listing rows without each file's last row, with integer ZIP and month date.

    ``file_col`` and ``pos_col`` give each row's file and position in it; the
    readers of this package attach them.  A kept row whose postal code or
    month does not parse fails the job.
    """
    return typed_rows(without_summary_rows(listings, file_col, pos_col))


def typed_rows(rows: DataFrame) -> DataFrame:
    """Kept listing rows (``_kept`` is true) with integer ZIP, month date and measures."""
    kept = F.col(KEPT)
    return rows.select(
        guarded(kept, to_long_strict("postal_code", "listing postal_code is not an integer")).alias("zip"),
        guarded(kept, parse_year_month("month_date_yyyymm")).alias("month"),
        *[missing_as_null(c).alias(c) for c in LISTING_MEASURE_INPUTS],
    )


def listings_by_zip_year(listings: DataFrame, file_col: str = FILE, pos_col: str = POS) -> DataFrame:
    """One row per ZIP and year: sums of counts (0 if none), means of prices and ratios."""
    return rollup(listing_rows_clean(listings, file_col, pos_col))


def rollup(rows: DataFrame) -> DataFrame:
    """Typed listing rows summed up per ZIP and year."""
    out = yearly_rollup(rows, "zip", "month", LISTING_ROLLUP, keys_never_null=True)
    return out.select("zip", "year", *LISTING_COLUMNS)
