"""Scalar column expressions used by the housing pipelines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text cells read as missing when a delimited file is typed (exact, case-sensitive).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(label: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{label}: "), F.coalesce(text, F.lit("NULL"))))


def guarded(keep: Column, expr: Column) -> Column:
    """Evaluate ``expr`` only on rows where ``keep`` holds, null elsewhere.

    Strict casts raise on bad input.  Catalyst may evaluate a projection on
    rows that a later filter removes, so a cast that must not see those rows
    carries the filter's condition itself.
    """
    return F.when(keep, expr)


def to_long_strict(c: Column | str, label: str = "not an integer") -> Column:
    """Integer from text; the job fails on null or malformed input.

    Leading zeros and a zero fraction are dropped ('00601' and '601.0' give 601).
    """
    text = _col(c).cast("string")
    whole = F.regexp_extract(F.trim(text), r"^([+-]?[0-9]+)(\.0*)?\z", 1)
    return F.coalesce(whole.try_cast("long"), _fail(label, text))


def require(c: Column | str, label: str) -> Column:
    """The value itself; the job fails when it is null."""
    c = _col(c)
    return F.coalesce(c, _fail(label, c.cast("string")))


def split_token(c: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``c`` split on ``sep``; '' when absent."""
    return F.split_part(_col(c), F.lit(sep), F.lit(index + 1))


def iso_date(c: Column | str) -> Column:
    """Date from a full ``yyyy-MM-dd`` text; null for anything else."""
    c = _col(c)
    return F.when(c.cast("string").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c.cast("string"), "yyyy-MM-dd"))


def to_date_strict(c: Column | str, fmt: str | None = None, label: str = "not a date") -> Column:
    """Date from text in ``fmt`` (ISO when omitted); the job fails on bad input."""
    c = _col(c)
    return F.coalesce(F.try_to_date(c, fmt) if fmt else iso_date(c), _fail(label, c))


def parse_year_month(c: Column | str) -> Column:
    """First day of the month of a ``YYYYMM`` text; fails on bad input."""
    return to_date_strict(c, "yyyyMM", "not a YYYYMM month")


def parse_date(c: Column | str, formats: list[str] | None = None) -> Column:
    """Date from text in any of ``formats`` (ISO when omitted); fails if none fits."""
    c = _col(c)
    if not formats:
        return to_date_strict(c)
    parsed = F.coalesce(*[F.try_to_date(c, f) for f in formats])
    return F.coalesce(parsed, _fail("no date format fits", c))


def year_of(c: Column | str) -> Column:
    """Calendar year as a 64-bit integer."""
    return F.year(_col(c)).cast("long")


def is_missing(c: Column | str) -> Column:
    """True for null and for NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def missing_as_null(c: Column | str) -> Column:
    """NaN turned into null; Spark's sum and avg would otherwise return NaN."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def url_file_name(url: Column | str, override: Column | str | None = None) -> Column:
    """File name of a download: the URL text after its last '/', cut at the first '?'.

    An explicit, non-null ``override`` wins.
    """
    derived = F.substring_index(F.substring_index(_col(url), "/", -1), "?", 1)
    return derived if override is None else F.coalesce(_col(override), derived)
