"""Column expressions: strict casts, text parsers and missing-value handling.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from zipstead.functions.scalars import (
    MISSING_TOKENS,
    guarded,
    is_missing,
    missing_as_null,
    parse_date,
    parse_year_month,
    split_token,
    to_date_strict,
    to_long_strict,
    url_file_name,
    year_of,
)

__all__ = [
    "MISSING_TOKENS",
    "guarded",
    "is_missing",
    "missing_as_null",
    "parse_date",
    "parse_year_month",
    "split_token",
    "to_date_strict",
    "to_long_strict",
    "url_file_name",
    "year_of",
]
