"""US rows of the world postal code file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipstead.functions import guarded, to_long_strict

US = "US"


def us_postal_codes(postal: DataFrame) -> DataFrame:
    """US postal records as zip, city, state, coordinates and accuracy.

    Other countries are filtered out before the strict ZIP cast, and the cast
    carries the country condition too, so their codes can never fail it.
    Every US row stays, including repeated rows and ZIPs with several places.
    """
    is_us = F.col("country_code") == F.lit(US)
    return postal.where(is_us).select(
        guarded(is_us, to_long_strict("postal_code", "US postal code is not an integer")).alias("zip"),
        F.col("place_name").alias("city"),
        F.col("admin_code1").alias("state"),
        "latitude",
        "longitude",
        "accuracy",
    )
