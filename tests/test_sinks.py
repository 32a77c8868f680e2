"""Snapshots, publication, warehouse loads and keyed merges on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from zipstead.operators import distinct_rows
from zipstead.sinks import snapshots

AT = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


@pytest.fixture()
def fact4(spark):
    return spark.createDataFrame(
        [(601, 2021, 40.0, 0.0), (10001, 2022, None, 2.0), (35004, 2021, 7.0, None), (94110, 2020, None, 6.0)],
        "zip bigint, year bigint, VALUE_count_uad double, homes_sold_redfin double",
    )


def test_saving_the_same_second_twice_fails(scratch, fact4):
    snapshots.write_snapshot(fact4, scratch, "t", AT)
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(fact4, scratch, "t", AT)


def test_keys_take_part_in_distinct_unless_ignored(spark):
    df = spark.createDataFrame([(1, 2020, 5.0), (2, 2020, 5.0)], "zip bigint, year bigint, v double")
    assert distinct_rows(df).count() == 2
    assert distinct_rows(df, ignore=["zip", "year"]).count() == 1
