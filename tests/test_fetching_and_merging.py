"""Fetching into a landing area, and merging wide monthly files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from zipstead.plans import home_value_deliveries

IDS = "RegionID,SizeRank,RegionName,RegionType,StateName,State,City,Metro,CountyName"


def test_the_newest_file_with_row_and_month_decides(spark, scratch):
    row = lambda region, *cells: ",".join([str(region), "1", f"900{region}", "zip", "CA", "CA", "c", "m", "n", *cells])
    files = {
        1: [f"{IDS},zhvi_2024_01_31", row(1, "10"), row(2, "20")],
        2: [f"{IDS},zhvi_2024_02_29,zhvi_2024_01_31", row(1, "12", "")],
    }
    for n, lines in files.items():
        Path(scratch, f"{n}.csv").write_text("\n".join(lines) + "\n")
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    for order in ((1, 2), (2, 1)):
        for n in order:
            found = home_value_deliveries.merge_home_value_files(spark, {n: f"{scratch}/{n}.csv"}, f"{scratch}/history{order[0]}")
        assert sorted(map(tuple, found.collect())) == [(1, 9001, feb, 12.0, 2), (2, 9002, jan, 20.0, 1)]
