"""Property tests: operators against brute force on random made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zipstead.operators import keep_first, yearly_rollup

VALUES = st.one_of(st.none(), st.just(float("nan")), st.integers(-50, 50).map(float))
ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 23), VALUES, VALUES), max_size=40
)
SLOW = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _missing(v):
    return v is None or math.isnan(v)


@SLOW
@given(rows=ROWS)
def test_yearly_rollup_matches_brute_force(spark, rows):
    data = [(k, dt.date(2020 + m // 12, m % 12 + 1, 1), a, b) for k, m, a, b in rows]
    df = spark.createDataFrame(data, "k bigint, d date, a double, b double").repartition(3)
    got = {(r.k, r.year): (r.s, r.m) for r in yearly_rollup(df, "k", "d", [("s", "sum", "a"), ("m", "mean", "b")]).collect()}
    want = {}
    for k, d, a, b in data:
        if k is None:
            continue
        s, vals = want.get((k, d.year), (0.0, []))
        want[(k, d.year)] = (s + (0.0 if _missing(a) else a), vals + ([] if _missing(b) else [b]))
    want = {key: (s, (sum(v) / len(v)) if v else None) for key, (s, v) in want.items()}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0]
        assert (got[key][1] is None and want[key][1] is None) or math.isclose(got[key][1], want[key][1])


@SLOW
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 9))), max_size=30), parts=st.integers(1, 5))
def test_keep_first_matches_brute_force(spark, rows, parts):
    data = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k bigint, t bigint, line_no bigint").repartition(parts).orderBy(F.rand())
    got = sorted(tuple(r) for r in keep_first(df, "k", "line_no").collect())
    first = {}
    for k, t, i in data:
        first.setdefault(k, (k, t, i))
    assert got == sorted(first.values())
