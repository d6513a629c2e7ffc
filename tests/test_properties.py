"""Property tests: codes and splits do not depend on partitioning; the split is exact."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadra.operators import features as FT
from quadra.operators import split as SP
from quadra.operators.ids import first_seen_codes, sorted_codes

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
names = st.lists(st.one_of(st.none(), st.text(alphabet="aAbBçÇ é\t", max_size=4)), min_size=1, max_size=30)


@SETTINGS
@given(values=names, parts=st.integers(1, 5))
def test_sorted_codes_follow_code_points(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "bairro string").distinct().repartition(parts)
    got = {r["bairro"]: r["id"] for r in sorted_codes(df, "bairro").collect()}
    distinct = sorted({v for v in values if v is not None})
    expected = {v: i for i, v in enumerate(distinct)}
    if any(v is None for v in values):
        expected[None] = -1
    assert got == expected


@SETTINGS
@given(values=names, parts=st.integers(1, 5))
def test_first_seen_codes_follow_first_line(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_no long, unidade string").repartition(parts)
    got = {r["unidade"]: r["id"] for r in first_seen_codes(df, "unidade", "line_no").collect()}
    order = []
    for _, v in rows:
        if v is not None and v not in order:
            order.append(v)
    expected = {v: i for i, v in enumerate(order)}
    if any(v is None for v in values):
        expected[None] = -1
    assert got == expected


panels = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 30), st.floats(1, 1e5, allow_nan=False)), min_size=8, max_size=60
)


@SETTINGS
@given(rows=panels, fraction=st.sampled_from([0.5, 0.8, 0.9]))
def test_split_is_disjoint_complete_and_date_pure(spark, rows, fraction):
    base = dt.date(2020, 1, 1)
    data = [(i, base + dt.timedelta(days=31 * m), v) for i, m, v in rows]
    df = spark.createDataFrame(data, "id int, date date, preco_m2 double")
    cut = SP.time_cutoff(df, fraction).first()
    marked = SP.mark_train(df, cut["cutoff_us"]).collect()
    assert len(marked) == len(data)
    assert sum(r["is_train"] for r in marked) == cut["n_train"]
    sides = {}
    for r in marked:
        sides.setdefault(r["date"], set()).add(r["is_train"])
    assert all(len(s) == 1 for s in sides.values())


@SETTINGS
@given(rows=panels)
def test_moving_mean_including_current_row_leaks_the_target(spark, rows):
    base = dt.date(2020, 1, 1)
    data = {(i, base + dt.timedelta(days=31 * m)): v for i, m, v in rows}
    df = spark.createDataFrame([(i, d, v) for (i, d), v in data.items()], "id int, date date, preco_m2 double")
    feats = FT.complete_rows(FT.add_lags_rolling(df, "id", ["date"], ["preco_m2"]))
    audit = FT.leak_identity_count(feats).first()
    assert audit["n_rows"] == audit["n_identity"]


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([-1, 0, 1, 2]), st.integers(0, 12), st.one_of(st.none(), st.floats(1, 1e4, allow_nan=False))),
        min_size=1,
        max_size=80,
    ),
    chunk=st.integers(3, 9),
    include_current=st.booleans(),
)
def test_chunked_lags_equal_the_window(spark, rows, chunk, include_current):
    base = dt.date(2020, 1, 1)
    data = [(i, base + dt.timedelta(days=31 * m), n, v) for n, (i, m, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, date date, line_no long, x double")
    plain = FT.add_lags_rolling(df, "id", ["date", "line_no"], ["x"], include_current)
    chunked = FT.add_lags_rolling_chunked(df, "id", ["date", "line_no"], ["x"], include_current, chunk_rows=chunk)
    a = {r["line_no"]: tuple(r) for r in plain.collect()}
    b = {r["line_no"]: tuple(r) for r in chunked.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x))
