"""Small exact fixtures: hand-made rows with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quadra.operators import evaluation as E
from quadra.operators import features as FT
from quadra.operators import split as SP
from quadra.operators.scaling import ScalingConstants, robust_stats
from quadra.plans.listing_jobs import build_panel_job
from quadra.sources.unit_panel import load_unit_panel

D = dt.date

# Made-up listings: padded and upper-cased offers, a null neighbourhood, an
# unreadable price, missing and invalid months, a zero area and a null offer.
DIRTY_LISTINGS = [
    {"finalidade": "Venda", "bairro": "Centro", "preco": 500000, "area_m2": 50, "quartos": 2, "ano": 2024, "mes": 1, "geo": {"uf": "PR"}},
    {"finalidade": " venda\t", "bairro": "Centro", "preco": "600000", "area_m2": 100, "quartos": None, "ano": 2024, "mes": 1},
    {"finalidade": "Aluguel", "bairro": "Batel", "preco": 3000, "area_m2": 60, "quartos": 2, "ano": 2024, "mes": 1},
    {"finalidade": "VENDA", "bairro": "Água Verde", "preco": 400000, "area_m2": 80, "quartos": 3, "ano": 2024, "mes": 2},
    {"finalidade": "Venda", "bairro": None, "preco": 300000, "area_m2": 60, "quartos": 1, "ano": 2024, "mes": 2},
    {"finalidade": "Venda", "bairro": "Centro", "preco": "R$ 1,5", "area_m2": 70, "quartos": 4, "ano": 2024, "mes": 2},
    {"finalidade": "Venda", "bairro": "Centro", "preco": 700000, "area_m2": 70, "quartos": 2, "ano": None, "mes": None},
    {"finalidade": "Venda", "bairro": "Centro", "preco": 700000, "area_m2": 70, "quartos": 2, "ano": 2024, "mes": 13},
    {"finalidade": "Venda", "bairro": "Centro", "preco": 100000, "area_m2": 0, "quartos": 1, "ano": 2024, "mes": 3},
    {"finalidade": None, "bairro": "Centro", "preco": 1, "area_m2": 1, "quartos": 1, "ano": 2024, "mes": 1},
]


@pytest.fixture
def dirty_json(workdir):
    path = os.path.join(workdir, "listings.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(DIRTY_LISTINGS, f, ensure_ascii=False, indent=2)
    return path


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_dirty_listings_panel(spark, dirty_json, workdir):
    panel = build_panel_job(spark, dirty_json, os.path.join(workdir, "out"))
    assert panel.columns == ["date", "id", "preco_m2", "quartos"]
    assert _rows(panel, ["date", "id"]) == [
        (D(1970, 1, 1), 1, 10000.0, 2.0),
        (D(2024, 1, 1), 1, 8000.0, 2.0),
        (D(2024, 2, 1), -1, 5000.0, 1.0),
        (D(2024, 2, 1), 1, None, 4.0),
        (D(2024, 2, 1), 2, 5000.0, 3.0),
        (D(2024, 3, 1), 1, None, 1.0),
    ]
    codes = spark.read.option("header", True).csv(os.path.join(workdir, "out", "neighbourhoods"))
    assert {r["bairro"]: int(r["id"]) for r in codes.collect() if r["bairro"]} == {
        "Batel": 0, "Centro": 1, "Água Verde": 2,
    }


def test_dirty_listings_month_end(spark, dirty_json, workdir):
    panel = build_panel_job(spark, dirty_json, os.path.join(workdir, "out"), month_end=True)
    dates = {r["date"] for r in panel.collect()}
    assert D(2024, 2, 29) in dates and D(2024, 2, 1) not in dates


def test_missing_required_column_fails_before_work(spark, workdir):
    df = spark.createDataFrame([("Venda", 1.0, 2.0, 2024.0, 1.0)], "finalidade string, preco double, area_m2 double, ano double, mes double")
    with pytest.raises(KeyError, match="bairro"):
        build_panel_job(spark, df, os.path.join(workdir, "out"))
    with pytest.raises(KeyError):
        build_panel_job(spark, df.drop("ano"), os.path.join(workdir, "out2"))


GAP_PANEL = [
    (0, D(2024, 1, 1), 100.0), (0, D(2024, 2, 1), 110.0), (0, D(2024, 3, 1), 120.0),
    (0, D(2024, 5, 1), 160.0), (0, D(2024, 6, 1), 170.0),
    (1, D(2024, 1, 1), 200.0), (1, D(2024, 2, 1), None), (1, D(2024, 3, 1), 220.0),
    (1, D(2024, 4, 1), 230.0), (1, D(2024, 5, 1), 240.0), (1, D(2024, 6, 1), 280.0),
]


def test_lags_cross_gaps_and_keep_nulls(spark):
    df = spark.createDataFrame(GAP_PANEL, "id int, date date, preco_m2 double")
    feats = FT.add_lags_rolling(df, "id", ["date"], ["preco_m2"])
    got = _rows(feats, ["id", "date"])
    assert [r[3:] for r in got] == [
        (None, None, 100.0), (100.0, None, 105.0), (110.0, 100.0, 110.0), (120.0, 110.0, 130.0),
        (160.0, 120.0, 150.0), (None, None, 200.0), (200.0, None, 200.0), (None, 200.0, 210.0),
        (220.0, None, 225.0), (230.0, 220.0, 230.0), (240.0, 230.0, 250.0),
    ]
    complete = FT.complete_rows(feats)
    assert complete.count() == 5


def test_cutoff_inside_a_day_and_empty_test_side(spark):
    df = spark.createDataFrame(GAP_PANEL, "id int, date date, preco_m2 double")
    complete = FT.complete_rows(FT.add_lags_rolling(df, "id", ["date"], ["preco_m2"]))
    cut = SP.check_sides(SP.time_cutoff(complete, 0.6))
    assert cut["cutoff"] == dt.datetime(2024, 5, 13, 9, 36)
    assert (cut["n_train"], cut["n_test"]) == (3, 2)
    marked = SP.mark_train(complete, cut["cutoff_us"])
    assert marked.filter("is_train").count() == 3
    with pytest.raises(SP.EmptySplitError):
        SP.check_sides(SP.time_cutoff(complete, 0.8))


PREDICTIONS = [
    (0, D(2024, 5, 1), 100.0, 110.0, 95.0),
    (0, D(2024, 6, 1), 200.0, 180.0, 210.0),
    (1, D(2024, 5, 1), 400.0, 400.0, 380.0),
    (1, D(2024, 6, 1), 500.0, 450.0, 500.0),
]
PRED_SCHEMA = "id int, date date, y_true double, y_pred_hgb double, y_pred_enet double"


def test_blend_metrics_and_choice(spark):
    df = spark.createDataFrame(PREDICTIONS, PRED_SCHEMA)
    w = E.blend_weights(df)
    assert _rows(w.select("w_hgb", "w_enet"), ["w_hgb"]) == [(0.6, 0.4)]
    preds = E.predictions_table(df, ["id"], w)
    assert [r["y_pred_ens"] for r in preds.orderBy("id", "date").collect()] == pytest.approx([104, 192, 392, 470])
    g = {r["modelo"]: r for r in E.metrics_global(preds).collect()}
    assert g["ElasticNet"]["rank"] == 1 and g["Ensemble"]["rank"] == 2 and g["HGB"]["rank"] == 3
    assert g["ElasticNet"]["mape_pct"] == pytest.approx(3.75)
    assert g["ElasticNet"]["rmse"] == pytest.approx(11.456439, rel=1e-6)
    assert g["ElasticNet"]["r2"] == pytest.approx(0.99475, rel=1e-5)
    assert g["Ensemble"]["mae"] == pytest.approx(12.5)
    assert g["HGB"]["r2"] == pytest.approx(0.97)
    by_id = {r["id"]: r for r in E.metrics_by_id(preds).collect()}
    assert by_id[0]["mape_hgb_pct"] == pytest.approx(10) and by_id[1]["rmse_ens"] == pytest.approx(21.954498)
    by_month = {r["mes"]: r for r in E.metrics_by_month(preds).collect()}
    assert set(by_month) == {"2024-05", "2024-06"} and by_month["2024-06"]["mape_ens_pct"] == pytest.approx(5)
    choice = E.best_model(E.metrics_global(preds), w).first()
    assert (choice["chosen_global"], choice["saved_model"]) == ("ElasticNet", "ElasticNet")


def test_swapped_predictions_tie_goes_to_boosted_model(spark):
    swapped = [(i, d, y, e, h) for i, d, y, h, e in PREDICTIONS]
    df = spark.createDataFrame(swapped, PRED_SCHEMA)
    w = E.blend_weights(df)
    assert _rows(w.select("w_hgb", "w_enet"), ["w_hgb"]) == [(1.0, 0.0)]
    preds = E.predictions_table(df, ["id"], w)
    g = {r["modelo"]: r["rank"] for r in E.metrics_global(preds).collect()}
    assert g == {"HGB": 1, "Ensemble": 2, "ElasticNet": 3}
    choice = E.best_model(E.metrics_global(preds), w).first()
    assert choice["saved_model"] == "HGB"


def test_r2_edge_cases(spark):
    rows = [(0, D(2024, 1, 1), 5.0, 5.0, 4.0), (0, D(2024, 2, 1), 5.0, 5.0, 6.0)]
    def r2s(data):
        preds = E.predictions_table(spark.createDataFrame(data, PRED_SCHEMA), ["id"])
        return {r["modelo"]: r["r2"] for r in E.metrics_global(preds).collect()}

    g = r2s(rows)
    assert g["HGB"] == 1.0 and g["ElasticNet"] == 0.0
    one = r2s(rows[:1])
    assert one["HGB"] is None


def test_imputation_then_robust_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    stats = robust_stats(df, ["x"]).first()
    assert stats["median"] == 2.5
    clean = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    s = robust_stats(clean, ["x"]).first()
    assert (s["median"], s["q25"], s["q75"], s["scale"]) == (2.5, 1.75, 4.75, 3.0)
    consts = ScalingConstants.from_stats([s], ["x"])
    z = consts.transformer().transform(spark.createDataFrame([(10.0,), (None,)], "x double"))
    assert [r["_z0"] for r in z.collect()] == [2.5, 0.0]
    flat = robust_stats(spark.createDataFrame([(5.0,)] * 3, "x double"), ["x"]).first()
    assert flat["scale"] == 1.0
    later = ScalingConstants.from_stats([flat], ["x"]).transformer().transform(spark.createDataFrame([(7.0,)], "x double"))
    assert later.first()["_z0"] == 2.0


def test_unparseable_panel_date_fails(spark):
    df = spark.createDataFrame([(1, "2024-13-45", "U1", 1.0, 1.0)], "line_no long, date string, unidade string, preco double, area_m2 double")
    with pytest.raises(Exception, match="unparseable date"):
        load_unit_panel(df).collect()


def test_panel_schema_errors(spark):
    from quadra.sources.unit_panel import PanelSchemaError

    base = spark.createDataFrame([(1, "2024-01-01", "U1", 1.0, 1.0)], "line_no long, date string, unidade string, preco double, area_m2 double")
    with pytest.raises(PanelSchemaError, match="date"):
        load_unit_panel(base.drop("date"))
    with pytest.raises(PanelSchemaError, match="id"):
        load_unit_panel(base.drop("unidade"))
    with pytest.raises(PanelSchemaError, match="preco"):
        load_unit_panel(base.drop("area_m2"))


def test_cutoff_does_not_depend_on_time_zones(spark):
    df = spark.createDataFrame(GAP_PANEL, "id int, date date, preco_m2 double")
    complete = FT.complete_rows(FT.add_lags_rolling(df, "id", ["date"], ["preco_m2"]))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        cut = SP.check_sides(SP.time_cutoff(complete, 0.6))
        shown = complete.limit(1).select(SP.cutoff_column(cut["cutoff_us"]).alias("c")).first()["c"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert cut["cutoff"] == shown == dt.datetime(2024, 5, 13, 9, 36)


def test_json_documents_flatten_and_set_aside(spark, tmp_path):
    from quadra.plans.json_jobs import scan_documents

    # Made-up exports: an object, an array, and texts that are no listings.
    advert = {"finalidade": "Venda", "bairro": "Centro", "preco": "200", "area_m2": 2, "ano": 2024, "mes": 5}
    nested = {**advert, "preco": 400, "Preco": 1, "condominio": {"preco": 9, "taxas": {"luz": 3}}, "fotos": ["a", "b"]}
    texts = [
        json.dumps(advert, indent=2),
        json.dumps([nested, nested], indent=1).replace("\n", "\r\n"),
        "[]",
        json.dumps([advert, 1]),
        json.dumps([advert, "{}"]),
        json.dumps([advert, None]),
        json.dumps(advert) + json.dumps(advert),
        json.dumps([advert])[:-1],
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, content string")
    panel = scan_documents(spark, docs, str(tmp_path)).collect()
    assert [(str(r.date), r.id, round(r.preco_m2, 6)) for r in panel] == [("2024-05-01", 0, round(500 / 3, 6))]
    assert sorted(r.doc_id for r in spark.read.parquet(f"{tmp_path}/rejects").collect()) == [3, 4, 5, 6, 7, 8, 9]
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = spark.read.parquet(f"{tmp_path}/listings").where("`condominio.preco` = 9").collect()
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert [(r["condominio.taxas.luz"], r["Preco"], r["fotos"]) for r in rows] == [(3, 1, ["a", "b"])] * 2
