"""From built panels to training, and names and lines that files must not change."""

import os

from pyspark.sql import functions as F

from quadra.operators.features import add_lags_rolling, add_lags_rolling_chunked
from quadra.plans import listing_jobs, model_jobs, stream_jobs
from quadra.plans.forecast_jobs import ranked_id_errors_job
from quadra.sources.json_listings import classify_lines, read_json_listings


def test_built_panel_trains_from_its_folder_and_as_it_is(spark, mid_dir, workdir):
    panel = listing_jobs.build_panel_job(spark, f"{mid_dir}/listings.parquet", f"{workdir}/built")
    rounds = {"gbt_rounds": 2, "bad_labels": "set_aside"}
    one = model_jobs.train_panel_job(spark, f"{workdir}/built/panel", f"{workdir}/one", **rounds)
    two = model_jobs.train_panel_job(spark, panel.withColumn("cidade", F.lit("x")), f"{workdir}/two", **rounds)
    assert one.predictions.count() == two.predictions.count() > 0


def test_json_lines_are_told_by_content(spark, workdir):
    path = os.path.join(workdir, "feed.json")
    with open(path, "w") as f:
        f.write("".join(f'{{"bairro": "b{i}", "geo": {{"uf": "SP"}}}}\n' for i in range(5)))
    found = read_json_listings(spark, path, sep=".")
    assert found.count() == 5 and "geo.uf" in found.columns


def test_lines_that_close_their_wrapper_are_rejected(spark):
    # Broken lines, made up for the test.
    lines = {
        '{"bairro":"a"}}': "not_json",
        '{"bairro":"a"}} junk': "not_json",
        '{"bairro":"a"},"w":1': "not_json",
        '{"preco":NaN}': "not_json",
        " ": "empty",
        "[1]": "not_object",
        '{"bairro":"a"}': None,
    }
    df = spark.createDataFrame([(k,) for k in lines], "payload string")
    assert {r.payload: r.reason for r in classify_lines(df).select("payload", "reason").collect()} == lines


def test_lags_of_rows_without_an_id_agree(spark):
    rows = [(None, i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "id int, date int, preco_m2 double")
    plain = add_lags_rolling(df, "id", ["date"], ["preco_m2"])
    chunked = add_lags_rolling_chunked(df, "id", ["date"], ["preco_m2"], chunk_rows=3)
    assert sorted(plain.collect(), key=lambda r: r.date) == sorted(chunked.collect(), key=lambda r: r.date)


def test_ranks_are_long(spark, small_dir):
    assert dict(ranked_id_errors_job(spark, small_dir).dtypes)["rank"] == "bigint"


def test_streaming_job_goes_on_with_new_part_files(spark, small_dir, workdir):
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    target = f"{workdir}/tables/listings.parquet"
    for half in (0, 1):
        listings.where(F.pmod("listing_id", F.lit(2)) == half).repartition(3).write.mode("append").parquet(target)
        got = stream_jobs.streaming_sale_panel_job(spark, f"{workdir}/tables", f"{workdir}/state")
        want = listing_jobs.sale_panel_job(spark, f"{workdir}/tables")
        assert got.select("date", "id").exceptAll(want.select("date", "id")).count() == 0
        assert got.count() == want.count()
