"""Files are read back by many tasks, and toxicity is found in documents that training never saw."""

import random

import pytest
from pyspark.sql import functions as F

from quadra.llm import warc
from quadra.llm.queries import quality_verdicts, target_like_documents, toxicity_scores, vector_clusters
from quadra.llm.token_files import read_token_files, write_token_files
from quadra.llm.tokens import tokenizer_file
from tests.conftest import data_root


def _tasks_with_rows(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_token_files_are_read_side_by_side(spark, workdir):
    docs = spark.createDataFrame([(i, "one two three " * i) for i in range(60)], "doc_id long, text string")
    files = write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), f"file://{workdir}/tokens", partitions=6)
    assert files.count() > 3
    assert _tasks_with_rows(read_token_files(files, f"file://{workdir}/tokens")) == files.count()


def test_archives_are_read_side_by_side(spark, workdir, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 4_000)
    rnd = random.Random(1)
    pages = [(i, f"http://example.org/{i}", "".join(rnd.choices("abcdefgh ", k=1500))) for i in range(60)]
    index = warc.write_archives(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"file://{workdir}/warc", "2024-01-01T00:00:00Z"
    )
    found = warc.read_records(index, f"file://{workdir}/warc")
    assert _tasks_with_rows(found) > 4
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in found.collect()) == [(i, t) for i, _, t in pages]


def test_unseen_toxic_documents_are_found(spark):
    tables = f"{data_root()}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    unseen = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in unseen.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] >= 0.9 and rates[0] <= 0.02


@pytest.mark.parametrize("query", [vector_clusters, target_like_documents, quality_verdicts])
def test_queries_return_a_row_for_each_input_row(spark, odd_dir, query):
    table, key = ("embeddings", "vec_id") if query is vector_clusters else ("documents", "doc_id")
    rows = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    if table == "embeddings":
        rows = rows.where("size(embedding) = 64 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")
    found = query(spark, odd_dir)
    assert found.select(key).exceptAll(rows.select(key)).isEmpty() and found.count() == rows.count()
