"""The corpus pipeline: what each stage drops or cuts, and a whole run over tables."""

import corpus_pipeline
from quadra.llm.repeats import kept_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_cut_characters_go_and_others_stay(spark):
    raw = [("é�ab".encode(),), ("é".encode()[:1] + "x�".encode(),), (None,)]
    found = spark.createDataFrame(raw, "kept binary").select(kept_text("kept").alias("t")).collect()
    assert [r.t for r in found] == ["é�ab", "x�", None]


def test_repeated_passages_are_cut(spark):
    passage = "these words stand in both of the documents, one after the other, word for word. "
    rows = [(1, "First. " + passage, "en", "a", 0), (2, "Second. " + passage + "� end", "en", "a", 0), (None, None, None, None, None)]
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert found[1].text == rows[0][1] and found[None].text is None
    assert found[2].text == "Second� end" and found[2].n_chars == 11


def test_whole_run(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = found.select("doc_id").distinct()
    assert kept.exceptAll(docs.select("doc_id").distinct()).isEmpty()
    assert docs.count() / 2 < kept.count() < docs.count()
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), odd_dir).isEmpty()
