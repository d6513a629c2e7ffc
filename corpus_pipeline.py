"""Prepares a corpus for training: drops toxic documents and near copies, cuts repeated passages, packs the rest.

``run(spark, folder)`` reads the tables ``documents`` and ``labels`` of a folder
and returns the training windows.  Each stage takes the documents that the one
before it left; all but the last return them with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.llm.packing import pack_documents
from quadra.llm.repeats import kept_text, remove_repeats
from quadra.llm.set_join import similar_documents
from quadra.llm.tokens import tokenizer_file
from quadra.llm.toxicity import toxicity, train_toxicity
from quadra.runtime import materialize
from quadra.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5; the model learns from ``labels``.  Texts without words stay."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(model, F.col("text"))["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.  Texts without words all stay.

    Rows are told apart by a key of their own, so ids may be null (they count
    as the largest) or repeated: one row of a group stays all the same.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))
    groups = similar_documents(rows, id_col="key", text_col="row.text").select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("key"))
    least = rows.select("key", order.alias("order")).join(groups, "key").groupBy("component_id").agg(F.min("order").alias("least"))
    return rows.join(materialize(least.select("least.key")), "key", "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier one has; characters cut in two go."""
    cut = remove_repeats(docs)
    text = F.when(F.col("cut.n_removed") > 0, kept_text(F.col("cut.kept"))).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select([changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training windows of at most 1024 tokens, a row for each piece of a document in one."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
