"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes the session and the folder; the result columns that
digest texts, ids or files let two runs be compared without moving the data.
Vocabularies come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.llm.bpe import encode_documents
from quadra.llm.centroids import cluster_vectors
from quadra.llm.fingerprints import fingerprint_edits
from quadra.llm.importance import importance_draw
from quadra.llm.packing import pack_documents
from quadra.llm.repeats import remove_repeats
from quadra.llm.rule_forest import judge_documents
from quadra.llm.set_join import similar_documents
from quadra.llm.sharding import write_shards
from quadra.llm.token_files import token_file_round_trip
from quadra.llm.tokens import tokenizer_file
from quadra.llm.toxicity import held_out, toxicity, train_toxicity
from quadra.llm.vectors import vector_groups
from quadra.llm.warc import read_records, write_archives
from quadra.runtime import fresh_output_dir
from quadra.sources.tables import read_table


def encode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes every document, decodes the ids, and digests both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = encode_documents(read_table(spark, tables_dir, "documents"), ranks, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every document into training windows of at most 1024 tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    length = (F.octet_length("tokens") / 4).cast("long")
    return packed.select(
        "doc_id",
        "start",
        length.alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_group",
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus to token files and reads each document back from them."""
    docs = token_file_round_trip(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    n_tokens = (F.octet_length("tokens") / 4).cast("long")
    return docs.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a model trained on the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = docs.select("doc_id", toxicity(train_toxicity(docs, labels), F.col("text")).alias("found"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.offences",
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus to 16 shards in random order and reads every document's place back."""
    folder = fresh_output_dir(spark, "shards")
    rows = write_shards(read_table(spark, tables_dir, "documents"), folder)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return rows.select(
        F.col("id").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every document and an edited copy of it, and compares them with their neighbours."""
    prints = fingerprint_edits(read_table(spark, tables_dir, "documents"))
    return prints.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).drop("edited")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to WARC archives and reads all records back through the index."""
    folder = fresh_output_dir(spark, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = read_records(write_archives(read_table(spark, tables_dir, "pages"), folder, date), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links every embedding with those of its label at a cosine of 0.98 or more; one of each group is kept."""
    groups = vector_groups(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes from every document the passages of 50 bytes or more that an earlier one has."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256")
    )


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups documents that share three quarters of their five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters every embedding around 40 centroids in five rounds, and digests each final centroid."""
    clusters = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clusters.withColumn("centroid_sha256", F.sha2(components.cast("binary"), 256)).drop("centroid")


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighs every document by its likeness to the benchmark texts and draws a tenth of them."""
    return importance_draw(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
