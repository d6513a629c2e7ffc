"""Shared pieces of the streaming jobs: file-stream sources and sums kept by batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadra.sources.tables import table_path


def parquet_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob`` as they appear.

    The schema is taken from the files already there (a metadata read), so
    the stream never infers types from data.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` of a folder, stored as one file or as a folder of part files."""
    path = table_path(tables_dir, name)
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").first()
    if parts is not None and not parts["path"].rstrip("/").endswith(f"/{name}.parquet"):
        return parquet_stream(spark, path)
    return parquet_stream(spark, tables_dir, f"{name}.parquet")


def run_sums_stream(
    rows: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    sums_dir: str,
    checkpoint_dir: str,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Stores the additive sums that ``summarise`` gives for each batch of a stream.

    A batch writes its own groups only, to a new folder, and then a line that
    says so: readers see it whole or not at all.  A batch that runs again after
    a crash adds another such line, and ``read_sums`` takes one of each batch.
    Progress lives in ``checkpoint_dir``.  With ``until_caught_up`` the query
    processes what is available and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"{batch_id}-{uuid.uuid4().hex}"
        summarise(batch).write.parquet(f"{sums_dir}/parts/{part}")
        line = batch.sparkSession.createDataFrame([(batch_id, part)], "batch long, part string")
        line.coalesce(1).write.mode("append").parquet(f"{sums_dir}/written")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def read_sums(spark: SparkSession, sums_dir: str, keys: list[str]) -> DataFrame:
    """The sums of all batches written so far, by ``keys``."""
    written = spark.read.parquet(f"{sums_dir}/written").groupBy("batch").agg(F.min("part").alias("part"))
    parts = spark.read.parquet(*[f"{sums_dir}/parts/{r.part}" for r in written.collect()])
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])
