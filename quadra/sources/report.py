"""Evaluation report sink: predictions and three metric tables as four datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_DATASETS = ["predictions", "metrics_global", "metrics_by_id", "metrics_by_month"]


def write_report(
    spark: SparkSession, output_dir: str, datasets: dict[str, DataFrame], fmt: str = "parquet"
) -> DataFrame:
    """Write each dataset to ``<output_dir>/<name>`` (replacing earlier output).

    Returns ``(dataset, n_rows)`` counted from what was written.
    """
    counts = []
    for name, df in datasets.items():
        path = f"{output_dir}/{name}"
        df.write.mode("overwrite").format(fmt).save(path)
        back = spark.read.format(fmt).load(path)
        counts.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


def read_report(spark: SparkSession, output_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(f"{output_dir}/{name}")
