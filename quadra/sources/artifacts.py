"""Model and model-spec sinks.

The winning model is saved with MLlib persistence (``PipelineModel``), which
any Spark session can load; the spec is one JSON record beside it.
"""

from __future__ import annotations

import platform
import sys
from datetime import datetime, timezone

import pyspark
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRIC_FIELDS = ["mape_pct", "mae", "rmse", "r2"]

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("model_file", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("target", T.StringType()),
        T.StructField(
            "metrics", T.StructType([T.StructField(m, T.DoubleType()) for m in METRIC_FIELDS])
        ),
        T.StructField(
            "candidates",
            T.ArrayType(
                T.StructType(
                    [T.StructField("modelo", T.StringType())]
                    + [T.StructField(m, T.DoubleType()) for m in METRIC_FIELDS]
                )
            ),
        ),
        T.StructField(
            "environment",
            T.StructType(
                [
                    T.StructField("python_version", T.StringType()),
                    T.StructField("platform", T.StringType()),
                    T.StructField("spark_version", T.StringType()),
                    T.StructField("created_at_utc", T.StringType()),
                ]
            ),
        ),
        T.StructField("chosen_global", T.StringType()),
        T.StructField(
            "ensemble_weights",
            T.StructType([T.StructField("HGB", T.DoubleType()), T.StructField("ElasticNet", T.DoubleType())]),
        ),
    ]
)


def model_path(artifacts_dir: str, name: str) -> str:
    return f"{artifacts_dir}/models/panel_best_model_{name}"


def spec_path(artifacts_dir: str) -> str:
    return f"{artifacts_dir}/specs/model_spec_panel.json"


def save_model(model: PipelineModel, artifacts_dir: str, name: str) -> str:
    path = model_path(artifacts_dir, name)
    model.write().overwrite().save(path)
    return path


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """The saved model, read in ``spark`` (by default the active session)."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def spec_record(
    global_metrics: DataFrame,
    choice: DataFrame,
    features: list[str],
    model_file: str,
    target: str = "preco_m2",
    source: str = "panel_training_script",
) -> DataFrame:
    """One-row spec DataFrame built from the run's metrics (3 rows) and its model choice (1 row)."""
    metric_struct = [F.col(m).cast("double").alias(m) for m in METRIC_FIELDS]
    candidates = global_metrics.agg(
        F.transform(
            F.sort_array(
                F.collect_list(F.struct(F.col("rank"), F.struct(F.col("modelo"), *metric_struct).alias("m")))
            ),
            lambda x: x.getField("m"),
        ).alias("candidates")
    )
    env = F.struct(
        F.lit(sys.version.split()[0]).alias("python_version"),
        F.lit(platform.platform()).alias("platform"),
        F.lit(pyspark.__version__).alias("spark_version"),
        F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("created_at_utc"),
    )
    return choice.crossJoin(candidates).select(
        F.lit(model_file).alias("model_file"),
        F.col("saved_model").alias("model_name"),
        F.lit(source).alias("source"),
        F.array(*[F.lit(f) for f in features]).cast("array<string>").alias("features"),
        F.lit(target).alias("target"),
        F.struct(*metric_struct).alias("metrics"),
        "candidates",
        env.alias("environment"),
        "chosen_global",
        F.struct(F.col("w_hgb").alias("HGB"), F.col("w_enet").alias("ElasticNet")).alias("ensemble_weights"),
    )


def write_spec(spec: DataFrame, artifacts_dir: str) -> str:
    """Write the spec as one JSON record (replacing an earlier one); returns its folder."""
    path = spec_path(artifacts_dir)
    spec.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_spec(spark: SparkSession, artifacts_dir: str) -> DataFrame:
    return spark.read.schema(SPEC_SCHEMA).json(spec_path(artifacts_dir))
