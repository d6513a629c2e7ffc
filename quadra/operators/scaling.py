"""Median imputation and robust scaling fitted on training rows.

MLlib's ``Imputer`` and ``RobustScaler`` use approximate quantiles without
interpolation, so the exact constants (linear-interpolated quantiles) are
computed here with distributed histogram refinement and then frozen into a
``SQLTransformer`` that saves and loads with the model like any stock stage.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.operators.quantiles import exact_quantiles

QUANTILES = [0.25, 0.5, 0.75]


def robust_stats(
    train: DataFrame, features: list[str], approx: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """``(feature, median, q25, q75, scale)`` of each feature over the training rows.

    Missing values are first filled with the feature's median, as the
    imputer does before the scaler sees them.  ``scale = q75 - q25``, or 1 when
    that range is zero.  ``approx=True`` uses the mergeable quantile sketch of
    ``percentile_approx`` (values that occur in the data, rank error
    1/accuracy) for training sets too large for exact quantiles.
    Exact quantiles come from ``exact_quantiles`` (histogram refinement, no
    unbounded buffer).
    """

    def quantiles(cols: dict) -> dict:
        if approx:
            row = train.agg(
                *[F.percentile_approx(c, QUANTILES, accuracy).alias(n) for n, c in cols.items()]
            ).first()
            return {n: row[n] for n in cols}
        return exact_quantiles(train, cols, QUANTILES)

    nulls = train.agg(*[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in features]).first()
    first = quantiles({f: F.col(f) for f in features})
    with_nulls = [f for f in features if nulls[f]]
    if with_nulls:
        medians = {f: first[f][1] for f in with_nulls}
        second = quantiles({f: F.coalesce(F.col(f), F.lit(medians[f])) for f in with_nulls})
    wide_values = []
    for f in features:
        q = first[f]
        if f in with_nulls:
            q = [second[f][0], medians[f], second[f][2]]
        q25, med, q75 = (float(v) if v is not None else None for v in (q[0], q[1], q[2]))
        rng = None if q25 is None or q75 is None else q75 - q25
        scale = 1.0 if rng is None or rng == 0 else rng
        wide_values.append((f, med, q25, q75, scale))
    spark = train.sparkSession
    return spark.createDataFrame(
        wide_values, "feature string, median double, q25 double, q75 double, scale double"
    )


def medians(train: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, median)``: exact training median of each feature (mean of the two middle values)."""
    got = exact_quantiles(train, features, [0.5])
    return train.sparkSession.createDataFrame(
        [(f, got[f][0]) for f in features], "feature string, median double"
    )


def _lit(v: float) -> str:
    return f"CAST('{float(v)!r}' AS DOUBLE)"


class ScalingConstants:
    """Frozen imputation and scaling constants of an ordered feature list."""

    def __init__(self, features: list[str], median: dict, scale: dict):
        self.features = list(features)
        self.median = {f: float(median[f]) for f in features}
        self.scale = {f: float(scale[f]) for f in features}

    @classmethod
    def from_stats(cls, stats_rows: list, features: list[str]) -> "ScalingConstants":
        by = {r["feature"]: r for r in stats_rows}
        return cls(features, {f: by[f]["median"] for f in features}, {f: by[f]["scale"] for f in features})

    def z_columns(self) -> list[str]:
        return [f"_z{i}" for i in range(len(self.features))]

    def z_expr(self, f: str):
        m, s = self.median[f], self.scale[f]
        return (F.coalesce(F.col(f), F.lit(m)) - F.lit(m)) / F.lit(s)

    def z_array(self):
        """The scaled features as one ``array<double>`` column, in feature order."""
        return F.array(*[self.z_expr(f) for f in self.features])

    def transformer(self) -> SQLTransformer:
        """A saveable stage adding ``_z0.._zN``: fill NULL with the median, centre, divide by the scale."""
        parts = [
            f"(coalesce(`{f}`, {_lit(self.median[f])}) - {_lit(self.median[f])}) / {_lit(self.scale[f])} AS `{z}`"
            for f, z in zip(self.features, self.z_columns())
        ]
        return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")

    def assembler(self, output: str = "features") -> VectorAssembler:
        return VectorAssembler(inputCols=self.z_columns(), outputCol=output, handleInvalid="keep")
