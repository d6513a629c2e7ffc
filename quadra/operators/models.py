"""Price-per-m² regressors on the log scale, as saveable MLlib pipelines.

Both models learn ``log1p(preco_m2)`` from the robust-scaled features and
predict ``expm1`` of their output.  A fitted model is a stock
``PipelineModel``: impute+scale (``SQLTransformer``) -> ``VectorAssembler`` ->
regressor -> back-transform (``SQLTransformer``), so it reloads anywhere
without this package and scores rows that carry no label.

Elastic net.  The objective is
``mean((y - a - w.z)^2)/2 + alpha*l1_ratio*|w|_1 + alpha*(1-l1_ratio)/2*|w|_2^2``.
MLlib scales the label by its standard deviation sigma before applying the
penalty, so with ``standardization=False`` the same minimiser is reached with
``regParam = alpha*l1_ratio + alpha*(1-l1_ratio)*sigma`` and
``elasticNetParam = alpha*l1_ratio / regParam``.  The "normal" solver
aggregates the Gram matrix in one distributed pass and solves the small
problem on the driver (OWL-QN when the L1 term is on).

Boosted trees.  MLlib fits each tree to twice the residual under squared
loss, so a step size of half the nominal learning rate gives the same update.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.operators.scaling import ScalingConstants

LABEL = "_label"
FEATURES_VEC = "_features"

# Elastic-net penalty of the log-price model (alpha, l1_ratio).
ENET_ALPHA = 0.01
ENET_L1_RATIO = 0.2
ENET_MAX_ITER = 8000

# Boosted trees: learning rate 0.08, at most 400 rounds, leaves of at least 20 rows, seed 42.
GBT_LEARNING_RATE = 0.08
GBT_MAX_ROUNDS = 400
GBT_MIN_LEAF = 20
GBT_SEED = 42
GBT_MAX_DEPTH = 5
GBT_MAX_BINS = 255
# Share of training rows held out when early stopping is on.
GBT_VALIDATION_FRACTION = 0.1
# Patience rule of early stopping: stop once 10 rounds in a row fail to
# improve on the loss 10 rounds earlier by more than 1e-7.
PATIENCE = 10
PATIENCE_TOL = 1e-7


class LabelRangeError(ValueError):
    """Raised when a label cannot be log-transformed (at or below -1)."""


def with_log_label(df: DataFrame, target: str = "preco_m2") -> DataFrame:
    return df.withColumn(LABEL, F.log1p(F.col(target)))


def enet_params(sigma: float, alpha: float = ENET_ALPHA, l1_ratio: float = ENET_L1_RATIO) -> tuple[float, float]:
    """MLlib ``(regParam, elasticNetParam)`` reaching the plain elastic-net minimiser."""
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * sigma
    return reg, (alpha * l1_ratio / reg if reg > 0 else 0.0)


def back_transform(pred_col: str, out_col: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, expm1(`{pred_col}`) AS `{out_col}` FROM __THIS__")


def prepare(df: DataFrame, consts: ScalingConstants) -> DataFrame:
    return consts.assembler(FEATURES_VEC).transform(consts.transformer().transform(df))


def fit_elastic_net(
    train_vec: DataFrame,
    sigma: float,
    alpha: float = ENET_ALPHA,
    l1_ratio: float = ENET_L1_RATIO,
    max_iter: int = ENET_MAX_ITER,
    tol: float = 1e-12,
    pred_col: str = "_log_enet",
):
    """Fit the log-price elastic net on prepared training rows (``_features``, ``_label``)."""
    reg, mix = enet_params(sigma, alpha, l1_ratio)
    lr = LinearRegression(
        featuresCol=FEATURES_VEC,
        labelCol=LABEL,
        predictionCol=pred_col,
        regParam=reg,
        elasticNetParam=mix,
        standardization=False,
        fitIntercept=True,
        solver="normal",
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(train_vec)


def validation_flag(keys: list[str], seed: int = GBT_SEED, fraction: float = GBT_VALIDATION_FRACTION):
    """Deterministic hold-out flag from a hash of the row keys (independent of partitioning)."""
    buckets = 1000
    h = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(buckets))
    return h < F.lit(int(round(fraction * buckets)))


def stop_round(fit_part: DataFrame, hold_part: DataFrame, hold_losses: list[float]) -> int | None:
    """Round at which the patience rule ends a fit, from the held-out loss of each round; None if it never does."""
    base = hold_part.crossJoin(
        F.broadcast(fit_part.agg(F.avg(LABEL).alias("_m")))
    ).agg(F.avg(F.pow(F.col(LABEL) - F.col("_m"), 2)).alias("l")).first()["l"]
    losses = [float(base)] + [float(v) for v in hold_losses]
    for i in range(PATIENCE, len(losses)):
        ref = losses[i - PATIENCE]
        if all(losses[j] >= ref - PATIENCE_TOL for j in range(i - PATIENCE + 1, i + 1)):
            return i
    return None


def first_trees(model: GBTRegressionModel, n: int) -> GBTRegressionModel:
    """The boosted model as it was after ``n`` rounds."""
    own = model._java_obj
    gateway = SparkSession.active().sparkContext._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(gateway.jvm.double, n)
    all_trees, all_weights = own.trees(), own.treeWeights()
    for i in range(n):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    cut = regression.GBTRegressionModel(own.uid(), trees, weights, own.numFeatures())
    return model._copyValues(GBTRegressionModel(cut))


def fit_gbt(
    train_vec: DataFrame,
    rounds: int = GBT_MAX_ROUNDS,
    learning_rate: float = GBT_LEARNING_RATE,
    min_leaf: int = GBT_MIN_LEAF,
    max_depth: int = GBT_MAX_DEPTH,
    seed: int = GBT_SEED,
    validation_col: str | None = None,
    pred_col: str = "_log_hgb",
):
    """Fit squared-loss boosted trees on prepared rows.

    With ``validation_col`` its rows are held out, and the trees up to the stop
    round of the patience rule are kept.
    """
    gbt = GBTRegressor(
        featuresCol=FEATURES_VEC,
        labelCol=LABEL,
        predictionCol=pred_col,
        maxIter=rounds,
        stepSize=learning_rate / 2.0,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        maxBins=GBT_MAX_BINS,
        seed=seed,
        lossType="squared",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        checkpointInterval=10,
    )
    if validation_col is None:
        return gbt.fit(train_vec)
    fit_part, hold_part = train_vec.filter(~F.col(validation_col)), train_vec.filter(validation_col)
    model = gbt.fit(fit_part)
    if hold_part.isEmpty():
        return model
    stop = stop_round(fit_part, hold_part, model.evaluateEachIteration(hold_part, "squared"))
    return model if stop is None else first_trees(model, stop)


def scoring_model(consts: ScalingConstants, fitted, out_col: str = "y_pred") -> PipelineModel:
    """Self-contained model: impute+scale -> assemble -> regressor -> expm1 into ``out_col``."""
    return PipelineModel(
        stages=[
            consts.transformer(),
            consts.assembler(FEATURES_VEC),
            fitted,
            back_transform(fitted.getPredictionCol(), out_col),
        ]
    )


def label_sigma(train: DataFrame) -> float:
    """Population standard deviation of the log label over the training rows."""
    v = train.agg(F.stddev_pop(LABEL).alias("s")).first()["s"]
    return float(v or 0.0)
