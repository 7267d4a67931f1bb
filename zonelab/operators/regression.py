"""Regression models of ``trip_count`` per cell, hour, weekday and month, and evaluation metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.demand import DEMAND_KEYS
from zonelab.operators.quantiles import grouped_quantiles
from zonelab.runtime import create_literal_df, materialize, materialize_with_metrics
from zonelab.sources.versions import resolve_current_path, replace_folder
from zonelab.vocabulary import SEED

LABEL = "trip_count"
CALENDAR_FEATURES = ("pickup_hour", "pickup_dow", "pickup_month")
PLACE_FEATURES = ("lat_bucket", "lon_bucket")
FEATURES = (*CALENDAR_FEATURES, *PLACE_FEATURES)

# Feature display names used in reports.
FEATURE_NAMES = {
    "pickup_hour": "Hour",
    "pickup_dow": "Day of week",
    "pickup_month": "Month",
    "lat_bucket": "Latitude",
    "lon_bucket": "Longitude",
}

ERROR_FIGURES = (
    "mean_absolute_error",
    "mean_squared_error",
    "mean_squared_log_error",
    "median_absolute_error",
    "r2_score",
    "explained_variance",
)

# More bins than the grid has rows or columns, so that trees can split between any two cells.
TREE_BINS = 128

# Subsampling is per partition, so the partition count affects the model just as the seed does. The
# grid and the calendar bound the demand table at five million rows, regardless of trip volume.
BOOSTING_PARTITIONS = 4


def split_demand(
    demand: DataFrame, eval_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Materialize the demand for reuse and flag a random holdout set with ``is_eval``.

    The split hashes each row's key, so it is deterministic across partitionings and task retries.
    The row with the highest hash value is never held out, so at least one training row remains.
    """
    hash_expr = f"pmod(xxhash64({seed}, {', '.join(DEMAND_KEYS)}), {2**32}) / {2**32}"
    df, metrics = materialize_with_metrics(demand, highest=f"nvl(max({hash_expr}), 0)")
    return df.withColumn(
        "is_eval", F.expr(hash_expr) < min(eval_fraction, metrics["highest"])
    )


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows that are not in the holdout set."""
    return split_df.where(~F.col("is_eval"))


def _elastic_net(train: DataFrame, l1: float, l2: float) -> LinearRegression:
    """Build an estimator that minimizes ``MSE / 2 + l1 * sum(|w|) + l2 * sum(w * w)``.

    The weights ``w`` apply to features scaled to unit standard deviation.
    """
    # MLlib halves the L2 penalty and divides it by the label's standard deviation.
    ridge = 2 * l2 * train.agg(F.stddev_pop(LABEL)).first()[0]
    penalty = l1 + ridge
    return LinearRegression(
        labelCol=LABEL,
        regParam=penalty,
        elasticNetParam=l1 / penalty if penalty else 0.0,
        solver="normal",
    )


def _assemble(*columns: str) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def fit_linear(train: DataFrame, l1: float = 0.1, l2: float = 0.1) -> PipelineModel:
    """Fit an elastic net model that treats all five features as numeric."""
    return Pipeline(stages=[_assemble(*FEATURES), _elastic_net(train, l1, l2)]).fit(
        train
    )


def fit_linear_onehot(
    train: DataFrame, l1: float = 0.1, l2: float = 0.1
) -> PipelineModel:
    """Fit an elastic net model with one-hot encoded hour, weekday and month.

    Categories not seen in training contribute nothing to the prediction.
    """
    onehot_cols = [f"{name}_indicators" for name in CALENDAR_FEATURES]
    encoder = OneHotEncoder(
        inputCols=list(CALENDAR_FEATURES), outputCols=onehot_cols, handleInvalid="keep"
    )
    stages = [
        encoder,
        _assemble(*onehot_cols, *PLACE_FEATURES),
        _elastic_net(train, l1, l2),
    ]
    return Pipeline(stages=stages).fit(train)


def fit_boosted(
    train: DataFrame,
    trees: int = 50,
    learning_rate: float = 0.1,
    subsample: float = 0.8,
    depth: int = 5,
    seed: int = SEED,
    partitions: int = BOOSTING_PARTITIONS,
) -> PipelineModel:
    """Fit stochastic gradient-boosted regression trees (Friedman, 2002) with squared error loss.

    The same rows and arguments produce the same model regardless of cluster or input partitioning.
    """
    gbt = GBTRegressor(
        labelCol=LABEL,
        maxIter=trees,
        stepSize=learning_rate,
        subsamplingRate=subsample,
        maxDepth=depth,
        maxBins=TREE_BINS,
        seed=seed,
    )
    # Subsampling depends on row position, so a fixed order makes fits reproducible and retry-safe.
    sorted_df = train.repartition(partitions, *FEATURES).sortWithinPartitions(*FEATURES)
    return Pipeline(stages=[_assemble(*FEATURES), gbt]).fit(materialize(sorted_df))


def save_model(
    model: PipelineModel, split_df: DataFrame, folder: str, name: str
) -> PipelineModel:
    """Save a model and its train/eval split under ``name``, and return the reloaded model.

    An existing model with that name is replaced only after both writes complete.
    """

    def write_artifacts(path: str) -> None:
        model.save(path)
        split_df.write.parquet(f"{path}/split")

    replace_folder(split_df.sparkSession, f"{folder}/models/{name}", write_artifacts)
    return load_model(folder, name)


def load_model(folder: str, name: str) -> PipelineModel:
    """Load the model saved under ``name``."""
    return PipelineModel.load(
        resolve_current_path(SparkSession.active(), f"{folder}/models/{name}")
    )


def load_split(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load the demand snapshot saved with a model. ``is_eval`` rows were excluded from training."""
    return spark.read.parquet(
        resolve_current_path(spark, f"{folder}/models/{name}") + "/split"
    )


def predict(
    model: PipelineModel | None, df: DataFrame, name: str = "prediction"
) -> DataFrame:
    """Add the model's predictions as column ``name``.

    The prediction is null if any feature is null or non-finite. An existing column with that name
    is overwritten, and all other columns are unchanged. The result is empty if ``model`` is
    ``None``, meaning there was no training data.
    """
    if model is None:
        return df.limit(0).withColumn(name, F.lit(None).cast("double"))
    all_finite = " AND ".join(f"abs({feature}) < double('inf')" for feature in FEATURES)
    inputs = df.selectExpr(
        "struct(*) AS given",
        f"{all_finite} AS complete",
        *(f"if({all_finite}, {feature}, 0) AS {feature}" for feature in FEATURES),
    )
    scored = F.col("given").withField(
        name, F.when(F.col("complete"), F.col("prediction"))
    )
    return model.transform(inputs).select(scored.alias("scored")).select("scored.*")


def regression_scores(
    predictions: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the row count ``n``, R squared, MAE, MSE and any ``extra_aggs`` per group.

    R squared is null if the label is constant.
    """
    error = F.col("prediction") - F.col(LABEL)
    mse = F.avg(error * error)
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        _fraction_explained(mse).alias("r2_score"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        mse.alias("mean_squared_error"),
        *extra_aggs,
    )


def error_figures(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the six ``ERROR_FIGURES`` metrics per group from materialized predictions.

    The log error clips negative predictions to zero. The median is exact. Explained variance is
    R squared ignoring bias; both are null if the label is constant.
    """
    log_error = F.log1p(LABEL) - F.log1p(F.greatest("prediction", F.lit(0.0)))
    scores = regression_scores(
        predictions,
        group_cols,
        F.avg(log_error * log_error).alias("mean_squared_log_error"),
        _fraction_explained(F.var_pop(F.col(LABEL) - F.col("prediction"))).alias(
            "explained_variance"
        ),
    )
    probs = {"median_absolute_error": 0.5}
    medians = grouped_quantiles(
        predictions, group_cols, f"abs({LABEL} - prediction)", probs
    )
    return scores.join(medians, list(group_cols)).select(*group_cols, *ERROR_FIGURES)


def _fraction_explained(unexplained_variance: Column) -> Column:
    return F.when(
        F.max(LABEL) > F.min(LABEL), 1 - unexplained_variance / F.var_pop(LABEL)
    )


def compare_models(
    models: Mapping[str, PipelineModel | None], split_df: DataFrame
) -> DataFrame:
    """Return the total row count, holdout row count and holdout metrics for each ``model``."""
    eval_df = split_df.where("is_eval")
    pred_dfs = (
        predict(models[name], eval_df).withColumn("model", F.lit(name))
        for name in models
    )
    scores = regression_scores(reduce(DataFrame.unionByName, pred_dfs), ["model"])
    names = create_literal_df(
        split_df.sparkSession, ({"model": name} for name in models), "model string"
    )
    return (
        names.withColumn("total_rows", F.lit(split_df.count()).cast("bigint"))
        .join(scores.withColumnRenamed("n", "eval_rows"), "model", "left")
        .fillna({"eval_rows": 0})
    )


def predict_historical_mean(history: DataFrame, df: DataFrame) -> DataFrame:
    """Predict the historical mean for each row's cell and hour, falling back to the global mean.

    The result is empty if ``history`` is empty.
    """
    join_keys = [*PLACE_FEATURES, "pickup_hour"]
    means = history.groupBy(*join_keys).agg(F.avg(LABEL).alias("slot_mean"))
    prediction = F.coalesce("slot_mean", history.agg(F.avg(LABEL)).scalar())
    pred_df = df.join(means, join_keys, "left").select(
        *df.columns, prediction.alias("prediction")
    )
    return pred_df.where(F.col("prediction").isNotNull())


def get_coefficients(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return a numeric linear model's weights in original feature units, largest magnitude first."""
    weights = {}
    if model is not None:
        lr_model = model.stages[-1]
        weights = dict(
            zip(FEATURES, lr_model.coefficients.toArray()), intercept=lr_model.intercept
        )
    ranked = sorted(weights, key=lambda name: (-abs(weights[name]), name))
    records = (
        {"processed_input": name, "weight": weights[name], "weight_rank": rank}
        for rank, name in enumerate(ranked, start=1)
    )
    schema = "processed_input string, weight double, weight_rank bigint"
    return create_literal_df(spark, records, schema)


def get_feature_importances(
    spark: SparkSession, model: PipelineModel | None
) -> DataFrame:
    """Return a boosted model's normalized gain-based feature importances, largest first."""
    gains = {}
    if model is not None:
        gains = dict(zip(FEATURES, model.stages[-1].featureImportances.toArray()))
    records = (
        {
            "feature": name,
            "display_name": FEATURE_NAMES[name],
            "importance_gain": gains[name],
            "importance_rank": rank,
        }
        for rank, name in enumerate(
            sorted(gains, key=lambda name: (-gains[name], name)), start=1
        )
    )
    schema = "feature string, display_name string, importance_gain double, importance_rank bigint"
    return create_literal_df(spark, records, schema)
