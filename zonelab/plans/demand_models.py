"""Jobs that train, save, compare and explain models of demand per cell and hour."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelab.operators.demand import cell_demand, month_slots
from zonelab.operators.joins import NARROW_ROW_BYTES, join_lookup
from zonelab.operators.regression import (
    compare_models,
    error_figures,
    fit_boosted,
    fit_linear,
    fit_linear_onehot,
    get_feature_importances,
    load_model,
    load_split,
    predict,
    predict_historical_mean,
    regression_scores,
    save_model,
    split_demand,
    training_rows,
    get_coefficients,
)
from zonelab.plans.grid import zone_demand
from zonelab.plans.trips import read_trips
from zonelab.runtime import (
    create_literal_df,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from zonelab.sources.documents import write_report
from zonelab.sources.inputs import DataDirWithOutputs, read_input
from zonelab.sources.tables import read_table

LINEAR = "1_linear_numeric"
CATEGORICAL = "2_linear_categorical"
BOOSTED = "3_boosted_tree"
FORECAST = "forecast_ahead"

TRAINERS = {
    LINEAR: fit_linear,
    CATEGORICAL: fit_linear_onehot,
    BOOSTED: fit_boosted,
    FORECAST: fit_boosted,
}

# Maps each comparison model to its prediction column in a forecast.
PREDICTION_COLUMNS = {
    LINEAR: "linear_prediction",
    CATEGORICAL: "onehot_prediction",
    BOOSTED: "boosted_prediction",
}

LAST_TRAINING_MONTH = 9

WEIGHTS_FILE = "linear_weights.json"
IMPORTANCE_FILE = "feature_importance.json"
EVALUATION_FILE = "model_evaluation.json"

Models = Mapping[str, PipelineModel | None]


def _read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    if isinstance(data_dir, DataDirWithOutputs):
        return data_dir.read(spark, "zone_demand")
    return cell_demand(read_trips(spark, data_dir))


def _random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_demand(_read_demand(spark, data_dir))


def _split_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    demand = materialize(_read_demand(spark, data_dir))
    return demand.withColumn("is_eval", F.col("pickup_month") > LAST_TRAINING_MONTH)


def _train(
    name: str, split: DataFrame, folder: str | None = None
) -> PipelineModel | None:
    """Train the named model, or return ``None`` if the training set is empty.

    If ``folder`` is given, the model is saved there and reloaded.
    """
    train_df = training_rows(split)
    if train_df.isEmpty():
        return None
    model = TRAINERS[name](train_df)
    return model if folder is None else save_model(model, split, folder, name)


def _train_comparison_models(
    split: DataFrame, folder: str, names: Collection[str] = PREDICTION_COLUMNS
) -> Models:
    tasks = (partial(_train, name, split, folder) for name in names)
    return dict(zip(names, run_concurrently(split.sparkSession, *tasks)))


def _publish_explanations(spark: SparkSession, models: Models, folder: str) -> None:
    weights = get_coefficients(spark, models[LINEAR])
    importances = get_feature_importances(spark, models[BOOSTED])
    write_report(weights, folder, WEIGHTS_FILE, "weight_rank")
    write_report(importances, folder, IMPORTANCE_FILE, "importance_rank")


def _get_forecast_month(spark: SparkSession, data_dir: str) -> int:
    """Return the month after the feed's latest delivery, or January if there are no deliveries."""
    latest_month = (
        read_input(spark, data_dir, "raw_trips").agg(F.max("file_month")).first()[0]
    )
    return int(latest_month[-2:]) % 12 + 1 if latest_month else 1


def _get_model_to_explain(
    name: str, spark: SparkSession, data_dir: str
) -> PipelineModel | None:
    if isinstance(data_dir, DataDirWithOutputs):
        return load_model(data_dir.output_dir, name)
    return _train(name, _random_split(spark, data_dir))


def _predict_all_rows(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    split = _random_split(spark, data_dir)
    return predict(_train(name, split, resolve_output_folder(spark, output_dir)), split)


def demand_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict demand with a regularized linear model on numeric calendar and location features."""
    return _predict_all_rows(LINEAR, spark, data_dir, output_dir)


def demand_linear_onehot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict demand with a regularized linear model using one-hot encoded calendar features."""
    return _predict_all_rows(CATEGORICAL, spark, data_dir, output_dir)


def demand_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict demand with boosted trees, which can capture hotspots and daily seasonality."""
    return _predict_all_rows(BOOSTED, spark, data_dir, output_dir)


def demand_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the three models, and evaluate them on the same holdout set.

    Also publishes the linear coefficients and feature importances.
    """
    folder = resolve_output_folder(spark, output_dir)
    split = _random_split(spark, data_dir)
    models = _train_comparison_models(split, folder)
    _publish_explanations(spark, models, folder)
    return compare_models(models, split)


def demand_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Evaluate the saved models and return their predictions joined with six error metrics.

    Each of the three comparison models, or only ``model`` if given, is loaded with its original
    train/holdout split. Metrics are computed on that holdout set, regardless of data published
    since, and are null if it is empty. They are also written to a report with one row per model.

    A run from the raw feed trains and saves the models first. A run from published outputs does
    not train or modify any model and does not require the feed.
    """
    if model is not None and model not in TRAINERS:
        raise ValueError(f"The models are {', '.join(TRAINERS)}; there is no {model!r}")
    folder = resolve_output_folder(spark, output_dir)
    names = [model] if model else list(PREDICTION_COLUMNS)

    def predict_with_saved_model(name: str) -> DataFrame:
        published_dir = data_dir.output_dir
        return predict(
            load_model(published_dir, name), load_split(spark, published_dir, name)
        )

    if isinstance(data_dir, DataDirWithOutputs):
        scored = run_concurrently(
            spark, *(partial(predict_with_saved_model, name) for name in names)
        )
    else:
        split = (_split_by_month if model == FORECAST else _random_split)(
            spark, data_dir
        )
        scored = [
            predict(saved_model, split)
            for saved_model in _train_comparison_models(split, folder, names).values()
        ]

    tagged = (
        df.select(F.lit(name).alias("model"), "*") for name, df in zip(names, scored)
    )
    predictions = materialize(reduce(DataFrame.unionByName, tagged))
    model_names_df = create_literal_df(
        spark, ({"model": name} for name in names), "model string"
    )
    holdout_metrics = error_figures(predictions.where("is_eval"), ["model"])
    metrics = materialize(model_names_df.join(holdout_metrics, "model", "left"))
    write_report(metrics, folder, EVALUATION_FILE)
    return join_lookup(
        predictions, metrics, ["model"], lookup_bytes=len(names) * NARROW_ROW_BYTES
    )


def saved_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: int | None = None,
) -> DataFrame:
    """Forecast a month's demand for every known cell, hour and weekday with the saved models.

    ``month`` defaults to the month after the latest delivery. A run from the raw feed publishes
    the demand table and the three models first. A run from published outputs skips training, and
    does not require the feed if ``month`` is given.
    """
    if month is not None and not 1 <= month <= 12:
        raise ValueError(f"A month is a number from 1 to 12, not {month}")
    folder = resolve_output_folder(spark, output_dir)
    if not isinstance(data_dir, DataDirWithOutputs):
        _train_comparison_models(
            split_demand(zone_demand(spark, data_dir, folder)), folder
        )
        data_dir = DataDirWithOutputs(data_dir, folder)

    demand = _read_demand(spark, data_dir)
    has_demand = not demand.isEmpty()
    models = {
        name: load_model(data_dir.output_dir, name) if has_demand else None
        for name in PREDICTION_COLUMNS
    }
    _publish_explanations(spark, models, folder)
    forecast = month_slots(demand, month or _get_forecast_month(spark, data_dir))
    for name, column in PREDICTION_COLUMNS.items():
        forecast = predict(models[name], forecast, column)
    return forecast


def predict_demand(
    spark: SparkSession, rows_dir: str, published_dir: str, model: str = BOOSTED
) -> DataFrame:
    """Predict demand for a table or Parquet folder of cells and hours, using a saved model.

    The input must contain the five feature columns; all input columns are preserved.
    ``published_dir`` is the output folder of the job that trained the model.
    """
    return predict(load_model(published_dir, model), read_table(spark, rows_dir))


def linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric linear model's signed coefficients, largest magnitude first."""
    return get_coefficients(spark, _get_model_to_explain(LINEAR, spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's feature importances (share of total gain), largest first."""
    return get_feature_importances(
        spark, _get_model_to_explain(BOOSTED, spark, data_dir)
    )


def demand_forecast_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees on January to September and forecast the held-out later months."""
    split = _split_by_month(spark, data_dir)
    holdout_df = split.where("is_eval").drop("is_eval")
    return predict(
        _train(FORECAST, split, resolve_output_folder(spark, output_dir)), holdout_df
    )


def demand_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a historical-mean baseline (per cell and hour) on the last three months."""
    split = _split_by_month(spark, data_dir)
    predictions = predict_historical_mean(training_rows(split), split.where("is_eval"))
    return regression_scores(predictions, ["pickup_month"])
