"""Publish price predictions for every visit and brand."""

from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import side_by_side
from tillwise.models.prices import FeatureRoles, PriceModels
from tillwise.models.releases import StoredModels
from tillwise.operators.boosting import BoostingPlan, BoostingSettings
from tillwise.operators.history import VisitHistory
from tillwise.operators.kmeans import KMeansSettings
from tillwise.operators.modelling import ModellingData
from tillwise.operators.pricing import predict_visit_prices
from tillwise.operators.segments import SEGMENT_COUNT
from tillwise.plans.ingest import load_visits, quarantine_visits
from tillwise.plans.training import train_workflow
from tillwise.sources.editions import write_snapshot
from tillwise.sources.filesystem import join_path
from tillwise.sources.tables import read_visits

PREDICTIONS = "predictions"


class Publication(NamedTuple):
    location: str
    rows: DataFrame


def load_pricing_inputs(
    spark: SparkSession, visits_path: str, model_dir: str, version: int | None = None
) -> tuple[ModellingData, PriceModels]:
    """Return segmented visits and price models, both using ``version`` or, by default, the currently active models."""
    with side_by_side(spark) as submit:
        models_future = submit(
            lambda: StoredModels.open(spark, model_dir, version).load()
        )
        history = VisitHistory(read_visits(spark, visits_path))
    segment_model, price_models = models_future.result()
    return ModellingData.segmented_by(history, segment_model), price_models


def predict_workflow(
    spark: SparkSession,
    visits_path: str,
    model_dir: str,
    output_dir: str,
    output_name: str = PREDICTIONS,
    version: int | None = None,
    every_model: bool = False,
    input_format: str = "parquet",
    output_format: str = "parquet",
) -> Publication:
    """Profile and segment raw visits, predict prices with saved models and publish them under ``output_name``.

    Each visit is scored by its segment's model, or by all models if ``every_model`` is set. If ``version`` is
    omitted, the active models are used.
    """
    stored_models = StoredModels.open(spark, model_dir, version)
    predictions = _predict_prices(
        load_visits(spark, visits_path, output_dir, input_format),
        stored_models,
        output_dir,
        every_model,
    )
    return publish(predictions, output_dir, output_name, output_format)


def predict_visit_files(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    output_dir: str,
    output_name: str = PREDICTIONS,
) -> Publication:
    """Score CSV exports with the active models and publish the predictions as CSV with a ``model_version`` column."""
    stored_models = StoredModels.open(spark, model_dir)
    predictions = _predict_prices(
        load_visits(spark, input_path, output_dir, "csv"), stored_models, output_dir
    )
    version_map = F.create_map(
        *map(F.lit, chain(*stored_models.versions().items()))
    ).cast("map<int, int>")
    versioned_df = predictions.select(
        *predictions.columns[:-1],
        version_map[F.col("cluster")].alias("model_version"),
        "prices"
    )
    return publish(versioned_df, output_dir, output_name, "csv")


def retrain_and_publish(
    spark: SparkSession,
    visits_path: str,
    model_dir: str,
    output_dir: str,
    roles: FeatureRoles | None = None,
    segments: int = SEGMENT_COUNT,
    kmeans: KMeansSettings = KMeansSettings(),
    boosting: BoostingPlan = BoostingSettings(),
    input_format: str = "parquet",
    output_format: str = "parquet",
) -> Publication:
    """Train a release, reload its saved models and publish price predictions for the same visits."""
    training_result = train_workflow(
        spark,
        visits_path,
        model_dir,
        output_dir,
        roles,
        segments,
        kmeans,
        boosting,
        input_format,
    )
    reloaded_models = StoredModels.open(
        spark, model_dir, training_result.version
    ).load()
    predictions = predict_visit_prices(
        training_result.history, *reloaded_models, profiles=training_result.profiles
    )
    return publish(predictions, output_dir, PREDICTIONS, output_format)


def publish(
    predictions: DataFrame,
    output_dir: str,
    output_name: str,
    output_format: str = "parquet",
) -> Publication:
    """Write a new output snapshot. It becomes visible through ``get_latest_snapshot`` once the write completes."""
    return Publication(
        *write_snapshot(predictions, join_path(output_dir, output_name), output_format)
    )


def _predict_prices(
    visits: DataFrame,
    stored_models: StoredModels,
    output_dir: str,
    every_model: bool = False,
) -> DataFrame:
    with side_by_side(visits.sparkSession) as submit:
        submit(quarantine_visits, visits, output_dir)
        models_future = submit(stored_models.load)
        return predict_visit_prices(
            VisitHistory(visits), *models_future.result(), every_model
        )
