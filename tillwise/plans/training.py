"""Train price models, either for existing segments or together with a new segment model."""

from collections.abc import Sequence
from dataclasses import asdict, astuple
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from tillwise.concurrency import side_by_side
from tillwise.models.prices import FeatureRoles, PriceModels
from tillwise.models.releases import Release, StoredModels, create_release
from tillwise.operators.boosting import BoostingPlan, BoostingSettings
from tillwise.operators.history import VisitHistory
from tillwise.operators.kmeans import KMeansSettings
from tillwise.operators.modelling import ModellingData
from tillwise.operators.price_training import PriceTraining
from tillwise.operators.profiles import PURCHASES
from tillwise.operators.segments import SEGMENT_COUNT, fit_segment_model
from tillwise.operators.visits import IS_PURCHASE
from tillwise.plans.enrichment import enrich_and_profile
from tillwise.plans.ingest import load_visits
from tillwise.plans.runs import Run
from tillwise.plans.segmentation import (
    load_history_and_model,
    save_segment_model,
    write_modelling_table,
)
from tillwise.schema import DOUBLE, INT, LONG, make_schema
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import create_small_table
from tillwise.sources.tables import read_visits, write_partitions, write_table

_SETTING_TYPES = {int: LONG, float: DOUBLE, bool: BooleanType()}


class TrainedRelease(NamedTuple):
    """The version of a published release and the data its models were trained on."""

    version: int
    history: VisitHistory
    segmented: DataFrame
    prices: PriceTraining
    profiles: DataFrame


def train_price_models(
    spark: SparkSession,
    visits_path: str,
    segment_model_dir: str,
    model_dir: str,
    output_dir: str,
    roles: FeatureRoles | None = None,
    only_segments: Sequence[int] | None = None,
    boosting: BoostingPlan = BoostingSettings(),
) -> DataFrame:
    """Train and evaluate a price model for each existing segment, and publish them as a release under ``model_dir``.

    If ``only_segments`` is set, the other segments' models are carried over from ``segment_model_dir``.
    Returns every labelled visit with its train/test assignment, its prediction and its segment's error.
    """
    run = Run(visits_path)
    stored_models = StoredModels.open(spark, segment_model_dir)
    history, segment_model = load_history_and_model(
        spark, visits_path, segment_model_dir
    )
    data = ModellingData.segmented_by(history, segment_model).checkpointed()
    release = create_release(spark, model_dir)
    training = PriceTraining(
        data if only_segments is None else data.in_segments(only_segments),
        roles,
        boosting,
    )
    existing = (
        stored_models.prices()
        if only_segments is not None and stored_models.has_prices()
        else PriceModels({})
    )
    write = write_table if only_segments is None else write_partitions
    with side_by_side(spark) as submit:
        submit(save_segment_model, spark, segment_model, release.folder, run)
        submit(
            write,
            training.held_out_rows(),
            output_dir,
            "held_out",
            partition_by="cluster",
        )
        save_price_models(spark, training, release, run, existing)
    release.publish(run.record(spark))
    return training.predictions()


def train_workflow(
    spark: SparkSession,
    visits_path: str,
    model_dir: str,
    output_dir: str,
    roles: FeatureRoles | None = None,
    segments: int = SEGMENT_COUNT,
    kmeans: KMeansSettings = KMeansSettings(),
    boosting: BoostingPlan = BoostingSettings(),
    input_format: str = "parquet",
) -> TrainedRelease:
    """Train segment and price models on raw visits, and publish them as one release under ``model_dir``.

    Intermediate tables are written to ``output_dir``.
    """
    visits = load_visits(spark, visits_path, output_dir, input_format)
    return train_release(
        visits,
        Run(visits_path),
        model_dir,
        output_dir,
        roles,
        segments,
        kmeans,
        boosting,
    )


def train_release(
    visits: DataFrame,
    run: Run,
    model_dir: str,
    output_dir: str,
    roles: FeatureRoles | None,
    segments: int,
    kmeans: KMeansSettings,
    boosting: BoostingPlan,
) -> TrainedRelease:
    """Run the steps of ``train_workflow`` on an already loaded visits DataFrame."""
    spark = visits.sparkSession
    release, (history, profiles) = create_release(spark, model_dir), enrich_and_profile(
        visits, output_dir
    )
    with side_by_side(spark) as submit:
        segment_model = fit_segment_model(profiles, segments, kmeans)
        submit(save_segment_model, spark, segment_model, release.folder, run)
        data = ModellingData.of(
            history,
            write_table(
                segment_model.assign(profiles), output_dir, "segmented_profiles"
            ),
        )

        training = PriceTraining(
            data, roles, boosting, write_modelling_table(data, output_dir)
        )
        submit(
            write_table,
            training.held_out_rows(),
            output_dir,
            "held_out",
            partition_by="cluster",
        )
        save_price_models(spark, training, release, run)
    release.publish(run.record(spark))
    return TrainedRelease(release.version, history, data.customers, training, profiles)


def run_purchase_experiment(
    spark: SparkSession,
    visits_path: str,
    roles: FeatureRoles | None = None,
    segments: int = SEGMENT_COUNT,
    kmeans: KMeansSettings = KMeansSettings(),
    boosting: BoostingPlan = BoostingSettings(),
) -> DataFrame:
    """Run the training workflow on purchases only, without publishing a release."""
    history = VisitHistory(read_visits(spark, visits_path))
    profiles = checkpoint(history.profiles(PURCHASES))
    data = ModellingData.of(
        history, fit_segment_model(profiles, segments, kmeans).assign(profiles)
    )
    return PriceTraining(data.where(IS_PURCHASE), roles, boosting).predictions()


def save_price_models(
    spark: SparkSession,
    training: PriceTraining,
    release: Release,
    run: Run,
    existing: PriceModels = PriceModels({}),
) -> None:
    """Save each segment's model with its hyperparameters, training data location and holdout metrics."""
    models = PriceModels({**existing.by_segment, **training.models.by_segment})
    column_types = {
        name: _SETTING_TYPES[type(default)]
        for name, default in asdict(BoostingSettings()).items()
    }
    settings = [
        (segment, *astuple(training.settings_of(segment)))
        for segment in training.models.by_segment
    ]
    settings_df = run.stamp(
        create_small_table(
            spark, settings, make_schema(cluster=INT, **column_types)
        ).coalesce(1)
    )
    with side_by_side(spark) as submit:
        submit(models.save, spark, release.folder, release.version)
        submit(
            write_table,
            settings_df,
            release.folder,
            "price_training.json",
            file_format="json",
        )
        write_table(
            run.stamp(training.metrics),
            release.folder,
            "price_metrics.json",
            file_format="json",
        )
