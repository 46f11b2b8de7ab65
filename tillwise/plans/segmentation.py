"""Train, refit and apply the segment model."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import side_by_side
from tillwise.models.releases import StoredModels, create_release
from tillwise.models.segments import SegmentModel
from tillwise.operators.history import VisitHistory
from tillwise.operators.kmeans import KMeansSettings
from tillwise.operators.modelling import ModellingData
from tillwise.operators.segments import SEGMENT_COUNT, fit_segment_model, refine_centres
from tillwise.plans.runs import Run
from tillwise.sources.scratch import checkpoint
from tillwise.sources.tables import read_visits, write_table


def load_history_and_model(
    spark: SparkSession, visits_path: str, model_dir: str
) -> tuple[VisitHistory, SegmentModel]:
    """Load the visit history and the active segment model concurrently."""
    with side_by_side(spark) as submit:
        model_future = submit(lambda: StoredModels.open(spark, model_dir).segments())
        return VisitHistory(read_visits(spark, visits_path)), model_future.result()


def load_modelling_data(
    spark: SparkSession, visits_path: str, model_dir: str
) -> ModellingData:
    """Load visits with their customer profiles, segmented by the active model."""
    return ModellingData.segmented_by(
        *load_history_and_model(spark, visits_path, model_dir)
    )


def assign_segments(
    spark: SparkSession, visits_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Scale and segment profiles with the saved model, then write and return ``segmented_profiles``."""
    return write_table(
        load_modelling_data(spark, visits_path, model_dir).customers,
        output_dir,
        "segmented_profiles",
    )


def build_modelling_table(
    spark: SparkSession, visits_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Write and return ``modelling_table``, partitioned by segment to allow partition pruning."""
    return write_modelling_table(
        load_modelling_data(spark, visits_path, model_dir), output_dir
    )


def write_modelling_table(data: ModellingData, output_dir: str) -> DataFrame:
    return write_table(
        data.table(), output_dir, "modelling_table", partition_by="cluster"
    )


def train_segments(
    spark: SparkSession,
    visits_path: str,
    model_dir: str,
    output_dir: str,
    segments: int = SEGMENT_COUNT,
    kmeans: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Fit a segment model, release it without price models, and write its assignments to ``segmented_profiles``."""
    profiles = checkpoint(VisitHistory(read_visits(spark, visits_path)).profiles())
    model = fit_segment_model(profiles, segments, kmeans)
    release = create_release(spark, model_dir)
    run = Run(visits_path)
    save_segment_model(spark, model, release.folder, run)
    release.publish(run.record(spark))
    return write_table(
        SegmentModel.load(spark, release.folder).assign(profiles),
        output_dir,
        "segmented_profiles",
    )


def refine_segments(
    spark: SparkSession, visits_path: str, model_dir: str, new_model_dir: str
) -> DataFrame:
    """Refit the centres on current profiles with the existing scaling, release the models, and return the centres."""
    history, model = load_history_and_model(spark, visits_path, model_dir)
    refinement = refine_centres(history.profiles(), model)
    source_models = StoredModels.open(spark, model_dir)
    release = create_release(spark, new_model_dir)
    run = Run(visits_path)
    with side_by_side(spark) as submit:
        submit(save_segment_model, spark, refinement.model, release.folder, run)
        if source_models.has_prices():
            source_models.prices().save(spark, release.folder, release.version)
    release.publish(run.record(spark))
    return refinement.to_table(spark)


def save_segment_model(
    spark: SparkSession, model: SegmentModel, model_dir: str, run: Run
) -> None:
    """Save the model along with its run ID and training data path."""
    with side_by_side(spark) as submit:
        submit(
            write_table,
            run.record(spark),
            model_dir,
            "segment_training.json",
            file_format="json",
        )
        model.save(spark, model_dir)
