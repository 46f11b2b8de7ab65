"""Training, assigning and summarizing customer segments."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.segments import SegmentModel
from tillwise.operators import maps, modelling, segment_count, segments, silhouette
from tillwise.operators.modelling import ModellingData
from tillwise.operators.neighbour_map import neighbour_map
from tillwise.plans import segmentation
from tillwise.queries.customers import purchase_profile
from tillwise.queries.folder import LAST_DAY_OF_FIRST_YEAR, visits_path
from tillwise.queries.preprocessing import scale_purchase_profiles
from tillwise.sources.scratch import checkpoint, new_scratch_dir


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each customer profile with the saved statistics and assign it to the nearest saved centroid."""
    return segmentation.assign_segments(
        spark, visits_path(data_dir), data_dir, new_scratch_dir(spark, "segments")
    )


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each profiled customer's visits to their scaled profile and segment, for training or scoring."""
    output_dir = new_scratch_dir(spark, "modelling")
    return segmentation.build_modelling_table(
        spark, visits_path(data_dir), data_dir, output_dir
    )


def train_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a three-segment model, and return the scaled profiles with their segment assignments."""
    scratch_dir = new_scratch_dir(spark, "segments")
    return segmentation.train_segments(
        spark, visits_path(data_dir), model_dir=scratch_dir, output_dir=scratch_dir
    )


def refine_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on current customers, warm-starting from the saved centroids so that segment ids stay stable."""
    return segmentation.refine_segments(
        spark, visits_path(data_dir), data_dir, new_scratch_dir(spark, "models")
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of each feature per segment, in original units."""
    history, model = segmentation.load_history_and_model(
        spark, visits_path(data_dir), data_dir
    )
    return segments.segment_summary(model.label(history.profiles()), model.features)


def purchase_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments to the purchase profiles and return their feature counts and means, to help name them."""
    profiles = checkpoint(purchase_profile(spark, data_dir))
    model = segments.fit_segment_model(profiles)
    return segments.segment_summary(model.label(profiles), model.features)


def purchase_segment_portraits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments to the purchase profiles and return each customer with their segment's categorical modes."""
    profiles = checkpoint(purchase_profile(spark, data_dir))
    return segments.segment_portraits(
        segments.fit_segment_model(profiles).assign(profiles)
    )


def segment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's most common gender, marital status, education, occupation and preferred brand."""
    return segments.segment_modes(_load_modelling_data(spark, data_dir).customers)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, visits and purchases per segment."""
    history, model = segmentation.load_history_and_model(
        spark, visits_path(data_dir), data_dir
    )
    return modelling.segment_sizes(
        ModellingData.segmented_by(history, model), len(model.centres)
    )


def segment_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per segment and brand to check the balance of each price model's training data."""
    return modelling.segment_brand_counts(_load_modelling_data(spark, data_dir))


def segment_promo_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's purchase rate and volume with and without an in-store promotion."""
    return modelling.segment_promo_response(_load_modelling_data(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers' segment assignments at the end of the first year with their current assignments."""
    history, model = segmentation.load_history_and_model(
        spark, visits_path(data_dir), data_dir
    )
    first_year = history.until(LAST_DAY_OF_FIRST_YEAR)
    return segments.segment_migration(
        model.assign(first_year.profiles()), model.assign(history.profiles())
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Euclidean silhouette score per segment, with the overall mean reported as segment -1."""
    return silhouette.segment_silhouette(*_load_segmented_profiles(spark, data_dir))


def squared_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's squared Euclidean silhouette score and next-nearest segment."""
    return silhouette.squared_silhouette(*_load_segmented_profiles(spark, data_dir))


def segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project customers onto the first two principal components, labelled by segment."""
    return maps.principal_component_map(*_load_segmented_profiles(spark, data_dir))


def segment_map_tsne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a t-SNE embedding, labelled by segment, that keeps similar customers close together."""
    return neighbour_map(*_load_segmented_profiles(spark, data_dir))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette for 2 to 14 segments on the purchase profiles, to choose the segment count."""
    features = SegmentModel.load(spark, data_dir).features
    return segment_count.elbow_curve(scale_purchase_profiles(spark, data_dir), features)


def gap_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a segment count from 2 to 14 by the gap statistic of purchase profiles against uniform reference data."""
    features = SegmentModel.load(spark, data_dir).features
    return segment_count.gap_statistic(
        scale_purchase_profiles(spark, data_dir), features
    )


def _load_modelling_data(spark: SparkSession, data_dir: str) -> ModellingData:
    return segmentation.load_modelling_data(spark, visits_path(data_dir), data_dir)


def _load_segmented_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    history, model = segmentation.load_history_and_model(
        spark, visits_path(data_dir), data_dir
    )
    return model.assign(history.profiles()), model.features
