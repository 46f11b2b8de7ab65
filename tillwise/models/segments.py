"""Customer segmentation model: feature scaling and one cluster centre per segment."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwise.functions.numeric import squared_distances_to
from tillwise.functions.planning import with_pushdown_barrier
from tillwise.models.scaling import FeatureScale, Scaling
from tillwise.schema import DOUBLE, INT, STRING, make_schema
from tillwise.sources.filesystem import join_path
from tillwise.sources.small_tables import fetch, create_small_table
from tillwise.sources.tables import write_table

SEGMENT_MODEL_TABLE = "segment_model.parquet"
SEGMENT_MODEL_SCHEMA = make_schema(
    feature=STRING,
    feature_no=INT,
    feature_role=STRING,
    fill_value=DOUBLE,
    shift=DOUBLE,
    divisor=DOUBLE,
    centres=ArrayType(DOUBLE),
)


@dataclass(frozen=True)
class SegmentModel:
    """``centres[segment]`` holds scaled coordinates in the order of ``scaling.features``."""

    scaling: Scaling
    centres: list[list[float]]

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaling.features

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Scale the features and set ``cluster`` to the nearest centre, breaking ties by lowest index."""
        distances_expr = squared_distances_to(self.centres, self.features)
        nearest_cluster_expr = (
            "int(array_position(distances, array_min(distances))) - 1"
        )
        return (
            self.scaling.apply(profiles)
            .withColumn("distances", F.expr(distances_expr))
            .withColumn("cluster", with_pushdown_barrier(F.expr(nearest_cluster_expr)))
            .drop("distances")
        )

    def label(self, profiles: DataFrame) -> DataFrame:
        """Add ``cluster`` as ``assign`` does, but leave the features in their original units."""
        return self.assign(profiles.selectExpr("*", "struct(*) AS original")).select(
            "original.*", "cluster"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the scaling statistics, feature order and centres to a table with one row per feature."""
        rows = [
            (
                scale.feature,
                feature_no,
                *scale[1:],
                [centre[feature_no] for centre in self.centres],
            )
            for feature_no, scale in enumerate(self.scaling.scales)
        ]
        write_table(
            create_small_table(spark, rows, SEGMENT_MODEL_SCHEMA).coalesce(1),
            model_dir,
            SEGMENT_MODEL_TABLE,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        model_df = spark.read.schema(SEGMENT_MODEL_SCHEMA).parquet(
            join_path(model_dir, SEGMENT_MODEL_TABLE)
        )
        rows = sorted(fetch(model_df), key=lambda row: row["feature_no"])
        if not rows or any(None in row.values() for row in rows):
            raise ValueError(f"The segment model in {model_dir} is empty or incomplete")
        scales = tuple(
            FeatureScale(*(row[field] for field in FeatureScale._fields))
            for row in rows
        )
        centres = zip(*(row["centres"] for row in rows), strict=True)
        return cls(Scaling(scales), [list(centre) for centre in centres])
