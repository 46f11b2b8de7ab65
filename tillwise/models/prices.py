"""Per-segment price models, each consisting of fill values and an additive ensemble of regression trees."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillwise.concurrency import map_concurrently, side_by_side
from tillwise.functions.trees import Node, Tree, TreeScorer
from tillwise.functions.vectors import to_list_array, to_matrix
from tillwise.schema import BRANDS, DOUBLE, INT, LONG, STRING, make_schema
from tillwise.sources.filesystem import join_path
from tillwise.sources.small_tables import fetch, create_small_table
from tillwise.sources.tables import write_partitions

FEATURES_TABLE = "price_features.parquet"
TREES_TABLE = "price_trees.parquet"
FEATURES_SCHEMA = make_schema(
    cluster_no=INT,
    feature=STRING,
    feature_no=INT,
    feature_role=STRING,
    fill_value=DOUBLE,
)
NODE_SCHEMA = make_schema(
    feature=STRING, threshold=DOUBLE, left_node=INT, right_node=INT, leaf_value=DOUBLE
)
TREES_SCHEMA = make_schema(
    tree_id=LONG,
    model_version=INT,
    cluster_no=INT,
    tree_no=INT,
    nodes=ArrayType(NODE_SCHEMA),
)

# Maps segment -> feature -> role, in model order. 'cat' features are imputed with the mode, 'impute' with the median.
FeatureRoles = Mapping[int, Mapping[str, str]]


class PriceFeature(NamedTuple):
    name: str
    role: str
    fill_value: float


class PriceModel(NamedTuple):
    features: Sequence[PriceFeature]
    trees: Sequence[Tree]


@dataclass(frozen=True)
class PriceModels:
    """Price models keyed by segment. Rows whose segment has no model get a null price."""

    by_segment: Mapping[int, PriceModel]

    @property
    def features(self) -> list[str]:
        """The distinct feature columns across all models, with the brand column first."""
        names = (
            feature.name
            for model in self.by_segment.values()
            for feature in model.features
        )
        return list(dict.fromkeys(["id_marca", *names]))

    def price(self, segment_column: str = "cluster") -> Column:
        """Predict the price for each row's own brand, using the model for its segment."""
        predict = self._estimator()

        @F.arrow_udf(DOUBLE)
        def price(*columns: pa.Array) -> pa.Array:
            return pa.array(predict(to_matrix(columns)), from_pandas=True)

        return price(segment_column, *self.features)

    def brand_prices(self, segment_column: str = "cluster") -> Column:
        """Predict an array of prices, one per brand in ``BRANDS``. Each row's features are sent to Python only once."""
        predict = self._estimator()

        @F.arrow_udf(ArrayType(DOUBLE))
        def brand_prices(*columns: pa.Array) -> pa.Array:
            rows = to_matrix(columns)
            return to_list_array(
                np.column_stack(
                    [predict(np.insert(rows, 1, brand, axis=1)) for brand in BRANDS]
                )
            )

        return brand_prices(segment_column, *self.features[1:])

    def _estimator(self):
        """Build a function that scores ``(segment, *features)`` rows, returning NaN for segments without a model."""
        column_index = {name: 1 + index for index, name in enumerate(self.features)}
        scorers = [
            (
                segment,
                [column_index[feature.name] for feature in model.features],
                np.array([feature.fill_value for feature in model.features]),
                TreeScorer(model.trees, [feature.name for feature in model.features]),
            )
            for segment, model in self.by_segment.items()
        ]

        def predict(rows: np.ndarray) -> np.ndarray:
            predictions = np.full(len(rows), np.nan)
            for segment, columns, fill_values, scorer in scorers:
                in_segment = rows[:, 0] == segment
                values = rows[in_segment][:, columns]
                predictions[in_segment] = scorer.score(
                    np.where(np.isnan(values), fill_values, values)
                )
            return predictions

        return predict

    def feature_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (segment, feature.name, feature_no, feature.role, feature.fill_value)
            for segment, model in self.by_segment.items()
            for feature_no, feature in enumerate(model.features)
        ]
        return create_small_table(spark, rows, FEATURES_SCHEMA).coalesce(1)

    def tree_table(self, spark: SparkSession, version: int = 1) -> DataFrame:
        rows = [
            (
                version << 40 | segment << 20 | tree_no,
                version,
                segment,
                tree_no,
                [node._asdict() for node in tree],
            )
            for segment, model in self.by_segment.items()
            for tree_no, tree in enumerate(model.trees)
        ]
        return create_small_table(spark, rows, TREES_SCHEMA).coalesce(1)

    def save(self, spark: SparkSession, model_dir: str, version: int = 1) -> None:
        """Write the models to the partition for ``version``, leaving other versions untouched."""
        features = self.feature_table(spark).withColumn("model_version", F.lit(version))
        with side_by_side(spark) as submit:
            submit(
                write_partitions, features, model_dir, FEATURES_TABLE, "model_version"
            )
            submit(
                write_partitions,
                self.tree_table(spark, version),
                model_dir,
                TREES_TABLE,
                "model_version",
            )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> Self:
        """Load the models for ``version``, defaulting to each segment's latest version."""
        feature_rows, tree_rows = map_concurrently(
            spark,
            fetch,
            [read_features(spark, model_dir), read_trees(spark, model_dir, version)],
        )
        features = defaultdict(list)
        ensembles = defaultdict(list)
        for row in sorted(feature_rows, key=lambda row: row["feature_no"]):
            feature = PriceFeature(
                row["feature"], row["feature_role"], row["fill_value"]
            )
            features[row["cluster_no"], row["model_version"]].append(feature)
        for row in sorted(
            tree_rows,
            key=lambda row: (row["model_version"], row["tree_no"], row["tree_id"]),
        ):
            ensembles[row["cluster_no"], row["model_version"]].append(
                [Node(**node) for node in row["nodes"]]
            )
        # Keys are in ascending version order, so each segment's latest version overwrites the earlier ones.
        return cls(
            {
                key[0]: PriceModel(features[key] or features[key[0], None], trees)
                for key, trees in ensembles.items()
            }
        )


def read_features(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the features table. Rows with a null ``model_version`` apply to all versions."""
    schema = StructType([*FEATURES_SCHEMA, *make_schema(model_version=INT)])
    return spark.read.schema(schema).parquet(join_path(model_dir, FEATURES_TABLE))


def read_trees(
    spark: SparkSession, model_dir: str, version: int | None = None
) -> DataFrame:
    trees = spark.read.schema(TREES_SCHEMA).parquet(join_path(model_dir, TREES_TABLE))
    return trees if version is None else trees.where(f"model_version = {version}")


def collect_feature_roles(features: DataFrame) -> FeatureRoles:
    """Collect each segment's ordered feature roles from ``(cluster_no, feature, feature_no, feature_role)`` rows."""
    roles = defaultdict(dict)
    for row in sorted(fetch(features), key=lambda row: row["feature_no"]):
        roles[row["cluster_no"]][row["feature"]] = row["feature_role"]
    return dict(roles)
