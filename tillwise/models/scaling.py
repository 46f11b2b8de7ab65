"""Fitted imputation and scaling parameters for numeric features."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numeric import double_literal, finite
from tillwise.schema import DOUBLE, STRING, make_schema
from tillwise.sources.small_tables import fetch, create_small_table
from tillwise.sources.tables import require_columns

SCALING_SCHEMA = make_schema(
    feature=STRING, feature_role=STRING, fill_value=DOUBLE, shift=DOUBLE, divisor=DOUBLE
)


class FeatureScale(NamedTuple):
    feature: str
    feature_role: str
    fill_value: float
    shift: float
    divisor: float


@dataclass(frozen=True)
class Scaling:
    scales: tuple[FeatureScale, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(scale.feature for scale in self.scales)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values, then scale each feature as ``(value - shift) / divisor``, without clipping."""
        require_columns(df, self.features, "the rows to scale")
        return df.withColumns(
            {
                scale.feature: F.expr(_scaled_feature_expr(scale))
                for scale in self.scales
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_table(spark, self.scales, SCALING_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        return cls(
            tuple(
                FeatureScale(**row) for row in fetch(df.select(*SCALING_SCHEMA.names))
            )
        )


def _scaled_feature_expr(scale: FeatureScale) -> str:
    imputed = f"coalesce({finite(scale.feature)}, {double_literal(scale.fill_value)})"
    return (
        f"({imputed} - {double_literal(scale.shift)}) / {double_literal(scale.divisor)}"
    )
