"""Track lineage (run ID and input path) for saved models and metrics."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    input_path: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"run_id": F.lit(self.run_id), "input_path": F.lit(self.input_path)}
        )

    def record(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame containing only ``run_id`` and ``input_path``."""
        return self.stamp(spark.range(1, numPartitions=1)).drop("id")
