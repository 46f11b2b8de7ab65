"""A mergeable quantile sketch with bounded relative error (DDSketch; Masson, Rim and Lee, 2019), stored as a table.

A sketch consists of the (``bucket``, ``n``) rows of one group. With g = ``BUCKET_GROWTH_FACTOR``, bucket b counts the
values in (g**(b-1), g**b], and the null bucket counts zeros. Sketches merge by adding counts, so the result does not
depend on how the data was partitioned. A sketch has about 115 rows per order of magnitude that its values span.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group from a column of non-negative numbers. Nulls are skipped."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.ln(value_col) / math.log(BUCKET_GROWTH_FACTOR))
    )
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into the coarser groups defined by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and one quantile column per entry in ``probabilities``.

    The estimate for probability p is the value at rank ceil(p * n), within ``RELATIVE_ERROR``.
    """
    group_window = Window.partitionBy(*keys)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("n").over(group_window.orderBy("bucket")),
            "total": F.sum("n").over(group_window),
        }
    )
    bucket_value = F.coalesce(
        F.pow(BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR), F.lit(0.0)
    )
    quantile_cols = [
        F.min(F.when(F.col("rank") >= p * F.col("total"), bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
