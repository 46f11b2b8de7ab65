"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.settings import MAX_SINGLE_SORT_ROWS, shuffle_partitions
from tillwise.sources.scratch import checkpoint
from tillwise.sources.small_tables import broadcast_if_small


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_running`` (inclusive cumulative sum) and ``<measure>_total`` (group total) for each measure.

    Small tables use one window per group. Large tables are range-partitioned, and each partition's cumulative sum
    is offset by the totals of the preceding partitions, so no task has to sort a whole group.
    Keys and measures must not be null. ``rows`` is read several times, so checkpoint it first.
    """
    if rows.count() <= MAX_SINGLE_SORT_ROWS.of(rows.sparkSession):
        return totals_by_group(rows, keys, order, measures)

    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same partitions.
    num_partitions = shuffle_partitions(rows.sparkSession)
    partitioned = checkpoint(
        rows.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "slice_no"]
    partition_sums = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = partition_sums.selectExpr(
        *partition_keys,
        *(
            f"{_running_sum_expr(name, keys, ['slice_no'])} - {name} AS {name}_before"
            for name in measures
        ),
        *(
            f"{_group_sum_expr(name, keys, ['slice_no'])} AS {name}_total"
            for name in measures
        ),
    )
    local_running_sums = partitioned.repartitionById(
        num_partitions, "slice_no"
    ).selectExpr(
        "*",
        *(
            f"{_running_sum_expr(name, partition_keys, order)} AS {name}_in_slice"
            for name in measures
        ),
    )
    return local_running_sums.join(
        broadcast_if_small(offsets), partition_keys
    ).selectExpr(
        *rows.columns,
        *(f"{name}_before + {name}_in_slice AS {name}_running" for name in measures),
        *(f"{name}_total" for name in measures),
    )


def totals_by_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` when each group fits in one task. Reads ``rows`` once and reuses its partitioning."""
    return rows.selectExpr(
        "*",
        *(
            f"{_running_sum_expr(name, keys, order)} AS {name}_running"
            for name in measures
        ),
        *(f"{_group_sum_expr(name, keys, order)} AS {name}_total" for name in measures),
    )


def quantile_expr(value_col: str, weight_col: str, probability: float) -> str:
    """Build an exact quantile aggregate over rows with running totals of ``weight_col`` ordered by ``value_col``.

    Interpolates linearly at the zero-based position ``probability * (n - 1)`` of the n sorted values.
    """
    position = f"({probability!r}D * ({weight_col}_total - 1))"
    lower = f"min(if({weight_col}_running > floor({position}), {value_col}, NULL))"
    upper = f"min(if({weight_col}_running > ceil({position}), {value_col}, NULL))"
    return f"({lower} + max({position} - floor({position})) * ({upper} - {lower}))"


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _running_sum_expr(measure: str, keys: Sequence[str], order: Sequence[str]) -> str:
    return f"sum({measure}) OVER ({_window_spec(keys, order)} ROWS UNBOUNDED PRECEDING)"


def _group_sum_expr(measure: str, keys: Sequence[str], order: Sequence[str]) -> str:
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"sum({measure}) OVER ({_window_spec(keys, order)} {unbounded_frame})"
