"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.settings import MAX_BROADCAST_ROWS, shuffle_partitions
from tillwise.sources.scratch import stage_as_parquet


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which must have one row per key, salting the keys to mitigate skew.

    A lookup row is replicated only for the salt values its key occurs with, so there are never more replicas than
    rows in ``df``. The keys and ``salt_by`` are evaluated twice and should be cheap to compute.
    """
    salted_df = df.withColumn(
        "_lane", F.pmod(F.hash(salt_by), F.lit(shuffle_partitions(df.sparkSession)))
    )
    replicated_df = (
        salted_df.select(*keys, "_lane")
        .distinct()
        .join(hint_shuffle_join(lookup_df), list(keys))
    )
    return salted_df.join(
        hint_shuffle_join(replicated_df), [*keys, "_lane"], "left"
    ).drop("_lane")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Left-join with a broadcast if ``lookup_df`` is small enough, otherwise with ``salted_lookup``.

    Size is measured by row count, so lookup rows must be narrow. The lookup table is staged and counted here, unless
    the caller has already done both and passes ``n_lookup_rows``.
    """
    if n_lookup_rows is None:
        lookup_df = stage_as_parquet(lookup_df)
        n_lookup_rows = lookup_df.count()
    if n_lookup_rows <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_lookup(df, lookup_df, keys, salt_by)
