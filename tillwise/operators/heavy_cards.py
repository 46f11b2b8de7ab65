"""Skew handling for customer IDs with too many visits for one task, such as a guest card shared by all tills."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.numeric import array_expr
from tillwise.functions.planning import hint_shuffle_join
from tillwise.settings import (
    SKEW_THRESHOLD_VISITS,
    ROWS_PER_TASK,
    shuffle_partitions,
    required_partitions,
)
from tillwise.sources.small_tables import broadcast_if_small, check_broadcast_size

# Maximum number of skewed IDs to inline in query plans as literals. Larger sets use a lookup join.
MAX_LISTED_CARDS = 1000

# Salt buckets for a customer at the skew threshold. The count grows with visits, up to a per-partition cap.
_SALT_BUCKETS_AT_THRESHOLD = 32
_SALT_BUCKETS_PER_PARTITION = 4
_SALT_EXPR = "pmod(hash(visit_seq), coalesce(n_lanes, 1)) AS lane"


@dataclass(frozen=True)
class SkewedCustomers:
    """Customers whose visits must never be shuffled to a single partition, with their salt bucket counts.

    A small set is stored in ``ids`` and ``lanes`` (the bucket counts), and a larger one in ``table``. ``tasks`` is
    the number of partitions for a shuffle of all customers' visits; 0 lets Spark decide.
    """

    ids: tuple[int, ...] = ()
    lanes: tuple[int, ...] = ()
    table: DataFrame | None = None
    tasks: int = 0

    @classmethod
    def find(cls, visits: DataFrame) -> Self:
        """Detect skewed customers by counting visits in a scan of the ``id`` column."""
        spark = visits.sparkSession
        counts = visits.where("id IS NOT NULL").groupBy("id").count()
        is_skewed = f"count > {SKEW_THRESHOLD_VISITS.of(spark)}"
        n_buckets = _salt_bucket_count_expr(spark, "count")
        # Also aggregate a grand total over all customers under a null id, which sorts first.
        totals = counts.selectExpr(
            f"explode(if({is_skewed}, array(NULL, id), array(NULL))) AS id", "count"
        )
        totals = (
            totals.groupBy("id")
            .agg(F.expr("sum(count) AS count"))
            .selectExpr("id", n_buckets, "count")
        )
        rows = totals.orderBy("id").take(MAX_LISTED_CARDS + 2)
        skewed = [row[:2] for row in rows[1:]]
        n_tasks = required_partitions(spark, rows[0]["count"] if rows else 0)
        if len(skewed) <= MAX_LISTED_CARDS:
            return cls(*zip(*skewed), tasks=n_tasks)
        return cls(
            table=broadcast_if_small(
                counts.where(is_skewed).selectExpr("id", n_buckets)
            ),
            tasks=n_tasks,
        )

    def __bool__(self) -> bool:
        return bool(self.ids) or self.table is not None

    def ordinary(self, visits: DataFrame) -> DataFrame:
        return (
            self._with_lanes(visits)
            .where("n_lanes IS NULL")
            .selectExpr(*visits.columns)
            if self
            else visits
        )

    def heavy(self, visits: DataFrame) -> DataFrame:
        return (
            self._with_lanes(visits)
            .where("n_lanes IS NOT NULL")
            .selectExpr(*visits.columns)
        )

    def dealt(self, visits: DataFrame, *keys: str | Column) -> DataFrame:
        """Repartition by ``keys`` so that partition size does not grow with the table.

        Spark co-partitions the other side of a subsequent join to match.
        """
        return (
            visits.repartition(self.tasks, *keys)
            if self.tasks
            else visits.repartition(*keys)
        )

    def fold(
        self, visits: DataFrame, columns: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        """Aggregate visits by customer and ``columns``, with row count ``n``, ready for a join on ``id``.

        In a large table, non-skewed customers are aggregated after the shuffle. Their visits are so scattered that
        map-side aggregation would hold nearly one group per row.
        """

        def aggregate_visits(df: DataFrame) -> DataFrame:
            return df.groupBy("id", *columns).agg(
                F.expr("count(*) AS n"), *map(F.expr, agg_exprs)
            )

        if not self.tasks:
            return aggregate_visits(visits)
        aggregated = aggregate_visits(self.dealt(self.ordinary(visits), "id"))
        return (
            aggregated.union(self.dealt(aggregate_visits(self.heavy(visits)), "id"))
            if self
            else aggregated
        )

    def join(
        self, visits: DataFrame, lookup: DataFrame, also_on: Sequence[str] = ()
    ) -> DataFrame:
        """Inner-join visits to ``lookup`` on ``id`` and, with null-safe equality, on the ``also_on`` columns.

        Skewed customers' visits are salted by ``visit_seq``, and only their lookup rows are replicated per bucket.
        """
        keys = ["id"]
        if self:
            visits = self._with_lanes(visits).selectExpr(
                "* EXCEPT (n_lanes)", _SALT_EXPR
            )
            explode_salt_expr = "explode(sequence(0, coalesce(n_lanes, 1) - 1)) AS lane"
            lookup = self._with_lanes(lookup).selectExpr(
                "* EXCEPT (n_lanes)", explode_salt_expr
            )
            keys.append("lane")
        if self.tasks:
            visits = self.dealt(visits, *keys, *_null_safe_keys(visits, also_on))
        aliases = {key: f"lookup_{key}" for key in [*keys, *also_on]}
        condition = " AND ".join(
            f"{key} {'=' if key in keys else '<=>'} {alias}"
            for key, alias in aliases.items()
        )
        joined = visits.join(
            hint_shuffle_join(lookup.withColumnsRenamed(aliases)), F.expr(condition)
        )
        return joined.drop("lane", *aliases.values())

    def join_days(self, skewed_visits: DataFrame, daily_stats: DataFrame) -> DataFrame:
        """Join per-customer daily statistics to skewed visits, broadcasting when possible to avoid a shuffle.

        Otherwise, use a salted join. Each daily row is replicated only to the salt buckets that contain its visits,
        so it never has more copies than visits.
        """
        join_keys = ["id", "dia_visita"]
        daily_stats, can_broadcast = check_broadcast_size(daily_stats)
        if can_broadcast:
            return skewed_visits.join(F.broadcast(daily_stats), join_keys)
        salted = self._with_lanes(skewed_visits).selectExpr(
            "* EXCEPT (n_lanes)", _SALT_EXPR
        )
        replicated_stats = (
            salted.select(*join_keys, "lane")
            .distinct()
            .join(hint_shuffle_join(daily_stats), join_keys)
        )
        return salted.join(
            hint_shuffle_join(replicated_stats), [*join_keys, "lane"]
        ).drop("lane")

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count ``n_lanes``, which is null for non-skewed customers."""
        if self.table is not None:
            return df.join(self.table, "id", "left")
        if not self.ids:
            return df.selectExpr("*", "int(NULL) AS n_lanes")
        ids = [f"{id_}L" for id_ in self.ids]
        bucket_counts = self.lanes or [_SALT_BUCKETS_AT_THRESHOLD] * len(self.ids)
        bucket_count_expr = (
            f"map_from_arrays({array_expr(ids)}, {array_expr(bucket_counts)})[id]"
        )
        return df.selectExpr(
            "*", f"if(id IN ({', '.join(ids)}), {bucket_count_expr}, NULL) AS n_lanes"
        )


def _salt_bucket_count_expr(spark: SparkSession, visits: str) -> str:
    uncapped_buckets = f"ceil({_SALT_BUCKETS_AT_THRESHOLD} * {visits} / {max(SKEW_THRESHOLD_VISITS.of(spark), 1)})"
    n_partitions = f"greatest({shuffle_partitions(spark)}, ceil({visits} / {ROWS_PER_TASK.of(spark)}))"
    return f"int(least({uncapped_buckets}, {visits}, {_SALT_BUCKETS_PER_PARTITION} * {n_partitions})) AS n_lanes"


def _null_safe_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the partitioning expressions required for a null-safe (``<=>``) join on ``columns``."""
    pairs = (
        (F.coalesce(name, F.lit(0).cast(df.schema[name].dataType)), F.isnull(name))
        for name in columns
    )
    return [key for pair in pairs for key in pair]


def join_visits_to_customers(visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner-join visits to ``customers``, which must have one row per ``id``."""
    customers, can_broadcast = check_broadcast_size(customers)
    if can_broadcast:
        return visits.join(F.broadcast(customers), "id")
    return SkewedCustomers.find(visits).join(visits, customers)
