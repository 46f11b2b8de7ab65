"""Hints for the Catalyst optimiser."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator to block predicate pushdown.

    Catalyst would otherwise inline an expensive expression into every filter on it. If the expression references
    many derived columns, the constraints inferred from such a filter also grow exponentially.
    """
    return F.explode_outer(F.array(column))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use when both sides grow with the data.

    Spark estimates a scan by its compressed size, so a few columns of millions of visits can appear small.
    """
    return df.hint("merge")
