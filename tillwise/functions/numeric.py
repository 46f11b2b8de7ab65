"""Numeric expressions built as Spark SQL strings.

Jobs apply these to dozens of columns at a time. A SQL string needs a single JVM call, whereas the same
expression built from ``Column`` operators takes several calls per operator.
"""

import math
import sys
from collections.abc import Iterable, Sequence

# Spreads and distances below this are floating-point noise and count as zero.
TOLERANCE = 1e-9


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_expr(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def name_at(names: Sequence[str], index_expr: str) -> str:
    """Look up a name by 0-based index. Grouping by index and resolving names afterwards keeps grouping keys small."""
    return f"{array_expr(map(repr, names))}[{index_expr}]"


def finite(column: str) -> str:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return f"CASE WHEN abs(`{column}`::double) <= {double_literal(sys.float_info.max)} THEN `{column}`::double END"


def seeded_hash(key: str, *seeds: object) -> str:
    """Hash the key and seeds to a deterministic pseudo-random bigint. Distinct bigint keys never collide."""
    return f"xxhash64({', '.join(map(str, seeds))}, {key})"


def seeded_uniform(key: str, *seeds: object) -> str:
    """Generate a pseudo-random double in [0, 1) that is deterministic across runs, retries and partitionings."""
    return f"(shiftrightunsigned({seeded_hash(key, *seeds)}, 11) / {double_literal(2**53)})"


def squared_distances_to(
    points: Iterable[Sequence[float]], columns: Sequence[str]
) -> str:
    """Build an array of squared Euclidean distances from the row to each of ``points``."""

    def build_distance_expr(point: Sequence[float]) -> str:
        diffs = (
            f"(`{column}` - {double_literal(value)})"
            for column, value in zip(columns, point, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return array_expr(map(build_distance_expr, points))


def median_of_sorted(sorted_values: str) -> str:
    """Compute the median of a sorted array, or null if it is empty."""
    lower = f"get({sorted_values}, shiftright(size({sorted_values}) - 1, 1))"
    upper = f"get({sorted_values}, shiftright(size({sorted_values}), 1))"
    return f"(double({lower}) + {upper}) / 2"


def logistic_response(x: str, a: str, b: str) -> str:
    """Evaluate the demand curve ``1 / (1 + exp(a + b x))``. The result stays within [0, 1] even if exp overflows."""
    return f"(1 / (1 + exp({a} + {b} * {x})))"
