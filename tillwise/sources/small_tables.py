"""Create, collect and broadcast small tables, such as models and statistics. Collects and broadcasts are size-checked."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.planning import hint_shuffle_join
from tillwise.settings import MAX_BROADCAST_ROWS
from tillwise.sources.scratch import checkpoint

MAX_SMALL_ROWS = 250_000


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from Python tuples. Using Arrow keeps the data in the JVM, with a known size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a table whose size is independent of data volume as an Arrow table. Raise above ``MAX_SMALL_ROWS``."""
    table = df.limit(MAX_SMALL_ROWS + 1).toArrow()
    if table.num_rows > MAX_SMALL_ROWS:
        raise ValueError(
            f"Expected at most {MAX_SMALL_ROWS} rows of ({', '.join(df.columns)})"
        )
    return table


def fetch(df: DataFrame) -> list[dict]:
    """Collect ``df`` with ``collect_as_arrow`` and return one dict per row."""
    return collect_as_arrow(df).to_pylist()


def check_broadcast_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``df`` and whether its row count is within the broadcast limit."""
    df = checkpoint(df)
    return df, df.count() <= MAX_BROADCAST_ROWS.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint, or a shuffle join hint if it exceeds the broadcast limit."""
    df, is_small = check_broadcast_size(df)
    return F.broadcast(df) if is_small else hint_shuffle_join(df)
