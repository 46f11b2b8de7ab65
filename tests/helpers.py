"""Helpers for discovering queries, running their reference SQL and comparing results."""

import inspect

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.datasets import DATA_TABLES, MODEL_TABLES
from tillwise.queries import (
    customers,
    definitions,
    segments,
)


def get_selected_cases(request) -> list[dict]:
    """Return the parameters of the requesting module's parametrised tests selected for this session."""
    items = (item for item in request.session.items if item.module is request.module)
    return [item.callspec.params for item in items if hasattr(item, "callspec")]


def run_reference_query(name, data_dir) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        for table in DATA_TABLES + MODEL_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(definitions.render_sql(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (_normalize_schema(table) for table in (actual, expected))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-11
    )


def _normalize_schema(table) -> pa.Table:
    """Return an Arrow table with nullability constraints and time zones removed."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(
        types_mapper={pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}.get
    )
    sort_columns = sorted(pdf.columns, key=lambda name: pdf[name].dtype == np.float64)
    return pdf.loc[pdf.round(8).sort_values(sort_columns).index].reset_index(drop=True)


def collect_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as tuples, sorted by the selected columns (all columns by default)."""
    selected = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected.coalesce(1)
        .sortWithinPartitions(*selected.columns)
        .collect()
    ]
