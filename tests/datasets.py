"""Builders for small test tables. All rows generated or corrupted here are synthetic."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schema import PRICE_COLUMNS, PROMO_COLUMNS, VISIT_SCHEMA

DATA_TABLES = ("visits", "visit_feed", "visit_lines", "scoring_requests")
MODEL_TABLES = ("segment_model", "price_features", "price_trees")
SHELF_PRICES = (1.0, 1.5, 2.0, 2.5, 3.0)
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

# Request bodies that are invalid JSON on their own, but would parse if spliced into an enclosing object.
UNBALANCED_BODIES = (
    '{"instances":[{"edad":1}]}], "x": [1',
    '{"instances":[{"edad":1}]}], "bodies": [{"instances":[{"edad":9}]}',
    '{"instances":[{"edad":1}]}], "seal": "", "end": 51}',
)


def make_visit(visit_seq, card, day, brand=0, units=0, promo_brand=0, **overrides):
    """Build a visit row with fixed shelf prices. A non-zero ``brand`` marks it as a purchase."""
    return {
        **dict.fromkeys(VISIT_SCHEMA.names, 1),
        **dict(zip(PRICE_COLUMNS, SHELF_PRICES)),
        **{
            column: int(brand_id == promo_brand)
            for brand_id, column in enumerate(PROMO_COLUMNS, start=1)
        },
        "visit_seq": visit_seq,
        "id": card,
        "dia_visita": day,
        "incidencia_compra": int(bool(brand)),
        "id_marca": brand,
        "cantidad": units,
        **overrides,
    }


def make_delivery(delivery_id, hour, row):
    return {
        "delivery_id": delivery_id,
        "received_at": BASE_TIMESTAMP + timedelta(hours=hour),
        **row,
    }


def create_dataframe(spark, rows, schema=VISIT_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path, rows, schema=VISIT_SCHEMA):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def write_edge_case_dataset(source, target):
    """Copy the dataset with extra nulls, non-finite prices, a third of visits on one card and no segment 1 trees."""
    rng = np.random.default_rng(7)
    for name in DATA_TABLES + MODEL_TABLES:
        shutil.copyfile(source / f"{name}.parquet", target / f"{name}.parquet")

    visits = read_table(source, "visits")
    rows = visits.to_pylist()
    skewed_card, null_price_card = sorted({row["id"] for row in rows} - {None})[:2]
    for row in rows:
        if rng.random() < 0.25:
            row["id"] = skewed_card
            row["dia_visita"] = 400 if rng.random() < 0.5 else row["dia_visita"]
        if row["id"] == null_price_card:
            row.update(dict.fromkeys(PRICE_COLUMNS), id_marca=2, incidencia_compra=1)
        elif rng.random() < 0.03:
            row[rng.choice(PRICE_COLUMNS)] = rng.choice([np.inf, -np.inf, np.nan])
        if rng.random() < 0.2:
            row[rng.choice(VISIT_SCHEMA.names[1:])] = None
    rng.shuffle(rows)
    pq.write_table(pa.Table.from_pylist(rows, visits.schema), target / "visits.parquet")

    for name in ("visit_feed", "scoring_requests"):
        table = read_table(source, name)
        pq.write_table(
            pa.concat_tables([table, table.take([3] * 50)]), target / f"{name}.parquet"
        )
    trees = read_table(source, "price_trees")
    pq.write_table(
        trees.filter(trees["cluster_no"].to_numpy() != 1),
        target / "price_trees.parquet",
    )
    return str(target)


def write_dataset_with_visits(source, target, visits):
    """Write a dataset with the source's model tables and the given visits, leaving the other tables empty."""
    for name in DATA_TABLES + MODEL_TABLES:
        table = read_table(source, name)
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            target / f"{name}.parquet",
        )
    write_rows(target / "visits.parquet", visits)
    return str(target)
