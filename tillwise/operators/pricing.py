"""Score visits with price models and evaluate the predictions.

A model uses only a few visit-level features, so each customer has few distinct feature combinations.
Each combination is scored once, regardless of how many visits share it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillwise.functions.numeric import array_expr
from tillwise.functions.planning import hint_shuffle_join
from tillwise.models.prices import PriceModels
from tillwise.models.segments import SegmentModel
from tillwise.operators.brands import add_unit_cost
from tillwise.operators.distribution import Distribution
from tillwise.operators.history import VisitHistory
from tillwise.operators.modelling import LABEL, VISIT_COLUMNS, ModellingData
from tillwise.operators.visits import HAS_PRICE, IS_BRAND_SALE
from tillwise.schema import BRANDS, LONG, PRICE_COLUMNS, make_schema

_EXPLODE_BRAND_PRICES = "posexplode_outer(brand_prices) AS (brand_no, prices)"


def predict_visit_prices(
    history: VisitHistory,
    segment_model: SegmentModel,
    models: PriceModels,
    use_all_models: bool = False,
    bundled: bool = False,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Predict a price for every visit and brand using the model for the customer's segment.

    With ``use_all_models``, every segment's model is applied and identified by ``model_cluster``. The profiling pass
    also collects each customer's distinct visit feature combinations, so visits are scanned once for that and once
    to join the prices. Given the history's precomputed ``profiles``, the first pass collects only the combinations.

    ``bundled`` returns the same prices in far fewer rows to reduce storage and shuffle size. Each row lists in
    ``visit_seqs`` some of a customer's visits that share the same ``brand_prices``; ``visit_seq`` is the first of them.
    """
    visit_features = [
        name for name in models.features if name in VISIT_COLUMNS and name != "id_marca"
    ]
    model_cluster = (
        f"explode({array_expr(sorted(models.by_segment))}::array<int>)"
        if use_all_models
        else "cluster"
    )
    if profiles is None:
        model_inputs = history.profiles(situation=visit_features)
    else:
        model_inputs = history.cards.fold(history.visits, visit_features).join(
            hint_shuffle_join(profiles), "id"
        )
    predictions = (
        segment_model.assign(model_inputs)
        .selectExpr("*", f"{model_cluster} AS model_cluster")
        .withColumn("brand_prices", models.brand_prices("model_cluster"))
        .select("id", *visit_features, "cluster", "model_cluster", "brand_prices")
    )
    keys = ["model_cluster", "id", "cluster"] if use_all_models else ["id", "cluster"]
    prices = history.cards.join(
        history.visits, predictions, also_on=visit_features
    ).select("visit_seq", *keys, "brand_prices")
    if bundled:
        return prices.mapInArrow(
            _bundle_adjacent_rows,
            StructType([*prices.schema, *make_schema(visit_seqs=ArrayType(LONG))]),
        )
    return _explode_brand_prices(prices)


def explode_price_bundles(bundles: DataFrame) -> DataFrame:
    """Explode bundled prices into one row per visit and brand, preserving any additional columns."""
    return _explode_brand_prices(
        bundles.withColumn("visit_seq", F.explode("visit_seqs")).drop("visit_seqs")
    )


def _explode_brand_prices(prices: DataFrame) -> DataFrame:
    other_columns = (
        "prices" if name == "brand_prices" else name
        for name in prices.columns
        if name != "visit_seq"
    )
    return prices.selectExpr("*", _EXPLODE_BRAND_PRICES).selectExpr(
        "visit_seq", "brand_no + 1 AS id_marca", *other_columns
    )


def _bundle_adjacent_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent rows that differ only in ``visit_seq``. Bundles never span batches, even for skewed customers."""
    for batch in filter(len, batches):
        visit_seqs, *keys, prices = batch.columns
        price_bits = (
            prices.flatten()
            .to_numpy(zero_copy_only=False)
            .view(np.int64)
            .reshape(-1, len(BRANDS))
        )
        values = np.column_stack([*(key.fill_null(-1) for key in keys), price_bits])
        run_starts = np.flatnonzero(
            np.append(True, (values[1:] != values[:-1]).any(axis=1))
        )
        bundled_seqs = pa.ListArray.from_arrays(
            np.append(run_starts, len(batch)).astype(np.int32), visit_seqs
        )
        yield batch.take(run_starts).append_column("visit_seqs", bundled_seqs)


def predict_own_brand_prices(data: ModellingData, models: PriceModels) -> DataFrame:
    """Add ``cluster`` and the ``predicted`` price for each visit's own brand; null if the customer has no profile."""
    visit_features = data.visit_columns(models.features)
    model_inputs = data.cards.fold(data.visits, visit_features).join(
        hint_shuffle_join(data.customers), "id", "left"
    )
    predictions = model_inputs.select(
        "id", *visit_features, "cluster", models.price().alias("predicted")
    )
    return data.cards.join(data.visits, predictions, also_on=visit_features)


def customer_price_list(
    data: ModellingData, models: PriceModels, margins: DataFrame
) -> DataFrame:
    """Return the predicted price, shelf price and unit margin per brand as of each customer's latest visit."""
    struct_fields = dict.fromkeys(
        [
            "dia_visita",
            "visit_seq",
            *PRICE_COLUMNS,
            *data.visit_columns(models.features),
        ]
    )
    latest_visits = data.visits.groupBy("id").agg(
        F.expr(f"max(struct({', '.join(struct_fields)})) AS last")
    )
    prices = (
        latest_visits.select("id", "last.*")
        .join(hint_shuffle_join(data.customers), "id")
        .withColumn("brand_prices", models.brand_prices())
        .selectExpr(
            "id",
            "visit_seq",
            "cluster",
            f"{array_expr(PRICE_COLUMNS)} AS shelf_prices",
            _EXPLODE_BRAND_PRICES,
        )
        .selectExpr(
            "*", "brand_no + 1 AS id_marca", "shelf_prices[brand_no] AS shelf_price"
        )
    )
    return add_unit_cost(prices, margins).selectExpr(
        "id",
        "id_marca",
        "visit_seq",
        "cluster",
        "prices",
        "shelf_price",
        "prices - unit_cost AS unit_margin",
    )


def aggregate_examples(
    data: ModellingData, features: Sequence[str], also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate labelled visits by customer and visit features into the label's count, mean and variance."""
    visit_features = data.visit_columns(["id_marca", *features])
    return data.where(HAS_PRICE).grouped(
        [*visit_features, *also_by],
        f"avg({LABEL}) AS label_mean",
        f"var_pop({LABEL}) AS label_variance",
    )


def squared_error_expr(prediction: str) -> str:
    """Return a SQL expression for the sum of squared errors over the visits in one ``aggregate_examples`` row."""
    return f"n * (pow({prediction} - label_mean, 2) + label_variance)"


def mean_squared_error_expr(prediction: str) -> str:
    """Return a SQL aggregate that computes the visit-level MSE from ``aggregate_examples`` rows."""
    return f"sum({squared_error_expr(prediction)}) / sum(n)"


def price_errors(data: ModellingData, models: PriceModels) -> DataFrame:
    """Compute the mean error and MSE per segment and brand, along with the segment-level ``mse``."""
    segment_window = "OVER (PARTITION BY cluster)"
    return (
        aggregate_examples(data, models.features)
        .withColumn("estimate", models.price())
        .groupBy("cluster", "id_marca")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * (estimate - label_mean)) / sum(n) AS mean_error"),
            F.expr(f"{mean_squared_error_expr('estimate')} AS brand_mse"),
        )
        .selectExpr(
            "*", f"sum(n * brand_mse) {segment_window} / sum(n) {segment_window} AS mse"
        )
    )


def compare_models(
    data: ModellingData, champion: PriceModels, challenger: PriceModels
) -> DataFrame:
    """Compare MSE for each segment with a challenger, which wins if strictly better or if there is no champion."""
    return (
        aggregate_examples(
            data.in_segments(list(challenger.by_segment)),
            [*champion.features, *challenger.features],
        )
        .withColumns({"champion": champion.price(), "challenger": challenger.price()})
        .groupBy("cluster")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"{mean_squared_error_expr('champion')} AS champion_mse"),
            F.expr(f"{mean_squared_error_expr('challenger')} AS challenger_mse"),
        )
        .selectExpr(
            "*",
            "champion_mse IS NULL OR challenger_mse < champion_mse AS challenger_wins",
        )
    )


def compare_predictions(visits: DataFrame, condition: str = "true") -> DataFrame:
    """Compare ``champion_predicted`` with the challenger's ``predicted``, like ``compare_models`` but in one row.

    Errors are computed over the visits that have both predictions and satisfy ``condition``.
    """
    filter_clause = f"FILTER (WHERE {condition} AND predicted IS NOT NULL AND champion_predicted IS NOT NULL)"
    champion_mse, challenger_mse = (
        f"avg(pow({name} - {LABEL}, 2)) {filter_clause}"
        for name in ("champion_predicted", "predicted")
    )
    return visits.selectExpr(
        f"count(*) {filter_clause} AS n",
        f"{champion_mse} AS champion_mse",
        f"{challenger_mse} AS challenger_mse",
        f"coalesce({challenger_mse} < {champion_mse}, count(champion_predicted) = 0 AND count(*) > 0) AS challenger_wins",
    )


def actual_vs_predicted_distribution(
    data: ModellingData, models: PriceModels
) -> Distribution:
    """Return the distributions of 'actual' and 'predicted' purchase prices per segment and brand."""
    keys = ["cluster", "id_marca", "series"]
    counts = (
        data.where(IS_BRAND_SALE)
        .grouped([*data.visit_columns(models.features), LABEL])
        .withColumn("estimate", models.price())
        .selectExpr(
            "*",
            f"stack(2, 'actual', {LABEL}, 'predicted', estimate) AS (series, value)",
        )
        .groupBy(*keys, "value")
        .agg(F.expr("sum(n) AS n"))
    )
    return Distribution(counts, keys)
