"""Build JSON responses for scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.planning import hint_shuffle_join
from tillwise.models.prices import PriceModels
from tillwise.models.segments import SegmentModel
from tillwise.sources.requests import ENDPOINTS, HAS_RAW_FEATURES, explode_instances


def build_responses(
    requests_df: DataFrame, segment_model: SegmentModel, price_models: PriceModels
) -> DataFrame:
    """Return one row per parsed request with its ``status`` and, if 'ok', a ``{"predictions": [...]}`` body.

    Predictions preserve instance order and contain ``instance_no``, ``id``, ``cluster``, ``precio``
    (null for the 'segment' endpoint) and the scaled ``features`` passed to the models. Response size
    is proportional to request size.
    """
    instances = explode_instances(requests_df)
    segmented = segment_model.assign(instances.where(HAS_RAW_FEATURES)).unionByName(
        instances.where("endpoint = 'price'")
    )
    predictions = (
        segmented.withColumn(
            "price_model", F.expr("if(endpoint = 'segment', NULL, cluster)")
        )
        .withColumn("precio", price_models.price("price_model"))
        .withColumn("features", F.struct(*segment_model.features))
        .groupBy("request_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(instance_no, id, cluster, precio, features))) AS predictions"
            )
        )
    )
    body_expr = "to_json(struct(coalesce(predictions, array()) AS predictions), map('ignoreNullFields', 'false'))"
    status_expr = f"if(endpoint IN {ENDPOINTS}, if(instances IS NULL, 'unusable body', 'ok'), 'unknown endpoint')"
    return (
        requests_df.selectExpr("request_id", "endpoint", f"{status_expr} AS status")
        .join(hint_shuffle_join(predictions), "request_id", "left")
        .selectExpr(
            "request_id",
            "endpoint",
            "status",
            f"if(status = 'ok', {body_expr}, NULL) AS response_body",
        )
    )
