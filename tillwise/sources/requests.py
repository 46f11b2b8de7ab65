"""Scoring requests: JSON bodies of the form ``{"instances": [{...}, ...]}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwise.functions.numeric import finite
from tillwise.functions.planning import with_pushdown_barrier
from tillwise.schema import DOUBLE, INT, LONG, SEGMENT_FEATURES, STRING, make_schema

ENDPOINTS = ("segment", "price", "routed")
# Callers of the 'price' endpoint send features that are already scaled.
HAS_RAW_FEATURES = "endpoint IN ('segment', 'routed')"

_CATEGORICAL_COLUMNS = ("id_marca", "ultima_marca_comprada", "id_marca_mode", "cluster")
INSTANCE_SCHEMA = make_schema(
    id=LONG,
    **dict.fromkeys(SEGMENT_FEATURES, DOUBLE),
    **dict.fromkeys(_CATEGORICAL_COLUMNS, INT),
)

# Spark ignores trailing text after a JSON value; wrapping the body in an envelope makes it a syntax error. A body cannot
# close the envelope early without containing its own hash (`seal`), and injected keys are caught by the key count check.
_ENVELOPE = """concat('{"bodies": [', request_body, '], "seal": "', seal, '"}')"""
_ENVELOPE_SCHEMA = make_schema(
    bodies=ArrayType(make_schema(instances=ArrayType(INSTANCE_SCHEMA))), seal=STRING
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request body into ``instances``. Invalid bodies go to ``rejected_body``, with null ``instances``.

    A body is valid if it is a single JSON object whose ``instances`` is an array containing only objects.
    """
    envelope = F.from_json(F.expr(_ENVELOPE), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    instances = F.expr(f"""
        CASE WHEN envelope.seal = seal AND size(envelope.bodies) = 1 AND size(json_object_keys({_ENVELOPE})) = 2
              AND NOT exists(envelope.bodies[0].instances, instance -> instance IS NULL)
        THEN envelope.bodies[0].instances END
    """)
    return (
        requests.withColumn("seal", F.sha2("request_body", 256))
        .withColumn("envelope", with_pushdown_barrier(envelope))
        .withColumn("instances", with_pushdown_barrier(instances))
        .withColumn(
            "rejected_body", F.expr("if(instances IS NULL, request_body, NULL)")
        )
        .drop("seal", "envelope", "request_body")
    )


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests with invalid bodies, as originally logged."""
    return parsed.where("instances IS NULL").selectExpr(
        "request_id", "received_at", "endpoint", "rejected_body AS request_body"
    )


def explode_instances(parsed: DataFrame) -> DataFrame:
    """Return one row per instance. Values that are not finite numbers of the column's type are null."""
    records = parsed.selectExpr(
        "request_id", "endpoint", "posexplode(instances) AS (instance_no, instance)"
    )
    return records.select(
        "request_id", "instance_no", "endpoint", "instance.*"
    ).withColumns({feature: F.expr(finite(feature)) for feature in SEGMENT_FEATURES})
