"""Row-level validation rules and spend features for visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import finite
from tillwise.schema import BRANDS, NO_BRAND, PRICE_COLUMNS, PROMO_COLUMNS
from tillwise.sources.tables import require_columns

# Validation rule per column, in the order in which failures are reported. Null values fail validation.
VALIDITY_RULES = {
    "id": "id IS NOT NULL",
    "dia_visita": "dia_visita IS NOT NULL",
    "incidencia_compra": "incidencia_compra BETWEEN 0 AND 1",
    "id_marca": f"id_marca BETWEEN {NO_BRAND} AND {max(BRANDS)}",
    "cantidad": "cantidad >= 0",
}

IS_PURCHASE = "incidencia_compra = 1"
HAS_PRICE = "precio_compra IS NOT NULL"
IS_PRICED_PURCHASE = f"{IS_PURCHASE} AND {HAS_PRICE}"
IS_BRAND_SALE = f"{IS_PRICED_PURCHASE} AND id_marca != {NO_BRAND}"
ANY_PROMOTION = "(" + " OR ".join(f"{flag} <=> 1" for flag in PROMO_COLUMNS) + ")"


def all_not_null_expr(columns: tuple[str, ...]) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def flag_invalid_visits(visits: DataFrame) -> DataFrame:
    """Add ``failed_column``: the first column that fails validation, or null for a valid visit."""
    require_columns(visits, VALIDITY_RULES, "the visits")
    failure_cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in VALIDITY_RULES.items()
    )
    return visits.selectExpr("*", f"CASE {failure_cases} END AS failed_column")


def valid_visits(visits: DataFrame) -> DataFrame:
    """Return the visits that pass every validation rule. The predicate is pushed down to the file scan."""
    require_columns(visits, VALIDITY_RULES, "the visits")
    return visits.where(" AND ".join(VALIDITY_RULES.values()))


def invalid_visits(visits: DataFrame) -> DataFrame:
    """Return invalid visits with all their columns plus ``failed_column``.

    Parquet statistics allow the scan to skip files with no invalid rows.
    """
    is_invalid = " OR ".join(
        f"{name} IS NULL OR NOT ({rule})" for name, rule in VALIDITY_RULES.items()
    )
    return flag_invalid_visits(visits).where(is_invalid)


def add_spend_features(visits: DataFrame) -> DataFrame:
    """Return valid visits with the purchase price, total spend and a flag for purchases during any promotion.

    Non-finite shelf prices become null. Price and spend are 0 when no brand was bought.
    """
    price_cases = " ".join(
        f"WHEN {brand} THEN {price_col}"
        for brand, price_col in zip(BRANDS, PRICE_COLUMNS)
    )
    return (
        valid_visits(visits)
        .withColumns(
            {price_col: F.expr(finite(price_col)) for price_col in PRICE_COLUMNS}
        )
        .selectExpr("*", f"CASE id_marca {price_cases} ELSE 0D END AS precio_compra")
        .selectExpr(
            "*",
            "precio_compra * cantidad AS total_dia",
            f"int(cantidad != 0 AND {ANY_PROMOTION}) AS compra_promo",
        )
    )
