"""Read visits from CSV exports, which vary in quoting, padding, line endings and null markers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.functions.numeric import array_expr
from tillwise.functions.planning import with_pushdown_barrier
from tillwise.operators.running import running_totals
from tillwise.schema import DOUBLE, LINE_SCHEMA, VISIT_SCHEMA
from tillwise.sources.scratch import checkpoint, stage_as_parquet
from tillwise.sources.small_tables import broadcast_if_small
from tillwise.sources.tables import MissingColumnError, read_table

CSV_SCHEMA = StructType([field for field in VISIT_SCHEMA if field.name != "visit_seq"])

_SPLIT_KEYS = ["file_name", "split_start"]
_PADDING_PATTERN = r"[ \t\r]*+"
_MISSING_VALUE_PATTERN = "NA|NaN|null"


def read_visit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from CSV files, or from a ``*.parquet`` table that already contains them.

    A header may list columns in any order and include extra ones. ``line_text`` is always the raw line. Lines from
    CSV files also have ``arranged``: their fields in ``CSV_SCHEMA`` order, or null if the field count differs from
    the header's.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, LINE_SCHEMA)
    lines = stage_as_parquet(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    return (
        lines.join(broadcast_if_small(_get_split_metadata(lines)), _SPLIT_KEYS)
        .withColumn("fields", F.split("line_text", ","))
        .selectExpr(
            "position + id_offset + 1 AS line_id",
            "file_name",
            "int(position + line_offset + 1) AS line_no",
            "line_text",
            "if(size(fields) = n_fields, array_join(transform(places, at -> fields[at - 1]), ','), NULL) AS arranged",
        )
    )


def _get_split_metadata(lines: DataFrame) -> DataFrame:
    """Return each file split's line number offsets and the index of each column in its file's header.

    Lines are joined by split rather than by file, so that a very large file does not skew the join.
    """
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        F.expr("count(*) AS n"),
        F.expr("min(position) AS first_position"),
        F.expr("min_by(line_text, position) AS top"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    splits = running_totals(
        checkpoint(split_stats), keys=[], order=_SPLIT_KEYS, measures=["n"]
    ).select(
        *_SPLIT_KEYS,
        F.expr("n_running - n - first_position AS id_offset"),
        (F.sum("n").over(file_window) - F.expr("n + first_position")).alias(
            "line_offset"
        ),
        F.split(
            F.regexp_replace(F.first("top").over(file_window), r'[\s"\ufeff]', ""), ","
        ).alias("names"),
    )
    column_indices = f"transform({array_expr(map(repr, CSV_SCHEMA.names))}, name -> int(array_position(names, name))) AS places"
    splits = splits.selectExpr("*", column_indices, "size(names) AS n_fields")
    if invalid_split := splits.where("array_contains(places, 0)").first():
        missing = ", ".join(
            name for name in CSV_SCHEMA.names if name not in invalid_split.names
        )
        raise MissingColumnError(
            f"Required columns are missing from {invalid_split.file_name}: {missing}"
        )
    return splits.drop("names")


def _field_pattern(field: StructField) -> str:
    fraction_digit = "[0-9]" if field.dataType == DOUBLE else "0"
    value_pattern = rf"(?:-?[0-9]++(?:\.{fraction_digit}++)?|{_MISSING_VALUE_PATTERN}|)"
    return f'{_PADDING_PATTERN}(?>"{value_pattern}"|{value_pattern}){_PADDING_PATTERN}'


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, skipping headers and blanks. Split the result with ``accepted_visits`` and ``rejected_lines``.

    A line must contain one plain decimal number or missing value for each column of ``CSV_SCHEMA``, and
    integer columns require whole numbers within the type's range. No other validation is applied.
    """
    text = F.col("arranged" if "arranged" in lines.columns else "line_text")
    is_well_formed = text.rlike(rf"\A{','.join(map(_field_pattern, CSV_SCHEMA))}\z")
    # Strip padding, quotes, null markers and trailing ".0", leaving plain numbers in well-formed lines.
    cleaned_text = F.regexp_replace(text, r"[^-0-9.,]++|\.0++(?![0-9])", "")
    record = F.from_csv(
        F.when(is_well_formed, cleaned_text),
        f"{CSV_SCHEMA.toDDL()}, out_of_range STRING",
        {"columnNameOfCorruptRecord": "out_of_range"},
    )
    has_data = (F.col("line_no") != 1) & ~F.col("line_text").rlike(
        rf"\A{_PADDING_PATTERN}\z"
    )
    reason = (
        F.when(text.isNull(), "does not fit the header")
        .when(F.isnull("record"), "malformed")
        .when(F.isnotnull("record.out_of_range"), "number out of range")
    )
    rejection = F.when(
        reason.isNotNull(), F.struct(*LINE_SCHEMA.names, reason.alias("reason"))
    )
    parsed = lines.where(has_data).withColumn("record", with_pushdown_barrier(record))
    fields = (f"record.{name}" for name in CSV_SCHEMA.names)
    return parsed.select(
        F.col("line_id").alias("visit_seq"), *fields, rejection.alias("rejection")
    )


def accepted_visits(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed visits. ``visit_seq`` is the ``line_id``, so file order breaks ties within a day."""
    return parsed.where("rejection IS NULL").drop("rejection")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source location and ``reason``."""
    return parsed.where("rejection IS NOT NULL").select("rejection.*")
