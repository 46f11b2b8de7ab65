"""UTC date and time expressions built as Spark SQL strings, independent of the session time zone."""

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros(timestamp: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}))"


def truncate_to_utc_hour(timestamp: str) -> str:
    return f"timestamp_micros({_floor_micros(timestamp, MICROS_PER_HOUR)})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({_floor_micros(timestamp, MICROS_PER_DAY)} div {MICROS_PER_DAY}))"
