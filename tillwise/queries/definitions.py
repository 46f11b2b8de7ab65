"""Reference query definitions in plain DuckDB SQL over the input tables. Tests compare the Spark jobs against them.

Each file in ``sql/`` contains one SELECT. A ``{name}`` placeholder includes another file as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> set[str]:
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def render_sql(name: str) -> str:
    """Return the named SQL definition with its subquery placeholders recursively expanded."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
