"""DuckDB SQL specifications of each job's output. Tests validate the Spark jobs against these reference queries.

Each query is stored as ``sql/<name>.sql`` in its job's package. Queries favor clarity over performance and assume
the default config. ``{{other}}`` includes another specification as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_specification(name: str) -> bool:
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Return the named specification as a self-contained query over the raw tables."""
    return build_standalone_query(f"{{{{{name}}}}}")


def build_standalone_query(relation: str) -> str:
    """Build a query that selects from ``relation``, expanding any specifications it references."""
    return f"WITH run AS (SELECT DATE '2023-12-31' AS as_of)\nSELECT * FROM {_expand_includes(relation)}"


def _expand_includes(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_includes(_SQL_FILES[match[1]].read_text(encoding='utf-8'))})",
        sql,
    )
