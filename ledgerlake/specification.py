"""DuckDB SQL specifications that define the expected query results for tests.

Each lives in the ``sql`` folder next to the query's code. ``$name`` inlines another specification as a subquery.
"""

import re
from pathlib import Path


def list_specification_names() -> set[str]:
    """Return the names of all specifications, including those used only as subqueries."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_specification_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_specification_sql(match[1])})", sql
    )
