"""Reference SQL definitions of the queries, in the DuckDB dialect.

The files are in each package's ``sql`` folder and reference the snapshot tables by name. They are
written for clarity, with windows and joins that would not scale. The tests validate the Spark jobs
against their results.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load ``NAME.sql``, recursively expanding each ``${OTHER}`` placeholder into a subquery."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
