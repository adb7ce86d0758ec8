"""Independent reference implementations of the jobs in plain DuckDB SQL.

Each query lives in the ``sql`` directory next to the code it describes. The queries favour clarity
over scalability, and the tests compare the Spark jobs against them. ``{{name}}`` is a placeholder
that inlines another query as a subquery.
"""

import re
from pathlib import Path


def plain_sql(name: str, *extra_roots: Path) -> str:
    """Return the query ``name`` as self-contained SQL over the input tables."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}

    def expand(query_name: str) -> str:
        template = sql_files[query_name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", template
        )

    return expand(name)
