"""DuckDB reference queries that define each job's expected result independently of the Spark code.

Queries live in ``sql`` directories next to the jobs, with shared fragments in ``sql/parts``.
``{{name}}`` expands to the contents of ``name.sql``, and ``{{name x}}`` also substitutes ``x`` for its ``$1``.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_query(job_name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return job_name in _files()


def render_sql_query(name: str, argument: str = "") -> str:
    """Render a SQL template into a self-contained query over views named after the input tables."""
    template = (
        _files()[name].read_text(encoding="utf-8").strip().replace("$1", argument)
    )
    return _PLACEHOLDER.sub(lambda match: render_sql_query(*match.groups()), template)
