"""Load the reference SQL for the queries, written in DuckDB's dialect.

Each ``sql`` folder defines the expected results of its parent package as simply as possible, ignoring scalability.
The tests validate the Spark jobs against them. Statements read the tables ``sessions``, ``titles``, ``session_feed``
and ``title_feed``, and a ``$name`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY = re.compile(r"\$([a-z]\w*)")


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_subqueries(sql: str) -> str:
    """Replace every ``$name`` placeholder in ``sql`` with the named statement in parentheses."""
    return _SUBQUERY.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its subqueries."""
    return expand_subqueries(statement_files()[name].read_text(encoding="utf-8"))
