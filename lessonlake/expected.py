"""What the queries should return, stated a second time in DuckDB's SQL so that tests can compare the two.

The statement for query NAME is `sql/NAME.sql`, beside the module that defines the query. It reads the
input tables by their names, and the result of another query as `${PACKAGE/NAME}`. No job runs these statements.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def expected_sql(query: Callable) -> str | None:
    """The statement for a query function, or None if its result can't be stated exactly."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _render_sql(path) if path.is_file() else None


def _render_sql(path: Path) -> str:
    def subquery(named: re.Match) -> str:
        return f"({_render_sql(Path(__file__).parent / named[1] / 'sql' / f'{named[2]}.sql')})"

    return re.sub(r"\$\{(\w+)/(\w+)\}", subquery, path.read_text(encoding="utf-8"))
