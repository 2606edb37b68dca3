"""Reference DuckDB SQL queries for cross-checking job output.

Each query is stored next to its job as ``sql/<job>.sql`` and reads the datasets in a source directory as tables.
The queries favor clarity over scalability, and the tests compare job output against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    return _get_sql_path(job).is_file()


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``view_rows`` and ``staged``, to a query."""
    ctes = Path(__file__).with_name("definitions.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def sql_for(job: Callable) -> str:
    """Return a self-contained reference query for the job with its default arguments."""
    return with_shared_ctes(_get_sql_path(job).read_text(encoding="utf-8"))
