"""Reference SQL definitions of the reports.

If a job's result can be expressed in SQL, the query is stored as ``sql/<job name>.sql`` next to the job's module. The
queries target DuckDB and favour clarity over scalability. The tests compare each Spark job's output against its query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if it has none. The query reads views named after the input tables."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
