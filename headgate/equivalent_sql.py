"""Reference SQL implementations of the jobs.

If a job's result with default parameters can be expressed in SQL, `<job>.sql` is stored next to the job's module. The
queries target DuckDB and favour clarity over scalability. Tests compare their results with the jobs' output.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, which reads views named after the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
