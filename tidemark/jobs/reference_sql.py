"""Reference SQL for the jobs: plain SQL over the workload tables (registered
as views named after them) that states what a job returns.  The SQL is
written for a single-node engine and serves as an independent statement of
each job's result in the tests."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    path = resources.files("tidemark.jobs").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("tidemark.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
