"""End-to-end jobs: reports, training, evaluation, batch scoring and backfills."""

import os


def sql_text(name: str) -> str:
    """The SQL statement shipped beside the jobs that states what job ``name`` returns."""
    with open(os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")) as fh:
        return fh.read()
