"""Reference SQL for the jobs, one ``.sql`` file per job in ``sql/``.

Each file states in DuckDB SQL, by brute force, what its job returns over
views named after the landed tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """SQL stating a job's whole result."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def reference_sql_without_ids() -> dict[str, str]:
    """SQL stating a job's result apart from its generated ``ride_id`` column.

    Ride ids only have to be unique, so these results are compared with
    the job's output after dropping ``ride_id``.
    """
    return {p.stem: p.read_text() for p in sorted((SQL_DIR / "open_ids").glob("*.sql"))}
