"""Runnable jobs over a folder of Parquet tables.

Each public function of the form ``name(spark, data_dir)`` reads the tables it
needs from ``data_dir`` (``adlog``, ``area_dict``, ``geo_responses``,
``profile_history``) and returns the job's result as a DataFrame.  Jobs that
store tables write them below the session's checkpoint folder and return what
they stored.  Where a job's result can be stated in SQL, the statement sits
next to the code as ``<name>.sql`` and serves as a test of it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement stating what job ``name`` returns, if there is one."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
