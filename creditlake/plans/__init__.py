"""Whole jobs over a folder of Parquet tables.

Every job is a function ``(spark, data_dir) -> DataFrame``: it reads the tables
it needs from ``data_dir``, writes whatever its step requires under the
session's shared output folder (see :mod:`creditlake.sources.sinks`), and
returns its result lazily.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of job ``name`` independently, if there is one.

    The SQL reads the tables registered as views under their table names.  It
    is a test oracle: the jobs themselves never run it.
    """
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
