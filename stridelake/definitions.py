"""Reference SQL definitions of the named queries, in the DuckDB dialect.

The definitions live in each package's ``sql`` directory and are written for clarity rather than
speed. The tests compare each query against its reference SQL on the same export.
"""

from importlib.resources import files

# CTEs available to every definition: the delivered records and the zone tables.
_SHARED_CTES = (("sources", "delivered_records"), ("plans", "zone_tables"))


def load_query_sql(package: str, query: str) -> str:
    """Return the full reference SQL for ``query`` in ``stridelake.<package>.queries``."""
    return with_shared_ctes(_read_sql(package, query))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    ctes = ",\n".join(_read_sql(package, name) for package, name in _SHARED_CTES)
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement}\n)"


def _read_sql(package: str, name: str) -> str:
    return (
        files(f"stridelake.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
        .strip()
    )
