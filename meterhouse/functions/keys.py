"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "<null>"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with hyphens."""
    return F.expr(surrogate_key_sql(*columns))


def surrogate_key_sql(*columns: str) -> str:
    """Return the SQL expression for ``surrogate_key``.

    Nulls are replaced with a placeholder because ``concat_ws`` would skip them and let different
    keys collide. Timestamps keep their fractional seconds.
    """
    parts = ", ".join(
        f"coalesce(CAST({name} AS STRING), '{NULL_PLACEHOLDER}')" for name in columns
    )
    return f"md5(concat_ws('-', {parts}))"
