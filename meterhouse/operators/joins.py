"""Lookup joins, null-safe joins and size-checked broadcasts.

Inputs over the broadcast threshold fall back to a shuffle join, where AQE handles skewed keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.sources import storage
from meterhouse.sources.scratch import checkpoint

MAX_BROADCAST_FILE_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_FILES = 16
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed lookup if its input files are few and small."""
    files = lookup.inputFiles()
    if not 0 < len(files) <= MAX_BROADCAST_FILES:
        return lookup
    total_bytes = sum(storage.file_size(lookup.sparkSession, uri) for uri in files)
    return F.broadcast(lookup) if total_bytes <= MAX_BROADCAST_FILE_BYTES else lookup


def broadcast_if_few(df: DataFrame, row_bound: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if the caller's row count bound is small."""
    return F.broadcast(df) if row_bound <= MAX_BROADCAST_ROWS else df


def checkpoint_for_join(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow aggregate and add a broadcast hint if its row count is small enough."""
    checkpointed = checkpoint(df)
    return broadcast_if_few(checkpointed, checkpointed.count())


def with_lookup(
    df: DataFrame,
    on: str,
    lookup: DataFrame,
    lookup_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join columns from a lookup with a unique key; they are null where ``on`` has no match.

    ``columns`` maps output names to SQL expressions, so a lookup can be reused under other aliases.
    """
    select_exprs = [f"{expr} AS {name}" for name, expr in columns.items()]
    projected_lookup = broadcast_if_small(lookup).selectExpr(
        f"{lookup_key} AS {on}", *select_exprs
    )
    return df.join(projected_lookup, on, "left")


def join_nulls_equal(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on same-named columns."""
    key_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())
