"""Reconciliation of stored aggregates against recomputed ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so measures within this tolerance count as equal.
RELATIVE_TOLERANCE = 1e-9


def reconcile(
    stored: DataFrame, recomputed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys on which two tables of numeric measures differ. Key matching is null-safe.

    The ``finding`` is 'missing' if only ``recomputed`` has the key, 'orphaned' if only ``stored``
    has it, and otherwise 'outdated', with a comma-separated list of ``changed_measures``.
    """
    measures = [name for name in recomputed.columns if name not in key]
    union = stored.select(*key, F.struct(measures).alias("stored")).unionByName(
        recomputed.select(*key, F.struct(measures).alias("fresh")),
        allowMissingColumns=True,
    )
    pairs = union.groupBy(*key).agg(
        F.max("stored").alias("stored"), F.max("fresh").alias("fresh")
    )

    def name_if_changed(measure: str) -> Column:
        old = F.col("stored")[measure]
        new = F.col("fresh")[measure]
        is_close = F.abs(old - new) <= RELATIVE_TOLERANCE * F.greatest(
            F.abs(new), F.lit(1)
        )
        return F.when(old.eqNullSafe(new) | is_close, None).otherwise(measure)

    changed_measures = F.concat_ws(",", *map(name_if_changed, measures))
    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("fresh"), "orphaned")
        .when(changed_measures != "", "outdated")
    )
    return (
        pairs.select(
            *key, finding.alias("finding"), changed_measures.alias("changed_measures")
        )
        .filter("finding IS NOT NULL")
        .withColumn(
            "changed_measures",
            F.expr("if(finding = 'outdated', changed_measures, NULL)"),
        )
    )
