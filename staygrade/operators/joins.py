"""Joins and repartitioning that stay balanced when one key holds much of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from staygrade.functions.columns import quoted
from staygrade.operators.projections import numeric_columns
from staygrade.sources.scratch import materialize

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 << 20
# Outside the heaviest thousand keys, none can hold more than a thousandth of the rows.
HOT_KEYS = 1000
SALTS = 512


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join each fact to the one row that ``table`` has for its key; ``how`` is inner or left.

    A table that is measured to be small is broadcast. Otherwise both sides are shuffled, and the
    facts of the heaviest keys are salted over many tasks.
    """
    keys = list(keys)
    if (small := collect_if_small(table, broadcast_rows)) is not None:
        return facts.join(broadcast(small), keys, how)

    heaviest = facts.groupBy(*keys).count().orderBy(desc("count")).limit(HOT_KEYS)
    # Stored, so that both sides see the same hot keys even where their counts tie.
    hot = broadcast(materialize(heaviest.select(*keys, lit(SALTS).alias("_ways"))))
    ways = coalesce("_ways", lit(1))
    one_salt = pmod(F.hash(*map(quoted, facts.columns)), ways)
    every_salt = explode(sequence(lit(0), ways - 1))
    salted = facts.join(hot, keys, "left").withColumn("_salt", one_salt).drop("_ways")
    copies = table.join(hot, keys, "left").withColumn("_salt", every_salt).drop("_ways")
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")


def collect_if_small(table: DataFrame, max_rows: int) -> DataFrame | None:
    """A local copy of a table, unless it has more rows or more than ``BROADCAST_BYTES``."""
    head = table.limit(max_rows + 1)
    try:
        # A limit on rows bounds a table of numbers. Texts and lists are weighed before they move.
        if numeric_columns(table) != table.columns:
            (size,) = (
                head.persist()
                .selectExpr("sum(octet_length(to_json(struct(*))))")
                .first()
            )
            if (size or 0) > BROADCAST_BYTES:
                return None
        rows = head.toArrow()
    finally:
        head.unpersist()
    return (
        table.sparkSession.createDataFrame(rows, table.schema)
        if len(rows) <= max_rows
        else None
    )


def join_labels(features: DataFrame, labels: DataFrame, key: str = "id") -> DataFrame:
    """Put each row's label beside its features. A row without a partner is left out."""
    # Both sides grow with the data, and millions of compressed labels would look fit to broadcast.
    return features.join(labels.hint("merge"), key)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Deal out a scan of very few files to all cores before costly work on each row.

    A large input has more partitions than cores and is returned as it is.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan
