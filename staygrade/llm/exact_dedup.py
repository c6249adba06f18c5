"""Exact deduplication of documents, robust to heavily duplicated texts. Runs in the JVM."""

from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from staygrade.llm.frames import (
    filter_by_keys,
    id_and_text,
    pack_row,
    shuffle_partitions,
    unpack_row,
)
from staygrade.sources.scratch import materialize


def sha256(text: Column, prefix: str = "") -> Column:
    return unhex(sha2(concat(lit(prefix), text) if prefix else text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    salted_digests: int = 10_000,
    digest: Callable[[Column], Column] = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` per row, keeping the largest id.

    Only texts with a duplicate digest are shuffled. They are aggregated in three stages, each
    comparing full texts: per partition, per digest and salt, and across salts. A digest is salted
    if it covers more than ``1 / salted_digests`` of the rows, so at most ``salted_digests`` are
    salted. Once hash collisions are ruled out, rows are joined to their group on the digest alone.
    If there is a collision, the computation is retried with a different hash function.

    Null text is treated as empty, and null ids rank lowest. Fully duplicated rows each count towards
    ``group_size`` and get the same result; ``drop_exact_duplicates`` keeps one of them. Long texts
    are compared in full, extra columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(*id_and_text(id_col, text_col))
    for attempt in count():
        rows = texts.withColumn("digest", digest(col("text")))
        doc_digests = materialize(
            rows.withColumn("text_sha256", sha2("text", 256)).drop("text")
        )
        duplicate_counts = materialize(
            doc_digests.groupBy("digest").count().filter("count > 1")
        )
        skewed = duplicate_counts.filter(
            col("count") * salted_digests > doc_digests.count()
        )
        hot_keys = broadcast(
            materialize(skewed.select("digest", lit(True).alias("hot")))
        )
        candidates = filter_by_keys(rows, duplicate_counts.select("digest"), "semi")
        groups = materialize(
            _aggregate_duplicates(candidates.join(hot_keys, "digest", "left"))
        )
        if (
            groups.groupBy("digest")
            .agg(F.sum("texts").alias("n"))
            .filter("n > 1")
            .isEmpty()
        ):
            break
        digest = partial(sha256, prefix=f"{attempt}:")

    hot_rows = doc_digests.join(broadcast(groups.filter("hot")), "digest")
    other_rows = doc_digests.join(hot_keys, "digest", "anti").join(
        groups, "digest", "left"
    )
    singleton_defaults = {
        "keep_id": expr("if(group_size IS NULL, doc_id, keep_id)"),
        "group_size": coalesce("group_size", lit(1)),
    }
    return (
        hot_rows.unionByName(other_rows)
        .withColumns(singleton_defaults)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the full row that ``find_exact_duplicates`` selects."""
    canonical = (
        find_exact_duplicates(docs, id_col=id_col, text_col=text_col)
        .filter("kept")
        .drop("doc_id")
    )
    doc_id, text = id_and_text(id_col, text_col)
    rows = docs.select(
        pack_row(), struct(doc_id).alias("id"), sha256(text).alias("digest")
    )
    canonical_keys = canonical.select(
        struct(col("keep_id").alias("doc_id")).alias("id"),
        unhex("text_sha256").alias("digest"),
    )
    join_keys = ["id", "digest"]
    return unpack_row(
        rows.join(canonical_keys, join_keys, "semi").dropDuplicates(join_keys), {}
    )


def _aggregate_duplicates(rows: DataFrame) -> DataFrame:
    """Group identical texts. ``texts`` counts the distinct texts merged into each output row."""
    # Map-side partial aggregation is the per-partition stage: each partition has a single salt, so
    # it shuffles each distinct text only once.
    salt = when(col("hot"), spark_partition_id() % shuffle_partitions(rows))
    salted_groups = (
        rows.withColumn("salt", salt)
        .groupBy("digest", "hot", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    # Unsalted groups are already fully aggregated, so their text need not be shuffled again.
    groups = salted_groups.groupBy(
        "digest", "hot", expr("if(hot, text, NULL) AS text")
    ).agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        expr("if(hot, 1, count(*))").alias("texts"),
    )
    return groups.drop("text")
