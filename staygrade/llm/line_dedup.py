"""Remove lines that many documents share, such as menus and licence notices. Runs in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from staygrade.llm.frames import (
    MAX_BROADCAST_KEYS,
    id_and_text,
    join_groups,
    pack_row,
    prefilter_by_keys,
    unpack_row,
)
from staygrade.sources.scratch import materialize

_LINE = ("hash_a", "hash_b")


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    with_counts: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Deduplicate lines across documents; ``with_counts`` adds ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Lines are compared by a 128-bit hash, after trimming ASCII
    whitespace and lowercasing A-Z. A line of at least ``min_chars`` code points that appears in at
    least ``min_docs`` documents is removed from all but the one with the largest id, which keeps
    every occurrence.

    Every row is returned. A null or empty text counts as one empty line and is unchanged; a text
    with all lines removed becomes empty. Rows with the same id count as one document, as do all
    rows with a null id, which ranks lowest. Long texts and lines are not truncated. Empty input
    gives an empty result, and existing columns with the output names are replaced.

    Lines are shuffled only as hashes, and texts only if ``prefilter_by_keys`` finds that they may
    have a line to drop. ``broadcast_keys`` is its broadcast limit and does not affect the result.
    The input is scanned three times.
    """
    lines = materialize(
        _line_hashes(docs.select(*id_and_text(id_col, text_col)), min_chars)
    )
    drop_positions = materialize(_positions_to_drop(lines, min_docs, broadcast_keys))

    # Keep the text only inside the packed row, so that it is shuffled once.
    doc_id, text = id_and_text(id_col, text_col)
    rows = docs.select(pack_row(), doc_id, xxhash64(text).alias("text_hash"))
    affected_hashes = drop_positions.select(col("of_text").alias("text_hash"))
    candidates, unaffected = prefilter_by_keys(rows, affected_hashes, broadcast_keys)
    join_condition = expr("doc_id <=> of_id AND text_hash = of_text")
    joined = candidates.join(drop_positions.hint("merge"), join_condition, "left")
    joined = joined.unionByName(unaffected, allowMissingColumns=True)
    original = col("row")[text_col]
    all_lines = split(coalesce(original, lit("")), "\n")
    changed = original.isNotNull() & col("dropped").isNotNull()
    output_cols = {
        text_col: when(changed, _remove_lines(all_lines, col("dropped"))).otherwise(
            original
        )
    }
    if with_counts:
        output_cols["n_lines"] = size(all_lines).cast("long")
        output_cols["n_dropped"] = coalesce(array_size("dropped"), lit(0)).cast("long")
    return unpack_row(joined, output_cols)


def _positions_to_drop(
    lines: DataFrame, min_docs: int, broadcast_keys: int
) -> DataFrame:
    """Return ``of_id``, ``of_text`` and the ``dropped`` line positions for each affected text."""
    repeated_lines = materialize(
        lines.groupBy(*_LINE)
        .agg(
            count_distinct(struct("doc_id")).alias("holders"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(col("holders") >= min_docs)
        .drop("holders")
    )
    return (
        join_groups(lines, repeated_lines, _LINE, "row_no", broadcast_keys)
        .filter("NOT doc_id <=> keeper")
        .groupBy(col("doc_id").alias("of_id"), col("text_hash").alias("of_text"))
        .agg(collect_set("position").alias("dropped"))
    )


def _remove_lines(all_lines: Column, drop_positions: Column) -> Column:
    """Remove the lines at ``drop_positions`` and join the rest with line feeds."""

    def rebuild_text(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    # Bind the array to a lambda argument so the text is split once instead of once per position.
    return transform(array(all_lines), rebuild_text)[0]


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each line of at least ``min_chars``. ``text_hash`` distinguishes texts sharing an id.

    ``row_no`` distinguishes even identical rows. It is only a salt, so any numbering works once
    materialized.
    """
    row_keys = {"text_hash": xxhash64("text"), "row_no": monotonically_increasing_id()}
    lines = docs.withColumns(row_keys).select(
        "doc_id", *row_keys, posexplode(split("text", "\n")).alias("position", "line")
    )
    return (
        lines.withColumn("line", btrim("line", lit(string.whitespace)))
        .filter(length("line") >= min_chars)
        .withColumn("line", _lower_ascii(col("line")))
        .withColumns({"hash_a": xxhash64("line"), "hash_b": xxhash64(lit(1), "line")})
        .drop("line")
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII uses ``lower``, which is much faster than ``translate``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
