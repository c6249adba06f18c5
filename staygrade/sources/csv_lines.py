"""Parse large or compressed CSV files into entries in parallel, from a line-based scan.

Each file is scanned once, with one task per block if uncompressed and a single task otherwise.
Its lines are stored with their quote-state flags and grouped into bounded *chunks* (the ``stretch``
column). A record continues past a line only if a later line closes it properly, and that line may
be many chunks away. A pass over the flags therefore summarizes each chunk, a window over the
summaries propagates quote state between chunks, and the text is then shuffled once. Chunks in which
every line is a separate entry, as in an all-numeric file, are not shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from staygrade.operators.joins import lookup_join
from staygrade.sources import csv_grammar as grammar
from staygrade.sources.scratch import materialize, stored

LINES_PER_CHUNK = 1 << 16
_CHUNK_KEY = ("file", "block", "stretch")


def parse_line_entries(
    text_df: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Parse a line-based text scan into entries with ``file`` and the ``ENTRY_COLUMNS``."""
    text = col("value")
    flagged_lines = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        text.alias("text"),
        grammar.is_empty(text).alias("empty"),
        grammar.opens_quote(text).alias("opens"),
        grammar.closes_record(text).alias("closes"),
    )
    with stored(
        flagged_lines.withColumn("stretch", expr(f"line DIV {lines_per_chunk}"))
    ) as lines:
        chunk_context = materialize(_compute_chunk_context(lines))
        grouped_fragments = _build_fragments(
            lookup_join(lines, chunk_context.filter("NOT plain"), _CHUNK_KEY)
        )
        single_line_fragments = _lines_as_fragments(
            lookup_join(lines, chunk_context.filter("plain"), _CHUNK_KEY)
        )
        fragments = materialize(grouped_fragments.unionByName(single_line_fragments))

    numbered_fragments = lookup_join(
        fragments, materialize(_compute_record_offsets(fragments)), _CHUNK_KEY
    )
    record_no = col("record_no")
    numbered_fragments = numbered_fragments.withColumn(
        "record_no", col("piece") + col("shift")
    )
    complete_entries = numbered_fragments.filter("NOT partial").drop(
        *_CHUNK_KEY[1:], "piece", "shift", "partial"
    )
    reassembled_entries = (
        numbered_fragments.filter("partial")
        .groupBy("file", "record_no", "empty", "broken")
        .agg(
            F.min("line_no").alias("line_no"),
            F.sum("n_lines").alias("n_lines"),
            _concat_record_lines(),
        )
    )
    return complete_entries.unionByName(reassembled_entries).select(
        "file",
        grammar.classify_entry(col("empty"), col("broken"), record_no).alias("kind"),
        "line_no",
        "n_lines",
        when(~col("empty") & (record_no >= 0), record_no).alias("record_no"),
        grammar.strip_trailing_cr(col("text")).alias("record"),
    )


def _chunk_window() -> WindowSpec:
    return Window.partitionBy(*_CHUNK_KEY).orderBy("line")


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy(*_CHUNK_KEY[1:])


def _next_close_status(window: WindowSpec, default: Column) -> Column:
    """Check whether a record still open at the end of a line or chunk will close properly."""
    return coalesce(expr("lead(closes) IGNORE NULLS").over(window), default)


def _compute_chunk_context(lines: DataFrame) -> DataFrame:
    """Compute the context needed to parse each chunk independently.

    - ``entered_open``: whether the chunk starts inside quotes.
    - ``closes_later``: whether a record left open at its end will close properly.
    - ``line_shift``: the offset from its line IDs to line numbers within the file.
    - ``first_line``: the ID of its first line.
    - ``plain``: whether it has no empty lines and no multiline records.
    """
    closing_line_id = when(col("closes").isNotNull(), col("line"))
    # All other lines leave the quote state unchanged.
    transition_lines = lines.filter("opens OR closes IS NOT NULL")
    quote_states = (
        _resolve_quote_state(transition_lines, lit(True))
        .groupBy(*_CHUNK_KEY)
        .agg(
            *(max_by(name, "line").alias(name) for name in ("opens", "settles")),
            min_by("closes", closing_line_id).alias("closes"),
        )
    )
    chunk_stats = lines.groupBy(*_CHUNK_KEY).agg(
        count("*").alias("n_lines"),
        F.min("line").alias("first_line"),
        F.max("line").alias("last_line"),
        expr("NOT any(opens OR empty)").alias("plain"),
    )
    summaries = chunk_stats.join(quote_states, list(_CHUNK_KEY), "left").fillna(
        False, ["opens", "settles"]
    )
    # The states above assume an open record closes later. If not, the chunk leaves no record open.
    closes_later = col("closes_later")
    corrected_flags = {
        "opens": col("opens") & closes_later,
        "settles": col("settles") | ~closes_later,
    }
    summaries = summaries.withColumn(
        "closes_later", _next_close_status(_file_window(), lit(False))
    )
    starts_in_quotes = lag("opens", default=False).over(_file_window())
    return _accumulate_quote_state(
        summaries.withColumns(corrected_flags), _file_window()
    ).select(
        *_CHUNK_KEY,
        starts_in_quotes.alias("entered_open"),
        closes_later,
        (F.sum("n_lines").over(_file_window()) - col("last_line")).alias("line_shift"),
        "first_line",
        (col("plain") & ~starts_in_quotes).alias("plain"),
    )


def _lines_as_fragments(lines: DataFrame) -> DataFrame:
    """Return the same result as ``_build_fragments`` for ``plain`` chunks, without a shuffle."""
    return lines.select(
        *_CHUNK_KEY,
        expr("line - first_line + 1").alias("piece"),
        "empty",
        lit(False).alias("partial"),
        (~grammar.is_complete_record(col("text"))).alias("broken"),
        expr("line + line_shift").alias("line_no"),
        lit(1).alias("n_lines"),
        "text",
    )


def _build_fragments(lines: DataFrame) -> DataFrame:
    """Group each chunk's lines into entry fragments, using the chunk context.

    ``piece`` numbers the non-empty fragments from 1. Fragment 0 continues a record from an earlier
    chunk. It is marked ``partial``, as is any fragment that continues into the next chunk.
    """
    lines = _resolve_quote_state(lines, col("closes_later"))
    lines = lines.withColumn(
        "ends_open", expr("opens != (entered_open AND NOT settles)")
    )
    is_continuation = coalesce(lag("ends_open").over(_chunk_window()), "entered_open")
    starts_record = ~col("continues") & ~grammar.is_empty(col("text"))
    lines = lines.withColumn("continues", is_continuation).withColumns(
        {
            "piece": count_if(starts_record).over(_chunk_window()),
            "line_no": col("line") + col("line_shift"),
            "empty": ~col("continues") & ~starts_record,
        }
    )
    fragments = lines.groupBy(
        *_CHUNK_KEY, "piece", "empty", when(col("empty"), col("line"))
    ).agg(
        F.min("line_no").alias("line_no"),
        count("*").alias("n_lines"),
        (min_by("continues", "line") | max_by("ends_open", "line")).alias("partial"),
        _concat_record_lines(),
    )
    is_malformed = expr("n_lines = 1 AND NOT partial") & ~grammar.is_complete_record(
        col("text")
    )
    output_cols = (
        "piece",
        "empty",
        "partial",
        is_malformed.alias("broken"),
        "line_no",
        "n_lines",
        "text",
    )
    return fragments.select(*_CHUNK_KEY, *output_cols)


def _compute_record_offsets(fragments: DataFrame) -> DataFrame:
    """Compute each chunk's offset from fragment to record numbers, with the header at -1."""
    fragment_no = col("piece")
    counts = fragments.groupBy(*_CHUNK_KEY).agg(
        F.max(fragment_no).alias("started"),
        F.min(when(expr("piece > 0 AND NOT (empty OR broken)"), fragment_no)).alias(
            "first_unbroken"
        ),
    )
    counts = counts.withColumn(
        "before", F.sum("started").over(_file_window()) - col("started")
    )
    header_position = F.min(col("before") + col("first_unbroken")).over(
        Window.partitionBy("file")
    )
    return counts.select(
        *_CHUNK_KEY, (col("before") - header_position - 1).alias("shift")
    )


def _resolve_quote_state(lines: DataFrame, closes_later: Column) -> DataFrame:
    """Apply ``_accumulate_quote_state`` per chunk, ignoring quotes that never close properly."""
    lines = lines.withColumn(
        "opens", col("opens") & _next_close_status(_chunk_window(), closes_later)
    )
    return _accumulate_quote_state(
        lines.withColumn("settles", col("opens") == col("closes").isNull()),
        _chunk_window(),
    )


def _accumulate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the quote flags of each segment (line or chunk) to cumulative flags over ``window``.

    ``opens`` means a segment ends inside quotes when it starts outside them. ``settles`` means it
    resets the state: its end state is independent of its start state. The cumulative state is
    therefore the parity of the ``opens`` count from the last reset onward.
    """
    open_flag = col("opens").cast("long")
    with_count_df = segments.withColumn("_opened", F.sum(open_flag).over(window))
    count_before_reset = F.max(when(col("settles"), col("_opened") - open_flag)).over(
        window
    )
    ends_in_quotes = (col("_opened") - coalesce(count_before_reset, lit(0))) % 2 == 1
    return with_count_df.withColumns(
        {"opens": ends_in_quotes, "settles": count_before_reset.isNotNull()}
    ).drop("_opened")


def _concat_record_lines() -> Column:
    """Concatenate a record's lines in order into a single ``text`` value."""
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    return array_join(sorted_lines["text"], "\n").alias("text")
