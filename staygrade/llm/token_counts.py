"""Count tokens per document section from a single encoding of the whole document.

Encoding sections separately produces different tokens than a model will see, and counts that do not
sum to the document total. Instead, each token's character span is joined to the sections it overlaps.
"""

from collections.abc import Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    concat_ws,
    lit,
    octet_length,
    split,
    struct,
    transform,
    when,
)

from staygrade.functions.columns import column
from staygrade.llm.batches import (
    CHUNK_BYTES,
    counts_to_bounds,
    iter_chunks,
    concat_ranges,
)
from staygrade.llm.frames import id_and_text
from staygrade.llm.tokenizing import TextEncoder
from staygrade.operators.joins import repartition_small_scan

AttributionRule = Literal["majority", "first", "last"]

_SECTIONS_TYPE = "array<struct<name: string, length: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, start long, end long,"
    " n_tokens long, n_crossing long, doc_tokens long"
)


def line_sections(text: Column) -> Column:
    """Build one section per line, including its newline: a ``title``, then each ``paragraph``."""
    return transform(
        split(text, "\n"),
        lambda line, index: _section(
            when(index == 0, "title").otherwise("paragraph"), F.length(line) + 1
        ),
    )


def concat_fields_with_sections(
    names: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated columns and one section per column, with its trailing separator."""
    values = [coalesce(column(name).cast("string"), lit("")) for name in names]
    lengths = [F.length(value) + len(separator) for value in values]
    sections = [_section(lit(name), length) for name, length in zip(names, lengths)]
    return concat_ws(separator, *values), array(*sections)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    *,
    rule: AttributionRule = "majority",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per section, with ``n_tokens`` summing to ``doc_tokens`` for each document.

    ``sections`` is an array of contiguous (name, length in code points) entries from the start of
    the text. They are returned as ``section_no, section, start, end``. ``rule`` assigns a token that
    crosses a boundary to the section containing its ``first`` or ``last`` character, or the
    ``majority`` of its characters (ties go to the earlier section). ``n_crossing`` counts the
    boundary-crossing tokens assigned to a section.

    Sections are clipped to the text, and a null or negative length is treated as 0. Text after the
    last section, or a document without sections, gets a section with a null name. Null or empty
    text has no tokens. Rows are counted independently, even with null or duplicate ids. Long texts
    are not truncated, extra columns are ignored, and empty input returns an empty result. There are
    no aggregations or joins across rows, so a large input is not shuffled.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")
    encoder = TextEncoder.load(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 4 * CHUNK_BYTES):
            yield _count_chunk_tokens(chunk, encoder, rule)

    doc_id, text = id_and_text(id_col, text_col)
    declared = coalesce(sections.cast(_SECTIONS_TYPE), array().cast(_SECTIONS_TYPE))
    remainder = _section(lit(None).cast("string"), octet_length(text).cast("long"))
    input_df = repartition_small_scan(docs).select(
        doc_id, text, array_append(declared, remainder).alias("sections")
    )
    return input_df.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _section(name: Column, length: Column) -> Column:
    return struct(name.alias("name"), length.alias("length"))


def _count_chunk_tokens(
    chunk: pa.RecordBatch, encoder: TextEncoder, rule: AttributionRule
) -> pa.RecordBatch:
    """Count tokens per section with an interval join on chunk-wide code point offsets."""
    text_bounds = counts_to_bounds(pc.utf8_length(chunk["text"]).to_numpy())
    section_counts = pc.list_value_length(chunk["sections"]).to_numpy()
    names, lengths = chunk["sections"].flatten().flatten()
    doc_idx = np.repeat(np.arange(len(chunk)), section_counts)
    section_no = concat_ranges(0, section_counts)
    edges = counts_to_bounds(
        np.clip(lengths.fill_null(0).to_numpy(), 0, text_bounds[-1])
    )
    shift = text_bounds[doc_idx] - edges[counts_to_bounds(section_counts)[doc_idx]]
    starts, ends = (
        np.minimum(edge + shift, text_bounds[doc_idx + 1])
        for edge in (edges[:-1], edges[1:])
    )

    token_starts, token_ends, token_bounds = encoder.spans(chunk["text"])
    assignments, crossing = _assign_tokens_to_sections(
        token_starts, token_ends, starts, ends, rule
    )
    columns = {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "section_no": section_no,
        "section": names,
        "start": starts - text_bounds[doc_idx],
        "end": ends - text_bounds[doc_idx],
        "n_tokens": np.bincount(assignments, minlength=len(ends)),
        "n_crossing": np.bincount(assignments[crossing], minlength=len(ends)),
        "doc_tokens": np.diff(token_bounds)[doc_idx],
    }
    is_unused_remainder = (
        (section_no == section_counts[doc_idx] - 1)
        & (section_no > 0)
        & (starts == ends)
    )
    return pa.record_batch(columns).filter(~is_unused_remainder)


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AttributionRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that span multiple sections."""
    first = np.searchsorted(ends, np.minimum(token_starts, token_ends - 1), "right")
    last = np.searchsorted(ends, token_ends, "left")
    crossing = np.flatnonzero(first < last)
    if rule == "last":
        return last, crossing
    if rule == "majority":
        n_spanned = last[crossing] - first[crossing] + 1
        token_idx = np.repeat(crossing, n_spanned)
        section_idx = concat_ranges(first[crossing], n_spanned)
        overlap = np.minimum(token_ends[token_idx], ends[section_idx])
        overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
        first[crossing] = section_idx[
            np.lexsort((-overlap, token_idx))[counts_to_bounds(n_spanned)[:-1]]
        ]
    return first, crossing
