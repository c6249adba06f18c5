"""Incremental document fingerprints, computed as multiset hashes of paragraphs.

Each paragraph is hashed to a wide vector of signed 16-bit integers, and a fingerprint is the sum of
those vectors modulo 2^32 (based on Bellare and Micciancio, EUROCRYPT 1997). Fingerprints are thus
order-independent and can be updated without rereading the document: inserting a paragraph adds its
vector, and deleting one subtracts it. Document fingerprints sum to the corpus fingerprint. Lanes
(vector components) have twice the bit width of the values added to them, so they rarely overflow,
and a fingerprint also serves as a random projection for estimating similarity.

A paragraph is a non-empty span of text delimited by line feeds, compared exactly. Null or empty
text has no paragraphs and an all-zero fingerprint. Texts of any length are hashed in full, using a
single accumulator vector. Everything is built from column expressions that run in the JVM.
Fingerprints detect accidental differences; they are not secure against adversarial input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lower,
    sha2,
    shiftleft,
    shiftright,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from staygrade.functions.columns import column

FINGERPRINT_DIMS = 128
_PARAGRAPH_DELIMITER = "\n"


def fingerprint(text: Column, lanes: int = FINGERPRINT_DIMS) -> Column:
    """Return the fingerprint of ``text`` as an array of ``lanes`` 32-bit integers."""
    return insert_paragraphs(array_repeat(lit(0), lanes), text)


def insert_paragraphs(sums: Column, text: Column) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint, regardless of their position."""
    return _add_paragraphs(sums, text, 1)


def delete_paragraphs(sums: Column, text: Column) -> Column:
    """Subtract the paragraphs of ``text`` from a fingerprint.

    Deleting an absent paragraph gives it a negative count, which a later insert cancels out.
    """
    return _add_paragraphs(sums, text, -1)


def splice_fingerprint(
    sums: Column, text: Column, start: Column, length: Column, replacement: Column
) -> Column:
    """Update the fingerprint ``sums`` of ``text`` when ``length`` code points at the zero-based
    offset ``start`` are replaced with ``replacement``. Only affected paragraphs are hashed.
    """
    text, replacement = (coalesce(part, lit("")) for part in (text, replacement))
    prefix = substring_index(F.left(text, start), _PARAGRAPH_DELIMITER, -1)
    suffix = substring_index(substr(text, start + length + 1), _PARAGRAPH_DELIMITER, 1)
    old_text = concat(prefix, substr(text, start + 1, length), suffix)
    return insert_paragraphs(
        delete_paragraphs(sums, old_text), concat(prefix, replacement, suffix)
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two documents share, from 0 to 1.

    This is the Tanimoto coefficient of the fingerprints. It is 1 for equal fingerprints, including
    those of empty texts; otherwise the estimation error is about 0.5 / sqrt(lanes).
    """

    def array_sum(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    dot_product = array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))
    squared_distance = array_sum(
        zip_with(left, right, lambda a, b: (a.cast("double") - b) ** 2)
    )
    estimate = 1 / (1 + try_divide(squared_distance, greatest(dot_product, lit(0.0))))
    return when(left == right, 1.0).otherwise(coalesce(estimate, lit(0.0)))


def fingerprint_to_hex(sums: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    # Set bit 32 to preserve leading zeros; the substring drops it along with any sign extension.
    digits = transform(
        sums, lambda lane: substring(F.hex(lane.cast("long").bitwiseOR(1 << 32)), -8, 8)
    )
    return lower(array_join(digits, ""))


def fingerprint_documents(
    docs: DataFrame, *, text_col: str = "text", lanes: int = FINGERPRINT_DIMS
) -> DataFrame:
    """Add or replace the ``fingerprint`` column without a shuffle.

    All rows are preserved, including duplicates. Empty and streaming DataFrames are supported.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(column(text_col).cast("string"), lanes)
    )


def aggregate_fingerprints(
    rows: DataFrame, by: Sequence[str] = (), lanes: int = FINGERPRINT_DIMS
) -> DataFrame:
    """Sum ``fingerprint`` per group, giving the fingerprint of all the group's paragraphs.

    Use this to check whether two copies of a corpus contain the same text, regardless of order or
    document boundaries. Partial aggregation allows groups of any size. Null keys form their own
    group and null fingerprints count as zeros. Without ``by``, empty input gives all zeros.
    """
    sums = (F.sum(col("fingerprint")[lane]) for lane in range(lanes))
    total = _wrap_to_int32(array(*(coalesce(lane_sum, lit(0)) for lane_sum in sums)))
    return rows.groupBy(*map(column, by)).agg(total.alias("fingerprint"))


def apply_changes(
    fingerprints: DataFrame,
    changes: DataFrame,
    *,
    id_col: str = "doc_id",
    lanes: int = FINGERPRINT_DIMS
) -> DataFrame:
    """Apply a change log to each id's ``fingerprint`` without reading the documents.

    Each change has an id and the nullable text columns ``inserted`` and ``deleted``. Order does not
    matter, duplicate changes are each applied, and new ids start from an all-zero fingerprint.
    """
    delta = delete_paragraphs(fingerprint(col("inserted"), lanes), col("deleted"))
    existing = fingerprints.select(column(id_col), "fingerprint")
    return aggregate_fingerprints(
        existing.union(changes.select(column(id_col), delta)), [id_col], lanes
    )


def _add_paragraphs(sums: Column, text: Column, sign: int) -> Column:
    paragraphs = array_remove(split(coalesce(text, lit("")), _PARAGRAPH_DELIMITER), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def accumulate(acc: Column, digest: Column) -> Column:
        def update_lane(total: Column, lane: Column) -> Column:
            lane_hash = shiftright(xxhash64(lane, digest), 48)
            return total + lane_hash if sign > 0 else total - lane_hash

        return transform(acc, update_lane)

    return aggregate(digests, sums.cast("array<long>"), accumulate, _wrap_to_int32)


def _wrap_to_int32(sums: Column) -> Column:
    """Reduce long sums modulo 2^32 to signed 32-bit integers."""
    return transform(
        sums, lambda total: shiftright(shiftleft(total, 32), 32).cast("int")
    )
