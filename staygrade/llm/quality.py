"""Score text quality with an additive model over byte-level and word-level statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from staygrade.functions.columns import column
from staygrade.llm.additive_model import AdditiveModel, fit_additive_model
from staygrade.llm.batches import segment_sums, text_chunk_slices, to_utf8_buffers
from staygrade.llm.frames import id_and_text, bottom_k_by_hash, pack_row, unpack_row
from staygrade.llm.text import GOLDEN_GAMMA, sorted_unique_per_segment, split_words
from staygrade.operators.joins import repartition_small_scan
from staygrade.session import create_local_df
from staygrade.sources.scratch import materialize

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "line_feeds": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()<>[]{}",
    "symbols": b"#$%&*+=@\\^_`|~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "word_length",
    "one_byte_words",
    "short_words",
    "long_words",
    "doubled_words",
    "distinct_words",
    "distinct_word_pairs",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry of ``FEATURES``.

    Texts are not truncated. All features are 0 for a null or empty text.
    """
    chunks = [_chunk_features(texts[rows]) for rows in text_chunk_slices(texts)]
    return np.concatenate([np.empty((0, len(FEATURES))), *chunks])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit a classifier on at most ``max_rows`` documents, joined by id to their 0/1 ``labels``.

    Documents are sampled by a hash of the id, and only the sample's features are collected. Null
    ids and labels are dropped, multiple labels for one id are averaged, and rows are deduplicated.
    """
    sample_hash = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.select(
        column(id_col).cast("long").alias("doc_id"),
        column(label_col).cast("double").alias("label"),
    ).dropna()
    mean_labels = materialize(
        valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    )
    sampled_labels = bottom_k_by_hash(mean_labels, sample_hash, max_rows)

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        flat = extract_text_features(texts).ravel()
        return pa.FixedSizeListArray.from_arrays(flat, len(FEATURES)).cast(
            pa.list_(pa.float64())
        )

    sample = (
        repartition_small_scan(docs.select(*id_and_text(id_col, text_col)))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features_udf("text").alias("features"))
        .distinct()
        .orderBy(sample_hash, "features")
        .limit(max_rows)
        .toArrow()
    )
    values = sample["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        values.reshape(-1, len(FEATURES)), sample["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed independently for each text.

    A null text is scored as an empty one, and identical texts get the same score. Long texts are
    not truncated. Empty input gives empty output, and an existing ``score`` column is replaced.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    scored = repartition_small_scan(docs).select(
        pack_row(), score_udf(column(text_col).cast("string")).alias("score")
    )
    return unpack_row(scored, {"score": col("score")})


def term_effects(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return each term's features and its minimum and maximum contribution to the log-odds."""
    rows = [
        (
            [FEATURES[feature] for feature in term],
            float(table.min()),
            float(table.max()),
        )
        for term, table in model.tables.items()
    ]
    return create_local_df(
        spark, rows, "features array<string>, lowest double, highest double"
    )


def _chunk_features(texts: pa.Array) -> np.ndarray:
    data, bounds = to_utf8_buffers(texts)
    counts = np.stack(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(bounds.tolist())]
    )
    n_bytes = np.maximum(np.diff(bounds), 1)
    byte_fractions = [
        counts[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES.values()
    ]

    hashes, lengths, bounds = split_words(texts)
    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[bounds] = 0
    prev_hashes = prev_hashes[:-1]
    word_stats = (
        lengths,
        lengths == 1,
        lengths <= 3,
        lengths > 20,
        hashes == prev_hashes,
    )
    totals = [segment_sums(values, bounds) for values in word_stats]
    totals += [
        np.diff(sorted_unique_per_segment(v, bounds)[1])
        for v in (hashes, hashes + prev_hashes * GOLDEN_GAMMA)
    ]
    n_words = np.diff(bounds)
    return np.column_stack(
        [*byte_fractions, np.log1p(n_words), *(totals / np.maximum(n_words, 1))]
    )
