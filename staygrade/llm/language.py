"""Identify languages with an error-correcting output code over character n-grams.

Each language has a codeword, and one logistic classifier per bit separates the languages with a 1
there from the others. Decoding is loss-weighted (Escalera, Pujol and Radeva, "On the Decoding
Process in Ternary Error-Correcting Output Codes"): a text is assigned the codeword with the lowest
loss, where each bit is weighted by its classifier's accuracy on that language.
"""

import math
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    when,
    xxhash64,
)

from staygrade.functions.columns import column
from staygrade.llm.batches import ddl_to_arrow_schema, text_chunk_slices
from staygrade.llm.frames import pack_row, unpack_row
from staygrade.llm.text import GAP_CODE, fold_texts, fold_in_chunks, build_folding_table
from staygrade.operators.joins import repartition_small_scan
from staygrade.session import create_local_df

UNDETERMINED = "und"

_VERDICT = "lang_pred string, score double, ambiguous boolean"
_LETTER = r"\p{L}"
_LONGEST_GRAM = 4
_FEATURE_BITS = 17
# Longer texts are scored in chunks of this many characters.
_CHARS_AT_ONCE = 1 << 16
# Classifiers are trained on spans of these lengths, so that they also handle very short texts.
_STRETCH_CHARS = (8, 16, 32, 64, 128)
_STEP_CHARS = 1 << 14
_STEPS_PER_LANGUAGE = 40
_STEP_SIZE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``code`` (+1/-1 codewords) and ``trust`` (decoding weights) have shape (languages, bits);
    ``weights`` has shape (n-gram features, bits).
    """

    languages: tuple[str, ...]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    folding: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, languages) softmax over the negated, weighted codeword losses."""
        is_long = pc.greater(pc.binary_length(texts), _CHARS_AT_ONCE).fill_null(False)
        folded = fold_texts(
            pc.if_else(is_long, "", texts), self.folding, _LONGEST_GRAM - 1
        )
        margins = _margins(self.weights, _ngram_features(folded.codes), folded.bounds)
        for row in np.flatnonzero(is_long):
            margins[row] = self._margins_of_long(texts[row].as_py())
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        # Two codewords differ in about half their bits, so twice the loss difference is a log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _margins_of_long(self, text: str) -> np.ndarray:
        """Compute ``_margins`` for a long text in chunks, using constant memory."""
        sums = np.zeros(self.weights.shape[1])
        length = 0
        overlap = _LONGEST_GRAM - 1
        codes = np.zeros(0, np.uint32)
        for chunk in fold_in_chunks(text, self.folding, overlap, _CHARS_AT_ONCE):
            # Carry the trailing positions into the next chunk, which completes their n-grams.
            codes = np.append(codes[-overlap:], chunk)
            length = length + len(chunk)
            for features in _ngram_features(codes):
                sums += self.weights.take(features[:-overlap], axis=0).sum(axis=0)
        return sums / math.sqrt(length)


def fit_language_model(
    docs: DataFrame,
    *,
    sample_bytes: int = 1 << 20,
    max_languages: int = 256,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on the rows that have a label and contain a letter.

    The classifiers are fitted on whole, distinct texts, sampled by hash until each language has
    ``sample_bytes``. A text longer than that is split into chunks that are sampled separately, so
    the sample stays under twice ``sample_bytes`` per language. More than ``max_languages`` labels
    raise ``ValueError``, and empty input gives a model with no languages.
    """
    sample = _sample_training_texts(
        docs, text_col, lang_col, sample_bytes, max_languages, seed
    )
    languages = sorted(set(sample["lang"].to_pylist()))
    folding = build_folding_table("LM")
    rng = np.random.default_rng(seed)
    corpora = [
        fold_texts(
            sample.filter(pc.field("lang") == lang)["text"], folding, _LONGEST_GRAM - 1
        ).codes
        for lang in languages
    ]
    code = build_output_code(len(languages), rng)
    weights = _fit_bit_classifiers(corpora, code, rng)
    decoding_weights = np.zeros(code.shape)
    for lang_index, corpus in enumerate(corpora):
        margins = _margins(weights, *_sample_spans([corpus], _STRETCH_CHARS[2], rng))
        decoding_weights[lang_index] = (
            np.sum(margins * code[lang_index] > 0, axis=0) + 1
        )
    decoding_weights /= decoding_weights.sum(axis=1, keepdims=True)
    return LanguageModel(tuple(languages), code, decoding_weights, weights, folding)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``ambiguous``, scoring texts independently.

    A text is ambiguous if its top two probabilities differ by less than ``min_lead``; ties go to
    the first language by name. A null text or one with no letters is ``und``, ambiguous, with score
    0. A model with no languages labels the other texts ``und`` as well, but not ambiguous.

    Long texts are scored in chunks, without truncation. All rows are kept, empty input gives an
    empty result, and existing columns with the output names are replaced.
    """
    fields = list(ddl_to_arrow_schema(_VERDICT))
    labels = pa.array([*model.languages, UNDETERMINED])

    @arrow_udf(f"struct<{_VERDICT}>")
    def predict_language(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        # Pad with two zero columns so that the top two probabilities always exist.
        probs = np.zeros((len(texts), len(model.languages) + 2))
        for rows in text_chunk_slices(texts, 1 << 18) if model.languages else []:
            probs[rows, :-2] = model.probabilities(texts[rows]) * has_letter[rows, None]
        second, best = np.sort(probs, axis=1)[:, -2:].T
        predicted = np.where(has_letter, probs.argmax(axis=1), len(model.languages))
        ambiguous = ~has_letter | ((best > 0) & (best - second < min_lead))
        return pa.StructArray.from_arrays(
            [labels.take(predicted), best, ambiguous], fields=fields
        )

    rows = repartition_small_scan(docs).select(
        pack_row(), predict_language(column(text_col).cast("string")).alias("found")
    )
    return unpack_row(rows, {field.name: col("found")[field.name] for field in fields})


def drop_ambiguous_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.2,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``identify_languages`` marks ambiguous, leaving the rest unchanged."""
    rows = docs.select(pack_row(), column(text_col).alias("text"))
    return unpack_row(
        identify_languages(rows, model, min_lead=min_lead).filter("NOT ambiguous"), {}
    )


def build_output_code(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build an exhaustive code for up to five languages, or else the best of many random codes."""
    if n_languages <= 5:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    n_bits = math.ceil(6 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    pairs = np.triu_indices(n_languages, 1)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(candidates, key=lambda code: (code @ code.T)[pairs].max())


def _sample_training_texts(
    docs: DataFrame,
    text_col: str,
    lang_col: str,
    sample_bytes: int,
    max_languages: int,
    seed: int,
) -> pa.Table:
    text = column(text_col).cast("string")
    # A UTF-8 character has at most four bytes.
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{max(sample_bytes // 4, 1)}}}"), 0)
    texts = when(octet_length(text) <= sample_bytes, array(text)).otherwise(chunks)
    rows = docs.select(
        column(lang_col).cast("string").alias("lang"), explode(texts).alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    rows = rows.withColumn("draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5)
    # Downsample each language to about twice its budget first, so no task sorts a whole language.
    fraction = greatest(2 * sample_bytes / F.sum(octet_length("text")), F.min("draw"))
    fractions = rows.groupBy("lang").agg(fraction).take(max_languages + 1)
    if len(fractions) > max_languages:
        raise ValueError(
            f"{lang_col} has more than {max_languages} values; raise max_languages"
        )
    fractions_df = broadcast(
        create_local_df(docs.sparkSession, fractions, "lang string, share double")
    )
    preceding = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.join(fractions_df, "lang")
        .filter("draw <= share")
        .distinct()
        .withColumn(
            "taken", coalesce(F.sum(octet_length("text")).over(preceding), lit(0))
        )
        .filter(col("taken") < sample_bytes)
        .toArrow()
        .sort_by("draw")
    )


def _ngram_features(codes: np.ndarray) -> list[np.ndarray]:
    """Return, for each n, the hashed n-gram feature at every position; 0 if it includes a gap."""
    padded = np.append(codes, np.full(_LONGEST_GRAM, GAP_CODE, codes.dtype))
    hashes = np.zeros_like(codes)
    is_valid = np.ones(len(codes), bool)
    ngrams = []
    for offset in range(_LONGEST_GRAM):
        next_codes = padded[offset : offset + len(codes)]
        is_valid &= next_codes != GAP_CODE
        hashes = ((hashes ^ hashes >> 15) + next_codes) * np.uint32(0x9E3779B1)
        ngrams.append((hashes >> (32 - _FEATURE_BITS)) * is_valid)
    return ngrams


def _margins(
    weights: np.ndarray, ngrams: list[np.ndarray], bounds: np.ndarray
) -> np.ndarray:
    """Return (texts, bits) margins: each text's summed feature weights divided by sqrt(length)."""
    sums = np.zeros((len(bounds) - 1, weights.shape[1]))
    for features in ngrams:
        sums += np.add.reduceat(weights.take(features, axis=0), bounds[:-1])
    return sums / np.sqrt(np.diff(bounds))[:, None]


def _sample_spans(
    corpora: list[np.ndarray], span_chars: int, rng: np.random.Generator
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample the same number of spans from each corpus, and return their n-grams and bounds."""
    n_spans = math.ceil(_STEP_CHARS / span_chars / len(corpora))
    spans = [
        corpus.take(
            rng.integers(len(corpus), size=(n_spans, 1)) + np.arange(span_chars + 1),
            mode="wrap",
        )
        for corpus in corpora
    ]
    codes = np.concatenate(spans)
    codes[:, -1] = GAP_CODE
    return _ngram_features(codes.ravel()), np.arange(len(codes) + 1) * (span_chars + 1)


def _fit_bit_classifiers(
    corpora: list[np.ndarray], code: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit one logistic regression per bit with AdaGrad."""
    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    squared_grad_sums = np.full_like(weights, 0.05)
    steps = _STEPS_PER_LANGUAGE * len(corpora) if code.size else 0
    for span_chars in islice(cycle(_STRETCH_CHARS), steps):
        ngrams, bounds = _sample_spans(corpora, span_chars, rng)
        margins = _margins(weights, ngrams, bounds)
        targets = np.repeat(code, len(margins) // len(code), axis=0)
        errors = (targets - np.tanh(margins / 2)) / (2 * math.sqrt(span_chars + 1))
        features, inverse = np.unique(
            np.stack(ngrams, axis=1).ravel(), return_inverse=True
        )
        ngrams_per_span = len(inverse) // len(errors)
        gradient = np.stack(
            [
                np.bincount(inverse, np.repeat(bit_errors, ngrams_per_span))
                for bit_errors in errors.T
            ],
            1,
        )
        squared_grad_sums[features] += gradient**2
        weights[features] += (
            _STEP_SIZE * gradient / np.sqrt(squared_grad_sums[features])
        )
        weights[0] = 0
    return weights
