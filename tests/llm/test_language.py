import math
import re
import tracemalloc
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr

from staygrade.llm import language, queries
from staygrade.llm.language import (
    drop_ambiguous_language,
    fit_language_model,
    identify_languages,
    build_output_code,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    to_string_array,
    tuples,
    with_clashing_columns,
)
from tests.support import read_table_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, each sharing half of its alphabet with the next.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüжщ漢"[4 * n : 4 * n + 8] for n in range(7)
}


def make_labelled_rows(count, seed):
    return [
        (n, random_text(25, seed + n, alphabet=letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(30, 0),
        (None, None, "l1"),
        (1, "unlabelled", None),
        (2, "123", "digits"),
    ]
    return fit_language_model(
        with_clashing_columns(make_documents_df(spark, rows, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (5, 8), (7, 7), (60, 9)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    code = build_output_code(languages, np.random.default_rng(0))
    distances = (code[:, None] != code).sum(axis=2)[np.triu_indices(languages, 1)]
    assert distances.min() >= distance and (np.abs(code.sum(axis=0)) < languages).all()


def test_classifies_unseen_texts_despite_flipped_code_bit(spark, model):
    assert model.languages == tuple(ALPHABETS)
    weights = model.weights.copy()
    weights[:, 0] *= -1
    corrupted_model = type(model)(
        model.languages, model.code, model.trust, weights, model.folding
    )
    docs = make_documents_df(spark, make_labelled_rows(10, 1000), LABELLED_SCHEMA)
    for classifier in (model, corrupted_model):
        rows = identify_languages(docs, classifier).collect()
        assert all(row.lang_pred == row.lang and not row.ambiguous for row in rows)


def reference_probabilities(model, text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    sums = np.zeros(model.weights.shape[1])
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 4]:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(char)) * 0x9E3779B1 % 2**32
            )
            sums += model.weights[ngram_hash >> 15]
    margins = sums / math.sqrt(len(normalized) + 3)
    losses = [
        sum(
            weight * math.log1p(math.exp(-bit * m))
            for weight, bit, m in zip(bit_weights, codeword, margins)
        )
        for bit_weights, codeword in zip(model.trust, model.code)
    ]
    likelihoods = [math.exp(-2 * loss) for loss in losses]
    return [likelihood / sum(likelihoods) for likelihood in likelihoods]


@pytest.mark.parametrize("chars_at_once", [1, 2, 7, 1 << 16])
def test_probabilities_match_reference_for_any_chunk_size(
    model, monkeypatch, chars_at_once
):
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", chars_at_once)
    texts = [
        "",
        "e",
        "  Abc,,,   12 efgh!  ",
        random_text(9, 1, alphabet="efgh"),
        "漢ж ÄÖ",
    ]
    expected = [reference_probabilities(model, text) for text in texts]
    np.testing.assert_allclose(
        model.probabilities(to_string_array(texts)), expected, atol=1e-5
    )


def test_scores_long_text_with_bounded_memory(model):
    code = build_output_code(100, np.random.default_rng(0))
    weights = np.tile(code[42].astype(np.float32), (len(model.weights), 1))
    large_model = replace(
        model, code=code, trust=np.ones(code.shape) / code.shape[1], weights=weights
    )
    texts = to_string_array(["word " * 2_000_000])
    tracemalloc.start()
    prediction = large_model.probabilities(texts).argmax()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert prediction == 42 and peak_bytes < 50 << 20


def test_training_sample_size_is_bounded_for_long_text(spark):
    docs = make_documents_df(
        spark, [(1, random_text(50_000, 1, alphabet="é漢"), "a")], LABELLED_SCHEMA
    )
    sample = language._sample_training_texts(docs, "text", "lang", 2000, 5, 0)
    assert 0 < sum(len(text.encode()) for text in sample["text"].to_pylist()) < 4000


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, folder):
    altered_label = expr("if(crc32(string(doc_id)) % 3 = 1, 'other', lang)")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs.withColumn("lang", altered_label).write.parquet(f"{folder}/documents.parquet")
    before, after = (
        tuples(queries.document_languages(spark, path)) for path in (sample_dir, folder)
    )
    assert [row[:3] for row in before] == [row[:3] for row in after]
    assert [row[3] for row in before] == pytest.approx(
        [row[3] for row in after], abs=1e-12
    )


def test_handles_edge_cases_and_unseen_scripts(spark, model):
    rows = [
        *edge_case_documents(),
        (20, "12 + 3 😀"),
        (21, "αβγδ"),
        (22, random_text(30, 1, alphabet="abcd")),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    non_alpha_rows = [
        row for row in predictions if not any(map(str.isalpha, row.text or ""))
    ]
    assert non_alpha_rows == [row for row in predictions if row.lang_pred == "und"]
    assert {(row.score, row.ambiguous, row.found) for row in non_alpha_rows} == {
        (0, True, "mine")
    }
    assert [row.ambiguous for row in predictions if row.doc_id == 21] == [True]
    filtered_df = drop_ambiguous_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect()} & {1, 2, 3, 20, 21, 22} == {22}


def test_fits_with_zero_or_one_language(spark):
    docs = make_documents_df(spark, [(1, "word", None), (2, "", None)], LABELLED_SCHEMA)
    empty_model = fit_language_model(docs.limit(0))
    assert identify_languages(docs.limit(0), empty_model).collect() == []
    prediction_columns = ("lang_pred", "score", "ambiguous")
    result_df = identify_languages(docs, empty_model)
    assert tuples(result_df, *prediction_columns) == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    result_df = identify_languages(docs, fit_language_model(docs.fillna("en")))
    assert tuples(result_df, *prediction_columns) == [
        ("en", 1, False),
        ("und", 0, True),
    ]


def test_training_sample_is_independent_of_partitioning(spark):
    first, second = (
        fit_language_model(
            make_documents_df(
                spark, make_labelled_rows(30, 0)[:60], LABELLED_SCHEMA, n
            ),
            sample_bytes=900,
        )
        for n in (1, 4)
    )
    assert np.array_equal(first.weights, second.weights)
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            make_documents_df(spark, make_labelled_rows(1, 0), LABELLED_SCHEMA),
            max_languages=3,
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        n: crc32(b"%d" % n) % 3 == 1 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.ambiguous for row in rows]) < 0.01
