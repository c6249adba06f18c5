import math
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import expr

from staygrade.llm import queries
from staygrade.llm.additive_model import fit_additive_model
from staygrade.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    term_effects,
    extract_text_features,
)
from staygrade.sources.tables import read_table
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    to_string_array,
    with_clashing_columns,
)
from tests.support import read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_extracts_expected_text_features():
    other_features, actual, null_features = extract_text_features(
        to_string_array(["ab", "Ab ab é!\nab ab 7", None])
    )
    expected = dict.fromkeys(FEATURES, 0) | {
        **dict.fromkeys(["upper_case", "digits", "line_feeds", "exclamations"], 1 / 17),
        "lower_case": 7 / 17,
        "non_ascii": 2 / 17,
        "log_words": np.log(7),
        "word_length": 2,
        "one_byte_words": 1 / 6,
        "short_words": 1,
        "doubled_words": 2 / 6,
        "distinct_words": 3 / 6,
        "distinct_word_pairs": 5 / 6,
    }
    assert dict(zip(FEATURES, actual)) == pytest.approx(expected)
    assert other_features.any() and not null_features.any()


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = 1.0 * (features[:, 1] * features[:, 3] > 0)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    additive, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], pairs=n) for n in (0, 1)
    )
    assert held_out_accuracy(additive) < 0.6 < 0.93 < held_out_accuracy(pairwise)
    assert [term for term in pairwise.tables if len(term) == 2] == [(1, 3)]


def test_probabilities_match_reference_table_lookup():
    features = np.random.default_rng(2).integers(0, 400, (600, 3)) / 4
    model = fit_additive_model(
        features, 1.0 * (features[:, 0] > features[:, 2]), pairs=2
    )
    for row, actual in zip(features[:100], model.probabilities(features[:100])):
        bins = [
            sum(edge < value for edge in edges)
            for value, edges in zip(row, model.edges)
        ]
        coarse_bins = [
            index * 16 // (len(edges) + 1) for index, edges in zip(bins, model.edges)
        ]
        log_odds = model.intercept + sum(
            (
                table[bins[term[0]]]
                if len(term) == 1
                else table[coarse_bins[term[0]], coarse_bins[term[1]]]
            )
            for term, table in model.tables.items()
        )
        assert actual == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, folder):
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{folder}/labels.parquet"
    )
    before, after = (
        queries.quality_scores(spark, path).collect() for path in (sample_dir, folder)
    )
    assert sorted(before) == sorted(after)


def test_learns_nonlinear_effect_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.uniform(-3, 3, (8000, 2))
    true_probabilities = np.where(np.abs(features[:, 0]) < 1, 0.9, 0.2)
    model = fit_additive_model(features, 1.0 * (rng.random(8000) < true_probabilities))
    assert np.mean(np.abs(model.probabilities(features) - true_probabilities)) < 0.03


def test_fits_and_scores_with_edge_case_rows_and_labels(spark):
    # Simulate low-quality documents by uppercasing every other text.
    rows = [
        (n, random_text(30, n) if n % 2 else random_text(30, n).upper())
        for n in range(100, 400)
    ]
    labels = [(n, n % 2) for n in range(100, 300)] + [
        (1, 0),
        (4, 0),
        (4, 1),
        (None, 1),
        (5, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows + edge_case_documents()))
    model = fit_quality_model(
        docs, make_documents_df(spark, labels, LABEL_SCHEMA), max_rows=150
    )
    refit_model = fit_quality_model(
        docs.repartition(2),
        make_documents_df(spark, labels[::-1], LABEL_SCHEMA),
        max_rows=150,
    )
    assert all(
        np.array_equal(table, refit_model.tables[term])
        for term, table in model.tables.items()
    )
    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == docs.count() and all(
        0 < row.score < 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[1] == scores[2] and all(
        (scores[n] >= 0.7) == n % 2 for n in range(300, 400)
    )
    assert term_effects(spark, model).count() == len(FEATURES) + 8


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []
    assert (
        score_quality(make_documents_df(spark, [(1, "text")]), model).first().score
        == 0.5
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.93
