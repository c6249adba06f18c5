from collections import defaultdict

import pytest

from staygrade.llm import frames, line_dedup, queries
from staygrade.llm.line_dedup import drop_repeated_lines
from staygrade.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    max_partition_fraction,
    lower_ascii,
    null_lowest,
    edge_case_documents,
    sort_rows,
    random_text,
    count_shuffled_text_rows,
    tuples,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, run_sql

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows, min_chars, min_docs):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_chars
            or len(doc_ids_by_line[normalize(line)]) < min_docs
            or doc_id == max(doc_ids_by_line[normalize(line)], key=null_lowest)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_normalization_and_counts_match_reference(spark, many_partitions):
    shared = random_text(12, 1)
    min_length_line = "É" + "😀" * 39
    rare = random_text(12, 2)
    variants = [
        shared,
        shared.upper(),
        f"\t {shared}\r",
        f"\x0b{shared}\x0c",
        f" {shared}",
    ]
    rows = [(10 + n, f"own {n}\n{variants[n % 5]}\n\n{shared}\n") for n in range(7)]
    rows += [
        (20 + n, f"{min_length_line}\n{min_length_line[1:]}") for n in range(5)
    ] + [(30, min_length_line.lower())]
    # Ten occurrences in five rows count as only four distinct documents.
    rows += [(doc_id, f"{rare}\n{rare}") for doc_id in (40, 41, 42, 43, 43)]
    rows += [(None, shared), (10, shared), *edge_case_documents()]
    result_df = drop_repeated_lines(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    actual = tuples(result_df, *RESULT_COLUMNS)
    assert actual == sort_rows(reference_line_dedup(rows, 40, 5))
    assert {
        (10, "", 1, 1),
        (11, "own 1\n\n", 5, 2),
        (20, min_length_line[1:], 2, 1),
    } <= set(actual)
    assert set(tuples(result_df, "row", "dropped", "text_hash")) == {("mine",) * 3}


def test_handles_hot_key_and_long_documents(spark, many_partitions):
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [(n, f"everywhere\nown {n}") for n in range(500)] + [
        (500, long_text),
        (501, long_text),
        (0, None),
    ]
    result_df = drop_repeated_lines(
        make_documents_df(spark, rows), min_chars=0, min_docs=2
    )
    assert tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        reference_line_dedup(rows, 0, 2)
    )


def make_boilerplate_documents():
    """Return 1,000 documents, with every tenth ending in one of 20 boilerplate lines."""
    return [
        (n, f"own {n}" + f"\nnotice {n % 200}" * (n % 10 == 0)) for n in range(1000)
    ]


@pytest.mark.parametrize(
    "limit", [1000, 16, 0], ids=["broadcast", "screened", "shuffled"]
)
def test_result_is_independent_of_join_strategy(spark, limit):
    rows = [
        *make_boilerplate_documents(),
        (None, "notice 0"),
        (None, None),
        (0, "other text"),
    ]
    result_df = drop_repeated_lines(
        make_documents_df(spark, rows), min_chars=1, broadcast_keys=limit
    )
    assert tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        reference_line_dedup(rows, 1, 5)
    )


def test_shuffles_only_texts_with_dropped_lines(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    result_df = drop_repeated_lines(
        materialize(make_documents_df(spark, make_boilerplate_documents())), min_chars=1
    )
    assert (
        count_shuffled_text_rows(result_df, "row")
        == result_df.filter("n_dropped > 0").count()
        == 80
    )


def test_duplicate_rows_with_null_ids_do_not_skew_partitions(
    spark, many_partitions, monkeypatch
):
    partition_fractions = []

    def join_groups_spy(*args):
        joined_df = frames.join_groups(*args)
        partition_fractions.append(max_partition_fraction(joined_df))
        return joined_df

    monkeypatch.setattr(line_dedup, "join_groups", join_groups_spy)
    rows = [(None, "everywhere")] * 2000 + [(n, "everywhere") for n in range(4)]
    result_df = drop_repeated_lines(
        make_documents_df(spark, rows), min_chars=1, broadcast_keys=0
    )
    assert tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        reference_line_dedup(rows, 1, 5)
    )
    assert max(partition_fractions) < 0.2


def test_handles_empty_input(spark):
    result_df = drop_repeated_lines(make_documents_df(spark, []))
    assert (tuple(result_df.columns), result_df.collect()) == (RESULT_COLUMNS, [])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.REPEATED_LINES_SQL)
    assert any(row["n_dropped"] for row in expected)
    assert_rows_equal(queries.repeated_lines(spark, sample_dir), expected)
