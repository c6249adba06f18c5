import random
import re
import sys
from fractions import Fraction

import numpy as np
import pytest
from pyspark import cloudpickle

from staygrade.llm import decontamination, queries
from staygrade.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
    unsearched_items,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    sort_rows,
    random_text,
    tuples,
    with_clashing_columns,
)
from tests.support import read_table_rows

ITEM_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from a passage to any substring, using the full DP table."""
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def closest_excerpt(item, text, config=MatchConfig()):
    """Return (edit distance, length) of the closest excerpt within the edit budget, or None.

    Computes the full DP table for every start offset in the item.
    """
    min_length = min(len(item), config.excerpt_chars)
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(item) - min_length + 1, len(text) + 1), np.int16)
    matches = []
    mismatches = np.array(list(item))[:, None] != text_chars
    for length in range(1, len(item) + 1):
        costs = costs[: len(item) - length + 1]
        next_costs = costs + 1
        substitution_costs = costs[:, :-1] + mismatches[length - 1 :][: len(costs)]
        next_costs[:, 1:] = np.minimum(next_costs[:, 1:], substitution_costs)
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
        if length >= min_length and costs.min() <= length * Fraction(
            str(config.error_rate)
        ):
            matches.append((int(costs.min()), length))
    return min(matches, key=lambda match: (match[0], -match[1]), default=None)


def normalize_whitespace(text):
    return " ".join(text.split())


def apply_random_edits(text, n_edits, rng, alphabet):
    """Corrupt a text with random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "matching, alphabet",
    [(MatchConfig(), "abcdefgh"), (MatchConfig(q=3, error_rate=0.2), "aé")],
)
def test_finds_exactly_the_passages_within_edit_budget(spark, matching, alphabet):
    rng = random.Random(0)

    def random_string(length):
        return "".join(rng.choices(alphabet, k=length))

    items = [
        (n, random_string(length))
        for n, length in enumerate([20, 31, 40, 77, 100, 149])
    ]
    rows = []
    for n in range(240):
        item = items[n % 6][1]
        n_edits = rng.randint(0, int(2 * matching.error_rate * len(item)))
        padding = [random_string(rng.choice([0, 3, 90])) for _ in range(2)]
        rows.append((n, apply_random_edits(item, n_edits, rng, alphabet).join(padding)))
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in rows
        for item_id, item in items
        if (best_match := closest_excerpt(item, text, matching))
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(spark, items, ITEM_SCHEMA)
    matches_df = find_benchmark_passages(
        docs_df, benchmark_df, matching, block_passages=3
    )
    assert tuples(
        matches_df, "doc_id", "item_id", "edits", "excerpt_chars"
    ) == sort_rows(expected)
    assert 100 < len(expected) < 700
    for row in matches_df.collect():
        span = rows[row.doc_id][1][row.start : row.end]
        best_match = closest_excerpt(items[row.item_id][1], span, matching)
        assert best_match == (row.edits, row.excerpt_chars)


def test_finds_excerpts_at_any_item_offset(spark):
    item = random_text(100, 7)[:400].strip()
    rows = [
        (
            length * 1000 + start,
            f"{random_text(10, 1)} {item[start : start + length]} {random_text(10, 2)}",
        )
        for length in (50, 60, 70, 150)
        for start in range(250)
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(1, item)], ITEM_SCHEMA),
    )
    # A 60-character quote is within a 70-character excerpt's edit budget if enough adjacent
    # characters match by chance.
    near_match_ids = {
        n
        for n, text in rows
        if n // 1000 == 60 and closest_excerpt(item, normalize_whitespace(text))
    }
    expected = [
        (doc_id, doc_id >= 70_000 or doc_id in near_match_ids) for doc_id, _ in rows
    ]
    assert tuples(flags_df, "doc_id", "contaminated") == sort_rows(expected)


@pytest.mark.parametrize(
    "length, places",
    [(70, []), (70, range(7, 56, 8)), (100, range(32, 70, 4)), (130, range(57, 70))],
)
def test_finds_excerpts_with_max_edits_at_every_offset(spark, length, places):
    # Adversarial edits: spread to break the most q-grams, or clustered to hit every shorter window.
    item = random_text(200, 11).replace(" ", "0")[:900]
    rows = []
    for start in range(len(item) - length + 1):
        excerpt = item[start : start + length]
        edit_template = ["7", "", "7{}"][start % 3]
        corrupted = "".join(
            edit_template.format(c) if pos in places else c
            for pos, c in enumerate(excerpt)
        )
        assert min_substring_edit_distance(excerpt, corrupted) <= length // 10
        rows.append(
            (
                start,
                f"{random_text(start % 4, 1)} {corrupted} {random_text(start % 5, 2)}",
            )
        )
    flags_df = flag_contaminated(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(1, item)], ITEM_SCHEMA),
    )
    assert tuples(flags_df, "doc_id", "contaminated") == sort_rows(
        (n, True) for n, _ in rows
    )


def test_handles_case_punctuation_partial_matches_and_edge_cases(spark):
    item = "Élan " + random_text(16, 9001)
    long_item = random_text(300, 9002)
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "same row"),
    ]
    noisy_uppercase = "😀!! " + item.upper().replace(" ", "!!\n")
    contaminated_rows = [
        (20, noisy_uppercase),
        (20, noisy_uppercase),
        (5, long_item[700:950]),
        (None, f"{random_text(90_000, 1)} {item}"),
    ]
    # An item split across adjacent rows must not match.
    clean_rows = [*edge_case_documents(), (21, item[:50]), (22, item[50:])]
    docs_df = with_clashing_columns(
        make_documents_df(spark, contaminated_rows + clean_rows, partitions=1)
    )
    benchmark_df = make_documents_df(spark, items, ITEM_SCHEMA)
    flags = flag_contaminated(docs_df, benchmark_df).collect()
    assert len(flags) == len(contaminated_rows + clean_rows)
    assert sort_rows(row.doc_id for row in flags if row.contaminated) == sort_rows(
        n for n, _ in contaminated_rows
    )
    assert (20, True, 1, 0, 1, 4, len(noisy_uppercase)) in map(tuple, flags)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and tuples(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_searches_in_chunks_when_every_q_gram_matches(spark):
    items = [(1, "a" * 60 + random_text(8, 1))]
    rows = [(1, "a" * 80_000), (2, "a" * 80_000 + random_text(8, 1))]
    matches_df = find_benchmark_passages(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert tuples(matches_df, "doc_id", "edits", "start") == [(2, 0, 79_940)]


def test_multiple_blocks_share_one_corpus_scan(spark, monkeypatch):
    items = [(n, random_text(5 + 9 * n, n)) for n in range(12)]
    rows = [
        (n, f"{random_text(30, 100 + n)} {items[n % 12][1] if n % 3 else ''}")
        for n in range(40)
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(spark, items, ITEM_SCHEMA)
    expected = tuples(find_benchmark_passages(docs_df, benchmark_df))
    rows_scanned = spark.sparkContext.accumulator(0)
    chunk_class = decontamination._FoldedChunk

    def chunk_spy(chunk, *args):
        rows_scanned.add(len(chunk))
        return chunk_class(chunk, *args)

    monkeypatch.setattr(decontamination, "_FoldedChunk", chunk_spy)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    assert (
        tuples(find_benchmark_passages(docs_df, benchmark_df, block_passages=2))
        == expected
    )
    assert rows_scanned.value == len(rows) and len({row[0] for row in expected}) == 26
    assert (
        tuples(find_benchmark_passages(docs_df, benchmark_df, pass_bytes=3000))
        == expected
    )
    assert rows_scanned.value == 3 * len(rows)


def test_short_items_get_full_edit_budget_and_skipped_items_are_reported(spark, caplog):
    items = [(1, "abcdefghijklmnopqrst"), (2, "Yes, it is!"), (3, None)]
    # Deliberately corrupted so that no 8-gram stays intact.
    rows = [
        (1, "abcdef_hijklm_opqrst"),
        (2, "abcd_fghi_klmn_pqrst"),
        (3, "Yes, it is!"),
    ]
    benchmark_df = make_documents_df(spark, items, ITEM_SCHEMA)
    matches_df = find_benchmark_passages(make_documents_df(spark, rows), benchmark_df)
    assert (
        tuples(matches_df, "doc_id", "edits") == [(1, 2)]
        and "2 benchmark items" in caplog.text
    )
    assert tuples(unsearched_items(benchmark_df)) == [(2, "yes it is"), (3, "")]


def test_empty_tables(spark):
    rows = [(1, random_text(20, 1))]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(spark, rows, ITEM_SCHEMA)
    assert flag_contaminated(docs_df.limit(0), benchmark_df).collect() == []
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize(item["text"]) for item in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: normalize(doc["text"])
        for doc in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flags_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(flags_df.collect()) == expected and any(expected.values())
