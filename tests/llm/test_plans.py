"""Tests for physical plan properties that affect performance on a large corpus."""

import re

import pytest

from staygrade.llm import queries


@pytest.mark.parametrize("query", [queries.repeated_lines, queries.exact_copies])
def test_dedup_plans_avoid_python_udfs_and_cross_joins(steps_of, sample_dir, query):
    operators = " ".join(name for name, _ in steps_of(query, sample_dir))
    assert "HashAggregate" in operators and not re.search(
        "Arrow|Python|Pandas|Cartesian|Loop", operators
    )


@pytest.mark.parametrize(
    "query, times",
    [
        (queries.balanced_shards, 0),
        (queries.repeated_lines, 1),
        (queries.archived_pages, 1),
        (queries.packed_pieces, 1),
    ],
)
def test_text_is_shuffled_once_and_only_when_needed(steps_of, sample_dir, query, times):
    exchanges = [
        details for name, details in steps_of(query, sample_dir) if name == "Exchange"
    ]
    assert (
        sum(
            bool(re.search("((?<!of_)text|row|payload)#", exchange))
            for exchange in exchanges
        )
        == times
    )
