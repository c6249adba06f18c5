from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import coalesce, length, lit, sha2

from staygrade.llm import queries
from staygrade.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    make_documents_df,
    null_lowest,
    edge_case_documents,
    sort_rows,
    tuples,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, run_sql

ROWS = [
    *((100 + n, "hot" if n % 3 == 0 else f"text {n % 70}") for n in range(300)),
    (500, "Hot"),
    (501, "hot "),
    *edge_case_documents(),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id, digest = max(ids, key=null_lowest), sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("salted_digests", [0, 2, 5, 10_000])
def test_duplicate_groups_match_reference_regardless_of_salting(
    spark, many_partitions, salted_digests
):
    docs_df = with_clashing_columns(make_documents_df(spark, ROWS, partitions=5))
    assert tuples(
        find_exact_duplicates(docs_df, salted_digests=salted_digests)
    ) == sort_rows(reference_exact_dedup(ROWS))


@pytest.mark.parametrize("salted_digests", [0, 10_000])
def test_hash_collisions_do_not_merge_distinct_texts(spark, salted_digests):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ROWS), digest=length, salted_digests=salted_digests
    )
    assert tuples(result_df) == sort_rows(reference_exact_dedup(ROWS))


def test_keeps_one_full_row_per_distinct_text(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        (keep_id, digest) for _, keep_id, _, _, digest in reference_exact_dedup(ROWS)
    }
    assert tuples(
        deduplicated_df, "doc_id", sha2(coalesce("text", lit("")), 256)
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        queries.exact_copies(spark, sample_dir),
        run_sql(sample_dir, queries.EXACT_COPIES_SQL),
    )
