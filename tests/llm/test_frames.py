import pytest
from pyspark.sql.functions import col, expr, struct

from staygrade.llm.frames import (
    filter_by_keys,
    join_groups,
    bottom_k_by_hash,
    prefilter_by_keys,
)
from staygrade.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    max_partition_fraction,
    sort_rows,
    count_shuffled_text_rows,
    tuples,
)

ROWS = [
    *((n, f"text {n}") for n in range(-50, 1000)),
    (5, "again"),
    (6, "text 6"),
    (None, None),
]
LOOKUP_IDS = range(0, 2000, 5)


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(make_documents_df(spark, ROWS))


@pytest.fixture(scope="module")
def keys(spark):
    return materialize(
        make_documents_df(spark, [(n,) for n in [*LOOKUP_IDS, 5, None]], "doc_id long")
    )


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize(
    "limit", [1000, 16, 1], ids=["broadcast", "screened", "shuffled"]
)
def test_filter_result_is_independent_of_join_strategy(rows, keys, how, limit):
    expected = [row for row in ROWS if (row[0] in LOOKUP_IDS) == (how == "semi")]
    assert tuples(filter_by_keys(rows, keys, how, limit)) == sort_rows(expected)


def test_struct_key_with_null_field_passes_prefilter(rows, keys):
    key = struct("doc_id").alias("key")
    unmatched_df = filter_by_keys(rows.select("*", key), keys.select(key), "anti", 16)
    expected = [row for row in ROWS if row[0] not in [*LOOKUP_IDS, None]]
    assert tuples(unmatched_df, "doc_id", "text") == sort_rows(expected)


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_filter_shuffles_few_unmatched_rows(rows, keys, setting, how):
    setting("spark.sql.adaptive.enabled", "false")
    n_matched = sum(doc_id in LOOKUP_IDS for doc_id, _ in ROWS)
    assert (
        n_matched
        <= count_shuffled_text_rows(filter_by_keys(rows, keys, how, 100))
        < 1.1 * n_matched
    )


@pytest.mark.parametrize(
    "limit", [1000, 16, 1], ids=["broadcast", "screened", "saturated"]
)
def test_prefilter_preserves_all_rows_with_no_false_negatives(rows, keys, limit):
    candidates, non_matches = map(tuples, prefilter_by_keys(rows, keys, limit))
    assert sort_rows([*candidates, *non_matches]) == sort_rows(ROWS)
    assert not any(doc_id in LOOKUP_IDS for doc_id, _ in non_matches)
    assert bool(non_matches) == (limit > 1)


@pytest.mark.parametrize("limit", [5, 1, 0], ids=["broadcast", "screened", "shuffled"])
def test_join_distributes_skewed_key_across_partitions(spark, many_partitions, limit):
    members_df = spark.range(4000, numPartitions=8).selectExpr(
        "id", "greatest(id - 3990, 0) AS key"
    )
    groups_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    joined_df = join_groups(members_df, groups_df, ["key"], "id", limit)
    expected = [(n, 10 * max(n - 3990, 0)) for n in range(3995)]
    assert tuples(joined_df, "id", "value") == sort_rows(expected)
    assert max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("k", [0, 10, 2000])
@pytest.mark.parametrize(
    "draw", ["xxhash64(id)", "id"], ids=["uniform", "above_every_threshold"]
)
def test_bottom_k_is_unaffected_by_threshold_pruning(spark, draw, k):
    hashed_df = spark.range(300).withColumn("draw", expr(draw))
    assert tuples(bottom_k_by_hash(hashed_df, col("draw"), k), "draw") == sort_rows(
        sorted(tuples(hashed_df, "draw"))[:k]
    )
