from collections import Counter, defaultdict
from itertools import chain
from zlib import crc32

import pytest
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from staygrade.llm import queries
from staygrade.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    max_partition_fraction,
    edge_case_documents,
    sort_rows,
    tuples,
    with_clashing_columns,
)
from tests.support import read_table_rows


def make_numbered_documents(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "concat('text ', id) AS text")


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)


def test_clockwise_probing_skips_only_full_shards(spark, many_partitions):
    ring = HashRing(6, virtual_nodes=3)
    docs = make_numbered_documents(spark, 3000).withColumn(
        "at", pmod(xxhash64(lit(0), "doc_id"), 1 << 14)
    )
    rows = assign_shards(docs, ring, slack=0.1).collect()
    loads = Counter(row.shard for row in rows)
    nodes = ring.nodes()
    assert max(loads.values()) == ring.capacities(3000, 0.1)[0] <= 551
    n_overflowed = 0
    for row in rows:
        probe_order = [
            shard for _, shard in chain((n for n in nodes if n[0] >= row.at), nodes)
        ]
        skipped_shards = probe_order[: probe_order.index(row.shard)]
        assert all(loads[shard] == max(loads.values()) for shard in skipped_shards)
        n_overflowed += bool(skipped_shards)
    assert 0 < n_overflowed < 1000


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        dict(
            assign_shards(make_numbered_documents(spark, 8000), HashRing(n))
            .select("doc_id", "shard")
            .collect()
        )
        for n in (16, 17)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.15 * 8000


def test_hot_key_is_split_across_shards_regardless_of_partitioning(
    spark, many_partitions
):
    text = expr("if(doc_id % 3 = 0, 'hot', string(doc_id div 3))")
    docs = make_numbered_documents(spark, 3001).withColumn("text", text)
    first, second = (
        assign_shards(docs.repartition(n), HashRing(7), key=col("text")).collect()
        for n in (1, 5)
    )
    assert sort_rows(first) == sort_rows(second)
    assert_balanced_and_contiguous(first, 7)
    shards_per_key = Counter(
        text for text, _ in {(row.text, row.shard) for row in first}
    )
    assert (
        shards_per_key["hot"] >= 3
        and sum(count > 1 for count in shards_per_key.values()) <= 7
    )


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_with_same_key_and_id_do_not_skew_partitions(
    spark, many_partitions, shared_id
):
    rows = [(shared_id, "hot")] * 9000 + [(n, f"text {n}") for n in range(1000)]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    sharded_df = assign_shards(docs, HashRing(7), key=col("text"))
    assert_balanced_and_contiguous(sharded_df.select("shard", "slot").collect(), 7)
    assert tuples(sharded_df, "doc_id", "text") == sort_rows(rows)
    assert max_partition_fraction(sharded_df) < 0.2


def test_preserves_edge_case_rows_and_clashing_columns(spark, folder):
    sharded_df = assign_shards(
        with_clashing_columns(make_documents_df(spark, edge_case_documents())),
        HashRing(5),
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 5)
    assert set(tuples(sharded_df, "row", "hash", "position", "`a.b`")) == {
        ("mine",) * 4
    }
    write_shards(sharded_df, f"{folder}/shards")
    assert tuples(
        spark.read.parquet(f"{folder}/shards"), "doc_id", "text"
    ) == sort_rows(edge_case_documents())


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), HashRing(4)).collect() == []
    with pytest.raises(ValueError):
        HashRing(0)


def test_query_matches_reference_hash_ring_assignment(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    ring = HashRing(16)
    nodes = ring.nodes()
    capacities = ring.capacities(len(docs), 0)
    loads = [0] * 16
    pending, expected = [], []
    for doc in docs:
        # Spark's xxhash64 chains its arguments' hashes from seed 42 and returns a signed value.
        unsigned_hash = xxh64_intdigest(
            doc["text"].encode(), xxh64_intdigest(bytes(4), 42)
        )
        position, signed_hash = (
            unsigned_hash % ring.positions,
            (unsigned_hash + 2**63) % 2**64 - 2**63,
        )
        probe_order = sorted(
            ((node_position - position) % ring.positions, shard)
            for node_position, shard in nodes
        )
        pending.append(
            (
                probe_order[0][0],
                position,
                signed_hash,
                doc["doc_id"],
                [shard for _, shard in probe_order],
            )
        )
    while pending:
        current_round, pending = sorted(pending), []
        for *sort_key, (shard, *remaining_shards) in current_round:
            if loads[shard] < capacities[shard]:
                expected.append((sort_key[-1], shard, loads[shard]))
                loads[shard] += 1
            else:
                pending.append((*sort_key, remaining_shards))
    result_df = queries.balanced_shards(spark, sample_dir)
    assert tuples(result_df, "doc_id", "shard", "slot") == sort_rows(expected)


def test_query_reports_size_and_checksum_for_every_document(spark, sample_dir):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    encoded = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(data) + 1, crc32(data)) for doc_id, data in encoded.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
