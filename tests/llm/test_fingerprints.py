import random
import struct
from hashlib import sha256

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from staygrade.llm import fingerprints
from staygrade.llm.fingerprints import fingerprint, fingerprint_documents
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    random_text,
    tuples,
    with_clashing_columns,
)

SPARK_HASH_SEED = 42


def to_signed(value, bits):
    return (value + 2 ** (bits - 1)) % 2**bits - 2 ** (bits - 1)


def reference_fingerprint(text, n_dims=fingerprints.FINGERPRINT_DIMS):
    digests = [
        sha256(line.encode()).digest() for line in (text or "").split("\n") if line
    ]
    seeds = (
        xxh64_intdigest(struct.pack("<i", dim), SPARK_HASH_SEED)
        for dim in range(n_dims)
    )
    return [
        to_signed(
            sum(
                to_signed(xxh64_intdigest(digest, seed) >> 48, 16) for digest in digests
            ),
            32,
        )
        for seed in seeds
    ]


def test_fingerprints_and_hex_encoding_match_reference(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_documents()))
    result_df = fingerprint_documents(docs_df)
    assert result_df.columns == docs_df.columns
    rows = result_df.select(
        "text", "fingerprint", fingerprints.fingerprint_to_hex(col("fingerprint"))
    ).collect()
    assert len(rows) == len(edge_case_documents())
    for text, vector, hex_string in rows:
        assert vector == reference_fingerprint(text)
        assert hex_string == struct.pack(f">{len(vector)}i", *vector).hex()


def test_fingerprint_values_wrap_on_overflow(spark):
    text = "again\n" * 400_000
    ((_, _, vector),) = fingerprint_documents(
        make_documents_df(spark, [(1, text)]), lanes=4
    ).collect()
    assert (
        vector
        == reference_fingerprint(text, 4)
        != [400_000 * x for x in reference_fingerprint("again", 4)]
    )


def test_ignores_line_order_and_empty_lines_but_not_duplicates_or_edits(spark):
    texts = [
        "a\nb\nc",
        "c\n\n\na\nb\n",
        "a\nb\nc\nc",
        "a\nb",
        "a\nb\nC",
        "a\nb c",
        "a\nb\nc ",
    ]
    rows = tuples(
        fingerprint_documents(make_documents_df(spark, list(enumerate(texts))))
    )
    vectors = [tuple(vector) for _, _, vector in rows]
    assert vectors[0] == vectors[1] and len(set(vectors)) == len(texts) - 1


def test_splice_matches_fingerprint_of_edited_text(spark):
    rng = random.Random(0)
    rows = [(None, 0, 0, "a\nb"), ("a\nb", 1, 1, None)]
    for _ in range(400):
        text, replacement = (
            "".join(rng.choices("ab😀\n", k=rng.randint(0, max_length)))
            for max_length in (14, 5)
        )
        start = rng.randint(0, len(text))
        rows.append((text, start, rng.randint(0, len(text) - start), replacement))
    edits_df = make_documents_df(
        spark, rows, "text string, start int, length int, new string"
    )
    spliced = fingerprints.splice_fingerprint(
        fingerprint(col("text"), 8), *map(col, edits_df.columns)
    )
    for text, start, length, replacement, vector in (
        edits_df.select("*", spliced).fillna("").collect()
    ):
        assert vector == reference_fingerprint(
            text[:start] + replacement + text[start + length :], 8
        )


def test_change_log_updates_fingerprints_without_source_text(spark):
    original_df = make_documents_df(
        spark, [(1, "a\nb"), (2, "c"), (3, "d"), (None, "e")]
    )
    change_log = [
        (1, "x\ny", "a"),
        (1, None, "y"),
        (2, None, "c"),
        (4, "z", None),
        (4, "z", None),
    ]
    changes_df = make_documents_df(
        spark, change_log, "doc_id long, inserted string, deleted string"
    )
    fingerprints_df = fingerprint_documents(original_df, lanes=8).drop("text")
    updated_texts = {1: "b\nx", 2: "", 3: "d", 4: "z\nz", None: "e"}
    actual = dict(
        fingerprints.apply_changes(fingerprints_df, changes_df, lanes=8).collect()
    )
    assert actual == {
        doc_id: reference_fingerprint(text, 8) for doc_id, text in updated_texts.items()
    }


@pytest.mark.parametrize("texts", [[], [None, "a\nb", "b", ""]])
def test_document_fingerprints_sum_to_corpus_fingerprint(spark, texts):
    docs_df = fingerprint_documents(make_documents_df(spark, list(enumerate(texts))))
    ((total,),) = fingerprints.aggregate_fingerprints(docs_df).collect()
    assert docs_df.count() == len(texts) and total == reference_fingerprint(
        "\n".join(filter(None, texts))
    )


def test_tanimoto_estimates_paragraph_jaccard_similarity(spark):
    lines = [random_text(5, seed) for seed in range(80)]
    shifted_pairs = [
        (
            "\n".join(lines[:40]),
            "\n".join(lines[shift : shift + 40]),
            (40 - shift) / (40 + shift),
        )
        for shift in range(1, 41)
    ]
    exact_pairs = [("a\nb", "b\na", 1.0), ("", None, 1.0), ("", "a", 0.0)]
    similarity = fingerprints.tanimoto_similarity(
        fingerprint(col("one")), fingerprint(col("other"))
    )
    for rows, tolerance in ((shifted_pairs, 0.15), (exact_pairs, 0)):
        pairs_df = make_documents_df(
            spark, rows, "one string, other string, share double"
        )
        for jaccard, estimate in pairs_df.select("share", similarity).collect():
            assert 0 <= estimate <= 1 and abs(estimate - jaccard) <= tolerance
