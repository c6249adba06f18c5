import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from staygrade.llm import queries
from staygrade.llm.packing import (
    ID_TYPE,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import read_table_rows


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def filled_lengths(pieces, window):
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= window
    return list(end_offsets.values())


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(fills):
        return sum(
            count**2 for level, count in Counter(fills.values()).items() if level < 20
        )

    open_sequences = OpenSequences(20)
    fills = {}
    rng = random.Random(0)
    for length in (rng.randint(1, 20) for _ in range(400)):
        candidates = {**fills, len(fills): 0}
        feasible = [
            (seq_id, fill + length)
            for seq_id, fill in candidates.items()
            if fill + length <= 20
        ]
        min_cost = min(
            sum_of_squares(fills | {seq_id: fill}) for seq_id, fill in feasible
        )
        chosen_id, offset = open_sequences.place(length)
        assert offset == candidates[chosen_id]
        fills[chosen_id] = offset + length
        assert sum_of_squares(fills) == min_cost


def test_single_lane_packing_with_gap_filling_matches_reference(spark):
    window, min_gap, rng = 32, 3, random.Random(1)
    texts = [random_text(rng.choice([2, 5, 6, 7, 25]), n) for n in range(60)]
    fills, deferred, expected = [], [], []

    def place_piece(doc_id, start, length, fill=None):
        def placement_cost(level):
            counts = Counter(fills) + Counter([level + length]) - Counter([level])
            return (
                sum(
                    count**2 for n_tokens, count in counts.items() if n_tokens < window
                ),
                -level,
            )

        if fill is None:
            fill = min(
                (level for level in [0, *fills] if level + length <= window),
                key=placement_cost,
            )
        fills[:] = (
            Counter(fills) + Counter([fill + length]) - Counter([fill])
        ).elements()
        expected.append((doc_id, start, length, fill))

    for doc_id, size in enumerate(map(len, reference_token_ids(texts))):
        for start in range(0, size, window):
            if start + window <= size != window and len(deferred) < window:
                deferred.append((doc_id, start, start + window))
            else:
                place_piece(doc_id, start, min(window, size - start))
    n_placed = len(expected)
    for doc_id, start, end in deferred:
        while start < end:
            can_fill_gap = window - min(fills) >= min_gap
            length = min(end - start, window - min(fills) if can_fill_gap else window)
            place_piece(doc_id, start, length, min(fills) if can_fill_gap else None)
            start += length

    docs = make_documents_df(spark, list(enumerate(texts)))
    pieces = pack_documents(
        docs, queries.tokenizer_path(), window=window, min_gap=min_gap
    )
    actual = pieces.select("doc_id", "start", "length", "offset").collect()
    assert sorted(actual) == sorted(expected)
    assert len(expected) > n_placed + len(deferred)


def test_packs_each_token_once_regardless_of_row_order(spark):
    rows = [
        *edge_case_documents(),
        *((100 + n, random_text(n % 40, n)) for n in range(200)),
    ]
    first, second = (
        pack_documents(
            docs, queries.tokenizer_path(), window=128, lane_docs=50
        ).collect()
        for docs in (
            make_documents_df(spark, rows),
            with_clashing_columns(make_documents_df(spark, rows[::-1])),
        )
    )
    assert sort_rows(first) == sort_rows(second)
    filled_lengths(first, 128)
    assert all(
        piece.length == piece.doc_tokens for piece in first if piece.doc_tokens <= 128
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in first
        for token in enumerate(np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start)
    )
    encoded = zip(rows, reference_token_ids(text for _, text in rows))
    assert actual == Counter(
        (row[0], len(ids), *t) for row, ids in encoded for t in enumerate(ids)
    )


def test_sequences_are_assembled_in_order_and_padded(spark):
    texts = ["one two", "three"]
    pieces = pack_documents(
        make_documents_df(spark, list(enumerate(texts))),
        queries.tokenizer_path(),
        window=8,
    )
    (sequence,) = assemble_sequences(pieces, window=8, pad_id=9).collect()
    first, second = reference_token_ids(texts)
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [*first, *second, 9, 9, 9]
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        5,
        [0, 1],
        [0, 3],
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(make_documents_df(spark, []), queries.tokenizer_path()).collect()
        == []
    )


def test_query_covers_all_tokens_with_low_padding_overhead(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    token_ids = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(doc["text"] for doc in docs),
        )
    )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        expected_ids = token_ids[piece.doc_id][
            piece.start : packed_counts[piece.doc_id]
        ]
        assert piece.ids_crc32 == crc32(np.array(expected_ids, ID_TYPE))
    assert packed_counts == {
        doc_id: len(expected_ids) for doc_id, expected_ids in token_ids.items()
    }
    assert np.mean(filled_lengths(pieces, 1024)) > 0.995 * 1024
