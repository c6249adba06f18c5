"""Batch-encode texts into token ids and character spans using a ``tokenizers`` JSON file."""

import json
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staygrade.llm.batches import counts_to_bounds, to_utf8_buffers
from staygrade.llm.text import SPACE_CODE

# Byte-level BPE pre-tokenization regex, without the lookahead needed only for whitespace runs.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# A space followed by visible characters, optionally separated by single newlines.
_PLAIN_WORD = r"^ [\pL\pM\pN\pP\pS](?:\n?[\pL\pM\pN\pP\pS])*$"
# UTF-8 lead bytes of control characters and all whitespace characters.
_WHITESPACE_LEAD_BYTES = np.isin(
    np.arange(256), [*range(SPACE_CODE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
_WORDS_PER_CALL = 1 << 15


@dataclass(frozen=True)
class TextEncoder:
    """Encodes whole texts without special tokens, treating their strings as ordinary text.

    Byte-level BPE never merges across a space followed by a visible character. For these
    vocabularies, each distinct word in a chunk is encoded once, and plain words use ``tiktoken``
    with the same merges. This produces the same ids as ``tokenizers``, about ten times faster.
    """

    parts: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a local tokenizer file on the driver and broadcast it to the executors."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        bpe_encoder = token_byte_lengths = None
        if ranks := _byte_ranks(json.loads(tokenizer.to_str())):
            bpe_encoder = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int32)
            token_byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
        return cls(
            spark.sparkContext.broadcast((tokenizer, bpe_encoder, token_byte_lengths))
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text bounds. Null texts have no tokens."""
        _, bpe_encoder, _ = self.parts.value
        if bpe_encoder is None:
            return self._ids_one_by_one(texts)
        data, bounds = to_utf8_buffers(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[: max(len(data) - 1, 0)] = (
            data[:-1] == SPACE_CODE
        ) & ~_WHITESPACE_LEAD_BYTES[data[1:]]
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        ).dictionary_encode()
        encoded = self._word_ids(words.dictionary).take(words.indices)
        # Arrow's memory pool would otherwise retain the freed tables, doubling worker memory usage.
        del words
        pa.default_memory_pool().release_unused()
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends (code points in the concatenated texts) and per-text bounds.

        When a character's bytes are split across tokens, each of those tokens spans the character.
        """
        _, bpe_encoder, token_byte_lengths = self.parts.value
        if bpe_encoder is None:
            spans = [encoding.offsets for encoding in self._encodings(texts)]
            counts = [len(text_spans) for text_spans in spans]
            text_starts = counts_to_bounds(
                pc.utf8_length(texts).fill_null(0).to_numpy()
            )[:-1]
            flat_spans = np.array(list(chain.from_iterable(spans)), np.int64).reshape(
                -1, 2
            )
            starts, ends = flat_spans.T + np.repeat(text_starts, counts)
            return starts, ends, counts_to_bounds(counts)
        ids, bounds = self.ids(texts)
        cumulative_chars = np.cumsum(
            to_utf8_buffers(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        byte_bounds = counts_to_bounds(token_byte_lengths[ids])
        return (
            cumulative_chars[byte_bounds[:-1]] - 1,
            cumulative_chars[byte_bounds[1:] - 1],
            bounds,
        )

    def _encodings(self, texts: pa.Array):
        tokenizer, _, _ = self.parts.value
        tokenizer.encode_special_tokens = True
        return (
            tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )

    def _ids_one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoding.ids for encoding in self._encodings(texts)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_bounds(
            list(map(len, ids))
        )

    def _word_ids(self, words: pa.Array) -> pa.LargeListArray:
        """Return token ids per word. Plain words are encoded together, then split by byte length."""
        _, bpe_encoder, token_byte_lengths = self.parts.value
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids, bounds = self._ids_one_by_one(words.filter(~is_plain))
        id_lists = [pa.LargeListArray.from_arrays(bounds, ids)]
        plain_words = words.filter(is_plain)
        for start in range(0, len(plain_words), _WORDS_PER_CALL):
            data, word_bounds = to_utf8_buffers(
                plain_words[start : start + _WORDS_PER_CALL]
            )
            ids = np.array(bpe_encoder.encode_ordinary(str(data, "utf-8")), np.uint32)
            bounds = np.searchsorted(
                counts_to_bounds(token_byte_lengths[ids]), word_bounds
            )
            id_lists.append(pa.LargeListArray.from_arrays(bounds, ids))
        positions = np.where(
            is_plain, len(id_lists[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
        )
        return pa.concat_arrays(id_lists).take(positions - 1)


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or spec["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or not all(token["special"] for token in spec["added_tokens"])
    ):
        return None
    # The file stores visible Latin-1 bytes as is and remaps the rest to code points from U+0100.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE_CODE
    ]
    remapped_bytes = dict(enumerate(sorted(set(range(256)) - set(visible_bytes)), 256))
    tokens = [
        *map(chr, [*visible_bytes, *remapped_bytes]),
        *map("".join, model["merges"]),
    ]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(remapped_bytes).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
