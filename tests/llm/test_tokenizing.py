import os
from itertools import pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staygrade.llm.tokenizing import TextEncoder
from tests.llm.support import to_string_array

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'",
    "  ",
    "s",
    "'ll",
    "the",
    "Ünï",
    "漢",
    "😀",
    "42",
    ".",
]
TEXT_STRATEGY = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(spark, request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    return TextEncoder.load(spark, path), reference_tokenizer


def assert_encodings_match(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts
    ]
    ids, bounds = encoder.ids(to_string_array(texts))
    assert [ids[low:high].tolist() for low, high in pairwise(bounds)] == [
        e.ids for e in expected
    ]
    starts, ends, bounds = encoder.spans(to_string_array(texts))
    char_offset = 0
    for text, encoding, (low, high) in zip(
        texts, expected, pairwise(bounds), strict=True
    ):
        assert (
            list(zip(starts[low:high] - char_offset, ends[low:high] - char_offset))
            == encoding.offsets
        )
        char_offset += len(text or "")


@settings(deadline=None, max_examples=300)
@example(texts=["one <|endoftext|> two", " " * 5000 + "x", " " + "ab" * 5000])
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_ids_and_spans_match_reference_tokenizer(both, texts):
    assert_encodings_match(*both, texts)


def test_encodings_match_reference_for_first_two_unicode_planes(both):
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    assert_encodings_match(*both, ["".join(f" a{char}'s" for char in characters)])
