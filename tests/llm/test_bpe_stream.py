"""Streaming encoding and decoding against the tokenizer library."""

import hashlib
import os
import random

import pytest
import tokenizers

from sirenscope.llm.bpe_stream import StreamingDecoder, StreamingEncoder, encode_documents, lookahead, round_trip_digests


@pytest.fixture(scope="module")
def definition() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(definition):
    return tokenizers.Tokenizer.from_buffer(definition)


# Made up to reach odd branches: special tokens, sigma, long runs, marks to compose.
TEXTS = [
    "", " ", "It's 12 o'clock,\n'tis TRUE", "ΑΣ ΣΑΣ İstanbul", "a<|endoftext|>B<|startoftext|><|other|>", "é Ᲊ \U00010d50",
    "日本語 𝒳 🙂🙂", "x" * 5000, "ab" * 3000 + "!" * 2500, "\x1c\x85​　z", "a\x00b",
]


def test_ids_and_text_equal_the_library(definition, library):
    encoder, decoder, pick = StreamingEncoder(definition), StreamingDecoder(definition), random.Random(5)
    syllables = ["th", "er", "ing", "ation", "a", "s", "'s", "é", "7", "--", " ", "ß", "Ab"]
    made_up = ["".join(pick.choices(syllables, k=pick.randrange(60))) for _ in range(300)]
    for text in TEXTS + made_up:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == expected, repr(text[:80])
        decoder.restart()
        parts = [decoder.feed(expected[i : i + 3]) for i in range(0, len(expected), 3)]
        assert "".join(parts) + decoder.finish() == library.decode(expected, skip_special_tokens=False)


def test_every_character_is_split_as_the_library_does(definition, library):
    encoder = StreamingEncoder(definition)
    every = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(every), 512):
        text = "B".join(every[start : start + 512])
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, start


def test_lookahead_follows_chains_of_earlier_merges():
    # "a b" is decided only when it is known whether "b c" and, before it, "c d" merge.
    assert lookahead([("c", "d"), ("b", "c"), ("a", "b")], "</w>") == 3
    assert lookahead([("a", "b"), ("b", "c"), ("c", "d")], "</w>") == 1


def test_readable_decoding_holds_back_unfinished_characters(definition):
    encoder, decoder = StreamingEncoder(definition), StreamingDecoder(definition, readable=True)
    parts = [decoder.feed([i]) for i in encoder.encode("naïve 🙂 𝒳")]
    assert "".join(parts) + decoder.finish() == "naïve 🙂 𝒳 " and "�" not in "".join(parts)


def test_odd_rows(spark, definition, library):
    rows = [(1, None, 5), (2, "", 5), (3, "a B", 5), (3, "a B", 5), (None, "a " * 50_000, None), (4, " ", 5), (5, "\n\t\u00a0", 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def expected(key, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return key or 0, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False))

    found = [(r[0] or 0, *r[1:]) for r in round_trip_digests(frame, definition).collect()]
    assert sorted(found) == sorted(expected(key, text) for key, text, _ in rows)
    assert sorted(len(r.ids) for r in encode_documents(frame, definition).collect()) == [0, 0, 0, 0, 2, 2, 50_000]
    assert round_trip_digests(frame.limit(0), definition).collect() == []
