"""Streaming byte-pair encoding and decoding with bounded lookahead.

A merge list decides how far ahead an encoder must look: a token boundary can
only move if some merge reaches over it, that merge needs its right symbol,
and an *earlier* merge may take the end of that symbol away, and so on.  Since
each step needs an earlier merge, the chain ends, and one pass over the list
gives its greatest length (``lookahead``).  The encoder therefore emits a token
as soon as that many bytes after it are known and keeps only a short rest,
however long a word is.  The decoder is the reverse machine: it turns one token
after the other into text and holds back at most an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from sirenscope.llm.arrow_text import slices, strings

REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 40
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_alphabet() -> list[str]:
    """The character that stands for each byte: itself if printable Latin-1,
    else the next free character from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = {byte: chr(0x100 + i) for i, byte in enumerate(b for b in range(256) if b not in shown)}
    return [hidden.get(byte, chr(byte)) for byte in range(256)]


def lookahead(merges: Iterable[tuple[str, str]], end_of_word: str) -> int:
    """Bytes after a token that must be known before no merge can reach over its end."""
    size = lambda symbol: len(symbol.removesuffix(end_of_word))
    reach: dict[str, int] = {}  # the furthest that merges so far look from the end of a left symbol
    ends: dict[str, set[str]] = {}  # symbols that stand at a symbol's end while it is built
    for left, right in merges:
        right_ends = ends.setdefault(right, {right})
        beyond = max((reach.get(x, 0) for x in right_ends), default=0)
        reach[left] = max(reach.get(left, 0), size(right) + beyond)
        ends.setdefault(left + right, {left + right}).update(right_ends)
    return max(reach.values(), default=0)


@lru_cache(maxsize=1)
def characters() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Letters and numbers as ranges for a regular expression, and the small
    letters that Python writes otherwise, all as the tokenizer library has them."""
    every = [*map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))]

    def ranges(name: str) -> str:
        runs = pre_tokenizers.Split(Regex(name), "removed", invert=True).pre_tokenize_str("".join(every))
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    small = normalizers.Lowercase().normalize_str("\0".join(every[1:])).split("\0")
    return ranges(r"\p{L}+"), ranges(r"\p{N}+"), tuple(x for x in zip(every[1:], small) if x[0].lower() != x[1])


class Remembered(dict):
    """Results of ``make`` for short texts, forgotten together beyond a bound."""

    def __init__(self, make: Callable[[str], object], most: int = REMEMBERED_WORDS):
        super().__init__()
        self._make, self._most = make, most

    def __missing__(self, text: str) -> object:
        found = self._make(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= self._most:
                self.clear()
            self[text] = found
        return found


class StreamingEncoder:
    """Encodes words byte by byte and texts word by word.

    ``definition`` is the content of a tokenizer file that holds a byte-level
    merge list with an end-of-word mark over lower-cased, split text; ``classes``
    is what ``characters`` returns, if that is at hand.
    """

    def __init__(self, definition: bytes, classes: tuple | None = None):
        content = json.loads(definition)
        model = content["model"]
        self._vocabulary = model["vocab"]
        self._end = model["end_of_word_suffix"]
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self._order = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = lookahead(merges, self._end)
        self._bytes = byte_alphabet()
        self._special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self._at_special = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        letters, numbers, small = classes or characters()
        self._small = {ord(a): b for a, b in small}
        self._at_small = re.compile("[" + "".join(a for a, _ in small) + "]" if small else "(?!)")
        pattern = "[{0}]+|'(?:s|t|re|ve|m|ll|d)|[{1}]|[^{2}{0}{1}]+"
        self._words = re.compile(pattern.format(letters, numbers, WHITE_SPACE))
        self._ascii_words = re.compile(pattern.format("a-z", "0-9", WHITE_SPACE))

    def _merge(self, symbols: list[str]) -> list[str]:
        """Apply the merge list: always the earliest merge, the leftmost first."""
        order, none = self._order, len(self._order)
        ranks = [order.get(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = order.get((symbols[at - 1], symbols[at]), none)
            if at < len(ranks):
                ranks[at] = order.get((symbols[at], symbols[at + 1]), none)
        return symbols

    def encode_word(self, data: Iterable[int]) -> Iterator[int]:
        """Ids of one word, given byte by byte.  Keeps at most two lookaheads of bytes."""
        held: list[str] = []
        room = 2 * self.lookahead + 1
        for byte in data:
            if len(held) == room:
                done = 0
                for token in self._merge(held.copy()):
                    if done + len(token) > room - self.lookahead:
                        break
                    done += len(token)
                    yield self._vocabulary[token]
                del held[:done]
            held.append(self._bytes[byte])
        if held:
            held[-1] += self._end
            yield from map(self._vocabulary.__getitem__, self._merge(held))

    def ids(self, word: str) -> list[int]:
        """Ids of one word as ``words`` gives it."""
        if word in self._special:
            return [self._special[word]]
        data = word.encode()
        if len(data) > self.lookahead:
            return list(self.encode_word(data))
        # A word within the lookahead is merged at once, as its last bytes would be.
        symbols = list(map(self._bytes.__getitem__, data))
        symbols[-1] += self._end
        return list(map(self._vocabulary.__getitem__, self._merge(symbols)))

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            return self._ascii_words.findall(text.lower())
        # A capital sigma becomes the same small letter wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        if self._at_small.search(text):
            text = text.translate(self._small)
        return self._words.findall(text.lower())

    def words(self, text: str) -> list[str]:
        """The words of a text; strings of special tokens are words of their own."""
        if "<" not in text:
            return self._plain(text)
        parts = self._at_special.split(text)
        return list(chain.from_iterable([x] if i % 2 else self._plain(x) for i, x in enumerate(parts)))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.ids, self.words(text))))


class StreamingDecoder:
    """Turns ids into text, some at a time.

    As the file names no decoder, ``readable=False`` gives the library's text:
    the vocabulary's own spellings with a space between them.  ``readable=True``
    gives words: bytes become characters as soon as a character is whole, and
    an end-of-word mark becomes a space.
    """

    def __init__(self, definition: bytes, readable: bool = False):
        content = json.loads(definition)
        special = {x["id"]: x["content"] for x in content["added_tokens"]}
        spellings = {i: token for token, i in content["model"]["vocab"].items()} | special
        self._readable = readable
        if readable:
            end = content["model"]["end_of_word_suffix"]
            values = {character: byte for byte, character in enumerate(byte_alphabet())}
            in_bytes = lambda x: bytes(values[c] for c in x.removesuffix(end)) + b" " * x.endswith(end)
            spellings = {i: x.encode() if i in special else in_bytes(x) for i, x in spellings.items()}
        self._spellings = spellings
        self.restart()

    def restart(self) -> None:
        self._begun = False
        if self._readable:
            self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        if self._readable:
            return self._characters.decode(b"".join(map(self._spellings.__getitem__, ids)))
        text = " ".join(map(self._spellings.__getitem__, ids))
        text, self._begun = " " * (self._begun and bool(text)) + text, self._begun or bool(text)
        return text

    def finish(self) -> str:
        return self._characters.decode(b"", final=True) if self._readable else ""


@lru_cache(maxsize=1)
def _words_and_ids(definition: bytes, classes: tuple) -> tuple[StreamingEncoder, Remembered]:
    encoder = StreamingEncoder(definition, classes)
    return encoder, Remembered(encoder.ids)


def encode_documents(
    documents: DataFrame, definition: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text: the id column and ``ids`` (array of int).

    A null text counts as empty and has no ids.  Null ids and repeated rows are
    kept as they are; other input columns are ignored, whatever their names.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _words_and_ids(definition, classes)
        encoded = lambda text: list(chain.from_iterable(map(known.__getitem__, encoder.words(text))))
        for batch in slices(batches):
            ids = pa.array(map(encoded, strings(batch.column(1))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_column, "ids"])

    classes = characters()
    picked = documents.select(documents[id_column], documents[text_column].cast("string"))
    return picked.mapInArrow(encode, f"`{id_column}` {picked.dtypes[0][1]}, ids array<int>")


def round_trip_digests(
    documents: DataFrame, definition: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode and decode every text and keep digests of both.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (of the decimal ids with
    single spaces between them) and ``decoded_sha256`` (of the decoded text in
    UTF-8).  Rows are treated as by ``encode_documents``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _words_and_ids(definition, classes)
        decoder = StreamingDecoder(definition)
        sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in slices(batches):
            found = []
            for text in strings(batch.column(1)):
                ids = list(chain.from_iterable(map(known.__getitem__, encoder.words(text))))
                decoder.restart()
                found.append((len(ids), sha256(" ".join(map(str, ids))), sha256(decoder.feed(ids) + decoder.finish())))
            counts, of_ids, of_text = zip(*found)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256"]
    classes = characters()
    picked = documents.select(documents[id_column], documents[text_column].cast("string"))
    schema = f"`{id_column}` {picked.dtypes[0][1]}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return picked.mapInArrow(digest, schema)
