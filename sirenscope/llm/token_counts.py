"""Exact token counts of every prefix of a text, by dynamic programming.

A byte-pair encoding is valid exactly when each two neighbouring tokens are
the encoding of their joined text.  So the encoding of a prefix is the
encoding of a shorter prefix plus one last token, and only one last token
fits.  Walking over a text once therefore gives the token count of *every*
prefix.  The counts are kept as one signed byte per character (the step from
one prefix to the next), and questions about truncation and budgets are
answered from the steps, without encoding anything again.

No token of a piece vocabulary goes on from a character to a following space
mark, so a text splits into space-led units whose steps do not depend on
their neighbours.  Steps of short units are remembered, since most repeat.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from sirenscope.llm.arrow_text import slices, strings

SPACE = "▁"
REMEMBERED_UNITS = 600_000
REMEMBERED_LENGTH = 48
HEAD = 6


class PrefixCounter(dict):
    """Maps a unit (a run of space marks and the characters after it) to its steps.

    ``model`` is the content of a sentencepiece byte-pair model with byte
    fallback.  Memory is bounded: what is remembered about units and about
    pairs of tokens is forgotten when either passes ``REMEMBERED_UNITS``.
    """

    def __init__(self, model: bytes):
        super().__init__()
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        ]
        self._order = {pieces.id_to_piece(i): -pieces.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._order):
            raise ValueError("a piece of this model crosses a word start")
        self._begun = {piece[:i] for piece in self._order for i in range(len(piece) + 1)}
        # A line feed without a piece of its own is spelled in bytes and ends a unit.
        stops = "" if any("\n" in piece for piece in self._order) else "\n"
        self._units = re.compile(f"{SPACE}*[^{SPACE}{stops}]+|{SPACE}+|{stops or SPACE}+")
        self._moves: dict[str, tuple[str, list]] = {}
        self._forget_pairs()
        self._heads: dict[str, tuple[str, list, list]] = {}

    def _forget_pairs(self) -> None:
        self._pairs = 0
        self._after: dict[str, dict[str, bool]] = {}
        self._moves.clear()

    def _merge(self, text: str) -> list[str]:
        """Encode a short text by merging the best neighbours, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            found = [(self._order[pair], i) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self._order]
            if not found:
                break
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stand(self, left: str, right: str) -> bool:
        """Whether two tokens (or one, if ``left`` is empty) are the encoding of their joined text."""
        joined = left + right
        if left and joined in self._order and self._merge(joined) == [joined]:
            return False
        return self._merge(joined) == ([left, right] if left else [right])

    def _move(self, seen: str) -> tuple[str, list]:
        """The longest end of ``seen`` that begins a piece, and the pieces that
        end here, each with its length and the tokens it was tried after."""
        longest = seen
        while longest not in self._begun:
            longest = longest[1:]
        ends = [longest[i:] for i in range(len(longest)) if longest[i:] in self._order]
        move = self._moves[seen] = longest, [(len(x), self._after.setdefault(x, {}), x) for x in ends]
        return move

    def _walk(self, text: str, seen: str, last: list[str], counts: list[int]) -> str:
        """Extend ``last`` (each prefix's last token) and ``counts`` over ``text``."""
        moves, end = self._moves, len(counts)
        for character in text:
            seen += character
            seen, pieces = moves.get(seen) or self._move(seen)
            for size, tried, piece in pieces:
                before = last[end - size]
                fits = tried.get(before)
                if fits is None:
                    fits = tried[before] = self._stand(before, piece)
                    self._pairs += 1
                if fits:
                    last.append(piece)
                    counts.append(counts[end - size] + 1)
                    break
            else:  # a character without a piece: one token for each of its bytes
                last.append(character)
                counts.append(counts[-1] + len(character.encode()))
            end += 1
        return seen

    def __missing__(self, unit: str) -> bytes:
        if self._pairs > REMEMBERED_UNITS:
            self._forget_pairs()
        if len(self) > REMEMBERED_UNITS:
            self.clear()
            self._heads.clear()
        # Many units begin alike, so the walk over their first characters is kept.
        head = unit[:HEAD]
        if (known := self._heads.get(head)) is None:
            last, counts = [""], [0]
            known = self._heads[head] = self._walk(head, "", last, counts), last, counts
        seen, last, counts = known
        if len(unit) > HEAD:
            last, counts = last.copy(), counts.copy()
            self._walk(unit[HEAD:], seen, last, counts)
        found = array("b", map(sub, counts[1:], counts)).tobytes()
        if len(unit) <= REMEMBERED_LENGTH:
            self[unit] = found
        return found

    def steps(self, text: str) -> np.ndarray:
        """The change of the token count with each character of ``text``, as int8."""
        if not text:
            return np.zeros(0, np.int8)
        marked = SPACE + text.replace(" ", SPACE)
        steps = np.frombuffer(b"".join(map(self.__getitem__, self._units.findall(marked))), np.int8)
        # The space mark put before the text belongs to its first character.
        return np.concatenate([steps[:1] + steps[1:2], steps[2:]])


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_counts(steps: np.ndarray) -> np.ndarray:
    """Token counts of the prefixes of 0, 1, 2, ... characters."""
    return np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])


def longest_within(steps: np.ndarray, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


def token_counts(
    documents: DataFrame,
    model: bytes,
    budget: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_steps: bool = False,
) -> DataFrame:
    """Count the tokens of every text and find where it would fill a budget.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` (more than ``budget`` tokens), ``fit_chars`` (characters of
    the longest prefix within the budget) and, if ``keep_steps``, ``steps``
    (binary, one signed byte per character; see ``prefix_counts``).

    A null text counts as empty and has no tokens.  Null ids and repeated rows
    are kept as they are.  Other input columns are ignored, whatever their names.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in slices(batches):
            texts = strings(batch.column(1))
            steps = [counter.steps(text) for text in texts]
            tokens = [int(x.sum(dtype=np.int64)) for x in steps]
            columns = [
                batch.column(0),
                pa.array([len(x.encode()) for x in texts], pa.int64()),
                pa.array(tokens, pa.int64()),
                pa.array([n > budget for n in tokens], pa.bool_()),
                pa.array([longest_within(x, budget) if n > budget else len(x) for x, n in zip(steps, tokens)], pa.int64()),
            ]
            if keep_steps:
                columns.append(pa.array([x.tobytes() for x in steps], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    picked = documents.select(documents[id_column], documents[text_column].cast("string"))
    schema = f"`{id_column}` {picked.dtypes[0][1]}, n_bytes long, n_tokens long, over_limit boolean, fit_chars long"
    names = [id_column, "n_bytes", "n_tokens", "over_limit", "fit_chars"]
    if keep_steps:
        schema, names = schema + ", steps binary", [*names, "steps"]
    return picked.mapInArrow(count, schema)
