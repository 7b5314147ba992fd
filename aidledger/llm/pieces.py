"""Encoding and decoding with a SentencePiece vocabulary by streaming Viterbi.

The vocabulary's ids are those that merging neighbours, best score first, ends
with.  That division is also the only one in which merging would leave every
two neighbouring pieces apart.  So a search from left to right finds it, with
one piece leading back from each position.  Only as many positions as the
longest piece has characters can still begin a piece; where the paths back from
all of them pass through one boundary, everything before it is settled and its
ids are committed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aidledger.llm.storage import limit_batches, release_memory

SPACE = "▁"
#: Stands for a literal ``SPACE`` in a text; no valid text has it.
LITERAL_SPACE = "\udc81"
#: In place of a piece's id: a character that becomes bytes, and a position not reached yet.
BYTES, OPEN = -1, -2
#: What a dictionary takes for an entry, besides its key and value.
ENTRY_BYTES = 60
#: Score of neighbours that don't merge.
NEVER = float("-inf")


class PieceCodec:
    """Ids of texts, as SentencePiece gives them for a vocabulary of merges, and texts of ids.

    Texts aren't normalised, and characters without a piece become bytes, as
    does a literal ``SPACE``; so decoding gives back every text exactly.
    ``max_word_bytes`` bounds the memory of the words that are remembered, and
    ``max_pairs`` (of about 100 bytes) the pairs of pieces.
    """

    def __init__(self, path: str, max_word_bytes: int = 48 << 20, max_pairs: int = 300_000):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_ids = [0] * 256
        self.texts = [""] * size
        self.scores: dict[str, float] = {}
        for number in range(size):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                value = int(piece[3:-1], 16)
                self.byte_ids[value], self.bytes_of[number] = number, bytes([value])
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                self.scores[piece], self.texts[number] = model.get_score(number), piece
                self.bytes_of[number] = piece.replace(SPACE, " ").encode()
        # The pieces' characters as a tree: the id of the piece that ends there, and what may follow.
        self.tree: dict[str, list] = {}
        for number, piece in enumerate(self.texts):
            if piece and self._stays(piece):
                branches = self.tree
                for character in piece:
                    node = branches.setdefault(character, [OPEN, {}])
                    branches = node[1]
                node[0] = number
        self.longest = max(map(len, self.scores), default=1)
        #: Whether the vocabulary puts a space before each text.
        self.adds_space = model.encode("a", out_type=str)[0].startswith(SPACE)
        self.words_of = self._independent_words()
        # Words met lately, and those met before them; the older half goes when the newer is full.
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.word_bytes, self.max_word_bytes = 0, max_word_bytes
        self.followers: list[dict[int, bool]] = [{} for _ in range(size)]
        self.pairs, self.max_pairs = 0, max_pairs

    def _independent_words(self) -> re.Pattern | None:
        """Divides a text where no piece can reach across: after letters and before spaces.

        None for a vocabulary with pieces that do.
        """
        letter = r"[^\W\d_]"
        inner = {found[0] for piece in self.scores for found in re.findall(rf"{letter}(?=[\W\d_])", piece)}
        inner = re.escape("".join(sorted(inner)))
        letter = rf"[^\W\d_{inner}]"
        across = re.compile(rf"{letter}(?!{letter}|$)|[^{SPACE}]{SPACE}")
        if any(across.search(piece) for piece in self.scores):
            return None
        return re.compile(rf"{SPACE}*(?:[^\w{SPACE}]+|[\d_{inner}]+)*{letter}*")

    def _stays(self, text: str, border: int = 0) -> bool:
        """Whether merging neighbours, best score first, ends with the text whole, or cut at ``border`` alone."""
        parts, score_of, pieces = list(text), self.scores.get, 2 if border else 1
        near = [score_of(one + other, NEVER) for one, other in zip(parts, parts[1:])]
        while (best := max(near, default=NEVER)) > NEVER:
            at = near.index(best)
            if at + 1 == border:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del near[at]
            if at:
                near[at - 1] = score_of(parts[at - 1] + parts[at], NEVER)
            if at < len(near):
                near[at] = score_of(parts[at] + parts[at + 1], NEVER)
        return len(parts) == pieces

    def _may_follow(self, before: int, number: int) -> bool:
        """Whether merging leaves the two pieces as they are, remembered for the next time."""
        if self.pairs >= self.max_pairs:
            self.pairs = 0
            for known in self.followers:
                known.clear()
        self.pairs += 1
        left, right = self.texts[before], self.texts[number]
        self.followers[before][number] = fits = self._stays(left + right, len(left))
        return fits

    def _as_bytes(self, character: str) -> list[int]:
        raw = SPACE if character == LITERAL_SPACE else " " if character == SPACE else character
        return [self.byte_ids[value] for value in raw.encode("utf-8", "replace")]

    def viterbi(self, text: str) -> Iterator[list[int]]:
        """The text's ids, as soon as they are settled."""
        tree, scores, size = self.tree, self.scores, len(text)
        longest, step = self.longest, 4 * self.longest
        # The last piece before each position from ``settled`` on.
        last = [BYTES] + [OPEN] * min(size, step + longest)
        settled = 0
        for at in range(size):
            place = at - settled
            if place >= step:
                boundary = self._meeting_point(last, place)
                if boundary:
                    yield self._path(text, settled, last, boundary)
                    del last[:boundary]
                    settled += boundary
                    place -= boundary
                last += [OPEN] * (max(place, step) + longest + 1 - len(last))
            before, branches, end = last[place], tree, place
            followers = self.followers[before] if before >= 0 else None
            for character in text[at : at + longest]:
                node = branches.get(character)
                if node is None:
                    break
                end += 1
                number, branches = node
                if number >= 0 and last[end] == OPEN:
                    if followers is not None:
                        fits = followers.get(number)
                        if not (self._may_follow(before, number) if fits is None else fits):
                            continue
                    last[end] = number
            if last[place + 1] == OPEN and text[at] not in scores:
                last[place + 1] = BYTES
        yield self._path(text, settled, last, size - settled)

    def _meeting_point(self, last: list[int], place: int) -> int:
        """Where the paths back from all positions that can still go on have met."""
        paths = {end for end in range(place, len(last)) if last[end] != OPEN}
        while len(paths) > 1:
            end = max(paths)
            paths.remove(end)
            paths.add(end - (len(self.texts[last[end]]) if last[end] >= 0 else 1))
        return paths.pop()

    def _path(self, text: str, settled: int, last: list[int], end: int) -> list[int]:
        path: list[int] = []
        while end:
            number = last[end]
            if number >= 0:
                path.append(number)
                end -= len(self.texts[number])
            else:
                end -= 1
                path += reversed(self._as_bytes(text[settled + end]))
        return path[::-1]

    def _ids(self, text: str) -> bytes:
        return b"".join(array("i", ids).tobytes() for ids in self.viterbi(text))

    def encode(self, text: str) -> np.ndarray:
        """The text's ids."""
        text = text.replace(SPACE, LITERAL_SPACE).replace(" ", SPACE)
        if text and self.adds_space:
            text = SPACE + text
        if not self.words_of:
            return np.frombuffer(self._ids(text), dtype=np.int32)
        if self.word_bytes > self.max_word_bytes // 2:
            self.words, self.older_words, self.word_bytes = {}, self.words, 0
        parts, words = [], self.words
        for word in self.words_of.findall(text):
            ids = words.get(word)
            if ids is None:
                ids = self.older_words.get(word) or self._ids(word)
                if len(word) <= 64:
                    words[word] = ids
                    self.word_bytes += getsizeof(word) + getsizeof(ids) + ENTRY_BYTES
            parts.append(ids)
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that :meth:`encode` was given."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.adds_space else text


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec per Python process, so that its cache serves every task."""
    return PieceCodec(path)


def _default(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each whole ``text`` (none for null texts).

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.  A column ``ids`` is replaced.
    """
    path = _default(model_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = piece_codec(path)
        for texts in batches:
            yield pd.Series([codec.encode(text or "") for text in texts], dtype=object)

    return limit_batches(docs).withColumn("ids", encode("text"))


def decoded(ids: Column, model_path: str | None = None) -> Column:
    """The text of a column of piece ids; null ids give an empty text."""
    path = _default(model_path)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = piece_codec(path)
        for rows in batches:
            yield pd.Series([codec.decode(np.asarray(row if row is not None else [], dtype=np.int64)) for row in rows], dtype=object)

    return decode(ids)


def round_trip(text: Column, model_path: str | None = None) -> Column:
    """A struct of ``ids``, the piece ids of a text column, and ``decoded``, the text that they give back.

    Both come from one codec in one step, which takes half the memory of
    :func:`encode_texts` followed by :func:`decoded`.  Null texts have no ids.
    """
    path = _default(model_path)

    @F.pandas_udf("ids array<int>, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = piece_codec(path)
        for texts in batches:
            ids = [codec.encode(text or "") for text in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": [codec.decode(some) for some in ids]})
            release_memory()

    return coded(text)
