"""Token ids of whole texts from a public BPE vocabulary, with a cache per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

WORD_END = "</w>"
#: Latin-1 characters for which lower-casing, composing and splitting a text
#: word by word gives what the tokenizer gives for the whole text.
PLAIN = bytes([9, 10, 13, *range(0x20, 0x7F), *sorted({*range(0xA1, 0x100)} - {*b"\xb2\xb3\xb9\xbc\xbd\xbe"})])
#: Texts are split into words so many characters at a time: the words' places take far more memory than the texts.
PORTION_CHARS = 800_000
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def _plain(text: str) -> bool:
    try:
        return "<|" not in text and not text.encode("latin-1").translate(None, PLAIN)
    except UnicodeEncodeError:
        return False


def portions(texts: list[str], most_chars: int) -> Iterator[list[str]]:
    """``texts`` in order, in lists that end with the text that brings them to ``most_chars`` characters."""
    start = chars = 0
    for end, text in enumerate(texts, 1):
        chars += len(text)
        if chars >= most_chars or end == len(texts):
            yield texts[start:end]
            start, chars = end, 0


class WordTokenizer:
    """Encodes texts with a vocabulary that drops white space and marks word ends.

    In such a vocabulary a word's ids don't depend on its neighbours, so each
    distinct word is encoded once and texts are put together from the cache.
    Words with signs or digits are put together from their parts, and only the
    parts are kept.
    Texts with characters outside ``PLAIN``, or with the vocabulary's control
    strings, go to the tokenizer as a whole.  Once the cache holds more than
    ``max_words`` words, the newer ones go: words that come early are mostly
    those that come often.
    """

    def __init__(self, path: str, max_words: int = 150_000):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for piece, number in vocabulary.items():
            self.ends_word[number] = piece.endswith(WORD_END)
        self.for_parts = Tokenizer.from_file(path)
        plain = " ".join(PLAIN.decode("latin-1").lower().split())
        if self.for_parts.normalizer and self.for_parts.normalizer.normalize_str(plain) == plain:
            # Nothing is left to normalize in lower-cased parts of plain texts.
            self.for_parts.normalizer = normalizers.Sequence([])
        self.words: dict[str, bytes] = {}
        self.max_words = max_words

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _learn(self, parts: list[str]) -> None:
        """Encodes runs of letters or signs that aren't known yet."""
        for at in range(0, len(parts), 1000):
            some = parts[at : at + 1000]
            # The fast form leaves out where in the text each id stands.
            (encoded,) = self.for_parts.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            raw = ids.tobytes()
            self.words.update(zip(some, (raw[start:end] for start, end in zip([0, *ends], ends)), strict=True))

    def _from_words(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of plain texts.  Arrow finds their distinct words and puts the ids together."""
        split = pc.ascii_split_whitespace(pa.array([text.lower() for text in texts], pa.large_string()))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        unknown = set(words).difference(self.words)
        whole = set(filter(str.isalpha, unknown))
        parts_of = {word: PARTS.findall(word) for word in unknown.difference(whole)}
        self._learn(list(whole.union(*parts_of.values()).difference(self.words)))
        known = self.words
        from_parts = {word: b"".join([known[part] for part in parts]) for word, parts in parts_of.items()}
        ids_of = [known.get(word) or from_parts[word] for word in words]
        joined = pa.array(ids_of, pa.large_binary()).take(coded.indices)
        if len(self.words) > self.max_words:
            self.words = dict(islice(self.words.items(), self.max_words // 2))
        _, word_ends, ids = joined.buffers()
        ends = np.frombuffer(word_ends, dtype="<i8")[split.offsets.to_numpy()].tolist()
        return (ids[start:end].to_pybytes() for start, end in zip(ends, ends[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        return [ids for some in portions([text or "" for text in texts], PORTION_CHARS) for ids in self._encode(some)]

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        plain = [bool(text) and self.ends_word.any() and _plain(text) for text in texts]
        from_words = self._from_words([text for text, is_plain in zip(texts, plain) if is_plain]) if any(plain) else iter(())
        return (next(from_words) if is_plain else self._whole(text) for text, is_plain in zip(texts, plain))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, so that its cache serves every task."""
    return WordTokenizer(path)
