"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
#: Odd multipliers that make a shingle's hash depend on the order of its words.
PLACES = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``SHINGLE_WORDS`` words.

    Words are separated by ASCII white space and A-Z count as a-z.  A shorter
    text is one shingle; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(len(words), SHINGLE_WORDS)
    if not width:
        return hashes
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        mixed += hashes[place : place + len(mixed)] * PLACES[place]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
