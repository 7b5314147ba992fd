"""Passages that repeat a few words over and over, found in whole texts.

A run is a stretch of words in which words ``period`` apart are the same, which
no neighbouring word extends.  A suffix automaton of the words has a state for
each set of word sequences that end at the same places, and its suffix links
form a tree.  Reading the text once more, each word's path to the root holds
all sequences that end there.  The path takes the word's place as its colour, and
the stretches that it had before tell where those sequences ended last: a
sequence of length n that ended d words ago is one of period d and length n + d.

Recolouring a path to the root is the access step of a link-cut tree.  The tree
is known by then, so its heavy paths stay as they are, and each keeps its
colours as a stack; a step costs logarithmic time on average.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidledger.llm.storage import limit_batches

COLLAPSED = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

#: Words in the sequences that are compared to rule out texts without runs.
WINDOW = 8


class SuffixAutomaton:
    """The suffix automaton of a list of words: states by number, the root is 0."""

    def __init__(self, words: list):
        self.length, self.link, self.follow = [0], [-1], [{}]
        #: The state of each prefix.
        self.prefixes = []
        last = 0
        for word in words:
            last = self._append(last, word)
            self.prefixes.append(last)

    def _append(self, last: int, word) -> int:
        length, link, follow = self.length, self.link, self.follow
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        follow.append({})
        state = last
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state < 0:
            return new
        target = follow[state][word]
        if length[target] != length[state] + 1:
            copy = len(length)
            length.append(length[state] + 1)
            link.append(link[target])
            follow.append(follow[target].copy())
            link[target] = copy
            while state >= 0 and follow[state].get(word) == target:
                follow[state][word] = copy
                state = link[state]
            target = copy
        link[new] = target
        return new

    def heavy_paths(self) -> list[int]:
        """For each state the top of its heavy path in the tree of suffix links."""
        order = np.argsort(self.length, kind="stable").tolist()
        size, heavy, link = [1] * len(order), [0] * len(order), self.link
        for state in reversed(order[1:]):
            parent = link[state]
            size[parent] += size[state]
            if not heavy[parent] or size[state] > size[heavy[parent]]:
                heavy[parent] = state
        top = [0] * len(order)
        for state in order[1:]:
            parent = link[state]
            top[state] = top[parent] if parent and heavy[parent] == state else state
        return top


def runs_of(words: list, least_length: int = 24, least_periods: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of ``words`` with at least
    ``least_length`` words and ``least_periods`` periods, in that order."""
    automaton = SuffixAutomaton(words)
    length, link, top = automaton.length, automaton.link, automaton.heavy_paths()
    # Each heavy path's colours, deepest first: how long the sequences are down to there, and where they ended last.
    colours: list[list[tuple[int, int]]] = [[] for _ in length]
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(automaton.prefixes):
        below = -1
        while state:
            head, depth = top[state], length[state]
            stack, reached, shallowest = colours[head], 0, -1
            while stack and reached < depth:
                reached, last = stack[-1]
                if shallowest < 0:
                    shallowest = last
                if reached <= depth:
                    stack.pop()
                # A colour that goes on from the path below has been met at its full length.
                period = end - last
                size = min(reached, depth)
                if last != below and size >= (least_periods - 1) * period:
                    ends[end - size - period + 1, period] = end
            if shallowest >= 0:
                below = shallowest
            stack.append((depth, end))
            state = link[head]
    found = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((run for run in found if run[1] >= least_length), key=lambda run: (run[0], run[2]))


def _repetitive_parts(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """Stretches of words outside which there can be no run.

    At every word of a run of at least 24 words and 3 periods, but the last few,
    starts a sequence of ``WINDOW`` words that the run holds a second time.
    """
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    step = 1
    while step < WINDOW:
        codes = codes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + (codes[step:] ^ (codes[step:] >> np.uint64(29)))
        step *= 2
    ranked = np.sort(codes)
    repeated = ranked[1:][ranked[1:] == ranked[:-1]]
    if repeated.size:
        edges = np.flatnonzero(np.diff(np.isin(codes, repeated), prepend=False, append=False))
        for start, end in edges.reshape(-1, 2).tolist():
            yield start, end + WINDOW - 1


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least 24 words and 3 periods."""
    runs = []
    if len(words) >= 24:
        for start, end in _repetitive_parts(words):
            if end - start >= 24:
                runs += [(start + at, length, period) for at, length, period in runs_of(words[start:end])]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its ``runs`` and ``collapsed``, its text without their repetitions.

    A run has at least 24 words and 3 periods; it gives its first word's number
    (from 0), its length and its smallest period.  Runs are in order of start
    and period.  Of each run only the first period stays in ``collapsed``, whose
    words are joined by single spaces.  Words are divided by ASCII white space.

    Null and empty texts have no runs and collapse to an empty text; repeated
    rows are searched one by one; an empty table gives no rows.  Only ``doc_id``
    and ``text`` are read.  A text is searched whole; the search takes some 500
    bytes of memory for each word of its repetitive parts.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                runs = word_runs(words)
                if runs:
                    kept = bytearray(b"\1") * len(words)
                    for start, length, period in runs:
                        kept[start + period : start + length] = bytes(length - period)
                    words = compress(words, kept)
                every.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(words))
            columns = [batch["doc_id"], pa.array(every, RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    # As bytes, texts are divided at ASCII white space alone.
    rows = limit_batches(docs).select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(collapse, COLLAPSED)
