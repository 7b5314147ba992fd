"""Personal data in whole texts: fixed patterns and a semi-Markov model.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their plain forms.  A semi-Markov conditional random field then
looks at the places where a number or an at-sign stands: it scores whole
candidate spans, of a bounded length, and dynamic programming chooses the
best set of boundaries and kinds together.  Its spans add forms the patterns
miss, such as national phone numbers and written-out at-signs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.llm.storage import limit_batches, release_memory

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that fails from its first digit fails from every later one.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(digit) * 2 for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(character for character in text if "0" <= character <= "9")


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans around each at-sign; the part before it can't reach into the span before."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the four patterns find, in order of start and kind; kinds may overlap."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, pattern, valid in (
        (1, IP, _is_ip), (2, CARD, _is_card), (3, PHONE, lambda found: 10 <= len(_digits(found)) <= 15)
    ):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans)


# --- the semi-Markov model ---------------------------------------------------

TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.S)
#: What a region must hold to be looked at: a long number or a form of at-sign.
CANDIDATE = re.compile(r"[0-9](?:[\x20()./-]{0,3}[0-9]){8,}|@|[(\[]at[)\]]")
CONTEXT, MOST_TOKENS, LONGEST_REGION = 24, 17, 400
CUES = (
    re.compile(r"(?:mail|contact|write)\W*$", re.I), re.compile(r"(?:\bip|host|server|address)\W*$", re.I),
    re.compile(r"(?:card|visa|pay\w*)\W*$", re.I), re.compile(r"(?:phone|tel|call|mobile|fax)\W*$", re.I),
)
WRITTEN_EMAIL = re.compile(r"[\w.%+-]+\s?(?:@|[(\[]at[)\]])\s?[\w-]+(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]+)+", re.A)
GROUPED_PHONE = re.compile(r"(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20./-][0-9]{3,4}[\x20.-][0-9]{3,4}")
GROUPED_CARD = re.compile(r"[0-9]{4}(?:[\x20./-]?[0-9]{4}){2}[\x20./-]?[0-9]{2,7}")
DOTTED = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
#: What shows that a span is part of something longer.
JOINED_BEFORE, JOINED_AFTER = re.compile(r"[+(./=#_-]$|\+[0-9]{1,3}\s?$"), re.compile(r"[-/@_=]|[.,]\w")
#: Features of a span for each kind; a weight is learned for each pair.
FEATURES = 9


def _features(text: str, start: int, end: int) -> list[list[float]]:
    """For each kind, what the whole span and its surroundings say."""
    span, digits = text[start:end], _digits(text[start:end])
    cut = (start > 0 and text[start - 1].isalnum() and span[0].isalnum()) or (
        end < len(text) and text[end].isalnum() and span[-1].isalnum()
    )
    joined = bool(JOINED_BEFORE.search(text[max(0, start - 5) : start]) or JOINED_AFTER.match(text[end : end + 2]))
    checked = len(digits) >= 14 and passes_luhn(digits)
    shapes = (WRITTEN_EMAIL, DOTTED, GROUPED_CARD, GROUPED_PHONE)
    rows = []
    for kind, (shape, cue) in enumerate(zip(shapes, CUES)):
        fits = bool(shape.fullmatch(span))
        valid = (True, _is_ip(span) if fits and kind == 1 else False, checked, 10 <= len(digits) <= 15)[kind]
        rows.append([
            1.0, fits, fits and valid, not fits, bool(cue.search(text[max(0, start - 12) : start])),
            cut, joined, min(2.0, len(span) / 20), kind == 3 and "." in span,
        ])
    return rows


class Lattice:
    """Every candidate span of a region with its features.

    A span has at most ``MOST_TOKENS`` tokens and begins and ends with a token
    that isn't white space; tokens outside spans score zero.
    """

    def __init__(self, text: str):
        self.edges = [0, *(m.end() for m in TOKEN.finditer(text))]
        self.ends, self.starts, rows = [], [], []
        solid = [not text[a:b].isspace() for a, b in zip(self.edges, self.edges[1:])]
        for last in range(len(solid)):
            for first in range(max(0, last - MOST_TOKENS + 1), last + 1):
                start, end = self.edges[first], self.edges[last + 1]
                if solid[first] and solid[last] and (end - start >= 7) and CANDIDATE.search(text, start, end) or (
                    solid[first] and solid[last] and DOTTED.fullmatch(text, start, end)
                ):
                    self.starts.append(first)
                    self.ends.append(last + 1)
                    rows.append(_features(text, start, end))
        self.features = np.array(rows, dtype=float).reshape(-1, len(KINDS), FEATURES)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return (self.features * weights).sum(axis=2)

    def best(self, weights: np.ndarray) -> list[Span]:
        """The spans of the highest-scoring division of the region."""
        scores, by_end = self.scores(weights), {}
        for number, end in enumerate(self.ends):
            by_end.setdefault(end, []).append(number)
        total, chosen = [0.0] * len(self.edges), [None] * len(self.edges)
        for end in range(1, len(self.edges)):
            total[end] = total[end - 1]
            for number in by_end.get(end, ()):
                kind = int(scores[number].argmax())
                if (score := total[self.starts[number]] + scores[number, kind]) > total[end]:
                    total[end], chosen[end] = score, (number, kind)
        spans, end = [], len(self.edges) - 1
        while end:
            if chosen[end] is None:
                end -= 1
                continue
            number, kind = chosen[end]
            spans.append((self.edges[self.starts[number]], kind, self.edges[end]))
            end = self.starts[number]
        return spans[::-1]

    def gradient(self, weights: np.ndarray, truth: list[Span]) -> np.ndarray:
        """Gradient of the log-likelihood of the division that has the spans ``truth``."""
        scores, size = self.scores(weights), len(self.edges)
        forward, backward = np.full(size, -np.inf), np.full(size, -np.inf)
        forward[0] = backward[-1] = 0.0
        order = range(len(self.ends))
        inside = np.logaddexp.reduce(scores, axis=1)
        by_end, by_start = [[] for _ in range(size)], [[] for _ in range(size)]
        for number in order:
            by_end[self.ends[number]].append(number)
            by_start[self.starts[number]].append(number)
        for at in range(1, size):
            forward[at] = np.logaddexp.reduce([forward[at - 1], *(forward[self.starts[n]] + inside[n] for n in by_end[at])])
        for at in range(size - 2, -1, -1):
            backward[at] = np.logaddexp.reduce([backward[at + 1], *(backward[self.ends[n]] + inside[n] for n in by_start[at])])
        outside = forward[self.starts] + backward[self.ends] - forward[-1]
        gradient = -(np.exp(scores + outside[:, None])[:, :, None] * self.features).sum(axis=0)
        for number in order:
            start, end = self.edges[self.starts[number]], self.edges[self.ends[number]]
            for kind in range(len(KINDS)):
                if (start, kind, end) in truth:
                    gradient[kind] += self.features[number, kind]
        return gradient


def _with_check_digit(digits: str) -> str:
    return next(digits + last for last in "0123456789" if passes_luhn(digits + last))


def labelled_examples(count: int = 160) -> list[tuple[str, list[Span]]]:
    """Made-up sentences with their personal data, and look-alikes that aren't any."""
    random = np.random.default_rng(5)
    number = lambda size: "".join(map(str, random.integers(0, 10, size)))
    pick = lambda *options: options[random.integers(len(options))]
    examples = []
    for turn in range(count):
        name, host = pick("ann.lee", "kim_77", "j.doe", "office"), pick("mail.example.org", "example.com", "post.example.net")
        a, b, c = (number(4) for _ in range(3))
        card = _with_check_digit(a + b + c + number(3))
        wrong = card[:-1] + str((int(card[-1]) + 1 + int(random.integers(8))) % 10)
        area, gap = "2" + number(2), pick("-", " ", ".")
        found = [
            (0, f"{name}@{host}"), (0, f"{name} (at) {host}"), (0, f"{name}[at]{host}"),
            (1, ".".join(str(part) for part in random.integers(1, 256, 4))),
            (2, card), (2, gap.join(card[at : at + 4] for at in range(0, 16, 4))),
            (3, f"+1 ({area}) {number(3)}-{number(4)}"), (3, f"({area}) {number(3)}-{number(4)}"),
            (3, f"{area}{gap}{number(3)}{gap}{number(4)}"),
            (None, wrong), (None, f"{number(4)}-{number(2)}-{number(2)} {number(2)}:{number(2)}:{number(2)}"),
            (None, f"key={number(12)}ab{number(9)}"), (None, f"{number(3)} {number(2)} {number(5)} {number(1)} {number(2)}"),
            (None, f"{number(13)}"), (None, f"300.{number(2)}.999.{number(3)}"), (None, f"no{number(20)}"), (None, "@ home"),
        ][turn % 17]
        before = pick("", "and then ", "see ", "of the ", "call ", "card: ", "mail ", "value ")
        text = before + found[1] + pick("", ".", " was there", ", or so", "\nNext")
        spans = [] if found[0] is None else [(len(before), found[0], len(before) + len(found[1]))]
        examples.append((text, spans))
    return examples


@lru_cache(maxsize=1)
def trained_weights(rounds: int = 60) -> np.ndarray:
    """Weights fitted to :func:`labelled_examples` by gradient ascent with a small penalty."""
    lattices = [(Lattice(text), truth) for text, truth in labelled_examples()]
    lattices = [pair for pair in lattices if pair[0].ends]
    weights, squares = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-8)
    for _ in range(rounds):
        gradient = sum(lattice.gradient(weights, truth) for lattice, truth in lattices) - 0.02 * weights
        squares += gradient**2
        weights = weights + 1.5 * gradient / np.sqrt(squares)
    return weights


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around candidates."""
    start = end = -1
    for found in CANDIDATE.finditer(text):
        if end < 0 or found.start() - CONTEXT > end:
            if end >= 0:
                yield start, end
            start = max(0, found.start() - CONTEXT)
        end = min(len(text), found.end() + CONTEXT)
    if end >= 0:
        yield start, end


def model_spans(text: str, weights: np.ndarray) -> list[Span]:
    """What the model finds, in order; spans don't overlap.

    Long regions are read in overlapping parts.  A span near the end of a part
    may go on behind it, so it is left to the next part, which holds it whole.
    """
    spans: list[Span] = []
    for start, end in _regions(text):
        while start < end:
            stop = end if end - start <= LONGEST_REGION else start + LONGEST_REGION
            following = end if stop == end else stop - 3 * CONTEXT
            for first, kind, last in Lattice(text[start:stop]).best(weights):
                if stop < end and start + last > stop - CONTEXT and first > CONTEXT:
                    following = min(following, start + first - CONTEXT)
                    break
                if not spans or start + first >= spans[-1][2]:
                    spans.append((start + first, kind, start + last))
            start = following
    return spans


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans: those and the model's that overlap none of them."""
    base = pattern_spans(text)
    added = [
        (start, kind, end) for start, kind, end in model_spans(text, weights)
        if all(end <= other[0] or other[2] <= start for other in base)
    ]
    return base, sorted(base + added)


SPANS = "array<struct<kind: string, start: bigint, end: bigint, added: boolean>>"


def personal_data_in(text: Column) -> Column:
    """The spans of a text column; ends are exclusive and count code points."""
    weights = trained_weights()

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for body in texts:
                base, every = find_spans(body or "", weights)
                known = set(base)
                rows.append([{"kind": KINDS[s[1]], "start": s[0], "end": s[2], "added": s not in known} for s in every])
            yield pd.Series(rows, dtype=object)
        release_memory()

    return spans(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``personal_data``: the spans found in each whole ``text``.

    Null texts count as empty and have no spans.  A column of that name is
    replaced; all others stay.
    """
    return limit_batches(docs).withColumn("personal_data", personal_data_in(F.col("text")))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked, and ``n_chars``, if there, brought up to date."""
    weights = trained_weights()

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text and masked(text, find_spans(text, weights)[1]) for text in texts], dtype=object)
        release_memory()

    result = limit_batches(docs).withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result
