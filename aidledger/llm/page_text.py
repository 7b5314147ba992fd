"""The main text of web pages, by a graphical model on the tree of their elements.

Every block element, and every inline one named like an advert or the like, is content or not.  What it is and is called speaks for
one or the other, and so does its parent's state; sum-product messages from the
leaves to the root and back give each element's probability of being content.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidledger.llm.storage import limit_batches

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose contents are never text to read.
UNREAD = frozenset("script style template noscript iframe svg textarea select button title head object".split())
RAW = frozenset("script style textarea title iframe noscript".split())
#: What a head can hold; any other start tag, and text, ends a head left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr ins del tt big label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a start tag ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

TAGS = [
    {"article", "main"}, {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"nav", "menu"}, {"header"},
    {"footer"}, {"aside"}, {"form", "fieldset", "dialog"}, {"ul", "ol", "li", "dl", "dt", "dd"}, {"table", "tbody", "tr", "td", "th"}, {"html", "body"},
]
#: Names of what isn't content, wherever they stand in a class or id.
BOILERPLATE_WORDS = (
    r"nav\w*|menu|breadcrumbs?|header|masthead|footer|side(?:bar)?|ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|related|"
    r"subscribe|newsletter|comments?|login|widget|toolbar|pagination")
#: Names that may also begin those of content, as in ``notice-board``: they count alone, last, or before a word for a part of the page.
LAST_WORDS = r"banner|notice|alert|share|social|reply|replies|discussion|search|copyright|legal"
PART_WORDS = r"area|bar|block|bottom|box|buttons?|container|form|icons?|inner|left|links?|list|media|message|right|section|text|top|wrap\w*"
BOILERPLATE = re.compile(
    rf"(?:^|[\W_])(?:(?:{BOILERPLATE_WORDS})(?:$|[\W_])|(?:{LAST_WORDS})(?:$|\s|[-_](?:{PART_WORDS})(?:$|[\W_])))", re.I)
CONTENT = re.compile(r"(?:^|[\W_])(?:article|content|entry|post|story|main|body|text)(?:$|[\W_])", re.I)
FEATURES = len(TAGS) + 5


@dataclass
class Element:
    """A block element, or an inline one that is named like boilerplate."""

    tag: str
    names: str
    parent: int
    texts: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0


@dataclass
class Page:
    elements: list[Element]
    texts: list[tuple[int, str]]  # element and text, null elements end a run


def names_of(attributes: str) -> str:
    """The classes, ids and roles among a tag's attributes."""
    return " ".join(filter(None, (part for match in NAMES.findall(attributes) for part in match)))


def is_element(tag: str, attributes: str) -> bool:
    """Whether a start tag makes an element of its own; other inline ones belong to their block."""
    return tag not in VOID and (tag not in INLINE or bool(BOILERPLATE.search(names_of(attributes))))


def parse_page(html: str) -> Page:
    """Elements and texts of a page; unclosed and stray tags are borne as browsers bear them."""
    elements, texts = [Element("html", "", -1)], []
    stack: list[tuple[str, int]] = [("html", 0)]  # open elements and the block each belongs to
    place, unread = 0, 0
    opened: Counter[str] = Counter()

    def open_tag(tag: str, block: int) -> None:
        stack.append((tag, block))
        opened[tag] += 1

    def add(source: str) -> None:
        if source and not unread:
            block = stack[-1][1]
            texts.append((block, unescape(source)))
            size = len(source.strip())
            elements[block].chars += size
            elements[block].linked += size * any(tag == "a" for tag, _ in stack[-4:])

    def close(count: int) -> None:
        nonlocal unread
        for _ in range(count):
            tag, _ = stack.pop()
            opened[tag] -= 1
            unread -= tag in UNREAD
        texts.append((-1, ""))

    while found := MARKUP.search(html, place):
        if stack[-1][0] == "head" and html[place : found.start()].strip():
            close(1)
        add(html[place : found.start()])
        place = found.end()
        tag = (found[2] or "").lower()
        if not tag or (place == len(html) and not html.endswith(">")):
            continue
        if found[1]:
            if not opened[tag]:
                continue
            depth = 1
            while stack[-depth][0] != tag:
                depth += 1
            if tag not in INLINE:
                close(depth)
            elif all(name in INLINE for name, _ in stack[-depth:]):
                stack.pop(-depth)
                opened[tag] -= 1
            continue
        if stack[-1][0] == "head" and tag not in IN_HEAD:
            close(1)
        if tag in VOID:
            if tag in ("br", "hr"):
                texts.append((-1, ""))
            continue
        if tag in INLINE:
            if is_element(tag, found[3]):
                elements.append(Element(tag, names_of(found[3]), stack[-1][1]))
                open_tag(tag, len(elements) - 1)
            else:
                open_tag(tag, stack[-1][1])
            continue
        ended, depth = {"p"} if tag in CLOSES_P else ENDS.get(tag, set()), 1
        while depth < len(stack) and stack[-depth][0] in INLINE and stack[-depth][0] not in ended:
            depth += 1
        if depth < len(stack) and stack[-depth][0] in ended:
            close(depth)
        texts.append((-1, ""))
        elements.append(Element(tag, names_of(found[3]), stack[-1][1]))
        open_tag(tag, len(elements) - 1)
        unread += tag in UNREAD
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, place)
            place = end.end() if end else len(html)
            close(1)
    if stack[-1][0] == "head":
        close(1)
    add(html[place:])
    return Page(elements, texts)


def features_of(page: Page) -> np.ndarray:
    """What each element is, is called, and how much of its text is links."""
    rows = np.zeros((len(page.elements), FEATURES))
    for row, element in zip(rows, page.elements):
        for number, tags in enumerate(TAGS):
            row[number] = element.tag in tags
        row[len(TAGS) :] = (
            1, bool(BOILERPLATE.search(element.names)), bool(CONTENT.search(element.names)),
            element.linked > 0.6 * element.chars, element.parent < 1,
        )
    return rows


@dataclass
class TreeModel:
    """``weights`` score an element as content; ``pairs[parent][child]`` their two states."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, page: Page, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content for each element, and expected counts of the pairs of states."""
        pairs = np.exp(self.pairs).tolist()
        own = [(1.0, math.exp(min(60.0, score))) for score in (features @ self.weights).tolist()]
        count = len(own)
        up = [(1.0, 1.0)] * count  # message to the parent
        below = list(own)
        for child in range(count - 1, 0, -1):  # children stand after their parents
            off, on = below[child]
            to = [row[0] * off + row[1] * on for row in pairs]
            scale = to[0] + to[1]
            up[child] = (to[0] / scale, to[1] / scale)
            parent = page.elements[child].parent
            both = (below[parent][0] * up[child][0], below[parent][1] * up[child][1])
            scale = both[0] + both[1]
            below[parent] = (both[0] / scale, both[1] / scale)
        belief, counts = [below[0]] * count, np.zeros((2, 2))
        for child in range(1, count):
            parent = belief[page.elements[child].parent]
            rest = (parent[0] / max(up[child][0], 1e-300), parent[1] / max(up[child][1], 1e-300))
            joint = [[rest[p] * pairs[p][c] * below[child][c] for c in (0, 1)] for p in (0, 1)]
            total = sum(map(sum, joint))
            belief[child] = ((joint[0][0] + joint[1][0]) / total, (joint[0][1] + joint[1][1]) / total)
            counts += np.array(joint) / total
        return np.array([on / (off + on) for off, on in belief]), counts


#: Made-up pages for training; elements inside ``data-main`` are content, except those with ``data-not``.
LABELLED_PAGES = (
    "<body><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><div class=ad>Buy now</div><article data-main><h1>Rain</h1><p>It rained all day.</p><p>Then it stopped.</p></article><footer>Imprint</footer></body>",
    "<body><header><h1>The Paper</h1><p>Daily</p></header><main data-main><h2>Harvest</h2><p>The harvest was good.</p><ul><li>Wheat</li><li>Rye</li></ul><table><tr><td>Oats</td><td>4</td></tr></table></main><aside><h3>More</h3><p>Read this too</p></aside><footer><p>All rights</p></footer></body>",
    "<body><div id=menu><a href=/>Start</a></div><div class='post-content' data-main><p>A long walk.</p><blockquote>Go on</blockquote><div><p>We went.</p></div></div><div class=comments><p>Nice text!</p><div><p>I agree</p></div></div><div id=footer><p>Contact</p></div></body>",
    "<body><div class='cookie-notice'><p>We use cookies</p></div><article data-main><header data-not><p>Log in</p></header><h1>Bread</h1><p>Mix and wait.</p><aside data-not><p>Related recipes</p></aside><p>Bake it.</p><form data-not><p>Your mail</p></form></article><section class=comments><h3>Comments</h3><p>Tasty</p></section></body>",
    "<body><nav><a href=/a>A</a></nav><div class=sidebar><h4>Popular</h4><ul><li>One</li></ul></div><article data-main>Plain words <div>and a box</div><figure><p>A view</p></figure><div class='share' data-not><p>Tell friends</p></div></article><footer><div><p>2020</p></div></footer></body>",
    "<body><article data-main><h1>Sea</h1><p>Waves.</p><div class=ad data-not><p>Cheap boats</p></div><section><h2>Wind</h2><p><a href=/w>All about wind</a></p><ol><li>North</li></ol></section><nav data-not><ul><li><a href=/2>Next</a></ul></nav></article><div class=newsletter><p>Subscribe</p></div></body>",
    "<body><div class='top-bar'><a href=/>Site</a></div><main data-main><h1>Hills</h1><p>They are <span class=advert data-not>Buy boots</span> steep.</p><p>And <b>green</b> too. <a class=sponsored href=/x data-not>Boots</a></p></main><footer><p>Imprint</p></footer></body>",
    "<body><header><nav><a href=/>Home</a></nav></header><div class=entry data-main><h2>Mill</h2><div class='notice-board'><p>It still turns.</p></div><p>Come in. <small class='share-links' data-not>Tell others</small></p><dl><dt>Flour</dt><dd>White</dd></dl></div><section id=comments><p>Lovely</p></section></body>",
)


def labels_of(html: str) -> list[int]:
    """Whether each element of a labelled page is content."""
    marks = [""] + [found[3] for found in MARKUP.finditer(html) if found[2] and not found[1] and is_element(found[2].lower(), found[3])]
    labels: list[int] = []
    for element, mark in zip(parse_page(html).elements, marks):
        before = labels[element.parent] if labels else 0
        labels.append(0 if "data-not" in mark else 1 if "data-main" in mark else before)
    return labels


@lru_cache(maxsize=4)
def trained_model(labelled: tuple[str, ...] = LABELLED_PAGES, rounds: int = 150) -> TreeModel:
    """A model fitted to labelled pages by gradient ascent on their likelihood."""
    pages = [(page := parse_page(html), features_of(page), np.array(labels_of(html))) for html in labelled]
    model = TreeModel(np.zeros(FEATURES), np.zeros((2, 2)))
    squares, pair_squares = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        slope, pair_slope = -0.02 * model.weights, -0.02 * model.pairs
        for page, features, labels in pages:
            content, counts = model.marginals(page, features)
            slope = slope + (labels - content) @ features
            pair_slope = pair_slope - counts
            np.add.at(pair_slope, ([labels[e.parent] for e in page.elements[1:]], labels[1:]), 1)
        squares, pair_squares = squares + slope**2, pair_squares + pair_slope**2
        model = TreeModel(model.weights + 0.7 * slope / np.sqrt(squares), model.pairs + 0.7 * pair_slope / np.sqrt(pair_squares))
    return model


def main_text(html: str | None, model: TreeModel) -> str:
    """Texts of content elements: white space as one space, blocks joined by one space."""
    page = parse_page(html or "")
    content = model.marginals(page, features_of(page))[0] > 0.5
    return " ".join("".join(" " if at < 0 else text for at, text in page.texts if at < 0 or content[at]).split())


def main_text_of(html: Column, model: TreeModel | None = None) -> Column:
    """The main text of a column of pages; empty where there is none or the page is null."""
    model = model or trained_model()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page, model) for page in pages], dtype=object)

    return extract(html)


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``; a column of that name is replaced."""
    return limit_batches(pages).withColumn("text", main_text_of(F.col("html"), model))
