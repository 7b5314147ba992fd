"""Language identification by compression.

Each language has a raw-content dictionary of sample text.  A text's language
is the one whose dictionary compresses it best; when the runner-up does almost
as well, the prediction is marked as rejected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidledger.llm.storage import limit_batches, release_memory

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
PREDICTION = "lang_pred string, score double, rejected boolean"


def letters(text: str) -> str:
    """The text's lower-case words, one space before, between and after them."""
    return f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "


@dataclass
class LanguageDictionaries:
    """One zstandard dictionary per language, the most frequent language first.

    A prediction is rejected unless its dictionary saves more than the share
    ``min_margin`` of what the runner-up leaves.  Nearly all texts in a learned
    language save over 0.1, and nearly all in another language less than 0.05.
    """

    samples: dict[str, bytes]
    level: int = 9
    block: int = 4096
    min_margin: float = 0.05

    def __post_init__(self):
        self._compressors: dict[str, zstandard.ZstdCompressor] = {}

    def __getstate__(self):
        return self.__dict__ | {"_compressors": {}}

    def _compressor(self, language: str) -> zstandard.ZstdCompressor:
        if language not in self._compressors:
            sample = self.samples[language]
            parameters = zstandard.ZstdCompressionParameters.from_level(
                self.level, dict_size=len(sample), source_size=self.block, min_match=4,
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self._compressors[language] = zstandard.ZstdCompressor(dict_data=words, compression_params=parameters)
        return self._compressors[language]

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is too narrow to rely on.

        The whole text counts, in blocks that each start from the dictionary
        alone, so a long text doesn't become its own model.
        """
        words = letters(text or "")
        if not any(map(str.isalpha, words)) or not self.samples:
            return UNDETERMINED, 0.0, True
        body = words.encode("utf-8", "replace")
        blocks = [body[at : at + self.block] for at in range(0, len(body), self.block)]
        sizes = {}
        for language in self.samples:
            compress = self._compressor(language).compress
            sizes[language] = sum(len(compress(block)) for block in blocks)
        best = min(sizes, key=sizes.get)
        share = 1 / sum(math.exp(max(-50.0, (sizes[best] - size) / 4)) for size in sizes.values())
        others = [size for language, size in sizes.items() if language != best]
        narrow = bool(others) and min(others) - sizes[best] <= self.min_margin * min(others)
        return best, share, narrow


def _key_limit(share: float) -> int:
    """The 64-bit number below which this share of all hashes lie."""
    return min(2**63 - 1, int((2 * share - 1) * 2**63))


def learn_dictionaries(labelled: DataFrame, documents_per_language: int = 250, sample_chars: int = 1000) -> LanguageDictionaries:
    """Dictionaries from rows with ``text`` and a non-null ``lang``.

    A language's sample is the first ``sample_chars`` characters of the
    ``documents_per_language`` texts that come first by a hash of the text, so
    it is bounded and the same on every run.  Texts that begin alike count once.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", F.xxhash64("text").alias("key"), F.substring("text", 1, sample_chars).alias("text")
    )
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("key").alias("texts")).collect()
    frequency = {row["lang"]: row["rows"] for row in counts}
    # Texts with larger keys can't come first, so they needn't be sorted.
    limits = {row["lang"]: _key_limit(4 * documents_per_language / max(row["texts"], 1)) for row in counts}
    early = F.lit(False)
    for lang, limit in limits.items():
        early = early | ((F.col("lang") == lang) & (F.col("key") <= limit))
    order = Window.partitionBy("lang").orderBy("key", "text")
    rows = (
        usable.where(early)
        .groupBy("lang", "text").agg(F.min("key").alias("key"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= documents_per_language)
        .collect()
    )
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: (-frequency[row["lang"]], row["lang"], row["place"])):
        samples.setdefault(row["lang"], []).append(letters(row["text"]))
    return LanguageDictionaries({language: "".join(texts).encode() for language, texts in samples.items()})


def language_of(text: Column, model: LanguageDictionaries) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``rejected`` for a text column."""

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [model.classify(text) for text in texts]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])
        release_memory()

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageDictionaries) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` for each whole ``text``.

    A text that is null or has no letter is ``und`` with score 0 and rejected.
    Every other text gets a learned language (the more frequent one of equals),
    and is rejected when the margin is narrow.  Columns of ``docs`` with the
    same names are replaced.
    """
    found = limit_batches(docs).withColumn("lang_pred", language_of(F.col("text"), model))
    parts = {name: F.col("lang_pred")[name] for name in ("score", "rejected", "lang_pred")}
    return found.withColumns(parts)


def keep_identified(docs: DataFrame, model: LanguageDictionaries) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with the columns they had."""
    return limit_batches(docs).where(~language_of(F.col("text"), model)["rejected"])
