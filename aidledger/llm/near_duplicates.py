"""Near duplicates by b-bit MinHash.

Each distinct set of word shingles gets 128 minima.  Groups of four minima are
the bands whose equality makes candidates; of each minimum only two low bits
are kept in a packed signature, whose matching bits, corrected for chance
matches, estimate the similarity of candidates.  What may be similar enough is
confirmed on the full sets, and confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from aidledger.llm.shingles import shingle_set
from aidledger.llm.storage import limit_batches, only_ids, release_memory, without_ids
from aidledger.operators.components import connected_components
from aidledger.sources.tables import stored

MINIMA, BAND = 128, 4
#: Chance that the two kept bits of different minima are equal.
CHANCE = 0.25
SIMILAR_PERCENT = 75
#: Pairs are dropped unconfirmed below this estimate, over four standard errors under 0.75.
LEAST_ESTIMATE = 0.55
MOST_MISMATCHES = int(MINIMA * (1 - CHANCE - (1 - CHANCE) * LEAST_ESTIMATE))
SIGNATURE = ["low0", "low1", "high0", "high1"]
#: Shingles of the members of a bucket that one block holds (eight bytes each).
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64)

SKETCH = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, " + ", ".join(
    f"{name} bigint" for name in SIGNATURE
)


def minima_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``MINIMA`` hash functions over a set of shingles."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(least, (shingles[at : at + 512] * FACTORS + OFFSETS).min(axis=1), out=least)
    return least


def bands_and_signature(least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and the two low bits of each (mixed) minimum packed into four numbers."""
    groups = least.reshape(-1, BAND)
    keys = np.arange(1, len(groups) + 1, dtype=np.uint64)
    for place in range(BAND):
        keys = (keys ^ groups[:, place]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    mixed = least * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    bits = np.stack([mixed & np.uint64(1), mixed >> np.uint64(1) & np.uint64(1)]).astype(np.uint8)
    return keys.view(np.int64), np.packbits(bits, axis=1).reshape(-1).view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: size and checksum of its shingle set, bands and signature."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))]
            + [(name, pa.int64()) for name in SIGNATURE]
        )
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shingles = shingle_set(text.as_py())
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None, None, None, None))
                    continue
                bands, signature = bands_and_signature(minima_of(shingles))
                rows.append((doc_id, len(shingles), xxh3_128_digest(shingles.tobytes()), bands, *signature.tolist()))
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return limit_batches(docs).select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sketches, SKETCH)


def _may_be_similar() -> Column:
    """Whether sizes and signatures of the sides ``a`` and ``b`` allow the required similarity."""
    mismatches = sum(
        F.bit_count(
            F.col(f"a.low{k}").bitwiseXOR(F.col(f"b.low{k}")).bitwiseOR(F.col(f"a.high{k}").bitwiseXOR(F.col(f"b.high{k}")))
        )
        for k in (0, 1)
    )
    smaller, larger = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    return (mismatches <= MOST_MISMATCHES) & (100 * smaller >= SIMILAR_PERCENT * larger)


def _shingles_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and its full shingle set as packed hashes, for the documents in ``ids``."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        release_memory()
        return texts.map(lambda text: shingle_set(text).tobytes())

    texts = only_ids(docs.select("doc_id", "text"), ids).dropDuplicates(["doc_id"])
    return stored(texts.select("doc_id", packed("text").alias("shingles")), "candidate-sets")


def _confirmed(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough, stored."""

    @F.pandas_udf("boolean")
    def similar(ours: pd.Series, theirs: pd.Series) -> pd.Series:
        found = []
        for one, other in zip(ours, theirs):
            one, other = np.frombuffer(one, dtype=np.uint64), np.frombuffer(other, dtype=np.uint64)
            both = len(np.intersect1d(one, other, assume_unique=True))
            found.append(100 * both >= SIMILAR_PERCENT * (len(one) + len(other) - both))
        release_memory()
        return pd.Series(found, dtype=bool)

    sides = [shingles.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ba"]
    joined = pairs.join(sides[0], "b").join(sides[1], "a")
    return stored(joined.where(similar("set_a", "set_b")).select("a", "b"), "similar-pairs")


def _cell_links(rows: pd.DataFrame) -> list[tuple[int, int]]:
    """Links between different components among the rows of one or two blocks of a bucket.

    Rows of the largest component needn't be tried with each other, so only
    the others are taken in turn, and each against all rows at once.
    """
    ids, components = rows["doc_id"].to_numpy(), rows["component"].to_numpy().copy()
    signature = {name: rows[name].to_numpy().view(np.uint64) for name in SIGNATURE}
    sets = [np.frombuffer(packed, dtype=np.uint64) for packed in rows["shingles"]]
    sizes = np.array([len(one) for one in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    present = np.zeros(len(numbers), dtype=np.uint8)
    names, counts = np.unique(components, return_counts=True)
    links = []
    for row in np.flatnonzero(components != names[counts.argmax()]):
        apart = np.bitwise_count((signature["low0"] ^ signature["low0"][row]) | (signature["high0"] ^ signature["high0"][row]))
        apart = apart + np.bitwise_count((signature["low1"] ^ signature["low1"][row]) | (signature["high1"] ^ signature["high1"][row]))
        if not ((apart <= MOST_MISMATCHES) & (components != components[row])).any():
            continue
        own = numbers[starts[row] : starts[row] + sizes[row]]
        present[own] = 1
        both = np.add.reduceat(present[numbers], starts, dtype=np.int64)
        present[own] = 0
        similar = 100 * both >= SIMILAR_PERCENT * (sizes + sizes[row] - both)
        for other in np.flatnonzero(similar):
            if components[other] != components[row]:
                links.append((int(ids[row]), int(ids[other])))
                components[components == components[other]] = components[row]
    return links


def _links_across(members: DataFrame, sets: DataFrame, components: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links between different components that share a bucket of three or more.

    Buckets are cut into blocks of about ``BLOCK_SHINGLES`` shingles, and every
    two blocks meet once with their full sets.
    """
    labelled = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    mixed = (
        labelled.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"),
            F.min("component").alias("first"), F.max("component").alias("last"),
        )
        .where("size > 2 AND first <> last")
        .select("bucket", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    )
    rows = (
        labelled.drop("first").join(mixed, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "component", "n_shingles", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )
    rows = stored(rows, "mixed-buckets")
    # Enough groups that two large cells seldom meet in one.
    groups = max(1, -(-4 * (rows.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES))

    def cells(group: pd.DataFrame) -> pd.DataFrame:
        links = [link for _, rows in group.groupby("cell", sort=False) for link in _cell_links(rows)]
        release_memory()
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found = (
        rows.drop("n_shingles").join(sets.select("doc_id", *SIGNATURE), "doc_id").join(shingles, "doc_id")
        .groupBy(F.pmod("cell", F.lit(groups)))
        .applyInPandas(cells, "a bigint, b bigint")
    )
    return stored(found, "similar-pairs")


def _linked_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) of the distinct shingle sets."""
    rows = sets.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(rows.join(shared.drop("size"), "bucket"), "shared-buckets")
    shingles = _shingles_of(docs, stored(members.select("doc_id").distinct(), "candidate-ids"))
    sides = sets.select("doc_id", "n_shingles", *SIGNATURE)
    likely = (
        members.where("first <> doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct().alias("p")
        .join(sides.alias("a"), F.col("p.a") == F.col("a.doc_id"))
        .join(sides.alias("b"), F.col("p.b") == F.col("b.doc_id"))
        .where(_may_be_similar())
        .select("p.a", "p.b")
    )
    links = _confirmed(likely, shingles)
    more = _links_across(members, sets, connected_components(links), shingles)
    return connected_components(links.unionByName(more))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its group of near duplicates.

    Two documents are linked when at least 75% of the distinct five-word
    shingles of either occur in both.  Columns: ``doc_id``; ``n_shingles``;
    ``component_id``, the smallest id reachable over links, the document's own
    included; ``kept``, true where that is its own id.  Texts that are null or
    have no word are linked with nothing, and so are rows without an id.
    Documents with equal sets are linked without being compared.  An empty
    table gives no rows; columns other than ``doc_id`` and ``text`` aren't read.

    Within a bucket of candidates every member is first tried with the
    smallest id alone, so large groups of copies need one pair per member.
    Only members that this leaves in different components are then tried with
    each other.
    """
    sketches = stored(sketch(docs), "sketches")
    one_of_each = F.min(F.struct("doc_id", "n_shingles", "bands", *SIGNATURE)).alias("one")
    sets = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(one_of_each, F.count(F.lit(1)).alias("copies"))
        .select("set_key", "copies", "one.*")
    )
    sets = stored(sets, "shingle-sets")
    components = _linked_sets(sets, docs)
    groups = (
        sets.select("set_key", "copies", F.col("doc_id").alias("node"))
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("set_key", F.coalesce("component", "node").alias("component_id"))
    )
    component_id = F.coalesce("component_id", "doc_id")
    named = F.when(F.col("doc_id").isNotNull(), F.col("set_key")).alias("set_key")
    return sketches.select("doc_id", "n_shingles", named).join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, and all its columns."""
    dropped = stored(find_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "near-copies")
    return without_ids(docs, dropped)
