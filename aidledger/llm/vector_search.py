"""Exact top-k search by inner product over a pivot-distance index.

Vectors get one more component that makes them equally long, so that the
largest inner product is the smallest distance.  They are keyed by their
nearest pivot and the distance to it and sorted by both; a query visits these
rings nearest first and stops where the triangle inequality shows that no
later ring can hold a better vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from aidledger.sources.tables import stored


PIVOTS, SAMPLE_ROWS = 32, 4096
#: Vectors in a packed chunk, in a ring within it, and queries in a block.
CHUNK_ROWS, RING_ROWS, BLOCK_ROWS = 16_384, 512, 1024
#: Parts of the index whose rings every block of queries is compared with; larger indexes have several chunks in a part.
MOST_SECTIONS = 4096
#: Sums of whole numbers below this are exact in floating point.
EXACT = float(2**53)
RING = "struct<pivot: int, low: double, high: double>"


def whole_components(vector: Column, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, numbers)


def _matrix(rows, width: int) -> np.ndarray:
    """Whole-number vectors as a matrix; shorter ones are filled up with zeros."""
    matrix = np.zeros((len(rows), width), dtype=np.int64)
    for line, row in zip(matrix, rows):
        line[: len(row)] = row
    return matrix


class Pivots:
    """Pivots, and distances of vectors and queries to them in the lengthened space."""

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest  # largest squared length of all vectors
        random = np.random.default_rng(3)
        chosen = sample[random.permutation(len(sample))[:PIVOTS]] if len(sample) else np.zeros((1, sample.shape[1] or 1))
        self.points = self.lengthened(chosen)

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        rest = np.sqrt(np.maximum(0.0, self.longest - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * points @ self.points.T
        return np.sqrt(np.maximum(0.0, squares))

    def best_scores(self, queries: np.ndarray, pivot: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query and ring, a score that no vector of the ring exceeds.

        A ring holds the vectors whose nearest pivot is ``pivot`` and whose
        distance to it lies between ``low`` and ``high``.
        """
        points = np.column_stack([queries.astype(float), np.zeros(len(queries))])
        away = self.distances(points)[:, pivot]
        gap = np.maximum(0.0, np.maximum(away - high, low - away))
        reach = (points**2).sum(axis=1)[:, None] + self.longest
        # Rounded outwards, so that no bound is too small.
        return (reach - gap**2) / 2 + 1e-6 * reach + 1


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; 64-bit whole numbers where floating point wouldn't be exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    if largest < EXACT:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _rings(pivot: np.ndarray, distance: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """First place, pivot, least and greatest distance of each ring of a sorted chunk.

    A ring ends where the pivot changes and at each of ``starts``.
    """
    first = np.union1d(starts, np.flatnonzero(np.diff(pivot)) + 1)
    last = np.append(first[1:], len(pivot)) - 1
    return first, pivot[first], distance[first], distance[last]


def _search(queries, query_ids, floors, vectors, vector_ids, pivot, distance, pivots: Pivots, k: int):
    """The ``k`` best vectors of a chunk for each query, as arrays of query, vector and score."""
    count = len(queries)
    starts = np.arange(0, len(vectors), RING_ROWS)
    first, *rings = _rings(pivot, distance, starts)
    bounds = np.maximum.reduceat(pivots.best_scores(queries, *rings), np.searchsorted(first, starts), axis=1)
    best = np.full((count, k), np.iinfo(np.int64).min)
    names = np.full((count, k), np.iinfo(np.int64).max)
    least = floors.copy()
    for ring in np.argsort(-bounds.max(axis=0)):
        active = np.flatnonzero(bounds[:, ring] >= least)
        if not len(active):
            continue
        some = slice(starts[ring], starts[ring] + RING_ROWS)
        found = _scores(queries[active], vectors[some])
        ids = np.broadcast_to(vector_ids[some], found.shape)
        found = np.where(ids == query_ids[active, None], np.iinfo(np.int64).min, found)
        useful = (found >= least[active, None]).any(axis=1)
        active, found, ids = active[useful], found[useful], ids[useful]
        scores, others = np.hstack([best[active], found]), np.hstack([names[active], ids])
        order = np.lexsort((others, -scores.astype(float) if np.abs(found).max(initial=0) < EXACT else ~scores), axis=1)[:, :k]
        best[active], names[active] = np.take_along_axis(scores, order, 1), np.take_along_axis(others, order, 1)
        least[active] = np.maximum(least[active], best[active, -1])
    rows, places = np.nonzero((best > np.iinfo(np.int64).min) & (best >= floors[:, None]))
    return query_ids[rows], names[rows, places], best[rows, places]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Each query's ``k`` vectors of highest score, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows
    where either is null take no part.  Queries are the rows where
    ``is_query`` holds; a query isn't its own result.  Shorter vectors count
    as filled up with zeros.  Columns: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.  An empty table gives no rows.

    Pivots, and a first lower limit for each query's results, come from a
    sample of ``SAMPLE_ROWS`` vectors; they only affect how much is skipped.
    """
    vectors = stored(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", is_query.alias("is_query")), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    facts = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width"), F.max(squares).alias("longest")).first()
    width, chunks = max(1, facts["width"] or 1), max(1, -(-facts["rows"] // CHUNK_ROWS))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sample_ids = np.array([row["vec_id"] for row in sample], dtype=np.int64)
    sample_rows = _matrix([row["vector"] for row in sample], width)
    pivots = Pivots(sample_rows, facts["longest"] or 0.0)

    @F.pandas_udf("pivot int, distance double")
    def nearest_pivot(rows: pd.Series) -> pd.DataFrame:
        distances = pivots.distances(pivots.lengthened(_matrix(rows, width)))
        nearest = distances.argmin(axis=1)
        return pd.DataFrame({"pivot": nearest, "distance": distances[np.arange(len(nearest)), nearest]})

    def packed(size: int, floors: bool):
        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for at in range(0, len(rows), size):
                    part = rows.iloc[at : at + size]
                    matrix, ids = _matrix(part["vector"], width), part["vec_id"].to_numpy(dtype=np.int64)
                    found = {"ids": [ids.tobytes()], "matrix": [matrix.tobytes()]}
                    if floors:
                        scores = _scores(matrix, sample_rows)
                        scores[ids[:, None] == sample_ids] = np.iinfo(np.int64).min
                        enough = scores.shape[1] > k
                        limits = np.partition(scores, -k, axis=1)[:, -k] if enough else np.full(len(ids), np.iinfo(np.int64).min)
                        found["floors"] = [limits.astype(np.int64).tobytes()]
                        useful = (pivots.best_scores(matrix, *bounds) >= limits[:, None]).any(axis=0)
                        found["sections"] = [np.unique(section[useful]).tolist()]
                    else:
                        pivot, distance = part["pivot"].to_numpy(np.int32), part["distance"].to_numpy(float)
                        rings = _rings(pivot, distance, np.array([0]))[1:]
                        found |= {"part": [int(part["part"].iloc[0]) % chunks], "pivot": [pivot.tobytes()], "distance": [distance.tobytes()]}
                        found["rings"] = [[dict(zip(("pivot", "low", "high"), ring)) for ring in zip(*(side.tolist() for side in rings))]]
                    yield pd.DataFrame(found)

        return pack

    keyed = vectors.withColumn("key", nearest_pivot("vector")).select("vec_id", "vector", "is_query", "key.*")
    order = ["pivot", "distance", "vec_id"]
    index = (
        keyed.repartitionByRange(chunks, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
        .mapInPandas(packed(CHUNK_ROWS, False), f"ids binary, matrix binary, part int, pivot binary, distance binary, rings array<{RING}>")
    )
    index = stored(index, "vector-index")
    # At most one row for each section, and one more wherever the pivot changes between two.
    parts_each = -(-chunks // MOST_SECTIONS)
    rings = index.select(F.floor(F.col("part") / parts_each).alias("section"), F.inline("rings"))
    rings = rings.groupBy("section", "pivot").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas()
    section, *bounds = rings["section"].to_numpy(np.int64), rings["pivot"].to_numpy(np.int64), rings["low"].to_numpy(float), rings["high"].to_numpy(float)
    # Queries near each other need the same sections, and only those are sent to them.
    first_part = F.col("section") * parts_each
    blocks = (
        keyed.where("is_query").repartitionByRange(max(1, chunks // 4), *order).sortWithinPartitions(*order)
        .mapInPandas(packed(BLOCK_ROWS, True), "ids binary, matrix binary, floors binary, sections array<bigint>")
        .select(F.struct("ids", "matrix", "floors").alias("queries"), F.explode("sections").alias("section"))
        .select("queries", F.explode(F.sequence(first_part, first_part + (parts_each - 1))).alias("part"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.to_dict("records"):
                numbers = lambda data, kind=np.int64: np.frombuffer(data, dtype=kind)
                found = _search(
                    numbers(row["q_matrix"]).reshape(-1, width), numbers(row["q_ids"]), numbers(row["q_floors"]),
                    numbers(row["matrix"]).reshape(-1, width), numbers(row["ids"]), numbers(row["pivot"], np.int32),
                    numbers(row["distance"], float), pivots, k,
                )
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    pairs = index.join(blocks, "part").select(
        "ids", "matrix", "pivot", "distance", *(F.col(f"queries.{name}").alias(f"q_{name}") for name in ("ids", "matrix", "floors"))
    )
    found = pairs.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
