"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side up to this many rows is broadcast; beyond it the join is a
# shuffle join on salted keys.
MAX_BROADCAST_ROWS = 100_000

# Buckets a key of the big side is spread over when the join shuffles, so one
# key holding a large share of the rows still fills many tasks.
SALT_BUCKETS = 64


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salt_by: Sequence[str] | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` with ``small`` (at most one row per key), avoiding a hot-key task.

    ``small`` is broadcast only when its row count is proven small; the count
    stops at ``max_broadcast_rows + 1`` rows.  Otherwise each ``big`` row gets
    a salt from a hash of its ``salt_by`` columns (deterministic, so a lost
    task recomputes the same rows), every ``small`` row is copied once per
    salt, and the join shuffles on (key, salt): a key holding a third of the
    rows is spread over ``salt_buckets`` tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n = small.limit(max_broadcast_rows + 1).count()
    if n <= max_broadcast_rows:
        return big.join(F.broadcast(small), keys, how)
    if not salt_by:
        return big.join(small, keys, how)
    salt = "__salt"
    salted_big = big.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets))
    )
    salted_small = small.withColumn(
        salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long")))
    )
    return salted_big.join(salted_small, [*keys, salt], how).drop(salt)
