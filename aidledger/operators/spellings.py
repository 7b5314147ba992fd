"""Finding names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_edit_links(spellings: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect texts of one place whose names are at most one edit apart.

    ``spellings`` has distinct rows of ``text``, ``name`` (what is compared,
    not empty) and ``place``.  An edit inserts, deletes or replaces one
    character.

    Names that differ at one position are equal once each loses the character
    there, and a name with one character more is equal to the other without
    it.  So every name meets the others under what is left of it, and all that
    meet are tied to one of them: no pairs are formed, however many names a
    place has.  The work grows with the square of a name's length.
    """
    cut = spellings.select("*", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at"))  # 0: nothing is cut
    rest = F.concat(F.substring("name", F.lit(1), F.col("at") - 1), F.substring("name", F.col("at") + 1, F.length("name")))
    key = ["key_1", "key_2"]
    met = cut.select("text", "at", *(F.xxhash64(F.lit(seed), "place", rest).alias(name) for seed, name in enumerate(key))).repartition(*key)
    # Names that were cut are tied to a whole one, and to each other only if cut at the same position.
    whole, is_cut = F.when(F.col("at") == 0, F.col("text")), F.when(F.col("at") > 0, F.col("text"))
    roots = F.array(F.min(whole).over(Window.partitionBy(*key)), F.min(is_cut).over(Window.partitionBy(*key, "at")))
    links = met.select("text", roots.alias("roots")).select(F.col("text").alias("a"), F.explode("roots").alias("b"))
    return links.where("a <> b").distinct()
