"""Joins of similar names: pair by pair in small groups, by an index of shortened names in large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of a group that are compared pair by pair; larger groups go by the index.
GROUP_BLOCK = 1000


def shortened(name: str) -> str:
    """SQL for the hashes of column ``name`` with up to two of its characters left out.

    Two names that are at most two edits apart have one of these in common.
    """
    # i and j are the places of the characters to leave out, 0 for none.
    kept = f"concat(left({name}, i - 1), substring({name}, i + 1, j - i - 1), substring({name}, j + 1))"
    kept = f"case when j = 0 then {name} when i = 0 then concat(left({name}, j - 1), substring({name}, j + 1)) else {kept} end"
    second = f"transform(sequence(if(i = 0, 0, i + 1), length({name})), j -> xxhash64({kept}))"
    return f"array_distinct(flatten(transform(sequence(0, greatest(length({name}) - 1, 0)), i -> {second})))"


def similar_names(names: DataFrame, group: str, name: str, block: int = GROUP_BLOCK) -> DataFrame:
    """Pairs of names of one group that are at most two single-character edits apart.

    ``names`` may repeat names. Returns ``group``, ``name_x``, ``name_y`` (the same, or the later
    one in binary order) and ``distance``; each name is also paired with itself. NULLs are
    like nothing. A group of at most ``block`` names is compared pair by pair. In larger ones names
    meet by what is left when characters are taken away, which makes some hundred rows of a name
    but never pairs all names of a group.
    """
    different = names.select(group, name).dropna().distinct()
    large = different.groupBy(group).count().where(F.col("count") > block).select(group)
    few, many = different.join(large, group, "left_anti"), different.join(large, group, "left_semi")

    x, y = (few.withColumnRenamed(name, f"name_{side}") for side in "xy")
    pairs = x.join(y, group).where("name_x < name_y and abs(length(name_x) - length(name_y)) <= 2")

    index = many.select(group, name, F.explode(F.expr(shortened(name))).alias("key"))
    # Spark takes the index to be as small as the names and would send all of it to every task.
    x, y = (index.withColumnRenamed(name, f"name_{side}").hint("merge") for side in "xy")
    met = x.join(y, [group, "key"]).where("name_x < name_y").select(group, "name_x", "name_y").distinct()

    pairs = pairs.select(group, "name_x", "name_y").union(met)
    pairs = pairs.withColumn("distance", F.levenshtein("name_x", "name_y", 2)).where("distance >= 0")
    return pairs.union(different.select(group, F.col(name), F.col(name), F.lit(0)))
