"""URL filtering by host and path rules, looked up in a cascade of Bloom filters.

The first filter holds the rules' keys. It lets some other keys pass, so the second holds
those of the corpus that do; the third holds the rules' keys that pass the second, and so
on until nothing passes wrongly. For every key of the corpus that the cascade was built over,
its answer is exact, and looking a key up is a plain column expression: no join, no list of
rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that one filter may have: a megabyte, for about half a million rules.
MOST_BITS = 8 << 20


class Rule(NamedTuple):
    """A rule for a host with all its subdomains and for paths that start with ``path``."""

    host: str
    path: str
    block: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every key that a rule for this url could have, longest first.

    A rule's host is the url's from some label on, and its path the start of the url's in
    one of the ``lengths`` that rules have.
    """
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."),
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    both = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    return F.reverse(F.array_sort(F.transform(both, lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))))


def _positions(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(hashes)]


class Filter(NamedTuple):
    """One level: its bits, and how many of them each key sets."""

    content: bytes
    hashes: int
    level: int

    def passes(self, key: Column) -> Column:
        content, result = F.lit(self.content), F.lit(True)
        for at in _positions(key, 8 * len(self.content), self.hashes, self.level):
            byte = F.substring(content, F.shiftright(at, 3).cast("int") + 1, F.lit(1))
            value = F.conv(F.hex(byte), 16, 10).cast("long")
            result = result & (F.getbit(value, (at % 8).cast("int")) == 1)
        return result


def _filter(keys: DataFrame, count: int, rate: float, level: int) -> Filter:
    """A filter of the column ``key`` that lets about ``rate`` of other keys pass."""
    hashes = max(1, round(-math.log2(rate)))
    size = max(1, math.ceil(count * hashes / math.log(2) / 8))
    if size * 8 > MOST_BITS:
        raise ValueError(f"{count} keys need a filter of {size * 8} bits; split the rules into several lists")
    positions = F.explode(F.array(*_positions(F.col("key"), 8 * size, hashes, level)))
    filled = (
        keys.select(positions.alias("at"))
        .groupBy(F.shiftright("at", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(at % 8 as int))")).alias("bits"))
    )
    content = bytearray(size)
    for byte, bits in filled.collect():  # the filter itself, MOST_BITS at most
        content[byte] = bits
    return Filter(bytes(content), hashes, level)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell ``listed`` keys from all others of ``universe``; both have a column ``key``."""
    inside, outside = listed.distinct(), universe.join(listed, "key", "left_anti").distinct()
    n_inside, n_outside = inside.count(), outside.count()
    cascade: list[Filter] = []
    while n_inside:
        # The first filter does most of the work; later ones halve what is left.
        rate = 0.5 if cascade else min(0.5, max(n_inside / max(1, n_outside), 1e-6) * math.sqrt(0.5))
        level = _filter(inside, n_inside, rate, len(cascade))
        cascade.append(level)
        outside = outside.where(level.passes(F.col("key")))
        inside, outside, n_inside, n_outside = outside, inside, outside.count(), n_inside
    return cascade


def is_listed(key: Column, cascade: Sequence[Filter]) -> Column:
    """Whether the cascade lists ``key``: the first filter that stops it decides."""
    result = F.lit(len(cascade) % 2 == 1)
    for level in reversed(cascade):
        result = F.when(level.passes(key), result).otherwise(F.lit(level.level % 2 == 1))
    return result


def judge_urls(urls: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Apply ``rules`` to every url; the longest rule that fits wins.

    Returns ``id``, ``host``, ``path``, ``rule`` (host and path of the rule that decided, or
    null) and ``blocked``. A url that no rule fits is in neither list and isn't blocked. A
    null url, or one without ``://``, has an empty host and path, which no rule fits. If
    two rules have the same host and path, blocking wins.
    """
    url = F.col(url_col)
    rows = urls.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    lengths = sorted({len(r.path) for r in rules})
    if not rules:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(False).alias("blocked"))
    rows = rows.withColumn("keys", _keys(F.col("host"), F.col("path"), lengths))
    universe = rows.select(F.explode("keys.key").alias("key")).distinct()
    spark = urls.sparkSession
    blocking = {r.host + r.path for r in rules if r.block}
    cascades = [
        build_cascade(spark.createDataFrame([(k,) for k in sorted(keys)], "key string"), universe)
        for keys in (blocking, {r.host + r.path for r in rules} - blocking)
    ]
    listed = F.filter(
        F.transform(
            "keys",
            lambda k: F.struct(k["key"].alias("key"), *[is_listed(k["key"], c).alias(n) for c, n in zip(cascades, "ba")]),
        ),
        lambda k: k["b"] | k["a"],
    )
    first = F.try_element_at("listed", F.lit(1))
    return rows.withColumn("listed", listed).select(
        "id", "host", "path", first["key"].alias("rule"), F.coalesce(first["b"], F.lit(False)).alias("blocked")
    )
