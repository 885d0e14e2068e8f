"""Phrase collocations: word sequences that occur far more often than their parts would suggest.

A phrase counts only if it is frequent, but most word sequences are rare, and counting them
all exactly would hold far more of them in memory than are ever needed. So sequences are
hashed to partitions, and each partition keeps a Misra-Gries summary with more counters than
its number of occurrences divided by the threshold. Summaries of parts of the corpus merge
without losing that guarantee: every frequent sequence survives, with few others beside it.
A second pass counts the survivors exactly, word for word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import bound_batches, steps, stored, utf8
from quarry.llm.words import Words, mix, words

#: Separators of words, and those that also end a piece that phrases don't cross.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[ord("A") : ord("Z") + 1] += 32
_LETTERS[list(b" \t" + PIECE_ENDS)] = 0
_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True

#: Words of the longest phrase; counters of a summary; distinct sequences that a task gathers
#: before it passes them on; bits and probes of the Bloom filter that spares the second pass
#: rare sequences; bytes of text whose sequences are looked at together.
LONGEST, COUNTERS, GATHERED, FILTER_BITS, PROBES, STEP_BYTES = 4, 1 << 19, 1 << 20, 1 << 26, 3, 1 << 20


class Summary:
    """A Misra-Gries summary: the heavy keys of a stream of counted ones.

    A key's true count is at least its counter and at most ``error`` more. The error stays
    under ``threshold``, so a key that has no counter is rarer than that.
    """

    def __init__(self, threshold: int, counters: int = COUNTERS):
        self.threshold, self.counters, self.error = threshold, counters, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Count further keys; another summary's counters are merged the same way."""
        self._waiting.append((keys, counts.astype(np.int64)))
        self._held += len(keys)
        if self._held >= self.counters:
            self._merge()

    def _merge(self) -> None:
        parts = [(self.keys, self.counts), *self._waiting]
        self.keys, self.counts = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        self._waiting, self._held = [], 0
        if len(self.keys) > self.counters:
            at = len(self.keys) - self.counters - 1
            less = int(np.partition(self.counts, at)[at])
            # If the partition got more than its share, it keeps more counters instead of a greater error.
            less = min(less, self.threshold - 1 - self.error)
            keep = self.counts > less
            self.keys, self.counts, self.error = self.keys[keep], self.counts[keep] - less, self.error + less

    def survivors(self) -> np.ndarray:
        """The keys that may have reached the threshold."""
        self._merge()
        return self.keys[self.counts + self.error >= self.threshold]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


@cache
def _seed(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest())


def sequences(texts: list[bytes], languages: list[str]) -> tuple[Words, list[tuple[np.ndarray, np.ndarray]]]:
    """The words of all texts and, for 1 to ``LONGEST`` words, where sequences start and their hashes.

    Sequences lie within pieces, and those of different languages have different hashes.
    """
    found = words(texts, _LETTERS)
    ends = np.cumsum(_ENDS[np.frombuffer(found.buffer, np.uint8)], dtype=np.int64)[found.starts]  # texts end pieces too
    seeds = np.fromiter(map(_seed, languages), np.uint64, len(languages))
    sums = np.repeat(seeds, np.diff(found.offsets))
    out = []
    for n in range(1, LONGEST + 1):
        size = max(0, len(found.hashes) - n + 1)
        sums = mix(sums[:size] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[n - 1 :])
        at = np.flatnonzero(ends[:size] == ends[n - 1 :])
        out.append((at, sums[at]))
    return found, out


def parted(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The partition of each sequence, and its key there: 32 other bits of its hash."""
    return (hashes >> np.uint64(32)) % np.uint64(parts), hashes.astype(np.uint32)


def filter_bits(part: np.ndarray, key: np.ndarray) -> Iterator[np.ndarray]:
    """The places in the filter of each partition's key, one array per probe."""
    h = (part.astype(np.uint64) << np.uint64(32)) | key
    for _ in range(PROBES):
        h = mix(h + np.uint64(1))
        yield (h & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def may_be_frequent(table: np.ndarray, hashes: np.ndarray, parts: int) -> np.ndarray:
    """The places of the sequences that the filter lets through."""
    left = np.arange(len(hashes))
    for probe in range(PROBES):
        bits = next(islice(filter_bits(*parted(hashes[left], parts)), probe, None))
        left = left[(table[bits >> 6] >> (bits & 63)) & 1 == 1]
    return left


def frequent_sequences(docs: DataFrame, threshold: int, parts: int, counters: int = COUNTERS) -> DataFrame:
    """The filter bits of every word sequence of ``docs(lang, text)`` that occurs ``threshold`` times.

    A row is a ``cell`` of 64 bits, so there are at most as many as the filter has. Each task counts its own sequences and sends each partition the result in one row; the
    partition's summary takes them in one by one.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in steps(batches, size=STEP_BYTES):
            _, found = sequences(utf8(batch.column(1)), batch.column(0).to_pylist())
            new = np.concatenate([hashes for _, hashes in found])
            held, counts = summed(np.concatenate((held, new)), np.concatenate((counts, np.ones(len(new), np.int64))))
            if len(held) >= GATHERED:
                yield send(held, counts)
                held, counts = held[:0], counts[:0]
        if len(held):
            yield send(held, counts)

    def send(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part, key = parted(hashes, parts)
        order = np.lexsort((key, part))
        part, key, counts = part[order], key[order], counts[order].astype(np.int32)
        named, first = np.unique(part, return_index=True)
        bounds = pa.array(np.append(first, len(part)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (key.view(np.int32), counts)]
        return pa.RecordBatch.from_arrays([pa.array(named.astype(np.int64)), *lists], ["part", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, None
        for batch in steps(batches, 1):
            if batch.column(0)[0].as_py() != part:
                if summary:
                    yield survivors(part, summary)
                part, summary = batch.column(0)[0].as_py(), Summary(threshold, counters)
            keys, counts = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            summary.add(keys.view(np.uint32), counts)
        if summary:
            yield survivors(part, summary)

    def survivors(part: int, summary: Summary) -> pa.RecordBatch:
        bits = np.concatenate(list(filter_bits(np.full(1, part), summary.survivors())))
        return pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array((bits & 63).astype(np.int32))], ["cell", "bit"])

    sent = docs.mapInArrow(gather, "part long, keys array<int>, counts array<int>")
    dealt = sent.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part")
    found = dealt.mapInArrow(summarise, "cell long, bit int")
    return found.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))




class Tally:
    """Exact counts of sequences, each with its language and words."""

    def __init__(self):
        self.keys, self.counts, self.index = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.spelled: list[tuple[str, bytes, int]] = []
        self.total: dict[str, int] = {}

    def add(self, keys: np.ndarray, spell) -> None:
        """Count ``keys``; ``spell`` says what the sequence at a place among them is, if it is new."""
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        self.counts[at[known]] += counts[known]
        index = len(self.spelled) + np.arange(len(keys) - known.sum())
        self.spelled.extend(spell(k) for k in first[~known].tolist())
        for name, new in (("counts", counts[~known]), ("index", index), ("keys", keys[~known])):
            setattr(self, name, np.insert(getattr(self, name), at[~known], new))

    def batch(self, parts: int) -> pa.RecordBatch:
        """A row per partition with lists of its sequences.

        An entry without a phrase counts all words of its language.
        """
        rows = [*self.spelled, *((language, None, 0) for language in self.total)]
        part, counts = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        part[self.index], counts[self.index] = parted(self.keys, parts)[0], self.counts
        counts[len(self.spelled) :] = list(self.total.values())
        order = np.argsort(part, kind="stable")
        lang, phrase, size = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(size, pa.int32()), pa.array(counts)]
        named, first = np.unique(part[order], return_index=True)
        bounds = pa.array(np.append(first, len(rows)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, column.take(pa.array(order))) for column in columns]
        return pa.RecordBatch.from_arrays([pa.array(named), *lists], ["part", *COUNTED])


#: A language, a phrase, its words and its count.
COUNTED = ("lang", "phrase", "n_words", "f")


def added_up(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """The sums of a partition's counts, of sequences that reach ``threshold``.

    No more different ones are held than the filter lets through, and those not added up yet.
    """
    waiting: list[pa.Table] = []

    def total() -> pa.Table:
        table = pa.concat_tables(waiting).group_by(list(COUNTED[:3])).aggregate([("f", "sum")])
        return table.rename_columns({"f_sum": "f"}).select(list(COUNTED))

    for batch in steps(batches, 1):
        waiting.append(pa.table([batch.column(k + 1).flatten() for k in range(4)], names=list(COUNTED)))
        if sum(map(len, waiting[1:])) > max(GATHERED, len(waiting[0])):
            waiting = [total()]
    if waiting:
        done = total()
        enough = pc.or_(pc.greater_equal(done.column("f"), threshold), pc.is_null(done.column("phrase")))
        yield from done.filter(enough).combine_chunks().to_batches()


def phrase_counts(docs: DataFrame, threshold: int, parts: int, counters: int = COUNTERS) -> DataFrame:
    """Exact counts ``(lang, phrase, n_words, f)`` of all sequences that occur ``threshold`` times.

    ``docs`` has the columns ``lang`` and ``text``. The row of each language without a phrase
    counts all its words.
    """
    cells = frequent_sequences(docs, threshold, parts, counters).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, table = Tally(), shared.value
        for batch in steps(batches, size=STEP_BYTES):
            languages = batch.column(0).to_pylist()
            found, all_sequences = sequences(utf8(batch.column(1)), languages)
            for n, (at, hashes) in enumerate(all_sequences, 1):
                frequent = may_be_frequent(table, hashes, parts)
                at, hashes = at[frequent], hashes[frequent]
                texts = np.searchsorted(found.offsets, at, "right") - 1

                def spell(k: int, n=n, at=at, texts=texts) -> tuple[str, bytes, int]:
                    phrase = found.buffer[found.starts[at[k]] : found.ends[at[k] + n - 1]]
                    return languages[texts[k]], b" ".join(phrase.lower().split()), n

                tally.add(hashes, spell)
            for language, words_there in zip(languages, np.diff(found.offsets).tolist(), strict=True):
                tally.total[language] = tally.total.get(language, 0) + words_there
            if len(tally.keys) >= GATHERED // 2:
                yield tally.batch(parts)
                tally = Tally()
        yield tally.batch(parts)

    lists = "part long, lang array<string>, phrase array<string>, n_words array<int>, f array<long>"
    dealt = docs.mapInArrow(count, lists).repartitionById(parts, F.col("part").cast("int"))
    counted = dealt.mapInArrow(lambda batches: added_up(batches, threshold), "lang string, phrase string, n_words int, f long")
    counted = stored(counted, "phrase_counts")
    shared.destroy()
    return counted


def collocations(
    docs: DataFrame,
    threshold: int = 30,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """The strongest phrases of two to four words of each language.

    Words are separated by spaces, tabs and punctuation, with A-Z lower-cased; phrases don't
    cross punctuation or line ends. A phrase that occurs ``threshold`` times scores
    ``2000000 * a / (l + r)``, rounded down, where ``a`` counts it, and ``l`` and ``r`` the two
    parts it can be cut into; the cut with the lowest score counts, of equal ones the first.
    A phrase of which 80% stand inside the same longer one is left out.

    Returns the first ``top`` of each language by score, count and wording: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    Null texts have no words; a null language is ``und``. Repeated rows count each time.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    rows = rows.where("text is not null")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    # A word takes two bytes at least, and begins at most LONGEST sequences.
    parts = LONGEST * size // 2 // (threshold * counters) + 1
    counts = phrase_counts(rows, threshold, parts, counters)
    totals = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    known = counts.where("phrase is not null").select("lang", "phrase", "n_words", "f")
    phrases = known.where("n_words > 1").withColumnRenamed("f", "a")

    cut = F.explode(F.expr("sequence(1, n_words - 1)"))
    cuts = phrases.withColumn("cut", cut).select(
        "*",
        F.expr("substring_index(phrase, ' ', cut)").alias("first_part"),
        F.expr("substring_index(phrase, ' ', cut - n_words)").alias("second_part"),
    )
    first = known.select("lang", F.col("phrase").alias("first_part"), F.col("f").alias("l"))
    second = known.select("lang", F.col("phrase").alias("second_part"), F.col("f").alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    cuts = cuts.join(first, ["lang", "first_part"]).join(second, ["lang", "second_part"]).withColumn("score", score)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    inner = F.expr("""
        flatten(transform(sequence(2, n_words - 1), size ->
            transform(sequence(1, n_words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    longer = phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    scored = scored.join(longer, ["lang", "phrase"], "left").where("within is null or 100 * within < 80 * a")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = scored.select("lang", "phrase", "a", "lowest.*").withColumn("rank", F.row_number().over(best))
    ranked = scored.where(F.col("rank") <= top).join(F.broadcast(totals), "lang")  # a row per language
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
