"""Language-model scores of texts from the lattice of all their subword segmentations.

The pieces and their first scores come from an existing tokenizer's vocabulary. Spark counts
the corpus's words, and the pieces' scores are fitted to them. A word's probability, whether
the corpus has it or not, is the sum over every way to write it in pieces, which a forward
recursion in log space adds up. A text's is the product over its words and the end. Single
bytes are pieces too, so every text has a probability, and the probabilities of all texts add
up to 1 at most.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labelled import held_out
from quarry.llm.staging import steps, stored, utf8
from quarry.llm.words import SPACED, Words, mix, words

#: At most so many frequent words have their figures at hand in every task; the others' are joined.
FREQUENT_WORDS = 1 << 18
#: Rounds in which piece probabilities are fitted.
ROUNDS = 2
#: Bytes up to which equally long words are scored together; longer words are scored one by one.
TOGETHER = 48
#: Words that one step of the recursion handles.
_STEP = 50_000
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclasses.dataclass
class Pieces:
    """A vocabulary as sorted hashes of byte strings, their log probabilities, and the most bytes of one."""

    hashes: np.ndarray
    scores: np.ndarray
    longest: int = 16

    def __post_init__(self):
        self.present = np.zeros(1 << 20, bool)
        self.present[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``h`` are pieces, and their places in the vocabulary."""
        maybe = np.flatnonzero(self.present[(h >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.hashes, h[maybe]), len(self.hashes) - 1)
        hit = self.hashes[at] == h[maybe]
        return maybe[hit], at[hit]


def read_vocabulary(path: str) -> Pieces:
    """The pieces of a SentencePiece model file, A-Z lower-cased, with all single bytes.

    Pieces that become equal are one. Scores that are no log probabilities but ranks, as in
    merge-based vocabularies, are taken for ranks of a Zipf distribution.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weight: dict[bytes, float] = {bytes([b]): 1e-6 for b in range(256)}
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k).replace("▁", " ").encode().lower()
        plain = not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))
        # A word starts with its only space, and nothing else holds one.
        if plain and piece and b" " not in piece[1:]:
            score = model.get_score(k)
            weight[piece] = weight.get(piece, 0.0) + (math.exp(score) if -30 < score < 0 else 1 / (10 + abs(score)))
    h = np.array([_hash(piece) for piece in weight], np.uint64)
    order = np.argsort(h)
    total = sum(weight.values())
    return Pieces(h[order], np.log(np.fromiter(weight.values(), float) / total)[order], max(map(len, weight)))


def _hash(piece: bytes) -> int:
    h = np.zeros(1, np.uint64)
    for byte in piece:
        h = h * _BASE + _VALUES[byte]
    return int(mix(h)[0])


def word_scores(spelled: Sequence[bytes], pieces: Pieces, counts: np.ndarray | None = None):
    """Each word's log probability, summed over its segmentations.

    With ``counts``, returns instead how often each piece is expected in so many copies of
    the words, by its share of their probability (a forward and a backward recursion).
    """
    texts = [b" " + word for word in spelled]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    total, expected = np.zeros(len(spelled)), np.zeros(len(pieces.hashes))
    for k in np.flatnonzero(sizes > TOGETHER):
        total[k] = _score_long(texts[k], pieces, None if counts is None else counts[k], expected)
    for size in np.unique(sizes[sizes <= TOGETHER]):
        rows = np.flatnonzero(sizes == size)
        for some in np.array_split(rows, -(-len(rows) // _STEP)):
            letters = np.frombuffer(b"".join([texts[r] for r in some]), np.uint8).reshape(-1, size)
            forward, arcs = _forward(letters, pieces)
            total[some] = forward[size]
            if counts is not None:
                _expect(forward, arcs, pieces, counts[some], expected)
    return total if counts is None else expected


def _forward(letters: np.ndarray, pieces: Pieces):
    """Log probabilities of all prefixes of equally long words, and the pieces found on the way."""
    values = _VALUES[letters.T]  # a row per place
    size, n = values.shape
    forward = np.full((size + 1, n), -np.inf)
    forward[0] = 0
    arcs = []
    for start in range(size):
        h = np.zeros(n, np.uint64)
        for end in range(start + 1, min(size, start + pieces.longest) + 1):
            h = h * _BASE + values[end - 1]
            row, piece = pieces.find(mix(h))
            if len(row):
                forward[end, row] = np.logaddexp(forward[end, row], forward[start, row] + pieces.scores[piece])
                arcs.append((start, end, row, piece))
    return forward, arcs


def _expect(forward: np.ndarray, arcs: list, pieces: Pieces, counts: np.ndarray, expected: np.ndarray) -> None:
    backward = np.full(forward.shape, -np.inf)
    backward[-1] = 0
    for start, end, row, piece in reversed(arcs):
        after = pieces.scores[piece] + backward[end, row]
        share = np.exp(forward[start, row] + after - forward[-1, row])
        expected += np.bincount(piece, share * counts[row], len(expected))
        backward[start, row] = np.logaddexp(backward[start, row], after)


def _score_long(text: bytes, pieces: Pieces, count: float | None, expected: np.ndarray) -> float:
    """The log probability of one word; with ``count``, adds to ``expected`` as ``_expect`` does.

    The pieces at all places are looked up at once, so that only the sums go byte by byte.
    """
    values = _VALUES[np.frombuffer(text, np.uint8)]
    h, found = np.zeros(len(text), np.uint64), []
    for size in range(1, min(len(text), pieces.longest) + 1):
        h = h[: len(text) - size + 1] * _BASE + values[size - 1 :]
        at, piece = pieces.find(mix(h))
        found.append((at, at + size, piece))
    start, end, piece = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(end, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    scores = pieces.scores[piece]
    arcs = list(zip(start.tolist(), end.tolist(), scores.tolist(), strict=True))
    forward = [0.0] + [-math.inf] * len(text)
    for a, b, score in arcs:
        forward[b] = _log_add(forward[b], forward[a] + score)
    if count is not None:
        backward = [-math.inf] * len(text) + [0.0]
        for a, b, score in reversed(arcs):
            backward[a] = _log_add(backward[a], backward[b] + score)
        share = np.exp(np.array(forward)[start] + scores + np.array(backward)[end] - forward[-1])
        expected += np.bincount(piece, share * count, len(expected))
    return forward[-1]


def _log_add(a: float, b: float) -> float:
    low, high = (a, b) if a < b else (b, a)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


def score_corpus(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", folds: int = 10
) -> DataFrame:
    """Score every text with a subword-lattice model fitted to the texts that aren't held out.

    Words are runs of anything but white space, with A-Z lower-cased; each text ends with an
    end token. A row is held out if the CRC-32 of its id, as text, is divisible by
    ``folds``. Returns per row of ``docs``: ``id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    word frequencies with 0.1 added to each count) and ``score`` (log10 probability under
    the lattice model). Null and empty texts consist of the end alone. A row with a null id
    is trained on. Without words in training, the vocabulary's own scores are used.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out(id_col, folds).alias("held_out"))
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, 5000):
            found = words(utf8(batch.column(0)), SPACED)
            h, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            spelled = [found.spelled(k) for k in first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(h.view(np.int64)), pa.array(spelled, pa.binary()), pa.array(n)], ["hash", "word", "n"]
            )

    training = rows.where("not held_out")
    counts = training.select("text").mapInArrow(count, "hash long, word binary, n long")
    counts = stored(counts.groupBy("hash", "word").agg(F.sum("n").alias("n")), "words")
    ends = training.count()
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens = total + ends
    pieces = fit(read_vocabulary(vocabulary), counts) if total else read_vocabulary(vocabulary)
    # Each token is either the end or a word, which is then spelled out.
    end_share = ends / train_tokens if total else 0.5

    top = frequent_words(counts).toArrow()
    hashes = top.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = hashes[order]
    base = np.log10(top.column("n").to_numpy()[order] + 0.1)
    spelled = top.column("word").to_pylist()
    lattice = word_scores([spelled[k] for k in order], pieces)
    top = spelled = None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            yield _score_step(batch, frequent, base, lattice, pieces)

    schema = (
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double, "
        "rare array<struct<hash: bigint, times: bigint>>"
    )
    scored = rows.select("id", "text", "held_out").mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.inline("rare"))
    # For the base score a rare word counted as unseen; add what its count makes of it.
    seen = (
        rare.join(counts.select("hash", "n"), "hash")
        .groupBy("row")
        .agg(
            F.sum("times").alias("more_known"),
            F.sum(F.col("times") * (F.log10(F.col("n") + 0.1) + 1)).alias("more_base"),
        )
    )
    share = math.log10(train_tokens + 0.1 * (distinct + (ends > 0) + 1))
    end_base = math.log10(ends + 0.1)
    word = math.log10(1 - end_share)
    return scored.join(seen, "row", "left").select(
        "id",
        "held_out",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + end_base - (F.col("n_tokens") + 1) * share).alias("base_score"),
        (F.col("score") + F.col("n_tokens") * word + math.log10(end_share)).alias("score"),
    )


def _score_step(batch: pa.RecordBatch, frequent, base, lattice, pieces: Pieces) -> pa.RecordBatch:
    """Scores of some texts; words that aren't frequent count as unseen for now and are listed."""
    found: Words = words(utf8(batch.column(1)), SPACED)
    n = np.diff(found.offsets)
    doc = np.repeat(np.arange(len(n)), n)
    at = np.minimum(np.searchsorted(frequent, found.hashes), max(0, len(frequent) - 1))
    known = frequent[at] == found.hashes if len(frequent) else np.zeros(len(at), bool)
    rare, first, again = np.unique(found.hashes[~known], return_index=True, return_inverse=True)
    spelled = [found.spelled(k) for k in np.flatnonzero(~known)[first]]
    logs = np.empty(len(known))
    logs[known] = lattice[at[known]]
    logs[~known] = word_scores(spelled, pieces)[again]
    bases = np.full(len(known), -1.0)  # log10 of 0.1
    bases[known] = base[at[known]]
    pairs, times = np.unique(doc[~known] * len(rare) + again, return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(n) + 1) * len(rare)).astype(np.int32)
    which = pairs % max(1, len(rare))
    listed = pa.StructArray.from_arrays(
        [pa.array(rare[which].view(np.int64)), pa.array(times.astype(np.int64))], ["hash", "times"]
    )
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0),
            batch.column(2),
            pa.array(n.astype(np.int64)),
            pa.array(np.bincount(doc[known], minlength=len(n)).astype(np.int64)),
            pa.array(np.bincount(doc, bases, len(n))),
            pa.array(np.bincount(doc, logs, len(n)) / math.log(10)),
            pa.ListArray.from_arrays(pa.array(ends), listed),
        ],
        ["id", "held_out", "n_tokens", "n_known", "base", "score", "rare"],
    )


def frequent_words(counts: DataFrame) -> DataFrame:
    """The rows of ``counts`` from some ``n`` on, at most ``FREQUENT_WORDS``.

    The least ``n`` follows from how many words have which order of magnitude, so nothing is sorted.
    """
    size = F.floor(16 * F.log2("n"))
    room, least = FREQUENT_WORDS, None
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        room -= row.words
        if room < 0:
            break
        least = row.size
    return counts.where(size >= least) if least is not None else counts.limit(0)


def fit(pieces: Pieces, counts: DataFrame) -> Pieces:
    """Fit the pieces' probabilities to the words of ``counts`` by expectation maximisation."""
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(len(pieces.hashes))
            for batch in steps(batches, _STEP):
                expected += word_scores(batch.column(0).to_pylist(), pieces, batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(expected))), pa.array(expected)], ["piece", "n"])

        summed = counts.select("word", "n").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n"))
        n = np.full(len(pieces.hashes), 0.01)
        for piece, times in summed.collect():  # a row per piece of the vocabulary
            n[piece] += times
        pieces = Pieces(pieces.hashes, np.log(n / n.sum()), pieces.longest)
    return pieces
