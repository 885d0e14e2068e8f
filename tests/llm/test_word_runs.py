import hashlib
import random

import numpy as np
import pytest

from quarry.llm.word_runs import run_report, stretches, tiles, with_runs, without_repeats


def _runs(w, least=12):
    """All runs by comparing every word with the ones p later, for every p."""
    found = {}
    for p in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(len(w) - p + 1):
            if i == len(w) - p or w[i] != w[i + p]:
                if i + p - start >= max(2 * p, least):
                    found.setdefault((start, i + p - start), p)
                start = i + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def _repetitive(rng, n):
    w = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(n)]
    if n > 1:
        start = rng.randrange(n)
        p = rng.randint(1, 1 + (n - start) // 2)
        end = rng.randint(start, n)
        w[start:end] = [w[start + k % p] for k in range(end - start)]
    return w


def test_stretches_of_many_texts_at_once_match_brute_force():
    rng = random.Random(3)
    texts = [_repetitive(rng, rng.randint(0, 150)) for _ in range(400)]
    offsets = np.cumsum([0, *map(len, texts)])
    codes = np.array([int(x) for w in texts for x in w], np.int32)
    found = stretches(codes, offsets, np.ones(len(texts), int), np.full(len(texts), 1 << 40))
    got = [[] for _ in texts]
    for k, start, end, period in found.T.tolist():
        got[k].append((start, end - start, period))
    assert [sorted(g) for g in got] == [_runs(w) for w in texts]


@pytest.mark.parametrize("n", [0, 1, 96, 97, 500, 5000])
def test_tiles_hold_two_periods_of_every_stretch(n):
    for low in {t[2] for t in tiles(n, 96)}:
        same = [t for t in tiles(n, 96) if t[2] == low]
        assert same[0][0] == 0 and same[-1][1] == n
        longest = max(2 * min(same[0][3], n), 12)
        assert all(a[1] - b[0] >= min(longest - 1, n) for a, b in zip(same, same[1:], strict=False))


def test_runs_of_whole_texts_match_brute_force_however_they_are_tiled(spark, documents, plain):
    rng = random.Random(5)
    texts = [" \t".join(_repetitive(rng, n)) for n in (40, 200, 700, 1500, 3000)] + ["a " * 900, "a b c " * 200 + "d"]
    made = spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)] * 2, "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(made)
    whole, name = with_runs(docs)
    tiled, _ = with_runs(docs, tile_words=96)
    for found in (whole, tiled):
        rows = found.collect()
        assert len(rows) == docs.count()
        for row in rows:
            if row.text is None or len(row.text) < 50_000:
                assert [tuple(run) for run in row[name]] == _runs((row.text or "").split())


def test_collapsed_texts_say_runs_once(spark):
    said = "x a b a b a b a b a b a b a y"
    found, runs = with_runs(spark.createDataFrame([(1, said), (2, " a  b\n"), (3, None)], "doc_id long, text string"))
    assert {r[0]: r[1] for r in found.select("doc_id", without_repeats("text", runs)).collect()} == {1: "x a b y", 2: "a b", 3: ""}


def test_report_describes_the_longest_run(spark, documents):
    said = "a b " * 6 + "x " + "c " * 12 + "c"
    docs = spark.createDataFrame([(1, said, 0), (2, None, 0), (None, "", 0)], "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in run_report(docs).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    lines = hashlib.sha256(b"0,12,2\n13,13,1\n").hexdigest()
    assert tuple(got[1]) == (1, 2, 13, 13, 1, 13000, lines, hashlib.sha256(b"a b x c").hexdigest())
    assert tuple(got[2]) == (2, 0, None, None, None, None, empty, empty) and tuple(got[None])[1:] == tuple(got[2])[1:]
    assert run_report(documents).count() == documents.count() and run_report(documents.limit(0)).count() == 0
    assert with_runs(docs)[1] == "runs_"
