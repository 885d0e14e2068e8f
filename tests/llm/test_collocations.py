import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import collocations as module
from quarry.llm.collocations import Summary, collocations


def _brute(rows, threshold, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts.update((lang, *w[k : k + n]) for n in range(1, 5) for k in range(len(w) - n + 1))
    out = {}
    frequent = {key: a for key, a in counts.items() if len(key) > 2 and a >= threshold}
    for (lang, *w), a in frequent.items():
        parts = [(counts[(lang, *w[:k])], counts[(lang, *w[k:])]) for k in range(1, len(w))]
        score, _, left, right = min((2_000_000 * a // (lf + r), k, lf, r) for k, (lf, r) in enumerate(parts))
        inside = any(
            100 * b >= 80 * a and any(list(x[k : k + len(w)]) == w for k in range(1, len(x) - len(w) + 1))
            for x, b in frequent.items()
            if len(x) > len(w) + 1 and x[0] == lang
        )
        if not inside:
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    )


def _texts(rng, n):
    # Made-up words; some always come together, some cross punctuation or case.
    for _ in range(n):
        w = []
        while len(w) < rng.randrange(60):
            w += rng.choice([["New", "York"], ["new", "york", "city"], ["ein", "Ärger"], [rng.choice("abcdefgh")], ["rare%d" % rng.randrange(999)]])
        yield rng.choice(["en", "de", None, "und"]), "".join(x + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for x in w)


@pytest.mark.parametrize("counters, gathered", [(module.COUNTERS, module.GATHERED), (200, 500)])
def test_collocations_match_brute_force(spark, documents, monkeypatch, counters, gathered):
    monkeypatch.setattr(module, "GATHERED", gathered)
    rows = [*_texts(random.Random(2), 400), ("en", None), (None, "x. y"), ("en", "new york " * 50)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, threshold=10, top=20, counters=counters).collect())
    assert got == _brute(rows, 10, 20) and len({r[0] for r in got}) == 3


def test_a_summary_keeps_every_frequent_key_and_bounds_its_error():
    rng = np.random.default_rng(1)
    stream = np.concatenate([rng.integers(0, 1 << 32, 60_000), np.repeat(np.arange(40), rng.integers(20, 60, 40))])
    rng.shuffle(stream)
    summary = Summary(30, len(stream) // 30 + 1)
    for part in np.array_split(stream.astype(np.uint32), 50):
        summary.add(part, np.ones(len(part), np.int64))
    kept = set(summary.survivors().tolist())
    frequent = {k for k, n in Counter(stream.tolist()).items() if n >= 30}
    assert frequent <= kept and 0 < summary.error < 30 and len(kept) < 100


def test_nothing_to_find(documents):
    assert collocations(documents.limit(0)).count() == 0 and collocations(documents).count() == len(
        _brute([(r.lang, r.text) for r in documents.collect()], 30, 2000)
    )
