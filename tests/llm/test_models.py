import math
import os
from itertools import product

import numpy as np
import pytest

from quarry.llm import labelled, lattice_lm, quality, toxicity
from quarry.llm.lattice_lm import Pieces, score_corpus, word_scores

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _pieces(weights):
    h = np.array([lattice_lm._hash(p) for p in weights], np.uint64)
    order = np.argsort(h)
    return Pieces(h[order], np.log(np.array(list(weights.values())))[order]), [list(weights)[k] for k in order]


def test_word_scores_add_up_all_segmentations():
    weights = {b" ": 0.2, b" a": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.2, b"ba": 0.05, b"aba": 0.15}
    pieces, order = _pieces(weights)

    def split(text):
        if not text:
            yield ()
        for p in weights:
            if text.startswith(p):
                yield from ((p, *rest) for rest in split(text[len(p) :]))

    for word in (b"a", b"ab", b"abab", b"babaab"):
        ways = [(math.prod(weights[p] for p in way), way) for way in split(b" " + word)]
        total = sum(p for p, _ in ways)
        assert word_scores([word], pieces)[0] == pytest.approx(math.log(total))
        expected = word_scores([word], pieces, np.array([3.0]))
        want = [3 * sum(p * way.count(piece) for p, way in ways) / total for piece in order]
        assert expected == pytest.approx(want)


def test_long_words_are_scored_across_their_whole_length():
    weights = {b" ": 0.2, b"a": 0.2, b"b": 0.1, b"ab": 0.2, b"ba": 0.1, b"abababab": 0.2}
    pieces, order = _pieces(weights)
    text = b" " + b"ab" * 60
    ways = [1.0]
    for end in range(1, len(text) + 1):
        ways.append(sum(p * ways[end - len(w)] for w, p in weights.items() if text[:end].endswith(w)))
    assert word_scores([b"a", text[1:]], pieces)[1] == pytest.approx(math.log(ways[-1]))
    expected = word_scores([text[1:]], pieces, np.array([3.0]))
    assert sum(n * len(w) for n, w in zip(expected, order, strict=True)) == pytest.approx(3 * len(text))


def test_vocabulary_keeps_its_long_pieces():
    pieces = lattice_lm.read_vocabulary(VOCABULARY)
    assert pieces.longest > 16


def test_probabilities_of_words_stay_within_one():
    pieces, _ = _pieces({b" ": 0.2, b"a": 0.3, b"b": 0.2, b"ab": 0.2, b"bb": 0.1})
    words = [bytes(w) for n in range(12) for w in product(b"ab", repeat=n)]
    assert 0.8 < np.exp(word_scores(words, pieces)).sum() <= 1


def test_corpus_scores_match_counts(spark, documents, plain, monkeypatch):
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", 5)  # all other words take the joined path
    rows = score_corpus(documents.where("doc_id is not null"), VOCABULARY).collect()
    lower = {i: (t or "").encode().lower().split() for i, t in plain if i is not None}
    counts, ends = {}, 0
    for r in rows:
        if not r.held_out:
            ends += 1
            for w in lower[r.id]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values()) + ends
    share = math.log10(total + 0.1 * (len(counts) + 2))
    for r in rows:
        seen = [counts.get(w, 0) for w in lower[r.id]] + [ends]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(seen), sum(n > 0 for n in seen), total)
        assert r.base_score == pytest.approx(sum(math.log10(n + 0.1) - share for n in seen))
        assert -math.inf < r.score < 0
    assert len({r.id for r in rows}) == len(lower)
    assert score_corpus(documents.limit(0), VOCABULARY).collect() == []


def test_scores_of_texts_match_brute_force(spark, monkeypatch):
    weights = {b" ": 0.2, b" a": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.2, b"ba": 0.05, b"aba": 0.15}
    monkeypatch.setattr(lattice_lm, "read_vocabulary", lambda path: _pieces(weights)[0])
    monkeypatch.setattr(lattice_lm, "ROUNDS", 0)  # keep the given scores
    monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", 2)
    texts = {k: " ".join("ab" * (j % 3) + "a" for j in range(k % 7)) for k in range(40)}

    def ways(text):
        return 1.0 if not text else sum(w * ways(text[len(p) :]) for p, w in weights.items() if text.startswith(p))

    rows = score_corpus(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), VOCABULARY).collect()
    trained = [texts[r.id].split() for r in rows if not r.held_out]
    end = len(trained) / (len(trained) + sum(map(len, trained)))
    for r in rows:
        want = math.log10(end) + sum(math.log10((1 - end) * ways(b" " + w.encode())) for w in texts[r.id].split())
        assert r.score == pytest.approx(want)
    assert len(rows) == 40 and any(r.held_out for r in rows)


def test_frequent_words_are_bounded(spark, monkeypatch):
    counts = spark.createDataFrame([(k, str(k), 1 + 500 // (k + 1)) for k in range(900)], "hash long, word string, n long")
    for most in (0, 1, 30, 5000):
        monkeypatch.setattr(lattice_lm, "FREQUENT_WORDS", most)
        got = [r.n for r in lattice_lm.frequent_words(counts).collect()]
        assert len(got) <= most and (most < 30 or len(got) > most // 2 or len(got) == 900)
        assert sorted(got, reverse=True) == sorted((1 + 500 // (k + 1) for k in range(900)), reverse=True)[: len(got)]


#: Made up for the test: harmless sentences, some with an invented insult.
CALM = ["the %s meadow lies by the quiet river %d", "we walk home from the %s market at noon %d"]
COLOURS = ["green", "silver", "yellow", "purple", "white"]


def _examples(n, seed):
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for k in range(n):
        text = " ".join(CALM[j % 2] % (COLOURS[rng.integers(5)], rng.integers(999)) for j in range(rng.integers(1, 9)))
        labels.append(int(k % 4 == 0))
        texts.append((text + (" you grobblenacker" if k % 4 == 0 else "")).encode())
    return texts, labels


def test_toxicity_catches_misspellings():
    model = toxicity.train(*_examples(400, 1))
    texts, labels = _examples(200, 2)
    scores = np.array([toxicity.score(t, *model) for t in texts])
    assert ((scores >= 0.5) == np.array(labels)).mean() > 0.97
    assert toxicity.score(b"the green meadow, you grobblenaker", *model) > 0.5 > toxicity.score(b"the green meadow", *model)
    assert 0 <= toxicity.score(b"", *model) <= 1


def test_toxicity_learns_insults_that_few_texts_have():
    texts = [text for k in range(4) for text, label in zip(*_examples(600, 10 + k), strict=True) if not label]
    insults = [b"grobblenacker", b"snivelwort", b"dunderquack", b"muckfizzle"]  # made up for the test
    labels = [int(k % 25 == 0) for k in range(len(texts))]
    texts = [t + b" " + insults[k // 25 % 4] if k % 25 == 0 else t for k, t in enumerate(texts)]
    model = toxicity.train(texts, labels)
    for insult in insults:
        assert toxicity.score(b"the green meadow " + insult, *model) > 0.5
    assert toxicity.score(b"the green meadow", *model) < 0.5


def test_quality_tells_prose_from_junk():
    good, _ = _examples(200, 3)
    bad = [b"$$$ ".join(t.split()).upper() + b" !!!" for t in _examples(200, 4)[0]]
    texts, labels = [x for pair in zip(good, bad, strict=True) for x in pair], [1, 0] * 200
    order = np.random.default_rng(0).permutation(400)
    model = quality.train([texts[k] for k in order], [labels[k] for k in order])
    fresh = _examples(50, 5)[0]
    assert np.mean([quality.score(t, *model) > 0.5 for t in fresh]) > 0.95
    assert np.mean([quality.score(b"$$$ ".join(t.split()).upper(), *model) < 0.5 for t in fresh]) > 0.95
    assert 0 <= quality.score(b"", *model) <= 1


def test_scores_keep_rows_and_use_no_held_out_label(spark, documents):
    labels = spark.createDataFrame([(k, k % 2) for k in range(14)] + [(None, 1), (50, None)], "doc_id long, toxic int")
    texts, known = labelled.sample(documents, labels, "toxic", 100, 5)
    held = documents.where(labelled.held_out("doc_id", 5)).count()
    assert len(texts) == len(known) == 14 - held
    scored = labelled.with_scores(documents, toxicity.train, toxicity.score, (texts, known), "score")
    assert scored.columns == [*documents.columns, "score"] and scored.count() == documents.count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    alone = labelled.with_scores(documents, toxicity.train, toxicity.score, ([], []), "score")
    assert alone.where("score = 0.5").count() == documents.count()
