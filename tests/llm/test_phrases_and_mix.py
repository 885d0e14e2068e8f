import re
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import mixing, phrase_index
from quarry.llm.phrase_index import find_phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("part_bytes", [phrase_index.PART_BYTES, 60])  # few bytes look items up part by part
def test_phrases_match_a_plain_search(spark, documents, plain, monkeypatch, part_bytes):
    monkeypatch.setattr(phrase_index, "PART_BYTES", part_bytes)
    items = [
        (1, "speaks of matter 7 and of nothing else at all line 2 speaks"),
        (2, "SAME, text"),
        (10, "naïve 漢字"),
        (3, None),
        (4, "..."),
        (None, "text here"),
        (2, "own ending"),
    ]
    windows = defaultdict(set)
    for item, text in items:
        w = _words(text)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows[tuple(w[k : k + 10])].add(item)
    want = []
    for doc_id, text in plain:
        w, hits, found = _words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hits.update(range(k, k + len(window)))
                    found |= owners
        want.append((doc_id, len(w), sorted(hits), sorted(str(x) for x in found if x is not None)))
    rows = find_phrases(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted([(r.id, r.n_words, r.hits, r["items"]) for r in rows], key=str) == sorted(want, key=str)
    assert all(set(r["items"]) <= set(r.near_items) for r in rows)


def test_near_matches_take_any_order_within_reach(spark):
    docs = spark.createDataFrame([(1, "red x x green x blue"), (2, "red" + " x" * 30 + " green blue")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "blue green red")], "item_id long, text string")
    got = {r.id: (r["items"], r.near_items) for r in find_phrases(docs, items).collect()}
    assert got == {1: ([], ["5"]), 2: ([], [])}
    nothing = find_phrases(docs, items.limit(0)).collect()
    assert sorted(r.n_words for r in nothing) == [6, 33] and not any(r.hits for r in nothing)


def test_targets_stop_at_three_times_a_source():
    assert mixing.targets([("a", 600), ("b", 600), ("c", 600)]) == [300, 600, 900]
    assert mixing.targets([("a", 1000), ("b", 500), ("c", 10)]) == pytest.approx([1480 / 3, 2960 / 3, 30])
    assert mixing.targets([]) == [] and mixing.targets([(None, 0)]) == [0]


@pytest.mark.parametrize("blocks", [1, 2, 5, 64, 1000])
def test_permutations_use_each_block_once_per_turn(blocks):
    turns = mixing.permuted(np.arange(3 * blocks), blocks, seed=4).reshape(3, blocks)
    assert all(sorted(t) == list(range(blocks)) for t in turns.tolist())


def test_mix_meets_targets_and_spells_out_its_spans(spark):
    rows = [(k, " ".join(f"d{k}w{j}" for j in range(k % 90)), ("a", "b", None)[k % 3]) for k in range(900)]
    rows += [(1000, None, "a"), (1001, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, spans = mixing.mix_sources(docs, block_words=16)
    spans = spans.collect()
    taken, per_word = defaultdict(int), defaultdict(int)
    for s in spans:
        taken[s.id] += s.n_words
        for k in range(s.first_word, s.first_word + s.n_words):
            per_word[s.id, k] += 1
    assert max(per_word.values()) <= 3
    by_source = defaultdict(lambda: [0, 0])
    for r in sized.collect():
        by_source[r.source][0] += taken[r.id]
        by_source[r.source][1] = r.target
    assert all(abs(t - target) <= 0.03 * target for t, target in by_source.values())

    texts = {i: t for i, t, _ in rows}
    slots = defaultdict(list)
    for s in spans:
        slots[s.shard, s.slot].append((s.id, s.first_word, s.n_words))
    want = {k: " ".join(w for i, at, n in sorted(v) for w in texts[i].split()[at : at + n]) for k, v in slots.items()}
    mixed = mixing.mixed_texts(docs, mixing.mix_sources(docs, block_words=16)[1]).collect()
    assert {(r.shard, r.slot): r.text for r in mixed} == want
    assert all(r.n_words == len(r.text.split()) for r in mixed)


def test_mix_of_nothing(documents):
    sized, spans = mixing.mix_sources(documents.limit(0))
    assert sized.count() == spans.count() == 0
    sized, spans = mixing.mix_sources(documents)
    assert sized.count() == documents.count()


def test_rows_that_repeat_an_id_can_lack_a_text(spark):
    docs = spark.createDataFrame([(1, "a b c " * 50, "s"), (1, None, "s"), (2, "d e " * 50, "s")], "doc_id long, text string, source string")
    mixed = mixing.mixed_texts(docs, mixing.mix_sources(docs, block_words=16)[1]).collect()
    assert mixed and all(set(r.text.split()) <= set("abcde") for r in mixed)
