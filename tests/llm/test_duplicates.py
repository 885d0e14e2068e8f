import hashlib
import re
from itertools import combinations

import numpy as np
import pytest

from quarry.llm import set_join
from quarry.llm.components import connected_components
from quarry.llm.exact_dedup import chunks, exact_duplicates
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.set_join import bands, segment_keys, similar_documents, spanning_links
from quarry.llm.words import shingles, words


@pytest.mark.parametrize("identifier_bytes", [16, 1])  # one byte makes different chunks share identifiers
def test_exact_duplicates_match_a_plain_grouping(documents, plain, identifier_bytes):
    def normal(text):
        return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")

    groups = {}
    for doc_id, text in plain:
        groups.setdefault(normal(text), []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, keep, len(ids), i == keep, digest) for i in ids]
    got = [tuple(r) for r in exact_duplicates(documents, identifier_bytes=identifier_bytes).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_chunks_rebuild_the_text_and_survive_an_insertion():
    text = b" ".join(b"%d" % (k * k) for k in range(20_000))
    cut = chunks(text)
    assert b"".join(cut) == text and max(map(len, cut)) <= 16_384
    assert len(set(cut) & set(chunks(b"inserted " + text))) > 0.9 * len(cut)


def _sets(plain, size):
    out = {}
    for doc_id, text in plain:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    return out


@pytest.mark.parametrize("block", [set_join.BLOCK_SHINGLES, 300])  # small blocks split the neighbourhoods
def test_similar_documents_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(1)
    texts = [None, "", "one two", "One  two"]
    for _ in range(12):
        words = [f"w{k}" for k in rng.integers(0, 400, rng.integers(3, 160))]
        for _ in range(8):  # copies with more and more changes
            texts.append(" ".join(words))
            words[rng.integers(0, len(words))] = f"new{rng.integers(0, 99)}"
    plain = list(enumerate(texts))
    sets = _sets(plain, 4)
    label = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    docs = spark.createDataFrame(plain, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component) for r in similar_documents(docs, shingle_words=4, percent=85).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(2)
    for size in [1, 2, 6, 7, 8, 13, 14, 20, 26, 40, 100, 333] * 60:
        a = rng.integers(0, 1 << 63, size).astype(np.uint64)
        b = a.copy()
        for _ in range(rng.integers(0, size // 5 + 1)):
            b = np.append(b, rng.integers(0, 1 << 63, 1).astype(np.uint64)) if rng.random() < 0.5 else b[1:]
        a, b = np.unique(a), np.unique(b)
        shared = len(np.intersect1d(a, b))
        if len(b) and 100 * shared >= 85 * (len(a) + len(b) - shared):
            assert len(np.intersect1d(segment_keys(a, 85), segment_keys(b, 85)))
            assert spanning_links([a, b], 85) == [(0, 1)]
    assert all(band.segments > band.slack for band in bands(85))


def test_similar_documents_handle_odd_rows(documents, spark):
    rows = similar_documents(documents).collect()
    got = {r.id: r.component for r in rows if r.id is not None}
    assert len(rows) == documents.count()
    assert got[1] == got[2] == got[13] == 0 and got[11] == 10 and got[3] == 3 and got[5] == 5
    assert similar_documents(documents.limit(0)).collect() == []


def test_connected_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(50, 60)] + [(7, 7), (None, 3), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 1 for k in range(1, 41)} | {k: 50 for k in [100, *range(50, 60)]}


def test_line_windows_stay_once(documents, plain):
    rows = drop_repeated_lines(documents)
    assert rows.columns == [*documents.columns, "lines_removed_"]
    got = {r.doc_id: r for r in rows.collect() if r.doc_id is not None}
    texts = dict(plain)
    assert got[6].text == texts[6]
    assert (got[7].text, got[7].lines_removed_) == ("own start two", 4)
    assert got[8].text == texts[8]  # shares only two lines in a row
    assert (got[9].text, got[9].lines_removed_) == ("a", 4)
    assert got[3].text is None and got[5].text == texts[5] and got[10].text == texts[10]
    assert rows.count() == len(plain)
    assert drop_repeated_lines(documents.limit(0)).collect() == []


def test_texts_from_one_template_are_not_compared_in_pairs():
    texts = [b"we hereby tell you that your order number %d has left our house today and will reach you in three days" % k for k in range(3000)]
    sets = shingles(words(texts), 4)
    assert sum(len(others) for _, others in set_join.sharing_rare(sets, 85)) == 0 and spanning_links(sets, 85) == []
    copies = [*sets[:50], *(np.append(s, np.uint64(1)) for s in sets[:50])]
    assert sorted(spanning_links(copies, 85)) == [(k, 50 + k) for k in range(50)]
