import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import Queues, pack, pieces, sequences

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(rows):
    return {key: np.concatenate([np.frombuffer(r.ids, "<u4") for r in part]).tolist() for key, part in rows.items()}


@pytest.mark.parametrize("weights", [None, {"s0": 3, "s1": 1}, {}])
def test_every_token_is_packed_once_and_nothing_is_padded(spark, documents, vocabulary, weights):
    packed = pack(documents, vocabulary, END, length=64, weights=weights)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        by_document[r.id].append(r)
        by_sequence[r.sequence].append(r)
    tokenizer = Tokenizer.from_file(vocabulary)
    wanted = defaultdict(list)
    for r in documents.collect():
        wanted[r.doc_id].append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, END])
    for key, texts in wanted.items():
        parts = sorted(by_document[key], key=lambda r: r.start)
        if len(texts) == 1:  # rows without an id can't be told apart by it
            assert _ids({0: parts})[0] == texts[0]
            assert [r.start for r in parts] == np.cumsum([0] + [len(r.ids) // 4 for r in parts])[:-1].tolist()
            assert {r.doc_tokens for r in parts} == {len(texts[0])}
        else:
            assert sorted(_ids({0: parts})[0]) == sorted(sum(texts, []))
    for key, parts in by_sequence.items():
        parts.sort(key=lambda r: r.offset)
        sizes = [len(r.ids) // 4 for r in parts]
        assert [r.offset for r in parts] == np.cumsum([0, *sizes])[:-1].tolist()
        assert sum(sizes) == 64 or (key >= len(by_sequence) - 6 and sum(sizes) & (sum(sizes) - 1) == 0)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    joined = {r.sequence: np.frombuffer(r.ids, "<u4").tolist() for r in sequences(packed).collect()}
    assert joined == _ids(by_sequence)


def test_each_sequence_has_the_sources_in_proportion():
    sizes = np.array([600_000, 300_000, 95_000, 5_000])
    queues = Queues(sizes, 1000 * sizes / sizes.sum(), 1000)
    queue = np.repeat(np.arange(4), sizes // 500)
    place = np.concatenate([np.arange(0, n, 500) for n in sizes])
    row, _, length, sequence, _ = pieces(queues, queue, place, np.full(len(queue), 500))
    shares = np.zeros((1000, 4))
    np.add.at(shares, (sequence, queue[row]), length)
    # A source that earns less than a piece worth having sends some every few sequences.
    assert (np.abs(np.cumsum(shares, axis=0) - np.outer(np.arange(1, 1001), queues.quanta)) <= 512).all()
    # A sequence may hold a piece of both small sources; the last one takes what is still waiting.
    assert (np.abs(shares[:-1, 0] - 600) <= 2 * 256).all()
    assert shares.sum(axis=1).tolist() == [1000] * 1000


def test_a_source_that_runs_dry_leaves_its_place_to_the_others():
    queues = Queues(np.array([1000, 9000]), np.array([500.0, 500.0]), 1000)
    row, _, length, sequence, _ = pieces(queues, np.array([0, 1]), np.zeros(2, int), np.array([1000, 9000]))
    first = np.bincount(sequence[row == 0], weights=length[row == 0], minlength=10)
    assert first.tolist() == [500, 500] + [0] * 8
    assert np.bincount(sequence, weights=length).tolist() == [1000] * 10


def test_more_sources_than_tokens_in_a_sequence(spark, vocabulary):
    docs = spark.createDataFrame([(k, "a b c", f"s{k}") for k in range(200)], "doc_id long, text string, source string")
    packed = pack(docs, vocabulary, END, length=16).collect()
    assert sum(len(r.ids) // 4 for r in packed) == 800 and {r.id for r in packed} == set(range(200))


def test_packing_nothing(documents, vocabulary):
    assert pack(documents.limit(0), vocabulary, END).count() == 0
