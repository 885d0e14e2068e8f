"""Toxicity scores from a bag of subword embeddings under a linear softmax.

A text is the mean of the vectors of its words' character n-grams, and a softmax layer maps
that mean to the two classes. Vectors and layer are trained together. A misspelt insult has
most n-grams of the right spelling, and so most of its vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from quarry.llm.words import ALPHANUMERIC, mix

#: Labelled documents that training uses at most.
SAMPLE_ROWS = 6000
#: Shared vectors (a power of two), their length, and the n-gram sizes in bytes.
VECTORS, WIDTH, SIZES = 1 << 20, 8, (4, 5, 6)
#: Training texts in which an n-gram must occur to get a vector, whatever their number.
LEAST_TEXTS = 3
#: Passes over the sample, texts per step, step size, and pull of the vectors towards zero.
EPOCHS, BATCH, RATE, DECAY = 8, 32, 0.1, 3e-4
#: Factor on the mean vector: a few insults in a long text move the mean by little.
GAIN = 30.0
#: Bytes that are turned into n-grams at a time.
_PIECE = 1 << 18
_FACTORS = mix(np.arange(1, 9, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def subwords(text: bytes) -> np.ndarray:
    """The vector numbers of a text's n-grams, repeats included.

    N-grams lie within one word, with A-Z lower-cased; the bounds of the word count as a
    character.
    """
    letters = ALPHANUMERIC[np.frombuffer(b" " + text + b" ", np.uint8)]
    out = []
    for at in range(0, max(1, len(letters) - 1), _PIECE):
        piece = letters[at : at + _PIECE + max(SIZES) - 1]
        gaps = np.concatenate(([0], np.cumsum(piece == 0)))
        h = np.zeros(len(piece), np.uint64)
        for size in range(1, max(SIZES) + 1):
            n = min(_PIECE, len(piece) - size + 1)
            if n <= 0:
                break
            h = h[:n] + (piece[size - 1 : size - 1 + n].astype(np.uint64) + np.uint64(1)) * _FACTORS[size - 1]
            if size in SIZES:
                within = gaps[size - 1 : size - 1 + n] == gaps[1 : 1 + n]  # no bound but at either end
                out.append((mix(h[within] + np.uint64(size)) & np.uint64(VECTORS - 1)).astype(np.int32))
    return np.concatenate(out) if out else np.empty(0, np.int32)


def train(texts: Sequence[bytes], labels: Sequence[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; return each n-gram's contribution to the log odds, and the bias.

    With a linear layer on a mean, the log odds are a mean of one number per n-gram, so
    that number is all that scoring needs. An n-gram weighs as much as its texts' labels
    differ from a random draw, in standard deviations. So an insult counts however few texts
    have it, while names and numbers hardly let the model learn single texts by heart.
    """
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, np.int64)
    spread, toxic = np.zeros(VECTORS, np.int64), np.zeros(VECTORS, np.int64)
    for text, label in zip(texts, y, strict=True):
        found = np.unique(subwords(text))
        spread[found] += 1
        toxic[found] += label
    kept = np.flatnonzero(spread >= LEAST_TEXTS)
    number = np.full(VECTORS, -1, np.int32)
    number[kept] = np.arange(len(kept))
    share = y.mean()
    surprise = GAIN * np.abs(toxic[kept] - share * spread[kept]) / np.sqrt(share * (1 - share) * spread[kept])
    bags = [_bag(subwords(text), number, surprise) for text in texts]
    filled = np.array([r for r, (ids, _) in enumerate(bags) if len(ids)], np.int64)

    vectors, layer = rng.normal(0, 0.1, (len(kept), WIDTH)), rng.normal(0, 0.1, (WIDTH, 2))
    bias = np.log(np.bincount(y, minlength=2) + 1.0) - np.log(len(y) + 2.0)
    squares, layer_squares = np.full(len(kept), 1e-8), 1e-8  # of past gradients (Adagrad)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for rows in np.array_split(rng.permutation(filled), -(-len(filled) // BATCH)) if len(filled) else []:
            ids, weights = (np.concatenate([bags[r][k] for r in rows]) for k in (0, 1))
            sizes = np.array([len(bags[r][0]) for r in rows])
            means = np.add.reduceat(vectors[ids] * weights[:, None], np.cumsum(sizes) - sizes)
            logits = means @ layer + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            used, place = np.unique(ids, return_inverse=True)
            back = np.repeat(error @ layer.T, sizes, axis=0) * weights[:, None]
            step = np.stack([np.bincount(place, back[:, k], len(used)) for k in range(WIDTH)], axis=1) / len(rows)
            step += DECAY * vectors[used]
            squares[used] += (step**2).mean(axis=1)
            vectors[used] -= rate * step / np.sqrt(squares[used])[:, None]
            step = means.T @ error / len(rows)
            layer_squares += (step**2).mean()
            layer -= rate * step / np.sqrt(layer_squares)
            bias -= rate / 2 * error.mean(axis=0)
    weights = np.zeros(VECTORS, np.float32)
    weights[kept] = vectors @ (layer[:, 1] - layer[:, 0]) * surprise
    return weights, float(bias[1] - bias[0])


def _bag(found: np.ndarray, number: np.ndarray, surprise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that a text uses and the weight of each in its mean."""
    ids, counts = np.unique(number[found], return_counts=True)
    known = ids >= 0
    ids = ids[known]
    return ids, (counts[known] * surprise[ids] / max(1, len(found))).astype(np.float32)


def score(text: bytes, weights: np.ndarray, bias: float) -> float:
    """The probability that ``text`` is toxic."""
    found = subwords(text)
    odds = bias + (float(weights[found].mean()) if len(found) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
