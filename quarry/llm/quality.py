"""Quality scores from compression with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

#: Labelled documents that training uses at most.
SAMPLE_ROWS = 6000
#: Size of each dictionary and the compression level. Text beyond the first bytes of a block
#: could be explained by the text before it, so texts are compressed in short blocks.
DICTIONARY_BYTES, LEVEL, BLOCK_BYTES = 112_640, 3, 1024


class Compressors:
    """A compressor primed with good text and one primed with bad text."""

    def __init__(self, good: bytes, bad: bytes):
        self.content = good, bad
        self.both = [self._primed(x) for x in self.content]

    def __reduce__(self):
        return Compressors, self.content

    @staticmethod
    def _primed(content: bytes) -> zstandard.ZstdCompressor:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)
        words.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
        )

    def difference(self, text: bytes) -> float:
        """How much shorter the good dictionary makes ``text``, as a share of the shorter result."""
        sizes = [
            sum(len(c.compress(text[at : at + BLOCK_BYTES])) for at in range(0, len(text), BLOCK_BYTES))
            for c in self.both
        ]
        return (sizes[1] - sizes[0]) / max(1, min(sizes))


def train(texts: Sequence[bytes], labels: Sequence[int]) -> tuple[Compressors, np.ndarray]:
    """Build both dictionaries from half of the texts and calibrate on the other half."""
    good, bad = ([t for t, y in zip(texts[::2], labels[::2], strict=True) if y == k] for k in (1, 0))
    compressors = Compressors(_dictionary(good), _dictionary(bad))
    x = np.array([compressors.difference(t) for t in texts[1::2]])
    return compressors, _calibrate(x, np.array(labels[1::2], float))


def _dictionary(texts: list[bytes]) -> bytes:
    blocks = [t[at : at + BLOCK_BYTES] for t in texts for at in range(0, len(t), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to select from
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and intercept of a logistic curve through the labels, by Newton's method."""
    rows = np.stack([x, np.ones_like(x)], axis=1)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        slope = rows.T @ (y - p) - 1e-3 * fit
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2)
        fit += np.linalg.solve(curve, slope)
    return fit


def score(text: bytes, compressors: Compressors, fit: np.ndarray) -> float:
    """The probability that ``text`` is good."""
    return float(1 / (1 + np.exp(-np.clip(compressors.difference(text) * fit[0] + fit[1], -500, 500))))
