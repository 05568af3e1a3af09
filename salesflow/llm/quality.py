"""Text quality from compression: good text compresses better with a dictionary
of good text, bad text with one of bad text.

Two zstandard dictionaries are trained on labelled texts.  Every text is cut
into short blocks, each compressed with either dictionary alone, so that what a
dictionary knows counts for more than what the text repeats.  The difference of
the two sizes, against the text's size and against the larger of the two,
becomes a probability by logistic calibration on labelled texts that no
dictionary has seen.

Null texts count as empty and get a score like any other.  Without labelled
texts of both classes, or with too short ones, every score is the share of good labels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from zstandard import (DICT_TYPE_FULLDICT, ZstdCompressionDict, ZstdCompressor, ZstdError,
                       train_dictionary)

from salesflow.llm.common import Calibration, LabelledSample, labelled_sample, with_scores

BLOCK = 256
LEVEL = 3
DICTIONARY = 112_640
BLOCKS_PER_TEXT = 24
LEAST_BLOCKS = 64


def blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


class QualityModel:
    """A dictionary for each class and the calibration of their difference."""

    def __init__(self, sample: LabelledSample):
        self.share, self.dictionaries, self.calibration = sample.share, [], None
        learn = np.arange(len(sample.texts)) % 2 == 0
        parts = []
        for label in (1, 0):
            own = [blocks(sample.texts[i]) for i in np.flatnonzero(learn & (sample.labels == label))]
            parts.append([b for bs in own for b in bs[::max(1, len(bs) // BLOCKS_PER_TEXT)]])
        rest = np.flatnonzero(~learn)
        if min(map(len, parts)) < LEAST_BLOCKS or len(set(sample.labels[rest])) < 2:
            return
        size = min(DICTIONARY, min(sum(map(len, p)) for p in parts) // 2)
        try:
            self.dictionaries = [train_dictionary(size, p).as_bytes() for p in parts]
        except ZstdError:  # the texts are too short to have anything in common
            return
        self.calibration = Calibration(self.features([sample.texts[i] for i in rest]),
                                       sample.labels[rest], sample.share)

    def features(self, texts: list[str]) -> np.ndarray:
        good, bad = (ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                    dict_data=d).compress for d in self._prepared())
        out = np.zeros((len(texts), 3))
        for row, text in zip(out, texts, strict=True):
            parts = blocks(text)
            a, b = (sum(map(len, map(c, parts))) for c in (good, bad))
            size = sum(map(len, parts))
            row[:] = (b - a) / max(size, 1), (b - a) / max(a, b, 1), np.log1p(size)
        return out

    def _prepared(self) -> list[ZstdCompressionDict]:
        found = [ZstdCompressionDict(d, dict_type=DICT_TYPE_FULLDICT) for d in self.dictionaries]
        for d in found:
            d.precompute_compress(level=LEVEL)
        return found

    def score(self, texts: list[str]) -> np.ndarray:
        if self.calibration is None:
            return np.full(len(texts), self.share)
        return self.calibration(self.features(texts))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Learn from at most ``per_class`` texts of either label of ``quality``."""
    return QualityModel(labelled_sample(docs, labels, "quality", per_class))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """All columns of ``docs`` with ``held_out``, ``score`` and ``predicted``
    (1 if the score reaches ``threshold``)."""
    return with_scores(docs, model, threshold)
