"""Text quality by the votes of the nearest labelled texts in a latent-semantic space.

The terms of a text are the kinds of three characters in a row (letter, capital,
digit, each sign by itself) and how much of it repeats earlier parts. Their
weighted counts are projected to the leading singular vectors of the labelled
texts. Every document is compared with every labelled text by cosine, in blocks,
and the nearest vote with a weight that grows with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.texthash import Bytes, chunks
from claimlens.llm.textudf import by_text

#: Labelled texts learned from at most; their latent vectors (128 bytes each) go to every executor.
MAX_ROWS = 8_000
TERMS, DIMENSIONS, NEIGHBOURS, SHARPNESS = 1024, 32, 15, 8
SIGNS = " \n\t.,;:!?'\"-()[]{}<>/\\|@#$%^&*_+=~`"


def character_kinds() -> np.ndarray:
    kinds = np.ones(256, np.int64)
    for first, last, kind in (("a", "z", 2), ("A", "Z", 3), ("0", "9", 4)):
        kinds[ord(first) : ord(last) + 1] = kind
    kinds[128:] = 2
    for i, sign in enumerate(SIGNS):
        kinds[ord(sign)] = 5 + i
    return kinds


KINDS = character_kinds()


def term_weights(texts: list[bytes]) -> np.ndarray:
    """One row per text: square roots of its terms' shares; an empty text is all zero."""
    text = Bytes(texts)
    sizes = np.diff(text.starts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    kinds = KINDS[text.data]
    terms = np.zeros(len(kinds), np.int64)
    if len(kinds) > 2:
        terms[2:] = (kinds[:-2] * 64 + kinds[1:-1]) * 64 + kinds[2:]
        terms = (terms * 40503 >> 4) % TERMS
    counts = np.bincount(owner * TERMS + terms, minlength=len(texts) * TERMS).reshape(-1, TERMS)
    words = np.flatnonzero(text.data == 32)
    seen = text.hashes(words, np.minimum(words + 12, len(text.data))) ^ (owner[words].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    fresh = np.bincount(owner[words[np.unique(seen, return_index=True)[1]]], minlength=len(texts))
    repeated = 1 - fresh / np.maximum(np.bincount(owner[words], minlength=len(texts)), 1)
    repeated[np.bincount(owner[words], minlength=len(texts)) == 0] = 0
    return np.sqrt(np.column_stack([counts / (sizes[:, None] + 1), repeated])).astype(np.float32)


@dataclass
class QualityModel:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    base: float

    def latent(self, weights: np.ndarray) -> np.ndarray:
        vectors = weights @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def votes(self, weights: np.ndarray) -> np.ndarray:
        """Scores of texts by their term weights; texts without any term get the labelled texts' mean."""
        scores = np.full(len(weights), self.base)
        some = np.flatnonzero(weights.any(axis=1))
        count = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(some) if count else 0, 128):
            rows = some[start : start + 128]
            cosines = self.latent(weights[rows]) @ self.vectors.T
            nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3).astype(np.float64) ** SHARPNESS
            scores[rows] = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return scores

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a column ``score`` from 0 to 1, replacing one of that name. Null texts count as empty."""
        shared = docs.sparkSession.sparkContext.broadcast(self)
        return docs.withColumn("score", by_text(lambda texts: shared.value.votes(term_weights([t.encode("utf-8", "replace") for t in texts])), "double"))


def fit_quality(rows: DataFrame) -> QualityModel:
    """Learn from ``rows`` with columns text and label (0.0 or 1.0), a bounded sample.

    Only the term weights of the texts reach the driver, 4 kB each. Without any
    row, every text scores one half.
    """

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch["text"]]
            for a, b in chunks(texts):
                yield pd.DataFrame({"label": batch["label"].to_numpy()[a:b], "weights": [w.tobytes() for w in term_weights(texts[a:b])]})

    found = rows.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double")).where("text != ''").mapInPandas(weigh, "label double, weights binary").toPandas()
    if found.empty:
        return QualityModel(np.zeros((TERMS + 1, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), 0.5)
    found = found.sort_values(["weights", "label"])
    weights = np.frombuffer(b"".join(found["weights"]), np.float32).reshape(len(found), -1)
    rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))) + 1
    moments = (weights * rarity).astype(np.float64)
    projection = (np.linalg.eigh(moments.T @ moments)[1][:, ::-1][:, :DIMENSIONS] * rarity[:, None]).astype(np.float32)
    labels = found["label"].to_numpy()
    model = QualityModel(projection, np.zeros((0, 1), np.float32), labels, float(labels.mean()))
    model.vectors = model.latent(weights)
    return model
