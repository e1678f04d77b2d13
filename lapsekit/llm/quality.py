"""Text quality by supervised subword embeddings.

A word is described by hashed features: the word itself and its character
triples and quadruples, word ends included, and whether it repeats the word
before it. Every feature has a learned
vector; a document is the average of the vectors of all its features, and a
softmax layer over that average gives the class. Vectors and layer are trained
together by stochastic gradient descent on a bounded sample of labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.frames import id_and_bytes, record, schema

BUCKET_BITS = 17
MIX = 0x9E3779B1
# Neutral features added to each average, so that a very short text isn't judged by a few letters.
PRIOR = 40


def features(text: bytes | None) -> np.ndarray:
    """Feature numbers of a UTF-8 text, repeats included; none for a null or blank text."""
    data = np.frombuffer(b" " + (text or b"") + b"   ", np.uint8)
    blank = data <= 32
    data = np.where(blank, np.uint32(32), data.astype(np.uint32))
    pairs = data[:-1] | (data[1:] << np.uint32(8))
    threes = pairs[:-1] | (data[2:] << np.uint32(16))
    fours = pairs[:-2] | (pairs[2:] << np.uint32(16))
    inner = ~blank
    # the middle of an n-gram lies within one word
    grams = [threes[inner[1:-1]] * np.uint32(MIX), fours[inner[1:-2] & inner[2:-1]] * np.uint32(MIX)]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if len(edges):
        # a word's own hash: its bytes weighted by position
        place = np.arange(len(data)) - np.repeat(np.r_[0, edges], np.diff(np.r_[0, edges, len(data)]))
        weight = (place.astype(np.uint32) * np.uint32(2) + np.uint32(1)) * np.uint32(0x85EBCA6B)
        mixed = (data + np.uint32(1)) * (weight ^ (weight >> np.uint32(15)))
        words = np.add.reduceat(mixed, edges, dtype=np.uint32)[::2]
        # two features of their own say whether a word repeats the one before it
        repeats = (words[1:] == words[:-1]).astype(np.uint32) << np.uint32(32 - BUCKET_BITS)
        grams += [(words ^ (words >> np.uint32(13))) * np.uint32(MIX), repeats]
    return (np.concatenate(grams) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


@dataclass
class Model:
    """What scoring needs: each feature's vector times the softmax layer, its offset and the chosen cut."""

    weights: np.ndarray
    offset: float
    cut: float

    def margin(self, text: bytes | None) -> float:
        found = features(text)
        return float(self.weights[found].sum()) / (len(found) + PRIOR) + self.offset

    def score(self, text: bytes | None, threshold: float) -> float:
        """Probability scale, shifted so that the cut chosen in training lies at ``threshold``."""
        shifted = self.margin(text) - self.cut + np.log(threshold / (1 - threshold))
        return float(1 / (1 + np.exp(-np.clip(shifted, -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, dim: int = 16, epochs: int = 15, rate: float = 0.5, seed: int = 0) -> Model:
    """Trains by one document at a time; a fifth of the rows is kept back to place the cut."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        at, n = np.unique(features(text), return_counts=True)
        bags.append((at.astype(np.int32), (n / (n.sum() + PRIOR)).astype(np.float32)))
    order = rng.permutation(len(bags))
    kept, used = order[: len(order) // 5], order[len(order) // 5:]
    share = np.bincount(labels[used], minlength=2) / max(len(used), 1)
    balance = 0.5 / np.maximum(share, 1e-3)
    steps, step = max(epochs * len(used), 1), 0
    for _ in range(epochs):
        for i in rng.permutation(used):
            at, share_of = bags[i]
            rows = vectors[at]
            hidden = share_of @ rows
            raw = layer @ hidden + bias
            odds = np.exp(raw - raw.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            error *= min(balance[labels[i]], 5.0) * rate * (1 - step / steps)
            vectors[at] = rows - np.outer(np.minimum(share_of * 200, 1), error @ layer)
            layer -= np.outer(error, hidden)
            bias -= error * 0.1
            step += 1
    model = Model(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]), 0.0)
    judged = kept if len(set(labels[kept])) == 2 else order
    margins, truth = np.array([model.margin(texts[i]) for i in judged]), labels[judged]
    if len(set(truth)) == 2:
        cuts = np.unique(margins)
        cuts = np.r_[cuts[0] - 1e-3, (cuts[1:] + cuts[:-1]) / 2]
        right = [(margins[truth == 1] >= c).mean() + (margins[truth == 0] < c).mean() for c in cuts]
        best = np.flatnonzero(np.array(right) >= max(right) - 1e-9)
        model.cut = float(cuts[best].mean())
    return model


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
    max_rows: int = 2000, max_chars: int = 50_000,
) -> Model:
    """Fits on at most ``max_rows`` documents with a 0/1 label, those of the smallest id hash.

    They are picked from the labels alone, so that only their texts move.
    Texts over ``max_chars`` are left out of the sample, which bounds the
    driver's memory; scoring has no such bound.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = F.broadcast(usable.orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = id_and_bytes(docs.where(F.length(text_col) <= max_chars), id_col, text_col).join(picked, "id").toPandas()
    rows = rows.sort_values(["id", "label"])
    return fit([bytes(t) for t in rows["text"]], rows["label"].to_numpy(np.int64))


def score_documents(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    A null, empty or blank text has no features and gets the model's prior
    score. Repeated rows are each returned.
    """
    source = id_and_bytes(docs, id_col, text_col)

    def run(batches):
        for batch in batches:
            scores = np.array([model.score(t, threshold) for t in batch.column(1).to_pylist()], np.float64)
            yield record([id_col, "score", "predicted"], batch.column(0), scores, (scores >= threshold).astype(np.int32))

    return source.mapInArrow(run, schema(source.schema["id"].dataType, id_col, "score double, predicted int"))
