"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages with one label for the whole.  Each passage is
encoded from how its characters follow one another, gated attention decides
how much it matters, and the weighted mean of the encodings gives the score.
So a text is judged by the passages that matter, wherever they stand, and all
weights are learnt from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_analytics.llm import words
from listing_analytics.llm.labels import bounded_sample

PASSAGE_BYTES = 400
FEATURES, ENCODING, ATTENTION = 256, 24, 12
#: Labelled texts to learn from, about; a larger table is sampled evenly.
TRAINING_TEXTS = 6_000
EPOCHS, BATCH, RATE = 14, 64, 0.01

#: Kinds of characters: letters of one case, digits and characters outside ASCII count as one kind each, all others by themselves.
_KIND = np.array([ord("a") if chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b for b in range(128)] + [128] * 128)
_PAIR = (words.mix((np.arange(129, dtype=np.uint64)[:, None] << np.uint64(8)) + np.arange(129, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int64)


def passages(text: str | None) -> np.ndarray:
    """One row of features for each passage: the shares of the kinds of character pairs, as square roots."""
    kinds = _KIND[np.frombuffer((text or "").encode(), np.uint8)]
    count = max(1, round(len(kinds) / PASSAGE_BYTES))
    if len(kinds) < 2:
        return np.zeros((1, FEATURES), np.float32)
    pairs = _PAIR[kinds[:-1], kinds[1:]]
    passage = np.arange(len(pairs)) * count // len(pairs)
    found = np.bincount(passage * FEATURES + pairs, minlength=count * FEATURES).reshape(count, FEATURES)
    return np.sqrt(found / found.sum(axis=1, keepdims=True)).astype(np.float32)


class AttentionModel:
    """Weights of the encoder, the gated attention and the final score."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)

        def start(rows: int, columns: int) -> np.ndarray:
            return (random.standard_normal((rows, columns)) / rows**0.5).astype(np.float32)

        self.weights = {
            "encode": start(FEATURES, ENCODING) * 4,
            "shift": np.zeros(ENCODING, np.float32),
            "value": start(ENCODING, ATTENTION),
            "gate": start(ENCODING, ATTENTION),
            "attend": start(ATTENTION, 1)[:, 0],
            "score": start(ENCODING, 1)[:, 0],
            "bias": np.zeros(1, np.float32),
        }

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The score of each bag, whose passages begin at `starts`, and the steps on the way."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        code = np.tanh(rows @ w["encode"] + w["shift"])
        value, gate = np.tanh(code @ w["value"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        weight = np.exp((value * gate) @ w["attend"])
        weight /= np.add.reduceat(weight, starts)[bag]
        mean = np.add.reduceat(code * weight[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(mean @ w["score"] + w["bias"], -30, 30)))
        return score, {"bag": bag, "code": code, "value": value, "gate": gate, "weight": weight, "mean": mean}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss of the bags changes with each weight."""
        score, s = self.forward(rows, starts)
        w, off = self.weights, ((score - labels) / len(labels)).astype(np.float32)
        to_mean = off[:, None] * w["score"]
        along = (s["code"] * to_mean[s["bag"]]).sum(axis=1)
        usual = np.add.reduceat(along * s["weight"], starts)
        to_attention = s["weight"] * (along - usual[s["bag"]])
        to_value = to_attention[:, None] * w["attend"] * s["gate"] * (1 - s["value"] ** 2)
        to_gate = to_attention[:, None] * w["attend"] * s["value"] * s["gate"] * (1 - s["gate"])
        to_code = s["weight"][:, None] * to_mean[s["bag"]] + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_code *= 1 - s["code"] ** 2
        return {
            "encode": rows.T @ to_code,
            "shift": to_code.sum(axis=0),
            "value": s["code"].T @ to_value,
            "gate": s["code"].T @ to_gate,
            "attend": (s["value"] * s["gate"]).T @ to_attention,
            "score": s["mean"].T @ off,
            "bias": off.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
        """Learns from bags of passages with one label each, by steps of adaptive size (Adam)."""
        random, step = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for _ in range(EPOCHS):
            order = random.permutation(len(bags))
            for chosen in np.split(order, range(BATCH, len(order), BATCH)) if len(order) else []:
                held = [bags[i] for i in chosen]
                starts = np.concatenate([[0], np.cumsum([len(b) for b in held])[:-1]])
                step += 1
                for name, slope in self.gradients(np.concatenate(held), starts, labels[chosen]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope**2 - square[name])
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= (RATE * change).astype(np.float32)
        return self


def fit_quality(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> AttentionModel:
    """A model learnt on the driver from about `texts` rows of `labelled` (doc_id, text, label 0 or 1).

    Rows without a label are left out.  Without any rows the model is untrained.
    """
    sample = bounded_sample(labelled.where("label IN (0, 1)"), texts).select("text", F.col("label").cast("double").alias("label")).toArrow()
    # Batches depend on the order of rows, so that is made the same for any partitioning.
    rows = sorted(zip(sample["text"].to_pylist(), sample["label"].to_pylist(), strict=True), key=lambda row: (row[0] or "", row[1]))
    return AttentionModel().fit([passages(text) for text, _ in rows], np.array([label for _, label in rows], np.float32))


def with_quality(spark: SparkSession, documents: DataFrame, model: AttentionModel, text_column: str = "text") -> DataFrame:
    """`documents` with quality, 0 to 1; a null or empty text is one passage without features."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        start = np.zeros(1, np.int64)
        for texts in batches:
            yield pd.Series([float(shared.value.forward(passages(text), start)[0][0]) for text in texts], dtype=float)

    return documents.withColumn("quality", score(text_column))
