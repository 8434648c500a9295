"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, only the bag has a label. Every passage is encoded by its character
mix and its repetition; gated attention learns from the labels which passages matter, and the score
is that of their weighted mean. The model is small and fitted on a bounded sample of labelled
documents; scoring reads every passage of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerrank.llm.storage import saved

#: Words in a passage.
PASSAGE = 100
#: Labelled documents that the model is fitted on, at most, and passages of all of them together.
SAMPLE = 6_000
SAMPLE_PASSAGES = 400_000

_SPACES = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))


def _byte_kinds() -> np.ndarray:
    """A number for each byte: letters by case, digits, bytes of other scripts, white space by kind,
    and each other ASCII character for itself."""
    kinds = np.zeros(256, np.int64)
    kinds[ord("a"):ord("z") + 1] = 1
    kinds[ord("A"):ord("Z") + 1] = 2
    kinds[ord("0"):ord("9") + 1] = 3
    kinds[128:] = 4
    kinds[ord(" ")] = 5
    kinds[ord("\n")] = 6
    others = [b for b in range(33, 127) if not kinds[b]]
    kinds[others] = np.arange(7, 7 + len(others))
    return kinds


_KINDS = _byte_kinds()
_N_KINDS = int(_KINDS.max()) + 1
#: Numbers that describe a passage.
WIDTH = _N_KINDS + 5


def encode_passages(text: str | None) -> np.ndarray:
    """One row of WIDTH numbers for each passage of a text; a text without words is one empty passage."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros((1, WIDTH), np.float32)
    n = -(-len(words) // PASSAGE)
    rows = np.empty((n, WIDTH), np.float32)
    raw = np.frombuffer(data, np.uint8)
    blank = _SPACES[raw]
    begins = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))[::PASSAGE]
    ends = np.append(begins[1:], len(raw))
    for k, (a, b) in enumerate(zip(begins.tolist(), ends.tolist())):
        own = words[k * PASSAGE:(k + 1) * PASSAGE]
        rows[k, :_N_KINDS] = np.sqrt(np.bincount(_KINDS[raw[a:b]], minlength=_N_KINDS) / (b - a))
        count = len(own)
        rows[k, _N_KINDS:] = (
            np.log1p(count),
            len(set(own)) / count,
            sum(map(bytes.__eq__, own, own[1:])) / count,
            (b - a) / count / 10,
            len({w[-2:] for w in own}) / count,
        )
    return rows


@dataclass
class AttentionModel:
    """Gated attention over passages: z = sum of softmax(w . tanh(Vh) * sigmoid(Uh)) * h, score = sigmoid(c . z)."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, passages: np.ndarray) -> float:
        """The probability that a bag of passages is good."""
        _, _, _, _, _, p = _forward(self.weights, (passages - self.centre) / self.scale,
                                    np.zeros(1, int), np.array([len(passages)]))
        return float(p[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(w: dict, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    h = np.tanh(x @ w["E"] + w["e"])
    t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
    a = (t * g) @ w["a"]
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
    a /= np.repeat(np.add.reduceat(a, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts)
    return h, t, g, a, z, _sigmoid(z @ w["c"] + w["b"])


def _gradients(w: dict, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray, y: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy."""
    h, t, g, a, z, p = _forward(w, x, starts, sizes)
    d = (p - y) / len(y)
    dz = np.repeat(d[:, None] * w["c"], sizes, axis=0)
    da = (dz * h).sum(axis=1)
    da = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
    dt, dg = da[:, None] * w["a"] * g * (1 - t * t), da[:, None] * w["a"] * t * g * (1 - g)
    dh = (a[:, None] * dz + dt @ w["V"].T + dg @ w["U"].T) * (1 - h * h)
    return {"c": z.T @ d, "b": d.sum(keepdims=True), "a": (t * g).T @ da, "V": h.T @ dt, "U": h.T @ dg,
            "E": x.T @ dh, "e": dh.sum(axis=0)}


def fit(bags: list[np.ndarray], labels: np.ndarray, *, width: int = 24, gate: int = 12, epochs: int = 40,
        batch: int = 64, rate: float = 0.005, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """Fit the model by Adam steps over batches of bags; the same bags in the same order give the same model.

    Without bags every document scores 0.5; labels all alike give a model of that label.
    """
    rng = np.random.default_rng(seed)
    shapes = {"E": (WIDTH, width), "e": (width,), "V": (width, gate), "U": (width, gate), "a": (gate,),
              "c": (width,), "b": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in "eb" else np.zeros(s) for k, s in shapes.items()}
    if not bags:
        return AttentionModel(np.zeros(WIDTH), np.ones(WIDTH), w | {"c": np.zeros(width)})
    rows = np.concatenate(bags).astype(float)
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 0.02
    bags = [(b - centre) / scale for b in bags]
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = np.array([len(bags[k]) for k in chosen])
            starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            slopes = _gradients(w, np.concatenate([bags[k] for k in chosen]), starts, sizes, labels[chosen])
            step += 1
            for k, slope in slopes.items():
                slope = slope + decay * w[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                w[k] = w[k] - rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9**step)) / (
                    np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(centre, scale, w)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", *, sample: int = SAMPLE) -> AttentionModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Rows with a null id or label are not learnt from. Passages are encoded on the executors. Documents are
    learnt from whole; where they are so long that they exceed SAMPLE_PASSAGES, fewer are taken.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL").distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))

    def encoded(batches):
        for pdf in batches:
            bags = [encode_passages(t) for t in pdf["text"]]
            yield pd.DataFrame({"id": pdf["id"].astype(str), "label": pdf["label"], "size": [len(b) for b in bags],
                                "bag": [b.tobytes() for b in bags]})

    found = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
                  .mapInPandas(encoded, "id string, label double, size long, bag binary"))
    sizes = found.groupBy("id").agg(F.sum("size").alias("size")).orderBy(F.xxhash64("id"), "id").toPandas()
    if sizes["size"].sum() > SAMPLE_PASSAGES:
        # At least one document is learnt from, however long.
        taken = max(1, int((sizes["size"].cumsum() <= SAMPLE_PASSAGES).sum()))
        found = found.where(F.col("id").isin(sizes["id"].head(taken).tolist()))
    rows = found.select("id", "label", "bag").toPandas().sort_values(["id", "label", "bag"])
    bags = [np.frombuffer(b, np.float32).reshape(-1, WIDTH) for b in rows["bag"]]
    return fit(bags, rows["label"].to_numpy(float))


def quality_score(text: Column | str, model: AttentionModel) -> Column:
    """The score of a text column, 0 to 1; null and empty texts are scored as one empty passage."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(encode_passages(t)) for t in texts], dtype=float)

    return score(text)
