"""Scoring texts for toxicity by gap-tolerant string kernels.

An insult is still read when letters are put into it ("id-iot"). The kernel
between a word and a landmark string therefore looks for the landmark's letters
in order, and every foreign byte between them weakens the match. Landmarks are
found in labelled texts, the kernel matrix between them gives the Nyström
features, and a linear support vector machine on these separates the labels.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.spans import Texts, in_blocks, range_hash, running
from eventide.session import ship_code_with_tasks, table_path

DECAY = 0.8  # what one foreign byte inside a match leaves of it
SAMPLE = 4000  # labelled texts that are fitted on, half of each label where there are enough
LANDMARKS = 48
FULL = 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class StringKernelModel:
    """Landmarks, their Nyström map, and the separating plane with its calibration."""

    landmarks: list[bytes]
    nystroem: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.nystroem @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def subsequence_match(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, landmark: bytes) -> np.ndarray:
    """How well each word holds the landmark: DECAY ** foreign bytes of its tightest occurrence, or 0 without one.

    The words advance together, a byte at a time. ``best[i]`` is the best match of
    the landmark's first i letters that may still go on.
    """
    sizes = ends - starts
    best = np.zeros((len(landmark) + 1, len(starts)), np.float32)
    full = np.zeros(len(starts), np.float32)
    order = np.argsort(-sizes, kind="stable")
    begin, left = starts[order], -np.sort(-sizes)
    for i in range(int(left[0]) if len(left) else 0):
        n = int(np.searchsorted(-left, -i))
        letter = data[begin[:n] + i]
        for k in range(len(landmark), 0, -1):
            hit = letter == landmark[k - 1]
            before = best[k - 1, :n] if k > 1 else 1.0
            if k == len(landmark):
                np.maximum(full[:n], np.where(hit, before, 0), out=full[:n])
            else:
                best[k, :n] = np.maximum(best[k, :n] * DECAY, np.where(hit, before, 0))
    out = np.empty(len(starts), np.float32)
    out[order] = full
    return out


def text_features(column, landmarks: list[bytes]) -> np.ndarray:
    """For every text, how well each landmark matches its most similar word, then its words on average.

    The average tells a text full of insults from one that holds such letters
    once by chance. It is scaled to reach 1 where one word in ``FULL`` matches.
    """
    texts = Texts(column)
    texts.data = _LOWER[texts.data]
    starts, ends, owner = texts.words()
    out = np.zeros((len(texts), 2 * len(landmarks)))
    if not len(starts):
        return out
    _, word, which = np.unique(range_hash(running(texts.byte_codes()), starts, ends), return_index=True, return_inverse=True)
    n_words = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    starts, ends = starts[word], ends[word]
    bounds = np.append(0, np.cumsum(ends - starts))
    data = texts.data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)]
    holds = {}
    for letter in set(b"".join(landmarks)):
        before = np.append(0, np.cumsum(data == letter, dtype=np.int32))[bounds]
        holds[letter] = before[1:] > before[:-1]
    for k, landmark in enumerate(landmarks):
        # Only words with all letters of the landmark can match it.
        near = np.flatnonzero(np.logical_and.reduce([holds[letter] for letter in set(landmark)]))
        match = np.zeros(len(word), np.float32)
        match[near] = subsequence_match(data, bounds[:-1][near], bounds[1:][near], landmark)
        hit = match[which]
        used = np.flatnonzero(hit)
        np.maximum.at(out[:, k], owner[used], hit[used])
        total = np.bincount(owner[used], hit[used], len(texts))
        out[:, len(landmarks) + k] = np.minimum(total / n_words * FULL, 1)
    return out


def _frequent_stems(text: str) -> set[str]:
    """Word beginnings that at least one word in a hundred of the text has."""
    words = Counter(re.findall(r"[^\W\d_]{3,}", text.lower()))
    stems: Counter[str] = Counter()
    for word, n in words.items():
        for size in range(min(len(word), 4), min(len(word), 12) + 1):
            stems[word[:size]] += n
    least = words.total() / 100
    return {stem for stem, n in stems.items() if n >= least}


def find_landmarks(texts: list[str], toxic: np.ndarray, most: int = LANDMARKS) -> list[bytes]:
    """Beginnings of words that are frequent in many toxic texts and in hardly any other."""
    held = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        held[int(label)].update(_frequent_stems(text))
    least = max(2, int(toxic.sum()) // 50)
    gains = {stem: n - 3 * held[0][stem] for stem, n in held[1].items() if n - 3 * held[0][stem] >= least}
    found: list[str] = []
    for stem in sorted(gains, key=lambda x: (-gains[x], -len(x), x)):
        if len(found) < most and not any(stem.startswith(f) or f.startswith(stem) for f in found):
            found.append(stem)
    return [stem.encode() for stem in found]


def _fit_plane(x: np.ndarray, sign: np.ndarray, cost: float = 1.0, steps: int = 50) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(sign > 0, (sign < 0).sum(), (sign > 0).sum()) / len(sign)
    ridge = np.diag(np.append(np.ones(x.shape[1] - 1), 1e-6))
    plane = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = sign * (x @ plane) < 1
        rows = x[inside] * weight[inside, None]
        new = np.linalg.solve(ridge + cost * x[inside].T @ rows, cost * rows.T @ sign[inside])
        if np.allclose(new, plane):
            break
        plane = new
    return plane[:-1], float(plane[-1])


def _calibrate(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    n, m = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n + 1) / (n + 2), 1 / (m + 2))
    x, curve = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve = curve - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * curve)
    return float(curve[0]), float(curve[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> StringKernelModel | None:
    """Fit on at most ``sample`` labelled texts, half of them toxic where there are enough.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The texts are chosen by a hash of
    their id. Without texts of both labels there is nothing to learn: None.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for x in (0, 1)]
    chosen = parts[0].unionByName(parts[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()  # at most ``sample`` ids
    toxic = rows["toxic"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return None
    landmarks = find_landmarks([t or "" for t in rows["text"].to_pylist()], toxic)
    if not landmarks:
        return None
    between = text_features(pa.array([x.decode() for x in landmarks]), landmarks)[:, : len(landmarks)]
    values, vectors = np.linalg.eigh(between @ between.T)
    nystroem = np.kron(np.eye(2), between.T @ (vectors / np.sqrt(np.maximum(values, 1e-9))) @ vectors.T)
    features = np.concatenate([text_features(rows["text"].slice(i, 500), landmarks) for i in range(0, len(toxic), 500)]) @ nystroem
    weights, bias = _fit_plane(features, np.where(toxic, 1.0, -1.0))
    return StringKernelModel(landmarks, nystroem, weights, bias, *_calibrate(features @ weights + bias, toxic))


def score_toxicity(docs: DataFrame, model: StringKernelModel | None) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row by its whole ``text``; a column of that name is replaced.

    Null and empty texts score as texts without any match. Without a model all
    scores are 0.
    """
    ship_code_with_tasks()
    rest = docs.drop("toxicity")
    if model is None:
        return rest.withColumn("toxicity", F.lit(0.0))

    def score(batches):
        for batch in batches:
            for block in in_blocks([batch], batch.schema.names):
                scores = model.score(text_features(block.column("text"), model.landmarks))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores)], [*block.schema.names, "toxicity"])

    return rest.mapInArrow(score, T.StructType([*rest.schema, T.StructField("toxicity", T.DoubleType())]))


def toxicity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from ``labels`` without the quarter of ids that is held out for testing."""
    docs, labels = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
