"""Toxic passages by maximum-scoring segments.

*Words.*  Labelled texts give each word the log-odds of appearing in toxic rather
than other text, with a Dirichlet prior shaped like the whole sample's word
counts.  Words whose log-odds are not clearly positive share one small negative
score, so that an ordinary text drifts down.

*Passages.*  One linear scan finds every maximal segment: a stretch of words whose
score cannot be raised by growing or cutting it.

*Calibration.*  In ordinary text of n words the best segment follows an
extreme-value law: a score s is exceeded about ``n * exp(-decay * s)`` times by
chance.  A passage's surprise is the negative logarithm of that number; a text's
evidence is the sum of its positive surprises, and a logistic curve fitted on the
labelled sample turns it into a probability.

The model is fitted on at most ``sample`` labelled texts, taken by hash of their
id, so its size has a bound; every text is scored in full.  Defined results: NULL
and empty texts have no evidence; a sample without both labels scores all alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\W\d_]+")


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, stop, score), in one pass over the scores."""
    found: list[tuple[int, int, float, float]] = []  # start, stop, total before, total after
    total = 0.0
    for i, s in enumerate(scores):
        before, total = total, total + s
        if s <= 0:
            continue
        start, low = i, before
        while found:
            # The last segment that starts below this one; those between can't be extended.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= total:
                break
            start, _, low, _ = found[j]
            del found[j:]
        found.append((start, i + 1, low, total))
    return [(a, b, after - before) for a, b, before, after in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of toxic words, the score of all others, and the calibration."""

    words: dict[str, float]
    other: float
    decay: float
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant passages: first word, last word + 1, surprise."""
        words = _WORD.findall((text or "").lower())
        scores = np.fromiter(map(self.words.get, words, repeat(self.other)), float, len(words))
        toxic = np.flatnonzero(scores > 0)
        if not len(toxic):
            return []
        # Between toxic words lie equal negative scores, which fold into one step each.
        folded = np.empty(2 * len(toxic) - 1)
        folded[::2] = scores[toxic]
        folded[1::2] = (np.diff(toxic) - 1) * self.other
        found = []
        for a, b, score in segments(folded.tolist()):
            surprise = self.decay * score - math.log(len(words))
            if surprise > 0:
                found.append((int(toxic[a // 2]), int(toxic[(b - 1) // 2]) + 1, surprise))
        return found

    def evidence(self, text: str | None) -> float:
        return math.log1p(sum(s for _, _, s in self.passages(text)))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.offset))))


def _decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive root of  sum(weight * exp(decay * score)) = 1  for scores that drift down."""
    low, high = 0.0, 1.0
    value = lambda x: float(weights @ np.exp(np.minimum(x * scores, 700)))
    while value(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1 else (low, middle)
    return high


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps on smoothed labels."""
    n1, n0 = toxic.sum(), (1 - toxic).sum()
    target = np.where(toxic == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([evidence, np.ones(len(evidence))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (target - p) - 1e-3 * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, prior: float = 100.0,
                 least_z: float = 3.0, least_odds: float = 2.0, id_column: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Fit on at most ``sample`` labelled texts.

    ``prior`` is the prior's weight in words, beside half an occurrence of each.  A word counts once per distinct
    text, and is toxic when its log-odds exceed ``least_odds`` and ``least_z``
    standard errors.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .select(id_column, F.col(label).cast("int").alias("toxic_label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(sample))
    # At most `sample` pairs of numbers are broadcast.
    texts = (docs.select(id_column, text).join(F.broadcast(chosen), id_column)
             .select(F.col(text).alias("text"), "toxic_label").dropDuplicates())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[y == 1].update(set(_WORD.findall((t or "").lower())))
            words = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.string()),
                **{k: pa.array([c[w] for w in words], pa.int64()) for k, c in zip(("clean", "toxic"), counts)}})

    counts = texts.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = counts.persist()
    try:
        clean, toxic = counts.agg(F.coalesce(F.sum("clean"), F.lit(0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        if not clean or not toxic:
            return ToxicityModel({}, -0.1, 1.0)
        alpha = F.lit(0.5) + (F.col("clean") + F.col("toxic")) * prior / (clean + toxic)
        a, b = F.col("toxic") + alpha, F.col("clean") + alpha
        odds = F.log(a / (toxic + prior - a)) - F.log(b / (clean + prior - b))
        scored = counts.select("word", "clean", odds.alias("odds"), (odds / F.sqrt(1 / a + 1 / b)).alias("z"))
        # Only clearly toxic words leave the executors.
        words = scored.where((F.col("z") >= least_z) & (F.col("odds") >= least_odds)).collect()
    finally:
        counts.unpersist()
    scores = np.array([r.odds for r in words])
    weights = np.array([r.clean + 0.5 for r in words]) / clean
    # Others score low enough for ordinary text to drift down, by twice what toxic words add.
    other = -max(0.1, 2 * float(weights @ scores))
    decay = _decay(np.append(scores, other), np.append(weights, 1 - weights.sum()))
    model = ToxicityModel({r.word: r.odds for r in words}, other, decay)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "evidence": pa.array([model.evidence(t) for t in batch.column(0).to_pylist()], pa.float64()),
                "toxic": batch.column(1)})

    known = np.array(texts.mapInArrow(weigh, "evidence double, toxic int").collect(), dtype=float)
    slope, offset = _fit_curve(known[:, 0], known[:, 1])
    return ToxicityModel(model.words, other, decay, slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``score`` (0 to 1) and ``passages`` (word ranges and surprise)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("surprise", pa.float64())]))
        for batch in batches:
            found = [model.passages(t) for t in batch.column(1).to_pylist()]
            scores = [model.probability(math.log1p(sum(p[2] for p in ps))) for ps in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(scores, pa.float64()),
                pa.array([[dict(zip(("start", "stop", "surprise"), p)) for p in ps] for ps in found], kind),
            ], ["doc_id", "score", "passages"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text).mapInArrow(
        run, "doc_id long, score double, passages array<struct<start:long,stop:long,surprise:double>>")
