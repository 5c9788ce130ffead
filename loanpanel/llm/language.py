"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit, a binary classifier over
letter n-grams tells the languages whose bit is set from the others; it weighs
the n-grams by their log-odds between the two sides.  A text is decoded to the
codeword with the smallest loss over all bits, each weighted by how well its
classifier did on the sample, so that a few wrong bits do no harm.  A text whose
two best codewords are nearly level is flagged as ambiguous.

The classifiers are fitted on about ``sample`` texts of each language, taken by
hash, which bounds the model; all texts are read whole.  Defined results: a NULL
text and one without a letter are ``und``; ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: N-grams are three bytes of lower-cased UTF-8 text, hashed to so many bits.
_BITS = 16
#: Everything but ASCII letters and bytes beyond ASCII parts words.
_LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Bytes of a text whose n-grams are held at a time.
_BLOCK = 1 << 18


def grams(text: str) -> Iterator[np.ndarray]:
    """The n-grams of a text as numbers, block by block."""
    data = b" " + text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS) + b" "
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    for a in range(0, len(codes) - 2, _BLOCK):
        x = codes[a:a + _BLOCK + 2]
        three = x[:-2] << 16 | x[1:-1] << 8 | x[2:]
        three = three[(x[1:-1] != 32)]
        yield (three * np.uint32(2654435761)) >> np.uint32(32 - _BITS)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to five languages use all ways to split them in two; more use random
    splits, of which enough are drawn to keep codewords far apart.
    """
    if n <= 5:
        splits = range(1, 1 << (n - 1)) if n > 1 else [0]
        return np.array([[1 if i == 0 or s >> (i - 1) & 1 == 0 else -1 for s in splits] for i in range(n)])
    random = np.random.default_rng(0)
    length = 8 * int(np.ceil(np.log2(n)))
    while True:
        codes = random.choice([-1, 1], (n, length))
        apart = (codes[:, None] != codes[None]).sum(axis=2) + length * np.eye(n, dtype=int)
        mixed = np.abs(codes.sum(axis=0)).max() < n
        if mixed and apart.min() >= length // 4:
            return codes


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray     # a codeword per language
    weights: np.ndarray   # n-gram x bit
    reliance: np.ndarray  # per bit

    def margins(self, text: str) -> np.ndarray:
        """What each bit's classifier says, per n-gram."""
        total, n = np.zeros(self.codes.shape[1]), 0
        for found in grams(text):
            total += self.weights[found].sum(axis=0)
            n += len(found)
        return total / max(1, n) ** 0.5

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its share of the evidence (0 to 1), and whether the choice is ambiguous."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        loss = np.logaddexp(0, -self.codes * self.margins(text)) @ self.reliance
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(loss.argmin())
        rest = np.delete(share, best).max(initial=0)
        return self.languages[best], float(share[best]), bool(share[best] < 2 * rest)


def fit_languages(docs: DataFrame, sample: int = 3_000, text: str = "text",
                  language: str = "lang") -> LanguageModel:
    """Fit on the rows of ``docs`` with a language, about ``sample`` texts of each."""
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"))
    counts = {r.language: r["count"] for r in known.groupBy("language").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((1 << _BITS, 1)), np.ones(1))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    # A bounded number of texts, so a few tasks count them.
    chosen = known.where(place < share[F.col("language")]).repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), 1 << _BITS), dtype=np.int64)
        for batch in batches:
            for t, name in zip(*(c.to_pylist() for c in batch.columns)):
                for found in grams(t):
                    sums[languages.index(name)] += np.bincount(found, minlength=1 << _BITS)
        at, gram = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"language": at, "gram": gram, "n": sums[at, gram]})

    sums = np.zeros((len(languages), 1 << _BITS))
    found = (chosen.mapInArrow(count, "language long, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas())
    sums[found.language, found.gram] = found.n
    shares = (sums + 0.5) / (sums + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log(((codes == side).T @ shares) / np.maximum((codes == side).sum(axis=0), 1)[:, None] + 1e-9)
             for side in (1, -1)]
    weights = np.ascontiguousarray((sides[0] - sides[1]).T.astype(np.float32))
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]))

    def right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [(np.sign(model.margins(t)) == codes[languages.index(name)]).astype(int).tolist()
                    for t, name in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_pydict({"good": pa.array([np.sum(good, axis=0).tolist()], pa.list_(pa.int64())),
                                              "n": [len(good)]})

    rows = chosen.mapInArrow(right, "good array<long>, n long").collect()
    accuracy = (np.sum([r.good for r in rows], axis=0) + 1) / (sum(r.n for r in rows) + 2)
    reliance = np.clip(np.log(accuracy / (1 - accuracy)), 0.05, None)
    return LanguageModel(languages, codes, weights, reliance / reliance.mean())


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed table of n-gram weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, level = zip(*map(shared.value.predict, batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(scores), pa.array(level)],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text).mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean")
