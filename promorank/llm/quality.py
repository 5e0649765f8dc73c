"""Text quality judged by which labelled texts help to compress a document.

Two zstandard dictionaries are trained, one from good and one from bad texts. A
document that resembles the good texts gets shorter with their dictionary. The
difference of the two compressed sizes, divided by their sum, is turned into a
probability by a logistic curve fitted on labelled texts that neither dictionary
has seen. The curve also takes how far the text shrinks at all: texts that repeat a
few words shrink to almost nothing with either dictionary.

The model is fitted on a bounded sample of labelled rows and is a few hundred
kilobytes; every document is then scored over its whole text. Long texts are
compressed in pieces, because a dictionary only helps until the text has repeats of
its own to refer to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, whole_text

#: Labelled rows of either class that a fit reads at most, and the longest text among them.
#: Longer texts are compressed in pieces of that size, so that the curve has seen their like.
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 112_640
#: Dictionaries are trained on pieces of this size, about that of a small document.
PIECE_BYTES = 4096
LEVEL = 3
#: Documents with a lower score are rejected.
ACCEPT = 0.3


def compression_signs(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text (bad - good) / (bad + good) of the compressed sizes, and the logarithm of their share of the text.

    The first is above 0 where the good dictionary helps more. Sizes are sums over the pieces of a text.
    """
    cut = [[t[i:i + SAMPLE_BYTES] for i in range(0, max(len(t), 1), SAMPLE_BYTES)] for t in texts]
    sizes = []
    for raw in (good, bad):
        words = zstandard.ZstdCompressionDict(raw)
        words.precompute_compress(level=LEVEL)
        tool = zstandard.ZstdCompressor(dict_data=words, write_dict_id=False, write_content_size=False)
        sizes.append(np.array([sum(len(tool.compress(p)) for p in pieces) for pieces in cut], dtype=float))
    both = sizes[0] + sizes[1]
    lengths = np.array([len(t) for t in texts], dtype=float)
    return np.column_stack([(sizes[1] - sizes[0]) / both, np.log(both / (2 * lengths + 20))])


def logistic_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``x``, and a last one for all rows, of P(y = 1), by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = probability(design[:, :-1], weights)
        slope = design.T @ (y - p) - 1e-4 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the curve from compressed sizes to a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is good; null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                signs = compression_signs(list(texts), model.good, model.bad)
                yield pd.Series(probability(signs, np.array(model.weights)))

        return quality(F.coalesce(text, F.lit("")).cast("binary"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its identifier."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id, text``) whose ``labels`` give a ``quality`` of 1 (good) or 0 (bad).

    Documents kept for testing are not read. Up to ``SAMPLE_ROWS`` labels of either
    class are drawn by a hash of their doc_id, and only their texts are fetched; empty
    and very long ones are left out. Half train the dictionaries and half the curve.
    Other labels, and labels without a document, count for nothing. Without at least
    two texts of both classes there is nothing to tell apart: every text then gets
    the share of good labels as its score.
    """
    marks = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    count = {r.quality: r["count"] for r in marks.groupBy("quality").count().collect()}
    drawn = [marks.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
             for q in (1, 0)]
    rows = (docs.select("doc_id", whole_text("text").cast("binary").alias("text"))
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
            .filter(F.length("text").between(1, SAMPLE_BYTES)).collect())
    rows.sort(key=lambda r: (r.doc_id, r.quality))
    sample = {q: [bytes(r.text) for r in rows if r.quality == q] for q in (1, 0)}
    if min(map(len, sample.values())) < 2:
        odds = np.log((count.get(1, 0) + 1) / (count.get(0, 0) + 1))
        return QualityModel(bytes(8), bytes(8), (0.0, 0.0, float(odds)))

    def dictionary(texts: list[bytes]) -> bytes:
        pieces = [t[i:i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
        try:
            size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 8)
            return zstandard.train_dictionary(size, pieces).as_bytes()
        except zstandard.ZstdError:  # too few texts to find repeated parts in: the texts themselves serve
            return b"".join(texts)[-DICTIONARY_BYTES:]

    good, bad = (dictionary(sample[q][::2]) for q in (1, 0))
    seen = [compression_signs(sample[q][1::2], good, bad) for q in (1, 0)]
    weights = logistic_fit(np.concatenate(seen), np.repeat([1.0, 0.0], [len(seen[0]), len(seen[1])]))
    # The curve saw both classes in other shares than the corpus has.
    weights[-1] += np.log(count[1] / count[0]) - np.log(len(seen[0]) / len(seen[1]))
    return QualityModel(good, bad, tuple(weights.tolist()))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = corpus_table(spark, root, "documents")
    model = fit_quality(docs, corpus_table(spark, root, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))
