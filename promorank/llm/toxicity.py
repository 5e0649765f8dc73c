"""Toxicity of texts, scored by boosted trees over a few dense features.

A lexicon is learned from labelled texts: words and beginnings of words that make up a
larger share of toxic texts than of clean ones. A document is then described by how
densely lexicon words stand in it, how many of them are near a word that addresses the
reader, and by its shares of capitals, shouted words, punctuation and words in disguise
(letters replaced by digits or symbols, or drawn out). Boosted trees turn these
features into a score, and an isotonic curve turns the score into a probability.

The labelled texts are split in two halves. Each half is described with the lexicon of the
other and scored by trees that were fitted on the other, so neither the trees nor the
curve are taken in by what was merely learned by heart. New documents get the
lexicon of both halves and the mean of both scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle
from promorank.llm.quality import held_out

#: Labelled rows of either class that a fit reads at most. Their whole texts count.
SAMPLE_ROWS = 3000
#: Documents with this score or more are called toxic.
TOXIC = 0.5
#: Entries of a lexicon at most, the texts that an entry needs, and how many times denser toxic texts must hold it.
LEXICON_SIZE = 2000
ENTRY_TEXTS = 4
ENTRY_RATIO = 4.0
#: Beginnings of words of these lengths can be entries, and whole words.
STARTS = range(4, 9)
#: A lexicon word counts as aimed at the reader this many words from a word that addresses them.
REACH = 5
TREES, TREE_DEPTH, TREE_STEP = 30, 3, 0.2

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours yourself yourselves u ur
du dich dir dein deine deinen deiner ihr euch euer eure
tu te toi ton ta tes vous votre vos
tú ti tus vosotros vosotras os vuestro vuestra usted ustedes""".split())
#: Digits and symbols that stand in for letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
FEATURES = ("share of lexicon words", "mean weight", "different lexicon words", "greatest weight", "aimed at the reader",
            "capitals", "shouted words", "exclamation and question marks", "other punctuation", "words in disguise",
            "words")


def plain_word(token: str) -> tuple[str, bool]:
    """A word in lower case without disguise, and whether it wore one."""
    word = token.strip(".,;:!?\"'()[]{}<>*#$%&|-_").lower()
    if word.isalpha() and not re.search(r"(.)\1\1", word):
        return word, False
    letters = re.sub(r"[\W\d_]", "", word.translate(DISGUISES))
    hidden = len(letters) >= 3 and re.search(r"[^\W\d_][^\w\s'’-]*[\W\d_]*[^\W\d_]", word) is not None
    short = re.sub(r"(.)\1\1+", r"\1", letters)
    return short, hidden and (short != word)


def entries_of(word: str) -> list[str]:
    """The lexicon entries that a word can match: its beginnings, and itself with an end mark."""
    return [word[:k] for k in STARTS if k <= len(word)] + [word + "$"]


class Readings(dict):
    """What tokens mean under a lexicon, worked out once each: weight in hundredths, times 8, plus three flags."""

    HIDDEN, SHOUTED, YOU = 1, 2, 4

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon
        self.roots = {entry[:STARTS[0]] for entry in lexicon if len(entry) >= STARTS[0]} | {e for e in lexicon if e[-1] == "$"}

    def __missing__(self, token: str) -> int:
        word, hidden = plain_word(token)
        known = word[:STARTS[0]] in self.roots or word + "$" in self.roots
        weight = max(self.lexicon.get(e, 0.0) for e in entries_of(word)) if known else 0.0
        shouted = len(token) > 2 and token.isupper()
        value = int(100 * weight) * 8 + self.HIDDEN * hidden + self.SHOUTED * shouted + self.YOU * (word in SECOND_PERSON)
        if len(self) > 500_000:
            self.clear()
        self[token] = value
        return value


def describe(text: str, readings: Readings) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    tokens = text.split()
    codes = np.fromiter(map(readings.__getitem__, tokens), np.int64, len(tokens))
    weights = (codes >> 3) / 100
    hits, you = np.flatnonzero(weights), np.flatnonzero(codes & Readings.YOU)
    after = np.searchsorted(you, hits)
    edge = np.concatenate([[-REACH - 1], you, [len(tokens) + REACH + 1]])
    aimed = np.count_nonzero((hits - edge[after] <= REACH) | (edge[after + 1] - hits <= REACH))
    letters, n = max(len(text), 1), max(len(tokens), 1)
    data = np.frombuffer(text.encode(), np.uint8)
    marks = np.bincount(data, minlength=256)
    shouts = marks[ord("!")] + marks[ord("?")]
    return [len(hits) / n, weights.sum() / n, len({tokens[i].lower() for i in hits}), weights.max(initial=0.0), aimed / n,
            marks[65:91].sum() / letters, np.count_nonzero(codes & Readings.SHOUTED) / n, shouts / letters,
            (marks[33:48].sum() + marks[58:65].sum() + marks[91:97].sum() + marks[123:127].sum() - shouts) / letters,
            np.count_nonzero(codes & Readings.HIDDEN) / n, float(np.log1p(len(tokens)))]


def features(text: Column, lexicon: dict[str, float] | tuple[dict[str, float], ...], choice: Column | None = None) -> Column:
    """The features of a text as a vector; null counts as empty. With several lexicons, ``choice`` names one per row."""
    books = lexicon if isinstance(lexicon, tuple) else (lexicon,)

    @F.pandas_udf("array<double>")
    def described(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        readings = [Readings(book) for book in books]
        for texts, which in batches:
            yield pd.Series([describe(t, readings[k]) for t, k in zip(texts, which)])

    return array_to_vector(described(F.coalesce(text, F.lit("")), F.lit(0) if choice is None else choice))


def learn_lexicons(sample: DataFrame) -> tuple[dict[str, float], dict[str, float], dict[str, float]]:
    """Lexicons of the halves 0 and 1 of ``sample`` (``text, toxic, half``), and of both together.

    An entry's weight is the logarithm of how much denser toxic texts hold it than clean ones. Only
    the strongest ``LEXICON_SIZE`` entries of each leave the cluster.
    """

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                held: Counter = Counter()
                tokens = Counter(text.split())
                for token, times in tokens.items():
                    for entry in entries_of(plain_word(token)[0]):
                        held[entry] += times
                yield pd.DataFrame({"entry": held.keys(), "share": np.array(list(held.values()), float) / max(tokens.total(), 1),
                                    "toxic": toxic, "half": half})

    rows = sample.select(F.coalesce("text", F.lit("")).alias("text"), "toxic", "half")
    size = {(r.half, r.toxic): r["count"] for r in rows.groupBy("half", "toxic").count().collect()}
    held = settle(rows.mapInPandas(shares, "entry string, share double, toxic int, half int")
                  .groupBy("entry").agg(*[F.sum(F.when((F.col("half") == h) & (F.col("toxic") == t), value).otherwise(0.0))
                                          .alias(f"{name}{h}{t}") for h in (0, 1) for t in (0, 1)
                                          for name, value in (("share", F.col("share")), ("texts", F.lit(1.0)))]))

    def lexicon(halves: tuple[int, ...]) -> dict[str, float]:
        def density(toxic: int) -> Column:
            # An entry is taken to stand once in a hundred texts of a hundred words besides.
            return ((sum(F.col(f"share{h}{toxic}") for h in halves) + 1e-4)
                    / (sum(size.get((h, toxic), 0) for h in halves) + 1))

        ratio = density(1) / density(0)
        texts = sum(F.col(f"texts{h}1") for h in halves)
        best = (held.filter((texts >= ENTRY_TEXTS) & (ratio >= ENTRY_RATIO) & (F.col("entry") != "$"))
                .select("entry", F.log(ratio).alias("weight"), (F.log(ratio) * texts).alias("strength"))
                .orderBy(F.desc("strength"), "entry").limit(LEXICON_SIZE).collect())
        return {r.entry: r.weight for r in best}

    return lexicon((0,)), lexicon((1,)), lexicon((0, 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, two sets of trees and the curve to a probability; without trees every text gets ``share``."""

    lexicon: dict[str, float]
    trees: tuple[GBTClassificationModel, ...]
    curve: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, column: str = "toxicity") -> DataFrame:
        """``docs`` without their text, with the probability from 0 to 1 that it is toxic."""
        rest = [c for c in docs.columns if c != "text"]
        if self.curve is None:
            return docs.select(*rest, F.lit(self.share).alias(column))
        rows = docs.select(F.struct(*rest).alias("row"), features(F.col("text"), self.lexicon).alias("features"))
        margins = [F.col(f"raw{k}") for k in range(len(self.trees))]
        for k, trees in enumerate(self.trees):
            rows = with_margin(trees, rows, f"raw{k}")
        rows = self.curve.transform(rows.withColumn("margin", sum(margins) / len(margins)))
        return rows.select("row.*", F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0)).alias(column))


def with_margin(trees: GBTClassificationModel, rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with what the trees say about their ``features``: above 0 for toxic."""
    judged = trees.copy().setRawPredictionCol("votes").setProbabilityCol("").setPredictionCol("").transform(rows)
    return judged.withColumn(column, vector_to_array("votes")[1]).drop("votes")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``) whose ``labels`` give ``toxic`` as 1 or 0.

    Documents kept for testing are not read. Up to ``SAMPLE_ROWS`` labels of either class are
    drawn by a hash of their doc_id. Other labels, and labels without a document, count for
    nothing; a document with both labels counts as both. Unless both halves hold both classes
    there is nothing to tell apart, and every text gets the share of toxic labels.
    """
    marks = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    count = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    drawn = [marks.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for t in (0, 1)]
    sample = settle(docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
                    .withColumn("half", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int")))
    seen = {(r.half, r.toxic): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    if len(seen) < 4:
        return ToxicityModel({}, (), None, count.get(1, 0) / max(sum(count.values()), 1))
    first, second, whole = learn_lexicons(sample)
    # The sample holds the classes in other shares than the corpus does.
    weight = {t: count[t] / (seen[0, t] + seen[1, t]) for t in (0, 1)}
    rows = settle(sample.select("half", F.col("toxic").cast("double").alias("label"),
                                F.when(F.col("toxic") == 1, weight[1]).otherwise(weight[0]).alias("weight"),
                                features(F.col("text"), (second, first), F.col("half")).alias("features"))).coalesce(1)
    learner = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=TREE_STEP, minInstancesPerNode=3, seed=7)
    trees = tuple(learner.fit(rows.filter(F.col("half") == h)) for h in (0, 1))
    judged = with_margin(trees[1], rows.filter("half = 0"), "margin").unionByName(
        with_margin(trees[0], rows.filter("half = 1"), "margin"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight",
                               predictionCol="probability").fit(judged)
    return ToxicityModel(whole, trees, curve, 0.0)


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = corpus_table(spark, root, "documents")
    model = fit_toxicity(docs, corpus_table(spark, root, "labels"))
    return (model.score(docs.select("doc_id", "text"), "score")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")))
