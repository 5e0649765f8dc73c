"""What each quality filter removes, alone and after the others.

A corpus is often cleaned by a row of simple filters. Which documents a filter removes
depends on the filters before it, so a filter can look useful only because of its place.
The audit counts, for every order of five filters and every source, what each step
removes, what an earlier step had already caught, and what good or toxic documents go.

Every text is read once by a transducer over its UTF-8 bytes. Its tables say for a state
and a byte which state follows and what is to be counted: the start of a word, a capital,
a code point, a symbol. The words go into a hash table in which equal hashes count as
equal words only if their bytes agree. What is left of a document is a set of failed
filters, so the 120 orders are worked out on a few counts per source.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, whole_text
from promorank.llm.wordcodes import WORD_PLACES, mixed, odd_numbers

#: Filters in alphabetical order; a document's failures are a sum of their bits.
FILTERS = "ABCDE"
#: Filter A asks for so many words.
FEWEST_WORDS = 200
#: Filter B asks for so many distinct words in a hundred.
LEAST_DISTINCT = 50
#: Filter C allows so many capitals in a hundred code points.
MOST_CAPITALS = 2
#: Filter D allows none of these.
SYMBOLS = b"#$%&*|"
#: Longer texts are read in parts of about this many bytes, cut at white space.
PART_BYTES = 1 << 20

#: States of the transducer: between words and inside one.
GAP, WORD = 0, 1
#: What a byte can add to: words, capitals, code points, symbols.
NEW_WORD, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
#: The bit of filter E, which needs more than one text to decide.
COPY = 16


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state for every byte, and what is counted for every state and byte.

    The next state depends on the byte alone, so all states of a text are found at once.
    """
    byte = np.arange(256)
    follows = np.where(np.isin(byte, [9, 10, 11, 12, 13, 32]), GAP, WORD).astype(np.uint8)
    counted = (CAPITAL * ((byte >= 65) & (byte <= 90)) + CODE_POINT * ((byte & 0xC0) != 0x80)
               + SYMBOL * np.isin(byte, list(SYMBOLS)))
    return follows, np.stack([counted + NEW_WORD * (follows == WORD), counted]).astype(np.uint8)


FOLLOWS, COUNTED = transducer()
#: A number for each byte value, from which words are hashed.
LETTERS = odd_numbers(256, seed=21)


def span_codes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of bytes."""
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    parts = LETTERS[data[np.repeat(starts, sizes) + place]] * WORD_PLACES[place & (len(WORD_PLACES) - 1)]
    return mixed(np.add.reduceat(parts, first) + sizes.astype(np.uint64))


def same_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray, other: np.ndarray) -> bool:
    """Whether the spans at ``a`` and ``b`` hold the same bytes, pair by pair."""
    if not np.array_equal(sizes, other):
        return False
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.array_equal(data[np.repeat(a, sizes) + place], data[np.repeat(b, sizes) + place])


class WordTable:
    """The distinct words of texts: hashes in order, each with its text and the span of its first word."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.owners, self.codes, self.starts, self.sizes = (np.empty(0, t) for t in (int, np.uint64, int, int))

    def insert(self, owners: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bool:
        """Add words of texts; False if two different words of a text share a hash, so that the table can't be used."""
        codes = np.concatenate([self.codes, span_codes(self.data, starts, sizes)])
        owners, starts, sizes = (np.concatenate(pair) for pair in (
            (self.owners, owners), (self.starts, starts), (self.sizes, sizes)))
        order = np.lexsort([codes, owners])
        owners, codes, starts, sizes = owners[order], codes[order], starts[order], sizes[order]
        again = np.flatnonzero((codes[1:] == codes[:-1]) & (owners[1:] == owners[:-1])) + 1
        same = same_spans(self.data, starts[again], starts[again - 1], sizes[again], sizes[again - 1])
        self.owners, self.codes, self.starts, self.sizes = (np.delete(v, again) for v in (owners, codes, starts, sizes))
        return same


def text_counts(texts: list[bytes]) -> np.ndarray:
    """A row for every UTF-8 text: words, distinct words, capitals, code points and symbols.

    The texts are read as one, each followed by a line break.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    table, exact, at = WordTable(data), True, 0
    totals = np.zeros((len(texts), 4), np.int64)
    while at < len(data):
        end = min(at + PART_BYTES, len(data))
        while end < len(data) and FOLLOWS[data[end]] == WORD:  # every part ends with a whole word or a gap
            ahead = np.flatnonzero(FOLLOWS[data[end:end + PART_BYTES]] == GAP)
            end += int(ahead[0]) if len(ahead) else PART_BYTES
        part = data[at:end]
        states = FOLLOWS[part]
        before = np.concatenate([[GAP], states[:-1]])
        events = COUNTED[before, part]
        first, last = np.searchsorted(bounds, [at, end - 1], side="right")
        cuts = np.concatenate([[0], bounds[first:last] - at])
        for column, kind in enumerate((NEW_WORD, CAPITAL, CODE_POINT, SYMBOL)):
            totals[first:last + 1, column] += np.add.reduceat((events & kind) > 0, cuts, dtype=np.int64)
        starts = np.flatnonzero(events & NEW_WORD)
        if len(starts) and exact:
            ends = np.flatnonzero((before == WORD) & (states == GAP))
            ends = np.append(ends, len(part)) if states[-1] == WORD else ends
            exact = table.insert(np.searchsorted(bounds, starts + at, side="right"), starts + at, ends - starts)
        at = end
    words, capitals, code_points, symbols = totals.T
    distinct = np.bincount(table.owners, minlength=len(texts)) if exact else [len(set(t.split())) for t in texts]
    return np.column_stack([words, distinct, capitals, code_points - 1, symbols])


COUNT_SCHEMA = "words long, distinct_words long, capitals long, code_points long, symbols long"


def counted_text(text: Column) -> Column:
    """``text_counts`` of a binary column, as a struct."""
    names = [c.split()[0] for c in COUNT_SCHEMA.split(", ")]

    @F.pandas_udf(COUNT_SCHEMA)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ends = np.cumsum([len(t) for t in texts]) // PART_BYTES  # as many texts at once as make up a part
            rows = [text_counts(list(group)) for _, group in texts.groupby(ends)]
            yield pd.DataFrame(np.concatenate(rows) if rows else [], columns=names)

    return count(text)


def text_failures(counts: Column) -> Column:
    """The bits of the filters A to D that a text with these counts fails."""
    fails = [counts["words"] < FEWEST_WORDS,
             100 * counts["distinct_words"] < LEAST_DISTINCT * counts["words"],
             100 * counts["capitals"] > MOST_CAPITALS * counts["code_points"],
             counts["symbols"] > 0]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source and set of failed filters: ``part, failed, documents, good, toxic``.

    Filter E removes a document whose text stands under a smaller doc_id anywhere in
    the table. Equal texts are first counted by source and label, so thousands of copies are
    a few rows when their smallest doc_id is looked for. A null text is empty, a null
    source is the empty string, and a null doc_id is no larger than any other. Rows that
    repeat a doc_id all count, but aren't copies of one another. A document with several
    labels is good, or toxic, if one of them says so. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("_good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("_toxic"))
    text = whole_text("text").cast("binary")
    read = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("body"), counted_text(text).alias("counts"))
            .select("doc_id", "part", "body", text_failures(F.col("counts")).alias("failed"))
            .groupBy("doc_id", "part", "body", "failed").agg(F.count(F.lit(1)).alias("rows"))
            .join(marks, "doc_id", "left"))
    sure = [F.coalesce(c, F.lit(0)).alias(c[1:]) for c in ("_good", "_toxic")]
    cells = (read.groupBy("body", "failed", "part", *sure)
             .agg(F.sum("rows").alias("documents"), F.min("doc_id").alias("first"),
                  F.min_by("rows", "doc_id").alias("first_rows"),
                  F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("nameless")))
    smallest = F.min("first").over(Window.partitionBy("body"))
    originals = F.col("nameless") + F.when(F.col("first") == F.col("smallest"), F.col("first_rows")).otherwise(0)
    both = F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                   F.struct((F.col("failed") + COPY).alias("failed"), (F.col("documents") - F.col("originals")).alias("n")))
    return (cells.withColumn("smallest", smallest).withColumn("originals", originals)
            .select("part", "good", "toxic", F.explode(both).alias("cell"))
            .filter("cell.n > 0").groupBy("part", F.col("cell.failed").alias("failed"))
            .agg(F.sum("cell.n").alias("documents"), F.sum(F.col("cell.n") * F.col("good")).alias("good"),
                 F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic")))


def filter_bits(letters: Column) -> Column:
    """The bits of the filters named in a string."""
    return F.aggregate(F.filter(F.split(letters, ""), lambda c: c != ""), F.lit(0),
                       lambda total, c: total + F.pow(F.lit(2), F.ascii(c) - ord("A")).cast("int"))


def audit_orders(failed: DataFrame) -> DataFrame:
    """What every step of every order of the filters does, from the output of ``failed_filters``.

    ``shapley`` is what a filter removes, added up over all orders: a document that
    fails k filters falls to each of them in one order out of k.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = (failed.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("here", filter_bits(F.substring("filter_order", F.col("step"), F.lit(1))))
             .withColumn("before", filter_bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))))
    fails = F.col("failed").bitwiseAND(F.col("here")) > 0
    gone = F.col("failed").bitwiseAND(F.col("before")) > 0
    share = F.lit(len(orders)) / F.bit_count("failed")

    def count(which: Column, column: str | Column = "documents") -> Column:
        return F.sum(F.when(which, F.col(column) if isinstance(column, str) else column).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"), count(F.col("failed") == F.col("here")).alias("unique_fails"),
        count(fails & ~gone, "good").alias("good_lost"), count(fails & ~gone, "toxic").alias("toxic_lost"),
        count(fails, F.col("documents") * share.cast("long")).alias("shapley"))


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit over ``documents`` and ``labels``, one row per source, order and step."""
    return audit_orders(failed_filters(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")))
