"""Lines that repeat earlier lines, removed from a corpus by an exact set-similarity join.

A line is the set of its five-word shingles (a shorter line is one shingle). Two lines
match if their sets have a Jaccard similarity of at least 0.75. Of lines that match,
the later one goes; lines are ordered by document and place.

The shingles of a line are ordered by rarity. Lines that match must share a shingle
in the first quarter or so of this order, the prefix, so only prefixes are joined.
Lengths and the places of shared shingles rule out most other pairs, and so does a
bitmap of parities, which can't differ in more bits than the sets do in shingles. What
is left is verified on the full sets.

Equal sets are joined once, as their first line. Each line is first compared with the
earliest line under each shingle; only lines that are not removed by then are compared
with all earlier ones. Large groups of copies thus need few comparisons each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle, stored, stored_meanwhile, whole_text
from promorank.llm.wordcodes import PLACES, SHINGLE, mixed, sequences, word_codes, words_at

#: Texts are worked through in chunks of about so many bytes.
CHUNK_BYTES = 3 << 20
#: Describing lines takes about 50 times the memory of their texts, so it gets smaller chunks.
DESCRIBED_BYTES = 1 << 20
#: A shingle counts as frequent if at least one in so many is this one.
FREQUENT = 200_000
#: Shingles are compared in so many rounds, each of which has only its own share of them on disk.
ROUNDS = 2
#: The largest bitmap of places, in bits: 16 MB.
MOST_BITS = 1 << 27


class LineChunk:
    """The words of all lines of some texts in one array; lines without words are left out."""

    def __init__(self, keys: list[int], texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        self.words, starts = words_at(data)
        per_line = np.bincount(np.searchsorted(np.flatnonzero(data == 10), starts))
        lines = np.flatnonzero(per_line)
        self.sizes = per_line[lines]
        counts = np.array([t.count(b"\n") + 1 for t in texts])
        firsts = np.cumsum(counts) - counts
        text = np.searchsorted(firsts, lines, side="right") - 1
        self.keys, self.numbers = np.array(keys, np.int64)[text], (lines - firsts[text]).astype(np.int32)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Line index and code of every shingle; repeats within a line are left in."""
        starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        codes = sequences(self.words, SHINGLE)
        inside = np.flatnonzero(owner[:len(codes)] == owner[SHINGLE - 1:]) if len(codes) else np.empty(0, np.int64)
        owners, found = [owner[inside]], [codes[inside]]
        for length in range(1, SHINGLE):
            short = np.flatnonzero(self.sizes == length)
            if len(short):
                owners.append(short)
                found.append(sequences(self.words, length)[starts[short]])
        return np.concatenate(owners), np.concatenate(found)


def line_chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[LineChunk]:
    """The lines of ``doc_id, body`` rows, in chunks of about ``size`` bytes; chunks without words are left out."""
    keys, texts, total = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            texts.append(text.as_py())
            total += len(texts[-1])
            if total >= size:
                chunk = LineChunk(keys, texts)
                keys, texts, total = [], [], 0
                if len(chunk.words):
                    yield chunk
    if texts and len((chunk := LineChunk(keys, texts)).words):
        yield chunk


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """The shingles that make up at least ``1 / FREQUENT`` of all in some chunk and overall, the rarest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in line_chunks(batches):
            found, counts = np.unique(chunk.shingles()[1], return_counts=True)
            often = counts * FREQUENT >= max(counts.sum(), 2 * FREQUENT)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often], np.uint64(0)).view(np.int64)),
                 pa.array(np.append(counts[often], counts.sum()))], names=["code", "n"])

    counts = texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = settle(counts)
    total = counts.filter("code = 0").agg(F.sum("n")).first()[0] or 0
    frequent = counts.filter((F.col("code") != 0) & (F.col("n") * FREQUENT >= total)).toPandas()
    return frequent.sort_values(["n", "code"])["code"].to_numpy(np.int64).view(np.uint64)


def rarity_order(line: np.ndarray, code: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Sort shingles by line; within a line come those of rank 0 by code, then the frequent ones by rank."""
    if line.max(initial=0) >= 1 << 21:
        return np.lexsort((code, rank, line))
    # One number holds it all, which sorts several times faster than three keys.
    within = np.where(rank > 0, rank.astype(np.uint64) + np.uint64(1 << 42), code >> np.uint64(22))
    return np.argsort((line.astype(np.uint64) << np.uint64(43)) | within)


def describe_lines(texts: DataFrame) -> DataFrame:
    """Per line with words ``doc_id, line, set_key, size, parity0, parity1`` and its ``prefix``.

    The prefix is null where the same set came up earlier in the chunk.
    """
    frequent = frequent_shingles(texts)
    shared = texts.sparkSession.sparkContext.broadcast((np.sort(frequent), np.argsort(frequent) + 1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for chunk in line_chunks(batches, DESCRIBED_BYTES):
            line, code = chunk.shingles()
            rank = np.zeros(len(code), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                rank = np.where(known[at] == code, ranks[at], 0)
            order = rarity_order(line, code, rank)
            line, code = line[order], code[order]
            new = np.append(True, (line[1:] != line[:-1]) | (code[1:] != code[:-1]))
            line, code = line[new], code[new]
            size = np.bincount(line, minlength=len(chunk.sizes))
            start = np.cumsum(size) - size
            spread = mixed(code * PLACES[9])
            set_key = np.add.reduceat(spread, start)
            parities = [np.bitwise_xor.reduceat(np.where(
                (code >> np.uint64(63)) == side, np.uint64(1) << (spread >> np.uint64(58)), np.uint64(0)), start)
                for side in (0, 1)]
            length = size - (3 * size + 3) // 4 + 1
            first = np.zeros(len(size), bool)
            first[np.unique(set_key, return_index=True)[1]] = True
            length = np.where(first, length, 0)
            wanted = np.arange(len(code)) - start[line] < length[line]
            offsets = pa.array(np.append(0, np.cumsum(length)).astype(np.int32), mask=np.append(~first, False))
            prefix = pa.ListArray.from_arrays(offsets, pa.array(code[wanted].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.keys), pa.array(chunk.numbers), pa.array(set_key.view(np.int64)),
                 pa.array(size.astype(np.int32)), *(pa.array(p.view(np.int64)) for p in parities), prefix],
                names=["doc_id", "line", "set_key", "size", "parity0", "parity1", "prefix"])

    return texts.mapInArrow(describe, "doc_id long, line int, set_key long, size int, parity0 long, parity1 long, "
                                      "prefix array<long>")


def may_match(a: str, b: str) -> Column:
    """Length, position and parity filters on two members that share a shingle; none drops a match."""
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    rest = F.least(*(F.col(f"{x}.size") - F.col(f"{x}.place") for x in (a, b)))
    before = F.least(F.col(f"{a}.place"), F.col(f"{b}.place"))
    differing = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in ("parity0", "parity1")),
                    F.lit(0))
    return ((4 * F.least(f"{a}.size", f"{b}.size") >= 3 * F.greatest(f"{a}.size", f"{b}.size"))
            & (7 * (rest + before) >= 3 * sizes) & (7 * differing <= sizes))


def place_filter(places: DataFrame) -> Callable[..., Column]:
    """A test whether a ``doc_id``, or a ``doc_id`` and ``line``, may be among ``places``; some others pass too.

    ``places`` has one column of (doc_id, line). The filter is a bitmap of bounded size
    that goes to all tasks. The more places there are, the more others pass.
    """
    size = min(max(1 << 16, 1 << (32 * places.count()).bit_length()), MOST_BITS)

    def bit(*columns: str | Column) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(size))

    place = F.col(places.columns[0])
    doc, line = place["doc_id"], place["line"]
    words = (places.select(bit(doc).alias("bit")).union(places.select(bit(doc, line)))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(size >> 6, np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = places.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def is_set(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return lambda *columns: is_set(bit(*columns))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Per later line ``set_key`` the earliest line (``match``) of the pairs whose full sets match.

    ``pairs`` has ``set_key`` and ``at`` of the later line, and ``match``: places are (doc_id, line).
    """
    pairs = stored(pairs.distinct())
    holds = place_filter(pairs.select("at").union(pairs.select("match")))

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lines in batches:
            yield pd.Series([line_set(word_codes(line)).tobytes() for line in lines], dtype=object)

    @F.pandas_udf("boolean")
    def match(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([similar(a, b) for a, b in zip(first, second)], dtype=bool)

    # Lines are picked where their texts are read, so no texts are sent about.
    lines = (texts.filter(holds("doc_id"))
             .select("doc_id", F.posexplode(F.split(F.col("body").cast("string"), "\n")).alias("line", "text"))
             .filter(holds("doc_id", "line"))
             .select(F.struct("doc_id", "line").alias("at"), F.col("text").cast("binary").alias("text")))
    sets = settle(lines.select("at", packed("text").alias("shingles")))
    return (pairs.join(sets, "at")
            .join(sets.select(F.col("at").alias("match"), F.col("shingles").alias("other")), "match")
            .filter(match("shingles", "other")).groupBy("set_key").agg(F.min("match").alias("match")))


def line_set(words: np.ndarray) -> np.ndarray:
    return np.unique(sequences(words, min(SHINGLE, len(words))))


def similar(first: bytes, second: bytes) -> bool:
    x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 4 * common >= 3 * (len(x) + len(y) - common)


def in_rounds(step: Callable[[Callable[[DataFrame], DataFrame]], DataFrame]) -> DataFrame:
    """What ``step`` makes of all shingles, a share of them after the other.

    ``step`` gets a function that leaves a table only the rows of the share. What it
    shuffles is on disk for one share at a time.
    """
    return reduce(DataFrame.unionByName, [
        stored(step(lambda rows, k=k: rows.filter(F.pmod("shingle", F.lit(ROUNDS)) == k))) for k in range(ROUNDS)])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, match`` of every line that matches an earlier one.

    ``docs`` has ``doc_id`` and ``text``; lines are counted from 0 and end with a line
    feed. ``match`` is the place (doc_id, line) of an earlier line: of the first equal
    set, or else of a similar one. Lines without words, null and empty texts match
    nothing. Documents without an identifier are left alone.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), whole_text("text").cast("binary").alias("body"))
    same = Window.partitionBy("shingle")
    with stored_meanwhile(describe_lines(texts)) as described:
        lines = stored(described.select("doc_id", "line", "set_key"))
        firsts = stored(described.groupBy("set_key").agg(
            F.min(F.struct("doc_id", "line", "size", "parity0", "parity1")).alias("x"), F.count(F.lit(1)).alias("copies"))
            .select("set_key", F.struct("x.doc_id", "x.line").alias("at"), "x.size", "x.parity0", "x.parity1", "copies"))
        # Only what finds shared shingles is dealt out; few are shared, and only those get the rest.
        shared = in_rounds(lambda share: (
            share(described.select("set_key", F.posexplode("prefix").alias("place", "shingle")))
            .withColumn("low", F.min("set_key").over(same)).withColumn("high", F.max("set_key").over(same))
            .filter("low != high").select("shingle", "set_key", "place").distinct()))
    sets = stored(shared.groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct("place", "shingle"))).alias("found"))
                  .join(firsts, "set_key"))

    def members(of: DataFrame, *columns: str | Column) -> DataFrame:
        return (of.select("*", F.posexplode("found").alias("nth", "x"))
                .select("x.shingle", "x.place", "set_key", "at", "size", "parity0", "parity1", *columns))

    each = members(sets)
    earliest = each.groupBy("shingle").agg(
        F.min(F.struct("at", "set_key", "size", "place", "parity0", "parity1")).alias("x"))
    pairs = (each.alias("y").join(earliest, "shingle").filter((F.col("x.at") < F.col("y.at")) & may_match("x", "y"))
             .select("y.set_key", "y.at", F.col("x.at").alias("match")))
    near = settle(verified(pairs, texts))
    rest = stored(sets.join(near, "set_key", "left_anti"))
    # Two lines may share several shingles; they are paired under the first of them only.
    earlier = F.slice("found.shingle", F.lit(1), F.col("nth")).alias("earlier")

    def with_all(share: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return (share(members(rest, earlier)).alias("y").join(share(members(sets, earlier)).alias("x"), "shingle")
                .filter((F.col("x.at") < F.col("y.at")) & may_match("x", "y")
                        & ~F.arrays_overlap("x.earlier", "y.earlier"))
                .select("y.set_key", "y.at", F.col("x.at").alias("match")))

    near = near.unionByName(verified(in_rounds(with_all), texts))

    matches = firsts.filter("copies > 1").select("set_key", "at").join(near, "set_key", "full")
    return (lines.join(matches, "set_key")
            .withColumn("match", F.when(F.col("at") < F.struct("doc_id", "line"), F.col("at")).otherwise(F.col("match")))
            .filter("match is not null").select("doc_id", "line", "match"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that match earlier ones; documents that lose all their words go too.

    All columns stay. Documents that had no words, or no identifier, stay as they are.
    """
    gone = (repeated_lines(docs).groupBy(F.col("doc_id").alias("of_doc"))
            .agg(F.collect_set("line").alias("gone_lines")))
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, i: ~F.array_contains("gone_lines", i)), "\n")
    rows = (docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == F.col("of_doc"), "left")
            .withColumn("kept", F.when(F.col("gone_lines").isNull(), F.col("doc.text")).otherwise(kept))
            .filter(F.col("gone_lines").isNull() | F.col("kept").rlike(r"[^ \t-\r]")))
    return rows.select(F.col("doc").withField("text", F.col("kept")).alias("doc")).select("doc.*")


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document of ``documents`` the lines that repeat earlier ones, with the places they repeat."""
    docs = corpus_table(spark, root, "documents")
    found = (repeated_lines(docs).groupBy("doc_id")
             .agg(F.array_sort(F.collect_list(F.struct("line", "match"))).alias("repeated")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"), "repeated"))
