"""Near-duplicate documents: MinHash bands propose, odd sketches sift, full sets confirm.

Documents are sets of five-word shingles. Documents that agree in one of ``BANDS``
bands of MinHash samples are candidates. Of two documents with a similarity of 0.75,
fewer than 3 in 100,000 agree in none. All samples of a document are also folded
into a bitmap of parities, its odd sketch: the number of bits in which two sketches
differ tells how many samples do, and so sorts out most candidates that are not
alike. What is left is confirmed on the full sets of both documents.

Equal sets are represented by their smallest document. In a crowded band each
member is first compared with one other member, over a few rounds with different
ones, which joins most copies. Where members are still apart, as documents are that
share a long passage and little else, they are told apart by what they do not have in
common (see ``pairs_apart``). So large groups need about as many comparisons as they
have members, whether they are alike or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promorank.llm.components import connected_components
from promorank.llm.corpus import corpus_table, settle, small_table, whole_text
from promorank.llm.wordcodes import PLACES, mixed, odd_numbers, shingle_set, word_codes

#: Linked documents share at least this percentage of the shingles that either has.
PERCENT = 75
BANDS, ROWS = 40, 5
FACTORS = (odd_numbers(BANDS * ROWS, seed=7) >> np.uint64(31)).astype(np.uint32) | np.uint32(1)
SHIFTS = (odd_numbers(BANDS * ROWS, seed=8) >> np.uint64(32)).astype(np.uint32)
SKETCH_WORDS = 8
#: Sketches of documents with a similarity of 0.75 differ in 83 of 512 bits, give or take 10, and
#: those of more similar ones in fewer. Only one pair in 100,000 differs in more than this.
SKETCH_LIMIT = 126
ROUNDS = 2
#: Where no more members than this are apart from the main part of their group, they are compared with all of it.
FEW = 64
#: So many members of a larger group are looked at to see what its members have in common.
MODELS = 15


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions the smallest value over a set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048, None] * FACTORS + SHIFTS).min(axis=0), out=least)
    return least


def band_codes(samples: np.ndarray) -> np.ndarray:
    """One code per band; equal codes mean that all samples of the band agree."""
    bands = samples.astype(np.uint64).reshape(BANDS, ROWS) * PLACES[:ROWS]
    return mixed(bands.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parities of how many samples fall on each bit of a bitmap."""
    places = mixed(samples.astype(np.uint64) * PLACES[8] + np.arange(len(samples), dtype=np.uint64))
    odd = np.bincount((places >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, sketch`` of every document; without words the last two are null."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["body"]):
                shingles = shingle_set(word_codes(text))
                samples = minhash_samples(shingles) if len(shingles) else None
                rows.append((key, len(shingles), set_key(shingles),
                             None if samples is None else band_codes(samples),
                             None if samples is None else odd_sketch(samples)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.select("doc_id", whole_text("text").cast("binary").alias("body")).mapInPandas(
        sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its sorted shingles as packed 64-bit numbers."""
    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_set(word_codes(t)).tobytes() for t in texts], dtype=object)

    return docs.select("doc_id", packed(whole_text("text").cast("binary")).alias("shingles"))


def alike(first: bytes, second: bytes) -> bool:
    """Whether two packed sets are similar enough to be linked."""
    x, y = np.frombuffer(first, np.uint64), np.frombuffer(second, np.uint64)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= PERCENT * (len(x) + len(y) - common)


def may_be_alike(a: str, b: str) -> Column:
    """Whether sizes and sketches of two rows leave room for a link."""
    differing = sum((F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k]))
                     for k in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes)) & (differing <= SKETCH_LIMIT)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    @F.pandas_udf("boolean")
    def linked(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y) for x, y in zip(first, second)], dtype=bool)

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other")), "b")
            .filter(linked("one", "other")).select("a", "b"))


def link_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``root`` of the documents that are linked with others.

    ``members`` has a row per document and band that it shares: ``band, doc_id, n_shingles, sketch``.
    """
    links = roots = None
    for turn in range(ROUNDS + 1):
        if roots is None:
            labelled = members.withColumn("root", F.col("doc_id"))
        else:
            labelled = (members.join(roots, "doc_id", "left")
                        .withColumn("root", F.coalesce("root", "doc_id")))
        if turn < ROUNDS:
            # The first to be compared with are the smallest documents, which copies are often made from.
            order = F.xxhash64(F.lit(turn), "band", "doc_id") if turn else F.col("doc_id")
            chosen = labelled.groupBy("band").agg(
                F.min(F.struct(order.alias("order"), "doc_id", "root", "n_shingles", "sketch")).alias("x"))
            pairs = (labelled.alias("y").join(chosen, "band")
                     .filter((F.col("x.root") != F.col("y.root")) & may_be_alike("x", "y"))
                     .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
        else:
            pairs = pairs_apart(labelled, sets)
        found = confirmed(pairs, sets)
        links = settle(found if links is None else links.unionByName(found))
        roots = connected_components(links)
    return roots


def pairs_apart(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all documents with a band in common that can be linked but have different roots.

    Where only a few members are apart from the rest of a group, they are compared with all
    others. Where many are, every set is described by how it differs from what the group
    has in common. Two documents can then be linked only if
    both differ little, and then each is linked with the one that differs least, or if
    they share some of their differences. Those that do form new, smaller groups, which
    are treated in the same way.
    """
    about = settle(labelled.select("doc_id", "root", "n_shingles", "sketch").dropDuplicates(["doc_id"]))
    groups, found = labelled.select(F.col("band").alias("group"), "doc_id"), []
    while True:
        rows = groups.join(about, "doc_id")
        main = (rows.groupBy("group", "root").agg(F.count(F.lit(1)).alias("size"))
                .groupBy("group").agg(F.sum("size").alias("all"), F.max(F.struct("size", "root")).alias("main"))
                .select("group", (F.col("all") - F.col("main.size")).alias("apart"), F.col("main.root").alias("main"))
                .filter("apart > 0"))
        rows = settle(rows.join(main, "group"))
        few = rows.filter(F.col("apart") <= FEW)
        found.append(few.filter("root != main").alias("y").join(few.alias("z"), "group")
                     .filter((F.col("y.root") != F.col("z.root")) & may_be_alike("y", "z"))
                     .select(F.col("y.doc_id").alias("a"), F.col("z.doc_id").alias("b")))
        many = rows.filter(F.col("apart") > FEW).select("group", "doc_id", "root")
        if many.isEmpty():
            return reduce(DataFrame.unionByName, found)
        nearest, groups = split_groups(many, sets)
        found.append(nearest)


def split_groups(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of members that differ little from their group, and ``group, doc_id`` of those that share differences.

    With D the shingles in which a set x differs from a fixed one, two sets are linked
    exactly if excess(x) + excess(y) <= 2 * (100 + PERCENT) * |D(x) and D(y)|, where
    excess(x) = (100 + PERCENT) * |D(x)| - (100 - PERCENT) * |x|. That holds for any fixed
    set, so looking at a few members is enough to choose one.
    """
    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = []
            for own, common in zip(batch["shingles"], batch["common"]):
                own = np.frombuffer(own, np.uint64)
                different = np.setxor1d(own, np.frombuffer(common, np.uint64), assume_unique=True)
                lists.append(((100 + PERCENT) * len(different) - (100 - PERCENT) * len(own), different.view(np.int64)))
            yield batch[["group", "doc_id", "root"]].assign(excess=[e for e, _ in lists], differing=[d for _, d in lists])

    @F.pandas_udf("binary")
    def in_common(groups: pd.Series) -> pd.Series:
        return groups.map(held_by_most)

    order = Window.partitionBy("group").orderBy(F.xxhash64("group", "doc_id"), "doc_id")
    models = members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= MODELS)
    common = (models.join(sets, "doc_id").groupBy("group").agg(F.collect_list("shingles").alias("sets"))
              .select("group", in_common("sets").alias("common")))
    rows = settle(members.join(common, "group").join(sets, "doc_id").select("group", "doc_id", "root", "shingles", "common")
                  .mapInPandas(differ, "group long, doc_id long, root long, excess long, differing array<long>"))
    nearest = rows.groupBy("group").agg(F.min(F.struct("excess", "doc_id", "root")).alias("nearest"))
    both = F.col("excess") + F.col("nearest.excess")
    rows = rows.join(nearest, "group").withColumn("both", both)
    pairs = (rows.filter((F.col("both") <= 0) & (F.col("root") != F.col("nearest.root")))
             .select(F.col("nearest.doc_id").alias("a"), F.col("doc_id").alias("b")))

    # A document shares at least so many differences with any other that it is linked with, so
    # one of the rarest is among them if as many of the commonest, less one, are left out.
    least = F.greatest(F.lit(1), F.ceil(F.col("both") / (2 * (100 + PERCENT))))
    single = settle(rows.select("group", "doc_id", least.alias("least"), F.explode("differing").alias("shingle")))
    shared = single.groupBy("group", "shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    own = Window.partitionBy("group", "doc_id")
    groups = (single.join(shared, ["group", "shingle"])
              .withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
              .withColumn("shared", F.count(F.lit(1)).over(own))
              .filter("place <= shared - least + 1")
              .select(F.xxhash64("group", "shingle").alias("group"), "doc_id"))
    return pairs, groups


def held_by_most(sets: np.ndarray) -> bytes:
    """The shingles that more than half of a few packed sets hold."""
    shingles, holders = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in sets]), return_counts=True)
    return shingles[2 * holders > len(sets)].tobytes()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` and ``kept`` of every document.

    Documents are linked if their shingle sets have a similarity of at least 0.75;
    ``component_id`` is the smallest document that can be reached over links, and only
    that one is kept. Texts under five words are one shingle. Null and empty texts
    have none and are linked with nothing. Rows without a doc_id belong to the documents with
    the same shingles; if none of those has one, their component is null and they are kept.
    Rows repeated with one doc_id share its group. Further columns are ignored.
    """
    sketches = settle(sketch_documents(docs))
    first = (sketches.filter("n_shingles > 0").groupBy("set_key")
             .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "n_shingles", "sketch", "bands")).alias("first")))
    first = settle(first.select("set_key", *[f"first.{c}" for c in ("doc_id", "n_shingles", "sketch", "bands")]))

    rows = first.select("doc_id", F.explode("bands").alias("band"))
    crowded = rows.groupBy("band").count().filter("count > 1").select("band")
    members = settle(rows.join(crowded, "band").join(first.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    wanted = small_table(settle(members.select("doc_id").distinct()), most=200_000)
    sets = settle(shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id")))
    roots = link_members(members, sets)

    represented = (first.select("set_key", F.col("doc_id").alias("first"))
                   .join(roots.withColumnRenamed("doc_id", "first"), "first", "left")
                   .select("set_key", F.coalesce("root", "first").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(represented, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates(corpus_table(spark, root, "documents"))
