"""Exact duplicates found by sorting the texts themselves.

Texts are range-partitioned by sampled splitters, each partition is sorted on
disk as far as memory asks for it, and equal texts then stand next to each other,
where they are compared in full. Splitters hold only the start of a text and its
64-bit hash, so the sample stays small however long the texts are.

A text that alone makes up more than ``1 / HOT_SHARE`` of all rows is dealt to
``SPREAD`` runs instead of one; at most ``HOT_SHARE`` texts can be that frequent,
so the table that joins their runs again is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle, whole_text

HOT_SHARE = 1024
SPREAD = 64


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                     keep: str = "smallest") -> DataFrame:
    """One row per input row with the identifier that stays for its text.

    Returns ``doc_id`` (the key), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. ``keep`` is ``smallest`` or ``largest`` identifier. A null text
    equals the empty text. Rows repeated with the same identifier and text keep
    one of them. A null identifier never stays beside a known one. An empty table
    gives no rows, and further columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    rows = docs.select(F.col(key).alias("doc_id"), whole_text(text).alias("body"))
    rows = rows.withColumn("mark", F.xxhash64("body"))

    total = docs.count()
    frequent = (rows.groupBy("mark").count().filter(F.col("count") * HOT_SHARE > total)
                .select("mark").collect())
    hot = F.col("mark").isin([r.mark for r in frequent]) if frequent else F.lit(False)
    rows = rows.select("doc_id", "body", "mark", F.substring("body", 1, 32).alias("head"),
                       F.when(hot, F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).alias("run"))

    equal = Window.partitionBy("head", "mark", "run", "body")
    runs = (rows.repartitionByRange("head", "mark", "run")
            .select("doc_id", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
                    F.col("run").isNotNull().alias("hot"),
                    best("doc_id").over(equal).alias("run_keep"),
                    F.count(F.lit(1)).over(equal).alias("run_size"),
                    F.row_number().over(equal.orderBy(order)).alias("place")))
    runs = settle(runs)

    joined = (runs.filter("hot").groupBy("text_sha256")
              .agg(best("doc_id").alias("all_keep"), F.count(F.lit(1)).alias("all_size")))
    keep_id = F.coalesce("all_keep", "run_keep")
    return (runs.join(F.broadcast(joined), "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("all_size", "run_size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
                    "text_sha256"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Which copy of every text in ``documents`` stays: the one with the largest doc_id."""
    return exact_duplicates(corpus_table(spark, root, "documents"), keep="largest")
