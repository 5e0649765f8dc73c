"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promorank.llm.corpus import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``root``, the smallest identifier that can be reached, of all ids in ``a`` and ``b``.

    Roots travel along the links, and from the second round on every identifier also
    takes over the root of its root, so long chains halve in each round. Links may be
    repeated; none give no rows.
    """
    pairs = links.select("a", "b")
    both = settle(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    known = settle(both.groupBy(F.col("a").alias("doc_id")).agg(F.min(F.least("a", "b")).alias("root")))
    jump = False
    while True:
        near = (both.join(known, both["a"] == known["doc_id"]).groupBy(F.col("b").alias("doc_id"))
                .agg(F.min("root").alias("near")))
        nearer = (known.join(near, "doc_id")
                  .select("doc_id", F.col("root").alias("old"), F.least("root", "near").alias("root")))
        if jump:
            above = nearer.select(F.col("doc_id").alias("above"), F.col("root").alias("top"))
            nearer = (nearer.join(above, F.col("root") == F.col("above"))
                      .select("doc_id", "old", F.col("top").alias("root")))
        moved = settle(nearer.withColumn("changed", F.col("old") != F.col("root")))
        known, jump = moved.select("doc_id", "root"), True
        if moved.filter("changed").isEmpty():
            return known
