"""Documents drawn from many sources so that their tokens meet target weights.

Sources hang in a tree of domain, language and source. A token budget flows from
the root to the leaves in proportion to the weights of the siblings. A node that
cannot use its share, because its documents would be repeated too often, passes
the rest to its siblings; only what all siblings together cannot use moves up.

Each leaf is read in epochs. An epoch is the whole leaf in an order of its own,
drawn from the seed; the last epoch stops once the leaf's budget is used up. The
place where it stops is found from token sums over ranges of that order, so no
task ever sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle, small_table, whole_text

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixPlan:
    """Target weights and limits of a mixture.

    ``domains`` names the domain of each source; others belong to ``other``.
    ``weights`` holds per level the weight of a name against its siblings, 1 where
    it has none. ``budget`` is the number of tokens to draw, all there are by
    default. No document is taken more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    budget: int | None = None
    max_epochs: int = 4
    seed: int = 17


#: One large crawl must not outweigh the other sources; English gets half of each domain.
CORPUS_MIX = MixPlan(domains={"src0": "crawl"}, max_epochs=2,
                     weights={"domain": {"crawl": 0.25, "other": 0.75}, "lang": {"en": 3.0}})


def named(value: Column, values: Mapping[str, object], default: object) -> Column:
    """The entry of a small lookup table for a column, or the default."""
    out = F.lit(default)
    for name, result in values.items():
        out = F.when(value == name, F.lit(result)).otherwise(out)
    return out


def leaf_columns(plan: MixPlan) -> list[Column]:
    source = whole_text("source")
    return [named(source, plan.domains, "other").alias("domain"), whole_text("lang").alias("lang"),
            source.alias("source")]


def token_grants(leaves: DataFrame, plan: MixPlan) -> DataFrame:
    """The tokens granted to every leaf, from ``domain, lang, source, supply``.

    Siblings are filled in the order of capacity per weight. Each is either full,
    or shares what is left with all that come after it, by weight. A weight of 0 on any
    level takes a leaf out, so no other node counts on its tokens.
    """
    leaves = leaves.withColumn("capacity", F.col("supply").cast("double") * plan.max_epochs)
    budget = F.lit(float(plan.budget)) if plan.budget is not None else F.sum("supply").cast("double")
    above, path = leaves.agg(budget.alias("grant")), []
    for level in LEVELS:
        leaves = leaves.filter(named(F.col(level), plan.weights.get(level, {}), 1.0).cast("double") > 0)
    for level in LEVELS:
        parent, path = path, [*path, level]
        nodes = (leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
                 .withColumn("weight", named(F.col(level), plan.weights.get(level, {}), 1.0).cast("double")))
        nodes = nodes.join(above, parent) if parent else nodes.join(F.broadcast(above))
        siblings = Window.partitionBy(*parent or [F.lit(0)])
        filling = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
        before = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("per_weight", (F.col("grant") - before) / left)
                 .withColumn("place", F.row_number().over(filling))
                 .withColumn("full", F.col("capacity") <= F.col("weight") * F.col("per_weight")))
        shared = F.min(F.when(~F.col("full"), F.struct("place", "per_weight"))).over(siblings)["per_weight"]
        above = nodes.select(*path, F.when(F.col("full"), F.col("capacity"))
                             .otherwise(F.col("weight") * shared).alias("grant"))
    return above


def crossing(ranges: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Of each key's ranges of ``tokens``, the one in which ``rest`` is used up; ``rest`` is what is left for it."""
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(*keys).orderBy(*order)
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ranges.withColumn("before", before)
            .filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
            .withColumn("rest", F.col("rest") - F.col("before")).drop("before"))


def epoch_order(plan: MixPlan, key: str) -> Column:
    """Where a document stands in the last epoch of its leaf, as a 64-bit number."""
    return F.xxhash64(F.lit(plan.seed), F.col("epochs"), F.col(key))


def epoch_cuts(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """Per leaf the number of whole epochs, and the last place taken from the epoch after them (or null)."""
    keys = list(LEVELS)
    leaves = sized.groupBy(*keys).agg(F.sum("tokens").alias("supply"))
    supply = F.greatest("supply", F.lit(1))
    grants = (token_grants(leaves, plan).join(leaves, keys)
              .withColumn("tokens_granted", F.round("grant").cast("long"))
              .withColumn("epochs", F.when(F.col("supply") == 0, 1)
                          .otherwise(F.floor(F.col("tokens_granted") / supply)).cast("long"))
              .withColumn("rest", F.col("tokens_granted") - F.col("epochs") * F.col("supply"))
              .select(*keys, "epochs", "rest"))
    grants = small_table(settle(grants))

    placed = (sized.join(grants, keys).withColumn("place", epoch_order(plan, "doc_id"))
              .withColumn("coarse", F.shiftright("place", 56)).withColumn("fine", F.shiftright("place", 48)))
    fine = placed.groupBy(*keys, "rest", "coarse", "fine").agg(F.sum("tokens").alias("tokens"))
    coarse = fine.groupBy(*keys, "rest", "coarse").agg(F.sum("tokens").alias("tokens"))
    in_coarse = crossing(coarse, keys, ["coarse"])
    in_fine = crossing(fine.drop("rest").join(in_coarse.drop("tokens"), [*keys, "coarse"]), keys, ["fine"])
    last = crossing(placed.select(*keys, "coarse", "fine", "place", "tokens")
                    .join(small_table(settle(in_fine.drop("tokens"))), [*keys, "coarse", "fine"]), keys, ["place"])
    # The document in which the budget ends is taken if most of it still fits.
    last_place = F.when(2 * F.col("rest") >= F.col("tokens"), F.col("place")).otherwise(F.col("place") - 1)
    return grants.select(*keys, "epochs").join(
        last.groupBy(*keys).agg(F.max(last_place).alias("last_place")), keys, "left")


def mix_sources(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """The drawn rows of ``docs`` as ``doc`` (all its columns), with ``domain`` and ``epoch``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. A document drawn
    more than once gives a row per epoch, counted from 0. Tokens are words between
    white space. Each leaf meets its grant to within half a document. Null names
    form a leaf of their own. Documents without words cost nothing and come along
    with their neighbours; a leaf that has only such documents is taken once. An
    empty table gives no rows. Rows repeated with one identifier are drawn together.
    """
    tokens = F.regexp_count(whole_text("text"), F.lit(r"[^ \t-\r]+")).cast("long")
    sized = settle(docs.select("doc_id", *leaf_columns(plan), tokens.alias("tokens")))
    cuts = small_table(settle(epoch_cuts(sized, plan))).select(
        *(F.col(k).alias(f"{k}_name") for k in LEVELS), "epochs", "last_place")
    drawn = docs.select(F.struct("*").alias("doc"), F.struct(*leaf_columns(plan)).alias("leaf"), "doc_id")
    drawn = drawn.join(cuts, [F.col(f"leaf.{k}") == F.col(f"{k}_name") for k in LEVELS])
    partly = F.coalesce(epoch_order(plan, "doc_id") <= F.col("last_place"), F.lit(False)).cast("long")
    times = F.col("epochs") + partly
    return (drawn.filter(times > 0)
            .select("doc", F.col("leaf.domain").alias("domain"), F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch")))


def mixed_corpus_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the training mixture takes, and in which epochs."""
    return (mix_sources(corpus_table(spark, root, "documents"), CORPUS_MIX)
            .select("doc.doc_id", "domain", "doc.lang", "doc.source", "epoch"))
