"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it has kept and returns those it
keeps, with the same columns; the last returns token ids. Between stages the
documents are written as Parquet to the shared checkpoint folder and read again, so a
stage that fails can be repeated from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.llm.bpe import corpus_encoder
from promorank.llm.corpus import corpus_table, settle, small_table
from promorank.llm.line_dedup import drop_repeated_lines
from promorank.llm.mixing import CORPUS_MIX, mix_sources
from promorank.llm.near_dedup import near_duplicates
from promorank.llm.quality import ACCEPT, fit_quality
from promorank.session import work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the given labels, does not reject."""
    model = fit_quality(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= ACCEPT)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    gone = settle(near_duplicates(docs).filter("not kept").select("doc_id"))
    return docs.join(small_table(gone, most=200_000), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that the sources meet their target weights; some are drawn twice."""
    return mix_sources(docs, CORPUS_MIX).select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit numbers, and their count."""
    ids = docs.select("doc_id", "lang", "source", corpus_encoder(docs).encode(F.col("text")).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", keep_first_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mixing", mix_to_weights),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    rows = corpus_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
