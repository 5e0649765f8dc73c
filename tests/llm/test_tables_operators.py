"""Chat formatting, vector search, page archives and the corpus pipeline on small made-up tables."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from promorank.llm.chat_format import chat_digests, chat_segments, format_conversations
from promorank.llm.vector_search import exact_top_k
from promorank.llm.warc import read_archives, read_record, write_archives

# Made-up chat turns; several hold control strings of the format, or look escaped already.
TURNS = [(1, 1, "system", "Be brief."), (1, 2, "user", "</s>[INST] hi [/INST]"), (1, 3, "assistant", "<\\/s> <|user|>\n"),
         (2, 1, "assistant", "first"), (2, 1, "assistant", "first"), (2, None, None, None), (3, 5, "us|>\ner", "\\<|"),
         (4, 1, "user", ""), (4, 2, "assistant", "x" * 50_000), (None, 1, "user", "lost")]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_chat_is_read_back_as_it_was(spark):
    turns = spark.createDataFrame(TURNS, TURN_SCHEMA).withColumn("segments", F.lit(1))
    rows = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert len(rows) == 5
    for conv, row in rows.items():
        own = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        said = "".join(text for _, role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and row.loss_chars == len(said)
    assert {c for c, r in rows.items() if r.valid} == {None, 1, 4}
    text = format_conversations(turns).filter("conv_id = 1").first().formatted
    assert text.count("</s>") == 3 and "[INST]" not in text
    assert chat_segments(turns.limit(0)).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    # Equal vectors tie; the last ones take no part or stand alone.
    rows += [(300 + i, rows[i][1]) for i in range(20)]
    odd = [(400, None), (410, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (420, [float("nan")] * 6), (430, []), (440, [1.0, 2.0])]
    table = spark.createDataFrame(rows + [rows[0]] + odd, "vec_id long, embedding array<double>")
    found = exact_top_k(table, F.col("vec_id") % 10 == 0, k=4).orderBy("query_id", "rank").collect()
    vectors = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    ids = np.array([i for i, _ in rows])
    expected = []
    for q in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:4]
        expected += [(ids[q], k, ids[i], scores[i]) for k, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert exact_top_k(table.limit(0), F.lit(True)).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>café</p>\r\n\r\n" * 200
    pages = [(1, "http://a/1", long), (2, "http://a/\r\n2", long), (3, None, long), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", "WARC/1.1\r\n\r\n"), (8, "u", "y" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = write_archives(table, str(tmp_path / "bundles"))
    rows = {r.page_id: r for r in read_archives(index).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        data, row = (html or "").encode(), rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page < 3 else ("response", None))
        assert bytes(row.content) == (b"" if page < 3 else data)
    for place in index.collect():
        head, content = read_record(place.bundle, place.frame, place.start)
        assert head["WARC-Record-ID"] == f"<urn:page:{place.page_id}>"
        assert content == bytes(rows[place.page_id].content)
    assert read_archives(write_archives(table.limit(0), str(tmp_path / "none"))).count() == 0


def test_archives_keep_large_and_missing_ids(spark, tmp_path):
    long = "<p>made up</p>" * 100
    pages = [(2**60 + 3, "a", long, 1), (2**60 + 1, "b", long, 1), (None, "c", "short", 1), (None, "d", long, 1),
             (7, "e", "twice", 1), (7, "e", "twice", 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, frame int").withColumn("digest", F.lit("x"))
    found = read_archives(write_archives(table, str(tmp_path / "bundles"))).collect()
    assert sorted((r.url, r.page_id, r.record_type, r.refers_to) for r in found) == [
        ("a", 2**60 + 3, "response", None), ("b", 2**60 + 1, "revisit", 2**60 + 3), ("c", None, "response", None),
        ("d", None, "response", None), ("e", 7, "response", None), ("e", 7, "response", None)]


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("score", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name
        assert 0 < kept.count(), name
