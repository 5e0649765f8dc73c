"""Texts encoded to the ids of a byte-pair vocabulary with word ends, and back.

No token crosses white space. Strings between white space that make up a fixed share
of the corpus are encoded once and compiled into a memory-mapped lexicon, which is
shipped to every machine. All others go through the merge rules where they occur,
so the ids are exact for every text.

Token ids are kept as one binary value per text: little-endian unsigned 32-bit
numbers, the form in which training jobs read them.
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle, ship_file, whole_text
from promorank.llm.lexicon import Lexicon, compile_lexicon

VOCABULARY = "word_bpe_49k.json"
#: A string is listed in the lexicon if at least one of so many is this one; no more can be.
LISTED_SHARE = 500_000
#: Ids of so many strings are remembered by a process.
REMEMBERED = 300_000

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
#: Python splits texts at these characters too, but the vocabulary takes them for symbols.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """The merge rules and tokens of one vocabulary file."""

    def __init__(self, spec: str):
        found = json.loads(spec)
        self.ids: dict[str, int] = found["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in found["model"]["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        every = self.ids | self.special
        self.tokens = np.full(max(every.values()) + 1, "", dtype=object)
        self.tokens[list(every.values())] = list(every)
        self.letters = byte_letters()
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def strings(self, text: str) -> list[str]:
        """The strings between white space, lower-cased."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            text = text.replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        text = text.lower()
        return WORD.findall(text) if SEPARATORS.search(text) else text.split()

    def encode(self, string: str) -> list[int]:
        """The ids of a string without white space."""
        return [i for word in WORD.findall(string) for i in self.merge(word)]

    def parts(self, text: str) -> list[str]:
        """Text between the special tokens at even places, and the tokens at odd ones."""
        return self.splitter.split(text) if self.splitter and "<|" in text else [text]

    def merge(self, word: str) -> list[int]:
        """The ids of a word: its bytes, joined pair by pair, the earliest rule first."""
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += WORD_END
        rank, none = self.ranks.get, len(self.ranks)
        found = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) < none:
            at = found.index(best)
            symbols[at] += symbols.pop(at + 1)
            found.pop(at)
            if at:
                found[at - 1] = rank((symbols[at - 1], symbols[at]), none)
            if at < len(found):
                found[at] = rank((symbols[at], symbols[at + 1]), none)
        return [self.ids[s] for s in symbols if s in self.ids]


@lru_cache(maxsize=2)
def read_rules(spec: str) -> WordBpe:
    """The rules of a vocabulary file, read once per process."""
    return WordBpe(spec)


class StringIds(dict):
    """Packed ids by string: from the lexicon if listed, else merged; the newest are remembered."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon):
        super().__init__()
        self.bpe, self.lexicon = bpe, lexicon

    def __missing__(self, string: str) -> bytes:
        ids = self.lexicon.find(string.encode())
        if ids is None:
            ids = b"".join(i.to_bytes(4, "little") for i in self.bpe.encode(string))
        if len(self) >= REMEMBERED:
            self.clear()
        self[string] = ids
        return ids


def frequent_strings(docs: DataFrame, spec: str, text: str = "text") -> list[str]:
    """The strings between white space that make up at least ``1 / LISTED_SHARE`` of all in ``docs``.

    A string that reaches this share overall reaches it in some task, so each task
    reports only those that do so in its own rows.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, seen, total = read_rules(spec), Counter(), 0
        for batch in batches:
            for body in batch["text"]:
                found = bpe.strings(body)
                seen.update(found)
                total += len(found)
            if len(seen) > REMEMBERED:
                yield report(seen, total)
                seen, total = Counter(), 0
        yield report(seen, total)

    def report(seen: Counter, total: int) -> pd.DataFrame:
        often = [(w, n) for w, n in seen.items() if n * LISTED_SHARE >= total]
        return pd.DataFrame([*often, ("", total)], columns=["word", "n"])

    counts = settle(docs.select(whole_text(text).alias("text")).mapInPandas(count, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.filter("word = ''").agg(F.sum("n")).first()[0] or 0
    return [r.word for r in counts.filter((F.col("word") != "") & (F.col("n") * LISTED_SHARE >= total)).collect()]


class Encoder:
    """Encodes and decodes text columns with one vocabulary and a lexicon shipped to the executors."""

    def __init__(self, spark: SparkSession, spec: str, listed: list[str]):
        self.spec = spec
        bpe = read_rules(spec)
        self.file = ship_file(spark, f"lexicon-{uuid.uuid4().hex[:12]}",
                              compile_lexicon((w.encode(), bpe.encode(w)) for w in listed))

    def encode(self, text: Column) -> Column:
        """The packed ids of a text, without added marks; null counts as empty."""
        return self.column(text, decoded=False)["ids"]

    def round_trip(self, text: Column) -> Column:
        """The packed ids of a text, and the tokens decoded from them: ``ids`` and ``decoded``."""
        return self.column(text, decoded=True)

    def column(self, text: Column, decoded: bool) -> Column:
        spec, file = self.spec, self.file

        @F.pandas_udf("ids binary, decoded string")
        def packed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            bpe = read_rules(spec)
            known = StringIds(bpe, Lexicon(SparkFiles.get(file)))
            for texts in batches:
                ids = [encode(t, bpe, known) for t in texts]
                yield pd.DataFrame({"ids": ids, "decoded": [decode(i, bpe) if decoded else None for i in ids]},
                                   dtype=object)

        return packed(F.coalesce(text, F.lit("")))


def encode(text: str, bpe: WordBpe, known: StringIds) -> bytes:
    """The packed ids of a text; special tokens written out in it become their own ids."""
    return b"".join(bpe.special[part].to_bytes(4, "little") if k % 2
                    else b"".join(map(known.__getitem__, bpe.strings(part)))
                    for k, part in enumerate(bpe.parts(text)))


def decode(ids: bytes, bpe: WordBpe) -> str:
    """The tokens of packed ids, separated by blanks, word ends and special tokens included."""
    return " ".join(bpe.tokens[np.frombuffer(ids, "<u4")].tolist())


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def corpus_encoder(docs: DataFrame, folder: str | None = None) -> Encoder:
    """An encoder whose lexicon lists the frequent strings of ``docs``."""
    spec = read_vocabulary(folder)
    return Encoder(docs.sparkSession, spec, frequent_strings(docs, spec))


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = corpus_table(spark, root, "documents")
    encoder = corpus_encoder(docs)
    read = docs.select("doc_id", encoder.round_trip(F.col("text")).alias("read")).select("doc_id", "read.*")
    return read.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
