"""Groups of words that differ by one letter, to find the usual form of a misspelt word.

Words are counted over all texts. Two words are near if one letter was added, left out
or replaced. Such an edit changes the number of letters in a group of letters by at
most one up and one down, whatever the order of the letters. So words are arranged in a
trie by how often each letter group occurs in them, one group a level, and the search
for a word's neighbours goes down the trie depth first with one surplus and one deficit
to spend. The words in the leaves it reaches are compared letter by letter.

The trie is dealt out by its first levels, the counts of a few coarse letter groups; a
word visits the branches within its reach. Every branch is searched in one task for all
its visitors at once. The more words there are, the more groups are used, so that
branches keep their size.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promorank.llm.corpus import corpus_table, settle

#: Shortest word, in letters, and fewest occurrences.
FEWEST_LETTERS = 6
FEWEST_TIMES = 5
#: A form is so many times as frequent as the words that it stands for.
FORM_RATIO = 5
#: One in so many words of a document loses a letter on purpose, 0 for none.
SLIP_EVERY = 199
#: The letters, from frequent to rare, which is the order of the levels of the trie.
LETTER_ORDER = "etaoinsrhldcumfpgwybvkxjqz"
#: Groups whose counts make up the first levels for up to a million words; fourfold words get one more.
COARSE_GROUPS = 4
#: A task hands on its counts when it holds so many words, and compares so many letters at once.
WORDS_HELD = 400_000
LETTERS_COMPARED = 1 << 24


def letter_groups() -> np.ndarray:
    """The group of every letter up to U+00FF: one for each of a to z, over which the others are dealt."""
    groups = np.arange(256) % len(LETTER_ORDER)
    groups[[ord(c) for c in LETTER_ORDER]] = np.arange(len(LETTER_ORDER))
    return groups


GROUPS = letter_groups()


def words_in(doc_id: int | None, text: str | None, fewest_letters: int, slip_every: int) -> Iterator[tuple[str, int]]:
    """The words of a text, A to Z in lower case, and how often each occurs.

    A word is a run of letters up to U+00FF. With ``slip_every``, a checksum of doc_id
    and word picks one in so many and the letter that it loses.
    """
    runs = re.findall(f"[A-Za-z\\u00C0-\\u00FF]{{{fewest_letters},}}", (text or "").encode().lower().decode())
    start = zlib.crc32(b":", zlib.crc32(str(doc_id).encode()))
    for word, times in Counter(runs).items():
        if slip_every:
            check = zlib.crc32(word.encode(), start)
            if check % slip_every == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1:]
                if len(word) < fewest_letters:
                    continue
        yield word, times


def word_counts(docs: DataFrame, fewest_letters: int = FEWEST_LETTERS, fewest_times: int = FEWEST_TIMES,
                slip_every: int = SLIP_EVERY) -> DataFrame:
    """``word, n`` of all words of ``docs`` (``doc_id, text``) that are long and frequent enough. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            return pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                   names=["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for word, times in words_in(doc_id.as_py(), text.as_py(), fewest_letters, slip_every):
                    held[word] += times
                if len(held) >= WORDS_HELD:
                    yield table()
                    held.clear()
        yield table()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest_times))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter group occurs in every word, as a row of counts."""
    sizes = np.array([len(w) for w in words])
    letters = GROUPS[np.frombuffer(b"".join(words), np.uint8)]
    cells = np.repeat(np.arange(len(words)), sizes) * len(LETTER_ORDER) + letters
    return np.bincount(cells, minlength=len(words) * len(LETTER_ORDER)).reshape(len(words), -1).astype(np.int32)


def coarse_counts(counts: np.ndarray, groups: int) -> np.ndarray:
    """Counts of the coarse groups, over which the letter groups are dealt."""
    return np.stack([counts[:, g::groups].sum(axis=1) for g in range(groups)], axis=1)


def reach(groups: int) -> np.ndarray:
    """What an edit can do to the coarse counts: nothing, one up, one down, or both."""
    steps = np.vstack([np.zeros(groups, int), np.eye(groups, dtype=int)])
    return np.unique((steps[:, None] - steps[None]).reshape(-1, groups), axis=0)


def visits(counted: DataFrame, groups: int) -> DataFrame:
    """Every word once for each branch within its reach; ``home`` marks the branch that it hangs on."""
    ways = reach(groups)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                coarse = coarse_counts(letter_counts([w.encode("latin-1") for w in batch["word"].to_pylist()]), groups)
                near = coarse[:, None, :] + ways[None]
                row, way = np.nonzero((near >= 0).all(axis=2))
                branch = [",".join(map(str, b)) for b in near[row, way].tolist()]
                yield pa.record_batch([pa.array(branch), batch["word"].take(pa.array(row)),
                                       batch["n"].take(pa.array(row)), pa.array(~ways[way].any(axis=1))],
                                      names=["branch", "word", "n", "home"])

    return counted.select("word", "n").mapInArrow(visit, "branch string, word string, n long, home boolean")


def leaves(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows of letter counts in trie order, an order of the words by leaf, and where each leaf starts."""
    rows, leaf = np.unique(words, axis=0, return_inverse=True)
    return rows, np.argsort(leaf, kind="stable"), np.searchsorted(np.sort(leaf), np.arange(len(rows) + 1))


def search_trie(trie: np.ndarray, seekers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf of the trie with the seekers that reach it, found depth first.

    Both are rows of letter counts, those of the trie in order. A seeker enters a child with
    an equal count, or with a count one lower or higher if it hasn't spent its surplus or deficit.
    """
    unspent = np.zeros(len(seekers), bool)
    stack = [(0, 0, len(trie), np.arange(len(seekers)), unspent, unspent)] if len(trie) else []
    while stack:
        level, first, last, who, surplus, deficit = stack.pop()
        if last - first == 1:  # only one leaf below: spend the rest of the budget at once
            off = seekers[who, level:] - trie[first, level:]
            fits = ((np.maximum(off, 0).sum(axis=1) + surplus <= 1) & (np.maximum(-off, 0).sum(axis=1) + deficit <= 1))
            yield first, who[fits]
            continue
        counts = trie[first:last, level]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(counts)) + 1, [last - first]])
        own = seekers[who, level]
        for a, b in zip(cuts[:-1], cuts[1:]):
            off = own - counts[a]
            go = np.flatnonzero((off == 0) | ((off == 1) & ~surplus) | ((off == -1) & ~deficit))
            if len(go):
                stack.append((level + 1, first + a, first + b, who[go], surplus[go] | (off[go] == 1),
                              deficit[go] | (off[go] == -1)))


def one_edit_apart(letters: np.ndarray, a: np.ndarray, b: np.ndarray, size: int, grown: int) -> np.ndarray:
    """Whether words of ``size`` letters at ``a`` become those at ``b``, which are ``grown`` (0 or 1) longer, by one edit."""
    short = letters[a[:, None] + np.arange(size)]
    front = short == letters[b[:, None] + np.arange(size)]
    if not grown:
        return front.sum(axis=1) == size - 1
    back = short == letters[b[:, None] + np.arange(1, size + 1)]
    same_front = np.where(front.all(axis=1), size, front.argmin(axis=1))
    same_back = np.where(back.all(axis=1), size, back[:, ::-1].argmin(axis=1))
    return same_front + same_back >= size


def search_branch(branch: pd.DataFrame) -> pd.DataFrame:
    """For every visiting word its near words on this branch: how many, and the most frequent one."""
    if not branch["home"].any():
        return pd.DataFrame(columns=["word", "n", "n_near", "near_word", "near_n"])
    branch = branch.sort_values("word", ignore_index=True)
    words = [w.encode("latin-1") for w in branch["word"]]
    times, counts = branch["n"].to_numpy(), letter_counts(words)
    home = np.flatnonzero(branch["home"])
    sizes = np.array([len(w) for w in words])
    letters, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
    trie, hung, trie_ends = leaves(counts[home])
    seekers, seeking, seeker_ends = leaves(counts)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)

    def compare(pairs: list[tuple[int, np.ndarray]]) -> None:
        leaf = np.repeat([p[0] for p in pairs], [len(p[1]) for p in pairs])
        who = np.concatenate([p[1] for p in pairs])
        wide, high = np.diff(trie_ends)[leaf], np.diff(seeker_ends)[who]
        pair = np.repeat(np.arange(len(leaf)), wide * high)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        found = home[hung[trie_ends[leaf[pair]] + place % wide[pair]]]
        seeker = seeking[seeker_ends[who[pair]] + place // wide[pair]]
        for size in np.unique(sizes[found]):
            for step in (-1, 0, 1):
                these = np.flatnonzero((sizes[found] == size) & (sizes[seeker] == size + step))
                for part in np.array_split(these, len(these) * size // LETTERS_COMPARED + 1):
                    a, b = (seeker, found) if step == -1 else (found, seeker)
                    good = part[one_edit_apart(letters, starts[a[part]], starts[b[part]], min(size, size + step),
                                               abs(step))]
                    note(seeker[good], found[good])

    def note(seeker: np.ndarray, found: np.ndarray) -> None:
        """Count near words and keep the most frequent; of equals the first, as words are in order."""
        np.add.at(near, seeker, 1)
        seeker, found = np.append(seeker, np.flatnonzero(best >= 0)), np.append(found, best[best >= 0])
        order = np.lexsort([found, -times[found], seeker])
        first = order[np.unique(seeker[order], return_index=True)[1]]
        best[seeker[first]] = found[first]

    held, weight = [], 0
    for leaf, who in search_trie(trie, seekers):
        held.append((leaf, who))
        weight += int((trie_ends[leaf + 1] - trie_ends[leaf]) * (seeker_ends[who + 1] - seeker_ends[who]).sum())
        if weight >= LETTERS_COMPARED // 8:
            compare(held)
            held, weight = [], 0
    if held:
        compare(held)
    hits = np.flatnonzero(near)
    return pd.DataFrame({"word": branch["word"].to_numpy()[hits], "n": times[hits], "n_near": near[hits],
                         "near_word": branch["word"].to_numpy()[best[hits]], "near_n": times[best[hits]]})


def near_words(counted: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n`` for the words of ``counted`` (``word, n``) that have near words.

    ``form`` is the most frequent near word, of equals the first in code-point order.
    """
    groups = COARSE_GROUPS + math.ceil(math.log(max(counted.count() / 1e6, 1), 4))
    found = visits(counted, groups).groupBy("branch").applyInPandas(
        search_branch, "word string, n long, n_near long, near_word string, near_n long")
    return (found.groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near_word"))).alias("best"))
            .select("word", "n", "n_near", F.col("best.near_word").alias("form"), (-F.col("best.col1")).alias("form_n")))


def usual_forms(counted: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``counted`` (distinct ``word``, and ``n``).

    The form of a word is its most frequent near word if that occurs ``ratio`` (over 1)
    times as often, else null. ``root`` is the last word on the way from form to form, the
    word itself if it has none. Every form is more frequent than what it stands for, so
    the way ends, and each round halves what is left of it. No words give no rows.
    """
    counted = settle(counted.select("word", "n"))
    near = settle(near_words(counted).withColumn("usual", F.col("form_n") >= ratio * F.col("n")))
    roots, moving = settle(near.filter("usual").select("word", F.col("form").alias("root"))), True
    while moving:
        above = roots.select(F.col("word").alias("below"), F.col("root").alias("top"))
        roots = settle(roots.join(above, F.col("root") == F.col("below"), "left")
                       .select("word", F.coalesce("top", "root").alias("root"), F.isnotnull("top").alias("moved")))
        moving, roots = not roots.filter("moved").isEmpty(), roots.select("word", "root")
    return (counted.join(near.drop("n"), "word", "left").join(roots, "word", "left")
            .select("word", F.when(F.col("usual"), F.col("form")).alias("form"),
                    F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.when(F.col("usual"), F.col("form_n")).alias("form_n")))


def spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """The usual form of every word of ``documents``."""
    return usual_forms(word_counts(corpus_table(spark, root, "documents")))
