"""Filter audit, spelling variants and toxicity, against brute force or held-out texts. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promorank.llm import filter_audit, spelling, toxicity
from promorank.llm.filter_audit import audit_orders, failed_filters, text_counts
from promorank.llm.quality import held_out
from promorank.llm.spelling import search_trie, usual_forms, word_counts

DOCS = "doc_id long, text string, source string, part string, n long, words string"
LABELS = "doc_id long, quality int, toxic int, text string"

ODD_TEXTS = ["", " \n\t", "one", "ÄÖ çß 漢字 #x", "A B\nc\x0bd\x0ce", "x" * 5000, "Aa " * 700, "a b " * 300 + "|",
             " ".join(f"w{i}" for i in range(250)), "no break wide"]


def expected_counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


@pytest.mark.parametrize("part_bytes", [1, 7, 1000, 1 << 20])
def test_text_counts(monkeypatch, part_bytes):
    monkeypatch.setattr(filter_audit, "PART_BYTES", part_bytes)
    assert text_counts([t.encode() for t in ODD_TEXTS]).tolist() == [expected_counts(t) for t in ODD_TEXTS]


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "span_codes", lambda data, starts, sizes: np.zeros(len(starts), np.uint64))
    assert text_counts([t.encode() for t in ODD_TEXTS]).tolist() == [expected_counts(t) for t in ODD_TEXTS]


def test_filter_audit(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(ODD_TEXTS), rng.choice(["a", "b", "", None]), "x", 1, "y") for i in range(300)]
    rows += [(7, None, "a", None, None, None), (None, "one", "b", None, None, None), (None, "one", "b", None, None, None)]
    rows += rows[20:30]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "t") for i in range(0, 300, 2)] + [(None, 1, 1, "t")]
    good, bad = ({m[0] for m in marks if m[0] is not None and m[k] == 1} for k in (1, 2))
    smallest: dict[str, int] = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    fails = []
    for i, text, source, *_ in rows:
        words, distinct, capitals, points, symbols = expected_counts(text or "")
        failed = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * points,
                  "D": symbols > 0, "E": i is not None and i > smallest[text or ""]}
        fails.append((source or "", {f for f in failed if failed[f]}, i in good, i in bad))
    expected: dict = {}
    for part in {f[0] for f in fails}:
        here = [f[1:] for f in fails if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for k, letter in enumerate(order):
                caught = [(set(order[:k]) & f, letter in f, f == {letter}, g, t) for f, g, t in here]
                expected[part, order, k + 1] = [
                    sum(not gone and not hit for gone, hit, *_ in caught), sum(hit and not gone for gone, hit, *_ in caught),
                    sum(hit and bool(gone) for gone, hit, *_ in caught), sum(alone for _, _, alone, *_ in caught),
                    sum(hit and not gone and g for gone, hit, _, g, _ in caught),
                    sum(hit and not gone and t for gone, hit, _, _, t in caught)]
    removed: Counter = Counter()
    for (part, order, step), values in expected.items():
        removed[part, order[step - 1]] += values[1]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, LABELS)
    found = {tuple(r[:3]): list(r[3:]) for r in audit_orders(failed_filters(docs, labels)).collect()}
    assert found == {k: v + [removed[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert audit_orders(failed_filters(docs.limit(0), labels.limit(0))).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(rng: random.Random) -> list[str]:
    """Words of few letters, so that many are near, with accents, a sign of the same range and very long ones."""
    words = {"".join(rng.choices("abeé÷ß", k=rng.randint(5, 8))) for _ in range(250)} | {"a" * 3000, "a" * 3001, "aaaaaa"}
    for w in list(words):
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1:], w[:at] + "e" + w[at:], w[:at] + "b" + w[at + 1:]}
    return sorted(words)


def test_spelling_variants(spark):
    rng = random.Random(8)
    words = made_up_words(rng)
    texts = [None, "", "12 34"] + [" ".join(rng.choices(words, k=9) + [rng.choice(words[:40]).upper()] * 7) + "," for _ in range(900)]
    texts += ["chains"] * 200 + ["chainz"] * 32 + ["cheinz"] * 6
    counted: Counter = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{i}:{word}".encode())
            if check % 199 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            counted[word] += len(word) >= 6
    known = {w: n for w, n in counted.items() if n >= 5}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 5 * known[w] else None
    expected = set()
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, known[w], len(near[w]), known.get(form[w])))
    rows = [(i, t, "s", None, 1, "w") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    found = usual_forms(word_counts(docs.repartition(5)))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert any(e[1] and e[1] != e[2] for e in expected)  # some forms have forms of their own
    assert usual_forms(word_counts(docs.limit(0))).count() == 0


def test_small_batches_find_the_same_words(monkeypatch):
    import pandas as pd
    words = made_up_words(random.Random(2))
    branch = pd.DataFrame({"word": words, "n": range(5, 5 + len(words)), "home": True})
    whole = spelling.search_branch(branch)
    monkeypatch.setattr(spelling, "LETTERS_COMPARED", 64)
    assert spelling.search_branch(branch).equals(whole)
    assert whole.set_index("word")["n_near"].to_dict() == {
        w: k for w in words if (k := sum(one_edit(w, v) for v in words))}


def test_trie_spends_one_surplus_and_one_deficit():
    counts = np.unique(np.random.default_rng(1).integers(0, 3, (300, 5)), axis=0)
    found = {(leaf, int(w)) for leaf, who in search_trie(counts, counts) for w in who}
    off = counts[None] - counts[:, None]
    fits = (np.maximum(off, 0).sum(axis=2) <= 1) & (np.maximum(-off, 0).sum(axis=2) <= 1)
    assert found == set(map(tuple, np.argwhere(fits).tolist()))


def test_toxicity_on_held_out_texts(spark):
    """Invented insults, some in disguise, make a text toxic; capitals and single rude words of a long text don't."""
    rng = random.Random(4)
    calm = [f"{a}{b}" for a in ("lo", "mi", "ra", "tu", "ke") for b in ("nar", "sol", "vim", "dop", "gan", "pel")]
    rude = ["zorkhead", "blaxter", "grumpf", "snivvel"]
    rows, marks = [], []
    for i in range(700):
        words, bad = rng.choices(calm, k=rng.randint(30, 80)), rng.random() < 0.3
        for at in rng.sample(range(len(words)), 5 if bad else 0):
            words[at] = rng.choice(rude).replace("e", rng.choice("e3"))
        text = " ".join(words)
        rows.append((i, text.upper() if i % 9 == 0 else text, "s", None, 1, "w"))
        marks.append((i, 1, int(bad), "t"))
    rows += [(1000, None, None, None, None, None), (1001, "", None, None, None, None), (None, "zorkhead", None, None, None, None)]
    marks += [(2000, 1, 1, "t"), (3, 1, None, "t"), (None, 1, 1, "t")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"features": F.lit(1), "votes": F.lit(2), "margin": F.lit(3)})
    labels = spark.createDataFrame(marks, LABELS)
    model = toxicity.fit_toxicity(docs, labels)
    scored = model.score(docs)
    assert scored.columns == [c for c in docs.columns if c != "text"] + ["toxicity"]
    result = {r.doc_id: r.toxicity for r in scored.collect()}
    assert len(result) == len(rows) and all(0 <= s <= 1 for s in result.values())
    tested = {r.doc_id for r in docs.filter(held_out()).collect()}
    right = [(result[i] >= 0.5) == bool(bad) for i, _, bad, _ in marks[:700] if i in tested]
    assert len(right) > 100 and sum(right) / len(right) > 0.97
    assert result[1000] == result[1001] < 0.5
    # With one class, or nothing at all, there is nothing to learn.
    one_class = toxicity.fit_toxicity(docs, labels.filter("toxic = 0")).score(docs)
    assert {r.toxicity for r in one_class.collect()} == {0.0}
    assert toxicity.fit_toxicity(docs.limit(0), labels.limit(0)).score(docs.limit(0)).count() == 0
