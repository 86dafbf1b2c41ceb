"""Phrases against a plain count of every run of words. Texts made here are invented for the test."""

import os
import re
from collections import Counter, defaultdict

from storeledger.llm import collocations


def plain_result(rows, min_count, max_words, best):
    """The same result from a dictionary of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at:at + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = defaultdict(int)
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    around[p[at:at + size]] = max(around[p[at:at + size]], a)
        scored = []
        for p, a in frequent.items():
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * around[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def found(df, *args):
    return sorted(tuple(r) for r in collocations.collocations(df, *args).collect())


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("lang", "text")
    rows = [tuple(r) for r in docs.collect()]
    expected = plain_result(rows, 30, 4, 2000)
    assert len(expected) > 50
    assert found(docs) == expected


def test_odd_documents_and_low_limits(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("lang", "text")
    assert found(docs, 5, 4, 300) == plain_result([tuple(r) for r in docs.collect()], 5, 4, 300)


def test_small_texts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_WORDS", 3)  # many stripes of each prefix
    rows = [("en", "New York, new york! new\tYork\nÉTÉ"), (None, "a a a a a"), ("und", "a a"), ("en", None), ("fr", ""),
            ("en", "new york new york"), ("en", "of the city of the north of the")] * 2
    df = spark.createDataFrame(rows, "lang string, text string")
    for limits in [(1, 4, 2000), (2, 3, 4), (3, 4, 1)]:
        assert found(df, *limits) == plain_result(rows, *limits)


def test_no_texts(spark):
    assert found(spark.createDataFrame([], "lang string, text string")) == []
    assert found(spark.createDataFrame([(None, None)], "lang string, text string")) == []
