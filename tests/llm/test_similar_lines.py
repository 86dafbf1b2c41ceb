"""Similar lines against a plain comparison, on lines made up for the test."""

import random

import pytest

from storeledger.llm import lines

LETTERS = "abcdefghijklmnopqrstuvwxyz"
ACCENTED = "àéîõüабвгдежз漢字"


def similarity(a, b):
    a, b = ({t[i:i + lines.SHINGLE] for i in range(len(t) - lines.SHINGLE + 1)} for t in (a, b))
    return len(a & b) / len(a | b)


def edited(rng, line, least):
    """``line`` with letters changed one by one, as long as the similarity is not below ``least``."""
    last = line
    while similarity(line, last) >= least:
        kept, at = last, rng.randrange(len(line))
        last = last[:at] + rng.choice(LETTERS) + last[at + 1:]
    return kept, last


@pytest.mark.parametrize("chars", [(35, 60), (110, 160), (300, 500)])
def test_lines_at_the_least_similarity_are_found(spark, chars):
    rng = random.Random(chars[0])
    texts, near, far = [], [], []
    for i in range(200):
        alphabet = LETTERS + (ACCENTED if i % 4 == 0 else "")
        line = " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(100))[:rng.randint(*chars)].strip()
        like, unlike = edited(rng, line, lines.MIN_SIMILARITY)
        (near if i % 2 else far).append((len(texts), len(texts) + 1))
        texts += [line, like if i % 2 else unlike]
    given = spark.createDataFrame(list(enumerate(texts)), "id long, line string")
    found = {r["node"]: r["component"] for r in lines.link_lines(lines.with_bands(given).drop("line"), given).collect()}
    assert all(found.get(a, a) != found.get(b, b) for a, b in far)
    assert sum(found.get(a, a) == found.get(b, b) for a, b in near) >= 0.9 * len(near)


def test_a_family_of_near_copies_is_grouped_like_a_full_comparison(spark):
    rng = random.Random(8)
    first = " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(30))
    texts = list({edited(rng, first, rng.uniform(0.7, 0.95))[0] for _ in range(120)})
    group = list(range(len(texts)))
    for b, text in enumerate(texts):
        for a in range(b):
            if group[a] != group[b] and similarity(texts[a], text) >= lines.MIN_SIMILARITY:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    given = spark.createDataFrame(list(enumerate(texts)), "id long, line string")
    found = {r["node"]: r["component"] for r in lines.link_lines(lines.with_bands(given).drop("line"), given).collect()}
    assert sum(found.get(i, i) == g for i, g in enumerate(group)) >= 0.98 * len(texts)


def test_a_family_is_not_compared_in_all_pairs_because_of_a_few_distant_lines(spark, monkeypatch):
    rng = random.Random(9)
    first = " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(40))
    texts = [*(edited(rng, first, 0.7)[1] for _ in range(25)), first, *(edited(rng, first, 0.93)[0] for _ in range(75))]
    compared, similar = [], lines._similar
    monkeypatch.setattr(lines, "_similar", lambda pairs, texts: compared.append(pairs.count()) or similar(pairs, texts))
    given = spark.createDataFrame(list(enumerate(texts)), "id long, line string")
    lines.link_lines(lines.with_bands(given).drop("line"), given)
    assert sum(compared) < 6 * len(texts), compared
