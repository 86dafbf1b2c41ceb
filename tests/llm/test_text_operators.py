"""Rules of the operators on documents, on rows made up for the tests."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from storeledger.llm import decontamination, language, lines, mixing, personal_data, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, node string, component string"


def docs(spark, texts, **columns):
    rows = [(i, t, columns.get("source", [None] * len(texts))[i], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


def test_simhash_matches_its_definition():
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        if not words:
            return 0
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = ["", " \n", "One", "a b c", "A b C d e F g É\x0bh", sentence(random.Random(1), 400)]
    assert [simhash.fingerprint(t) for t in texts] == [plain(t) for t in texts]
    assert simhash.fingerprint(None) == 0


def test_fingerprint_links_are_complete(spark):
    rng = random.Random(2)
    prints = {0, 1, (1 << 64) - 1}
    for _ in range(60):
        at = rng.getrandbits(64)
        prints.add(at)
        for _ in range(rng.randint(0, 6)):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                at ^= 1 << bit
            prints.add(at)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    found = simhash.link_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "print long"))
    group = {p: p for p in map(signed, prints)}
    group.update((r["node"], r["component"]) for r in found.collect())
    want = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and want[a] is not want[b]:
                want[a] |= want[b]
                for p in want[a]:
                    want[p] = want[a]
    assert {p: min(map(signed, members)) for p, members in want.items()} == {p: group[signed(p)] for p in prints}


def test_one_similar_document_stays(spark):
    rng = random.Random(3)
    text = sentence(rng, 300)
    found = simhash.drop_similar(docs(spark, [text, text, text + " end", sentence(rng, 300), None, ""]))
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 3, 4]
    assert found.columns == ["doc_id", "text", "source", "node", "component"]
    assert simhash.drop_similar(docs(spark, [])).count() == 0


def test_unlike_documents_stay_whatever_their_ids(spark):
    rng = random.Random(14)
    a, b, c, d = (sentence(rng, 200) for _ in range(4))
    rows = [(None, a), (1, b), (1, c), (1, c), (None, d), (7, d), (None, a)]
    found = simhash.drop_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == sorted([(0, a), (1, b), (1, c), (7, d)])


def test_repeated_lines_go(spark):
    rng = random.Random(4)
    line, other, third = (sentence(rng, 20) for _ in range(3))
    near = line[:40] + "q" + line[41:]
    given = docs(spark, [f"{line}\n{other}", f"{near}\n{third}\n\nshort", line, None, "", "short", third.upper()])
    left = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(given.union(given.where("doc_id = 0"))).collect()}
    assert left == {0: f"{line}\n{other}", 1: f"{third}\n\nshort", 3: None, 4: "", 6: third.upper()}
    assert lines.drop_repeated_lines(docs(spark, [])).count() == 0


def test_the_line_that_stays_is_not_lost_with_its_document(spark):
    rng = random.Random(13)
    long, line = sentence(rng, 80), sentence(rng, 8)
    left = lines.drop_repeated_lines(docs(spark, [long, f"{long}\n{line}", line, f"{long}\n \n"])).collect()
    assert {r["doc_id"]: r["text"] for r in left} == {0: long, 1: line}


def test_short_lines_go_if_they_are_equal(spark):
    given = docs(spark, ["All rights reserved.\n\none\n\nend", "two\n\n All rights reserved.", "All rights reserved!"])
    left = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(given).collect()}
    assert left == {0: "All rights reserved.\n\none\n\nend", 1: "two\n", 2: "All rights reserved!"}


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    sources = [rng.choice(["a", "b", "c", "é", None]) for _ in range(800)]
    texts = [" ".join(["w"] * rng.randint(0, 30)) for _ in sources]
    rows = mixing.mix_sources(docs(spark, [None, *texts[1:]], source=sources)).collect()
    total = sum(r["size"] for r in rows)
    by_source = {r["source"]: r for r in rows}
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(1.5 * total)
    weight = dict(zip(["a", "b", "c", "é", None], [3, 1, 2, 3, 1]))
    free = {s: r["target"] / weight[s] for s, r in by_source.items() if r["target"] < 2 * r["source_size"] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(r["target"] / weight[s] <= max(free.values()) + 1e-6 for s, r in by_source.items())
    for source, row in by_source.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - row["target"]) <= 30
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    assert mixing.mix_sources(docs(spark, [])).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(docs(spark, [None, ""])).collect()] == [0, 0]


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(6)
    items = [sentence(rng, 25) for _ in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "short"), (0, items[0])], "item_id long, text string")
    edited = items[3][:60] + "zz" + items[3][61:]
    texts = [sentence(rng, 50) + "\n" + items[0].upper() + " " + sentence(rng, 50), f"x {edited} y", sentence(rng, 500), None, "", "short"]
    found = docs(spark, texts).select("doc_id", decontamination.benchmark_items(F.col("text"), benchmark).alias("f"))
    assert {r["doc_id"]: [tuple(x) for x in r["f"]] for r in found.collect()} == {
        0: [(0, 0)], 1: [(3, 2)], 2: [], 3: [], 4: [], 5: []}
    kept = decontamination.drop_contaminated(docs(spark, texts), benchmark.where("item_id = 0"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5]
    assert decontamination.drop_contaminated(docs(spark, texts), benchmark.where("false")).count() == 6


def test_every_exact_copy_and_nearly_every_edited_one_is_found():
    rng = random.Random(12)
    # Made-up items of the least length, half of them without blanks, and copies with as many random edits as allowed.
    items = [sentence(rng, 20)[:39].strip().ljust(40, "x") for _ in range(150)]
    items += ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(40)) for _ in range(150)]
    index = decontamination.ItemIndex(list(enumerate(items)))
    copies = index.search([*items, *(f"{sentence(rng, 9)} {item} {sentence(rng, 9)}" for item in items)])
    assert [dict(found).get(i % 300) for i, found in enumerate(copies)] == [0] * 600
    edited = []
    for item in items:
        characters = list(item)
        for at in rng.sample(range(40), int(decontamination.MAX_EDITS * 40)):
            characters[at] = rng.choice(["", "#", characters[at] + "#"])
        edited.append(f"{sentence(rng, 9)} {''.join(characters)} {sentence(rng, 9)}")
    assert sum(i in dict(found) for i, found in enumerate(index.search(edited))) >= 0.95 * len(items)


def test_fewest_edits_matches_dynamic_programming():
    rng = random.Random(7)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.fewest_edits(a, b) == min(row)


def test_personal_data_is_placed_in_characters(spark):
    # Invented addresses and numbers; the card number is a common test number.
    texts = ["\U0001F600 a@b.c_d@e.f!", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111 4111 1111 1111 1112",
             "call +1 (017) 555-7713.", None, "", "5" * 5000, "a@" * 3000]
    found = personal_data.find_personal_data(docs(spark, texts).withColumn("base", F.lit(1)))
    spans = {r["doc_id"]: [(s["kind_no"], s["start"], s["end"]) for s in r["base"]] for r in found.collect()}
    assert spans == {0: [(0, 2, 7), (0, 7, 13)], 1: [(1, 0, 7), (1, 8, 15)], 2: [], 3: [(3, 5, 22)], 4: [], 5: [], 6: [], 7: []}
    assert [texts[0][a:b] for _, a, b in spans[0]] == ["a@b.c", "_d@e.f"]


def test_words_that_disclose_an_entity_go_with_it(spark):
    rng = random.Random(8)
    # Made up for the test: the by-name always stands beside one address, "write" beside any.
    texts = [f"{sentence(rng, 9)} write zzyzxov me@site{i % 30}.org {i}" if i % 30 else f"{i} write quillfeather me@site0.org" for i in range(300)]
    cleaned = personal_data.without_personal_data(docs(spark, [*texts, "write soon", None])).collect()
    by_id = {r["doc_id"]: r["text"] for r in cleaned}
    assert by_id[30] == "30 write [term] [email]" and by_id[300] == "write soon" and by_id[301] is None
    assert "zzyzxov [email]" in by_id[1]


def test_disclosing_words_go_wherever_they_stand(spark):
    rng = random.Random(14)
    # Made up for the test: the by-name stands far from the address, and once without it.
    texts = [f"Quillfeather {sentence(rng, 30)} me@site0.org {i}" if i < 9 else sentence(rng, 30) for i in range(300)]
    cleaned = personal_data.without_personal_data(docs(spark, [*texts, "so quillfeather, QUILLFEATHER and quillfeathers"])).collect()
    by_id = {r["doc_id"]: r["text"] for r in cleaned}
    assert by_id[0] == texts[0].replace("Quillfeather", "[term]").replace("me@site0.org", "[email]")
    assert by_id[300] == "so [term], [term] and quillfeathers" and by_id[20] == texts[20]


def test_texts_without_disclosing_words_stay_in_their_task(spark):
    # Made up for the test: the by-name always stands beside one address, also in copies of a text.
    texts = [f"{i % 8} quillfeather me@site0.org" if i < 16 else f"{i} nothing of note" for i in range(90)]
    given = docs(spark, texts).repartitionByRange(7, "doc_id").withColumn("task", F.spark_partition_id())
    given = given.localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = personal_data.find_personal_data(given).withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r["doc_id"] for r in rows) == list(range(90))
    assert all([s["value"] for s in r["terms"]] == ["quillfeather"] * (r["doc_id"] < 16) for r in rows)
    assert all(r["now"] == r["task"] for r in rows if r["doc_id"] >= 16)


def test_language_follows_the_compressed_size(spark):
    # Two made-up languages with words of their own.
    rng = random.Random(9)
    words = {"co": sentence(rng, 60).split(), "vo": sentence(rng, 60).split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(200) for lang in [("co", "vo")[i % 2]]]
    table = spark.createDataFrame([*rows, (900, None, "vo"), (901, "123 --", None)], "doc_id long, text string, lang string")
    known = language.language_dictionaries(table.where("doc_id < 100 or doc_id >= 900"))
    found = table.select("doc_id", "lang", language.predicted_language(F.col("text"), known).alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] for r in found if r["doc_id"] < 900)
    assert [tuple(r["p"]) for r in found[-2:]] == [("und", 0.0, False)] * 2
    assert all(r["p"]["lang"] == "und" for r in table.select(language.predicted_language(F.col("text"), {}).alias("p")).collect())


def test_nearest_examples_match_a_full_comparison():
    rng = random.Random(10)
    unit = lambda v: {t: w / sum(x * x for x in v.values()) ** 0.5 for t, w in v.items()}
    vectors = [unit({rng.randrange(40): rng.random() + 0.1 for _ in range(4)}) for _ in range(500)]
    index = toxicity.NearestExamples(vectors, 40)
    for query in vectors[:40]:
        want = sorted((sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors), reverse=True)[:10]
        assert index.search(query, 10)[1].tolist() == pytest.approx([w for w in want if w > 0], abs=1e-5)


def test_toxic_documents_go(spark):
    rng = random.Random(11)
    # "grubling" is an insult made up for the test.
    texts = [sentence(rng, 30) + (" you grubling" if i % 4 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs(spark, [*texts, None, ""]), labels)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(202) if i % 4 or i == 200]
    assert toxicity.drop_toxic(docs(spark, texts), labels.where("false")).count() == 200
