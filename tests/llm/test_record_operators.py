"""Rules of the operators on pages, conversations, vectors and links, on rows made up for the tests."""

import random

import numpy as np

from storeledger.llm import embeddings, linking, preferences, url_filters


def test_longest_fitting_rule_wins(spark):
    rng = random.Random(1)
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "", "block"),
             ("a.org", "/x", "allow"), ("com", "/z", "block")]
    hosts = ["org", "a.org", "b.a.org", "c.b.a.org", "ba.org", "A.Com", "com", ""]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/x', '/xy', '/x/y', '/x/yz', '/z/é'])}"
            f"{rng.choice(['', '?q=/x', '#a://b'])}" for _ in range(300)] + [None, "", "no host", "a://b.a.org/x://c"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r["page_id"]: r for r in url_filters.filter_urls(pages, url_filters.rule_table(spark, rules)).collect()}
    assert len(found) == len(urls)
    best = {(h, p): max(v for a, b, v in rules if (a, b) == (h, p)) for h, p, _ in rules}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
        host, slash, path = rest[:cut].partition("/")
        fits = [(len(h + p), len(h), v, h + p) for (h, p), v in best.items()
                if host and f".{host.lower()}".endswith(f".{h}") and (slash + path).startswith(p)]
        want = max(fits)[2:] if fits else ("allow", None)
        assert (found[i]["host"], found[i]["path"]) == (host.lower(), slash + path)
        assert (found[i]["verdict"], found[i]["rule"]) == want, url


def test_common_turns_become_the_prompt(spark):
    # Chat turns made up for the test.
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi <|end|>"), (1, 1, "assistant", "Hello"), (2, 0, "user", "Same"), (3, 0, None, None)]
    rejected = [(1, 0, "user", "Hi <|end|>"), (1, 1, "assistant", "Go"), (1, 2, "user", "Why?"), (2, 0, "user", "Same")]
    rows = preferences.format_preferences(spark.createDataFrame(chosen + chosen[:1], schema), spark.createDataFrame(rejected, schema))
    found = {r["conv_id"]: r for r in rows.collect()}
    first = found[1]
    assert first["prompt"] == "<|start|>user\nHi < |end|><|end|>\n" and first["prompt_turns"] == 1
    assert [first["chosen"][a:b] for a, b in first["chosen_spans"]] == ["Hello<|end|>"]
    assert [first["rejected"][a:b] for a, b in first["rejected_spans"]] == ["Go<|end|>"]
    assert first["rejected"].endswith("<|start|>user\nWhy?<|end|>\n")
    assert (found[2]["prompt_turns"], found[2]["chosen"], found[2]["rejected"]) == (1, "", "")
    assert (found[3]["prompt"], found[3]["chosen"], found[3]["rejected"]) == ("", "<|start|>user\n<|end|>\n", "")


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(map(tuple, linking.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_vector_links_match_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 64))
    near = [c + rng.normal(size=64) * rng.choice([0.05, 0.2, 0.3]) for c in centres[:40] for _ in range(5)]
    vectors = np.array([*centres, *near, *near[:10], *(3 * v for v in near[10:15])])
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = ((units @ units.T) >= 0.95).sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["component_id"] == 1000 + i for i in range(len(odd)))
    assert embeddings.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
