"""Token ids and decoded texts against the tokenizers library. All texts are made up."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm import subwords

ODD_TEXTS = ["", " ", "one", "It's  12 Words,\nand\t<|endoftext|>more", "ÉTÉ été ΣΑΣ İ ﬀ",
             "中国" * 700, "​\x00\x1c", "a" * 3000, "one one"]


@pytest.fixture(scope="module")
def definition():
    return subwords.tokenizer_definition()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def test_queried_columns_equal_the_library(spark, tmp_path, library):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, None])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in subwords.document_tokens(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id]["n_tokens"] == len(ids)
        assert got[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[doc_id]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_given_documents_equal_the_library(spark, sf001, library):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    got = {r["doc_id"]: r["n_tokens"] for r in subwords.document_tokens(spark, sf001).collect()}
    assert got == {r["doc_id"]: len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs}


def test_tokens_given_out_early_never_change(definition):
    """A long word cut anywhere gives the tokens of the whole word, from a buffer of bounded size."""
    pairs = subwords.BytePairs(definition)
    made_of = [t for t in pairs.ids if t.isascii() and t.isalpha() and len(t) > 2]
    rng = random.Random(5)
    for _ in range(30):
        word = "".join(rng.choice(made_of) for _ in range(600))
        stream, got, at = subwords.WordEncoder(pairs), [], 0
        while at < len(word):
            step = rng.randint(1, 900)
            got += stream.feed(word[at:at + step])
            at += step
            assert len(stream.open) <= 2 * pairs.lookahead
        assert got, "nothing was given out before the end"
        symbols = [*word[:-1], word[-1] + pairs.word_end]
        assert got + list(stream.finish()) == [pairs.ids[t] for t in pairs.merged(symbols)]


def test_words_come_back_between_blanks(spark, definition):
    df = spark.createDataFrame([("Two  words, naïve 中国\n",), (None,), ("",)], "text string")
    ids = df.select(subwords.encoded(F.col("text"), definition).alias("ids"))
    texts = [r[0] for r in ids.select(subwords.decoded(F.col("ids"), definition)).collect()]
    assert texts == ["two words , naïve 中国 ", "", ""]


def test_characters_split_over_tokens():
    euro = "€".encode()
    decoder = subwords.TokenDecoder({0: euro[:1], 1: euro[1:], 2: b"\xff"})
    assert [decoder.feed([0]), decoder.feed([1, 0]), decoder.feed([2]), decoder.finish()] == ["", "€", "��", ""]
