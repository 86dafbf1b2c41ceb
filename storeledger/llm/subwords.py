"""Byte-pair encoding of texts as streams, and decoding of their tokens.

Merges are applied to a window of text, not to a whole word of any length. From
the merge list follows how far ahead a token must be seen before nothing that
comes later can change it (``BytePairs.lookahead``); tokens behind that point
are given out and their text is forgotten. Decoding likewise keeps no more than
the bytes of one unfinished character.

Works with tokenizer files of the ``tokenizers`` library whose model is a BPE
with word ends and whose words never hold white space.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm.tables import read

#: A worker remembers the tokens of one to two times so many different words, of at most so many characters.
REMEMBERED_WORDS = 250_000
REMEMBERED_CHARS = 64
_NO_MERGE = 1 << 60


class BytePairs:
    """Vocabulary and merge list of a tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.word_end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.word_end:
            raise ValueError("only BPE tokenizers with word ends are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.ids = model["vocab"]
        self.lookahead = self._lookahead(merges)

    def _length(self, token: str) -> int:
        return len(token) - (len(self.word_end) if token.endswith(self.word_end) else 0)

    def _lookahead(self, merges: list[tuple[str, str]]) -> int:
        """How many symbols after a token decide it.

        Take two texts that are equal up to some place. A merge that happens in
        one of them only, across the last boundary they still share, moves that
        boundary back by the merge's left part. The next such merge comes later
        in the list and its right part begins with that left part. So the
        farthest that a difference travels is the longest such chain.
        """
        first_part = {left + right: left for left, right in merges}
        if len(first_part) < len(merges):
            raise ValueError("two merges make the same token")
        reach: dict[str, int] = {}
        farthest = 0
        for left, right in merges:
            before, start = 0, right
            while start:
                before = max(before, reach.get(start, 0))
                start = first_part.get(start)
            moved = before + self._length(left)
            reach[left] = max(reach.get(left, 0), moved)
            farthest = max(farthest, moved)
        return farthest + 1  # the last symbol seen may yet turn out to end its word

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges, first of the list first and from left to right."""
        rank = self.ranks.get
        pairs = [rank(p, _NO_MERGE) for p in zip(symbols, symbols[1:])]
        while pairs and (lowest := min(pairs)) < _NO_MERGE:
            at = pairs.index(lowest)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank((symbols[at - 1], symbols[at]), _NO_MERGE)
            if at < len(pairs):
                pairs[at] = rank((symbols[at], symbols[at + 1]), _NO_MERGE)
        return symbols


class WordEncoder:
    """Encodes one word that arrives in parts, giving each token out once it is certain."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.open = ""  # text behind the last token given out, at most twice the lookahead

    def feed(self, part: str) -> Iterator[int]:
        ahead = self.pairs.lookahead
        for start in range(0, len(part), ahead):
            self.open += part[start:start + ahead]
            certain = len(self.open) - ahead
            end = 0
            for token in self.pairs.merged(list(self.open)) if certain > 0 else ():
                if end + len(token) > certain:
                    break
                end += len(token)
                yield self.pairs.ids[token]
            self.open = self.open[end:]

    def finish(self) -> Iterator[int]:
        if self.open:
            symbols = list(self.open)
            symbols[-1] += self.pairs.word_end
            self.open = ""
            for token in self.pairs.merged(symbols):
                yield self.pairs.ids[token]


class _Remembered(dict):
    """Results of ``compute`` for the texts asked for most lately; bounded in number and in the length of a text."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, text: str) -> tuple[int, ...]:
        ids = self.older.pop(text, None)
        if ids is None:
            ids = tuple(self.compute(text))
        if len(text) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


def _latin_words(definition: dict) -> regex.Pattern | None:
    """The file's own word pattern, if all that it does to Latin letters is to lower their case."""
    normalizer, splitter = definition["normalizer"], definition["pre_tokenizer"]
    steps = [n["type"] for n in normalizer.get("normalizers", ())], [p["type"] for p in splitter.get("pretokenizers", ())]
    if steps != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]):
        return None
    return regex.compile(splitter["pretokenizers"][0]["pattern"]["Regex"])


class TextEncoder:
    """Token ids of texts, as the library gives them without adding special tokens.

    The file's own rules normalise a text and cut it into words. Strings of special tokens
    that stand in a text become those tokens.
    """

    def __init__(self, definition: str):
        self.pairs = BytePairs(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.latin_words = _latin_words(json.loads(definition))
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.words = _Remembered(self._word)
        self.chunks = _Remembered(self._chunk)

    def _word(self, word: str) -> Iterator[int]:
        stream = WordEncoder(self.pairs)
        return itertools.chain(stream.feed(word), stream.finish())

    def _chunk(self, chunk: str) -> Iterator[int]:
        for part in self.at_special.split(chunk) if self.at_special else (chunk,):
            if part in self.special:
                yield self.special[part]
            elif self.latin_words and part.isprintable() and max(part, default="") < "\u0250":
                # The library takes ten times as long to split a short text.
                for word in self.latin_words.findall(part.lower()):
                    yield from self.words["".join(map(self.symbols.get, word.encode()))]
            elif part:
                for word, _ in self.split(self.normalise(part)):
                    yield from self.words[word]

    def encode(self, text: str) -> Iterator[int]:
        """Words never reach across a blank, so a text is encoded from blank to blank."""
        return itertools.chain.from_iterable(map(self.chunks.__getitem__, text.split(" ")))


class TokenDecoder:
    """Turns tokens into text as they arrive.

    ``pieces`` holds each token's bytes. A character whose bytes are spread over
    tokens comes out with the last of them; bytes that form none become U+FFFD.
    """

    def __init__(self, pieces: dict[int, bytes], between: bytes = b""):
        self.pieces = pieces
        self.between = between
        self.started = False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        data = self.between.join(map(self.pieces.__getitem__, ids))
        if data and self.started:
            data = self.between + data
        self.started = self.started or bool(data)
        return self.characters.decode(data)

    def finish(self) -> str:
        return self.characters.decode(b"", True)


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in vocabularies over bytes.

    Printable characters of Latin-1 stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def readable_pieces(definition: str) -> dict[int, bytes]:
    """Each token's bytes of text, with a blank after each word."""
    pairs, symbols = BytePairs(definition), byte_symbols()
    out = {}
    for token, token_id in pairs.ids.items():
        ends = token.endswith(pairs.word_end)
        body = token[:len(token) - len(pairs.word_end)] if ends else token
        out[token_id] = bytes(symbols[c] for c in body) + (b" " if ends else b"")
    return out | {t["id"]: t["content"].encode() for t in json.loads(definition)["added_tokens"]}


def listed_pieces(definition: str) -> dict[int, bytes]:
    """Each token as the vocabulary spells it; the library's text of tokens where a file names no decoder."""
    parsed = json.loads(definition)
    if parsed["decoder"] is not None:
        raise ValueError("the file names a decoder; use readable_pieces")
    vocabulary = {i: token.encode() for token, i in parsed["model"]["vocab"].items()}
    return vocabulary | {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


@functools.lru_cache(maxsize=2)
def _pieces(definition: str, readable: bool) -> dict[int, bytes]:
    return readable_pieces(definition) if readable else listed_pieces(definition)


def _encode(texts: pa.Array, definition: str) -> pa.ListArray:
    encode_text = _encoder(definition).encode
    offsets, parts = [0], [np.empty(0, np.int32)]
    for value in texts.to_pylist():
        parts.append(np.fromiter(encode_text(value), np.int32) if value else parts[0])
        offsets.append(offsets[-1] + len(parts[-1]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts)))


def _decode(lists: pa.ListArray, definition: str, readable: bool) -> pa.Array:
    pieces = _pieces(definition, readable)
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    texts = []
    for start, end, valid in zip(ends, ends[1:], lists.is_valid()):
        decoder = TokenDecoder(pieces, b"" if readable else b" ")
        texts.append(decoder.feed(values[start:end].tolist() if valid.as_py() else ()) + decoder.finish())
    return pa.array(texts, pa.string())


def encoded(text: Column, definition: str) -> Column:
    """The token ids of a text column as ``array<int>``; no tokens for NULL and for texts without words."""
    return F.arrow_udf(lambda texts: _encode(texts, definition), "array<int>")(text)


def decoded(ids: Column, definition: str, readable: bool = True) -> Column:
    """The text of a column of token ids; empty for NULL and for no tokens.

    ``readable`` gives words between blanks. Otherwise tokens are spelled as in the vocabulary, with a
    blank between them, which is what the library returns for a file without a decoder.
    """
    return F.arrow_udf(lambda lists: _decode(lists, definition, readable), "string")(ids)


def round_trip(text: Column, definition: str, readable: bool = True) -> Column:
    """``encoded`` and ``decoded`` in one struct of ``ids`` and ``text``.

    Spark would encode a second time for a column that is decoded from encoded ids.
    """
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, definition)
        return pa.StructArray.from_arrays([ids, _decode(ids, definition, readable)], names=["ids", "text"])

    return F.arrow_udf(both, "ids array<int>, text string")(text)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, or ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and hash of every document's tokens, and the hash of the text they decode to."""
    definition = tokenizer_definition(tokenizer_path)
    tokens = read(spark, source_dir, "documents").select(
        "doc_id", round_trip(F.col("text"), definition, readable=False).alias("t"))
    return tokens.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join("t.ids", " "), 256).alias("ids_sha256"),
                         F.sha2("t.text", 256).alias("decoded_sha256"))
