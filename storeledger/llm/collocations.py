"""Phrases whose words belong together, found with stripes.

A stripe is the counter of the words that follow one prefix. Tasks fill stripes
from their texts, and stripes of the same prefix are merged element by element.
An entry is the count of a phrase one word longer than the prefix. The stripe of
the empty prefix counts single words; each further pass lengthens the phrases
by a word, and only those whose two shorter parts are frequent.

The counts of all phrases then give, for each phrase, how often its parts occur
and how often the most frequent longer phrase around it does.
"""

from __future__ import annotations

import functools
import itertools
import operator
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import read, stored

MIN_COUNT = 30
MAX_WORDS = 4
#: Phrases of each language in the result.
BEST = 2_000
#: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
SUBSUMED_PERCENT = 80
UNKNOWN = "und"
#: Bits of the filter that tells tasks which phrases are frequent: 16 MB whatever the input. When it
#: fills up, more phrases are counted than need be; the result stays the same.
FILTER_BITS = 1 << 27
#: A stripe that may hold more than this part of all entries is merged in several slices.
SLICE_SHARE = 1_000
#: A task sends its stripes on when they have counted so many words.
HELD_WORDS = 1_000_000
REMEMBERED_PHRASES = 500_000

#: A-Z in lower case; the characters that end a piece of text as newlines.
_PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0B\x0C\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_STRIPES = "lang string, prefix string, slice int, next array<string>, n array<long>"


class _Frequent(dict):
    """Whether a phrase of one language may be frequent, by the filter's bits. Remembers those that may."""

    def __init__(self, bits: bytes, lang: str):
        super().__init__()
        self.bits = bits
        self.lang = lang.encode() + b"\n"

    def __missing__(self, phrase: bytes) -> bool:
        at = xxhash.xxh64_intdigest(self.lang + phrase, 42) % FILTER_BITS
        if not self.bits[at >> 3] >> (at & 7) & 1:
            return False
        if len(self) >= REMEMBERED_PHRASES:
            self.clear()
        self[phrase] = True
        return True


def frequent_bits(phrases: DataFrame) -> bytes:
    """The filter of the given (lang, phrase) rows. Only its fixed number of bits reaches the driver."""
    page = 8 * 4096  # bits of one bitmap
    at = F.pmod(F.xxhash64(F.concat("lang", F.lit("\n"), "phrase")), F.lit(FILTER_BITS))
    pages = (phrases.select(at.alias("at")).groupBy(F.expr(f"at div {page}").alias("page"))
             .agg(F.bitmap_construct_agg(F.col("at") % page).alias("bits")))
    out = bytearray(FILTER_BITS // 8)
    for row in pages.toLocalIterator():
        out[row["page"] * 4096:(row["page"] + 1) * 4096] = row["bits"]
    return bytes(out)


def _batch(stripes: dict[str, dict], slices: dict[tuple[str, str], int]) -> pa.RecordBatch:
    langs, prefixes, parts, words, counts, ends = [], [], [], [], [], [0]
    for lang, by_prefix in stripes.items():
        for prefix, stripe in by_prefix.items():
            name = prefix.decode()
            n = slices.get((lang, name), 1)
            dealt = {0: stripe}
            if n > 1:
                dealt = defaultdict(dict)
                for word, count in stripe.items():
                    dealt[zlib.crc32(word) % n][word] = count
            for part, entries in dealt.items():
                langs.append(lang)
                prefixes.append(name)
                parts.append(part)
                words.extend(entries)
                counts.extend(entries.values())
                ends.append(len(words))
    ends = pa.array(ends, pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array(prefixes, pa.string()), pa.array(parts, pa.int32()),
         pa.ListArray.from_arrays(ends, pa.array(words, pa.binary()).cast(pa.string())),
         pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
        names=["lang", "prefix", "slice", "next", "n"])


def stripes_of(texts: DataFrame, length: int, bits: bytes | None, slices: dict[tuple[str, str], int]) -> DataFrame:
    """Stripes of all prefixes of ``length`` words in (lang, text) rows, several for a prefix.

    With ``bits`` only phrases count whose first and last ``length`` words are frequent.
    The empty prefix has one more entry, the empty word, that counts all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes: dict[str, dict] = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
        frequent: dict[str, _Frequent] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                of_lang = stripes[lang]
                known = frequent.setdefault(lang, _Frequent(shared.value, lang))
                for piece in text.encode().translate(_PREPARED).split(b"\n"):
                    words = piece.split()
                    held += len(words)
                    if not length:
                        stripe = of_lang[b""]
                        stripe[b""] += len(words)
                        for word in words:
                            stripe[word] += 1
                        continue
                    phrases = words
                    if length > 1:
                        phrases = list(map(b" ".join, zip(*(words[start:] for start in range(length)))))
                    keep = list(map(known.__getitem__, phrases))
                    both = map(operator.and_, keep, keep[1:])
                    for prefix, word in itertools.compress(zip(phrases, words[length:]), both):
                        of_lang[prefix][word] += 1
                if held >= HELD_WORDS:
                    yield _batch(stripes, slices)
                    stripes.clear()
                    held = 0
        yield _batch(stripes, slices)

    return texts.mapInArrow(count, _STRIPES)


def merged(stripes: DataFrame) -> DataFrame:
    """Counts of all phrases: (lang, phrase, n). Stripes are dealt by prefix and slice once, then added up in place."""
    entries = (stripes.repartition("lang", "prefix", "slice")
               .select("lang", "prefix", "slice", F.explode(F.arrays_zip("next", "n")).alias("e")))
    return (entries.groupBy("lang", "prefix", "slice", F.col("e.next").alias("next")).agg(F.sum("e.n").alias("n"))
            .select("lang", F.ltrim(F.concat("prefix", F.lit(" "), "next")).alias("phrase"), "n"))


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> list[DataFrame]:
    """One stored table (lang, phrase, n) for each number of words from 1 to ``max_words``.

    ``texts`` has the columns lang and text, without NULLs. Phrases with fewer than ``min_count``
    occurrences are left out. The first table has an empty phrase for each lang with its number of words.
    """
    levels: list[DataFrame] = []
    bits, slices = None, {(r["lang"], ""): SLICE_SHARE for r in texts.select("lang").distinct().toLocalIterator()}
    everything = 0
    for length in range(max_words):
        counts = merged(stripes_of(texts, length, bits, slices))
        level = stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")), f"phrases-{length + 1}")
        levels.append(level)
        if length + 1 < max_words:
            if not length:
                everything = level.where("phrase = ''").agg(F.sum("n")).first()[0] or 0
            bits = frequent_bits(level.where("phrase != ''"))
            # No more than SLICE_SHARE phrases of equal length can have this share of all words.
            large = level.where((F.col("phrase") != "") & (F.col("n") * SLICE_SHARE > everything))
            slices = {(r["lang"], r["phrase"]): 1 + r["n"] * SLICE_SHARE // everything for r in large.toLocalIterator()}
    return levels


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each ``lang`` of ``docs`` by how seldom their parts occur alone.

    A phrase is a run of 2 to ``max_words`` words without punctuation or line ends between them; case of
    A to Z does not count. It may be cut in two at any place; a cut's score is 2,000,000 times the phrase's
    count over the sum of the parts' counts, rounded down, and the lowest cut stands for the phrase, the
    first of equal ones. Phrases that mostly occur within a longer one are left out.
    Result: lang, rank, phrase, a (its count), l and r (counts of the parts), n (words of the language), score.

    A NULL lang counts as UNKNOWN; NULL and empty texts hold no phrase; repeated rows all count; equal
    scores rank by count, then by phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")
    single, *longer = frequent_phrases(texts, min_count, max_words)
    candidates = functools.reduce(DataFrame.unionAll, longer)
    counts = single.unionAll(candidates)

    words = F.split("phrase", " ")
    cuts = (candidates.select("lang", "phrase", F.col("n").alias("a"), words.alias("w"),
                              F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.array_join(F.expr("slice(w, 1, cut)"), " ").alias("first"),
                    F.array_join(F.expr("slice(w, cut + 1, size(w))"), " ").alias("rest")))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c")))

    # A phrase within another is within one of one word more, which is at least as frequent.
    within = [candidates.select("lang", F.array_join(part, " ").alias("phrase"), "n")
              for part in (F.expr("slice(split(phrase, ' '), 1, size(split(phrase, ' ')) - 1)"),
                           F.expr("slice(split(phrase, ' '), 2, size(split(phrase, ' ')) - 1)"))]
    around = functools.reduce(DataFrame.unionAll, within).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("around") * 100 < F.col("a") * SUBSUMED_PERCENT, F.lit(True))))

    order = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = single.where("phrase = ''").select("lang", F.col("n").alias("total"))
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "c.l", "c.r",
                    F.col("total").alias("n"), "c.score"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best phrases of each language of all documents."""
    return collocations(read(spark, source_dir, "documents"))
