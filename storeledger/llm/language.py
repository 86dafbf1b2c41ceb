"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language
a sample of labelled text becomes a raw-content Zstandard dictionary; a text is
encoded piece by piece with every dictionary, and the smallest total wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import read

#: Each language's dictionary is made of at most so many passages, of at most so many characters.
PASSAGES = 400
PASSAGE_CHARS = 400
#: A dictionary helps most at the start of a frame, so long texts are encoded in pieces of this many bytes.
PIECE_BYTES = 1_000
LEVEL = 6
#: If the best two sizes differ by less than this part of the second, the language is not certain.
MIN_MARGIN = 0.02
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Sample text of each ``lang`` of ``docs``, from documents chosen by hash.

    Rows without a language or a text give nothing, and a text that repeats
    counts once in the sample. At most PASSAGES * PASSAGE_CHARS characters of each language reach
    the driver.
    """
    at = F.xxhash64("text")
    start = F.pmod(at, F.greatest(F.length("text") - PASSAGE_CHARS + 1, F.lit(1))).cast("int") + 1
    passages = (docs.where("lang is not null and text is not null")
                .select("lang", at.alias("at"), F.col("text").substr(start, F.lit(PASSAGE_CHARS)).alias("passage"))
                .where(F.col("passage").rlike(r"\p{L}")))
    # Spark prunes each task to its first places before the shuffle.
    chosen = (passages.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("at", "passage")))
              .where(F.col("place") <= PASSAGES))
    texts: dict[str, set[str]] = {}
    for row in chosen.select("lang", "passage").collect():
        texts.setdefault(row["lang"], set()).add(row["passage"])
    return {lang: "\n".join(sorted(texts[lang])).lower().encode() for lang in sorted(texts)}


def compressed_sizes(text: str, encoders: list[zstandard.ZstdCompressor]) -> list[int]:
    data = text.lower().encode("utf-8", "replace")
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return [sum(len(e.compress(p)) for p in pieces) for e in encoders]


def _encoder(sample: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def predicted_language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``certain`` for a text column.

    ``lang`` is the language whose dictionary encodes the text smallest, of
    equal ones the first by name, and UNKNOWN with score 0 for a text that is
    NULL or has no letter, or when no language was learned. ``certain`` is false
    where the margin to the second language is below MIN_MARGIN.
    """
    langs = list(dictionaries)

    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = [_encoder(dictionaries[lang]) for lang in langs]
        for batch in texts:
            rows = []
            for value in batch:
                if not langs or value is None or not _LETTER.search(value):
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                sizes = compressed_sizes(value, encoders)
                best, *rest = sorted(sizes)
                weights = [math.exp((best - size) / (size * MIN_MARGIN)) for size in sizes]
                rows.append((langs[sizes.index(best)], 1 / sum(weights),
                             not rest or (rest[0] - best) >= MIN_MARGIN * rest[0]))
            yield pd.DataFrame(rows, columns=["lang", "score", "certain"])

    return F.pandas_udf(classify, "lang string, score double, certain boolean")(text)


def held_out(buckets: int, remainder: int) -> Column:
    """Whether the document is kept from learning, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == remainder


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, source_dir, "documents")
    dictionaries = language_dictionaries(docs.where(~held_out(4, 2)).select("lang", "text"))
    return (docs.select("doc_id", held_out(4, 2).alias("held_out"),
                        predicted_language(F.col("text"), dictionaries).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                    F.col("found.certain").alias("certain")))
