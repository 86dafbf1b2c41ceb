"""Removal of repeated lines, exact and fuzzy, from documents.

Each distinct line gets a MinHash signature of its character shingles, cut into
bands. Lines with an equal band meet. Those whose exact Jaccard similarity over
all shingles is high enough join one component. Families of near copies gather
around their central line first, so few of their pairs need to be compared.
Short lines are compared exactly, and blank ones stay.
The first line of each component stays; the others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm import shingles
from storeledger.llm.linking import connected_components
from storeledger.llm.shingles import BANDS, SHINGLE
from storeledger.llm.tables import read, stored, unused_name, with_mark

#: The least share of common shingles that makes two lines the same.
MIN_SIMILARITY = 0.8
#: Shorter lines are the same only if they are equal: near ones arise by chance. At least SHINGLE.
MIN_CHARS = max(30, SHINGLE)
BAND_NAMES = [f"band{i}" for i in range(BANDS)]
#: 64-bit words of the parity sketches that rule out unlike pairs, for pairs with a central line and for all others.
#: The finer ones are made for lines of crowded places only.
COARSE_WORDS = 8
FINE_WORDS = 16


def with_bands(lines: DataFrame) -> DataFrame:
    """``lines`` with the columns BAND_NAMES, NULL where a line is too short to be compared."""

    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands, long = np.zeros((len(batch), BANDS), np.int64), (batch.str.len() >= MIN_CHARS).to_numpy(bool)
            bands[long] = shingles.bands(batch[long].tolist())
            yield pd.DataFrame(bands, columns=BAND_NAMES)

    bands = F.pandas_udf(signed, ", ".join(f"{name} long" for name in BAND_NAMES))("line")
    signed_lines = lines.withColumn("bands", bands)
    return signed_lines.select(*lines.columns, *(F.when(F.length("line") >= MIN_CHARS, F.col(f"bands.{name}")).alias(name)
                                                 for name in BAND_NAMES))


def _lines(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """(doc_id, doc, line_no, line) of lines of so many characters; ``doc`` tells texts with one doc_id apart."""
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.posexplode(F.split("text", "\n", -1)))
            .select("doc_id", "doc", F.col("pos").alias("line_no"), F.trim("col").alias("line"))
            .where((F.length("line") >= least_chars) & F.col("line").rlike(r"\S")))


def _among(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose id is among the distinct ones of ``wanted``; a filter of fixed size keeps most others out of the shuffle."""
    likely = with_mark(lines, "likely", F.col("id"), wanted).where("likely")
    # A semi join would be moved ahead of the filter.
    return likely.select(*lines.columns).join(wanted, "id")


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """(id, size, parity0, parity1 ...): the number of shingles, and bits that tell whether an odd number fell on them."""
    names = ["size", *(f"parity{i}" for i in range(words))]

    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(np.column_stack(shingles.sketches(batch.tolist(), words)), columns=names)

    sketch = F.pandas_udf(sketched, ", ".join(f"{name} long" for name in names))("line")
    return texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")


def _may_be_similar(a: str, b: str, words: int) -> Column:
    """Whether two lines can have the required similarity. No similar pair fails.

    Each bit that differs stands for at least one shingle that only one of the lines has.
    """
    differing = sum((F.bit_count(F.col(f"{a}parity{i}").bitwiseXOR(F.col(f"{b}parity{i}"))) for i in range(words)), F.lit(0))
    n_a, n_b = F.col(f"{a}size"), F.col(f"{b}size")
    return F.greatest(differing, F.abs(n_a - n_b)) * (1 + MIN_SIMILARITY) <= (n_a + n_b) * (1 - MIN_SIMILARITY) + 1e-6


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + c for c in df.columns))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose lines have the required Jaccard similarity."""
    # Texts are moved, not their shingles, which take several times the room.
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")

    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series(shingles.similarities(a.tolist(), b.tolist()))

    return both.where(F.pandas_udf(compared, "double")("line_a", "line_b") >= MIN_SIMILARITY - 1e-9).select("a", "b")


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the pairs (a_id, b_id) that may be similar, as (a, b)."""
    return (pairs.join(_prefixed(sketches, "a_"), "a_id").join(_prefixed(sketches, "b_"), "b_id")
            .where(_may_be_similar("a_", "b_", COARSE_WORDS)).select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))


def _with_components(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``met`` with the component of each line; one without links is its own."""
    return met.join(groups.toDF("id", "found"), "id", "left").select(*met.columns, F.coalesce("found", "id").alias("component"))


def link_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) of lines with a similar other one.

    ``lines`` has one row for each distinct line: id and its bands. ``texts``
    has id and line, each at least once. Lines that meet are first compared with
    the central one at their meeting place, the one that meets most others. In a
    family of copies with edits that is one with few edits, so most of the family
    joins it. Then all are compared with the central one of those that did not.
    Only lines still apart are compared with each other.
    """
    spread = lines.select("id", F.explode(F.array(*BAND_NAMES)).alias("place")).where("place is not null")
    at_place = Window.partitionBy("place")
    shared = stored(spread.withColumn("members", F.count(F.lit(1)).over(at_place)).where("members > 1"), "line-places")
    meets = shared.groupBy("id").agg((-F.sum("members")).alias("order"))
    met_texts = stored(_among(texts, meets.select("id")).dropDuplicates(["id"]).select("id", "line"), "line-texts")
    sketches = stored(_sketches(met_texts, COARSE_WORDS), "line-sketches")
    met = stored(shared.join(meets, "id"), "line-meetings")

    central = F.min(F.struct("order", "id")).over(at_place)["id"]
    pairs = met.select(central.alias("a_id"), F.col("id").alias("b_id")).where("a_id != b_id").distinct()
    groups = connected_components(_similar(_likely(pairs, sketches), met_texts))

    # Two lines at a place have been compared, and three will be after this.
    line = F.struct("order", "id", "component")
    placed = _with_components(met.where("members > 2"), groups).withColumn("first", F.min(line).over(at_place))
    second = F.min(F.when(F.col("component") != F.col("first.component"), line)).over(at_place)
    pairs = (placed.withColumn("second", second).where("component != second.component and id != first.id")
             .select(F.col("second.id").alias("a_id"), F.col("id").alias("b_id")).distinct())
    groups = connected_components(groups.toDF("a", "b").unionByName(_similar(_likely(pairs, sketches), met_texts)))

    placed = (_with_components(met.where("members > 3").select("id", "place"), groups)
              .withColumn("least", F.min("component").over(at_place)).withColumn("most", F.max("component").over(at_place))
              .where("least < most").drop("least", "most"))
    placed = stored(placed, "line-groups")
    fine = stored(_sketches(met_texts.join(placed.select("id").distinct(), "id"), FINE_WORDS), "line-fine-sketches")
    placed = placed.join(fine, "id")
    apart = (_prefixed(placed, "a_").join(_prefixed(placed, "b_"), (F.col("a_place") == F.col("b_place"))
                                          & (F.col("a_component") < F.col("b_component")) & _may_be_similar("a_", "b_", FINE_WORDS))
             .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())
    return connected_components(groups.toDF("a", "b").unionByName(_similar(apart, met_texts)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, line_nos): the lines that go, by document.

    Of similar lines the first stays, in order of doc_id and line. Rows that
    repeat doc_id and text are one document: what stays in one stays in all.
    """
    keyed = _lines(docs).withColumn("id", F.xxhash64("line"))
    lines = stored(with_bands(keyed).drop("line"), "lines")
    distinct = lines.where(F.col(BAND_NAMES[0]).isNotNull()).groupBy("id").agg(*(F.min(b).alias(b) for b in BAND_NAMES))
    linked = link_lines(distinct, _lines(docs, MIN_CHARS).select(F.xxhash64("line").alias("id"), "line"))
    place = F.struct("doc_id", "doc", "line_no")
    first = lines.groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    named = (first.join(linked, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept != last")
    gone = named.join(kept.select("component", "kept"), "component").select("id", "kept")
    return (lines.join(gone, "id").where(place != F.col("kept")).distinct()
            .groupBy("doc_id", "doc").agg(F.collect_set("line_no").alias("line_nos")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that an earlier one repeats, exactly or nearly.

    Documents that lose no line stay as they are, NULL and empty texts too. One
    that loses lines goes only if nothing but white space is left, so the line
    that stays for others is never lost with it. If there is a column n_chars, it
    follows the text; other columns stay.
    """
    doc, of_id, of_doc, line_nos = (unused_name(docs, n) for n in ("doc_key", "of_doc_id", "of_doc_key", "line_nos"))
    gone = repeated_lines(docs).toDF(of_id, of_doc, line_nos)
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(F.col(line_nos), i)), "\n")
    kept = (docs.withColumn(doc, F.xxhash64("doc_id", "text"))
            .join(gone, (F.col(doc) == F.col(of_doc)) & F.col("doc_id").eqNullSafe(F.col(of_id)), "left"))
    text = unused_name(docs, "text_left")
    kept = kept.withColumn(text, F.when(F.col(line_nos).isNull(), F.col("text")).otherwise(left))
    kept = kept.where(F.col(line_nos).isNull() | F.col(text).rlike(r"\S"))
    new = {"text": F.col(text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col(line_nos).isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long"))
    return kept.select(*(new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that still has text of its own, with that text."""
    return drop_repeated_lines(read(spark, source_dir, "documents"))
