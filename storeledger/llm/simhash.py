"""SimHash near-duplicates by anchor points.

Fingerprints of 64 bits that differ in few bits are found without comparing all
pairs. Of the few differing bits, at most one lies in some third of the
fingerprint, since there are fewer than six. Each third is covered by a code:
the words of a Hamming code over 15 bits, with every value of the remaining
bits. Every third is within one bit of such an anchor, its home. A fingerprint
is copied to the anchors within that radius plus one, where it meets any other
whose third differs in at most one bit at that one's home.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.linking import connected_components
from storeledger.llm.tables import read, stored, text_key, unused_name

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: First bit and width of each third.
THIRDS = ((0, 21), (21, 21), (42, 22))
#: For each of the 15 code bits its number from 1 on, read as four binary digits: the bits whose number has digit k.
_CHECKS = tuple(sum(1 << i for i in range(15) if (i + 1) >> k & 1) for k in range(4))


def fingerprint(text: str | None) -> int:
    """SimHash over word shingles with repeats, as an unsigned number; 0 for a text without words.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[SHINGLE_WORDS - 1:].tolist() or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], np.uint64)
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        rows = hashes[part:part + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, name: str) -> DataFrame:
    """Add the fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([fingerprint(t) for t in batch], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.withColumn(name, fingerprints("text"))


def _home(third: Column) -> Column:
    """The anchor of a third: its first 15 bits corrected to the nearest word of the Hamming code."""
    digits = [F.bit_count(third.bitwiseAND(mask)).bitwiseAND(1) * (1 << k) for k, mask in enumerate(_CHECKS)]
    wrong = digits[0] + digits[1] + digits[2] + digits[3]
    return third.bitwiseXOR(F.get(F.array(F.lit(0), *(F.lit(1 << i) for i in range(15))), wrong))


def _anchors_of(prints: Column, number: int, reach: int) -> Column:
    first, width = THIRDS[number]
    third = F.shiftrightunsigned(prints, first).bitwiseAND((1 << width) - 1).cast("int")
    flips = F.array(F.lit(0), *(F.lit(1 << i) for i in range(width if reach else 0)))
    return F.transform(flips, lambda flip: _home(third.bitwiseXOR(flip)) + (number << 22))


def anchors(prints: Column, reach: int) -> Column:
    """Anchors, for all thirds, of what differs from the fingerprint in at most ``reach`` (0 or 1) bits."""
    return F.array_distinct(F.concat(*(_anchors_of(prints, number, reach) for number in range(len(THIRDS)))))


def _near(a: Column, b: Column, distance: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= distance


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(node, component) for each fingerprint of ``print`` with another at ``distance`` bits or less.

    Components are complete: groups are first drawn together around the least
    fingerprint at each anchor; then every fingerprint meets all of other
    components at its anchors, so no pair within a drawn group is ever listed.
    """
    if not 0 <= distance <= 5:
        raise ValueError("three thirds find at most five differing bits")
    prints = stored(prints.where("print is not null").select("print").distinct(), "fingerprints")
    homes = prints.select("print", F.explode(anchors(F.col("print"), 0)).alias("anchor"))
    least = homes.groupBy("anchor").agg(F.min("print").alias("first"), F.max("print").alias("last"))
    near = lambda other: (other != F.col("print")) & _near(F.col("print"), other, distance)
    drawn = stored(homes.join(least.where("first != last"), "anchor")
                   .select("print", F.explode(F.filter(F.array("first", "last"), near)).alias("other"))
                   .select(F.col("print").alias("a"), F.col("other").alias("b")), "drawn-links")
    groups = connected_components(drawn)
    placed = stored(prints.join(groups, prints["print"] == groups["node"], "left")
                    .select("print", F.coalesce("component", "print").alias("component")), "drawn-groups")
    at_home = placed.select(F.explode(anchors(F.col("print"), 0)).alias("anchor"), F.col("print").alias("other"),
                            F.col("component").alias("other_component"))
    visits = placed.select(F.explode(anchors(F.col("print"), 1)).alias("anchor"), "print", "component")
    crossing = (visits.join(at_home, "anchor")
                .where((F.col("component") != F.col("other_component")) & _near(F.col("print"), F.col("other"), distance))
                .select(F.col("component").alias("a"), F.col("other_component").alias("b")).distinct())
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(crossing)
    return connected_components(links)


def similar_documents(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, print, component_id) for each row of ``docs``; the component is named by its least doc_id.

    NULL and blank texts have fingerprint 0 and are linked like any other; rows
    that repeat come out as often.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), "print").drop("text"), "document-fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    linked = link_fingerprints(distinct, distance)
    named = (distinct.join(linked, distinct["print"] == linked["node"], "left")
             .select("print", "first_doc", F.coalesce("component", "print").alias("component")))
    names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(named.join(names, "component").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def drop_similar(docs: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component: that of the least doc_id, and of the least text key where ids are shared.

    Rows are judged by their text alone, so unlike texts stay whether their ids are missing, shared or neither. A row
    without an id stands for others only if none of them has one. Of rows that repeat id and text any one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_key(F.col("text")).alias("key"))
    prints = with_fingerprints(docs.select("doc_id", "text"), "print").groupBy("print").agg(F.min(row).alias("row"))
    prints = stored(prints, "document-fingerprints")
    linked = link_fingerprints(prints, distance)
    kept = (prints.join(linked, prints["print"] == linked["node"], "left")
            .groupBy(F.coalesce("component", "print")).agg(F.min("row").alias("row")))
    key, kept_id, kept_key = (unused_name(docs, n) for n in ("text_key", "kept_id", "kept_key"))
    kept = kept.select(F.col("row.doc_id").alias(kept_id), F.col("row.key").alias(kept_key))
    same = (F.col(key) == F.col(kept_key)) & F.col("doc_id").eqNullSafe(F.col(kept_id))
    return (docs.withColumn(key, text_key(F.col("text"))).join(kept, same, "left_semi")
            .dropDuplicates(["doc_id", key]).drop(key))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = similar_documents(read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
