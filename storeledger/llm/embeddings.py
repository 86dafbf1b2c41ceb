"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample turns vectors into balanced binary codes whose
bits rarely differ between similar vectors. Several windows of bits index the
codes: two vectors are candidates if some window differs in one bit at most.
Candidates are then compared by their cosine, in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.linking import connected_components
from storeledger.llm.tables import read, stored

MIN_COSINE = 0.95
#: Vectors that the rotation is learned from, chosen by hash.
SAMPLE = 10_000
ROUNDS = 30
CODE_BITS = 64
#: Index tables, and the bits of the code that each looks at.
TABLES = 6
WINDOW = 16
#: Candidates whose codes differ in more bits are not compared; cosine 0.95 gives 6 or 7 on average.
MAX_CODE_DISTANCE = 18
#: Larger table entries are dealt in blocks of so many vectors, each pair of blocks a piece of work.
BLOCK = 1_000
#: Vectors in a piece of smaller entries, on average. Each piece is one call of Python.
PIECE = 500


def learn_rotation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection of unit vectors to codes: principal axes, rotated until the signs lose least."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:CODE_BITS].T
    projected = centred @ axes
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(ROUNDS):
        signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(signs.T @ projected)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _padded(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _starts(bits: int) -> list[int]:
    """First bit of each table's window; windows are spread over the code and overlap."""
    return sorted({t * (bits - min(WINDOW, bits)) // (TABLES - 1) for t in range(TABLES)})


def _entries(code: Column, bits: int) -> Column:
    """The code's entries in all tables: for each bit of a window one without that bit."""
    width = min(WINDOW, bits)
    windows = [F.shiftrightunsigned(code, start).bitwiseAND((1 << width) - 1) for start in _starts(bits)]
    return F.array(*(window.bitwiseAND(~(1 << bit)) + ((table * width + bit) << width)
                     for table, window in enumerate(windows) for bit in range(width)))


def _first_shared(differing: Column, bits: int) -> Column:
    """Number of the first entry that two codes share, given their differing bits; NULL for none."""
    width = min(WINDOW, bits)
    found = []
    for table, start in enumerate(_starts(bits)):
        part = F.shiftrightunsigned(differing, start).bitwiseAND((1 << width) - 1)
        bit = F.when(part == 0, 0).otherwise(F.bit_count(part - 1))
        found.append(F.when(F.bit_count(part) <= 1, bit + table * width))
    return F.coalesce(*found)


def _first_shared_of(differing: np.ndarray, bits: int) -> np.ndarray:
    """The same for an array of unsigned numbers; -1 for none."""
    width = min(WINDOW, bits)
    found = np.full(differing.shape, -1, np.int16)
    for table, start in reversed(list(enumerate(_starts(bits)))):
        part = differing >> np.uint64(start) & np.uint64((1 << width) - 1)
        bit = np.where(part == 0, 0, np.bitwise_count(part - (part > 0)))
        found = np.where(np.bitwise_count(part) <= 1, bit + table * width, found)
    return found


def _compare(rows: pd.DataFrame, size: int, bits: int) -> pd.DataFrame:
    """Links among vectors of the same table entry that share no earlier one.

    Where an entry is dealt in blocks, only vectors of the two blocks ``low``
    and ``high`` are compared with each other.
    """
    rows = rows.sort_values(["key", "low"])
    vectors, codes = _padded(rows["embedding"], size), rows["code"].to_numpy().view(np.uint64)
    key, low, block, ids, copies = (rows[c].to_numpy() for c in ("key", "low", "block", "rep", "copies"))
    split = (rows["low"] != rows["high"]).to_numpy()
    one, other, distance, start = [], [], 1, np.arange(len(rows))
    while True:
        # Each row with the one ``distance`` rows on, as long as both are of one entry and block.
        start = start[start + distance < len(rows)]
        start = start[(key[start] == key[start + distance]) & (low[start] == low[start + distance])]
        if not len(start):
            break
        a, b = start, start + distance
        wanted = ~split[a] | (block[a] != block[b])
        a, b = a[wanted], b[wanted]
        first = _first_shared_of(codes[a] ^ codes[b], bits) == key[a] >> min(WINDOW, bits)
        a, b = a[first], b[first]
        linked = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= MIN_COSINE
        one.append(a[linked])
        other.append(b[linked])
        distance += 1
    if not one:
        return pd.DataFrame({"rep": ids[:0], "n_links": copies[:0], "other": ids[:0]})
    a, b = np.concatenate(one), np.concatenate(other)
    n_links = np.zeros(len(rows), np.int64)
    np.add.at(n_links, a, copies[b])
    np.add.at(n_links, b, copies[a])
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    found = pd.DataFrame({"rep": ids, "n_links": n_links, "other": group})
    return found[found["n_links"] > 0]


def link_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of vec_id and embedding.

    Linked are vectors whose cosine in double precision is MIN_COSINE or more,
    as far as the index finds them; component_id is the least vec_id reachable.
    A vector that is NULL, empty or zero, or holds a NULL or non-finite
    component, links with nothing. Shorter vectors count as filled up with
    zeros. Of rows that repeat vec_id and embedding, each counts as a vector.
    """
    spark = rows.sparkSession
    rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    fine = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull()
    same = F.md5(F.to_json(F.struct("embedding")))
    keyed = stored(rows.withColumn("same", F.when(usable, same)), "vectors")
    distinct = (keyed.where("same is not null").groupBy("same")
                .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    sample = distinct.orderBy("same").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    size = distinct.agg(F.max(F.size("embedding"))).first()[0]
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    mean, projection = learn_rotation(_padded(sample, size))
    bits = projection.shape[1]

    @F.pandas_udf("long")
    def binary_code(vectors: pd.Series) -> pd.Series:
        signs = (_padded(vectors, size) - mean) @ projection >= 0
        packed = np.packbits(np.pad(signs, ((0, 0), (0, 64 - bits))), axis=1, bitorder="little")
        return pd.Series(packed.view("<i8")[:, 0])

    coded = stored(distinct.withColumn("code", binary_code("embedding")), "vector-codes")
    entries = coded.select("rep", "code", F.explode(_entries(F.col("code"), bits)).alias("key"))
    others = entries.select(F.col("rep").alias("other"), F.col("code").alias("other_code"), F.col("key").alias("other_key"))
    differing = F.col("code").bitwiseXOR(F.col("other_code"))
    # Few vectors have a candidate. Only those go on, at the first entry they share with one.
    candidates = entries.join(others, (F.col("key") == F.col("other_key")) & (F.col("rep") != F.col("other"))
                              & (F.bit_count(differing) <= MAX_CODE_DISTANCE)
                              & (_first_shared(differing, bits) == F.shiftright("key", min(WINDOW, bits))), "left_semi")
    candidates = stored(candidates.select("rep", "key"), "vector-candidates")
    blocks = candidates.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    pieces = candidates.count() // PIECE + 1
    alone = F.col("low") == F.col("high")
    piece = [F.when(alone, F.pmod(F.xxhash64("key", "low"), F.lit(pieces))).otherwise(F.col("key")),
             F.when(~alone, F.col("low")), F.when(~alone, F.col("high"))]
    placed = (candidates.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("rep", "key", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
              .join(coded.select("rep", "code", "copies", "embedding"), "rep"))
    found = stored(placed.groupBy(*piece).applyInPandas(
        lambda pdf: _compare(pdf, size, bits), "rep long, n_links long, other long"), "vector-links")
    counts = found.groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = (coded.select("same", "rep", "copies").join(counts, "rep", "left")
             .join(groups, F.col("rep") == F.col("node"), "left")
             .select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return keyed.select("vec_id", "same").join(links, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings; one vector of each component is kept."""
    found = link_vectors(read(spark, source_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
