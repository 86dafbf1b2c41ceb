"""Reading input tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.tables import table_path
from storeledger.sources.warehouse import shared_dir

#: Characters between words: blank, tab, newline, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Bits of a filter that tells which rows may have a partner elsewhere: 16 MB, whatever the number of rows.
FILTER_BITS = 1 << 27


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; NULL has its own."""
    return F.md5(F.coalesce(F.concat(F.lit("t"), text), F.lit("")))


def word_count(text: Column) -> Column:
    """Number of words between the characters of WORD_GAP; 0 for NULL."""
    gaps = " \t\n\x0b\f\r"
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(gaps))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, WORD_GAP))).cast("long")


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_mark(rows: DataFrame, mark: str, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` with a column ``mark``: true where ``key`` is a value of the one column of ``wanted``, and for a few others.

    Keys are hashes. A filter of fixed size goes to all tasks, so no row is moved.
    """
    bucket, held = unused_name(rows, "filter_bucket"), unused_name(rows, "filter_bits")
    bit = F.pmod(F.col(wanted.columns[0]), F.lit(FILTER_BITS))
    bits = (wanted.select(F.bitmap_bucket_number(bit).alias(bucket), F.bitmap_bit_position(bit).alias("position"))
            .groupBy(bucket).agg(F.bitmap_construct_agg("position").alias(held)))
    own = F.pmod(key, F.lit(FILTER_BITS))
    position = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(held, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (position % 8).cast("int")).bitwiseAND(1) == 1
    return (rows.join(F.broadcast(bits), F.bitmap_bucket_number(own) == F.col(bucket), "left")
            .withColumn(mark, F.coalesce(is_set, F.lit(False))).drop(bucket, held))
