"""Tables stored in buckets of their key, so a merge shuffles what arrives and not what is stored.

The folder's name says how it is divided, so a later session can read it the same way.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FOLDER = re.compile(r"/(\d+)-buckets-by-([^/]+)$")


def bucketed_location(path: str, keys: list[str], buckets: int) -> str:
    return f"{path}/{buckets}-buckets-by-{'+'.join(keys)}"


def bucket_count(path: str | None) -> int | None:
    """Number of buckets of the table at ``path``; None if it isn't stored in buckets."""
    found = _FOLDER.search(path or "")
    return int(found[1]) if found else None


def _declared(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """The session's name for the bucketed table at ``path``."""
    buckets, keys = _FOLDER.search(path).groups()
    name = f"bucketed_{hashlib.md5(path.encode()).hexdigest()}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{k}`" for k in keys.split("+"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def write_buckets(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a ``bucketed_location``, in the place of what an earlier try left there."""
    rows.write.insertInto(_declared(rows.sparkSession, path, rows.schema), overwrite=True)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, with its buckets if it has any."""
    rows = spark.read.parquet(path)
    return rows if bucket_count(path) is None else spark.table(_declared(spark, path, rows.schema))
