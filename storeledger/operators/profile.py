"""A profile of tables whose types, keys and lengths nobody declared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Standard error of the distinct counts; five of them are still within 10 percent.
DISTINCT_ERROR = 0.02


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, approximate distinct values, length of the longest text.

    All columns are measured in one scan, with sketches of fixed size that tasks merge.
    """
    measures = []
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        length = F.max(F.char_length(column)) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("int")
        measures.append(F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
                                 F.count_if(column.isNull()).alias("n_nulls"),
                                 F.approx_count_distinct(column, DISTINCT_ERROR).alias("n_distinct"),
                                 length.alias("max_length")))
    return df.agg(F.array(*measures).alias("columns")).select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, [column_profile(df, name) for name, df in tables.items()])
