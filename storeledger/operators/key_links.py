"""Foreign keys that nobody declared, found by the values that columns share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Least share of a column's rows that must hold a value of the other column.
LEAST_KNOWN = 0.9


def _kind(data_type: T.DataType) -> str | None:
    """Values are compared within a kind; other types take no part."""
    if isinstance(data_type, T.StringType):
        return "text"
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "number"
    return "date" if isinstance(data_type, T.DateType) else None


def _entries(field: T.StructField) -> Column | None:
    """The values of a column as an array of (column_name, is_list, kind, value); None for a column that takes no part."""
    column, is_list = F.col(f"`{field.name}`"), isinstance(field.dataType, T.ArrayType)
    kind = _kind(field.dataType.elementType if is_list else field.dataType)
    if kind is None or (is_list and kind != "text"):
        return None
    none = F.array(F.lit(None).cast("string"))
    values = F.coalesce(column, none) if is_list else F.array(column.cast("string"))
    return F.transform(values, lambda value: F.struct(
        F.lit(field.name).alias("column_name"), F.lit(is_list).alias("is_list"), F.lit(kind).alias("kind"), value.alias("value")))


def column_values(df: DataFrame, table_name: Column) -> DataFrame:
    """(table_name, column_name, is_list, kind, value, n): how often each column holds each value, NULL too.

    Elements of lists of text count as rows. All columns are counted in one scan.
    """
    entries = [e for e in map(_entries, df.schema) if e is not None]
    return (df.select(table_name.alias("table_name"), F.explode(F.concat(*entries)).alias("entry"))
            .groupBy("table_name", "entry.column_name", "entry.is_list", "entry.kind", "entry.value")
            .agg(F.count(F.lit(1)).alias("n")))


def key_links(values: DataFrame) -> DataFrame:
    """Pairs of columns of which the first takes its values from the second, a key.

    ``values`` comes from ``column_values``, of all tables together. A key is never NULL and holds no value
    twice. Columns meet by value after their rows have been counted, so a value costs as many rows as there
    are pairs of columns with it, however often it is repeated.
    """
    column = ["table_name", "column_name"]
    sizes = values.groupBy(*column).agg(
        F.count("value").alias("n_values"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_rows"),
        (~F.bool_or("is_list") & (F.max("n") == 1) & (F.count_if(F.col("value").isNull()) == 0)).alias("is_key"))
    parents = (values.join(sizes.where("is_key").select(*column), column, "left_semi")
               .select("kind", "value", F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column")))
    children = values.where("value is not null").select(
        "kind", "value", "n", F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"))
    other = (F.col("child_table") != F.col("parent_table")) | (F.col("child_column") != F.col("parent_column"))
    pair = ["child_table", "child_column", "parent_table", "parent_column"]
    shared = children.join(parents, ["kind", "value"]).where(other).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("shared"), F.sum("n").alias("shared_rows"))
    child = sizes.select(F.col("table_name").alias("child_table"), F.col("column_name").alias("child_column"), "n_values", "n_rows")
    parent = sizes.select(F.col("table_name").alias("parent_table"), F.col("column_name").alias("parent_column"),
                          F.col("n_values").alias("parent_values"))
    return (shared.join(child, pair[:2]).join(parent, pair[2:])
            .where(F.col("shared_rows") >= F.lit(LEAST_KNOWN).cast("decimal(3,2)") * F.col("n_rows"))
            .select(*pair, "n_values", (F.col("n_values") - F.col("shared")).alias("n_unknown"),
                    (F.col("n_rows") - F.col("shared_rows")).alias("n_orphans"),
                    (F.col("shared") / F.col("parent_values")).alias("parent_used")))


def values_of_tables(tables: dict[str, DataFrame], code_lists: DataFrame) -> DataFrame:
    """``column_values`` of tables and of the single lists of the generic code table, each of which is a table too."""
    lists = column_values(code_lists.select("list_name", "code", "label", "parent_code", "kind"), F.col("list_name"))
    values = [column_values(df, F.lit(name)) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, values, lists.where("column_name != 'list_name'"))
