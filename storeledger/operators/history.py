"""Past versions of rows that their source overwrites, and what was sold under each."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.expressions import line_revenue
from storeledger.operators.facts import REVENUE_TYPE


def versions(snapshots: list[tuple[dt.date, DataFrame]], key: str, attrs: list[str]) -> DataFrame:
    """(key, valid_from, valid_to, attrs): one row for each unbroken run of snapshots with equal attributes.

    ``valid_to`` is the date of the first snapshot after the run, NULL if the run reaches the last one. A row that
    leaves the source and comes back unchanged starts a new version. Two NULLs are equal.
    """
    snapshots = sorted(snapshots, key=lambda s: s[0])
    following = [taken_on for taken_on, _ in snapshots[1:]] + [None]
    rows = reduce(DataFrame.unionByName, [
        rows.select(key, *attrs, F.lit(n).alias("n"), F.lit(taken_on).cast("date").alias("taken_on"),
                    F.lit(until).cast("date").alias("until"))
        for n, ((taken_on, rows), until) in enumerate(zip(snapshots, following))])
    in_order = Window.partitionBy(key).orderBy("n")
    before = F.lag(F.struct("n", *attrs)).over(in_order)
    starts = reduce(or_, [~before[a].eqNullSafe(F.col(a)) for a in attrs], ~before["n"].eqNullSafe(F.col("n") - 1))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(in_order))
    return numbered.groupBy(key, "version").agg(
        F.min("taken_on").alias("valid_from"), F.max_by("until", "n").alias("valid_to"),
        *[F.min(a).alias(a) for a in attrs]).drop("version")


def sales_by_version(model_versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Each model version with the number, units and revenue of the sales made while it was valid.

    Sales are summed by model and day before they meet the versions, so a model that sells much
    brings no more rows than it has days.
    """
    days = sales.groupBy("model_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("units"), F.sum(line_revenue()).alias("revenue"))
    v, d = model_versions.alias("v"), days.alias("d")
    valid = ((F.col("v.model_id") == F.col("d.model_id")) & (F.col("d.date_id") >= F.col("v.valid_from"))
             & (F.col("v.valid_to").isNull() | (F.col("d.date_id") < F.col("v.valid_to"))))
    return v.join(d, valid, "left").groupBy("v.model_id", "v.valid_from", "v.valid_to", "v.family_id").agg(
        F.coalesce(F.sum("d.n"), F.lit(0)).cast("bigint").alias("n_sales"), F.sum("d.units").cast("bigint").alias("units"),
        F.sum("d.revenue").cast(REVENUE_TYPE).alias("revenue"))
