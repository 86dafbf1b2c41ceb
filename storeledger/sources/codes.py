"""Typed views over the generic legacy code table.

``code_lists`` holds every small lookup of the warehouse under a ``list_name``;
each function here projects one list into the column names the jobs use.
(list_name, code) is unique and the table is a fixed-size lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    return code_lists.where(F.col("list_name") == F.lit(list_name))


def families(code_lists: DataFrame) -> DataFrame:
    return code_list(code_lists, "family").select(
        F.col("code").alias("family_id"), F.col("label").alias("family_name"))


def fabrics(code_lists: DataFrame) -> DataFrame:
    return code_list(code_lists, "fabric").select(
        F.col("code").alias("fabric_id"), F.col("label").alias("fabric_name"))


def countries(code_lists: DataFrame) -> DataFrame:
    return code_list(code_lists, "country").select(
        F.col("code").alias("country_id"), F.col("label").alias("country_name"))


def provinces(code_lists: DataFrame) -> DataFrame:
    return code_list(code_lists, "province").select(
        F.col("code").alias("province_id"),
        F.col("label").alias("province_name"),
        F.col("parent_code").alias("country_id"))


def zones(code_lists: DataFrame) -> DataFrame:
    return code_list(code_lists, "zone").select(
        F.col("code").alias("zone_code"), F.col("label").alias("zone_name"))


def pos_shops(code_lists: DataFrame) -> DataFrame:
    """Point-of-sale shops: code is '0001' plus the 4-digit shop number."""
    return code_list(code_lists, "pos_shop").select(
        F.col("code").alias("shop_code"),
        F.col("label").alias("shop_name"),
        F.col("kind").alias("shop_type"),
        F.col("parent_code").alias("pos_country"))


def pos_countries(code_lists: DataFrame) -> DataFrame:
    return code_list(code_lists, "pos_country").select(
        F.col("code").alias("pos_country"), F.col("label").alias("pos_country_name"))
