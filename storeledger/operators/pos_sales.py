"""The monthly fact of point-of-sale sales at item level, and size curves from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.expressions import year_month
from storeledger.operators.dealing import tasks_for
from storeledger.operators.facts import REVENUE_TYPE
from storeledger.operators.quality import PLACEHOLDER_MODEL, TICKET_KEY
from storeledger.sources import codes

ITEM_KEYS = ["model_code", "size_code", "color_code"]
POS_FACT_KEYS = ["op_month", "store_no", *ITEM_KEYS]


def orphan_lines(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Ticket lines without a header, as they were delivered."""
    return lines.repartition(tasks_for(lines), *TICKET_KEY).join(heads.select(*TICKET_KEY), TICKET_KEY, "left_anti")


def pos_sales_fact(heads: DataFrame, lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Tickets, units and amount per (month, shop, model, size, colour) of lines that have a header.

    Lines equal in every column count once, however often they or their header were delivered. The lines
    are dealt by ticket once: dropping repeats, finding headers and adding up each ticket's items all keep
    that order. Then the tickets' items are dealt by the fact's keys. Both times the number of tasks grows
    with the lines, so that a task's memory does not.
    """
    n_tasks = tasks_for(lines)
    by_ticket = lines.repartition(n_tasks, *TICKET_KEY).dropDuplicates()
    counted = by_ticket.join(heads.select(*TICKET_KEY), TICKET_KEY, "left_semi")
    tickets = counted.groupBy(*TICKET_KEY, *ITEM_KEYS).agg(F.sum("units").alias("units"), F.sum("line_amount").alias("amount"))
    monthly = tickets.select(year_month("op_date").alias("op_month"), "store_no", *ITEM_KEYS, "units", "amount")
    fact = monthly.repartition(n_tasks, *POS_FACT_KEYS).groupBy(*POS_FACT_KEYS).agg(
        F.count(F.lit(1)).alias("n_tickets"), F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").cast(REVENUE_TYPE).alias("amount"))
    digits = F.col("store_no").cast("string")
    shops = codes.pos_shops(code_lists).select("shop_code", F.col("pos_country").alias("country_code"),
                                               F.col("shop_type").alias("store_type"))
    code = F.when(F.length(digits) <= 4, F.concat(F.lit("0001"), F.lpad(digits, 4, "0")))
    return (fact.withColumn("shop_code", code).join(shops, "shop_code", "left")
            .select("op_month", "country_code", "store_type", "store_no", *ITEM_KEYS, "n_tickets", "units", "amount"))


def size_curves(fact: DataFrame) -> DataFrame:
    """Each size's share of the units of its section (the model code's first two characters) and shop type.

    The placeholder model is left out. Where a section's units do not add up to more than 0 there is no share.
    """
    sizes = (fact.where(F.col("model_code") != PLACEHOLDER_MODEL)
             .groupBy(F.left("model_code", F.lit(2)).alias("section"), "store_type", "size_code")
             .agg(F.sum("units").alias("units")))
    total = F.sum("units").over(Window.partitionBy("section", "store_type"))  # one row for each size
    return sizes.withColumn("total", total).select(
        "section", "store_type", "size_code", "units",
        F.when(F.col("total") > 0, F.col("units") / F.col("total")).alias("share"))
