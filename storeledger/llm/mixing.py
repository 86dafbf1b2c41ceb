"""Mixing document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random order, read again from the
start when it ends. A document's virtual finish time is the number of words its
queue has given out by then, divided by the source's target. All queues run at
once, each at the rate of its target, so at time 1 every source has given out
its target and the mix has reached its total budget: the documents sorted by
finish time are the mix, and it ends there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import read, unused_name, word_count

WEIGHTS: tuple[int, ...] = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2
#: Ranges of the random order in which a source's running total is built up.
RANGES = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row for each source.

    Sources in code point order, NULL last, take the weights in turn and share
    ``budget`` times all sizes. No target is above ``max_repeats`` times its
    source's size; what that cuts off is shared by the others in their weights.
    The table has a row for each source, so one task can sort it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double")
    weighed = (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
               .withColumn("fills_at", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    # Sources fill up in order of most / weight. What the earlier ones leave, a unit of weight:
    before = (Window.orderBy("fills_at", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (weighed.withColumn("level", left / weight_left)
             .withColumn("open_level", F.when(F.col("level") < F.col("fills_at"), F.col("level"))))
    # The first source that does not fill up sets the level for all that don't.
    shared = F.min(F.when(F.col("open_level").isNotNull(), F.struct("fills_at", "level"))).over(everything)["level"]
    return level.select("source", "source_size",
                        F.least("most", F.coalesce(shared * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                max_repeats: int = MAX_REPEATS, size: Column | None = None) -> DataFrame:
    """Add to each document how much of it the mix takes, and when.

    New columns: ``size`` (words, or the given expression), ``source_size``,
    ``target`` (both of the document's source), ``taken`` (words taken, a repeat
    counted again) and ``finish`` (virtual time of the first reading). Columns of
    those names are replaced. Whole documents are taken, one on the border if at
    least half of it lies before the end. A NULL source is a source; a NULL or
    empty text has size 0 and is taken with 0 words; rows that repeat are
    documents of their own.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "finish")
    range_no, before, running = (unused_name(docs, n) for n in ("range_no", "words_before", "running_words"))
    # The order is random, yet the same on a rerun.
    order = F.xxhash64("doc_id", F.lit("mix"))
    sized = (docs.withColumn("size", word_count(F.col("text")) if size is None else size)
             .withColumn(range_no, F.pmod(order, F.lit(RANGES))))
    ranges = sized.groupBy("source", range_no).agg(F.sum("size").alias("range_size"))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, budget, max_repeats)
    earlier = Window.partitionBy("source").orderBy(range_no).rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn(before, F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(sources.withColumnRenamed("source", "of_source"), F.expr("source <=> of_source"))
              .select(F.col("source").alias("of_source"), F.col(range_no).alias("of_range"), before,
                      "source_size", "target"))
    within = (Window.partitionBy("source", range_no).orderBy(order, "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (sized.withColumn(running, F.sum("size").over(within))
              .join(starts, F.expr(f"source <=> of_source and {range_no} = of_range"))
              .withColumn(running, F.col(running) + F.col(before)))
    middle = F.col(running) - F.col("size") / 2
    readings = F.floor((F.col("target") - middle) / F.col("source_size")) + 1
    return (placed.withColumn("taken", F.when(F.col("size") > 0, F.col("size") * F.greatest(
                F.lit(0), F.least(readings, F.lit(max_repeats)))).otherwise(0).cast("long"))
            .withColumn("finish", F.when(F.col("target") > 0, F.col(running) / F.col("target")))
            .drop(range_no, before, running, "of_source", "of_range"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents taken, in order of their finish time."""
    return mix_sources(docs, **options).where("taken > 0").orderBy("finish", "doc_id")


def document_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = read(spark, source_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, size=F.col("words"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken", "finish")
