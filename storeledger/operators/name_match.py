"""Matching names that were typed twice: a join on the similarity of their letters.

Names are sets of trigrams, pieces of three letters within a word. Two sets of
which at least 80 % is shared have one of their rarest trigrams in common: a set
of n can only miss a fifth of them. So names meet by a few rare trigrams each,
and no pair of similar names is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SIMILARITY = 0.8


def word_set(name: Column) -> Column:
    """A name's different words in lower case and in order, with one blank between them."""
    words = F.filter(F.split(F.lower(name), r"(?U)\s+"), lambda w: w != "")
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def trigrams(name: Column) -> Column:
    """The set of trigrams of a name's words, each with two blanks before and one after it, in lower case."""
    words = F.filter(F.split(F.lower(name), r"(?U)\s+"), lambda w: w != "")
    pieces = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) + 1), lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i, F.lit(3))))
    return F.array_sort(F.array_distinct(F.flatten(pieces)))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left_id, right_id, similarity) of ids whose names are similar, by the best pair of names if one has several.

    Both inputs have ``id`` and ``name``; names that are NULL or have no words match nothing. Names of the
    same words are compared once, however many ids share them. They travel as text, and their trigrams are
    made again where two names are compared.
    """
    sides = [df.select("id", word_set(F.col("name")).alias("words")).where("words != ''").distinct() for df in (left, right)]
    pieces = [side.select("words").distinct().select("words", F.explode(trigrams(F.col("words"))).alias("gram")) for side in sides]
    # Numbering by rarity only decides where names meet, so any order that both sides share is right.
    rarity = pieces[0].unionByName(pieces[1]).groupBy("gram").agg(F.count(F.lit(1)).alias("n_names"))
    # Spark guesses sizes as if names were not cut into pieces, and would send far too much to every task
    # by way of the driver. Merge joins never do.
    rarity = rarity.hint("merge")

    def placed(names: DataFrame) -> DataFrame:
        # One bit for each trigram, those that fall together cancelling out: two sketches never differ in
        # more bits than their names do in trigrams.
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("gram"), F.lit(64)))
        ranked = names.join(rarity, "gram").groupBy("words").agg(
            F.array_sort(F.collect_list(F.struct("n_names", "gram"))).alias("by_rarity"), F.bit_xor(bit).alias("sketch"))
        n = F.size("by_rarity")
        least_shared = F.ceil(n * F.lit(MIN_SIMILARITY).cast("decimal(2,1)")).cast("int")
        return ranked.select(F.struct("words", n.alias("n"), "sketch").alias("name"),
                             F.explode(F.slice("by_rarity", F.lit(1), n - least_shared + 1)["gram"]).alias("gram"))

    a, b = placed(pieces[0]).toDF("a", "gram"), placed(pieces[1]).toDF("b", "gram")
    # Of two names with a and b trigrams that share four fifths of all, at most (a + b) / 9 are in one only.
    differing = F.bit_count(F.col("a.sketch").bitwiseXOR(F.col("b.sketch")))
    met = (a.join(b.hint("merge"), "gram")
           .where((F.col("a.n") * 5 >= F.col("b.n") * 4) & (F.col("b.n") * 5 >= F.col("a.n") * 4)
                  & (differing * 9 <= F.col("a.n") + F.col("b.n")))
           .groupBy(F.col("a.words").alias("a"), F.col("b.words").alias("b")).agg(F.max(F.col("a.n") + F.col("b.n")).alias("n")))
    # The condition needs ``n``, so Spark cannot move the costly comparison before the grouping.
    shared = F.size(F.array_intersect(trigrams(F.col("a")), trigrams(F.col("b"))))
    alike = (met.where(shared * 9 >= F.col("n") * 4)
             .select("a", "b", (shared / (F.col("n") - shared)).alias("similarity")))
    return (alike.join(sides[0].toDF("left_id", "a").hint("merge"), "a").join(sides[1].toDF("right_id", "b").hint("merge"), "b")
            .groupBy("left_id", "right_id").agg(F.max("similarity").alias("similarity")))
