"""Training records from pairs of a chosen and a rejected conversation.

The turns that both conversations start with are rendered once, as the prompt;
what follows in each is a completion, with the spans that a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every turn is rendered as START role newline text END newline.
START, END = "<|start|>", "<|end|>"
LEARNED_ROLE = "assistant"


def _turns(chosen: bool) -> Column:
    # Turns that share a number are ordered by role and text; a repeated row is one turn.
    turn = F.struct("turn", "role", "text")
    return F.array_sort(F.coalesce(F.collect_set(F.when(F.col("chosen") == chosen, turn)), F.array()))


def _rendered(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), t["role"], F.lit("\n")).alias("head"),
        F.concat(t["text"], F.lit(END + "\n")).alias("body"), (t["role"] == LEARNED_ROLE).alias("learned")))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"])), "")


def _learned(turns: Column) -> Column:
    """Spans (start, end) of the text of learned turns with their end mark, in characters, end exclusive."""
    span = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        here = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(t["learned"], F.concat(state["spans"], here)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add)["spans"]


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One record for each conv_id of two tables of conv_id, turn, role and text.

    Columns: prompt_turns (how many), prompt, chosen, chosen_spans, rejected and
    rejected_spans. Turns are the same if role and text are. A conversation that
    is missing on one side, or goes on only on the other, has an empty
    completion there, and equal ones have two. A NULL role counts as ``user``,
    a NULL text as empty; rows with a NULL conv_id are left out. Marks that
    occur in a text are broken up by a blank, so that no text can end its turn.
    """
    def side(df: DataFrame, is_chosen: bool) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        return (df.where("conv_id is not null")
                .select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                        F.replace(text, F.lit("<|"), F.lit("< |")).alias("text"), F.lit(is_chosen).alias("chosen")))

    pairs = (side(chosen, True).unionByName(side(rejected, False)).groupBy("conv_id")
             .agg(_turns(True).alias("yes"), _turns(False).alias("no")))
    same = F.zip_with("yes", "no", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    pairs = pairs.withColumn("same", same).withColumn(
        "prompt_turns", F.when(F.array_contains("same", False), F.array_position("same", False).cast("int") - 1)
        .otherwise(F.size("same")))
    rest = lambda turns: _rendered(F.slice(turns, F.col("prompt_turns") + 1, F.size(turns) + 1))
    return (pairs.select("conv_id", "prompt_turns", _text(_rendered(F.slice("yes", F.lit(1), F.col("prompt_turns")))).alias("prompt"),
                         rest("yes").alias("yes"), rest("no").alias("no"))
            .select("conv_id", "prompt_turns", "prompt", _text(F.col("yes")).alias("chosen"), _learned(F.col("yes")).alias("chosen_spans"),
                    _text(F.col("no")).alias("rejected"), _learned(F.col("no")).alias("rejected_spans")))
