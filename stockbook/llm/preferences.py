"""Preference pairs as training text: one prompt, two completions, and what to learn of each.

The chosen and the rejected conversation usually share their first turns.
Those are rendered once, as the prompt; what follows becomes a completion for
each side, with the spans that the assistant wrote, the only ones that count
towards the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """Turns as text, each as ``<|role|>``, its words and ``<|end|>``."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), t["text"], F.lit("<|end|>\n"))), "")


def learnt_spans(turns: Column) -> Column:
    """(start, length) in characters of what the assistant says in rendered turns, end marks included."""
    end = len("<|end|>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(header(t))
        size = F.length(t["text"]) + end
        span = F.struct(begin.alias("start"), size.alias("length"))
        spans = F.when(t["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + size + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: prompt, and for each side its completion and learnt spans.

    ``turns`` has pair_id, side (chosen or rejected), turn, role and text.  A
    null text is empty and a null role is ``user``; a repeated row counts
    once.  ``prompt_turns`` is the length of the common prefix.  Equal
    conversations are all prompt, and a side without turns has an empty
    completion.  No turns give no rows.
    """
    told = F.struct(
        "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, told)))
    pairs = turns.groupBy("pair_id").agg(side("chosen").alias("chosen"), side("rejected").alias("rejected"))
    said = lambda name: F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = pairs.select("pair_id", said("chosen").alias("chosen"), said("rejected").alias("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    pairs = pairs.withColumn("prompt_turns", shared)
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    pairs = pairs.select(
        "pair_id", "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("prompt"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"),
    )
    return pairs.select(
        "pair_id", "prompt_turns", rendered(F.col("prompt")).alias("prompt"),
        rendered(F.col("chosen")).alias("chosen"), learnt_spans(F.col("chosen")).alias("chosen_learnt"),
        rendered(F.col("rejected")).alias("rejected"), learnt_spans(F.col("rejected")).alias("rejected_learnt"),
    )
