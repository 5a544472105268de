"""Preference formatting: one shared prompt and two masked completions per pair.

A pair holds a chosen and a rejected conversation. The turns that both begin with are
rendered once, as the prompt; what follows in each is its completion. A completion's mask
lists the character spans to train on: what the assistant says, with its end mark.

Everything is a column expression over the two arrays of turns, so no row leaves the JVM and
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, HEAD_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit(HEAD_END))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def rendered(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _said(t))), "")


def trained_spans(turns: Column) -> Column:
    """``[start, end)`` character spans of the rendered turns that the assistant speaks."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(_head(t))
        end = begin + F.length(_said(t))
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == TRAINED_ROLE, F.concat(done["spans"], own))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns, from the first on, are alike in both conversations."""
    n = F.least(F.size(a), F.size(b))
    alike = F.transform(F.slice(a, 1, n), lambda t, i: t.eqNullSafe(F.get(b, i)))
    first = F.array_position(alike, False)
    return F.when(first == 0, n).otherwise(first - 1).cast("int")


def format_preferences(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """``prompt``, ``prompt_turns`` and, for chosen and rejected, a completion and its spans.

    ``pairs`` holds ``key``, ``chosen`` and ``rejected`` (arrays of ``role`` and ``text``). A
    null conversation counts as empty and null turns are left out; a null role or text is
    rendered as empty. ``differs`` is false for two equal conversations: the prompt then holds
    all turns and both completions are empty. Repeated pairs are formatted each by itself.
    """
    def turns(name: str) -> Column:
        plain = F.transform(F.filter(name, lambda t: t.isNotNull()),
                            lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
        return F.coalesce(plain, F.array().cast("array<struct<role:string,text:string>>"))

    split = (pairs.select(key, turns("chosen").alias("c"), turns("rejected").alias("r"))
             .withColumn("n", shared_turns(F.col("c"), F.col("r"))))
    rest = {name: F.slice(F.col(x), F.col("n") + 1, F.size(x)) for name, x in (("chosen", "c"), ("rejected", "r"))}
    return split.select(
        key, F.col("n").alias("prompt_turns"), rendered(F.slice("c", F.lit(1), F.col("n"))).alias("prompt"),
        *(x for name, t in rest.items()
          for x in (rendered(t).alias(name), trained_spans(t).alias(name + "_spans"))),
        ((F.size("c") > F.col("n")) | (F.size("r") > F.col("n"))).alias("differs"))
