"""Preference pairs rendered for training: one prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
#: Markers around a turn: before the role, between role and text, after the text.
CHAT_MARKS = ("<|im_start|>", "\n", "<|im_end|>\n")


def clean_turns(turns: Column) -> Column:
    """Turns without null fields; a null conversation has no turns, a null turn is an empty one."""
    empty = F.lit("")
    return F.coalesce(F.transform(turns.cast(TURNS), lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text"))), F.array().cast(TURNS))


def common_turns(left: Column, right: Column) -> Column:
    """Length of the longest common prefix of two arrays of turns."""
    shorter = F.least(F.size(left), F.size(right))
    differing = F.filter(F.sequence(F.lit(0), shorter), lambda i: (i == shorter) | (F.get(left, i) != F.get(right, i)))
    return F.element_at(differing, 1)


def rendered(turns: Column, marks: tuple[str, str, str] = CHAT_MARKS) -> Column:
    """Turns as one text."""
    opening, between, closing = map(F.lit, marks)
    return F.array_join(F.transform(turns, lambda t: F.concat(opening, t["role"], between, t["text"], closing)), "")


def trained_spans(turns: Column, role: str, marks: tuple[str, str, str] = CHAT_MARKS) -> Column:
    """Character ranges [start, end) of the rendered turns that count for the loss: the role's texts with their closing marks."""
    opening, between, closing = map(len, marks)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + opening + F.length(turn["role"]) + between
        end = begin + F.length(turn["text"]) + closing
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, role: str = "assistant", marks: tuple[str, str, str] = CHAT_MARKS) -> DataFrame:
    """Split each chosen and rejected conversation into a shared prompt and two completions.

    ``pairs`` has columns pair_id, chosen and rejected, the latter two arrays of
    structs with role and text. The longest common prefix of turns becomes
    ``prompt``; ``chosen`` and ``rejected`` hold what follows. ``chosen_spans`` and
    ``rejected_spans`` give the parts of each completion that ``role`` wrote, to
    which the loss is to be confined. ``prompt_turns`` counts the shared turns.

    A null conversation has no turns and null fields are empty texts. Equal
    conversations leave both completions empty, and a conversation that merely
    stops earlier than the other has an empty completion. Repeated rows stay
    repeated, and other columns are ignored.
    """
    pairs = pairs.select("pair_id", clean_turns(F.col("chosen")).alias("c"), clean_turns(F.col("rejected")).alias("r"))
    pairs = pairs.withColumn("n", common_turns(F.col("c"), F.col("r")))
    after = {side: F.slice(F.col(side), F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0))) for side in "cr"}
    return pairs.select(
        "pair_id",
        F.col("n").alias("prompt_turns"),
        rendered(F.slice("c", F.lit(1), F.col("n")), marks).alias("prompt"),
        rendered(after["c"], marks).alias("chosen"),
        rendered(after["r"], marks).alias("rejected"),
        trained_spans(after["c"], role, marks).alias("chosen_spans"),
        trained_spans(after["r"], role, marks).alias("rejected_spans"),
    )
