"""Preference pairs for training: one prompt, a chosen and a rejected completion.

Both conversations of a pair begin with the same turns.  These are rendered once, as the
prompt.  What follows is rendered for each side, with a mask that leaves only the
assistant's words to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "<|end|>\n"


def _turn_text(turn: Column) -> Column:
    return F.concat(F.lit("<|"), _role(turn), F.lit("|>\n"), _words(turn), F.lit(_END))


def _role(turn: Column) -> Column:
    return F.coalesce(turn["role"], F.lit("user"))


def _words(turn: Column) -> Column:
    return F.coalesce(turn["text"], F.lit(""))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns that two conversations share at their beginning, by role and text."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    numbers = F.when(shorter > 0, F.sequence(F.lit(1), shorter)).otherwise(F.array().cast("array<int>"))

    def differs(i: Column) -> Column:
        a, b = F.element_at(chosen, i), F.element_at(rejected, i)
        return ~((_role(a) == _role(b)) & (_words(a) == _words(b)))

    return F.coalesce(F.get(F.filter(numbers, differs), F.lit(0)) - 1, shorter)


def masked_segments(turns: Column) -> Column:
    """Segments of rendered turns: text, and whether a model learns from it.

    Learned are the assistant's words with the mark that ends them, not role headers or other turns.
    """

    def segments(turn: Column) -> Column:
        header = F.concat(F.lit("<|"), _role(turn), F.lit("|>\n"))
        words = F.concat(_words(turn), F.lit(_END))
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("learned")),
            F.struct(words.alias("text"), (_role(turn) == "assistant").alias("learned")),
        )

    return F.flatten(F.transform(turns, segments))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Add prompt, chosen_completion, rejected_completion and n_prompt_turns to preference pairs.

    ``chosen`` and ``rejected`` are arrays of structs with role and text, in the order of the turns; they are
    replaced by the results.  A null conversation has no turns, a null role is the user's
    and a null text empty.  Where one side has only the common turns its completion is empty.
    """
    empty = F.array().cast("array<struct<role: string, text: string>>")
    sides = {name: F.coalesce(F.col(name), empty) for name in (chosen, rejected)}
    shared = common_turns(sides[chosen], sides[rejected])
    others = [F.col(f"`{c}`") for c in pairs.columns if c not in (chosen, rejected)]
    counted = pairs.select(F.struct(*others).alias("row"), *[side.alias(name) for name, side in sides.items()], shared.alias("shared"))

    def after(name: str) -> Column:
        return F.slice(F.col(name), F.col("shared") + 1, F.greatest(F.size(name) - F.col("shared"), F.lit(0)))

    return counted.select(
        "row.*",
        F.array_join(F.transform(F.slice(F.col(chosen), F.lit(1), F.col("shared")), _turn_text), "").alias("prompt"),
        masked_segments(after(chosen)).alias("chosen_completion"),
        masked_segments(after(rejected)).alias("rejected_completion"),
        F.col("shared").alias("n_prompt_turns"),
    )
