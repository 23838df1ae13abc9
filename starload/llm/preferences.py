"""Formatting pairs of conversations for preference training, with built-in functions only.

The turns with which both conversations begin are rendered once, as the prompt. What follows on each
side is a completion, with a mask that limits the loss to what the assistant says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from starload.llm.frames import to_valid_text
from starload.storage.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, its role, `after_role`, its text, `end` and `separator`.

    The default is ChatML. The loss covers the text and the `end` of the turns of `trained_role`.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, self._rendered), "")

    def mask(self, turns: Column) -> Column:
        """The stretches of the rendered turns that the loss covers, in characters."""

        def add(so_far: Column, turn: Column) -> Column:
            size = so_far["size"] + length(self._rendered(turn))
            end = size - len(self.separator)
            span = struct(
                (end - len(self.end) - length(turn.text)).alias("start"),
                end.alias("end"),
            )
            spans = when(
                turn.role == self.trained_role, array_append(so_far.spans, span)
            )
            return struct(
                size.alias("size"), coalesce(spans, so_far.spans).alias("spans")
            )

        nothing = array().cast("array<struct<start int, end int>>").alias("spans")
        return aggregate(turns, struct(lit(0).alias("size"), nothing), add).spans

    def _rendered(self, turn: Column) -> Column:
        closing = lit(self.end + self.separator)
        return concat(
            lit(self.start), turn.role, lit(self.after_role), turn.text, closing
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Pair the conversations of two tables of turns (`conv_id`, `turn` from 0, `role`, `text`).

    Returns for each `conv_id` the `prompt` and its `prompt_turns`, the `chosen` and the `rejected`
    completion, and their `chosen_mask` and `rejected_mask`: the spans from `start` to before `end`
    that the loss covers. Turns are alike if role and text are, whatever their numbers.

    A pair is one row with `part` 0. So that no row grows without bound, each further `part_turns`
    turn numbers make another part, compared on its own; joined in order, the parts' prompts and
    completions are those of the whole pair.

    A null role or text counts as empty, and texts of any length stay whole. Repeated rows count
    once. Turns of the same number are ordered by role and text, and a null number comes first. Rows
    with a null `conv_id` belong to no pair. Equal conversations have empty completions, and if one
    side is missing the other is all completion. Empty tables give no rows; other columns are
    ignored.
    """
    part = greatest(floor(col("turn") / part_turns), lit(0)).alias("part")
    turn = struct(
        "turn", to_valid_text("role").alias("role"), to_valid_text().alias("text")
    ).alias("turn")
    one, other = (
        rows.select("conv_id", part, turn, lit(side).alias("side"))
        for side, rows in zip(SIDES, (chosen, rejected))
    )
    turns = one.union(other).dropna(subset="conv_id")
    shared = when(col("fork") > 0, col("fork") - 1).otherwise(F.size("chosen"))
    parts = _parts(turns).join(
        _parts_after_divergence(turns), ["conv_id", "part"], "left"
    )
    split = parts.withColumn("prompt_turns", when(col("parted"), 0).otherwise(shared))

    rests = {
        side: F.slice(side, col("prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    return split.select(
        "conv_id",
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, col("prompt_turns"))).alias("prompt"),
        *[template.render(turns).alias(side) for side, turns in rests.items()],
        *[template.mask(turns).alias(f"{side}_mask") for side, turns in rests.items()],
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Each part's turns on both sides, and the `fork`: where they first differ, from 1, or 0."""
    gathered = [
        sort_array(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in SIDES
    ]
    alike = zip_with(
        *SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    parts = turns.groupBy("conv_id", "part").agg(*gathered)
    return parts.withColumn("fork", array_position(alike, False).cast("int"))


def _parts_after_divergence(turns: DataFrame) -> DataFrame:
    """The parts before which the sides have `parted`. Only pairs of several parts are compared."""
    long = materialize(
        turns.filter(col("part") > 0).select("conv_id").distinct(), "long-pairs"
    )
    in_order = Window.partitionBy("conv_id").orderBy("part")
    forked_earlier = (
        F.max("fork").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) > 0
    )
    parts = _parts(turns.join(long, "conv_id", "left_semi"))
    return parts.select("conv_id", "part", forked_earlier.alias("parted")).filter(
        "parted"
    )
