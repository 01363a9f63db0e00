"""Preference pairs as training examples: one prompt and two masked completions. Only built-in functions are used."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    greatest,
    length,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillbook.llm.rows import broadcast_if_small
from tillbook.operators.joins import join_aggregate, mask_partitioning
from tillbook.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `before_role`, its role, `after_role`, its text and `after_text`. The defaults are ChatML.

    The loss covers the text and `after_text` of the turns by `trained_role`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def _parts(self, turn: Column) -> tuple[Column, Column]:
        header = concat(lit(self.before_role), turn["role"], lit(self.after_role))
        return header, concat(turn["text"], lit(self.after_text))

    def complete(self, turns: Column) -> Column:
        """The turns with nothing null. A null conversation has no turns."""

        def filled(turn: Column) -> Column:
            role = coalesce(turn["role"], lit(self.missing_role))
            text = coalesce(turn["text"], lit(""))
            return struct(role.alias("role"), text.alias("text"))

        return coalesce(transform(turns, filled), array())

    def render(self, turns: Column) -> Column:
        return array_join(transform(turns, lambda turn: concat(*self._parts(turn))), "")

    def mask(self, turns: Column) -> Column:
        """For each code point of the rendered turns, 1 if the loss covers it and else 0."""

        def masked(turn: Column) -> Column:
            header, body = self._parts(turn)
            digit = when(turn["role"] == self.trained_role, "1").otherwise("0")
            return concat(repeat(lit("0"), length(header)), repeat(digit, length(body)))

        return array_join(transform(turns, masked), "")

    def trains(self, turns: Column) -> Column:
        return array_contains(turns["role"], self.trained_role)

    def is_forged(self, turns: Column) -> Column:
        """Whether a turn holds the template's own markers, and would be read as several."""
        content = concat_ws(" ", turns["role"], turns["text"])
        markers = [
            marker
            for part in (self.before_role, self.after_text)
            if (marker := part.strip())
        ]
        return array_contains(array(lit(False), *map(content.contains, markers)), True)


def _extract_prompt(pairs: DataFrame, forked_earlier: Column) -> DataFrame:
    """Move the turns with which both sides begin to `prompt`."""
    agreement = array_append(
        zip_with(*SIDES, lambda one, other: one.eqNullSafe(other)), False
    )
    common = (array_position(agreement, False) - 1).cast("int")
    shared = col("prompt_turns")
    return (
        pairs.withColumn("prompt_turns", when(forked_earlier, 0).otherwise(common))
        .withColumn("prompt", F.slice("chosen", 1, shared))
        .withColumns(
            {side: F.slice(side, shared + 1, size(side) - shared) for side in SIDES}
        )
    )


def _pair_status(
    template: ChatTemplate, anywhere: Callable[[Column], Column] = lambda found: found
) -> Column:
    """The status of a split pair. `anywhere` combines a finding over the pair's rows, if it has several."""
    chosen, rejected = map(col, SIDES)
    return (
        when(~anywhere(size(chosen) + size(rejected) > 0), "identical")
        .when(
            ~anywhere(template.trains(chosen)) | ~anywhere(template.trains(rejected)),
            "no_reply",
        )
        .when(
            anywhere(template.is_forged(concat("prompt", chosen, rejected))),
            "forged_marker",
        )
        .otherwise("ok")
    )


def _render_pairs(split: DataFrame, template: ChatTemplate) -> DataFrame:
    masked = split.withColumns(
        {f"{side}_mask": template.mask(col(side)) for side in SIDES}
    )
    return masked.withColumns(
        {part: template.render(col(part)) for part in ("prompt", *SIDES)}
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Turn the conversations `chosen` and `rejected`, arrays of `role` and `text`, into strings to train on.

    Their longest common prefix of whole turns, `prompt_turns` long, is rendered once as `prompt`. What
    follows replaces `chosen` and `rejected`, so that prompt and completion add up to the whole
    conversation, and `chosen_mask` and `rejected_mask` mark the code points to train on.

    `status` is `ok`, or names why a pair teaches nothing: `identical`, `no_reply` (a completion lacks a
    trained turn) or `forged_marker`. A null conversation is empty, a null text is empty, and a null role is
    `missing_role`. Every row is formatted alone, with all its turns.
    """
    split = _extract_prompt(
        pairs.withColumns({side: template.complete(col(side)) for side in SIDES}),
        lit(False),
    )
    return _render_pairs(split.withColumn("status", _pair_status(template)), template)


def _group_turns_by_segment(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    def side(name: str) -> Column:
        own = collect_set(when(col("side") == name, struct("turn", "role", "text")))
        return template.complete(sort_array(own)).alias(name)

    return (
        mask_partitioning(turns, "pair_id")
        .groupBy("pair_id", "segment")
        .agg(*map(side, SIDES))
    )


def format_preference_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """`format_preferences` for pairs stored one turn to a row: `pair_id`, `side`, `turn`, `role` and `text`.

    `side` is `chosen` or `rejected`, and both number their turns alike, from 0. A pair gives one row per
    `segment` of `turns_per_row` turn numbers, so no task ever holds an endless conversation. Nearly every
    pair has only segment 0; a longer one's strings are those of its segments joined, and all share its status.

    Repeated rows count once. A null `turn` comes first, and equal ones are ordered by role and text. Rows
    without `pair_id` or with another side belong to no pair, and other columns are ignored.
    """
    segment = greatest(floor(col("turn") / turns_per_row), lit(0))
    turns = turns.filter(
        col("pair_id").isNotNull() & col("side").isin(*SIDES)
    ).withColumn("segment", segment)
    long_pairs = broadcast_if_small(
        turns.filter(col("turn") >= turns_per_row).select("pair_id").distinct()
    )
    short = format_preferences(
        _group_turns_by_segment(
            turns.join(long_pairs, "pair_id", "left_anti"), template
        ),
        template,
    )
    if long_pairs.isEmpty():
        return short

    segments = materialize(
        _group_turns_by_segment(
            turns.join(long_pairs, "pair_id", "left_semi"), template
        )
    )
    forks = (
        segments.filter(col("chosen") != col("rejected"))
        .groupBy("pair_id")
        .agg(F.min("segment").alias("fork"))
    )
    split = _extract_prompt(
        join_aggregate(segments, forks, "pair_id", "left"), col("segment") > col("fork")
    ).drop("fork")
    split = mask_partitioning(split, "pair_id")
    statuses = split.groupBy("pair_id").agg(
        _pair_status(template, bool_or).alias("status")
    )
    return short.unionByName(
        _render_pairs(join_aggregate(split, statuses, "pair_id"), template)
    )
