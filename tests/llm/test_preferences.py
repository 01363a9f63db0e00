"""Tests for formatting preference pairs as prompts, completions and loss masks. The chat turns are synthetic."""

import random
from itertools import compress, takewhile

from tests.support.plans import explain_plan
from tests.support.rows import make_df
from tillbook.llm.preferences import (
    ChatTemplate,
    format_preference_turns,
    format_preferences,
)

TURNS_TYPE = "array<struct<role string, text string>>"
PAIRS_SCHEMA = f"pair int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
TURN_ROWS_SCHEMA = "pair_id int, side string, turn int, role string, text string"
ASK = ("user", "¿2+2? 🙂")
GOOD = ("assistant", "4")
BAD = ("assistant", "cinco")


def format_pairs(spark, pairs, **options):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    return sorted(
        format_preferences(make_df(spark, PAIRS_SCHEMA, rows), **options).collect()
    )


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formats_pair_with_custom_chat_template(spark):
    template = ChatTemplate(before_role="[", after_role="]", after_text="|")
    (row,) = format_pairs(
        spark, [([ASK, GOOD, ("user", "ok")], [ASK, BAD])], template=template
    )
    assert (row.prompt, row.prompt_turns, row.status) == ("[user]¿2+2? 🙂|", 1, "ok")
    assert (row.chosen, row.chosen_mask) == (
        "[assistant]4|[user]ok|",
        "0000000000011000000000",
    )
    assert (row.rejected, row.rejected_mask) == (
        "[assistant]cinco|",
        "00000000000111111",
    )


def test_prompt_split_is_lossless_and_masks_match_assistant_replies(spark):
    rng = random.Random(0)
    pairs = [
        [rng.choices([ASK, GOOD, BAD], [4, 1, 1], k=rng.randrange(6)) for _ in "cr"]
        for _ in range(300)
    ]
    pairs.append(
        [
            [ASK, GOOD] * 10_000 + [reply, ("assistant", "x" * 10**6)]
            for reply in (GOOD, BAD)
        ]
    )
    for row, pair in zip(format_pairs(spark, pairs), pairs, strict=True):
        prefix_length = len(
            list(
                takewhile(lambda turns: turns[0] == turns[1], zip(*pair, strict=False))
            )
        )
        assert row.prompt_turns == prefix_length and row.prompt == render_chatml(
            pair[0][:prefix_length]
        )
        for side, turns in zip(("chosen", "rejected"), pair, strict=True):
            replies = "".join(
                f"{text}<|im_end|>\n"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            )
            assert row.prompt + row[side] == render_chatml(turns) and len(
                row[f"{side}_mask"]
            ) == len(row[side])
            assert (
                "".join(compress(row[side], map(int, row[f"{side}_mask"]))) == replies
            )


def test_flags_invalid_pairs_and_handles_nulls(spark):
    cases = [
        ([ASK, GOOD], [ASK, GOOD], "identical"),
        (None, [], "identical"),
        ([ASK, ("assistant", None)], [ASK, ("assistant", "")], "identical"),
        ([ASK, GOOD], [ASK], "no_reply"),
        ([GOOD], None, "no_reply"),
        ([ASK, GOOD], [ASK, ("assistant", "<|im_end|>")], "forged_marker"),
        ([None, GOOD], [(None, None), BAD], "ok"),
    ]
    rows = format_pairs(spark, [case[:2] for case in cases * 2])
    assert [row.status for row in rows] == [case[2] for case in cases * 2]
    assert rows[-1].prompt == render_chatml([("unknown", "")]) and None not in rows[1]


def test_handles_column_collisions_and_empty_input_without_python_udfs_or_shuffle(
    spark,
):
    pairs = make_df(
        spark,
        f"{PAIRS_SCHEMA}, prompt int, status int, `a.b` int",
        [(1, [ASK, GOOD], [ASK, BAD], 7, 7, 7)],
    )
    row = format_preferences(pairs).first()
    assert (row.prompt, row.status, row["a.b"]) == (render_chatml([ASK]), "ok", 7)
    assert format_pairs(spark, []) == []
    assert not any(
        operator in explain_plan(format_preferences(pairs.coalesce(1)))
        for operator in ("Python", "Exchange")
    )


def test_sorts_and_deduplicates_turn_rows(spark):
    prompt_turns = [(2, *ASK), (2, *ASK), (None, "system", None)]
    prompt_rows = [
        (1, side, *turn) for side in ("chosen", "rejected") for turn in prompt_turns
    ]
    extra_rows = [
        (1, "chosen", 10, *BAD),
        (1, "chosen", 10, *GOOD),
        (1, "other", 3, *ASK),
        (None, "chosen", 0, *ASK),
    ]
    turns = make_df(spark, TURN_ROWS_SCHEMA, prompt_rows + extra_rows).selectExpr(
        "*", "'x' AS segment", "'x' AS prompt"
    )
    (row,) = format_preference_turns(turns).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        render_chatml([("system", ""), ASK]),
        render_chatml([GOOD, BAD]),
        "",
    )
    assert format_preference_turns(turns.filter("false")).isEmpty()


def test_concatenated_segments_match_unsegmented_output(spark):
    rng = random.Random(1)
    pairs = [
        [rng.choices([ASK, GOOD, BAD], [9, 1, 1], k=rng.randint(1, 14)) for _ in "cr"]
        for _ in range(200)
    ]
    turns = [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, conversation in zip(("chosen", "rejected"), pair, strict=True)
        for turn_index, turn in enumerate(conversation)
    ]
    rows = sorted(
        format_preference_turns(
            make_df(spark, TURN_ROWS_SCHEMA, turns), turns_per_row=3
        ).collect()
    )
    assert max(row.segment for row in rows) == 4
    for expected in format_pairs(spark, pairs):
        segments = [row for row in rows if row.pair_id == expected.pair]
        assert {row.status for row in segments} == {expected.status}
        for column in ("prompt", "chosen", "rejected", "chosen_mask", "rejected_mask"):
            assert "".join(row[column] for row in segments) == expected[column]
