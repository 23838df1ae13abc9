from __future__ import annotations

import random
from itertools import groupby, takewhile

import pytest

from starload.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpora import with_conflicting_columns

SIMPLE_TEMPLATE = ChatTemplate(
    start="[", after_role="]", end="$", separator="|", trained_role="bot"
)


def make_turns_df(spark, rows):
    """Build a DataFrame of synthetic chat turns."""
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def get_masked_segments(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_is_rendered_once_as_prompt(spark):
    prefix = [(1, 0, "system", "Be brief."), (1, 1, "user", "2 + 2? 😀")]
    chosen = make_turns_df(spark, [*prefix, (1, 2, "assistant", "4")])
    rejected = make_turns_df(
        spark, [*prefix, (1, 5, "assistant", "5"), (1, 6, "user", "No.")]
    )
    (row,) = format_preferences(chosen, rejected).collect()
    assert row.prompt == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2 + 2? 😀<|im_end|>\n"
    )
    assert row.chosen == "<|im_start|>assistant\n4<|im_end|>\n"
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo.<|im_end|>\n"
    )
    assert [get_masked_segments(row, side) for side in SIDES] == [
        ["4<|im_end|>"],
        ["5<|im_end|>"],
    ]


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_pairs_match_python_reference_for_any_part_size(spark, part_turns):
    rng = random.Random(1)

    def make_turns() -> list[tuple[str, str]]:
        roles = rng.choices(["me", "bot"], k=rng.randint(0, 7))
        return [(role, rng.choice(["", "é😀", "a"])) for role in roles]

    def render_turns(turns: list[tuple[str, str]]) -> str:
        return "".join(f"[{role}]{text}$|" for role, text in turns)

    pairs = [
        (prefix + make_turns(), prefix + make_turns())
        for prefix in (make_turns() for _ in range(200))
    ]
    sides = [
        [
            (conv_id, turn_index, *turn)
            for conv_id, pair in enumerate(pairs)
            for turn_index, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    rows = format_preferences(
        *(make_turns_df(spark, side) for side in sides), SIMPLE_TEMPLATE, part_turns
    ).collect()
    parts_by_conv = {
        conv_id: list(parts)
        for conv_id, parts in groupby(sorted(rows), lambda row: row.conv_id)
    }
    for conv_id, pair in enumerate(pairs):
        parts = parts_by_conv.get(conv_id, [])
        common_prefix = [
            turn
            for turn, _ in takewhile(
                lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)
            )
        ]
        assert "".join(part.prompt for part in parts) == render_turns(common_prefix)
        assert sum(part.prompt_turns for part in parts) == len(common_prefix)
        for side, turns in zip(SIDES, pair):
            completion = turns[len(common_prefix) :]
            assert "".join(part[side] for part in parts) == render_turns(completion)
            loss_spans = [
                span for part in parts for span in get_masked_segments(part, side)
            ]
            assert loss_spans == [
                f"{text}$" for role, text in completion if role == "bot"
            ]


def test_handles_null_duplicate_and_unpaired_turns(spark):
    long_text = "x" * 2_000_000
    chosen = [
        (1, 0, "me", "b"),
        (1, 0, "me", "b"),
        (1, 0, "me", "a"),
        (1, None, None, None),
    ]
    chosen += [(None, 0, "me", "lost"), (2, 0, "bot", long_text)]
    rejected = [
        (1, 3, "", ""),
        (1, 4, "me", "a"),
        (1, 5, "me", "b"),
        (3, 0, "bot", None),
    ]
    rows = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), SIMPLE_TEMPLATE
    ).collect()
    assert sorted(
        (row.conv_id, row.prompt, row.chosen, row.rejected) for row in rows
    ) == [
        (1, "[]$|[me]a$|[me]b$|", "", ""),
        (2, "", f"[bot]{long_text}$|", ""),
        (3, "", "", "[bot]$|"),
    ]


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).count()
        == 0
    )
