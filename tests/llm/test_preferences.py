"""Test preference pair formatting against a pure-Python reference, using synthetic chat turns."""

import random

import pytest

from formbook.llm.preferences import SIDES, ChatTemplate, format_pairs, format_turns
from formbook.session import create_small_df
from tests.compare import as_rows
from tests.llm import corpora

TURNS_SCHEMA = "pair_id long, side string, turn long, role string, text string"
PAIRS_SCHEMA = ", ".join(
    f"{side} array<struct<role string, content string>>" for side in SIDES
)


def rendered(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def brute_force_split_pair(chosen: list[tuple], rejected: list[tuple]) -> tuple:
    """Return the prompt's turn count and text, both completions, and the text of their mask spans."""
    chosen, rejected = (
        [(role or "", text or "") for role, text in side or []]
        for side in (chosen, rejected)
    )
    prefix_len = 0
    while (
        prefix_len < min(len(chosen), len(rejected))
        and chosen[prefix_len] == rejected[prefix_len]
    ):
        prefix_len += 1
    completions = [chosen[prefix_len:], rejected[prefix_len:]]
    masked = [
        [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]
        for turns in completions
    ]
    return (
        prefix_len,
        rendered(chosen[:prefix_len]),
        *map(rendered, completions),
        *masked,
    )


def concat_parts(parts: list) -> tuple:
    texts = ("".join(part[name] for part in parts) for name in ("prompt", *SIDES))
    masked = (
        [p[side][span.start : span.end] for p in parts for span in p[f"{side}_mask"]]
        for side in SIDES
    )
    return sum(part.prompt_turns for part in parts), *texts, *masked


@pytest.fixture(scope="module")
def pairs() -> list[tuple]:
    rng = random.Random(7)

    def generate_turns(limit: int) -> list[tuple]:
        roles = ["user", "assistant", "assistant", "system", None]
        texts = [*corpora.EDGE_CASE_TEXTS, "yes"]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(limit))
        ]

    segments = [
        (generate_turns(9), generate_turns(3), generate_turns(3), generate_turns(6))
        for _ in range(80)
    ]
    candidates = [
        (prefix + a + suffix, prefix + b + suffix) for prefix, a, b, suffix in segments
    ]
    return [pair for pair in candidates if any(pair)] + [
        ([("assistant", "long " * 40_000)], None)
    ]


def test_format_pairs_matches_brute_force(spark, pairs):
    pairs_df = create_small_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        f"pair_id long, {PAIRS_SCHEMA}",
    )
    formatted = format_pairs(corpora.with_colliding_columns(pairs_df, "prompt"))
    corpora.assert_colliding_columns_preserved(formatted)
    rows = formatted.orderBy("pair_id").collect()
    expected = [brute_force_split_pair(*pair) for pair in pairs]
    assert [concat_parts([row]) for row in rows] == expected
    assert [row.trainable for row in rows] == [
        all(expected_row[-2:]) for expected_row in expected
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_format_turns_matches_brute_force_at_any_part_size(
    spark, pairs, turns_per_part
):
    rows = [
        (pair_id, side, 10 * idx, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, turns in zip(SIDES, pair)
        for idx, turn in enumerate(turns or [])
    ]
    turns = create_small_df(spark, rows, TURNS_SCHEMA).repartition(5)
    parts = format_turns(turns, turns_per_part=turns_per_part).orderBy("part").collect()
    assert all(part.prompt_turns <= turns_per_part for part in parts)
    for pair_id, pair in enumerate(pairs):
        assert concat_parts(
            [part for part in parts if part.pair_id == pair_id]
        ) == brute_force_split_pair(*pair)


@pytest.mark.parametrize("turns_per_part", [1024, 1])
def test_orders_null_keys_ties_and_duplicates_deterministically(spark, turns_per_part):
    chosen_turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    rows = [(None, "chosen", *turn) for turn in chosen_turns] + [
        (None, "rejected", 5, "user", "a"),
        (2, None, 1, "x", "y"),
    ]
    turns = corpora.with_colliding_columns(
        create_small_df(spark, rows, TURNS_SCHEMA), "pair", "entry", "part"
    )
    parts = format_turns(turns, turns_per_part=turns_per_part).orderBy("part").collect()
    assert concat_parts(parts) == brute_force_split_pair(
        [("user", text) for text in ("a", "a", "b", "last")], [("user", "a")]
    )


def test_handles_custom_template_and_empty_input(spark):
    template = ChatTemplate("", ": ", "</s>", "", trained_role="bot")
    pair = [("me", "hi"), ("bot", "hello")], [("me", "hi"), ("bot", "no")]
    masks = [{"start": 5, "end": 14}], [{"start": 5, "end": 11}]
    formatted = format_pairs(create_small_df(spark, [pair], PAIRS_SCHEMA), template)
    assert as_rows(formatted) == [
        (1, "me: hi</s>", "bot: hello</s>", "bot: no</s>", *masks, True)
    ]
    assert format_turns(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []
