"""Format chosen and rejected conversations for preference training, in pure Spark SQL.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns of
each form its completion, with a loss mask that marks the characters to train on: the assistant's
messages and their end markers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from formbook.llm.frames import ColumnPassthrough, select_and_cast
from formbook.operators.ranking import with_preceding_sum
from formbook.operators.skew import prepare_lookup_table, split_skewed_groups

CHOSEN, REJECTED = SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024

_TURNS_TYPE = "array<struct<role string, text string>>"
_RENDERED_COLUMNS = (
    "prompt_turns",
    "prompt",
    CHOSEN,
    REJECTED,
    "chosen_mask",
    "rejected_mask",
    "trainable",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `after_role`, text, `closing`, `separator`. Default: ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render rows whose `chosen` and `rejected` are arrays of (role, text), without a shuffle.

    Replaces those two columns with the completions. Adds or overwrites `prompt_turns`, `prompt`,
    `chosen_mask`, `rejected_mask` and `trainable`. Masks are arrays of zero-based, end-exclusive
    character ranges, and `trainable` is true if neither mask is empty.

    Null arrays, roles and texts are treated as empty, and texts are never truncated. Identical
    conversations are rendered entirely as the prompt and are not trainable. Every row is returned,
    and other columns pass through.
    """
    passthrough = ColumnPassthrough(pairs, chosen=_TURNS_TYPE, rejected=_TURNS_TYPE)
    normalized_columns = {
        side: transform(
            coalesce(side, array()),
            lambda turn: _build_turn(turn["role"], turn["text"]),
        )
        for side in SIDES
    }
    normalized_df = passthrough.rows.withColumns(normalized_columns).withColumn(
        "prompt_turns", _count_prompt_turns()
    )
    return passthrough.restore(
        _render_pairs(normalized_df, template), *_RENDERED_COLUMNS
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render a table of `pair_id`, `side`, `turn`, `role` and `text` as `format_pairs` does.

    Returns one row per `pair_id` and `part`. A pair has a single part, numbered 0, unless a side
    has more than `turns_per_part` turns. In that case the prompt and completions span several parts,
    so no row or task has to hold a whole conversation, and masks and `trainable` apply per part.

    Turns are sorted by number (nulls last), role and text; duplicates are preserved. Null ids form
    one pair, a missing side is an empty conversation, and other sides and columns are ignored.
    """
    df = select_and_cast(
        turns,
        pair_id=turns.schema["pair_id"].dataType,
        side="string",
        turn="long",
        role="string",
        text="string",
    )
    df = df.filter(col("side").isin(*SIDES)).select(
        struct("pair_id").alias("pair"),
        "side",
        struct(
            isnull("turn"), "turn", _build_turn(col("role"), col("text")).alias("said")
        ).alias("entry"),
    )
    regular_df, skewed_df = split_skewed_groups(df, ["pair"], turns_per_part)
    parts = _collect_turns(regular_df.withColumn("part", lit(0).cast("long")))
    if skewed_df is not None:
        parts = parts.unionByName(_collect_turns_in_parts(skewed_df, turns_per_part))
    return _render_pairs(parts, template).select(
        "pair.pair_id", "part", *_RENDERED_COLUMNS
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _count_prompt_turns() -> Column:
    turns_equal = zip_with(
        CHOSEN, REJECTED, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    return (array_position(array_append(turns_equal, False), False) - 1).cast("int")


def _collect_turns(df: DataFrame) -> DataFrame:
    entry_lists = (
        collect_list(when(col("side") == side, col("entry"))) for side in SIDES
    )
    sorted_turns = (
        sort_array(entries)["said"].alias(side)
        for entries, side in zip(entry_lists, SIDES)
    )
    return (
        df.groupBy("pair", "part")
        .agg(*sorted_turns)
        .withColumn("prompt_turns", _count_prompt_turns())
    )


def _collect_turns_in_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect turns into parts. Matching turns after the sides diverge stay out of the prompt."""
    turn_counts = df.groupBy("pair", "side", "entry").count()
    turn_offsets = with_preceding_sum(
        turn_counts, "place", col("count"), ["entry"], ["pair", "side"]
    )
    part_indices = expr(
        f"sequence(place div {turns_per_part}, (place + count - 1) div {turns_per_part})"
    )
    part_start = col("part") * turns_per_part
    end = col("place") + col("count")
    turn_positions = sequence(
        greatest("place", part_start), least(end, part_start + turns_per_part) - 1
    )
    partitioned_df = turn_offsets.withColumn("part", explode(part_indices)).repartition(
        "pair", "part"
    )
    parts = _collect_turns(partitioned_df.withColumn("place", explode(turn_positions)))
    divergent_parts = parts.filter(col(CHOSEN) != col(REJECTED))
    first_divergences = prepare_lookup_table(
        divergent_parts.groupBy("pair").agg(F.min("part").alias("fork"))
    )
    prompt_turns = when(col("part") > col("fork"), 0).otherwise(col("prompt_turns"))
    return (
        parts.join(first_divergences, "pair", "left")
        .withColumn("prompt_turns", prompt_turns)
        .drop("fork")
    )


def _render_pairs(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    prompt_turns = col("prompt_turns")
    completions = {side: F.slice(side, prompt_turns + 1, size(side)) for side in SIDES}
    columns = {"prompt": _render_turns(F.slice(CHOSEN, 1, prompt_turns), template)}
    columns |= {
        side: _render_turns(turns, template) for side, turns in completions.items()
    }
    columns |= {
        f"{side}_mask": _mask(turns, template) for side, turns in completions.items()
    }
    is_trainable = (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    return pairs.withColumns(columns).withColumn("trainable", is_trainable)


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), turn["role"], lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.closing + template.separator)
    return array_join(
        transform(
            turns, lambda t: concat(_render_header(t, template), t["text"], suffix)
        ),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + length(_render_header(turn, template))
        end = start + length(turn["text"]) + len(template.closing)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct((end + len(template.separator)).alias("at"), spans.alias("spans"))

    initial_state = struct(lit(0), array()).cast(
        "struct<at int, spans array<struct<start int, end int>>>"
    )
    return aggregate(turns, initial_state, accumulate_spans)["spans"]
