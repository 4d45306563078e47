"""Mix sources to target weights with a low-discrepancy schedule, in pure Spark SQL.

Each source's documents are reshuffled for every epoch, concatenated and split into blocks with a
fixed word count. Slot i of the training order takes the ith van der Corput point and is assigned to
the source whose cumulative weight interval contains that point. A source's nth slot gets its nth
block. As a result, even short ranges of the training order stay close to the target mix.

All running totals and ranks are computed in bands (see `operators.ranking`), so the job scales to
heavily skewed source sizes and to any number of sources.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lpad,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from formbook.llm.frames import (
    DOCUMENT_COLUMN_TYPES,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    ColumnPassthrough,
    doc_key,
    deduplicate_by_key,
    select_and_cast,
)
from formbook.operators.ranking import with_row_index, with_preceding_sum
from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for allocating `budget` times the corpus word count to sources by weight.

    Each source is capped at `max_epochs`. `weights` maps sources to weights, defaulting to 0. If it
    is a sequence, it is cycled over the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_epochs) < 0
            or self.block_words < 1
        ):
            raise ValueError(
                "a mix needs weights, no negative settings, and blocks with words"
            )


class MixPlan(NamedTuple):
    """Per-document usage and training order for a mix.

    `usage` has one row per document: `doc_id`, `size`, `source_size`, the source's `target`, the
    words `taken` across all epochs, and `source`. `pieces` gives the training order when sorted by
    `slot` and `position`. Each piece spans `n_words` words of a document, starting at `first_word`,
    in a given `epoch`. Slot numbers are not contiguous.
    """

    usage: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> MixPlan:
    """Plan a mix of `docs` by `source`. Each source meets its target word count in every run.

    A document's size is the word count of its full text; null or blank texts have size 0 and are
    never sampled. A null source is treated as its own source, and ids may be null. Rows are
    deduplicated by id, text and source. Other columns are ignored. Empty input gives an empty mix.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = select_and_cast(docs, **DOCUMENT_COLUMN_TYPES, source="string").select(
        doc_key().alias("doc_key"), "source", size
    )
    doc_sizes = materialize(
        doc_sizes.distinct().withColumn("origin", struct("source")).drop("source")
    )
    sources = prepare_lookup_table(_compute_source_targets(doc_sizes, settings))
    docs_with_quotas = doc_sizes.join(sources, "origin")
    slots = schedule_blocks(
        sources.select("origin", _count_blocks(col("quota"), settings).alias("n_slots"))
    )
    pieces = (
        _split_into_blocks(docs_with_quotas, settings)
        .join(slots, ["origin", "block"])
        .drop("block")
    )
    sampled_word_counts = pieces.groupBy("origin", "doc_key").agg(
        F.sum("n_words").alias("taken")
    )
    usage = docs_with_quotas.join(
        sampled_word_counts, ["origin", "doc_key"], "left"
    ).fillna({"taken": 0})
    usage_columns = [
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "origin.source",
    ]
    return MixPlan(usage.select(*usage_columns), pieces)


def training_stream(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the document row for each of `MixPlan.pieces`, with `text` sliced to that piece.

    Whitespace after each word is preserved. Piece columns overwrite columns of the same name. For
    duplicate documents, the other columns come from one deterministically chosen row.
    """
    piece_columns = ["slot", "position", "epoch", "first_word", "n_words"]
    passthrough = ColumnPassthrough(docs, **DOCUMENT_COLUMN_TYPES, source="string")
    join_keys = ["doc_key", "origin"]
    pieces_by_doc = plan_mix(docs, settings).pieces.groupBy(*join_keys)
    pieces_by_doc = pieces_by_doc.agg(
        collect_list(struct(*piece_columns)).alias("pieces")
    )
    keyed_df = passthrough.rows.withColumns(
        {"doc_key": doc_key(), "origin": struct("source")}
    )
    exploded_df = (
        deduplicate_by_key(keyed_df, *join_keys)
        .join(pieces_by_doc, join_keys)
        .withColumn(
            "text",
            regexp_extract_all("text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0),
        )
        .select(*passthrough.rows.columns, inline("pieces"))
    )
    words = F.slice(
        "text", col("first_word").cast("int") + 1, col("n_words").cast("int")
    )
    return passthrough.restore(
        exploded_df.withColumn("text", array_join(words, "")), *piece_columns
    )


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each `origin` `n_slots` evenly spread slots, returning `slot`, `origin` and `block`.

    The first 2^m van der Corput points, times 2^m, are the integers below 2^m with their bits
    reversed. A source's interval covers `n_slots` of them, so it gets exactly that many slots.
    """
    sources = sources.filter(col("n_slots") > 0)
    n_sources, total_slots = sources.agg(
        count("*"), coalesce(F.sum("n_slots"), lit(0))
    ).first()
    n_bits = max(total_slots - 1, 1).bit_length()
    bin_size = max(total_slots // max(n_sources, 1), 1)
    point = conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("long")
    points = (
        sources.sparkSession.range(1 << n_bits).toDF("slot").withColumn("point", point)
    )

    # Match points to intervals with a binned range join, using about one bin per source.
    last = col("first") + col("n_slots") - 1
    intervals = with_preceding_sum(
        sources, "first", col("n_slots"), ["origin"]
    ).withColumn(
        "cell",
        explode(sequence(_int_div(col("first"), bin_size), _int_div(last, bin_size))),
    )
    slots = (
        points.withColumn("cell", _int_div(col("point"), bin_size))
        .join(prepare_lookup_table(intervals), "cell")
        .filter(col("point").between(col("first"), last))
    )
    return with_row_index(slots.select("slot", "origin"), "block", ["slot"], ["origin"])


def _compute_source_targets(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's size, `target` word count and integer `quota` by water-filling.

    Redistributing the excess of capped sources until none exceeds its limit raises all others to a
    common level of words per unit weight. Assuming that only a prefix of the sources, in saturation
    order, is capped gives a lower bound on that level, so the true level is the largest such bound.
    """
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = col("weight")
    limit = col("source_size") * float(settings.max_epochs)
    sources = materialize(_with_source_weights(sources, settings.weights))
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    active_sources = sources.filter(weight > 0)
    saturation_order = [limit / weight, "origin"]
    active_sources = with_preceding_sum(
        active_sources, "words_before", limit, saturation_order
    )
    active_sources = with_preceding_sum(
        active_sources, "weight_before", weight, saturation_order
    )
    remaining_words = settings.budget * (total_words or 0) - col("words_before")
    remaining_weight = greatest((total_weight or 0) - col("weight_before"), weight)
    words_per_weight = (
        active_sources.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )

    target = least(limit, weight * words_per_weight)
    quota = least(F.round(target).cast("long"), floor(limit))
    return sources.select(
        "origin", "source_size", target.alias("target"), quota.alias("quota")
    )


def _with_source_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source_name = col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_array = lit([float(weight) for weight in weights])
    indexed_df = with_row_index(sources, "number", [asc_nulls_last(source_name)])
    return indexed_df.withColumn(
        "weight", weight_array[col("number") % len(weights)]
    ).drop("number")


def _split_into_blocks(docs_with_quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Split each source's shuffled epochs into blocks, up to its quota; the last may be partial."""
    epochs = sequence(lit(0), lit(max(math.ceil(settings.max_epochs) - 1, 0)))
    doc_epochs = (
        docs_with_quotas.withColumn("epoch", explode(epochs))
        .filter((col("size") > 0) & (col("epoch") * col("source_size") < col("quota")))
        .withColumn("lot", xxhash64("doc_key", "epoch", lit(settings.seed)))
        .select("origin", "quota", "epoch", "lot", "doc_key", "size")
    )
    doc_offsets = with_preceding_sum(
        doc_epochs, "start", col("size"), ["epoch", "lot", "doc_key"], ["origin"]
    )
    start = col("start")
    end = least(col("start") + col("size"), "quota")
    block_size = settings.block_words
    doc_blocks = doc_offsets.filter(start < end).withColumn(
        "block",
        explode(sequence(_int_div(start, block_size), _int_div(end - 1, block_size))),
    )
    block_start = col("block") * block_size
    piece_start = greatest(start, block_start)
    return doc_blocks.select(
        "origin",
        "block",
        "doc_key",
        "epoch",
        (piece_start - block_start).alias("position"),
        (piece_start - start).alias("first_word"),
        (least(end, block_start + block_size) - piece_start).alias("n_words"),
    )


def _count_blocks(n_words: Column, settings: MixSettings) -> Column:
    return _int_div(n_words + settings.block_words - 1, settings.block_words)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
