"""Small synthetic corpora and helpers for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formbook.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ÄÖ\u00a0x 漢字 😀\x00 \x1f\x85 Ab",
    "x" * 700,
    "ab " * 400,
]

# Column names that the operators use internally.
COLLIDING_COLUMNS = [
    "shard",
    "doc_key",
    "origin",
    "start",
    "count",
    "token",
    "address",
    "winner",
    "copy",
    "first_peer",
    "pieces",
    "_computed",
    "_carried_0",
    "a.b",
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    words = (
        rng.choice(["w", "W", "é"]) + str(rng.randrange(vocabulary))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + ["\n", ",  ", "\t"]) for word in words
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def make_corpus_with_duplicates(
    seed: int, n_docs: int = 120
) -> list[tuple[int, str | None]]:
    """Generate exact and near duplicates, shared passages, and periodic, edge-case and long texts."""
    rng = random.Random(seed)
    passages = [generate_text(rng, size) for size in (12, 13, 14, 30, 40, 90)]
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(rng, 30_000),
        generate_text(rng, 300, vocabulary=1),
    ]
    while len(texts) < n_docs:
        new_text = generate_text(rng, rng.randrange(1, 150))
        existing = rng.choice([text for text in texts if text and len(text) < 5000])
        with_passage = (
            new_text + rng.choice(passages) + generate_text(rng, rng.randrange(20))
        )
        overlapping = existing[rng.randrange(len(existing)) :] + new_text
        texts.append(
            rng.choice(
                [
                    new_text,
                    new_text * 2,
                    existing,
                    apply_random_edits(rng, existing, 2),
                    with_passage,
                    with_passage,
                    overlapping,
                ]
            )
        )
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


def make_skewed_corpus(seed: int) -> list[tuple[int, str | None]]:
    """Skew `make_corpus_with_duplicates`: give a third of the rows one id and add a row 200 times."""
    rows = [
        (5000 if idx % 3 == 0 else doc_id, text)
        for idx, (doc_id, text) in enumerate(make_corpus_with_duplicates(seed))
    ]
    return rows + [(4000, generate_text(random.Random(seed + 1), 60))] * 200


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_ddl}"
    ).repartition(3)


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal and output columns, all set to "mine"."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*COLLIDING_COLUMNS, *output_columns]),
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    assert len(set(map(str.lower, result.columns))) == len(result.columns)
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) == {"mine"} for name in COLLIDING_COLUMNS)


def assert_deduplicates_before_shuffle(result: DataFrame, capsys) -> None:
    result.explain()
    assert re.search(r"WindowGroupLimit \[doc_key.*Partial", capsys.readouterr().out)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def write_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
