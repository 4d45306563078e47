"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, translate, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.llm.tokens import iter_chunk_slices

# Words are delimited by the six ASCII whitespace characters.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_COLUMN_TYPES = {"doc_id": "long", "text": "string"}


class ColumnPassthrough:
    """Pass input columns through an operator under temporary aliases to avoid name collisions.

    In `rows`, the columns in `column_types` are cast to the given types and the rest are aliased.
    """

    def __init__(self, df: DataFrame, **column_types: str):
        self._names = {
            name if name in column_types else f"_carried_{idx}": name
            for idx, name in enumerate(df.columns)
        }
        casts = {name: col(name).cast(dtype) for name, dtype in column_types.items()}
        self.rows = df.toDF(*self._names).withColumns(casts)

    def restore(self, result: DataFrame, *added: str) -> DataFrame:
        """Restore the input columns and append `added`, replacing any with the same name."""
        original_cols = [
            col(tmp).alias(name)
            for tmp, name in self._names.items()
            if name.lower() not in added
        ]
        return result.select(*original_cols, *added)


def select_and_cast(df: DataFrame, **columns: str) -> DataFrame:
    """Select the named columns and cast them to the given types."""
    return ColumnPassthrough(df, **columns).rows.select(*columns)


def doc_key() -> Column:
    """Build a non-null join key that distinguishes documents even with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts first by its other non-text columns.

    The keys must identify the text. Duplicates are dropped map-side before the shuffle, so heavy
    skew is safe. This does not hold under a semi join on the keys, which Spark would run first.
    """
    tiebreaker = struct(*(name for name in df.columns if name not in ("text", *keys)))
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(tiebreaker.cast("string"))
    )
    return df.withColumn("copy", row_number).where(col("copy") == 1).drop("copy")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], dict], ddl: str
) -> DataFrame:
    """Add the columns declared in `ddl` by applying `compute` to `text` in an Arrow UDF.

    `compute` receives a few megabytes of text at a time and returns a dict keyed by column name.
    Only `text` is sent to the Python workers, and no shuffle is needed.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield pa.record_batch(
                    compute(texts[chunk]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = arrow_udf(compute_text_columns, schema).asNondeterministic()
    passthrough = ColumnPassthrough(docs, text="string")
    computed = passthrough.rows.withColumn("_computed", udf("text")).select(
        "*", "_computed.*"
    )
    return passthrough.restore(computed, *schema.names)
