"""Parquet and CSV table I/O. Reads always use an explicit schema."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from formbook.errors import OutputConflictError, UnusableInputError
from formbook.session import with_defaults
from formbook.sources import files, schemas

# Escape quotes by doubling them and disable whitespace trimming, so text round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Let each task keep one file open per output partition instead of sorting all its rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def read_table(
    spark: SparkSession, path: str, schema: StructType, *fallback_schemas: StructType
) -> DataFrame:
    """Read an input table as CSV if `path` is or contains `.csv` files, otherwise as Parquet.

    Parquet must have all columns of `schema` or of one of the `fallback_schemas`, since Spark would
    silently fill missing ones with nulls. `player_id` keeps its stored type, which may be string.
    """
    files.require_exists(spark, path, "input table")
    if _contains_csv(spark, path):
        return read_csv(spark, path, schema)
    file_schema = _read_parquet_schema(spark, path)
    for candidate in (schema, *fallback_schemas):
        if set(candidate.names) <= set(file_schema.names):
            fields = [
                file_schema[f.name] if f.name == "player_id" else f for f in candidate
            ]
            return read_parquet(spark, path, StructType(fields))
    missing_columns = [name for name in schema.names if name not in file_schema.names]
    raise UnusableInputError(f"{path} lacks the columns {', '.join(missing_columns)}")


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read a results archive or the long-format table written by sheet ingestion."""
    results_df = read_table(spark, path, schemas.RESULTS, schemas.SHEET_RESULTS)
    if "result_id" in results_df.columns:
        return results_df
    return results_df.withColumn("result_id", struct("sheet_id", "row_no", "col_no"))


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV, failing on a header mismatch or malformed value. Empty fields are null."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    strict_reader = reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST")
    return strict_reader.csv(path).select(*schema.names)


def _read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        raise UnusableInputError(f"{path} holds no table") from error


def _contains_csv(spark: SparkSession, path: str) -> bool:
    if path.endswith((".csv", ".parquet")):
        return path.endswith(".csv")
    return files.any_match(spark, f"{path}/*.csv") or files.any_match(
        spark, f"{path}/*=*/*.csv"
    )


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder, with one subfolder per table.

    Each write overwrites only the named table and returns it as read back from storage, so
    downstream steps use the persisted data and avoid recomputation.
    """

    root: str

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.root}/{name}"

    def parquet(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Write `df` as Parquet, optionally partitioned by `split_by`."""
        with self._writer(name, df, split_by) as writer:
            writer.parquet(self.path(name))
        return read_parquet(df.sparkSession, self.path(name), df.schema)

    def csv(self, name: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Write `df` as CSV with a header. Sort order is preserved across part files."""
        with self._writer(name, df, split_by) as writer:
            writer.options(**_CSV_DIALECT).csv(self.path(name))
        return read_csv(df.sparkSession, self.path(name), df.schema)

    def report(
        self, name: str, df: DataFrame, sort_columns: list | None = None
    ) -> DataFrame:
        """Write `df` as Parquet for downstream jobs and as an optionally sorted `<name>_csv`."""
        stored_df = self.parquet(name, df)
        self.csv(
            f"{name}_csv",
            stored_df.orderBy(*sort_columns) if sort_columns else stored_df,
        )
        return stored_df

    def _claim(self, spark: SparkSession, name: str) -> None:
        """Create the table's ownership marker, raising if its path already exists without one."""
        marker_path = self.path(f"_tables/{name}")
        if files.exists(spark, self.path(name)) and not files.exists(
            spark, marker_path
        ):
            raise OutputConflictError(
                f"{self.path(name)} exists and was not written by formbook"
            )
        files.make_folder(spark, marker_path)

    @contextmanager
    def _writer(
        self, name: str, df: DataFrame, split_by: str | None
    ) -> Iterator[DataFrameWriter]:
        self._claim(df.sparkSession, name)
        writer = df.write.partitionBy(split_by) if split_by else df.write
        with with_defaults(
            df.sparkSession, _CONCURRENT_WRITER_CONF if split_by else {}
        ):
            yield writer.mode("overwrite").option("partitionOverwriteMode", "static")
