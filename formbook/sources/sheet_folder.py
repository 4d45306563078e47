"""Batch and streaming whole-file readers for a folder of raw ranking sheets.

An upload is stored as `<circuit>~<sheet id>~<upload time>~<original name>`, with the time in
epoch microseconds (UTC) and the name percent-encoded. For files without that prefix, the circuit
comes from the `circuit_id=<n>` subfolder (default 0), the sheet ID is a hash of the path, and the
upload time is the modification time.

Spark's readers skip empty files and names that begin with `_` or `.`. To avoid missing them, these
files are discovered by listing the file system directly and are read on executors through Arrow.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    timestamp_millis,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
    xxhash64,
)

from formbook.session import create_small_df, spread, ensure_scan_parallelism
from formbook.sources import files, schemas
from formbook.sources.tables import read_table

# Read as binary, because the text source would fail on a file with a misleading extension.
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length long, content binary",
    "recursiveFileLookup": True,
}
# Matches components of a relative path that Spark treats as internal or still being written.
_HIDDEN_PATH_PATTERN = re.compile(
    r"/(\.|_(?!(common_)?metadata[^/]*/)[^=/]*(/|\Z))|\._COPYING_(/|\Z)"
)
_UPLOAD_NAME_PATTERN = r"\A(-?[0-9]+)~(-?[0-9]+)~(-?[0-9]+)~(.*)\z"
# File systems limit name length, so long names are split across subfolders.
_NAME_CONTINUATION_MARKER = "~/~"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Spark's default 4 MB file open cost would incur the overhead of one task per 32 sheets.
_BYTES_PER_TASK = 32 << 20
_BYTES_PER_OPENING = 32 << 10


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw folder or, if `path` ends in `.parquet`, a table of uploads."""
    if _is_table(path):
        return ensure_scan_parallelism(
            read_table(spark, path, schemas.SHEETS), "sheet_id"
        )
    return read_sheet_folder(spark, path)


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `folder` as one row per file, with the columns of `schemas.SHEETS`."""
    files.require_exists(spark, folder, "raw sheet folder")
    skipped_files, n_tasks = _scan_folder(spark, folder)
    raw_df = spark.read.load(folder, **_BINARY_FILE_OPTIONS)
    sheets_df = _to_sheets(
        raw_df.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))
    )
    return sheets_df.unionByName(_read_files(spark, skipped_files))


def read_skipped_sheets(
    spark: SparkSession, folder: str, known: DataFrame | None = None
) -> DataFrame:
    """Read the sheets that Spark's readers skip, excluding any `sheet_id` already in `known`."""
    skipped_files, _ = _scan_folder(spark, folder)
    return _read_files(spark, skipped_files, known)


def _scan_folder(
    spark: SparkSession, folder: str
) -> tuple[list[files.ListedFile], int]:
    """Return the files that Spark's readers skip and the task count needed to read the rest."""
    root = files.qualify_path(spark, folder)
    skipped_files = []
    estimated_bytes = 0
    for file in files.walk(spark, folder):
        if file.length == 0 or _HIDDEN_PATH_PATTERN.search(
            file.path.removeprefix(root)
        ):
            skipped_files.append(file)
        else:
            estimated_bytes += file.length + _BYTES_PER_OPENING
    return skipped_files, estimated_bytes // _BYTES_PER_TASK + 1


def _read_files(
    spark: SparkSession,
    skipped_files: list[files.ListedFile],
    known: DataFrame | None = None,
) -> DataFrame:
    listing_df = create_small_df(
        spark, skipped_files, "path string, length long, modified long"
    )
    if known is not None:
        listing_df = listing_df.join(
            known.select("sheet_id"), _sheet_id() == col("sheet_id"), "left_anti"
        )
    if any(file.length for file in skipped_files):
        contents_df = spread(listing_df, "path").mapInArrow(
            _fetch_file_contents, "path string, modified long, content binary"
        )
    else:
        contents_df = listing_df.withColumn("content", lit(b""))
    return _to_sheets(
        contents_df.withColumn("modificationTime", timestamp_millis("modified"))
    )


def stream_sheet_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream new files, excluding those handled by `read_skipped_sheets`.

    Files must be fully written before they are moved into `folder`.
    """
    files.require_exists(spark, folder, "raw sheet folder")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=files.UNLIMITED_FILE_AGE
    )
    return _to_sheets(reader.load(folder, **_BINARY_FILE_OPTIONS))


def build_upload_path() -> Column:
    """Build the path, relative to the raw folder, for a row of `schemas.SHEETS`."""
    seconds = (col("uploaded_at") - expr(_EPOCH)).cast("decimal(18,6)")
    micros = (seconds * 1_000_000).cast("long")
    encoded_name = replace(url_encode("file_name"), lit("*"), lit("%2A"))
    chunked_name = regexp_replace(
        encoded_name, "(.{160})(?=.)", f"$1{_NAME_CONTINUATION_MARKER}"
    )
    return concat_ws("~", "circuit_id", "sheet_id", micros, chunked_name)


def _is_table(path: str) -> bool:
    return path.endswith(".parquet")


def _fetch_file_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        content = b""
        if file.pop("length"):
            filesystem, path = fs.FileSystem.from_uri(quote(file["path"], safe="/:@"))
            with filesystem.open_input_stream(path, compression=None) as stream:
                content = stream.read()
        yield pa.RecordBatch.from_pylist([file | {"content": content}])


def _stored_name() -> Column:
    return substring_index(
        replace(col("path"), lit(_NAME_CONTINUATION_MARKER)), "/", -1
    )


def _sheet_id() -> Column:
    parsed_id = regexp_extract(_stored_name(), _UPLOAD_NAME_PATTERN, 2).try_cast("long")
    return coalesce(parsed_id, xxhash64("path"))


def _to_sheets(contents_df: DataFrame) -> DataFrame:
    name = _stored_name()
    circuit, micros, encoded_name = (
        regexp_extract(name, _UPLOAD_NAME_PATTERN, group) for group in (1, 3, 4)
    )
    upload_micros = coalesce(micros.try_cast("long"), unix_micros("modificationTime"))
    folder_circuit = regexp_extract("path", "/circuit_id=(-?[0-9]+)/", 1).try_cast(
        "long"
    )
    original_name = when(name.rlike(_UPLOAD_NAME_PATTERN), try_url_decode(encoded_name))
    return contents_df.select(
        _sheet_id().alias("sheet_id"),
        coalesce(circuit.try_cast("long"), folder_circuit, lit(0)).alias("circuit_id"),
        coalesce(original_name, name).alias("file_name"),
        (expr(_EPOCH) + expr(_MICROSECOND) * upload_micros).alias("uploaded_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )
