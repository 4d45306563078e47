"""Path utilities and a JSON status journal for any file system that Spark can access."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from formbook.errors import FormbookError, MissingInputError

# With the default `maxFileAge`, a file stream skips files over a week older than its newest file.
UNLIMITED_FILE_AGE = "36500d"

# Matches Hadoop's `FileStatus.toString()` output. Directories have no length field.
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*); isDirectory=\w+(?:; length=(\d+))?.*?; modification_time=(-?\d+)",
    re.DOTALL,
)


class ListedFile(NamedTuple):
    """A file's qualified path, size in bytes and modification time in epoch milliseconds."""

    path: str
    length: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError` with the input's `description` if `path` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder `path` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob `pattern`."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def walk(spark: SparkSession, path: str) -> Iterator[ListedFile]:
    """Yield every file under `path` in deterministic order, including files that Spark skips.

    Each listing is fetched from the JVM as one string, since per-file Py4J calls are much slower.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    object_array = spark.sparkContext._gateway.new_array(
        spark._jvm.Object, len(statuses)
    )
    spark._jvm.System.arraycopy(statuses, 0, object_array, 0, len(statuses))
    listing = spark._jvm.org.apache.commons.lang3.StringUtils.joinWith(
        "\0", object_array
    )
    for status in sorted(filter(None, listing.split("\0"))):
        entry_path, length, modified = _FILE_STATUS_PATTERN.search(status).groups()
        if length is None:
            yield from walk(spark, entry_path)
        else:
            yield ListedFile(entry_path, int(length), int(modified))


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the path, size and modification time of every file under `path`; no content is read."""
    if not exists(spark, path):
        return None
    digest = hashlib.sha256()
    for file in walk(spark, path):
        digest.update(repr(file).encode())
    return digest.hexdigest()


class Journal:
    """An append-only log of sequentially numbered JSON records, each written atomically.

    The latest record holds the current state. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        n_records = self._length()
        if n_records == 0:
            return None
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path(n_records))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, record: dict) -> None:
        """Write `record` to a temporary file, then commit it with a single rename."""
        fs, temp_path = _get_fs_and_path(
            self._spark, f"{self.folder}/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        _, target_path = _get_fs_and_path(self._spark, self._path(self._length() + 1))
        if not fs.rename(temp_path, target_path):
            raise FormbookError(
                f"could not publish {target_path}; is another writer running?"
            )

    def _path(self, sequence_number: int) -> str:
        return f"{self.folder}/{sequence_number:010d}.json"

    def _length(self) -> int:
        """Count the records. Numbering is contiguous, so a binary search avoids listing files."""
        low, high = 0, 1
        while exists(self._spark, self._path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self._spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return low
