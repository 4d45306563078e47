"""Spark session helpers, shared scratch space and checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.errors import ConfigurationError
from formbook.sources import files

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Small enough for a task to aggregate in memory, even if every grouping key is unique.
_ROWS_PER_TASK, _BYTES_PER_TASK = 1_000_000, "16m"

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def session_builder(app_name: str = "formbook") -> SparkSession.Builder:
    """Return a builder with the default job config. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def start_session() -> SparkSession:
    """Get or create a session and set its shuffle partitions from `get_shuffle_partitions`."""
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, or one per core (at least 200 on a cluster)."""
    cores = spark.sparkContext.defaultParallelism
    default_partitions = cores if _is_local(spark) else max(cores, 200)
    return int(spark.conf.get(SHUFFLE_PARTITIONS, str(default_partitions)))


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` to config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may go without the setting, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{files.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="formbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that plans can reuse it without recomputation."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_aggregate(df: DataFrame, n_input_rows: int) -> DataFrame:
    """Checkpoint a high-cardinality aggregate, scaling the task count to keep tasks small.

    Unlike `spread`, this allows partial aggregation before the shuffle, so hot keys cause no skew.
    """
    spark = df.sparkSession
    n_tasks = max(get_shuffle_partitions(spark), n_input_rows // _ROWS_PER_TASK + 1)
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": _BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _BYTES_PER_TASK,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks),
    }
    with with_defaults(spark, partition_conf):
        return materialize(df)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients. `columns` is DDL."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame, *keys: str, tasks: int = 1) -> DataFrame:
    """Repartition `df` by `keys` before a step that is expensive per row.

    Uses the larger of the shuffle partition count and `tasks`. The explicit count prevents
    adaptive query execution from coalescing partitions by size.
    """
    return df.repartition(max(get_shuffle_partitions(df.sparkSession), tasks), *keys)


def ensure_scan_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by `key` only if it has fewer partitions than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Outcome], items: Sequence[Item]
) -> list[Outcome]:
    """Run the independent Spark jobs of each `work(item)` concurrently to saturate the cluster."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
