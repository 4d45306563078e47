"""Exact top-k vector search, with a KD-tree per shard of the corpus.

Each query first searches one shard. Its kth best score there is a lower bound for the final top k.
The other shards use that bound to prune tree nodes and reduce the number of results shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from formbook.kernels.batches import flatten_lists, list_lengths
from formbook.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, KdTree
from formbook.operators.ranking import top_n_per_group
from formbook.session import materialize, spread

_INT64_INFO = np.iinfo(np.int64)
_SEARCH_TASK_KEY = ["shard", "block"]
_QUERIES_PER_BATCH = 1024


@dataclass(frozen=True)
class SearchLayout:
    """Task sizing: about `shard_rows` vectors and `block_rows` queries. Does not affect results."""

    shard_rows: int = 32_768
    block_rows: int = 32_768
    leaf_size: int = 256


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    metric: str = INNER_PRODUCT,
    skip_own_id: bool = True,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return up to `k` nearest neighbours per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `embedding`; other columns are ignored. The score is the inner
    product, or the negated squared Euclidean distance, and ties go to the smaller id. Integer
    vectors are scored exactly, as a long that saturates on overflow.

    Rows are dropped if the id, the vector or a component is null or not finite. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the smallest vector. If either table is
    empty, the result is empty.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"k must be positive and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (corpus, queries)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    corpus_vectors, query_vectors = _prepare_vectors(
        corpus, numeric_type
    ), _prepare_vectors(queries, numeric_type)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(corpus_vectors.count() / layout.shard_rows), parallelism)
    n_queries = query_vectors.count()
    corpus_vectors = corpus_vectors.withColumn("shard", _hash_bucket("shard", n_shards))
    query_vectors = query_vectors.withColumn("home", _hash_bucket("home", n_shards))

    def search(routed_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        n_blocks = max(math.ceil(queries_per_shard / layout.block_rows), 1)
        cogroup_inputs = (
            corpus_vectors.withColumn(
                "block", explode(sequence(lit(0), lit(n_blocks - 1)))
            ),
            routed_queries.select(
                col("vec_id").alias("query_id"),
                col("embedding").alias("query"),
                "floor",
                "shard",
                _hash_bucket("block", n_blocks).alias("block"),
            ),
        )
        corpus_groups, query_groups = (
            spread(df, *_SEARCH_TASK_KEY, tasks=n_shards).groupBy(*_SEARCH_TASK_KEY)
            for df in cogroup_inputs
        )
        search_shard = partial(_search_shard, k, metric, skip_own_id, layout.leaf_size)
        return corpus_groups.cogroup(query_groups).applyInArrow(
            search_shard, f"query_id long, vec_id long, score {numeric_type}"
        )

    first_pass_queries = query_vectors.withColumns(
        {"shard": col("home"), "floor": lit(None).cast(numeric_type)}
    )
    first_pass_results = materialize(search(first_pass_queries, n_queries / n_shards))
    lower_bounds = first_pass_results.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    other_shards = array_remove(sequence(lit(0), lit(n_shards - 1)), col("home"))
    second_pass_queries = query_vectors.join(lower_bounds, "vec_id", "left").withColumn(
        "shard", explode(other_shards)
    )
    candidates = first_pass_results.unionByName(search(second_pass_queries, n_queries))
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite numbers."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def _prepare_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    )
    df = df.filter(isnotnull("vec_id") & is_finite(col("embedding")))
    return materialize(df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _hash_bucket(salt: str, n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", lit(salt)), lit(n_buckets)).cast("int")


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to equal-width matrices, using Python ints if a score could overflow."""
    width = int(max(list_lengths(column).max(initial=1) for column in columns))
    matrices = []
    for column in columns:
        values = flatten_lists(column)
        matrices.append(np.zeros((len(column), width), values.dtype))
        matrices[-1][np.arange(width) < list_lengths(column)[:, None]] = values
    max_abs = max(np.abs(matrix.astype(float)).max(initial=0) for matrix in matrices)
    if matrices[0].dtype.kind == "i" and 4 * max_abs**2 * width >= _INT64_INFO.max:
        return [matrix.astype(object) for matrix in matrices]
    return matrices


def _search_shard(
    k: int,
    metric: str,
    skip_own_id: bool,
    leaf_size: int,
    shard: pa.Table,
    block: pa.Table,
) -> pa.Table:
    result_batches = []
    score_type = block["floor"].type
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if len(shard) and len(block):
        points, queries = _to_matrices(shard["embedding"], block["query"])
        tree = KdTree(shard["vec_id"].to_numpy(), points, metric, leaf_size)
        query_ids = block["query_id"].to_numpy()
        lower_bounds = _to_score_lower_bounds(block["floor"])
        for start in range(0, len(block), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            excluded_ids = query_ids[batch] if skip_own_id else None
            rows, vec_ids, scores = tree.search(
                queries[batch], k, lower_bounds[batch], excluded_ids
            )
            if scores.dtype == object:
                scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            result_batches.append(
                pa.record_batch(
                    [query_ids[batch][rows], vec_ids, scores], schema=schema
                )
            )
    return pa.Table.from_batches(result_batches, schema)


def _to_score_lower_bounds(kth_scores: pa.ChunkedArray) -> np.ndarray:
    """Convert scores to float bounds. Null or a saturated minimum long gives -inf (no pruning)."""
    lower_bounds = (
        kth_scores.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
    )
    return np.where(lower_bounds == _INT64_INFO.min, -np.inf, lower_bounds)
