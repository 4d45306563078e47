"""Data quality checks on the results, and the master table that unions all sources."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    when,
)

from formbook.domain import (
    CIRCUIT_KEY,
    PLAYER_KEY,
    PLAYER_SEASON_KEY,
    RESULT_KEY,
    filter_valid_results,
)
from formbook.functions.aggregates import first_non_null, last_non_null
from formbook.operators.revisions import names_a_result
from formbook.session import materialize_aggregate
from formbook.sources.schemas import MASTER_RESULTS

RECONCILIATION_TOLERANCE = 0.001


def audit_data_quality(results: DataFrame) -> DataFrame:
    """Count missing values, duplicate results and conflicting values per circuit."""

    def has_conflict(column: str) -> Column:
        return F.min(column) != F.max(column)

    null_counts = results.groupBy(*CIRCUIT_KEY).agg(
        count("*").alias("n_rows"),
        count_if(col("player_id").isNull()).alias("n_no_player"),
        count_if(col("season_year").isNull()).alias("n_no_season"),
        count_if(col("points_earned").isNull()).alias("n_no_points"),
    )
    keyed_results = results.filter(names_a_result())
    duplicate_counts = (
        keyed_results.groupBy(*RESULT_KEY)
        .agg(
            (count("*") - 1).alias("extra"),
            has_conflict("points_earned").alias("points_differ"),
        )
        .groupBy(*CIRCUIT_KEY)
        .agg(
            F.sum("extra").alias("n_extra_rows"),
            count_if("points_differ").alias("n_points_conflicts"),
        )
    )
    conflict_counts = (
        keyed_results.groupBy(*PLAYER_SEASON_KEY)
        .agg(
            has_conflict("player_name").alias("names_differ"),
            has_conflict("total_seasonal_points").alias("totals_differ"),
        )
        .groupBy(*CIRCUIT_KEY)
        .agg(
            count_if("names_differ").alias("n_name_conflicts"),
            count_if("totals_differ").alias("n_total_conflicts"),
        )
    )
    return (
        null_counts.join(duplicate_counts, CIRCUIT_KEY, "left")
        .join(conflict_counts, CIRCUIT_KEY, "left")
        .fillna(0)
    )


def reconcile_season_totals(results: DataFrame) -> DataFrame:
    """Compare each published season total with the sum of the player's tournament points."""
    unexplained = col("unexplained_points")
    verdict = (
        when(unexplained.isNull(), "no_total")
        .when(F.abs(unexplained) <= RECONCILIATION_TOLERANCE, "equal")
        .when(unexplained > 0, "total_higher")
        .otherwise("total_lower")
    )
    return (
        filter_valid_results(results)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("*").alias("n_results"),
            F.sum("points_earned").alias("event_points"),
            F.max("total_seasonal_points").alias("published_total"),
        )
        .withColumn("unexplained_points", col("published_total") - col("event_points"))
        .withColumn("verdict", verdict)
    )


def player_directory(results: DataFrame) -> DataFrame:
    """Return one row per player with their name variants, latest institution and circuit count."""
    order_by = ("season_year", "result_id")
    results_with_id = results.filter(col("player_id").isNotNull())
    players = results_with_id.groupBy(*PLAYER_KEY).agg(
        first_non_null("player_name", *order_by).alias("first_seen_name"),
        last_non_null("player_name", *order_by).alias("latest_name"),
        last_non_null("state_institution", *order_by).alias("latest_institution"),
        sort_array(collect_set("player_name")).alias("spellings"),
    )
    circuit_counts = results_with_id.groupBy("player_id").agg(
        count_distinct("circuit_id").alias("n_circuits")
    )
    return players.join(circuit_counts, "player_id").select(
        *players.columns, "n_circuits"
    )


def master_table(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union result tables under one schema, tagged by origin, without filtering or deduplicating."""
    schema_columns = [col(field.name).cast(field.dataType) for field in MASTER_RESULTS]
    source_dfs = (
        df.withColumn("origin", lit(name)).select(schema_columns)
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, source_dfs).fillna(0.0, ["points_earned"])


def control_totals(master: DataFrame) -> DataFrame:
    """Compute control totals per origin and circuit for reconciliation against the source.

    The distinct count creates one group per player, so `master` is counted first to size the tasks.
    """
    totals = master.groupBy("origin", "circuit_id").agg(
        count("*").alias("n_rows"),
        count_if(col("season_year").isNull()).alias("n_without_season"),
        count_distinct("player_id").alias("n_players"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
        F.sum("points_earned").alias("points"),
    )
    return materialize_aggregate(totals, master.count())
