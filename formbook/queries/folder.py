"""Table names and schemas for a data directory, which holds one Parquet table per input."""

from pyspark.sql import DataFrame, SparkSession

from formbook.sources import files, schemas
from formbook.sources.tables import read_parquet

RESULTS = "tournament_results"
SHEETS = "ranking_sheets"
LINES = "result_lines"
FEED = "result_feed"
ESTIMATES = "scout_estimates"
MATCHUPS = "matchups"

SCHEMAS = {
    RESULTS: schemas.RESULTS,
    SHEETS: schemas.SHEETS,
    LINES: schemas.RESULT_LINES,
    FEED: schemas.RESULT_FEED,
    ESTIMATES: schemas.SCOUT_ESTIMATES,
    MATCHUPS: schemas.MATCHUPS,
}


def path(data_dir: str, table: str) -> str:
    """Return the path to `table` in the data directory."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `table` from the data directory using its declared schema."""
    files.require_exists(spark, path(data_dir, table), "input table")
    return read_parquet(spark, path(data_dir, table), SCHEMAS[table])
