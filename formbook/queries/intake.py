"""Queries for sheet and export ingestion, data quality checks and result corrections."""

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import quality, sheets
from formbook.operators.header_rules import RANKING_EVENTS_DIALECT
from formbook.plans import ingest, upkeep
from formbook.queries.folder import FEED, LINES, RESULTS, SHEETS, load, path
from formbook.session import new_scratch_path
from formbook.sources.sheet_folder import read_sheets


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty sheet cells, cleaned, with the season parsed from the file name."""
    return sheets.extract_sheet_cells(read_sheets(spark, path(data_dir, SHEETS)))


def sheet_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each sheet's ID, name, institution, total, rank and event columns."""
    return sheets.get_column_roles(
        sheets.parse(read_sheets(spark, path(data_dir, SHEETS)))
    )


def sheet_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's validation status, rejection reason and row counts."""
    output_folder = new_scratch_path(spark, "validation")
    return ingest.validate_sheets(spark, path(data_dir, SHEETS), output_folder)


def ingest_with_ranking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot sheets into results, including the ranking tournaments skipped by default."""
    parsed = sheets.parse(
        read_sheets(spark, path(data_dir, SHEETS)), RANKING_EVENTS_DIALECT
    )
    return sheets.with_ranking_flag(sheets.unpivot_results(parsed))


def sheet_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listed player's season total directly from the sheets."""
    output_folder = new_scratch_path(spark, "totals")
    return ingest.extract_season_totals(spark, path(data_dir, SHEETS), output_folder)


def load_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines into typed results and quarantine malformed lines."""
    output_folder = new_scratch_path(spark, "lines")
    return ingest.load_lines(spark, path(data_dir, LINES), output_folder)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results to CSV and return the data read back."""
    output_folder = new_scratch_path(spark, "export")
    return ingest.export_results(spark, path(data_dir, RESULTS), output_folder)


def merge_result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the archive and return the current results."""
    input_paths = (path(data_dir, RESULTS), path(data_dir, FEED))
    return upkeep.merge_corrections(
        spark, *input_paths, new_scratch_path(spark, "merge")
    )


def consolidate_result_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive, sheets and exports into a master table and return its control totals."""
    input_paths = (
        path(data_dir, RESULTS),
        path(data_dir, SHEETS),
        path(data_dir, LINES),
    )
    return ingest.consolidate_sources(
        spark, *input_paths, new_scratch_path(spark, "master")
    )


def results_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicates and conflicts in each circuit's results."""
    return quality.audit_data_quality(load(spark, data_dir, RESULTS))


def season_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published season total against the sum of its tournament points."""
    return quality.reconcile_season_totals(load(spark, data_dir, RESULTS))


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's names, spelling variants and latest institution."""
    return quality.player_directory(load(spark, data_dir, RESULTS))


def link_unidentified_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with no player ID and its unique name match in the circuit, if any."""
    return ingest.link_results(
        spark, path(data_dir, RESULTS), new_scratch_path(spark, "links")
    )
