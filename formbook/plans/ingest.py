"""Ingestion and export jobs for tournament results.

`sheets_path` is a directory of raw sheets or a Parquet table of uploads; see `sheet_folder`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from formbook.domain import FIRST_SEASON, LATEST_SEASON
from formbook.operators import identities, lines, quality, revisions, sheets, standings
from formbook.operators.header_rules import (
    STANDARD_DIALECT,
    TOTALS_ONLY_DIALECT,
    SheetDialect,
)
from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize, spread, ensure_scan_parallelism
from formbook.sources import schemas
from formbook.sources.sheet_folder import read_sheets
from formbook.sources.tables import OutputFolder, read_results, read_table


def ingest_sheets(
    spark: SparkSession,
    sheets_path: str,
    output_folder: str,
    dialect: SheetDialect = STANDARD_DIALECT,
    newest_only: bool = False,
) -> DataFrame:
    """Unpivot sheets into `results`, partitioned by season; invalid ones go to `rejected_sheets`.

    With `newest_only`, only the latest valid upload of each file is loaded.
    `file_log` records each file's status: loaded, replaced, not_csv, or quarantined with a reason.
    """
    parsed = _read_and_parse_sheets(spark, sheets_path, dialect)
    output = OutputFolder(output_folder)
    output.parquet("rejected_sheets", sheets.get_rejected_sheets(parsed))
    if newest_only:
        latest_uploads = materialize(revisions.winning_uploads(parsed))
        results = revisions.results_of_uploads(parsed, latest_uploads)
    else:
        latest_uploads = None
        results = sheets.unpivot_results(parsed)
    output.parquet("file_log", sheets.build_file_log(parsed, latest_uploads))
    return output.parquet("results", results, split_by="season_year")


def validate_sheets(
    spark: SparkSession,
    sheets_path: str,
    output_folder: str,
    dialect: SheetDialect = STANDARD_DIALECT,
) -> DataFrame:
    """Write each upload's validation status and expected row counts to `sheet_validation`.

    This is a dry run of ingestion, so the submitting office can fix errors before any data loads.
    """
    report = sheets.build_validation_report(
        _read_and_parse_sheets(spark, sheets_path, dialect)
    )
    return OutputFolder(output_folder).parquet("sheet_validation", report)


def extract_season_totals(
    spark: SparkSession,
    sheets_path: str,
    output_folder: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LATEST_SEASON,
    dialect: SheetDialect = TOTALS_ONLY_DIALECT,
) -> DataFrame:
    """Write the sheets' `season_totals`, with `sheets_without_totals` and `missing_seasons`.

    Unlike the long results, these include listed players who have no tournament cells.
    """
    parsed = _read_and_parse_sheets(spark, sheets_path, dialect)
    output = OutputFolder(output_folder)
    season_range = (first_season, last_season)
    sheets_in_range = parsed.filter(col("season_year").between(*season_range))
    output.parquet("sheets_without_totals", sheets.get_rejected_sheets(sheets_in_range))
    totals = output.parquet(
        "season_totals", sheets.extract_listed_totals(sheets_in_range)
    )
    output.parquet(
        "missing_seasons", sheets.find_missing_seasons(parsed, totals, *season_range)
    )
    return totals


def extract_loaded_totals(
    spark: SparkSession,
    sheets_path: str,
    output_folder: str,
    dialect: SheetDialect = STANDARD_DIALECT,
    totals_dialect: SheetDialect = TOTALS_ONLY_DIALECT,
) -> DataFrame:
    """Write `season_totals` from each file's latest upload that is valid under `dialect`.

    Selected uploads with no totals under `totals_dialect` are listed in `sheets_without_totals`.
    """
    uploads = materialize(spread(read_sheets(spark, sheets_path), "sheet_id"))
    latest_uploads = revisions.winning_uploads(sheets.parse(uploads, dialect))
    selected_uploads = uploads.join(
        prepare_lookup_table(latest_uploads.select("sheet_id")), "sheet_id", "left_semi"
    )
    parsed = materialize(sheets.parse(selected_uploads, totals_dialect))
    output = OutputFolder(output_folder)
    output.parquet("sheets_without_totals", sheets.get_rejected_sheets(parsed))
    return output.parquet("season_totals", sheets.extract_listed_totals(parsed))


def trace_most_improved(
    spark: SparkSession,
    sheets_path: str,
    output_folder: str,
    first_season: int = FIRST_SEASON,
    last_season: int = LATEST_SEASON,
    dialect: SheetDialect = TOTALS_ONLY_DIALECT,
) -> DataFrame:
    """Extract season totals, then write the history of each circuit's `most_improved` player.

    Improvement is the `last_season` total minus the `first_season` total, so a player must be
    listed in both. Missing seasons in between are reported and do not fail the job.
    """
    season_range = (first_season, last_season)
    totals = extract_season_totals(
        spark, sheets_path, output_folder, *season_range, dialect
    )
    history = standings.get_most_improved_history(totals, *season_range)
    return OutputFolder(output_folder).parquet("most_improved", history)


def load_lines(spark: SparkSession, lines_path: str, output_folder: str) -> DataFrame:
    """Parse export lines into typed `line_results`, and write `malformed_lines` and `line_counts`.

    Every line is counted as loaded, skipped or quarantined, so none is silently dropped.
    """
    output = OutputFolder(output_folder)
    classified_lines = materialize(_read_and_triage_lines(spark, lines_path))
    output.parquet("malformed_lines", lines.get_quarantined_lines(classified_lines))
    output.parquet(
        "line_counts",
        classified_lines.groupBy("outcome").agg(count("*").alias("n_lines")),
    )
    return output.parquet("line_results", lines.parse_results(classified_lines))


def link_results(
    spark: SparkSession, results_path: str, output_folder: str
) -> DataFrame:
    """Fill in missing player IDs where the name matches exactly one player in the same circuit.

    `linked_results` is the full table with those IDs filled in, and `unlinked_results` holds the
    unresolved rows for review. Returns the link status of every result that had no ID.
    """
    results = read_results(spark, results_path)
    output = OutputFolder(output_folder)
    links = materialize(identities.link_by_name(results))
    output.parquet("linked_results", identities.with_linked_ids(results, links))
    output.parquet(
        "unlinked_results",
        links.filter(isnull("linked_player_id")).drop("linked_player_id"),
    )
    return links.select(
        "result_id",
        "circuit_id",
        "player_name",
        "link_status",
        "n_candidates",
        "linked_player_id",
    )


def export_results(
    spark: SparkSession, results_path: str, output_folder: str
) -> DataFrame:
    """Export results to `results_csv`, partitioned by season, and return the data read back.

    The round trip preserves all values except empty strings, which are read back as null.
    """
    results = read_table(spark, results_path, schemas.RESULTS, schemas.SHEET_RESULTS)
    return OutputFolder(output_folder).csv(
        "results_csv", results, split_by="season_year"
    )


def consolidate_sources(
    spark: SparkSession,
    results_path: str,
    sheets_path: str,
    lines_path: str,
    output_folder: str,
) -> DataFrame:
    """Union the archive, sheets and exports into `master_results`, and return its control totals.

    Rows are tagged with their source and not deduplicated, so totals can be reconciled per source.
    """
    master = quality.master_table(
        {
            "archive": read_results(spark, results_path),
            "sheet": sheets.unpivot_results(
                sheets.parse(read_sheets(spark, sheets_path))
            ),
            "export": lines.parse_results(_read_and_triage_lines(spark, lines_path)),
        }
    )
    stored_master = OutputFolder(output_folder).parquet(
        "master_results", master, split_by="season_year"
    )
    return quality.control_totals(stored_master)


def _read_and_parse_sheets(
    spark: SparkSession, sheets_path: str, dialect: SheetDialect
) -> DataFrame:
    """Read, parse and materialize the many small files so a job's outputs share one snapshot."""
    return materialize(
        sheets.parse(spread(read_sheets(spark, sheets_path), "sheet_id"), dialect)
    )


def _read_and_triage_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    return lines.classify_lines(
        ensure_scan_parallelism(
            read_table(spark, lines_path, schemas.RESULT_LINES), "line_id"
        )
    )
