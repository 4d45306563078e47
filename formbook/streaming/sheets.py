"""Streaming ingestion of ranking sheets."""

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import sheets
from formbook.operators.header_rules import STANDARD_DIALECT, SheetDialect
from formbook.session import spread, with_defaults
from formbook.sources import files
from formbook.sources.schemas import SHEET_RESULTS, SHEETS
from formbook.sources.sheet_folder import read_skipped_sheets, stream_sheet_folder
from formbook.sources.tables import OutputFolder, read_parquet
from formbook.streaming.runner import StreamSettings, appending, run, watch_table

# File systems with low-latency file status lookups, unlike object stores.
_FAST_LISTING_SCHEMES = ("file:", "hdfs:", "viewfs:")


def follow_sheets(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    dialect: SheetDialect = STANDARD_DIALECT,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Append each new sheet to `results`, partitioned by season, or to `rejected_sheets`.

    The file stream source skips empty and hidden files, so they are ingested through the
    `passed_over` staging table.
    """
    output = OutputFolder(output_folder)
    uploads_df = stream_sheet_folder(spark, raw_folder, stream.files_per_batch)
    staging_path = output.path("passed_over")
    files.make_folder(spark, staging_path)
    uploads_df = uploads_df.unionByName(
        watch_table(spark, staging_path, SHEETS, stream)
    )

    def stage_skipped_sheets() -> None:
        skipped_df = read_skipped_sheets(
            spark, raw_folder, known=read_parquet(spark, staging_path, SHEETS)
        )
        if not skipped_df.isEmpty():
            skipped_df.write.mode("append").parquet(staging_path)

    # Repartition to avoid small files: each of the many scan tasks would write a file per season.
    parsed_df = sheets.parse(spread(uploads_df, "sheet_id"), dialect)
    with with_defaults(spark, _get_file_listing_conf(spark, raw_folder, stream)):
        run(
            spark,
            stream,
            appending(
                sheets.unpivot_results(parsed_df), output, "results", "season_year"
            ),
            appending(sheets.get_rejected_sheets(parsed_df), output, "rejected_sheets"),
            before_polling=stage_skipped_sheets,
        )
    return read_parquet(spark, output.path("results"), SHEET_RESULTS)


def _get_file_listing_conf(
    spark: SparkSession, folder: str, stream: StreamSettings
) -> dict[str, str]:
    """Return config that avoids a redundant listing job per micro-batch on fast file systems."""
    if not files.qualify_path(spark, folder).startswith(_FAST_LISTING_SCHEMES):
        return {}
    return {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(
            stream.files_per_batch
        )
    }
