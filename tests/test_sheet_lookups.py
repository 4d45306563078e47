"""Test that a micro-batch of sheets does not start a listing job for files already listed."""

from formbook.streaming import sheets
from tests.made_up import make_simple_sheet_text, write_raw_files


def test_new_sheets_do_not_trigger_listing_job(spark, configure, tmp_path, output):
    configure({"spark.sql.shuffle.partitions": "2"})
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    listing_job_counter = metrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    uploads = [
        (f"zone {zone} 2024.csv", make_simple_sheet_text({"1": 5}))
        for zone in range(40)
    ]
    write_raw_files(tmp_path / "raw", uploads)
    initial_count = listing_job_counter.getCount()
    assert sheets.follow_sheets(spark, f"{tmp_path}/raw", str(output)).count() == 40
    assert listing_job_counter.getCount() == initial_count
