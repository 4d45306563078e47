"""Registry of predefined analyses, keyed by name, for the CLI and schedulers."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from formbook.queries import intake, longevity, outlook, players, seasons, strength
from formbook.sources.tables import OutputFolder

ANALYSES = {
    name: function
    for module in (intake, seasons, players, outlook, strength, longevity)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_analysis(
    spark: SparkSession, analysis: str, data_dir: str, output_folder: str
) -> DataFrame:
    """Run `analysis` on `data_dir` and write the result to a Parquet table of the same name."""
    return OutputFolder(output_folder).parquet(
        analysis, ANALYSES[analysis](spark, data_dir)
    )
