"""Helpers for inspecting Spark physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_final_stage_plan(df: DataFrame) -> str:
    """Return the part of the physical plan that runs after the last exchange."""
    return re.split(r"\bExchange ", get_query_plan(df))[0]
