"""Parse wide ranking sheets and unpivot them into long tables.

A sheet's first three records hold venues, dates and headers; each later record is a player. `parse`
stores the detected layout on the sheet's own row, and the other operators explode its output. The
unpivot therefore needs no join or shuffle, and works on both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from formbook.domain import CIRCUIT_KEY, CIRCUIT_SEASON_KEY
from formbook.functions import text
from formbook.functions.dates import extract_season_year
from formbook.functions.delimited import split_cells, split_records
from formbook.operators.header_rules import EVENT_ROLE, STANDARD_DIALECT, SheetDialect
from formbook.sources.schemas import SHEET_RESULTS

UPLOAD_COLUMNS = ["sheet_id", "circuit_id", "file_name"]
REJECTION_VERDICTS = ("not_csv", "too_short", "missing_role")

_VENUE_RECORD, _DATE_RECORD, _HEADER_RECORD, _FIRST_PLAYER_RECORD = range(4)


def extract_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return the cleaned text of every non-empty cell with its row and column number."""
    cleaned_cells = transform(split_cells(col("record")), text.clean_text)
    return (
        _with_records(sheets)
        .select(
            "sheet_id", "season_year", posexplode("records").alias("row_no", "record")
        )
        .select("*", posexplode(cleaned_cells).alias("col_no", "cell_text"))
        .filter(col("cell_text").isNotNull())
        .select("sheet_id", "row_no", "col_no", "season_year", "cell_text")
    )


def parse(sheets: DataFrame, dialect: SheetDialect = STANDARD_DIALECT) -> DataFrame:
    """Parse each upload's raw text into one structured row. Never fails on a malformed sheet.

    The new columns are:

    * `season_year`, from the file name, and the raw `records`.
    * `columns`, each with header, venue, date and role, and `events`, the tournament columns.
    * `column_of`, with the rightmost column of each required role, and the `missing_roles`.
    * `verdict`, the first failed validation check, or `ok`. The `REJECTION_VERDICTS` prevent a sheet
      from being loaded, while `no_events` and `no_season` are only warnings.
    """

    def filter_by_role(role: str) -> Column:
        return F.filter("columns", lambda column: column["column_role"] == role)

    role_indices = (
        array_max(filter_by_role(role)["col_no"]).alias(role)
        for role in dialect.required
    )
    missing_roles = (
        when(isnull(f"column_of.{role}"), role) for role in dialect.required
    )
    verdict = (
        when(isnull("records"), "not_csv")
        .when(array_size("records") < _FIRST_PLAYER_RECORD, "too_short")
        .when(col("missing_roles") != "", "missing_role")
        .when(array_size("events") == 0, "no_events")
        .when(isnull("season_year"), "no_season")
        .otherwise("ok")
    )
    return (
        _with_columns(_with_records(sheets), dialect)
        .withColumns(
            {"events": filter_by_role(EVENT_ROLE), "column_of": struct(*role_indices)}
        )
        .withColumn(
            "missing_roles", when(isnotnull("records"), concat_ws(",", *missing_roles))
        )
        # The explode blocks predicate pushdown on the verdict, which would duplicate the parsing.
        .withColumn("verdict", explode(array(verdict)))
    )


def is_loadable() -> Column:
    """Return a predicate for parsed sheets that meet their dialect's requirements."""
    return ~col("verdict").isin(*REJECTION_VERDICTS)


def get_rejected_sheets(parsed: DataFrame) -> DataFrame:
    """Return the uploads that cannot be loaded, with the rejection reason and missing roles."""
    return parsed.filter(~is_loadable()).select(
        *UPLOAD_COLUMNS, "verdict", "missing_roles"
    )


def build_file_log(parsed: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Return each upload's ingestion outcome. Loadable uploads absent from `loaded` count as replaced."""
    if loaded is None:
        flagged = parsed.withColumn("is_loaded", lit(True))
    else:
        flagged = parsed.join(
            loaded.select("sheet_id", lit(True).alias("is_loaded")), "sheet_id", "left"
        )
    outcome = (
        when(col("verdict") == "not_csv", "not_csv")
        .when(~is_loadable(), "quarantined")
        .when(col("is_loaded"), "loaded")
        .otherwise("replaced")
    )
    missing_roles = when(col("verdict") == "missing_role", col("missing_roles"))
    reason = when(outcome == "quarantined", concat_ws(": ", "verdict", missing_roles))
    return flagged.select(
        *UPLOAD_COLUMNS, outcome.alias("outcome"), reason.alias("reason")
    )


def get_column_roles(parsed: DataFrame) -> DataFrame:
    """Return the role of every column that has a header, and whether ingestion uses it."""
    selected_indices = array_compact(array("column_of.*")).alias("chosen")
    named_columns = F.filter(
        "columns", lambda column: column["header_text"].isNotNull()
    )
    is_used = (col("column_role") == EVENT_ROLE) | array_contains(
        "chosen", col("col_no")
    )
    columns = parsed.select("sheet_id", selected_indices, inline(named_columns))
    return columns.withColumn("is_used", is_used).drop("chosen")


def unpivot_results(parsed: DataFrame) -> DataFrame:
    """Return one row per non-empty event cell of a named player. Non-numeric points become 0."""
    return _extract_event_cells(parsed).fillna(0.0, ["points_earned"])


def with_ranking_flag(results: DataFrame) -> DataFrame:
    """Flag results from ranking tournaments, which only some dialects load."""
    return results.withColumn(
        "is_ranking_event", lower("tournament_name").contains("ranking")
    )


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Return each upload's verdict with counts of results, invalid points and missing player IDs."""
    metrics = {
        "n_results": count("*"),
        "n_bad_points": count_if(isnull("points_earned")),
        "n_without_id": count_if(isnull("player_id")),
    }
    sheet_metrics = (
        _extract_event_cells(parsed)
        .groupBy("sheet_id")
        .agg(*(metrics[name].alias(name) for name in metrics))
    )
    missing_roles = when(col("verdict") == "missing_role", col("missing_roles"))
    verdicts = parsed.select(
        *UPLOAD_COLUMNS,
        "verdict",
        missing_roles.alias("missing_roles"),
        array_size("records").cast("long").alias("n_records"),
    )
    return verdicts.join(sheet_metrics, "sheet_id", "left").fillna(0, list(metrics))


def extract_listed_totals(parsed: DataFrame) -> DataFrame:
    """Return each listed player's season total, whether or not they have tournament results.

    Blank totals become 0. Records with a non-numeric total are dropped, which filters out repeated
    headers and notes.
    """
    player_id, name, total = (
        text.trim_text(_get_cell_by_role(role)) for role in ("id", "name", "total")
    )
    listing = struct(
        text.normalize_id(player_id).alias("player_id"),
        name.alias("player_name"),
        when(total.rlike("[^,]"), text.parse_formatted_number(total))
        .otherwise(0.0)
        .alias("points"),
    )
    listing_with_id = inline(when(player_id != "", array(listing)))
    return (
        _extract_player_records(parsed)
        .select("sheet_id", "row_no", "circuit_id", "season_year", listing_with_id)
        .dropna(subset=["player_name", "points"])
    )


def find_missing_seasons(
    sheets: DataFrame, totals: DataFrame, first_season: int, last_season: int
) -> DataFrame:
    """Return the seasons missing from `extract_listed_totals` output for each circuit with uploads."""
    seasons = explode(sequence(lit(first_season), lit(last_season)))
    expected = sheets.select(*CIRCUIT_KEY).distinct().withColumn("season_year", seasons)
    return expected.join(
        totals.select(*CIRCUIT_SEASON_KEY).distinct(), CIRCUIT_SEASON_KEY, "left_anti"
    )


def _with_records(sheets: DataFrame) -> DataFrame:
    file_name = col("file_name")
    records = when(file_name.endswith(".csv"), split_records(col("csv_text")))
    records_df = sheets.withColumns(
        {"season_year": extract_season_year(file_name), "records": records}
    )
    return records_df.drop("csv_text")


def _with_columns(sheets: DataFrame, dialect: SheetDialect) -> DataFrame:
    def build_column_metadata(cells: Column, col_no: Column) -> Column:
        return struct(
            col_no.alias("col_no"),
            text.clean_text(cells["header"]).alias("header_text"),
            text.clean_text(cells["venue"]).alias("event_location"),
            text.clean_text(cells["date"]).alias("event_date"),
            dialect.role(cells["comparable"], col_no).alias("column_role"),
        )

    record_indices = {
        "venue": _VENUE_RECORD,
        "date": _DATE_RECORD,
        "header": _HEADER_RECORD,
    }
    header_cells = {
        name: split_cells(get("records", index))
        for name, index in record_indices.items()
    }
    columns = transform(arrays_zip(*header_cells, "comparable"), build_column_metadata)
    return (
        sheets.withColumns(header_cells)
        .withColumn("comparable", transform("header", dialect.comparable))
        .select(*sheets.columns, columns.alias("columns"))
    )


def _extract_player_records(parsed: DataFrame) -> DataFrame:
    """Return one row per player record in the loadable sheets, with its raw `cells`."""
    records = posexplode(when(is_loadable(), col("records")))
    return (
        parsed.select("*", records.alias("row_no", "record"))
        .filter(col("row_no") >= _FIRST_PLAYER_RECORD)
        .withColumn("cells", split_cells(col("record")))
    )


def _extract_event_cells(parsed: DataFrame) -> DataFrame:
    """Return the results in long format, with null for non-numeric points."""

    def get_cleaned_cell(role: str) -> Column:
        return text.clean_text(_get_cell_by_role(role))

    def with_points_text(event: Column) -> Column:
        return event.withField(
            "points_text", text.clean_text(get("cells", event["col_no"]))
        )

    entries = when(
        text.is_present(_get_cell_by_role("name")),
        transform("events", with_points_text),
    )
    return (
        _extract_player_records(parsed)
        .withColumns(
            {
                "player_id": text.normalize_id(get_cleaned_cell("id")),
                "player_name": get_cleaned_cell("name"),
                "state_institution": get_cleaned_cell("institution"),
                "total_seasonal_points": text.parse_formatted_number(
                    get_cleaned_cell("total")
                ),
                "final_rank_position": text.to_integer(get_cleaned_cell("rank")),
            }
        )
        .select("*", inline(entries))
        .filter(col("points_text").isNotNull())
        .withColumnRenamed("header_text", "tournament_name")
        .withColumn("points_earned", text.to_number(col("points_text")))
        .select(*SHEET_RESULTS.names)
    )


def _get_cell_by_role(role: str) -> Column:
    return get("cells", col(f"column_of.{role}"))
