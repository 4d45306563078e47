"""Explicit schemas for the input tables and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_UTC_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RESULTS = _build_schema(
    result_id=_LONG,
    circuit_id=_LONG,
    season_year=_INT,
    player_id=_LONG,
    player_name=_TEXT,
    state_institution=_TEXT,
    total_seasonal_points=_DOUBLE,
    final_rank_position=_INT,
    tournament_name=_TEXT,
    event_location=_TEXT,
    event_date=_TEXT,
    points_earned=_DOUBLE,
)

# Result columns common to all sources, in the order of the long-format CSV exports.
RESULT_FIELDS = RESULTS.names[2:]

# Output of sheet ingestion: player IDs are strings, and the cell position defines the order.
SHEET_RESULTS = _build_schema(
    sheet_id=_LONG,
    row_no=_INT,
    col_no=_INT,
    **{field.name: field.dataType for field in RESULTS[1:]} | {"player_id": _TEXT},
)

# Union of all sources: player IDs are strings so that any source's IDs can be represented.
MASTER_RESULTS = StructType([StructField("origin", _TEXT), *SHEET_RESULTS[3:]])

SHEETS = _build_schema(
    sheet_id=_LONG,
    circuit_id=_LONG,
    file_name=_TEXT,
    uploaded_at=_UTC_TIME,
    csv_text=_TEXT,
)

RESULT_LINES = _build_schema(line_id=_LONG, circuit_id=_LONG, line_text=_TEXT)

RESULT_FEED = _build_schema(
    message_id=_LONG,
    circuit_id=_LONG,
    season_year=_INT,
    tournament_name=_TEXT,
    player_id=_LONG,
    change_kind=_TEXT,
    points_earned=_DOUBLE,
    issued_at=_UTC_TIME,
    received_at=_UTC_TIME,
)

SCOUT_ESTIMATES = _build_schema(
    estimate_id=_LONG,
    circuit_id=_LONG,
    player_id=_LONG,
    season_year=_INT,
    scout_code=_TEXT,
    estimated_points=_DOUBLE,
    issued_at=_UTC_TIME,
)

MATCHUPS = _build_schema(
    matchup_id=_LONG,
    circuit_id=_LONG,
    season_year=_INT,
    player_a_id=_LONG,
    player_b_id=_LONG,
)

FEATURE_MATRIX = _build_schema(
    circuit_id=_LONG,
    player_id=_LONG,
    player_name=_TEXT,
    institution=_TEXT,
    momentum_score=_DOUBLE,
    volatility_index=_DOUBLE,
    pressure_score=_DOUBLE,
    total_pts=_DOUBLE,
)

RATINGS = _build_schema(circuit_id=_LONG, player_id=_LONG, elo_rating=_DOUBLE)

LIVE_STANDINGS = _build_schema(
    circuit_id=_LONG,
    player_id=_LONG,
    n_events=_LONG,
    points=_DOUBLE,
    pressure_score=_DOUBLE,
    live_rank=_LONG,
)

LAG_TABLE = _build_schema(
    circuit_id=_LONG,
    player_id=_LONG,
    player_name=_TEXT,
    season_year=_INT,
    total_seasonal_points=_DOUBLE,
    state_institution=_TEXT,
    career_volatility=_DOUBLE,
    pts_lag_1=_DOUBLE,
    pts_lag_2=_DOUBLE,
    pts_lag_3=_DOUBLE,
    momentum_yoy=_DOUBLE,
)
