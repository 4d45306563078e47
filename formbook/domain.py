"""Key columns and default settings shared by all jobs.

A circuit is one ranking list. Player ids and tournament names are scoped to their circuit, so
every key starts with `circuit_id`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

CIRCUIT_KEY = ["circuit_id"]
PLAYER_KEY = ["circuit_id", "player_id"]
PLAYER_SEASON_KEY = ["circuit_id", "player_id", "season_year"]
CIRCUIT_SEASON_KEY = ["circuit_id", "season_year"]
EVENT_KEY = ["circuit_id", "season_year", "tournament_name"]
RESULT_KEY = ["circuit_id", "season_year", "tournament_name", "player_id"]

FIRST_SEASON = 2020
LATEST_SEASON = 2024
ELITE_RANK = 50


@dataclass(frozen=True)
class FormSettings:
    """Settings for measuring player form.

    Attributes:
        season: The latest complete season, as of which form is measured.
        cohort_size: Number of players per circuit to scout in depth.
        decay: Annual decay factor applied to a season's points.
        tier_weights: Weights keyed by a case-sensitive substring of the tournament name. The
            first matching key applies; unmatched tournaments have weight 1.
    """

    season: int = LATEST_SEASON
    cohort_size: int = 50
    decay: float = 0.8
    tier_weights: Mapping[str, float] = field(default_factory=lambda: {"Senior": 2.0})

    def __post_init__(self) -> None:
        if not 0 < self.decay <= 1:
            raise ValueError(f"decay must be above 0 and at most 1, not {self.decay}")


def filter_valid_results(results: DataFrame) -> DataFrame:
    """Drop results with no player or season, and fill null (unparseable) points with 0."""
    return results.filter(
        col("player_id").isNotNull() & col("season_year").isNotNull()
    ).withColumn("points_earned", coalesce("points_earned", lit(0.0)))
