"""Rules for inferring a sheet column's role from its header text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import lower, upper

from formbook.errors import UnusableInputError
from formbook.functions.scoring import first_match
from formbook.functions.text import clean_text

EVENT_ROLE = "event"
NO_ROLE = "none"

ALL_COLUMNS = range(2**31 - 1)
PLAYER_COLUMNS = ALL_COLUMNS[:4]
SCORE_COLUMNS = ALL_COLUMNS[4:]


@dataclass(frozen=True)
class HeaderRule:
    """Assigns `role` to a column in `columns` whose header contains a keyword or matches exactly."""

    role: str
    keywords: Sequence[str]
    columns: range = ALL_COLUMNS
    exactly: Sequence[str] = ()
    unless: Sequence[str] = ()

    def matches(self, header: Column, col_index: Column) -> Column:
        """Return whether the rule matches a header already normalized to the dialect's case."""
        inclusions = [
            *map(header.contains, self.keywords),
            *(header == text for text in self.exactly),
        ]
        exclusions = (~header.contains(word) for word in self.unless)
        in_range = col_index.between(self.columns[0], self.columns[-1])
        return reduce(and_, exclusions, in_range & reduce(or_, inclusions))


@dataclass(frozen=True)
class SheetDialect:
    """Header matching configuration for a sheet format.

    Attributes:
        rules: Evaluated in order; the first match determines the role.
        required: Roles a sheet must have to be accepted. Each uses the rightmost matching column.
        verbatim: Match upper-cased raw headers instead of lower-cased cleaned ones.
    """

    rules: Sequence[HeaderRule]
    required: Sequence[str]
    verbatim: bool = False

    def reworded(self, overrides: Mapping[str, Sequence[str] | str]) -> "SheetDialect":
        """Return a copy with new case-insensitive keywords for the last rule of each given role."""
        rules = list(self.rules)
        last_index = {rule.role: i for i, rule in enumerate(self.rules)}
        for role, keywords in overrides.items():
            if role not in last_index or not keywords:
                raise UnusableInputError(
                    f"header words must be given for some of {', '.join(last_index)}"
                )
            normalized = map(
                str.upper if self.verbatim else str.lower,
                [keywords] if isinstance(keywords, str) else keywords,
            )
            rules[last_index[role]] = replace(
                rules[last_index[role]], keywords=list(normalized)
            )
        return replace(self, rules=tuple(rules))

    def comparable(self, cell: Column) -> Column:
        """Normalize a raw header cell for rule matching."""
        return upper(cell) if self.verbatim else lower(clean_text(cell))

    def role(self, header: Column, col_index: Column) -> Column:
        """Return the role of a header normalized by `comparable`."""
        return first_match(
            ((r.matches(header, col_index), r.role) for r in self.rules), NO_ROLE
        )


# Header keywords used in the federations' ranking sheets.
_ID = HeaderRule("id", ["id"], PLAYER_COLUMNS)
_NAME = HeaderRule("name", ["name"], PLAYER_COLUMNS)
_INSTITUTION = HeaderRule("institution", ["state"], PLAYER_COLUMNS, exactly=["inst."])
_TOTAL = HeaderRule("total", ["points"], SCORE_COLUMNS, unless=["best"])
_RANK = HeaderRule("rank", ["position", "rank"], SCORE_COLUMNS)
_RANKING_EVENT = HeaderRule(EVENT_ROLE, ["ranking"], SCORE_COLUMNS)
_EVENT = HeaderRule(
    EVENT_ROLE, ["institutional", "national", "championship"], SCORE_COLUMNS
)
_RESULT_ROLES = ("id", "name", "institution", "total", "rank")

# Default dialect. A "National Ranking" header matches "rank", so it is never classified as an event.
STANDARD_DIALECT = SheetDialect(
    (_ID, _NAME, _INSTITUTION, _TOTAL, _RANK, _EVENT), _RESULT_ROLES
)

# Classifies ranking tournaments as events.
RANKING_EVENTS_DIALECT = SheetDialect(
    (_ID, _NAME, _INSTITUTION, _TOTAL, _RANKING_EVENT, _RANK, _EVENT), _RESULT_ROLES
)

# Matches only the player id, name and season total, in any column position.
TOTALS_ONLY_DIALECT = SheetDialect(
    (
        HeaderRule("id", ["PLAYER ID"]),
        HeaderRule("name", ["NAME"]),
        HeaderRule("total", ["POINTS"], unless=["BEST"]),
    ),
    required=("id", "name", "total"),
    verbatim=True,
)
