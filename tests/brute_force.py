"""Brute-force reference implementations of the rating calculations, one match at a time."""

import re
from collections import defaultdict
from itertools import combinations, groupby

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def filter_valid_results(results: list[dict]) -> list[dict]:
    return [
        r
        for r in results
        if r["player_id"] is not None and r["season_year"] is not None
    ]


def get_event_key(row: dict) -> tuple:
    return row["circuit_id"], row["season_year"], row["tournament_name"]


def compute_standings(results: list[dict]) -> dict[tuple, dict]:
    """Map each event, in key order, to the points per (circuit, player), in finishing order."""
    events = defaultdict(dict)
    for row in filter_valid_results(results):
        entrants, player = events[get_event_key(row)], (
            row["circuit_id"],
            row["player_id"],
        )
        points = row["points_earned"] or 0.0
        entrants[player] = max(points, entrants.get(player, points))
    return {
        event: dict(sorted(entrants.items(), key=lambda entry: (-entry[1], entry[0])))
        for event, entrants in sorted(events.items())
    }


def win_probability(rating: float, opponent_rating: float) -> float:
    return 1 / (1 + 10 ** ((opponent_rating - rating) / 400))


def replay_matches(results, k=32, start=1500.0, order=None, draws=False) -> list[tuple]:
    """Return rows of (event, player, place, entrant count, rating before, rating after)."""
    ratings = defaultdict(lambda: start)
    history = []
    events = compute_standings(results)
    for event in sorted(events, key=order):
        entrants = events[event]
        before = {player: ratings[player] for player in entrants}
        for a, b in combinations(entrants, 2):
            score = 0.5 if draws and entrants[a] == entrants[b] else 1
            ratings[a], ratings[b] = (
                round(
                    ratings[a] + k * (score - win_probability(ratings[a], ratings[b])),
                    2,
                ),
                round(
                    ratings[b]
                    + k * (1 - score - win_probability(ratings[b], ratings[a])),
                    2,
                ),
            )
        history += [
            (event, p, i, len(entrants), before[p], ratings[p])
            for i, p in enumerate(entrants, 1)
        ]
    return history


def compute_final_ratings(results, **options) -> dict[tuple, float]:
    return {
        player: after for _, player, *_, after in replay_matches(results, **options)
    }


def count_matches(results) -> dict[tuple, int]:
    counts = defaultdict(int)
    for entrants in compute_standings(results).values():
        for player in entrants:
            counts[player] += len(entrants) - 1
    return counts


def build_rating_table(results) -> list[tuple]:
    counts = count_matches(results)
    return [
        (*player, rating, counts[player])
        for player, rating in compute_final_ratings(results).items()
    ]


def replay_periods(results, period_key, draws: bool) -> list[tuple]:
    """Return rows of (period, player, events entered, rating before, rating after)."""
    ratings = defaultdict(lambda: 1500.0)
    rows = []
    events = compute_standings(results)
    for period, period_events in groupby(events, key=period_key):
        rating_deltas = defaultdict(list)
        for entrants in map(events.get, period_events):
            residuals = dict.fromkeys(entrants, 0.0)
            for a, b in combinations(entrants, 2):
                score = 0.5 if draws and entrants[a] == entrants[b] else 1
                residuals[a] += score - win_probability(ratings[a], ratings[b])
                residuals[b] += 1 - score - win_probability(ratings[b], ratings[a])
            for player, total in residuals.items():
                rating_deltas[player].append(32 * total / max(len(entrants) - 1, 1))
        for player, deltas in rating_deltas.items():
            rows.append(
                (
                    period,
                    player,
                    len(deltas),
                    ratings[player],
                    ratings[player] + sum(deltas),
                )
            )
            ratings[player] += sum(deltas)
    return rows


def make_calendar_sort_key(results):
    """Return a key function that sorts events chronologically by their first non-null date."""
    event_dates = {}
    for row in sorted(filter_valid_results(results), key=lambda row: row["result_id"]):
        if row["event_date"] is not None:
            event_dates.setdefault(get_event_key(row), row["event_date"])

    def sort_key(event: tuple) -> tuple:
        text = event_dates.get(event, "").lower()
        numbers = [int(number) for number in re.findall("[0-9]+", text)]
        month_matches = sorted(
            (text.find(name), i) for i, name in enumerate(MONTHS, 1) if name in text
        )
        month = day = 0
        if month_matches:
            month = month_matches[0][1]
            day = (numbers or [0])[0]
        elif re.match(r"[0-9]+\.[0-9]", text):
            day, month = numbers[:2]
        elif re.match("[0-9]+/[0-9]", text):
            month, day = numbers[:2]
        date = (month, day) if 1 <= month <= 12 and 1 <= day <= 31 else (13, 0)
        return *event[:2], date, event[2]

    return sort_key
