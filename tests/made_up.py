"""Synthetic test data: all names, sheets and malformed lines here are fictional."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from formbook.queries import folder

BASE_TIMESTAMP = datetime(2025, 3, 29, 22, 30)

NAMES = [
    "Ada Quill",
    "ADA QUILL",
    "Quill, Ada",
    'Bo "Spin" Lark',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "old\r\nends\r",
    "NA",
    "null",
    "",
    "Žofie",
    "Ｗide",
    "𝒜stral",
    None,
]
INSTITUTIONS = ["ALDER", "Alder", "BIRCH RAIL", "BIRCH RAIL ", "", "Élm", None]
TOURNAMENTS = [
    "Senior National",
    "SENIOR OPEN",
    "National Ranking North",
    "Inter Institutional",
    "Senior Ranking Cup",
    "Île Cup",
    "Ｚ Cup",
    "𝒜 Cup",
    "",
]
DATES = [
    "3-7 Sep",
    "9 to 13 APR, 2018",
    "04.10.2023",
    "12/16/21",
    "16/12/21",
    "Mar 2021",
    "May",
    "0005 jan",
    "99999999999 Feb",
    "1.2 Dec",
    "postponed",
    None,
]
POINTS = [0.0, 10.0, 10.0, 10.0, 16.5, 20.0, 20.0, 48.0, 200.0, -5.0, None]
PLAYER_IDS = [-7, 0, 2**62 + 1, 2**62 + 2, *range(1, 90)]

PLAYER_HEADERS = [
    ["Player ID", "PLAYER ID", "player id", "Reg ID", "Player\nID"],
    ["Name", "Name of\nPlayer", "NAME ", "Player Name"],
    ["State", " INST. ", "State/Inst", "Inst."],
    ["Sl", "", "NA", "Serial", "Old ID"],
]
SCORE_HEADERS = [
    "Senior\nNational",
    " Inter  Institutional ",
    "National\xa0 Ranking North",
    'The "Open" Championship, West',
    "Ranking Points",
    "Best 2 Points",
    "Remarks",
    "",
]
CELLS = [
    *(
        "10",
        "20",
        "48",
        "16.5",
        "+7",
        "-3",
        "007",
        " 30 ",
        "1,200",
        "3.0",
        "12.0.0",
        "10.05",
    ),
    *(
        "",
        "",
        "NA",
        "N/A",
        "nan",
        " NA",
        " ",
        "\xa0",
        "\u2003\t",
        ",",
        ".0",
        "5.",
        "1e3",
        "١٢",
    ),
    *(
        "-",
        "W/O",
        "12d",
        "3=",
        "1234567890",
        'say "hi"',
        "a\r\nb",
        "Ada   Quill",
        "Lark, Bo",
    ),
]


def to_csv(records: list[list[str]], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def result(
    result_id, player, season, tournament, points, total=None, circuit=1, **overrides
) -> dict:
    return {
        "result_id": result_id,
        "circuit_id": circuit,
        "season_year": season,
        "player_id": player,
        "player_name": f"Player {player}",
        "total_seasonal_points": total,
        "tournament_name": tournament,
        "points_earned": points,
        **overrides,
    }


def make_results(*rows: tuple) -> list[dict]:
    """Build results with sequential IDs from (player, season, tournament, points[, total[, circuit]])."""
    return [result(result_id, *row) for result_id, row in enumerate(rows, 1)]


def make_message(
    message_id, player, season, tournament, points, minute, kind="upsert", circuit=1
):
    return {
        "message_id": message_id,
        "circuit_id": circuit,
        "season_year": season,
        "tournament_name": tournament,
        "player_id": player,
        "change_kind": kind,
        "points_earned": points,
        "issued_at": BASE_TIMESTAMP + timedelta(minutes=minute),
        "received_at": BASE_TIMESTAMP + timedelta(minutes=minute + 1),
    }


def make_sheet(sheet_id, file_name, csv_text, day_offset=0, circuit=1) -> dict:
    return {
        "sheet_id": sheet_id,
        "circuit_id": circuit,
        "file_name": file_name,
        "uploaded_at": BASE_TIMESTAMP + timedelta(days=day_offset, microseconds=7),
        "csv_text": csv_text,
    }


def make_simple_sheet_text(points: dict[str, int]) -> str:
    """Build a single-event CSV sheet from points by player ID, which are also used as the totals."""
    headers = [
        "Sl",
        "Player ID",
        "Name",
        "State",
        "National Cup",
        "Total Points",
        "Rank",
    ]
    rows = [
        ["", player, f"Player {player}", "AAA", n, n, ""]
        for player, n in points.items()
    ]
    return to_csv([["", ""], ["", ""], headers, *rows])


def make_edge_case_results(rng: random.Random) -> list[dict]:
    rows = [
        result(
            None,
            rng.choice([None, *PLAYER_IDS[:n_players]]),
            rng.choice([None, 2000, 2018, *range(2020, 2026), 2023, 2024, 2024]),
            rng.choice(TOURNAMENTS),
            rng.choice(POINTS),
            rng.choice([None, 0.0, 40.0, 40.0, 99.5, rng.randrange(300) / 2]),
            circuit,
            player_name=rng.choice(NAMES),
            state_institution=rng.choice(INSTITUTIONS),
            final_rank_position=rng.choice([None, 1, 2, 70]),
            event_location=rng.choice(NAMES),
            event_date=rng.choice(DATES),
        )
        for circuit, n_players, n_rows in [
            (1, 90, 700),
            (2, 12, 90),
            (-3, 60, 60),
            (4, 1, 4),
        ]
        for _ in range(n_rows)
    ]
    rows += rng.choices(rows, k=40)
    rows += make_results(
        (1, 2019, "Closed Circuit Open", 5.0, 5.0, 5),
        (2, 2019, "Closed Circuit Open", 5.0, 5.0, 5),
        (None, None, "Nobody's Cup", None, None, 6),
    )
    rng.shuffle(rows)
    result_ids = rng.sample(range(-50, 5000), len(rows))
    return [{**row, "result_id": result_id} for row, result_id in zip(rows, result_ids)]


def make_edge_case_sheet_text(rng: random.Random) -> str:
    headers = rng.sample([rng.choice(variants) for variants in PLAYER_HEADERS], 4)
    score_headers = [
        *rng.choices(SCORE_HEADERS, k=rng.randrange(7)),
        "Total Points",
        "Position",
    ]
    headers += rng.sample(score_headers, len(score_headers) - (rng.random() < 0.1))
    records = [
        rng.choices(CELLS, k=rng.randrange(1, len(headers) + 2)) for _ in range(2)
    ]
    records.append(headers)
    for _ in range(rng.randrange(14)):
        n_fields = len(headers) + rng.choice([0, 0, 0, 0, 1, -3])
        player_row = rng.choices(CELLS[:12] * 3 + CELLS, k=n_fields)
        records.append(rng.choice([player_row] * 9 + [headers, []]))
    text = to_csv(records[: rng.choice([2, *[None] * 15])], rng.choice(["\n", "\r\n"]))
    return rng.choice([text, text, "\n" + text, text.rstrip("\r\n")])


def make_edge_case_sheets(rng: random.Random) -> list[dict]:
    file_names = [
        "list 2020.csv",
        "list 2024.csv",
        "zone+b%20_2024.csv",
        "2022~rev~2025.csv",
    ] * 3
    file_names += [
        f"_{'ł' * 70}atest.csv",
        "list 2019.csv",
        "list 2024.CSV",
        "list 2020.csv.gz",
    ]
    texts = [
        None,
        "",
        "\r\n\n",
        ",\n,\n,",
        *(make_edge_case_sheet_text(rng) for _ in range(90)),
    ]
    return [
        make_sheet(
            sheet_id,
            rng.choice(file_names),
            text,
            rng.randrange(3),
            rng.randrange(1, 6),
        )
        for sheet_id, text in enumerate(texts)
    ]


def make_edge_case_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        season = rng.choice(["2024", "2023.0", " 2022 ", "Unknown", "", "season_year"])
        return to_csv([[season, *rng.choices(CELLS, k=rng.choice([9] * 8 + [8, 10]))]])[
            :-1
        ]

    texts = [
        None,
        "",
        " ",
        ",,,,,,,,,",
        '2024,1,"Ada,A,1,1,Cup,,,5',
        '2024,1,A,A,1,1,Cup,,,"5""',
    ]
    texts += [make_line() for _ in range(200)]
    return [
        {"line_id": line_id, "circuit_id": rng.randrange(1, 4), "line_text": text}
        for line_id, text in enumerate(texts)
    ]


def make_edge_case_feed(rng: random.Random) -> list[dict]:
    messages = []
    for message_id in range(400):
        message = make_message(
            message_id,
            rng.choice([None, *PLAYER_IDS[:9]]),
            rng.choice([None, 2021, 2024, 2025, 2025, 2025]),
            rng.choice(TOURNAMENTS[:3]),
            rng.choice(POINTS),
            rng.randrange(6) * 45,
            rng.choice(["upsert", "upsert", "delete", "delete", "DELETE"]),
            rng.choice([1, 2, 4, 9]),
        )
        delay = timedelta(
            seconds=rng.choice([-0.5, 3600, 3600.000001, rng.random() * 1e6])
        )
        messages.append({**message, "received_at": message["issued_at"] + delay})
    clock_skew = {"received_at": BASE_TIMESTAMP - timedelta(seconds=0.5)}
    messages.append(make_message(400, 1, 2025, "Cup", 1.0, 0, circuit=10) | clock_skew)
    messages += [
        make_message(
            400 + player,
            player,
            2019,
            "Closed Circuit Open",
            None,
            0,
            "delete",
            circuit=5,
        )
        for player in (1, 2)
    ]
    return rng.sample(messages + messages[:60], len(messages) + 60)


def make_edge_case_estimates(rng: random.Random) -> list[dict]:
    return [
        {
            "estimate_id": estimate_id,
            "circuit_id": rng.choice([1, 1, 2, 9]),
            "player_id": rng.choice([None, *PLAYER_IDS[:25]]),
            "season_year": rng.choice([2001, 2023, 2024, 2026, 2026, 2026, 2026]),
            "scout_code": rng.choice("aAbcdefgh"),
            "estimated_points": rng.choice([None, 12.0, 12.0, 13.0, 40.0]),
            "issued_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(2)),
        }
        for estimate_id in range(1200)
    ]


def make_edge_case_matchups(rng: random.Random) -> list[dict]:
    return [
        {
            "matchup_id": matchup_id,
            "circuit_id": rng.choice([1, 2, -3, 9]),
            "season_year": rng.choice([None, 2000, 2001, 2021, 2024, 2099]),
            "player_a_id": rng.choice([None, *PLAYER_IDS[:8]]),
            "player_b_id": rng.choice([None, 999, *PLAYER_IDS[:8]]),
        }
        for matchup_id in range(200)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables dominated by nulls, ties, duplicates and hard-to-parse strings."""
    rng = random.Random(seed)
    return {
        folder.RESULTS: make_edge_case_results(rng),
        folder.SHEETS: make_edge_case_sheets(rng),
        folder.LINES: make_edge_case_lines(rng),
        folder.FEED: make_edge_case_feed(rng),
        folder.ESTIMATES: make_edge_case_estimates(rng),
        folder.MATCHUPS: make_edge_case_matchups(rng),
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(folder.SCHEMAS[table_name]))


def make_df(spark, rows: list[dict], table_name: str = folder.RESULTS):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), folder.SCHEMAS[table_name]
    )


def write_table(path: Path, rows: list[dict], table_name: str = folder.RESULTS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_raw_files(raw_dir: Path, uploads) -> None:
    """Write each (relative path, text) pair as a file under `raw_dir`."""
    for relative_path, content in uploads:
        (raw_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / relative_path).write_bytes((content or "").encode())


def write_folder(root: Path, tables: dict[str, list[dict]]) -> str:
    """Write a data directory with one Parquet file per table; omitted tables are written empty."""
    for table_name in folder.SCHEMAS:
        write_table(
            root / f"{table_name}.parquet", tables.get(table_name, []), table_name
        )
    return str(root)
