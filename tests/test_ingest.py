"""End-to-end tests for the ingest jobs. All sheets and players here are fictional."""

import csv

import pytest

from formbook.errors import OutputConflictError
from formbook.operators import sheets
from formbook.operators.header_rules import RANKING_EVENTS_DIALECT
from formbook.plans import ingest
from formbook.queries import folder, intake_sql
from formbook.sources.sheet_folder import read_sheet_folder, build_upload_path
from formbook.sources.tables import read_results
from tests.compare import assert_matches_sql, assert_same_rows, read_rows
from tests.made_up import (
    make_df,
    result,
    make_sheet,
    make_simple_sheet_text,
    write_raw_files,
    write_table,
)

WIDE_SHEET = """\
,,,,Alder,Birch,Cedar,,,
,,,,5-9 Jan,2-6 Mar,1-4 Aug,,,
Sl,Player ID,Name,State/Inst,"Senior
National",Inter Institutional,National Ranking North,Best 2 Points,Total Points,Position
1,101,"  Ada   Quill ",AAA,90,45,60,150,"1,195",1
2,102.0,Bo Lark,BBB,45,-,30,75,75,2=
3,103,Cy Fenn,,,0,20,20,20,3
4,104,,AAA,10,10,10,20,30,4
"""


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "final + ranking 2024.csv").write_text(WIDE_SHEET)
    (raw_dir / "broken 2023.csv").write_text(WIDE_SHEET.replace("Total Points", "Sum"))
    (raw_dir / "notes.txt").write_text("not a sheet")
    return raw_dir


def test_ingests_flat_directory_and_reports_rejected_sheets(spark, raw, output):
    senior = ("Senior National", "Alder", "5-9 Jan")
    inter = ("Inter Institutional", "Birch", "2-6 Mar")
    ada = ("101", "Ada Quill", "AAA", 1195.0, 1)
    bo = ("102", "Bo Lark", "BBB", 75.0, None)
    expected = [
        (3, 4, 0, 2024, *ada, *senior, 90.0),
        (3, 5, 0, 2024, *ada, *inter, 45.0),
        (4, 4, 0, 2024, *bo, *senior, 45.0),
        (4, 5, 0, 2024, *bo, *inter, 0.0),
        (5, 5, 0, 2024, "103", "Cy Fenn", None, 20.0, 3, *inter, 0.0),
    ]
    assert_same_rows(
        ingest.ingest_sheets(spark, str(raw), str(output)).drop("sheet_id"), expected
    )
    assert (output / "results" / "season_year=2024").is_dir()
    rejected_df = spark.read.parquet(f"{output}/rejected_sheets").drop(
        "sheet_id", "circuit_id"
    )
    assert_same_rows(
        rejected_df,
        [("broken 2023.csv", "missing_role", "total"), ("notes.txt", "not_csv", None)],
    )


def test_loads_hidden_files_and_quarantines_empty_files(spark, raw, output):
    hidden_paths = [
        "_x 2024.csv",
        ".y %41#? 2024.csv",
        "_zone/a 2024.csv",
        "_k=1 2024.csv",
        "_metadata/b 2024.csv",
    ]
    write_raw_files(
        raw,
        [(path, make_simple_sheet_text({path: 1})) for path in hidden_paths]
        + [("empty 2022.csv", "")],
    )
    results_df = ingest.ingest_sheets(spark, str(raw), str(output))
    assert_same_rows(
        results_df.filter("points_earned = 1").select("player_id"),
        [(p,) for p in hidden_paths],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/file_log").drop("sheet_id", "circuit_id"),
        [
            *(
                (path.split("/")[-1], "loaded", None)
                for path in [*hidden_paths, "final + ranking 2024.csv"]
            ),
            ("empty 2022.csv", "quarantined", "too_short"),
            ("broken 2023.csv", "quarantined", "missing_role: total"),
            ("notes.txt", "not_csv", None),
        ],
    )


def test_reads_circuit_id_from_partition_directory(spark, raw):
    (raw / "circuit_id=7").mkdir()
    (raw / "circuit_id=7" / "notes.txt").write_text("not a sheet either")
    notes_df = read_sheet_folder(spark, str(raw)).filter("file_name = 'notes.txt'")
    assert_same_rows(notes_df.select("circuit_id"), [(0,), (7,)])


def test_rerun_overwrites_table_and_preserves_unrelated_files(spark, raw, output):
    assert (
        ingest.ingest_sheets(
            spark, str(raw), str(output), RANKING_EVENTS_DIALECT
        ).count()
        == 8
    )
    (output / "unrelated.txt").write_text("keep")
    assert ingest.ingest_sheets(spark, str(raw), str(output)).count() == 5
    assert (output / "unrelated.txt").read_text() == "keep"


def test_refuses_to_overwrite_unowned_directory(spark, raw, output):
    (output / "results").mkdir(parents=True)
    (output / "results" / "precious.txt").write_text("keep")
    with pytest.raises(OutputConflictError):
        ingest.ingest_sheets(spark, str(raw), str(output))
    assert (output / "results" / "precious.txt").read_text() == "keep"


def test_large_sheet_is_not_truncated(spark):
    upload = make_sheet(
        1, "2024.csv", make_simple_sheet_text({str(n): n for n in range(100_000)})
    )
    results_df = sheets.unpivot_results(
        sheets.parse(make_df(spark, [upload], folder.SHEETS))
    )
    assert results_df.selectExpr("count(*)", "max(points_earned)").first() == (
        100_000,
        99_999,
    )


def test_uploads_round_trip_through_files(spark, data_dir, tmp_path, output):
    uploads_df = folder.load(spark, data_dir, folder.SHEETS).fillna("", "csv_text")
    raw_dir = tmp_path / "raw"
    write_raw_files(
        raw_dir, uploads_df.select(build_upload_path(), "csv_text").collect()
    )
    assert_same_rows(read_sheet_folder(spark, str(raw_dir)), uploads_df)
    results_df = ingest.ingest_sheets(spark, str(raw_dir), str(output))
    assert_matches_sql(results_df, data_dir, intake_sql.SHEET_RESULTS)


def test_unpivot_parses_each_sheet_once_without_shuffle(spark, sample_dir, capsys):
    sheets.unpivot_results(
        sheets.parse(folder.load(spark, sample_dir, folder.SHEETS))
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("coalesce(csv_text") == 1


def test_traces_most_improved_player_across_missing_seasons(spark, tmp_path, output):
    uploads = [
        make_sheet(
            1, "2020.csv", make_simple_sheet_text({"9": 10, "10": 20, "11": 90})
        ),
        make_sheet(2, "2021.csv", "too short"),
        make_sheet(3, "2022.csv", make_simple_sheet_text({"10": 5})),
        make_sheet(
            4,
            "2024.csv",
            make_simple_sheet_text({"9": 60, "10.0": 70, "11": 95, "12": 500}),
        ),
    ]
    uploads_path = write_table(tmp_path / "uploads.parquet", uploads, folder.SHEETS)
    history_df = ingest.trace_most_improved(spark, uploads_path, str(output))
    assert_same_rows(
        history_df.select(
            "player_id", "growth", "season_year", "points", "points_change"
        ),
        [
            ("10", 50, 2020, 20, None),
            ("10", 50, 2022, 5, -15),
            ("10", 50, 2024, 70, 65),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/missing_seasons"), [(1, 2021), (1, 2023)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/sheets_without_totals"),
        [(2, 1, "2021.csv", "too_short", "id,name,total")],
    )


def test_every_line_is_loaded_skipped_or_quarantined(spark, awkward_dir, output):
    loaded_df = ingest.load_lines(
        spark, folder.path(awkward_dir, folder.LINES), str(output)
    )
    counts = dict(spark.read.parquet(f"{output}/line_counts").collect())
    reasons = [
        row.reason for row in spark.read.parquet(f"{output}/malformed_lines").collect()
    ]
    assert sum(counts.values()) == len(read_rows(awkward_dir, folder.LINES))
    assert (counts["loaded"], counts["quarantined"]) == (
        loaded_df.count(),
        len(reasons),
    )
    assert set(reasons) == {"unclosed_quote", "too_few_fields", "too_many_fields"}


def test_links_results_only_on_unique_name_match(spark, tmp_path, output):
    known_players = [(1, "Ale Vorn"), (1, "VORN Ale"), (2, "Bo Lark"), (3, "Lark Bo")]
    unlinked_names = [
        "Vorn,\u00a0ale",
        "bo lark",
        "Alé Vorn",
        "Ale Ale Vorn",
        " , ",
        None,
    ]
    players = known_players + [(None, name) for name in unlinked_names]
    rows = [
        result(result_id, player, None, "Open", 1.0, player_name=name)
        for result_id, (player, name) in enumerate(players)
    ]
    links_df = ingest.link_results(
        spark, write_table(tmp_path / "in.parquet", rows), str(output)
    )
    expected_statuses = [
        (4, "linked"),
        (5, "ambiguous"),
        (6, "unknown"),
        (7, "unknown"),
        (8, "no_name"),
        (9, "no_name"),
    ]
    assert_same_rows(links_df.select("result_id", "link_status"), expected_statuses)
    unlinked_df = spark.read.parquet(f"{output}/unlinked_results")
    assert_same_rows(
        unlinked_df.select("result_id", "link_status"), expected_statuses[1:]
    )
    rows[4]["player_id"] = 1
    assert_same_rows(
        spark.read.parquet(f"{output}/linked_results"), make_df(spark, rows)
    )


def test_export_is_standard_csv_and_readable_as_job_input(spark, awkward_dir, output):
    ingest.export_results(spark, folder.path(awkward_dir, folder.RESULTS), str(output))
    names = {}
    for path in output.glob("results_csv/season_year=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            names |= {
                int(row["result_id"]): row["player_name"]
                for row in csv.DictReader(file)
            }
    assert names == {
        row["result_id"]: row["player_name"] or "" for row in read_rows(awkward_dir)
    }
    exported_df = read_results(spark, f"{output}/results_csv")
    assert_matches_sql(exported_df, awkward_dir, intake_sql.EXPORTED_RESULTS)
