"""CLI with one subcommand per job. Paths are positional arguments and settings are options."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from formbook.errors import FormbookError
from formbook.operators.header_rules import (
    RANKING_EVENTS_DIALECT,
    STANDARD_DIALECT,
    SheetDialect,
)
from formbook.plans import careers, features, forecasts, ingest, runs, upkeep
from formbook.queries.catalog import ANALYSES, run_analysis
from formbook.session import start_session
from formbook.streaming import feed, players, ratings, sheets

Job = Callable[..., DataFrame]

JOBS: Sequence[Job] = (
    runs.run_scouting,
    runs.run_sheets_to_features,
    runs.run_sheets_to_scouting,
    ingest.ingest_sheets,
    ingest.validate_sheets,
    ingest.extract_season_totals,
    ingest.trace_most_improved,
    ingest.load_lines,
    ingest.link_results,
    ingest.export_results,
    ingest.consolidate_sources,
    upkeep.load_uploads,
    upkeep.merge_corrections,
    upkeep.advance_ratings,
    upkeep.count_active_players,
    features.build_profiles,
    features.build_feature_matrix,
    features.build_lag_table,
    features.build_archetype_report,
    features.map_players,
    features.sweep_cluster_counts,
    forecasts.build_scouting_report,
    forecasts.build_ensemble_rank_history,
    forecasts.build_heatmap_data,
    forecasts.explain_forecast,
    forecasts.compare_institution_model,
    forecasts.train_forecast_model,
    forecasts.forecast_next_seasons,
    forecasts.backtest_forecast,
    forecasts.build_consensus,
    forecasts.build_consensus_movement,
    forecasts.build_rank_history,
    careers.rate_players,
    careers.build_longevity_report,
    careers.fit_dropout_hazards,
    careers.fit_institution_hazards,
    careers.backtest_dropout_risk,
    sheets.follow_sheets,
    players.follow_player_form,
    players.follow_career_spans,
    feed.follow_standings,
    feed.follow_feed_activity,
    ratings.follow_ratings,
    ratings.serve_odds,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formbook").setLevel(logging.INFO)
    try:
        job_args = [
            _resolve_argument(param, args) for param in _get_job_parameters(args.job)
        ]
        args.job(start_session(), *job_args).show(args.show)
    except FormbookError as error:
        print(f"formbook: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the subcommands from the job signatures so that the two stay in sync."""
    parser = argparse.ArgumentParser(
        prog="formbook", description="Scouting analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(job: Job) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "--show", type=int, default=10, help="rows to print (default 10)"
        )
        return command

    for job in JOBS:
        command = add_command(job)
        for param in _get_job_parameters(job):
            _add_parameter(command, param.name, param.default)

    command = add_command(run_analysis)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in ANALYSES.items()
    )
    command.add_argument(
        "analysis", choices=ANALYSES, metavar="analysis", help="listed below"
    )
    command.add_argument("data_dir")
    command.add_argument("output_folder")
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    command: argparse.ArgumentParser, name: str, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    opts = {"default": default, "help": "default %(default)s"}
    if default is inspect.Parameter.empty:
        command.add_argument(name)
    elif isinstance(default, SheetDialect):
        command.set_defaults(**{name: default})
        keywords_by_role = {rule.role: rule.keywords for rule in default.rules}
        command.add_argument(
            flag.replace("dialect", "header-words"),
            dest=f"{name}_words",
            type=json.loads,
            default={},
            metavar="JSON",
            help=f"other keywords for any of {json.dumps(keywords_by_role)}",
        )
        if default is STANDARD_DIALECT:
            flag_opts = {
                "dest": name,
                "action": "store_const",
                "const": RANKING_EVENTS_DIALECT,
            }
            command.add_argument(
                "--ranking-events", help="keep ranking tournaments", **flag_opts
            )
    elif dataclasses.is_dataclass(default):
        for field, value in vars(default).items():
            _add_parameter(command, field, value)
    elif isinstance(default, bool):
        command.add_argument(flag, action=argparse.BooleanOptionalAction, **opts)
    elif isinstance(default, Mapping):
        command.add_argument(flag, type=json.loads, metavar="JSON", **opts)
    elif isinstance(default, tuple):
        command.add_argument(flag, type=int, nargs="+", **opts)
    else:
        command.add_argument(
            flag, type=int if default is None else type(default), **opts
        )


def _resolve_argument(param: inspect.Parameter, args: argparse.Namespace) -> object:
    if isinstance(param.default, SheetDialect):
        return getattr(args, param.name).reworded(getattr(args, f"{param.name}_words"))
    if param.name in args:
        return getattr(args, param.name)
    overrides = {field: getattr(args, field) for field in vars(param.default)}
    return dataclasses.replace(param.default, **overrides)
