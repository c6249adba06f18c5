"""Command-line interface for the main jobs: ``python -m staygrade <command> --help``."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from staygrade.listings import RATING, SEED, TEST_SHARE, VERSION
from staygrade.plans import (
    end_to_end,
    linear_training,
    preparation,
    scoring,
    tuning,
    wide_training,
)
from staygrade.plans.featurizer import PreparationOptions
from staygrade.session import build_session
from staygrade.sources import editions
from staygrade.sources.datasets import version_path
from staygrade.sources.exports import salvage_exports
from staygrade.sources.run_log import RunLog
from staygrade.sources.tables import load_table
from staygrade.streaming.ingest import ingest_exports

_SCALAR_OPTIONS = [
    option for option in fields(PreparationOptions) if option.type in (bool, int, float)
]


def _cmd_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, encode and split raw listings, and publish them as a dataset version."""
    job_args = args.data_dir, args.version, _build_options(args), args.format
    if args.exports:
        prepared = preparation.prepare_exports(spark, args.exports, *job_args)
    else:
        prepared = preparation.prepare_cities(spark, dict(args.city), *job_args)
    edition = editions.require_latest(spark, version_path(args.data_dir, args.version))
    print(
        f"published {args.version} with {len(prepared.features)} features at {edition.folder}"
    )
    preparation.read_published_shapes(spark, args.data_dir, args.version).show()


def _cmd_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save the linear model for a dataset version."""
    dirs = args.data_dir, args.model_dir, args.results_dir
    results = linear_training.train_linear(
        spark, *dirs, args.version, _create_run_log(spark, args)
    )
    results.read("metrics").show()


def _cmd_train_wide(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare raw listings and train the linear model with an indicator for every amenity."""
    job_args = args.model_dir, args.results_dir, args.version, _build_options(args)
    wide_training.train_wide(spark, dict(args.city), *job_args).read("metrics").show()


def _cmd_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a hyperparameter search for the boosted model on a dataset version."""
    dirs = args.data_dir, args.model_dir, args.results_dir
    results = tuning.tune(
        spark,
        *dirs,
        args.version,
        _build_search_config(args),
        _create_run_log(spark, args),
    )
    results.read("trials").orderBy("rank").show(args.trials, truncate=False)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run preparation and training end to end, skipping completed stages."""
    job_args = dict(args.city), args.folder, args.version, _build_options(args)
    if args.model == "linear":
        end_to_end.raw_to_linear(spark, *job_args).results.read("metrics").show()
    else:
        results = end_to_end.raw_to_tuned(
            spark, *job_args, _build_search_config(args)
        ).results
        results.read("trials").orderBy("rank").show(args.trials, truncate=False)


def _cmd_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the ratings of raw listings with a saved model."""
    listings_df = load_table(spark, args.listings)
    if args.city:
        listings_df = listings_df.withColumn("city", lit(args.city))
    edition = scoring.score_listings(
        listings_df, args.model, args.output_dir, args.keep
    )
    print(edition.path("predictions"))


def _cmd_regress(spark: SparkSession, args: argparse.Namespace) -> None:
    """Regress a label on the numeric columns of one table with a unique id."""
    df = load_table(spark, args.table, declared={})
    regression = linear_training.regress_table(
        df, args.label, args.test_share, args.seed
    )
    print(json.dumps(linear_training.regression_report(df, regression), indent=2))


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest CSV exports added to the landing directory since the last run."""
    ingest_exports(
        spark, args.landing, args.output_dir, every=args.every
    ).awaitTermination()


def _cmd_salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover records from malformed CSV exports and record the status of every line."""
    edition = salvage_exports(spark, args.exports, args.output_dir)
    print(edition.folder)
    edition.read("lines").groupBy("status").count().show()


def _cmd_editions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories of an output's current and superseded editions."""
    print("current", editions.require_latest(spark, args.output).folder)
    for folder in editions.list_superseded(spark, args.output):
        print("superseded", folder)


def _create_run_log(spark: SparkSession, args: argparse.Namespace) -> RunLog | None:
    return RunLog(spark, args.log_dir) if args.log_dir else None


def _build_options(args: argparse.Namespace) -> PreparationOptions:
    scalar_options = {
        option.name: getattr(args, option.name) for option in _SCALAR_OPTIONS
    }
    return PreparationOptions(**scalar_options, date_layouts=dict(args.date_layout))


def _build_search_config(args: argparse.Namespace) -> tuning.Search:
    initial_trials = tuning.GUIDED_SEARCH.first_wave if args.guided else None
    return tuning.Search(trials=args.trials, first_wave=initial_trials, seed=args.seed)


def _add_preparation_options(parser: argparse.ArgumentParser) -> None:
    layout_kwargs = {
        "metavar": ("COLUMN", "LAYOUT"),
        "help": "like: host_since dd/MM/yyyy",
    }
    parser.add_argument(
        "--date-layout", nargs=2, action="append", default=[], **layout_kwargs
    )
    for option in _SCALAR_OPTIONS:
        bool_kwargs = {"action": argparse.BooleanOptionalAction}
        kwargs = bool_kwargs if option.type is bool else {"type": option.type}
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag, default=option.default, help="default: %(default)s", **kwargs
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staygrade", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        return subparser

    prepare = add_command("prepare", _cmd_prepare, "--data-dir")
    train = add_command(
        "train", _cmd_train, "--data-dir", "--model-dir", "--results-dir"
    )
    wide = add_command("train-wide", _cmd_train_wide, "--model-dir", "--results-dir")
    tune = add_command("tune", _cmd_tune, "--data-dir", "--model-dir", "--results-dir")
    run = add_command("run", _cmd_run, "--folder")
    score = add_command("score", _cmd_score, "--listings", "--model", "--output-dir")
    regress = add_command("regress", _cmd_regress, "--table")
    ingest = add_command("ingest", _cmd_ingest, "--landing", "--output-dir")
    add_command("salvage", _cmd_salvage, "--exports", "--output-dir")
    add_command("editions", _cmd_editions, "--output")

    city_kwargs = {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "PATH"),
        "help": "CSV or .parquet",
    }
    inputs = prepare.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--city", **city_kwargs)
    inputs.add_argument(
        "--exports", metavar="PATH", help="folder of city=<name>/<file id>.csv"
    )
    prepare.add_argument("--format", choices=("csv", "parquet", "plain"), default="csv")
    for subparser in (wide, run):
        subparser.add_argument("--city", required=True, **city_kwargs)
    run.add_argument("--model", choices=("linear", "boosted"), default="linear")
    score.add_argument(
        "--city", metavar="NAME", help="for listings without a city column"
    )
    score.add_argument("--keep", nargs="+", default=["listing_id"], metavar="COLUMN")
    regress.add_argument("--label", default=RATING)
    regress.add_argument("--test-share", type=float, default=TEST_SHARE)
    ingest.add_argument(
        "--every", metavar="INTERVAL", help="keep watching, like '1 minute'"
    )
    for subparser in (prepare, wide, run):
        _add_preparation_options(subparser)
    for subparser in (prepare, train, wide, tune, run):
        subparser.add_argument("--version", default=VERSION)
    for subparser in (train, tune):
        subparser.add_argument(
            "--log-dir", metavar="PATH", help="log runs, rounds and predictions here"
        )
    for subparser in (tune, run):
        subparser.add_argument("--trials", type=int, default=tuning.Search().trials)
        subparser.add_argument(
            "--guided", action="store_true", help="learn from earlier trials"
        )
    for subparser in (tune, regress):
        subparser.add_argument("--seed", type=int, default=SEED)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(build_session(), args)
