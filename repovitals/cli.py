"""Build features from repository exports, train models on them, and report on both."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from repovitals.features.names import ALL_FEATURES, MODEL_FEATURES
from repovitals.features.repos import load_repos, filter_test_split, filter_train_split
from repovitals.functions.times import Recency
from repovitals.model import boosting
from repovitals.model.ensemble import Ensemble
from repovitals.model.folds import Folds
from repovitals.model.proposals import Guidance
from repovitals.model.search import TRIALS, Halving
from repovitals.model.search import tune as run_search
from repovitals.plans import diagnosis, feature_build, ingest, publishing, training
from repovitals.plans.backtest import backtest as run_backtest
from repovitals.plans.deliveries import IncrementalCommitFeatures
from repovitals.plans.stages import Stages
from repovitals.queries import evaluation, features, history, profiling, tables
from repovitals.queries import training as training_queries
from repovitals.session import get_session
from repovitals.sources.inputs import FORMATS, Inputs
from repovitals.sources.keyed_table import NUM_BUCKETS
from repovitals.sources.published import PublishedTable
from repovitals.sources.storage import store
from repovitals.streaming.commits import CommitAggregates, CommitIngest, DailyCommits
from repovitals.streaming.feeds import read_file_stream
from repovitals.streaming.scoring import RepoScores
from repovitals.streaming.trackers import TrackerFeatures

QUERIES = {
    name: function
    for module in (tables, features, profiling, history, evaluation, training_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
LOADERS = {
    "repos": ingest.load_repo_lists,
    "metadata": ingest.attach_repo_metadata,
    "commits": ingest.load_commit_log,
    "issues": ingest.load_issue_log,
    "files": ingest.decode_file_lists,
    "stars": ingest.decode_star_lists,
    "samples": ingest.sample_commits,
}
STREAMS = ("ingest", "commits", "daily", "trackers", "scores")


def run(spark: SparkSession, args: Namespace) -> None:
    """Go from the exports to a submission, skipping the stages that are up to date."""
    settings = _boosting_from_args(
        args, boosting.QUICK_CONFIG if args.quick else boosting.FULL_CONFIG
    )
    places = _inputs_from_args(spark, args), args.work, args.output
    training.run_pipeline(
        *places,
        settings,
        _folds_from_args(args),
        _recency_from_args(args),
        args.single_file,
        args.features,
    )


def starter(spark: SparkSession, args: Namespace) -> None:
    """Write a submission from star and file counts alone."""
    settings = _boosting_from_args(args, boosting.STARTER_CONFIG)
    training.train_starter_baseline(
        _inputs_from_args(spark, args),
        args.output,
        settings,
        _folds_from_args(args),
        single_file=args.single_file,
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the exports, store the report and show the checks that some rows fail."""
    report = feature_build.validate_inputs(_inputs_from_args(spark, args), args.output)
    return report.filter("n_failed > 0").orderBy(report.columns)


def load(spark: SparkSession, args: Namespace) -> None:
    """Store an export as a typed Parquet table, setting damaged input aside."""
    inputs = _inputs_from_args(spark, args)
    if args.part_bytes is None and not (args.tolerant or args.appended):
        LOADERS[args.what](inputs, args.output)
    else:
        loader = ingest.load_appended if args.appended else ingest.load_log_file
        path = inputs.paths.get(args.what, "")
        loader(spark, args.what, path, args.output, args.part_bytes, args.tolerant)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the feature table, reusing the stages that are finished and up to date."""
    feature_build.build_in_stages(
        _inputs_from_args(spark, args),
        Stages(spark, args.work),
        _recency_from_args(args),
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a built feature table up to date, and store and show the values that changed."""
    stages = Stages(spark, args.work)
    return feature_build.refresh_features(
        _inputs_from_args(spark, args), stages, _recency_from_args(args)
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the features, and the scores of saved models, as the next version of a table."""
    inputs = _inputs_from_args(spark, args)
    table = PublishedTable(spark, args.output, args.name)
    if args.models:
        publishing.publish_scores(
            inputs, args.models, table, _recency_from_args(args), args.work
        )
    else:
        publishing.publish_features(inputs, table, _recency_from_args(args), args.work)


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Give the readers of a published table the rows of an earlier version again."""
    PublishedTable(spark, args.output, args.name).roll_back(args.version)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the stored test features with the saved models, without training."""
    ensemble = _load_models(spark, args)
    scores = ensemble.predict(filter_test_split(_load_features(spark, args)))
    store(
        scores.select("repo_id", *ensemble.member_columns, "pred"),
        args.output,
        "test_scores",
    )


def diagnose(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store reports on the saved models of a finished run, and show their metrics."""
    report = diagnosis.diagnose(spark, args.work, args.output)
    return report.filter("report = 'metric'").select("item", "value").orderBy("item")


def backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast on past dates who keeps committing, and show how well that would have gone."""
    inputs = _inputs_from_args(spark, args)
    settings = _boosting_from_args(
        args, boosting.QUICK_CONFIG if args.quick else boosting.FULL_CONFIG
    )
    sources = load_repos(inputs), inputs.log("commits")
    return run_backtest(*sources, args.dates, args.output, settings).report.orderBy(
        "as_of"
    )


def tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search boosting settings on the stored features, or resume a search, and show the best."""
    base = _boosting_from_args(
        args, boosting.QUICK_CONFIG if args.quick else boosting.FULL_CONFIG
    )
    train = filter_train_split(_load_features(spark, args))
    folder = f"{args.work}/{training.TRIAL_LOG}"
    searched = args.trials, base, args.features, _folds_from_args(args)
    strategy = {"halving": _halving_from_args(args), "guidance": args.guided}
    trials = run_search(train, *searched, folder=folder, **strategy)
    return store(trials, args.output, training.TRIAL_TABLE).filter("is_best")


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Go from the exports through a search to a submission; a stop loses no finished trial."""
    base = _boosting_from_args(
        args, boosting.QUICK_CONFIG if args.quick else boosting.FULL_CONFIG
    )
    places = _inputs_from_args(spark, args), args.work, args.output
    searched = args.trials, base, _folds_from_args(args), _recency_from_args(args)
    _, trials = training.run_search_pipeline(
        *places,
        *searched,
        args.single_file,
        args.features,
        _halving_from_args(args),
        args.guided,
    )
    return trials.filter("is_best")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the commits of one numbered delivery into stored commit features."""
    ledger = IncrementalCommitFeatures(
        spark, args.output, _recency_from_args(args), args.buckets
    )
    merged = ledger.merge(_inputs_from_args(spark, args).log("commits"), args.batch)
    print(f"batch {args.batch} {'is merged' if merged else 'had been merged before'}")


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current as files arrive in the folders of the exports."""
    inputs = _inputs_from_args(spark, args)
    place = (spark, args.output, args.interval)

    def feed(table: str) -> DataFrame:
        return read_file_stream(spark, table, inputs.paths[table])

    if args.job == "ingest":
        job = CommitIngest(*place)
        sources = (feed("commits"), load_repos(inputs))
    elif args.job == "commits":
        job = CommitAggregates(*place)
        sources = (feed("commits"), _recency_from_args(args), args.buckets)
    elif args.job == "daily":
        job = DailyCommits(*place)
        sources = (feed("commits"),)
    elif args.job == "trackers":
        job = TrackerFeatures(*place)
        sources = (feed("issues"), feed("pulls"))
    elif args.work:
        stored = _load_features(spark, args), _load_models(spark, args)
        job = RepoScores(*place)
        sources = (feed("test_repos"), *stored)
    else:
        raise SystemExit("error: scoring needs the --work folder of an earlier run")
    job.start(*sources).awaitTermination()
    return job.table()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on Parquet exports, or a model report on a finished run."""
    if args.input:
        result = QUERIES[args.name](spark, args.input)
    elif args.name in diagnosis.REPORTS:
        result = getattr(diagnosis.SavedRun(spark, args.work), args.name)()
    else:
        raise ValueError(
            f"--work serves only the queries {', '.join(diagnosis.REPORTS)}"
        )
    return store(result, args.output, args.name) if args.output else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command line."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, function in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("repovitals").setLevel(logging.INFO)
    try:
        result = args.command(
            get_session(args.master, _parse_key_value_pairs(args.conf)), args
        )
    except (ValueError, FileNotFoundError, FileExistsError) as problem:
        raise SystemExit(f"error: {problem}") from problem
    if result is not None:
        result.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="repovitals", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print"
    )
    commands = parser.add_subparsers(required=True)

    def command(
        function: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        text = inspect.getdoc(function)
        options = commands.add_parser(function.__name__, help=text, description=text)
        options.set_defaults(command=function)
        for add_options in groups:
            add_options(options)
        return options

    places = _input_options, _work, _output, _single_file, _recency_options
    fitting = _model_options, _quick, _fold_options, _features
    command(run, *places, *fitting)
    command(search, *places, *fitting, _trials)
    command(tune, _work, _output, *fitting, _trials)
    command(
        starter, _input_options, _output, _model_options, _fold_options, _single_file
    )
    command(validate, _input_options, _output)
    command(build, _input_options, _work, _recency_options)
    command(refresh, _input_options, _work, _recency_options)
    command(score, _work, _output)
    command(diagnose, _work, _output)

    options = command(backtest, _input_options, _output, _model_options, _quick)
    options.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        default=history.QUARTER_START_DATES,
    )

    options = command(load, _input_options, _output)
    options.add_argument("what", choices=LOADERS)
    options.add_argument(
        "--part-bytes",
        type=int,
        help="read a log's one CSV file in such parts and keep positions",
    )
    options.add_argument(
        "--tolerant",
        action="store_true",
        help="quarantine that file's malformed records and go on",
    )
    options.add_argument(
        "--appended",
        action="store_true",
        help="load only what that file has gained since last time",
    )

    options = command(publish, _input_options, _output, _recency_options, _catalog_name)
    options.add_argument("--models", help="folder of saved models, such as WORK/models")
    options.add_argument(
        "--work", help="folder for stages, so that unchanged exports are not read"
    )
    command(rollback, _output, _catalog_name).add_argument("version", type=int)

    options = command(merge, _input_options, _output, _recency_options, _buckets)
    options.add_argument(
        "--batch", type=int, required=True, help="the delivery's number"
    )

    options = command(stream, _input_options, _output, _recency_options, _buckets)
    options.add_argument("job", choices=STREAMS)
    options.add_argument(
        "--interval", help="such as '5 minutes'; by default, catch up and stop"
    )
    options.add_argument(
        "--work", help="for scores: the folder with features and models"
    )

    options = command(query)
    options.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder of Parquet exports")
    source.add_argument(
        "--work", help="folder of a finished run, whose saved models are used"
    )
    options.add_argument("--output", help="folder in which to store the whole result")

    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _input_options(options: ArgumentParser) -> None:
    options.add_argument("--input", required=True, help="folder with the exports")
    options.add_argument("--format", choices=FORMATS, default="parquet")
    options.add_argument(
        "--logs", help="output folder of 'load commits' and 'load issues'"
    )
    options.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read a table elsewhere",
    )


def _work(options: ArgumentParser) -> None:
    options.add_argument("--work", required=True, help="folder for features and models")


def _output(options: ArgumentParser) -> None:
    options.add_argument("--output", required=True, help="folder for the results")


def _single_file(options: ArgumentParser) -> None:
    options.add_argument(
        "--single-file", action="store_true", help="write one submission file"
    )


def _recency_options(options: ArgumentParser) -> None:
    options.add_argument("--as-of", type=date.fromisoformat, default=Recency.as_of)
    options.add_argument("--recent-days", type=int, default=Recency.days)


def _buckets(options: ArgumentParser) -> None:
    options.add_argument(
        "--buckets",
        type=int,
        default=NUM_BUCKETS,
        help="parts into which new commit features are cut",
    )


def _quick(options: ArgumentParser) -> None:
    options.add_argument(
        "--quick", action="store_true", help="10 rounds at a rate of 0.1"
    )


def _fold_options(options: ArgumentParser) -> None:
    options.add_argument("--folds", type=int, default=Folds.count)
    options.add_argument("--fold-seed", type=int, default=Folds.seed)


def _features(options: ArgumentParser) -> None:
    options.add_argument(
        "--features",
        nargs="+",
        choices=ALL_FEATURES,
        default=MODEL_FEATURES,
        metavar="NAME",
    )


def _trials(options: ArgumentParser) -> None:
    options.add_argument("--trials", type=int, default=TRIALS)
    options.add_argument(
        "--rungs",
        type=int,
        help="start all trials short, and lengthen the best in so many steps",
    )
    options.add_argument(
        "--factor",
        type=int,
        default=Halving.factor,
        help="one trial in so many climbs a rung",
    )
    options.add_argument(
        "--guided",
        action="store_const",
        const=Guidance(),
        help="draw later trials near the best earlier ones",
    )


def _catalog_name(options: ArgumentParser) -> None:
    options.add_argument(
        "--name", help="a view in the catalog that shows the latest version"
    )


def _model_options(options: ArgumentParser) -> None:
    for name, kind in get_type_hints(boosting.Boosting).items():
        options.add_argument(
            "--" + name.replace("_", "-"), type=(*get_args(kind), kind)[0]
        )


def _parse_key_value_pairs(options: Sequence[str]) -> dict[str, str]:
    return {
        name: value for name, _, value in (option.partition("=") for option in options)
    }


def _inputs_from_args(spark: SparkSession, args: Namespace) -> Inputs:
    logs = ingest.get_loaded_log_paths(args.logs) if args.logs else {}
    return Inputs(
        spark, args.input, args.format, logs | _parse_key_value_pairs(args.table)
    )


def _recency_from_args(args: Namespace) -> Recency:
    return Recency(args.as_of, args.recent_days)


def _folds_from_args(args: Namespace) -> Folds:
    return Folds(args.folds, args.fold_seed)


def _halving_from_args(args: Namespace) -> Halving | None:
    return None if args.rungs is None else Halving(args.rungs, args.factor)


def _boosting_from_args(
    args: Namespace, preset: boosting.Boosting
) -> boosting.Boosting:
    given = {setting.name: getattr(args, setting.name) for setting in fields(preset)}
    return replace(
        preset, **{name: value for name, value in given.items() if value is not None}
    )


def _load_features(spark: SparkSession, args: Namespace) -> DataFrame:
    return Stages(spark, args.work).stored(feature_build.FEATURES_TABLE)


def _load_models(spark: SparkSession, args: Namespace) -> Ensemble:
    return Ensemble.load(spark, f"{args.work}/{training.MODELS}")
