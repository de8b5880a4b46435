"""Run one of the library's jobs on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from reelsift.defaults import METHODS
from reelsift.models.experiments import Experiment
from reelsift.models.training import DEFAULT_TRAINING, TrainingSettings
from reelsift.plans import (
    baseline,
    batch_run,
    candidates,
    content,
    describe,
    evaluate,
    ingest,
    periodic,
    prepare,
    recommend,
    refresh,
    serve,
    studies,
    tasks,
    train,
)
from reelsift.session import build_session
from reelsift.streaming import jobs as streams

_JOB_MODULES = (
    batch_run,
    ingest,
    prepare,
    describe,
    content,
    recommend,
    serve,
    candidates,
    evaluate,
    baseline,
    train,
    refresh,
    periodic,
    studies,
    tasks,
    streams,
)

# Maps job parameters to CLI options. Each job exposes only the options that match its signature.
_OPTIONS = {
    "output_dir": (
        "--output",
        {
            "help": "folder to publish tables in (default: a new one in spark.checkpoint.dir)"
        },
    ),
    "users": (
        "--user",
        {
            "type": int,
            "action": "append",
            "help": "recommend for this user only; may be repeated",
        },
    ),
    "method": ("--method", {"choices": METHODS}),
    "n": ("-n", {"type": int, "help": "how many to list"}),
    "k": ("-k", {"type": int, "help": "how many of each list to judge"}),
    "folds": ("--folds", {"type": int}),
    "model_dir": (
        "--model",
        {"help": "use the models that a training job published in this folder"},
    ),
    "weights": (
        "--weights",
        {"type": float, "nargs": 2, "metavar": ("COLLABORATIVE", "CONTENT")},
    ),
    "like_threshold": (
        "--like-threshold",
        {"type": float, "help": "the rating from which a movie shapes a profile"},
    ),
    "relevance": (
        "--relevance",
        {"type": float, "help": "the test rating from which a listed movie is a hit"},
    ),
    "sample_size": (
        "--sample-size",
        {"type": int, "help": "how many test users to draw"},
    ),
    "test_share": ("--test-share", {"type": float}),
    "split_seed": ("--split-seed", {"type": int}),
    "files": (
        "--files",
        {
            "nargs": "+",
            "help": "in data_dir: the rating file, the movie file and each user file",
        },
    ),
    "user_layout": (
        "--user-layout",
        {
            "nargs": "+",
            "choices": ("pipe", "comma"),
            "help": "one, or one per user file",
        },
    ),
    "update_passes": (
        "--update-passes",
        {"type": int, "help": "how many passes to go on from the saved model"},
    ),
    "recall": (
        "--recall",
        {"type": float, "help": "the share of the truly best movies to aim for"},
    ),
    "experiments": (
        "--experiment",
        {"type": Experiment.from_json, "action": "append", "help": "a run, as JSON"},
    ),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Collect the job modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsift", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables or files"
        )
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this many local cores and not on a cluster",
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder in place of showing it",
        )
        parameters = inspect.signature(job).parameters
        for parameter, (flag, option_kwargs) in _OPTIONS.items():
            if parameter in parameters:
                subparser.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **option_kwargs
                )
        if "settings" in parameters:
            for setting, default in asdict(DEFAULT_TRAINING).items():
                flag = "--" + setting.replace("_", "-")
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help="for training (%(default)s)",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    cores = options.pop("cores")
    save_path = options.pop("save")
    if training_options := {
        setting: options.pop(setting)
        for setting in asdict(DEFAULT_TRAINING)
        if setting in options
    }:
        options["settings"] = TrainingSettings(**training_options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelsift").setLevel(logging.INFO)

    result_df = job(SparkSession.getActiveSession() or build_session(cores), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=50)
