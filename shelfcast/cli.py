"""Command-line interface to list jobs, run a single job, or run the end-to-end forecast."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from numbers import Number

from pyspark.sql import SparkSession

from shelfcast.models.search import FULL_SEARCH, Search
from shelfcast.models.settings import FULL_MODEL, NO_CEILING, Ceiling
from shelfcast.plans.catalogue import discover_jobs
from shelfcast.plans.end_to_end import run_forecast
from shelfcast.session import build_session
from shelfcast.sources.csv_files import InputError, InputFiles, write_csv
from shelfcast.sources.workspace import Workspace


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:29} {inspect.getdoc(job).splitlines()[0]}")


def _parse_job_argument(
    parameter: inspect.Parameter | None, raw_values: list[str]
) -> object:
    """Parse an ``--arg`` based on the type of the parameter's default.

    Sequence parameters receive all values; other parameters receive the last one.
    """
    default = None if parameter is None else parameter.default
    if default == ():
        return raw_values
    return (
        type(default)(raw_values[-1]) if isinstance(default, Number) else raw_values[-1]
    )


def _build_search_config(arguments: argparse.Namespace) -> Search:
    size_limits = Ceiling(arguments.max_trees, arguments.max_leaves, arguments.max_bins)
    return Search(
        arguments.trials, arguments.random_trials, size_limits, arguments.seed
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    search = _build_search_config(arguments)
    overrides = {name: float(value) for name, value in arguments.set}
    settings = search.ceiling.apply({**FULL_MODEL, **overrides})
    model_options = {
        "settings": settings,
        "search": search,
        "ceiling": search.ceiling,
        "seed": search.seed,
    }
    job_kwargs = {
        name: value for name, value in model_options.items() if name in parameters
    }
    if overrides:
        job_kwargs["settings"] = settings
    if arguments.output:
        job_kwargs["output_dir"] = arguments.output
    for name in dict(arguments.arg):
        raw_values = [value for key, value in arguments.arg if key == name]
        job_kwargs[name] = _parse_job_argument(parameters.get(name), raw_values)
    if unknown := sorted(job_kwargs.keys() - parameters):
        raise SystemExit(f"{arguments.job} takes no {' or '.join(unknown)}")
    result = job(_create_session(arguments), arguments.data, **job_kwargs)
    if not arguments.result:
        result.show(truncate=40)
    elif arguments.format == "csv":
        write_csv(result, arguments.result)
    else:
        result.write.parquet(arguments.result)


def _run_forecast(arguments: argparse.Namespace) -> None:
    path_overrides = {
        name: path for name in InputFiles._fields if (path := getattr(arguments, name))
    }
    paths = InputFiles.in_folder(arguments.input)._replace(**path_overrides)
    workspace = Workspace(_create_session(arguments), arguments.output)
    run_forecast(paths, workspace, _build_search_config(arguments), arguments.multiline)
    print(workspace.path("submission.csv"))


def _build_parser() -> argparse.ArgumentParser:
    key_value_options = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    parser.add_argument("--master", help="Spark master; the launcher's by default")
    parser.add_argument("--conf", help="a Spark setting", **key_value_options)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder with <table>.parquet")
    run_parser.add_argument(
        "--output", help="folder for the tables that the job stores"
    )
    run_parser.add_argument(
        "--result", help="write the job's rows here instead of showing the first ones"
    )
    run_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet", help="of --result"
    )
    run_parser.add_argument(
        "--arg", help="an argument of the job, such as count=20", **key_value_options
    )
    run_parser.add_argument(
        "--set", help="a model setting, such as num_leaves=31", **key_value_options
    )

    forecast_parser = subparsers.add_parser(
        "forecast", help="CSV files in, tuned model and submission out"
    )
    forecast_parser.set_defaults(command=_run_forecast)
    forecast_parser.add_argument(
        "--input", required=True, help="folder with <table>.csv"
    )
    forecast_parser.add_argument(
        "--output", required=True, help="give the same folder again to resume"
    )
    for name in InputFiles._fields:
        forecast_parser.add_argument(
            f"--{name}", help=f"the {name} file, if it has another path"
        )
    forecast_parser.add_argument(
        "--multiline", action="store_true", help="values may hold line breaks"
    )

    for subparser in (run_parser, forecast_parser):
        search_group = subparser.add_argument_group(
            "the search and the size of its models"
        )
        search_group.add_argument("--trials", type=int, default=FULL_SEARCH.trials)
        search_group.add_argument(
            "--random-trials", type=int, default=FULL_SEARCH.random_trials
        )
        search_group.add_argument("--seed", type=int, default=FULL_SEARCH.seed)
        for name, limit in NO_CEILING._asdict().items():
            search_group.add_argument(f"--max-{name}", type=int, default=limit)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except InputError as error:
        raise SystemExit(str(error)) from error
