"""Find, evaluate and report near replicas among molecular fingerprints."""

import argparse
import inspect
import json
import logging
import posixpath
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from twinprint import catalog
from twinprint.errors import InputError, MissingModelsError
from twinprint.session import build_session
from twinprint.settings import DATA_FRACTION, SAMPLE_LIMIT, TABLE_COUNTS, THRESHOLDS
from twinprint.sources.scratch import configured_folder, scratch_scope
from twinprint.sources.tables import table_path
from twinprint.sources.wide import BIT_PREFIX
from twinprint.stages.publication import publish
from twinprint.stages.run import RunSettings, complete, prepare_grid

EXIT_BAD_INPUT = 1
EXIT_MISSING_MODELS = 2

MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command and return its exit code."""
    return execute(_build_parser().parse_args(argv))


def execute(args: argparse.Namespace) -> int:
    """Run a parsed command, reporting input errors on stderr without a traceback."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("twinprint").setLevel(logging.INFO)
    try:
        args.command(args)
    except InputError as error:
        print(f"twinprint: {error}", file=sys.stderr)
        return (
            EXIT_MISSING_MODELS
            if isinstance(error, MissingModelsError)
            else EXIT_BAD_INPUT
        )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="twinprint", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    run_parser = subparsers.add_parser("run", help="run the whole job on a wide table")
    run_parser.set_defaults(command=_run_grid_command)
    add_arg = run_parser.add_argument
    add_arg(
        "--base",
        help="folder of molecules.parquet, output and models (default: the input's)",
    )
    add_arg("--input", help="the wide Parquet table")
    add_arg("--output", help="folder for results; finished ones in it are reused")
    add_arg("--models", help="folder of the min-hash models")
    add_arg(
        "--data-fraction",
        type=float,
        default=DATA_FRACTION,
        help="default: %(default)s",
    )
    add_arg(
        "--sample-limit",
        type=int,
        default=SAMPLE_LIMIT,
        help="default and most: %(default)s",
    )
    add_arg(
        "--tables",
        type=int,
        nargs="+",
        default=TABLE_COUNTS,
        help="min-hashes per molecule",
    )
    add_arg(
        "--thresholds",
        type=float,
        nargs="+",
        default=THRESHOLDS,
        help="Tanimoto thresholds",
    )
    add_arg(
        "--bit-prefix",
        default=BIT_PREFIX,
        help="text before the position in bit column names",
    )
    add_arg(
        "--skip-fit",
        action="store_true",
        help="exit with code 2 if a model is not stored",
    )
    add_arg(
        "--only-grid",
        action="store_true",
        help="stop before evaluation and duplication report",
    )
    add_arg(
        "--publish",
        metavar="FOLDER",
        help="also copy the results to fixed paths in FOLDER",
    )
    add_arg("--files", type=int, help="files per large published table, 8 to 128")
    _add_key_value_option(run_parser, "--conf", "a Spark setting")
    add_job_commands(subparsers, catalog.jobs())
    return parser


def add_job_commands(subparsers: argparse.Action, jobs: Mapping[str, Callable]) -> None:
    """Register the ``job`` and ``list`` subcommands for the given jobs."""
    job_parser = subparsers.add_parser("job", help="run one job on a folder of tables")
    job_parser.set_defaults(command=_run_job_command, jobs=jobs)
    add_arg = job_parser.add_argument
    add_arg("name", choices=jobs, metavar="NAME", help="see the list command")
    add_arg(
        "data_dir",
        metavar="DATA_DIR",
        help="folder of the tables, each named <table>.parquet",
    )
    add_arg(
        "--output",
        help="folder for what the job stores; finished results in it are reused",
    )
    add_arg(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )
    _add_key_value_option(job_parser, "--set", "a parameter of the job")
    _add_key_value_option(job_parser, "--conf", "a Spark setting")
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_run_list_command, jobs=jobs
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _create_session(args: argparse.Namespace, output_dir: str | None) -> SparkSession:
    spark = build_session(dict(args.conf))
    if output_dir and not configured_folder(spark):
        spark.sparkContext.setCheckpointDir(posixpath.join(output_dir, "checkpoint"))
    return spark


def _run_grid_command(args: argparse.Namespace) -> None:
    if not (args.input or args.base):
        raise InputError("Name the input with --input or --base")
    base_dir = args.base or posixpath.dirname(args.input.rstrip("/"))
    settings = RunSettings(
        input_path=args.input or table_path(base_dir, "molecules"),
        output_dir=args.output or posixpath.join(base_dir, "output"),
        models_dir=args.models or posixpath.join(base_dir, "models"),
        data_fraction=args.data_fraction,
        sample_limit=args.sample_limit,
        fit_models=not args.skip_fit,
        only_grid=args.only_grid,
        table_counts=tuple(args.tables),
        thresholds=tuple(args.thresholds),
        bit_prefix=args.bit_prefix,
    )
    spark = _create_session(args, settings.output_dir)
    with scratch_scope(spark):
        grid = prepare_grid(spark, settings)
        reports = complete(grid, settings.sample_limit, settings.only_grid)
        if args.publish:
            publish(grid, reports, args.publish, args.files).show(
                MAX_DISPLAY_ROWS, truncate=False
            )
        for name, metrics in reports._asdict().items():
            if metrics is not None:
                print(f"{name} metrics:", *metrics.inputFiles())
                metrics.show(MAX_DISPLAY_ROWS)


def _run_job_command(args: argparse.Namespace) -> None:
    job = args.jobs[args.name]
    accepted_params = list(inspect.signature(job).parameters)[2:]
    job_kwargs = {key: _parse_json_or_text(value) for key, value in args.set}
    if args.output:
        job_kwargs["output_dir"] = args.output
    if job_kwargs.keys() - accepted_params:
        raise InputError(
            f"{args.name} takes these parameters: {', '.join(accepted_params) or 'none'}"
        )
    spark = _create_session(args, args.output)
    with scratch_scope(spark):
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(MAX_DISPLAY_ROWS)


def _run_list_command(args: argparse.Namespace) -> None:
    for name, job in args.jobs.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
