"""Command-line interface with one subcommand per job, most driven by a configuration file."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clickmill.config import load_config
from clickmill.plans import convert
from clickmill.plans.calibrate import apply_calibration, store_calibration
from clickmill.plans.chain import run_chain
from clickmill.plans.clean_encode import run_clean_encode
from clickmill.plans.cross_validate import run_cross_validation
from clickmill.plans.epochs import run_epochs
from clickmill.plans.explore import run_explore
from clickmill.plans.history_report import HISTORY_FILE_PATTERN, learning_curves
from clickmill.plans.inspect_records import import_records, infer_record_fields
from clickmill.plans.predict import run_inference
from clickmill.plans.prepare import run_prepare
from clickmill.plans.profile import run_export_profile, run_profile, run_refresh_profile
from clickmill.plans.update import run_update
from clickmill.plans.vocabularies import run_merge_vocabularies
from clickmill.session import get_session
from clickmill.sources.lines import read_lines
from clickmill.sources.store import NotStoredError, Overwrite, Store
from clickmill.sources.tables import RowCost, read_parquet
from clickmill.sources.workspace import own_scratch
from clickmill.spec import RECORD_TYPES, RecordField, load_record_fields
from clickmill.streaming.jobs import run_ingest

CONFIGURED_TASKS = {
    "validate": convert.run_validate,
    "ingest": run_ingest,
    "explore": run_explore,
    "profile": run_profile,
    "refresh": run_refresh_profile,
    "export-profile": run_export_profile,
    "prepare": run_prepare,
    "vocab": run_merge_vocabularies,
    "train": run_cross_validation,
    "epochs": run_epochs,
    "update": run_update,
    "chain": run_chain,
    "infer": run_inference,
    "encode": run_clean_encode,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected task."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    spark = get_session(f"clickmill {args.task}")
    try:
        with own_scratch(spark):
            args.run(spark, args)
    except (NotStoredError, FileExistsError) as error:
        raise SystemExit(f"clickmill {args.task}: {error}") from error


def _run_configured_task(spark: SparkSession, args: argparse.Namespace) -> None:
    overrides = {"input": args.input, "work_dir": args.work_dir}
    config = load_config(
        args.config, **{name: path for name, path in overrides.items() if path}
    )
    CONFIGURED_TASKS[args.task](spark, config)


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split an ordered Parquet log into shard directories of text files."""
    log_df = read_parquet(spark, args.log, [args.key], RowCost.MODERATE)
    key = args.key
    columns = [name for name in log_df.columns if name not in (key, "shard")]
    convert.split_log(log_df, args.output, args.lines, key, columns)


def _run_split_text(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split text logs, ordered by path, into shard directories."""
    convert.split_files(spark, args.root, args.pattern, args.output, args.lines)


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert delimited files to record files, quarantining malformed lines."""
    if len(args.names) != len(args.types):
        raise SystemExit("clickmill convert: give as many types as names")
    convert.convert_files(
        spark,
        args.root,
        args.pattern,
        [*map(RecordField, args.names, args.types)],
        args.output,
        args.delimiter,
        args.skip_lines,
    )


def _run_import_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import record files into the typed table ``records``, reporting corruption in ``faults``."""
    root = args.root
    spec = args.spec
    store = Store(spark, args.store)
    fields = load_record_fields(spec) if spec else infer_record_fields(spark, root)
    store.commit({"records": Overwrite(import_records(store, root, fields))})


def _run_learning_curves(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine the metric files of training runs into a table of learning curves."""
    lines_df = read_lines(spark, args.root, HISTORY_FILE_PATTERN)
    learning_curves(lines_df).write.parquet(args.output)


def _run_fit_calibration(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and store a calibration that maps model scores to click probabilities."""
    scores_df = read_parquet(spark, args.scores)
    store_calibration(Store(spark, args.store), scores_df, args.by)


def _run_calibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a stored calibration and write the scores with their click probabilities."""
    scores_df = read_parquet(spark, args.scores)
    apply_calibration(Store(spark, args.store), scores_df).write.parquet(args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Click-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="task", metavar="task", required=True)

    def add_task(
        name: str, run: Callable, summary: str, **arg_help: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary.splitlines()[0], description=summary
        )
        command.set_defaults(run=run)
        for arg_name, help_text in arg_help.items():
            command.add_argument(arg_name, help=help_text)
        return command

    for name, job in CONFIGURED_TASKS.items():
        command = add_task(
            name, _run_configured_task, job.__doc__, config="a TOML, JSON or YAML file"
        )
        command.add_argument("--input", help="replaces the configured input")
        command.add_argument("--work-dir", help="replaces the configured work folder")

    output_help = "a folder that does not exist yet"
    input_help = {
        "root": "the folder to read from",
        "pattern": "the files below it, such as 'a/*.csv'",
    }
    split = add_task(
        "split", _split, _split.__doc__, log="a Parquet table", output=output_help
    )
    split.add_argument(
        "--key", default="row_id", help="the unique column that orders the log"
    )
    split_text = add_task(
        "split-text",
        _run_split_text,
        _run_split_text.__doc__,
        **input_help,
        output=output_help,
    )
    for command in (split, split_text):
        command.add_argument(
            "--lines", type=int, default=1_000_000, help="lines per shard"
        )

    command = add_task(
        "convert", _run_convert, _run_convert.__doc__, **input_help, output=output_help
    )
    command.add_argument(
        "--names", nargs="+", required=True, help="the name of each field"
    )
    command.add_argument("--types", nargs="+", required=True, choices=RECORD_TYPES)
    command.add_argument("--delimiter", default=",")
    command.add_argument(
        "--skip-lines", type=int, default=1, help="header lines of each file"
    )

    arg_help = {"root": "the folder of the files", "store": "the folder of the tables"}
    command = add_task(
        "import-records", _run_import_records, _run_import_records.__doc__, **arg_help
    )
    command.add_argument(
        "--spec", help="a JSON record specification; inferred if left out"
    )

    add_task(
        "curves",
        _run_learning_curves,
        _run_learning_curves.__doc__,
        root="the folder of the runs",
        output=output_help,
    )

    arg_help = {
        "scores": "a Parquet table with a score",
        "store": "the folder of the calibration",
    }
    add_task(
        "calibrate",
        _run_calibrate,
        _run_calibrate.__doc__,
        **arg_help,
        output=output_help,
    )
    arg_help["scores"] += " and a label"
    command = add_task(
        "fit-calibration",
        _run_fit_calibration,
        _run_fit_calibration.__doc__,
        **arg_help,
    )
    command.add_argument(
        "--by", nargs="+", default=[], help="the columns that tell models apart"
    )
    return parser
