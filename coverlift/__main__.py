"""Command-line entry point: ``python -m coverlift run``, ``resume``, ``extract`` or ``job``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coverlift.plans.extracts import warehouse_extract
from coverlift.plans.runs import full_run, resume_processing_run
from coverlift.session import start_session
from coverlift.settings import DEFAULT_RUN, RunSettings
from coverlift.sources.database import Database
from coverlift.sources.tables import Workspace


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder for tables, models and reports"
    )
    io_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    io_parser.add_argument("--source", required=True, help="folder of the raw tables")
    io_parser.add_argument(
        "--settings", type=RunSettings.from_toml, default=DEFAULT_RUN, help="TOML file"
    )

    parser = argparse.ArgumentParser(prog="coverlift")
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="process, model and report"
    )
    run_parser.add_argument(
        "--only", nargs="+", default=(), metavar="NAME", help="stages or steps to run"
    )
    subparsers.add_parser(
        "resume", parents=[io_parser], help="finish a stopped processing run"
    )
    extract_parser = subparsers.add_parser(
        "extract", parents=[output_parser], help="land the sources over JDBC"
    )
    extract_parser.add_argument(
        "--sql-dir", help="folder with your own <source>.sql files"
    )
    job_parser = subparsers.add_parser(
        "job", parents=[io_parser], help="run one job and save what it returns"
    )
    job_parser.add_argument(
        "name", help="module and function, such as plans.audits.link_audit"
    )
    job_parser.add_argument(
        "--model", help="the configured model to use instead of the job's default"
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    module_name, _, job_name = args.name.rpartition(".")
    job = getattr(importlib.import_module(f"coverlift.{module_name}"), job_name)
    settings = args.settings
    available_kwargs = {
        "output_dir": args.output,
        "run": settings,
        "cohort": settings.cohort,
        "models": settings.models,
        "strict": settings.strict,
    }
    if args.model:
        available_kwargs["settings"] = {model.name: model for model in settings.models}[
            args.model
        ]
    job_kwargs = {
        key: available_kwargs[key]
        for key in inspect.signature(job).parameters
        if key in available_kwargs
    }
    if settings.cohort != DEFAULT_RUN.cohort and not job_kwargs.keys() & {
        "run",
        "cohort",
    }:
        logging.warning(
            "%s takes no cohort settings; to model that cohort, run model_data first",
            job_name,
        )
    result_df = job(spark, args.source, **job_kwargs)
    return Workspace(spark, args.output).save(f"results/{job_name}", result_df)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coverlift").setLevel(logging.INFO)
    spark = start_session()
    if args.command == "run":
        result_df = full_run(spark, args.source, args.output, args.settings, args.only)
    elif args.command == "resume":
        result_df = resume_processing_run(
            spark, args.source, args.output, args.settings
        )
    elif args.command == "extract":
        result_df = warehouse_extract(
            spark, Database.from_environment(), args.output, args.sql_dir
        )
    else:
        result_df = _run_job(spark, args)
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
