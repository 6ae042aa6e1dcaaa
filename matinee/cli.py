"""Command-line interface: each job in ``matinee.plans`` is a subcommand, with its keyword-only arguments as options."""

import argparse
import dataclasses
import inspect
import random
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import matinee
from matinee.plans import (
    catalog,
    content,
    evaluation,
    factors,
    ingest,
    neighbors,
    onboarding,
    ratings,
    streams,
)
from matinee.session import build_session
from matinee.sources.tables import GUEST_USER_ID, SCHEMAS, check_columns

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    ratings,
    onboarding,
    catalog,
    content,
    neighbors,
    factors,
    evaluation,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(job)
    }


def build_parser(
    package: ModuleType = matinee, modules: Sequence[ModuleType] = JOB_MODULES
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="how many rows to show (default: 40)"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many cores of this machine"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option, option_type, default in _get_job_options(job):
            if dataclasses.is_dataclass(option_type):
                for field in dataclasses.fields(option_type):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, option, option_type, default)
            if option == "answers":
                subparser.add_argument(
                    "--ask",
                    action="store_true",
                    help="answer a questionnaire at the prompt instead",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    package: ModuleType = matinee,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> None:
    args = vars(build_parser(package, modules).parse_args(argv))
    job = discover_jobs(modules)[args["job"]]
    options = {
        option: (
            option_type(
                **{
                    field.name: args[field.name]
                    for field in dataclasses.fields(option_type)
                }
            )
            if dataclasses.is_dataclass(option_type)
            else args[option]
        )
        for option, option_type, _ in _get_job_options(job)
    }
    spark = build_session(
        args["local_cores"], dict(setting.split("=", 1) for setting in args["conf"])
    )
    check_columns(spark, args["data_dir"])
    if args.get("ask"):
        options["answers"] = prompt_for_ratings(spark, args["data_dir"])
    result = job(spark, args["data_dir"], **options)
    if args["output"]:
        result.write.parquet(args["output"])
    else:
        result.show(args["show"], truncate=60)


def prompt_for_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt for ratings on a randomly sampled questionnaire and return the answers under the guest user id."""
    questions = onboarding.questionnaire(
        spark, data_dir, user_id=GUEST_USER_ID, seed=random.getrandbits(31)
    )
    answers = [
        (
            question.question_no,
            question.user_id,
            question.movie_id,
            _prompt_for_rating(question.title),
            None,
        )
        for question in questions.filter("title IS NOT NULL")
        .orderBy("question_no")
        .collect()
    ]
    return spark.createDataFrame(answers, SCHEMAS["answers"])


def _is_job(function: Callable) -> bool:
    """Return whether the function requires exactly ``spark`` and ``data_dir`` and returns a DataFrame."""
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _prompt_for_rating(title: str) -> float | None:
    while reply := input(f"{title}: how many stars (Enter to skip)? ").strip():
        try:
            return float(reply)
        except ValueError:
            print(f"{reply!r} is not a number.")
    return None


def _get_job_options(job: Job) -> list[tuple[str, type, object]]:
    parameters = inspect.signature(job).parameters.values()
    return [
        (param.name, param.annotation, param.default)
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    accepted_types = typing.get_args(option_type) or (option_type,)
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif DataFrame in accepted_types:
        parser.add_argument(
            flag,
            metavar="FILE",
            help="a Parquet or text file to use in place of the folder's table",
        )
    else:
        parser.add_argument(
            flag, type=accepted_types[0], default=default, help=f"default: {default}"
        )
