"""Command-line interface: ``python -m quartermill <job> --data-dir ...``. A job's parameters become its options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quartermill.jobs import JOBS
from quartermill.session import build_session

logger = logging.getLogger(__name__)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is no whole number above 0")
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# argparse settings by parameter type. Parameters of other types, such as the session, are not exposed as options.
_OPTION_TYPES = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": _parse_positive_int},
    int | None: {"type": _parse_positive_int},
    float: {"type": float},
    float | None: {"type": float},
    datetime: {"type": _parse_timestamp},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or save its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quartermill").setLevel(logging.INFO)
    spark, job = build_session(), JOBS[args.job]
    try:
        result = job(spark, **_build_kwargs(job, args))
        if args.output:
            result.write.save(args.output, args.format, header=True)
        else:
            result.show(args.show, truncate=60)
    except (
        PySparkException,
        Py4JJavaError,
        OSError,
        ValueError,
        ArithmeticError,
    ) as error:
        logger.error("%s failed: %s", args.job, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quartermill", description="Jobs on quarterly company fundamentals."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--output",
            help="a new folder to save the whole result in, instead of printing it",
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json", "text"], default="parquet"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation in _OPTION_TYPES and name != "token":
            flag = f"--{name.replace('_', '-')}"
            type_kwargs = _OPTION_TYPES[parameter.annotation]
            # Without a warehouse, a job writes to scratch space, which is never appropriate for a scheduled run.
            if parameter.default is parameter.empty or name in (
                "warehouse_dir",
                "output_dir",
            ):
                parser.add_argument(flag, **type_kwargs, required=True)
            else:
                default = (
                    "now" if parameter.annotation is datetime else parameter.default
                )
                parser.add_argument(
                    flag, **type_kwargs, default=default, help="default: %(default)s"
                )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict:
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            kwargs[name] = parameter.annotation(
                **_build_kwargs(parameter.annotation, args)
            )
        elif name in args:
            kwargs[name] = getattr(args, name)
    return kwargs
