"""Command-line interface: ``python -m backpay JOB --data DIR --out DIR``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from backpay.errors import DataQualityError, SettingsError
from backpay.jobs import JOBS
from backpay.plans.transforms import OPTIONS as TRANSFORM_OPTIONS
from backpay.session import start_session
from backpay.sources.outputs import Outputs


def _parse_sheet_arg(text: str) -> str | int:
    return int(text) if text.isdecimal() else text


# Maps each job setting to its CLI flag and add_argument() keyword arguments.
_SETTINGS = {
    "strict": ("--strict", {"action": "store_true", "help": "stop on bad data"}),
    "states": (
        "--state",
        {"action": "append", "help": "a state like new_york; may be repeated"},
    ),
    "files_dir": ("--files", {"help": "a folder of files to read in place of a table"}),
    "cutoff": (
        "--cutoff",
        {"type": datetime.fromisoformat, "help": "the last plausible date"},
    ),
    "last_build": (
        "--last-build",
        {"type": datetime.fromisoformat, "help": "time of the last build"},
    ),
    "sheets": (
        "--sheet",
        {
            "action": "append",
            "type": _parse_sheet_arg,
            "help": "a tab's name or position",
        },
    ),
    "table_no": (
        "--table",
        {"type": int, "help": "the table's position in the page, from 0"},
    ),
    "amounts": (
        "--amounts",
        {"nargs": 3, "help": "the claimed, assessed and paid columns"},
    ),
    "percents": (
        "--percent",
        {"action": "append", "type": int, "help": "a percentile; may be repeated"},
    ),
    "infer_dates": (
        "--infer-dates",
        {"action": "store_true", "help": "find date formats from the values"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "the most files in one batch"},
    ),
    "every": ("--every", {"help": "keep running at an interval like '1 minute'"}),
}


def _get_job_settings(job: Callable) -> list[str]:
    param_names = list(inspect.signature(job).parameters)
    return list(TRANSFORM_OPTIONS) if "options" in param_names else param_names


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="backpay", description="Run a job on wage-claim records."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--out", help="the folder to write to; the result goes to JOB/result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for setting in _get_job_settings(job):
            if setting in _SETTINGS:
                flag, kwargs = _SETTINGS[setting]
                subparser.add_argument(
                    flag, dest=setting, default=argparse.SUPPRESS, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 1 if its settings are invalid or, in strict mode, a data quality check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("backpay").setLevel(logging.INFO)
    job = JOBS[args.job]
    settings = {name: value for name, value in vars(args).items() if name in _SETTINGS}
    if "out_dir" in _get_job_settings(job):
        settings["out_dir"] = args.out
    spark = start_session()
    try:
        result = job(spark, args.data, **settings)
    except (DataQualityError, SettingsError) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.out:
        result = Outputs(spark, args.job, args.out).table("result", result)
    if args.show:
        result.show(args.show)
    return 0
