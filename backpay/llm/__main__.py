"""CLI entry point: ``python -m backpay.llm JOB --data DIR --out DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from backpay.llm.jobs import JOBS
from backpay.session import start_session
from backpay.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and show the first rows. Write the full result if ``--out`` is given."""
    parser = argparse.ArgumentParser(
        prog="backpay.llm", description="Run a job on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--out", help="the folder to write to; the result goes to JOB/result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = start_session()
    result_df = args.job(spark, args.data)
    if args.out:
        result_df = Outputs(spark, args.job.__name__, args.out).table(
            "result", result_df
        )
    result_df.show()


if __name__ == "__main__":
    main()
