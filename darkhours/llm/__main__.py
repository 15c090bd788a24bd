"""Run a single training-data preparation job on a folder of input tables."""

import argparse
import inspect
from collections.abc import Sequence

from darkhours.llm import jobs
from darkhours.session import build_session

JOBS = (
    jobs.training_conversations,
    jobs.simhash_groups,
    jobs.language_model_scores,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.packed_pieces,
    jobs.benchmark_contamination,
    jobs.repeated_substrings,
    jobs.license_labels,
    jobs.quality_verdicts,
)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder of the input tables")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser = argparse.ArgumentParser(prog="darkhours.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for job in JOBS:
        help_kwargs = dict.fromkeys(("help", "description"), inspect.getdoc(job))
        subparsers.add_parser(
            job.__name__, parents=[common], **help_kwargs
        ).set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result_df = args.job(build_session(args.master), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
