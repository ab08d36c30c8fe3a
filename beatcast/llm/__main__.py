"""Command-line interface for the corpus preparation jobs."""

import argparse
from collections.abc import Sequence

from beatcast.llm import jobs
from beatcast.session import build_session

JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.url_verdicts,
    jobs.benchmark_contamination,
    jobs.language_model_scores,
    jobs.document_languages,
    jobs.pseudonymized_documents,
    jobs.source_mix,
    jobs.near_duplicates,
    jobs.document_fingerprints,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="beatcast.llm", description="Prepare a text corpus for model training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("--input", required=True, help="folder of input tables")
        command.add_argument(
            "--result", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()
