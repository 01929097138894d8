"""Run a corpus job on a dataset with its production settings and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from moodline.llm import queries
from moodline.session import build_session

JOBS = (
    queries.document_fingerprints,
    queries.repeated_passages,
    queries.similar_documents,
    queries.quality_ledger,
    queries.rule_ablations,
    queries.document_languages,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.training_mix,
    queries.stored_tokens,
    queries.piece_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m moodline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder that holds documents.parquet"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.job(build_session(args.job.__name__), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
