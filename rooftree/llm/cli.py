"""Command-line interface for the training-data jobs. See `python -m rooftree.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from rooftree.llm import jobs
from rooftree.session import get_or_create_session
from rooftree.sources.scratch import clean_up_scratch

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.toxicity_ratings,
        jobs.language_model_scores,
        jobs.text_fingerprints,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.token_counts,
        jobs.document_shards,
        jobs.packed_sequences,
        jobs.exported_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="rooftree.llm",
        description="Prepare training data for language models.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of the jobs below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds a <table>.parquet for each input table",
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the result as Parquet"
    )
    parser.add_argument(
        "--target",
        help="new folder in which to keep a job's model, index, sequences or token files",
    )
    args = parser.parse_args(argv)

    job = JOBS[args.name]
    job_kwargs = {"target": args.target} if args.target else {}
    if job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.name} takes no --target")
    spark = get_or_create_session("rooftree")
    try:
        job(spark, args.data, **job_kwargs).write.parquet(args.out)
    finally:
        clean_up_scratch(spark)
