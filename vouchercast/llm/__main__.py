"""CLI for the corpus jobs: ``python -m vouchercast.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from vouchercast.llm import jobs
from vouchercast.llm.frames import settle
from vouchercast.session import build_session
from vouchercast.sources.storage import join_path

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.quality_verdicts,
        jobs.toxicity_scores,
        jobs.simhash_groups,
        jobs.repeated_passages,
        jobs.repeated_windows,
        jobs.top_collocations,
        jobs.benchmark_contamination,
        jobs.source_mixture,
        jobs.shard_contents,
        jobs.token_file_contents,
        jobs.repaired_conversations,
        jobs.formatted_conversations,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to a new table under the job's name, and show the first rows."""
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="vouchercast.llm",
        description="Prepare a text corpus on Spark.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="folder with the tables, as NAME.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="folder below which results are stored",
    )
    parser.add_argument(
        "--master", metavar="URL", help="Spark master, if not run through spark-submit"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(build_session(args.master), args.input, **job_kwargs)
    settle(result_df, join_path(args.output, args.job)).show()


if __name__ == "__main__":
    main()
