"""Run a text query from the command line: ``python -m rentlens.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentlens.llm import queries
from rentlens.llm.arc_conversion import convert_archives, check_conversion_complete
from rentlens.session import build_session
from rentlens.sources.deliveries import read_delivery

QUERIES = (
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.stored_tokens,
    queries.packed_pieces,
    queries.sharded_documents,
    queries.top_collocations,
    queries.spelling_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "rentlens.llm", description="Prepare text for training."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    jobs = {query: ["data_dir"] for query in QUERIES} | {
        convert_crawl: ["arc_dir", "warc_dir"]
    }
    for job, path_args in jobs.items():
        summary = job.__doc__.splitlines()[0]
        sub = subparsers.add_parser(job.__name__, help=summary, description=job.__doc__)
        sub.set_defaults(job=job, paths=path_args)
        for name in path_args:
            sub.add_argument(name)
        sub.add_argument("--output", help="write the result to this new Parquet table")
    args = parser.parse_args(argv)

    result_df = args.job(
        build_session(args.master), *(getattr(args, name) for name in args.paths)
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    if args.job is convert_crawl:
        check_conversion_complete(result_df)


def convert_crawl(spark: SparkSession, arc_dir: str, warc_dir: str) -> DataFrame:
    """Convert all .arc and .arc.gz files under a directory to WARC and return a per-file report."""
    archives_df = read_delivery(spark, arc_dir).filter(
        col("path").rlike(r"\.arc(\.gz)?$")
    )
    return convert_archives(archives_df.select(col("location").alias("path")), warc_dir)


if __name__ == "__main__":
    main()
