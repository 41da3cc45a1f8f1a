"""Run one text operator over a folder of Parquet tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from prodrome.llm import queries

_COMMANDS = (
    queries.quality_scores,
    queries.exact_copies,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.personal_data,
    queries.license_notices,
    queries.url_verdicts,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser("python -m prodrome.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for query in _COMMANDS:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        command.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet and the other tables",
        )
        command.add_argument("output", help="a folder that doesn't exist yet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("prodrome").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    args.query(spark or builder.getOrCreate(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
