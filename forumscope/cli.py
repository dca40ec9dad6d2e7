"""Command-line interface. Master, memory and other settings come from the Spark configuration."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forumscope.jobs.lookup import TermStore
from forumscope.jobs.report import run_forum_report
from forumscope.plans.trends import TREND_YEARS
from forumscope.queries.catalog import all_queries
from forumscope.sources.forum import Forum
from forumscope.sources.snapshots import SnapshotTable

# The commands run unattended, so the Spark UI is disabled.
SESSION_SETTINGS = {"spark.ui.enabled": "false"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forumscope", description="Analyse a Q&A forum."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data", required=True, help="folder of the forum's Parquet tables"
    )
    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )

    report = add_command("report", _run_report)
    report.add_argument(
        "--questions", required=True, help="folder of the questions CSV files"
    )
    report.add_argument("--tags", required=True, help="folder of the tags CSV files")
    report.add_argument(
        "--output", required=True, help="folder for the tables and reports"
    )
    report.add_argument(
        "--stop-words", help="Parquet table of stop words (default: English)"
    )
    report.add_argument(
        "--terms", help="Parquet table of tracked terms (default: built-in lists)"
    )
    report.add_argument(
        "--by-position", action="store_true", help="do not go by the headers"
    )
    report.add_argument(
        "--csv-option", action="append", nargs=2, default=[], metavar=("NAME", "VALUE")
    )

    lookup = add_command("lookup", _run_lookup)
    lookup.add_argument("queries", nargs="+", help="words or tags")
    lookup.add_argument(
        "--store", required=True, help="the output of the query lookup_terms"
    )
    lookup.add_argument("--years", type=int, nargs="+", default=TREND_YEARS)
    lookup.add_argument(
        "--neighbours", type=int, default=10, help="per query (default: 10)"
    )

    query = add_command("query", _run_query, input_parser, display_parser)
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument(
        "--output", help="folder to store the result in; reuse it to resume a job"
    )

    add_command("sql", _run_sql, input_parser, display_parser).add_argument("statement")
    add_command("show", _show_table, display_parser).add_argument("table")
    add_command("superseded", _list_superseded_paths).add_argument("table")
    add_command("list", _list_queries)
    return parser


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("forumscope")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def _run_report(args: argparse.Namespace) -> None:
    """Run the whole standard analysis on the two CSV exports."""
    spark = _get_spark_session()
    word_lists = [
        path and spark.read.parquet(path) for path in (args.stop_words, args.terms)
    ]
    options = dict(args.csv_option, by_position=args.by_position)
    for name in run_forum_report(
        spark, args.questions, args.tags, args.output, *word_lists, **options
    ):
        print(f"{args.output}/reports/{name}")


def _run_query(args: argparse.Namespace) -> None:
    """Run one query on a folder of forum tables."""
    spark = _get_spark_session()
    query = all_queries()[args.name]
    if query.stores_output:
        result = query.run(spark, args.data, output=args.output)
    else:
        result = query.run(spark, args.data)
        if args.output:
            result = SnapshotTable(spark, args.output).write(result)
    result.show(args.rows, truncate=False)


def _run_lookup(args: argparse.Namespace) -> None:
    """Print the yearly counts and the neighbours of words or tags from a store."""
    spark = _get_spark_session()
    queries = spark.createDataFrame(args.queries, "string")
    results = TermStore(spark, args.store).look_up(queries, args.years, args.neighbours)
    max_rows = 2 * len(args.queries) * len(args.years)
    results.orderBy("query", "kind", "year").show(max_rows, truncate=False)


def _run_sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the views typed_questions and forum_tags."""
    Forum(_get_spark_session(), args.data).sql(args.statement).show(
        args.rows, truncate=False
    )


def _show_table(args: argparse.Namespace) -> None:
    """Print the current version of a stored table."""
    SnapshotTable(_get_spark_session(), args.table).read().show(
        args.rows, truncate=False
    )


def _list_superseded_paths(args: argparse.Namespace) -> None:
    """Print the paths that a stored table no longer needs."""
    for path in SnapshotTable(_get_spark_session(), args.table).superseded():
        print(path)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:<28} {query.purpose}")
