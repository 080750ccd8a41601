"""Run the lake's jobs and queries from the command line. A job exits with status 1 if any day failed."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from layerlake.cli.commands import COMMANDS
from layerlake.operators.keys import KeyCheckError
from layerlake.plans.lake import LAYER_NAMES
from layerlake.plans.outcomes import FAILED
from layerlake.queries.index import all_queries
from layerlake.session import JOB_SETTINGS
from layerlake.sources.layers import MissingDayError

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("layerlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("layerlake").config(map=JOB_SETTINGS)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        result = args.run(spark, args)
    except (KeyCheckError, MissingDayError) as error:
        logger.error("%s", error)
        return 1
    if not isinstance(result, DataFrame):
        failures = [
            f"{outcome.layer} {outcome.day} ({outcome.reason})"
            for outcome in result or []
            if outcome.state == FAILED
        ]
        if failures:
            logger.error("The run ends with failures: %s", "; ".join(failures))
        return 1 if failures else 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
    return 0


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="layerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )

    args = parser.parse_args(argv)
    if getattr(args, "url", None) and not args.store:
        parser.error("--url needs --store")
    roots = [
        root.rstrip("/")
        for name in (*LAYER_NAMES, "quarantine", "into")
        if (root := getattr(args, name, None))
    ]
    if len(set(roots)) < len(roots):
        parser.error("each layer and table needs a root of its own")
    return args
