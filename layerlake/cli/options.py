"""Shared command-line options. Each option is a callable that adds its arguments to a parser."""

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable
from datetime import date

from layerlake.sources.feeds import Crawler
from layerlake.sources.http import HttpSource

Option = Callable[[ArgumentParser], object]


def option(*names: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def folder(name: str, help_text: str) -> Option:
    return option(
        f"--{name}", required=True, default=SUPPRESS, metavar="PATH", help=help_text
    )


def mutually_exclusive(*options: Option) -> Option:
    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group()
        for add_option in options:
            add_option(group)

    return add_group


bronze = folder("bronze", "root of the raw layer")
silver = folder("silver", "root of the cleaned layer")
gold = folder("gold", "root of the counted layer")
lake = (bronze, silver, gold)
log = folder("log", "root of the run log")
legacy = option(
    "--legacy",
    action="store_true",
    help="reproduce older output, which requires address_2",
)
database = option(
    "--database",
    help="keep the stored views of this database current; see the command 'catalog'",
)


def dates(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dates",
        nargs="+",
        type=date.fromisoformat,
        default=[date.today()],
        metavar="YYYY-MM-DD",
    )


def feed(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--responses", metavar="PATH", help="Parquet log of responses")
    source.add_argument(
        "--url",
        help="address template with {page}, {page_size}, {feed_id} or {snapshot_date}",
    )
    parser.add_argument(
        "--store", metavar="PATH", help="where the responses from --url are kept"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue a stopped run instead of fetching afresh",
    )
    parser.add_argument(
        "--keep-new-fields",
        action="store_true",
        help="also store fields that are not declared",
    )
    parser.add_argument(
        "--pages-per-commit",
        type=int,
        default=Crawler.pages_per_commit,
        help="pages stored at once",
    )
    parser.add_argument(
        "--feed-ids",
        nargs="+",
        type=int,
        default=[1],
        help="the separately paged sections to read",
    )
    parser.add_argument(
        "--page-size", type=int, default=HttpSource.page_size, help="records per page"
    )
    parser.add_argument(
        "--max-in-flight",
        type=int,
        default=HttpSource.max_in_flight,
        help="requests open at once",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=HttpSource.timeout_s,
        help="seconds allowed per request",
    )


def stream(parser: ArgumentParser) -> None:
    folder("arrivals", "where new Parquet files appear")(parser)
    folder("state", "root of the stream's checkpoint and own tables")(parser)
    parser.add_argument(
        "--max-files",
        type=int,
        help="files per micro-batch, if not all that are waiting",
    )
    parser.add_argument(
        "--interval", help="keep watching at this interval, such as '1 minute'"
    )


def output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows to print without --output",
    )
