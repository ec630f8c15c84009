"""Command-line interface: `python -m shelfmark <command>`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from shelfmark.jobs import discover_jobs
from shelfmark.plans.loads.dry_run import check_feeds
from shelfmark.plans.loads.incremental import merge_price_feeds, merge_product_feeds
from shelfmark.plans.loads.intake import (
    to_price_feeds,
    to_product_feeds,
    raise_first_failure,
)
from shelfmark.plans.loads.raw import run_batch
from shelfmark.plans.loads.refresh import refresh_warehouse
from shelfmark.plans.reports.summary import read_report
from shelfmark.session import build_session
from shelfmark.sources.feeds import FeedError
from shelfmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Parsers for job option values, keyed by the type of the option's default.
OPTION_TYPES = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    timedelta: lambda days: timedelta(days=float(days)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code, which is 1 if a feed was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    try:
        options.command(options)
    except FeedError as error:
        log.error("Stopped at %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmark")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if "warehouse" in inputs:
            subparser.add_argument("warehouse", help="the folder of the stored tables")
        if "products" in inputs:
            subparser.add_argument(
                "--products", action="append", default=[], metavar="FILE"
            )
        if "prices" in inputs:
            subparser.add_argument(
                "--prices",
                action="append",
                default=[],
                nargs=2,
                metavar=("FILE", "DISTRIBUTOR"),
            )
        return subparser

    add_command("check", _validate_feeds, "products", "prices")
    add_command("batch", _run_batch_load, "warehouse", "products", "prices")
    add_command("merge", _run_merge, "warehouse", "products", "prices")
    add_command("refresh", _run_refresh, "warehouse", "products", "prices")
    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="a warehouse, or a folder of <table>.parquet paths"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, a few rows are shown"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], nargs=2, metavar=("OPTION", "VALUE")
    )
    return parser


def _validate_feeds(options: argparse.Namespace) -> None:
    """Validate feeds without loading them (dry run)."""
    feeds = to_product_feeds(options.products) + to_price_feeds(options.prices)
    results = check_feeds(build_session(), feeds)
    for result in results:
        print(
            result.status,
            result.error or f"{result.feed.path}: {result.records_processed or 0}",
        )
    raise_first_failure(results)


def _run_batch_load(options: argparse.Namespace) -> None:
    """Append feeds to the raw tables, then write and print the summary report."""
    warehouse = Warehouse(build_session(), options.warehouse)
    run_batch(warehouse, options.products, options.prices)
    print(json.dumps(read_report(warehouse), indent=2, ensure_ascii=False))


def _run_merge(options: argparse.Namespace) -> None:
    """Merge feeds into the SCD Type 2 history tables and audit each load."""
    warehouse = Warehouse(build_session(), options.warehouse)
    merge_product_feeds(warehouse, options.products)
    merge_price_feeds(warehouse, options.prices)


def _run_refresh(options: argparse.Namespace) -> None:
    """Append, merge and audit each feed, continuing on failure, then write the summary report."""
    feeds = to_product_feeds(options.products) + to_price_feeds(options.prices)
    raise_first_failure(
        refresh_warehouse(Warehouse(build_session(), options.warehouse), feeds)
    )


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs available to `run` and their options."""
    for name, job in discover_jobs().items():
        print(f"{name}({', '.join(_option_defaults(job))})\n    {inspect.getdoc(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on stored tables."""
    job = discover_jobs()[options.job]
    defaults, overrides = _option_defaults(job), {}
    for name, raw_value in options.set:
        if name not in defaults:
            raise SystemExit(f"{options.job} has no option {name}")
        overrides[name] = OPTION_TYPES.get(type(defaults[name]), str)(raw_value)
    result = job(build_session(), options.data_dir, **overrides)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _option_defaults(job: Callable) -> dict:
    _spark, _data_dir, *options = inspect.signature(job).parameters.values()
    return {option.name: option.default for option in options}
