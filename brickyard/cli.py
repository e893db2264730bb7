"""Command-line interface. See ``python -m brickyard --help``."""

import argparse
import datetime
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brickyard.plans import imports, sites
from brickyard.plans.jobs import JOBS
from brickyard.reports import REPORTS
from brickyard.session import build_session
from brickyard.sources import archive
from brickyard.sources.batches import CrawlFolder
from brickyard.sources.tables import read_sites, read_stream
from brickyard.streaming import alerts, lag, monitors, published, upserts


def _start_stream(spark: SparkSession, options: argparse.Namespace) -> StreamingQuery:
    # The price stream needs complete snapshot dates, so its micro-batches have no size limit.
    read_options = (
        {}
        if options.name == "prices"
        else {"maxBytesPerTrigger": str(options.max_bytes)}
    )

    def read_source(table: str) -> DataFrame:
        return read_stream(spark, options.data, table, **read_options)

    sink_options = {"output": options.output, "interval": options.interval}
    match options.name:
        case "complexes" if options.suffix:
            files = read_source("batch_files")
            return published.publish_complexes_live(
                files, suffix=options.suffix, **sink_options
            )
        case "complexes":
            return upserts.refresh_complexes(read_source("batch_files"), **sink_options)
        case "flats":
            return upserts.upsert_flats(read_source("flat_pages"), **sink_options)
        case "prices":
            return alerts.watch_prices(read_source("flat_records"), **sink_options)
        case "progress":
            return monitors.watch_batch_progress(
                read_source("batch_files"), **sink_options
            )
        case "health":
            return monitors.watch_fetch_health(
                [*map(read_source, archive.ARCHIVE_TABLES)], **sink_options
            )
        case _:
            inputs = (
                read_source("listing_pages"),
                read_source("flat_pages"),
                read_sites(spark, options.data),
            )
            return lag.watch_fetch_lag(*inputs, **sink_options)


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job_args = options.job, options.site, options.date, options.limit, options.suffix
    try:
        table = sites.run_site(
            spark, options.data, *job_args, options.output, options.batches
        )
    except sites.InvalidRequestError as error:
        print(f"Refused: {error}")
        return 1
    print(f"{options.job}_{options.suffix}: {table.count()} records")
    return 0


def _import(spark: SparkSession, options: argparse.Namespace) -> int:
    folder = CrawlFolder(options.folder, options.job, options.site, options.date)
    imports.import_crawl_folders(spark, [folder], options.output).show()
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    report_fn = REPORTS[options.name]
    writes_tables = "output" in inspect.signature(report_fn).parameters
    result = report_fn(
        spark, options.data, **({"output": options.output} if writes_tables else {})
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()
    return 0


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    _start_stream(spark, options).awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brickyard")
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True)

    crawl_parser = argparse.ArgumentParser(add_help=False)
    crawl_parser.add_argument("job", choices=JOBS)
    crawl_parser.add_argument("site")
    crawl_parser.add_argument("date", type=datetime.date.fromisoformat)

    run_parser = subparsers.add_parser(
        "run", parents=[crawl_parser], help="finish one crawl and replace its table"
    )
    run_parser.add_argument(
        "--limit", type=int, default=0, help="highest page number; 0 for all pages"
    )
    run_parser.add_argument("--suffix", required=True, help="end of the table's name")
    run_parser.add_argument(
        "--output", required=True, help="folder for batches, quarantine and table"
    )
    run_parser.add_argument(
        "--batches", help="plain folder of batches that a crawler has already left"
    )
    run_parser.set_defaults(command=_run)

    import_parser = subparsers.add_parser(
        "import", parents=[crawl_parser], help="store a plain folder of batches"
    )
    import_parser.add_argument("folder")
    import_parser.add_argument("--output", required=True)
    import_parser.set_defaults(command=_import)

    report_parser = subparsers.add_parser("report", help="run a job over all crawls")
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="%(choices)s"
    )
    report_parser.add_argument(
        "--output", help="folder for the job's own tables and quarantine"
    )
    report_parser.add_argument(
        "--save", help="new folder to write the result to, instead of showing it"
    )
    report_parser.set_defaults(command=_report)

    watch_parser = subparsers.add_parser(
        "watch", help="keep a table current while input files land"
    )
    watch_parser.add_argument(
        "name", choices=("complexes", "flats", "prices", "progress", "health", "lag")
    )
    watch_parser.add_argument("--output", required=True)
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    watch_parser.add_argument(
        "--max-bytes", type=int, default=8 << 30, help="input per delivery"
    )
    watch_parser.add_argument(
        "--suffix", help="for complexes: also keep the table complexes_<suffix>"
    )
    watch_parser.set_defaults(command=_watch)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    return options.command(build_session(options.cores), options)
