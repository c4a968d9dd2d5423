"""Check releases of administrative-boundary data on Spark."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from demarca import plans, streaming
from demarca.plans.inputs import rule_lookups
from demarca.plans.releases.check import CheckedReleases, check_backlog
from demarca.plans.releases.importing import import_mirror
from demarca.plans.releases.requests import find_log, request_check, request_reports
from demarca.session import build_session
from demarca.sources.tables import Tables
from demarca.streaming.downloads import track_download_progress, track_retry_queue
from demarca.streaming.feeds import run_available_now, read_parquet_stream
from demarca.streaming.links import track_link_status
from demarca.streaming.tallies import track_archives, track_sheet_flags

MAX_DISPLAY_ROWS = 50

# Maps each `watch` subject to its streaming source table and the tracker that consumes it.
TRACKERS = {
    "archives": ("release_files", track_archives),
    "downloads": ("download_attempts", track_download_progress),
    "links": ("link_probes", track_link_status),
    "retries": ("download_attempts", track_retry_queue),
    "sheets": ("sheet_rows", track_sheet_flags),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, job in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(job).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = job
    return dict(sorted(jobs_by_name.items()))


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    tables = Tables(spark, args.data, args.releases or None)
    results = CheckedReleases(spark, args.out)
    if args.resume:
        check_backlog(tables, results, args.waves, skip_download=args.skip_download)
    else:
        results.check(tables, tables["releases"], args.skip_download)
    ledger_df = tables.restrict(results.ledger.read())
    if args.releases:
        tables.restrict(results.read("reports")).show(MAX_DISPLAY_ROWS)
    ledger_df.drop("sheet_path", "run").show(MAX_DISPLAY_ROWS, truncate=False)
    n_unknown = len(set(args.releases)) - ledger_df.count() if args.releases else 0
    if n_unknown:
        print(f"{n_unknown} of the named releases do not exist.")
    return not n_unknown and ledger_df.filter("NOT passed").isEmpty()


def _request(spark: SparkSession, args: argparse.Namespace) -> bool:
    options = args.check_meta, args.check_boundary, args.skip_download
    result = request_check(spark, args.data, args.out, args.release, *options).first()
    print(", ".join(f"{name}={value}" for name, value in result.asDict().items()))
    if result["n_meta_failed"] is not None:
        tables = Tables(spark, args.data, args.release)
        for row in tables.restrict(request_reports(spark, args.out).read()).collect():
            print(f"{row['check_name']:10} {row['verdict']}")
    if result["log_name"]:
        print(find_log(spark, args.out, result["log_name"]))
    return result["n_rows"] is not None and not (
        result["n_meta_failed"] or result["n_file_errors"]
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> bool:
    import_mirror(spark, args.mirror, args.codes, args.data).show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return True


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    job = jobs()[args.job]
    has_out_dir = "out_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data, out_dir=args.out)
        if has_out_dir
        else job(spark, args.data)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
    return True


def _watch(spark: SparkSession, args: argparse.Namespace) -> bool:
    table, tracker = TRACKERS[args.subject]
    lookups = (
        [rule_lookups(Tables(spark, args.data))] if tracker is track_sheet_flags else []
    )
    writer = tracker(read_parquet_stream(spark, args.feed, table), *lookups, args.out)
    if args.every:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()
    else:
        run_available_now(writer)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="demarca", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        return subparser

    check_cmd = add_command(
        "check", _check, "Run the whole check for some or all releases."
    )
    check_cmd.add_argument("releases", nargs="*", metavar="release")
    check_cmd.add_argument("--out", required=True, help="folder for results and logs")
    check_cmd.add_argument(
        "--skip-download", action="store_true", help="take the mirror as it is"
    )
    check_cmd.add_argument(
        "--resume", action="store_true", help="leave out finished releases"
    )
    check_cmd.add_argument(
        "--waves", type=int, default=1, help="with --resume, commit in this many parts"
    )

    request_cmd = add_command(
        "request", _request, "Check one release, choosing the stages."
    )
    request_cmd.add_argument("release")
    request_cmd.add_argument("--out", required=True, help="folder for results and logs")
    request_cmd.add_argument("--no-meta", dest="check_meta", action="store_false")
    request_cmd.add_argument(
        "--no-boundary", dest="check_boundary", action="store_false"
    )
    request_cmd.add_argument(
        "--skip-download", action="store_true", help="take the mirror as it is"
    )

    import_cmd = add_command(
        "import", _import, "Make the input tables from release folders."
    )
    import_cmd.add_argument(
        "--mirror", required=True, help="folder that holds one folder per release"
    )
    import_cmd.add_argument(
        "--codes", required=True, help="CSV of country name, M49 number and code"
    )

    run_cmd = add_command("run", _run, "Run one job or report.")
    run_cmd.add_argument("job", choices=jobs(), metavar="job")
    run_cmd.add_argument("--out", help="folder for the tables that the job keeps")
    run_cmd.add_argument("--save", help="write the result to this new Parquet folder")

    watch_cmd = add_command(
        "watch", _watch, "Keep a table current from the files that land in a folder."
    )
    watch_cmd.add_argument("subject", choices=TRACKERS)
    watch_cmd.add_argument(
        "--feed", required=True, help="folder in which Parquet files arrive"
    )
    watch_cmd.add_argument(
        "--out", required=True, help="folder for the table and its checkpoint"
    )
    watch_cmd.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep looking, instead of catching up once",
    )

    subparsers.add_parser("jobs", help="List the jobs and reports.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code, which is 1 if a release did not pass."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    return (
        0
        if args.action(SparkSession.getActiveSession() or build_session(), args)
        else 1
    )
