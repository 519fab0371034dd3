"""Build, maintain and query a customer feature store."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.dates import parse_snapshot
from tillstone.models.outliers import unusual_customers
from tillstone.models.propensity import predict_churn, predict_spend
from tillstone.operators import leaders, lookups, reports
from tillstone.operators.cleaning import clean_transactions
from tillstone.operators.monitoring import compare_snapshots
from tillstone.plans.backfill import backfill
from tillstone.plans.build import build_store, build_views, report_build
from tillstone.plans.ingest import ingest_exports
from tillstone.plans.inventory import catalog
from tillstone.plans.recovery import replay_quarantine
from tillstone.plans.refresh import IncrementalRefresh
from tillstone.plans.retention import RETENTION_DAYS, purge_expired
from tillstone.plans.serving import served_features
from tillstone.plans.validate import validate_store
from tillstone.queries.catalog import JOBS
from tillstone.queries.inputs import KEEP_DIR_CONFIG_KEY
from tillstone.schema import FEATURES_VIEW
from tillstone.session import build_session
from tillstone.sources.exports import ExportFormat
from tillstone.sources.store import SnapshotNotFoundError, SnapshotStore
from tillstone.sources.tables import read_path, stream_path
from tillstone.streaming.customers import LiveSegments, OnlineFeatures
from tillstone.streaming.exports import ExportLoader, watch_folder
from tillstone.streaming.lapses import LapseAlerts
from tillstone.streaming.requests import (
    HitRateMonitor,
    RequestEnrichment,
    materialize_features,
)
from tillstone.streaming.sales import DailyRevenue, LineDeduplicator

LINE_STREAMS = {
    "online-features": OnlineFeatures,
    "segments": LiveSegments,
    "daily-revenue": DailyRevenue,
    "unique-lines": LineDeduplicator,
    "lapse-alerts": LapseAlerts,
}
REQUEST_STREAMS = {"answers": RequestEnrichment, "hit-rate": HitRateMonitor}
PREDICTORS = {"churn": predict_churn, "spend": predict_spend}

Arguments = argparse.Namespace


def _print_json(record: dict) -> None:
    print(json.dumps(record, default=str, ensure_ascii=False))


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        _print_json(row.asDict())


def _read_clean_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    return clean_transactions(read_path(spark, args.lines, "invoice_lines"))


def _export_format(args: Arguments) -> ExportFormat:
    return ExportFormat(args.time_pattern, args.multi_line)


def _load_serving_snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the feature snapshot for ``--date``, defaulting to the latest snapshot."""
    return served_features(
        SnapshotStore(spark, args.store), getattr(args, "date", None)
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports into the store's purchase table."""
    store = SnapshotStore(spark, args.store)
    _print_json(
        asdict(
            ingest_exports(
                args.csv, store, strict=args.strict, form=_export_format(args)
            )
        )
    )


def _recover(spark: SparkSession, args: Arguments) -> None:
    """Read the quarantined records again with other time patterns, and add the purchases among them."""
    outcomes_df = replay_quarantine(
        SnapshotStore(spark, args.store), _export_format(args)
    )
    _print_json(dict(outcomes_df.groupBy("outcome").count().collect()))


def _build(spark: SparkSession, args: Arguments) -> None:
    """Build the three customer views from CSV exports or Parquet lines."""
    store = SnapshotStore(spark, args.store)
    refreshable = not args.no_state
    if args.csv:
        export_format = _export_format(args)
        report = build_store(
            args.csv,
            store,
            args.snapshot,
            strict=args.strict,
            form=export_format,
            refreshable=refreshable,
        )
    else:
        report = report_build(
            store,
            build_views(
                _read_clean_lines(spark, args),
                store,
                args.snapshot,
                refreshable=refreshable,
            ),
        )
    _print_json(asdict(report))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Store a point-in-time snapshot for each month of a range, resuming where an earlier call stopped."""
    store = SnapshotStore(spark, args.store)
    _print_json(
        {
            "written": backfill(
                _read_clean_lines(spark, args),
                store,
                args.first_month,
                args.last_month,
                replace=args.replace,
            )
        }
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Merge one new load into the stored totals and publish all three views."""
    refresh = IncrementalRefresh(SnapshotStore(spark, args.store))
    _print_json(
        {
            "snapshot_date": refresh.apply(
                _read_clean_lines(spark, args), args.instalment
            )
        }
    )


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Erase long-inactive customers from the purchases, the snapshots and the refresh state, for good."""
    _print_json(
        asdict(purge_expired(SnapshotStore(spark, args.store), args.retention_days))
    )


def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Print the features of some customers, and how many were found."""
    results = lookups.lookup_ids(
        _load_serving_snapshot(spark, args), args.customer_ids
    ).collect()
    for row in results:
        _print_json(row.asDict())
    found_count = sum(row.found for row in results)
    _print_json(
        {
            "total": len(results),
            "found": found_count,
            "not_found": len(results) - found_count,
        }
    )


def _top(spark: SparkSession, args: Arguments) -> None:
    """Print the best customers by a metric."""
    _print_rows(
        leaders.top_customers(_load_serving_snapshot(spark, args), args.n, args.by)
    )


def _segments(spark: SparkSession, args: Arguments) -> None:
    """Print the size and share of each segment."""
    _print_rows(reports.segment_distribution(_load_serving_snapshot(spark, args)))


def _summary(spark: SparkSession, args: Arguments) -> None:
    """Print the customers, feature count and date of a snapshot."""
    _print_rows(reports.store_summary(_load_serving_snapshot(spark, args)))


def _catalog(spark: SparkSession, args: Arguments) -> None:
    """List the dated snapshots of the three views, with their size and customer turnover."""
    _print_rows(catalog(SnapshotStore(spark, args.store)))


def _history(spark: SparkSession, args: Arguments) -> None:
    """Print all snapshots of a view, or the one of a date."""
    store = SnapshotStore(spark, args.store)
    _print_rows(
        store.read(args.view, args.date) if args.date else store.read_history(args.view)
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Check every stored feature snapshot against the declared schema and ranges."""
    _print_rows(
        validate_store(SnapshotStore(spark, args.store)).orderBy(
            "snapshot_date", "rule_name"
        )
    )


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Print, feature by feature, how the newest snapshot of another store differs from this store's."""
    _print_rows(
        compare_snapshots(
            _load_serving_snapshot(spark, args),
            served_features(SnapshotStore(spark, args.candidate)),
        )
    )


def _screen(spark: SparkSession, args: Arguments) -> None:
    """Store a list of the unusual customers in the newest snapshot, to review before it is served."""
    store = SnapshotStore(spark, args.store)
    snapshot_date = store.latest_date(FEATURES_VIEW)
    outliers_df = unusual_customers(
        store.read(FEATURES_VIEW, snapshot_date), store
    ).filter("is_unusual")
    _print_json(
        {"written": store.write("unusual_customers", outliers_df, snapshot_date)}
    )


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Learn churn or spend from one backfilled snapshot, and store the predictions for a later one."""
    store = SnapshotStore(spark, args.store)
    predictions_df = PREDICTORS[args.outcome](
        _read_clean_lines(spark, args), store, args.learn_at, args.score_at
    )
    _print_json(
        {
            "written": store.write(
                f"{args.outcome}_predictions", predictions_df, args.score_at.date()
            )
        }
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the files that arrive in a folder."""
    if args.job in LINE_STREAMS:
        job = LINE_STREAMS[args.job](spark, args.folder)
        source_df = stream_path(spark, args.source, "invoice_lines")
    elif args.job in REQUEST_STREAMS:
        if not args.store:
            raise ValueError(f"The stream {args.job} needs --store")
        job = REQUEST_STREAMS[args.job](
            spark,
            args.folder,
            materialize_features(_load_serving_snapshot(spark, args)),
        )
        source_df = stream_path(spark, args.source, "lookup_requests")
    else:
        job = ExportLoader(
            spark, args.folder, _export_format(args), watched=args.source
        )
        source_df = watch_folder(spark, args.source)
    job.start(source_df, args.interval).awaitTermination()


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job over a folder of the input tables."""
    if args.keep:
        spark.conf.set(KEEP_DIR_CONFIG_KEY, args.keep)
    result_df = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _add_load_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed record instead of quarantining it",
    )
    _add_format_options(command)


def _add_format_options(command: argparse.ArgumentParser) -> None:
    pattern_help = "Spark datetime pattern of InvoiceDate; repeat it to try several in order (default yyyy-MM-dd HH:mm:ss)"
    command.add_argument("--time-pattern", action="append", help=pattern_help)
    command.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    csv_help = "a CSV export or a folder of them"
    lines_help = "raw invoice lines in Parquet"

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], None],
        needs_store: bool = True,
    ):
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        command.set_defaults(handler=handler)
        if needs_store:
            command.add_argument("--store", required=True, help="folder of the store")
        return command

    def add_read_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], None],
        default_label: str = "the newest",
    ):
        command = add_command(name, handler)
        command.add_argument(
            "--date",
            type=date.fromisoformat,
            help=f"yyyy-MM-dd of a snapshot (default: {default_label})",
        )
        return command

    command = add_command("ingest", _ingest)
    command.add_argument("--csv", required=True, help=csv_help)
    _add_load_options(command)

    _add_format_options(add_command("recover", _recover))

    command = add_command("build", _build)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help=csv_help)
    source_group.add_argument("--lines", help=lines_help)
    command.add_argument(
        "--snapshot",
        help="yyyy-MM-dd or 'yyyy-MM-dd HH:mm:ss' (default: the latest purchase)",
    )
    command.add_argument(
        "--no-state",
        action="store_true",
        help="build faster, but refuse later refreshes",
    )
    _add_load_options(command)

    command = add_command("backfill", _backfill)
    command.add_argument("--lines", required=True, help=lines_help)
    command.add_argument("--first-month", required=True, help="yyyy-MM")
    command.add_argument("--last-month", required=True, help="yyyy-MM, inclusive")
    command.add_argument(
        "--replace", action="store_true", help="compute finished months again"
    )

    command = add_command("refresh", _refresh)
    command.add_argument("--lines", required=True, help="the new load: " + lines_help)
    command.add_argument(
        "--instalment",
        required=True,
        type=int,
        help="a rising number, such as 20240701",
    )

    command = add_command("purge", _purge)
    command.add_argument(
        "--retention-days",
        type=int,
        default=RETENTION_DAYS,
        help="longest time without a purchase",
    )

    add_read_command("lookup", _lookup).add_argument(
        "customer_ids", nargs="+", metavar="ID"
    )

    command = add_read_command("top", _top)
    command.add_argument(
        "-n", type=int, default=leaders.DEFAULT_TOP_N, help="number of customers"
    )
    command.add_argument(
        "--by", choices=leaders.METRICS, default=leaders.DEFAULT_METRIC
    )

    add_read_command("segments", _segments)
    add_read_command("summary", _summary)
    add_read_command("history", _history, "all").add_argument(
        "--view", default=FEATURES_VIEW, help="name of the view"
    )
    add_command("catalog", _catalog)
    add_command("validate", _validate)
    add_command("screen", _screen)
    add_command("compare", _compare).add_argument(
        "--candidate", required=True, help="folder of the other store"
    )

    command = add_command("predict", _predict)
    command.add_argument("outcome", choices=PREDICTORS)
    command.add_argument("--lines", required=True, help=lines_help)
    command.add_argument(
        "--learn-at",
        required=True,
        type=parse_snapshot,
        help="date of the training snapshot",
    )
    command.add_argument(
        "--score-at", required=True, type=parse_snapshot, help="at least 90 days later"
    )

    command = add_command("stream", _stream, needs_store=False)
    command.add_argument("job", choices=["exports", *LINE_STREAMS, *REQUEST_STREAMS])
    command.add_argument(
        "--source",
        required=True,
        help="folder to watch: CSV exports, lines or lookup requests",
    )
    command.add_argument(
        "--folder", required=True, help="folder for the job's checkpoint and tables"
    )
    command.add_argument("--store", help="store whose newest snapshot answers requests")
    command.add_argument(
        "--interval",
        help="time between batches, such as '1 minute' (default: catch up and stop)",
    )
    _add_format_options(command)

    command = add_command("run", _run, needs_store=False)
    command.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__}" for name, job in JOBS.items()
    )
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument("--data-dir", required=True, help="folder of the input tables")
    command.add_argument(
        "--output",
        help="new folder for the result in Parquet (default: show the first rows)",
    )
    command.add_argument(
        "--keep",
        help="folder in which to keep the store, models or tables that the job writes",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstone").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except (ValueError, SnapshotNotFoundError) as error:
        print(f"tillstone: {error}", file=sys.stderr)
        return 1
    return 0
