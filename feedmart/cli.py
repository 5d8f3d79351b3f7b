"""Run the jobs and reports from a shell or a scheduler. Every command prints its result as JSON.

The exit status is 1 for a failed build or an unknown channel, and 2 for an invalid argument.
"""

from __future__ import annotations

import json
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmart import schemas
from feedmart.plans import build, collect, daily, enrich, load, merge, refresh
from feedmart.ready_made import discover_queries
from feedmart.reports import core, documents, requests
from feedmart.session import start_session
from feedmart.sources.feed import MESSAGE_CAP
from feedmart.sources.media_lake import MediaLake, media_manifest
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store
from feedmart.sources.tables import Table
from feedmart.storage import scratch_scope
from feedmart.streaming import detections, feed, ingest, sessions
from feedmart.vision.detectors import Detector, FunctionDetector, make_colour_detector
from feedmart.vision.network import NetworkDetector

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_ARG_KWARGS = {"action": "store_true"}

_OPTIONS: dict[str, dict[str, Any]] = {
    "--store": {"required": True, "help": "folder of the tables"},
    "--ids-per-channel": {
        **_FLAG_ARG_KWARGS,
        "help": "the store identifies messages by channel and id",
    },
    "--feed": {"required": True, "help": "Parquet table of the collector's visits"},
    "--message-lake": {"required": True, "help": "folder of the JSON snapshots"},
    "--media-lake": {"required": True, "help": "folder of the attachments"},
    "--cap": {
        "type": int,
        "default": MESSAGE_CAP,
        "help": "most messages per snapshot",
    },
    "--no-cap": {**_FLAG_ARG_KWARGS, "help": "collect every message of a visit"},
    "--date": {**_DATE_ARG_KWARGS, "help": "the run date; default: today in UTC"},
    "--first": {**_DATE_ARG_KWARGS, "help": "first scrape day; default: the oldest"},
    "--last": {**_DATE_ARG_KWARGS, "help": "last scrape day; default: the newest"},
    "--classes": {"help": "Parquet label list; alone, it selects the colour detector"},
    "--network": {"help": "ONNX detection network whose outputs --classes names"},
    "--detector": {
        "metavar": "MODULE:FUNCTION",
        "help": "loader of your own detection function",
    },
    "--decoder": {
        "metavar": "MODULE:FUNCTION",
        "help": "your own function from file content to RGB pixels",
    },
    "--skip-empty": {
        **_FLAG_ARG_KWARGS,
        "help": "log attempts and do not retry images that showed nothing",
    },
    "--gate": {
        **_FLAG_ARG_KWARGS,
        "help": "skip the models that depend on a failed one, and fail",
    },
    "--no-gate": {
        **_FLAG_ARG_KWARGS,
        "help": "build every model and only report failed assertions",
    },
    "--quarantine": {
        **_FLAG_ARG_KWARGS,
        "help": "set aside the rows that would fail assertions",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; default: stop when caught up"
    },
    "--lateness": {
        "default": detections.WATERMARK_DELAY,
        "help": "how far out of order a row may come",
    },
    "--grain": {
        "choices": core.ACTIVITY_GRAINS,
        "default": "day",
        "help": "one point per day or per posting time",
    },
    "--requests": {"required": True, "help": "Parquet log of report requests"},
    "--database": {"required": True, "help": "name of the catalog database"},
    "--limit": {"type": int, "help": "number of results, 1 to 100"},
    "--literal": {**_FLAG_ARG_KWARGS, "help": "switch the wildcards off"},
    "--out": {"required": True, "help": "folder for the result"},
    "channel": {"help": "the exact channel name"},
    "keyword": {"help": "2 to 100 characters; %% and _ are wildcards"},
    "name": {"help": "name of the query"},
    "data_dir": {"help": "folder of the input tables"},
}
_STORE_OPTIONS = ("--store", "--ids-per-channel")
_WATCH_OPTIONS = (*_STORE_OPTIONS, "--every")
_LAKE_OPTIONS = (
    "--feed",
    "--message-lake",
    "--media-lake",
    "--date",
    "--cap",
    "--no-cap",
)
_DETECTOR_OPTIONS = ("--classes", "--network", "--detector", "--decoder")


class CommandContext:
    """Parsed arguments for a command, with accessors for the resources they configure."""

    def __init__(self, spark: SparkSession, args: Namespace) -> None:
        self.spark = spark
        self.args = args

    @property
    def day(self) -> date:
        return self.args.date or datetime.now(UTC).date()

    @property
    def cap(self) -> int | None:
        return None if self.args.no_cap else self.args.cap

    @property
    def store(self) -> Store:
        return Store(
            self.spark, self.args.store, ids_per_channel=self.args.ids_per_channel
        )

    @property
    def feed(self) -> DataFrame:
        return self.spark.read.schema(schemas.CHANNEL_FEED_SCHEMA).parquet(
            self.args.feed
        )

    @property
    def live_feed(self) -> DataFrame:
        return Table(self.spark, self.args.feed, schemas.CHANNEL_FEED_SCHEMA).stream()

    @property
    def messages(self) -> MessageLake:
        return MessageLake(self.spark, self.args.message_lake)

    @property
    def media(self) -> MediaLake:
        return MediaLake(self.spark, self.args.media_lake)

    @property
    def detector(self) -> Detector:
        decoder = pkgutil.resolve_name(self.args.decoder) if self.args.decoder else None
        if self.args.detector:
            return FunctionDetector(pkgutil.resolve_name(self.args.detector), decoder)
        if not self.args.classes:
            raise ValueError("give --classes or --detector")
        classes = self.spark.read.schema(schemas.DETECTOR_CLASSES_SCHEMA).parquet(
            self.args.classes
        )
        if self.args.network:
            return NetworkDetector(self.args.network, classes, decoder=decoder)
        return make_colour_detector(classes, decoder)

    def limit(self, default: int) -> int:
        return default if self.args.limit is None else self.args.limit


def _collect(run: CommandContext) -> Any:
    """Write one day's visits to the message and media lakes, and log attachments that could not be saved."""
    visits = collect.filter_visits_by_day(run.feed, run.day)
    collect.collect_messages(visits, run.messages, run.cap)
    attachments = collect.collect_media(visits, run.media, run.store, run.cap)
    return {"attachments": dict(attachments.groupBy("status").count().collect())}


def _load(run: CommandContext) -> Any:
    """Load one day's snapshots into the raw messages table."""
    return load.load_day(run.messages, run.store, run.day).counts


def _backfill(run: CommandContext) -> Any:
    """Load a range of days, oldest first."""
    return load.load_days(run.messages, run.store, run.args.first, run.args.last).counts


def _ingest(run: CommandContext) -> Any:
    """Incrementally load the snapshots that have arrived since the last run."""
    ingest.start_lake_ingest(
        run.messages, run.store, every=run.args.every
    ).awaitTermination()
    return {"stored": run.store.raw_messages.read().count()}


def _compact(run: CommandContext) -> Any:
    """Compact the snapshots for a date range into one typed table."""
    return load.compact_days(run.messages, run.store, run.args.first, run.args.last)


def _build_manifest(run: CommandContext) -> Any:
    """Write the media lake's file listing to the media_manifest table."""
    return {
        "files": run.store.publish(
            "media_manifest", media_manifest(run.media.files())
        ).count()
    }


def _enrich(run: CommandContext) -> Any:
    """Label the images of all pending messages."""
    job = enrich.enrich_with_log if run.args.skip_empty else enrich.enrich_images
    return job(run.store, run.media, run.detector).counts


def _relabel(run: CommandContext) -> Any:
    """Overwrite the stored detections using another detector, and write the relabelling_changes table."""
    changes = run.store.publish(
        "relabelling_changes", enrich.relabel_images(run.store, run.media, run.detector)
    )
    return {"classes": changes.count()}


def _build_warehouse(run: CommandContext) -> Any:
    """Rebuild and validate the warehouse."""
    gate = not run.args.no_gate
    result = (
        build.build_with_quarantine(run.store)
        if run.args.quarantine
        else build.build_warehouse(run.store, gate)
    )
    if gate:
        result.raise_if_failed()
    return result.outcomes()


def _run_daily(run: CommandContext) -> Any:
    """Run the collect, load, build and enrich steps for one day."""
    result = daily.run_daily_pipeline(
        run.day,
        run.feed,
        run.messages,
        run.media,
        run.store,
        run.detector,
        cap=run.cap,
        gate=run.args.gate,
    )
    return {
        "load": result.load.counts,
        "build": result.build.outcomes(),
        "enrichment": result.enrichment.counts,
    }


def _refresh(run: CommandContext) -> Any:
    """Refresh the current messages, stable channel keys and daily counts."""
    store = run.store
    merge.merge_edits(store, run.feed)
    merge.insert_new_channels(store, store.raw_messages.read())
    merge.refresh_activity(store)
    tables = (
        merge.current_messages(store),
        merge.stable_channels(store),
        merge.daily_activity(store),
    )
    return {table.path: table.version() for table in tables}


def _refresh_marts(run: CommandContext) -> Any:
    """Merge newly stored messages and detections into the incremental marts."""
    refresh.refresh_warehouse(run.store)
    return {table.path: table.version() for table in refresh.live_marts(run.store)}


def _register_tables(run: CommandContext) -> Any:
    """Register the tables and the staging view in the session catalog."""
    build.register_catalog(run.store, run.args.database)
    return [table.name for table in run.spark.catalog.listTables(run.args.database)]


def _await_stream(query: StreamingQuery) -> Any:
    query.awaitTermination()
    return {
        "batches": sum(progress.numInputRows > 0 for progress in query.recentProgress)
    }


def _watch_images(run: CommandContext) -> Any:
    """Label images as they land in the media lake."""
    ingest.start_lake_detection(
        run.media, run.store, run.detector, run.args.every
    ).awaitTermination()
    return {"labels": ingest.image_labels(run.store).read().count()}


def _watch_staging(run: CommandContext) -> Any:
    """Stage or quarantine messages as they are loaded."""
    return _await_stream(
        ingest.start_staging(run.store.raw_messages.stream(), run.store, run.args.every)
    )


def _watch_sessions(run: CommandContext) -> Any:
    """Update posting sessions as messages are loaded."""
    messages = run.store.raw_messages.stream()
    return _await_stream(
        sessions.start_posting_sessions(messages, run.store, every=run.args.every)
    )


def _watch_products(run: CommandContext) -> Any:
    """Update the top products for each one-week sliding window."""
    detection_stream = run.store.raw_detections.stream()
    return _await_stream(
        detections.start_top_products(detection_stream, run.store, every=run.args.every)
    )


def _watch_facts(run: CommandContext) -> Any:
    """Run a stream-stream join of detections to their messages."""
    detection_stream = run.store.raw_detections.stream()
    message_stream = run.store.raw_messages.stream()
    stream_options = {"lateness": run.args.lateness, "every": run.args.every}
    return _await_stream(
        detections.start_detection_facts(
            detection_stream, message_stream, run.store, **stream_options
        )
    )


def _watch_activity(run: CommandContext) -> Any:
    """Update daily message counts from the feed stream."""
    return _await_stream(
        feed.start_channel_activity(run.live_feed, run.store, run.args.every)
    )


def _watch_keywords(run: CommandContext) -> Any:
    """Emit alerts for feed messages that match previously searched keywords."""
    keywords = requests.get_searched_keywords(
        run.spark.read.schema(schemas.REPORT_REQUESTS_SCHEMA).parquet(run.args.requests)
    )
    return _await_stream(
        feed.start_keyword_alerts(run.live_feed, keywords, run.store, run.args.every)
    )


def _to_json_object(document: DataFrame) -> Any:
    return json.loads(documents.serialize_to_json(document).first().body)


def _report_top_products(run: CommandContext) -> Any:
    """Report the most frequently detected object classes."""
    limit = run.limit(core.DEFAULT_PRODUCT_LIMIT)
    return _to_json_object(
        documents.top_products_document(run.store.raw_detections.read(), limit)
    )


def _report_activity(run: CommandContext) -> Any:
    """Report daily message counts for one channel."""
    return _to_json_object(
        documents.activity_document(
            run.store.raw_messages.read(), run.args.channel, run.args.grain
        )
    )


def _search(run: CommandContext) -> Any:
    """Report the latest messages that match a keyword."""
    messages = run.store.raw_messages.read()
    limit = run.limit(core.DEFAULT_SEARCH_LIMIT)
    return _to_json_object(
        documents.search_document(messages, run.args.keyword, limit, run.args.literal)
    )


def _publish(run: CommandContext) -> Any:
    """Write the three reports as JSON files, with an activity document for every channel."""
    messages_df = run.store.raw_messages.read()
    detections_df = run.store.raw_detections.read()
    return {
        "documents": documents.publish_reports(
            messages_df, detections_df, run.args.keyword, run.args.out
        ).count()
    }


def _run_query(run: CommandContext) -> Any:
    """Run a predefined query on a dataset and write its result to a new Parquet directory."""
    queries = discover_queries()
    if run.args.name not in queries:
        raise ValueError(
            f"no query is called {run.args.name!r}; choose from {', '.join(sorted(queries))}"
        )
    queries[run.args.name](run.spark, run.args.data_dir).write.parquet(run.args.out)
    return {"rows": run.spark.read.parquet(run.args.out).count()}


_COMMANDS: dict[str, tuple[Callable[[CommandContext], Any], Sequence[str]]] = {
    "daily": (
        _run_daily,
        (*_STORE_OPTIONS, *_LAKE_OPTIONS, *_DETECTOR_OPTIONS, "--gate"),
    ),
    "collect": (_collect, (*_STORE_OPTIONS, *_LAKE_OPTIONS)),
    "load": (_load, (*_STORE_OPTIONS, "--message-lake", "--date")),
    "backfill": (_backfill, (*_STORE_OPTIONS, "--message-lake", "--first", "--last")),
    "ingest": (_ingest, (*_WATCH_OPTIONS, "--message-lake")),
    "compact": (_compact, (*_STORE_OPTIONS, "--message-lake", "--first", "--last")),
    "manifest": (_build_manifest, (*_STORE_OPTIONS, "--media-lake")),
    "enrich": (
        _enrich,
        (*_STORE_OPTIONS, "--media-lake", *_DETECTOR_OPTIONS, "--skip-empty"),
    ),
    "relabel": (_relabel, (*_STORE_OPTIONS, "--media-lake", *_DETECTOR_OPTIONS)),
    "build": (_build_warehouse, (*_STORE_OPTIONS, "--no-gate", "--quarantine")),
    "refresh": (_refresh, (*_STORE_OPTIONS, "--feed")),
    "refresh-marts": (_refresh_marts, _STORE_OPTIONS),
    "register": (_register_tables, (*_STORE_OPTIONS, "--database")),
    "watch-images": (
        _watch_images,
        (*_WATCH_OPTIONS, "--media-lake", *_DETECTOR_OPTIONS),
    ),
    "watch-staging": (_watch_staging, _WATCH_OPTIONS),
    "watch-sessions": (_watch_sessions, _WATCH_OPTIONS),
    "watch-products": (_watch_products, _WATCH_OPTIONS),
    "watch-facts": (_watch_facts, (*_WATCH_OPTIONS, "--lateness")),
    "watch-activity": (_watch_activity, (*_WATCH_OPTIONS, "--feed")),
    "watch-keywords": (_watch_keywords, (*_WATCH_OPTIONS, "--feed", "--requests")),
    "top-products": (_report_top_products, (*_STORE_OPTIONS, "--limit")),
    "activity": (_report_activity, (*_STORE_OPTIONS, "channel", "--grain")),
    "search": (_search, (*_STORE_OPTIONS, "keyword", "--limit", "--literal")),
    "publish": (_publish, (*_STORE_OPTIONS, "keyword", "--out")),
    "query": (_run_query, ("name", "data_dir", "--out")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its scratch space and return its exit status."""
    args = _build_parser().parse_args(argv)
    spark = start_session()
    try:
        with scratch_scope(spark):
            print(
                json.dumps(
                    args.handler(CommandContext(spark, args)), ensure_ascii=False
                )
            )
    except (build.BuildFailedError, core.ChannelNotFoundError, ValueError) as error:
        print(f"feedmart: {error}", file=sys.stderr)
        return 2 if isinstance(error, ValueError) else 1
    return 0
