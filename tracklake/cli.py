"""Command-line interface with one subcommand per job, run against the lake given by `--lake`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from tracklake.errors import HiddenInputFileError, InsufficientData, NotStored
from tracklake.models.clustering import (
    CLUSTER_COUNT,
    SWEPT_CLUSTER_COUNTS,
    sweep_cluster_counts,
)
from tracklake.models.popularity import ForestSettings
from tracklake.operators.clean import clean_tracks
from tracklake.operators.neighbors import APPROXIMATE_EFFORT, all_neighbors
from tracklake.operators.recommend import SIMILAR_COUNT, similar_tracks
from tracklake.operators.scaling import Catalogue
from tracklake.plans import (
    bronze,
    bundles,
    gold,
    incremental,
    inventory,
    silver,
    training,
)
from tracklake.plans.batch import run_batch, run_updates
from tracklake.plans.exploration import explore
from tracklake.plans.maintenance import MIN_INCREMENTS, compact_lake
from tracklake.plans.outcomes import Outcome, outcome_table, publish, written_outcome
from tracklake.plans.report import write_report
from tracklake.plans.requests import REQUEST_RECOMMENDATIONS, answer_request_table
from tracklake.plans.trial import run_trial
from tracklake.schemas import SIMILAR_REQUESTS, TRACK_UPDATES
from tracklake.session import start_session
from tracklake.sources.exports import FixedPathFolder, export_csv, export_json
from tracklake.sources.lake import Lake
from tracklake.streaming import updates
from tracklake.streaming.feeds import watch_parquet
from tracklake.streaming.landing import start_landing_stream
from tracklake.streaming.requests import RequestService

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 1000

_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    HiddenInputFileError,
    InsufficientData,
    NotStored,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. Return 0 on success, or 1 on an expected input or output error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracklake").setLevel(logging.INFO)
    try:
        args.job(
            Lake(start_session(f"tracklake {args.command}"), args.lake, args.exports),
            args,
        )
    except _USER_ERRORS as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. Each job's docstring is used as its help text."""
    parser = ArgumentParser(
        prog="tracklake", description="Spark jobs for music-track catalogues."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, job: Callable[[Lake, Namespace], None], **positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--lake", required=True, help="root folder of the tables"
        )
        subparser.add_argument(
            "--exports", help="folder in which exports get paths that never change"
        )
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    landing_arg = {"landing": "folder of CSV deliveries"}
    updates_arg = {"updates": "Parquet files of track updates"}
    requests_arg = {"requests": "Parquet files of requests for similar tracks"}

    add_command("run", _run_batch_pipeline, **landing_arg)
    add_command("validate", _validate_landing, **landing_arg)
    add_command("bronze", _load_bronze, **landing_arg).add_argument(
        "--by-header",
        action="store_true",
        help="match columns by name, not by position",
    )
    add_command("ingest", _ingest_export, export="Parquet files of raw tracks")
    add_command("merge", _merge, **updates_arg)
    add_command("silver", _build_silver).add_argument(
        "--records",
        help="Parquet dump of keyed JSON records to read instead of stored bronze",
    )
    add_command("gold", _build_gold).add_argument(
        "--products",
        nargs="+",
        choices=gold.PRODUCTS,
        default=gold.PRODUCTS,
        help="default: all",
    )
    add_command("report", _build_report)
    add_command("explore", _explore)
    add_command("records", _publish_records)
    export_parser = add_command(
        "export", _export, layer="such as silver", table="such as tracks"
    )
    export_parser.add_argument("--format", choices=("csv", "json"), default="csv")
    export_parser.add_argument(
        "--to", help="the folder to write, which may hold an earlier export"
    )
    preview_parser = add_command("preview", _preview, layer="such as bronze")
    preview_parser.add_argument(
        "table", nargs="?", help="by default, every table of the layer"
    )
    preview_parser.add_argument(
        "-n", type=int, default=bronze.PREVIEW_SIZE, help="records to show"
    )
    add_command("sweep-clusters", _sweep_clusters).add_argument(
        "-k",
        type=int,
        nargs="+",
        default=SWEPT_CLUSTER_COUNTS,
        help="numbers of clusters to try",
    )
    clusters_parser = add_command("train-clusters", _train_clusters)
    clusters_parser.add_argument(
        "-k", type=int, default=CLUSTER_COUNT, help="number of clusters"
    )
    popularity_parser = add_command("train-popularity", _train_popularity)
    popularity_parser.add_argument("--trees", type=int, default=ForestSettings.trees)
    popularity_parser.add_argument(
        "--max-depth", type=int, default=ForestSettings.max_depth
    )
    for train_parser in (clusters_parser, popularity_parser):
        train_parser.add_argument(
            "--no-save",
            dest="save",
            action="store_false",
            help="leave the saved model alone",
        )
    add_command("trial", _run_trial)
    add_command("score", _score, tracks="Parquet files of tracks with a row_no")
    similar_parser = add_command("similar", _show_similar_tracks)
    similar_parser.add_argument("--track", help="track id; by default a random track")
    similar_parser.add_argument(
        "-n", type=int, default=SIMILAR_COUNT, help="number of tracks to list"
    )
    neighbors_parser = add_command("neighbors", _build_neighbors)
    neighbors_parser.add_argument(
        "-n", type=int, default=SIMILAR_COUNT, help="neighbours per track"
    )
    neighbors_parser.add_argument(
        "--approximate", action="store_true", help="miss a few, to be faster"
    )
    add_command("answer", _answer_requests, **requests_arg)
    add_command("update", _apply_updates, **updates_arg)
    add_command("update-all", _update_and_rebuild).add_argument(
        "batches", nargs="+", help="Parquet files of track updates, one path per batch"
    )
    for stream_parser in (
        add_command("stream-landing", _stream_landing, **landing_arg),
        add_command("stream-updates", _stream_updates, **updates_arg),
        add_command("stream-counts", _stream_counts, **updates_arg),
        add_command("stream-labels", _stream_labels, **updates_arg),
        add_command("stream-requests", _stream_requests, **requests_arg),
    ):
        stream_parser.add_argument(
            "--interval",
            help='keep running, with a batch this often, such as "1 minute"',
        )
    add_command("counts", _show_counts)
    add_command("compact", _compact).add_argument(
        "--min-increments",
        type=int,
        default=MIN_INCREMENTS,
        help="leave tables with fewer alone",
    )
    add_command("superseded", _list_superseded)
    return parser


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_outcomes(lake: Lake, outcomes: Iterable[Outcome]) -> None:
    _show(outcome_table(lake.spark, outcomes))


def _run_batch_pipeline(lake: Lake, args: Namespace) -> None:
    """Run every batch stage: bronze, silver, gold, chart data and both models."""
    _show_outcomes(lake, run_batch(lake, args.landing))


def _validate_landing(lake: Lake, args: Namespace) -> None:
    """Count the valid lines in each landing file and quarantine invalid lines."""
    summary_df = bronze.validate_lines(lake, bronze.parse_landing(lake, args.landing))
    _show(lake.table("audit", "deliveries").replace(summary_df).orderBy("file_name"))


def _load_bronze(lake: Lake, args: Namespace) -> None:
    """Overwrite bronze with the tracks from a landing directory."""
    load = bronze.load_by_header if args.by_header else bronze.load_landing
    _show_outcomes(lake, [load(lake, args.landing)])
    if args.by_header:
        _show(lake.table("audit", bronze.DELIVERY_LAYOUTS).read().orderBy("file_name"))


def _ingest_export(lake: Lake, args: Namespace) -> None:
    """Overwrite bronze with the tracks from a typed Parquet export."""
    _show_outcomes(
        lake, [bronze.ingest_export(lake, lake.spark.read.parquet(args.export))]
    )


def _merge(lake: Lake, args: Namespace) -> None:
    """Merge track updates into bronze."""
    _show_outcomes(
        lake, [bronze.merge_updates(lake, lake.spark.read.parquet(args.updates))]
    )


def _build_silver(lake: Lake, args: Namespace) -> None:
    """Rebuild and export silver."""
    if args.records:
        outcome = silver.refresh_silver_from_records(
            lake, lake.spark.read.parquet(args.records)
        )
    else:
        outcome = silver.refresh_silver(lake)
    _show_outcomes(lake, [outcome])


def _build_gold(lake: Lake, args: Namespace) -> None:
    """Rebuild and export gold, rebuilding silver first if it is missing."""
    _show_outcomes(lake, gold.refresh_gold(lake, args.products))


def _build_report(lake: Lake, args: Namespace) -> None:
    """Write the data for each chart from the stored gold tables."""
    _show_outcomes(lake, write_report(lake))


def _explore(lake: Lake, args: Namespace) -> None:
    """Run exploratory analysis on silver and write each section's results."""
    _show_outcomes(lake, explore(lake))


def _publish_records(lake: Lake, args: Namespace) -> None:
    """Publish silver and the gold products as keyed JSON records."""
    silver_outcome = silver.publish_silver_records(lake, lake.silver.read())
    _show_outcomes(
        lake,
        [
            silver_outcome,
            *bundles.publish_bundle_records(lake, gold.load_gold_bundle(lake)),
        ],
    )


def _export(lake: Lake, args: Namespace) -> None:
    """Export a stored table as CSV or JSON and print the output path."""
    write = export_json if args.format == "json" else export_csv
    name = f"{args.layer}_{args.table}_{args.format}"
    destination = FixedPathFolder(lake.spark, args.to) if args.to else lake.export(name)
    print(write(lake.table(args.layer, args.table).read(), destination))


def _preview(lake: Lake, args: Namespace) -> None:
    """Show the first records of the stored tables in a layer."""
    table_names = [args.table] if args.table else lake.stored_names(args.layer)
    if not table_names:
        raise NotStored(f"nothing is stored in layer {args.layer}")
    for name in table_names:
        print(f"{args.layer}/{name}")
        inventory.preview(lake, args.layer, name, args.n).show(args.n, truncate=False)


def _sweep_clusters(lake: Lake, args: Namespace) -> None:
    """Compare inertia and silhouette scores across cluster counts."""
    sweep_df = sweep_cluster_counts(Catalogue.of(lake.silver.read()), args.k)
    _show(sweep_df.select("k", "inertia", "silhouette").distinct().orderBy("k"))


def _train_clusters(lake: Lake, args: Namespace) -> None:
    """Train, evaluate and save the clustering model."""
    result = training.train_cluster_model(lake, lake.silver.read(), args.k, args.save)
    _show(result.profile.orderBy("cluster"))


def _train_popularity(lake: Lake, args: Namespace) -> None:
    """Train, evaluate and save the popularity model."""
    settings = ForestSettings(trees=args.trees, max_depth=args.max_depth)
    result = training.train_popularity_model(
        lake, lake.silver.read(), settings, args.save
    )
    _show(result.metrics)
    _show(result.importance.orderBy("rank_no"))


def _run_trial(lake: Lake, args: Namespace) -> None:
    """Retrain both models without saving them, and compare them with the saved ones."""
    _show(run_trial(lake).scores.orderBy("version"))


def _score(lake: Lake, args: Namespace) -> None:
    """Assign clusters and predict popularity for another catalogue using the saved models."""
    tracks_df = clean_tracks(lake.spark.read.parquet(args.tracks))
    _show_outcomes(lake, training.score_tracks(lake, tracks_df))


def _show_similar_tracks(lake: Lake, args: Namespace) -> None:
    """List the tracks most similar to a given track by audio features."""
    _show(similar_tracks(Catalogue.of(lake.silver.read()), args.track, args.n))


def _build_neighbors(lake: Lake, args: Namespace) -> None:
    """Compute and write the nearest neighbors of every track."""
    search_effort = APPROXIMATE_EFFORT if args.approximate else 1.0
    neighbors_df = all_neighbors(
        Catalogue.of(lake.silver.read()), args.n, search_effort
    )
    _show_outcomes(lake, [publish(lake, "gold", "track_neighbors", neighbors_df)])


def _answer_requests(lake: Lake, args: Namespace) -> None:
    """Generate recommendations for a table of similar-track requests."""
    recommendations_df = answer_request_table(
        lake, lake.spark.read.parquet(args.requests), lake.silver.read()
    )
    _show_outcomes(
        lake, [written_outcome("gold", REQUEST_RECOMMENDATIONS, recommendations_df)]
    )


def _apply_updates(lake: Lake, args: Namespace) -> None:
    """Apply one batch of updates to bronze, silver and the gold aggregates."""
    incremental.apply_updates(
        lake, lake.spark.read.parquet(args.updates), incremental.LIVE_TABLES
    )


def _update_and_rebuild(lake: Lake, args: Namespace) -> None:
    """Merge updates into bronze, then rebuild silver, all gold tables, exports and chart data."""
    _show_outcomes(lake, run_updates(lake, map(lake.spark.read.parquet, args.batches)))


def _stream_landing(lake: Lake, args: Namespace) -> None:
    """Upsert incoming CSV files into bronze."""
    start_landing_stream(lake, args.landing, args.interval).awaitTermination()


def _stream_updates(lake: Lake, args: Namespace) -> None:
    """Apply incoming updates to bronze, silver and the gold aggregates."""
    stream_df = watch_parquet(lake.spark, args.updates, TRACK_UPDATES)
    updates.start_update_stream(
        lake, stream_df, incremental.LIVE_TABLES, args.interval
    ).awaitTermination()


def _stream_counts(lake: Lake, args: Namespace) -> None:
    """Aggregate incoming updates into the hourly monitoring counts."""
    stream_df = watch_parquet(lake.spark, args.updates, TRACK_UPDATES)
    updates.start_hourly_count_stream(lake, stream_df, args.interval).awaitTermination()


def _stream_labels(lake: Lake, args: Namespace) -> None:
    """Assign clusters to incoming updates using the saved clustering model."""
    stream_df = watch_parquet(lake.spark, args.updates, TRACK_UPDATES)
    model = training.load_cluster_model(lake)
    updates.start_cluster_assignment_stream(
        lake, stream_df, model.scaler, model.centers, args.interval
    ).awaitTermination()


def _stream_requests(lake: Lake, args: Namespace) -> None:
    """Generate recommendations for incoming similar-track requests."""
    stream_df = watch_parquet(lake.spark, args.requests, SIMILAR_REQUESTS)
    service = RequestService(lake, Catalogue.of(lake.silver.read()))
    service.follow(stream_df, args.interval).awaitTermination()


def _show_counts(lake: Lake, args: Namespace) -> None:
    """Show the record count for each layer."""
    _show(inventory.layer_counts(lake).orderBy("layer"))


def _compact(lake: Lake, args: Namespace) -> None:
    """Compact the increments written by updates and streams to keep reads fast."""
    _show_outcomes(lake, compact_lake(lake, args.min_increments))


def _list_superseded(lake: Lake, args: Namespace) -> None:
    """List the directories of superseded versions, which a retention policy may remove."""
    for path in lake.superseded():
        print(path)
