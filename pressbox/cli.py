"""The command line. It exits with 1 if a season was refused or a check failed, so a scheduler notices."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pressbox.catalog import JOBS, STREAMING_JOBS
from pressbox.datasets import CORE_DATASETS, DATASETS
from pressbox.errors import MissingSeasonError, PressboxError
from pressbox.gold.refresh import refresh_game_summary
from pressbox.gold.star import (
    STAR_SCHEMA_EXPECTATIONS,
    StarInputs,
    build_star_schema,
    get_complete_seasons,
    get_star_table,
)
from pressbox.gold.warehouse import Warehouse, publish_tables
from pressbox.plans.backfill import Backfill
from pressbox.plans.bronze import (
    ingest_each_season,
    ingest_landed,
    ingest_text,
    list_landed_seasons,
)
from pressbox.plans.loads import LoadReport
from pressbox.plans.refine import LAYERS, bronze_to_silver
from pressbox.plans.silver import clean_silver
from pressbox.quality.changes import dry_run_clean
from pressbox.quality.profiles import MAX_PREVIEW_COLUMNS, preview_columns
from pressbox.sources.fetched import fetch_extract
from pressbox.sources.landing import TEXT_FORMATS, read_extract
from pressbox.sources.parquet import write_parquet
from pressbox.sources.schemas import FEED_SCHEMAS
from pressbox.sources.tables import BY_SEASON, LOADED_AT, Lake
from pressbox.streaming.feeds import FILES_PER_BATCH, read_feed

Args = argparse.Namespace
LoadReports = Iterable[LoadReport]


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


# Options that several commands take.
SHARED_OPTIONS = {
    "dataset": {"choices": DATASETS},
    "--landing": {
        "required": True,
        "help": "folder of landed extracts; may hold {season} for loads",
    },
    "--lake": {"required": True, "help": "storage root of the lake"},
    "--season": {
        "type": int,
        "nargs": "+",
        "help": "one or more seasons (default: all that are found)",
    },
    "--schema": {"help": "the columns to load, such as 'game_id string, season int'"},
    "--partition-by": {
        "nargs": "*",
        "default": BY_SEASON,
        "help": "with season among them, it can be reloaded alone",
    },
    "--rules": {
        "type": _json_file,
        "help": "JSON file of row rules: each name with the SQL condition that breaks it",
    },
}
# Reports of one line per season and column, or per table and test, fit within this many.
MAX_REPORT_LINES = 10_000


def ingest(spark: SparkSession, args: Args) -> LoadReports:
    """Load a dataset's landed seasons into bronze."""
    lake = Lake.at(spark, args.lake)
    dataset = DATASETS[args.dataset]
    if args.format == "parquet":
        return [
            ingest_landed(
                lake, dataset, args.landing, args.season, partition_by=args.partition_by
            )
        ]
    schema = args.schema or FEED_SCHEMAS.get(dataset.name)
    if schema is None:
        raise PressboxError(f"{dataset.name} has no declared schema; pass --schema")
    path = f"{args.landing}/{dataset.name}.{args.format}"
    options = dict(args.option, partition_by=args.partition_by)
    return [
        ingest_text(lake, dataset, path, args.format, schema, args.season, **options)
    ]


def fetch(spark: SparkSession, args: Args) -> LoadReports:
    """Download seasons of a dataset with a provider's Python client, and load them into bronze."""
    client = pkgutil.resolve_name(args.client)

    def download(season: int) -> DataFrame:
        return fetch_extract(spark, client, [season], args.schema)

    return [
        ingest_each_season(
            Lake.at(spark, args.lake), DATASETS[args.dataset], download, args.season
        )
    ]


def clean(spark: SparkSession, args: Args) -> LoadReports:
    """Clean a dataset's bronze seasons into silver."""
    layout = {"partition_by": args.partition_by, "loaded_at": args.loaded_at}
    return [
        clean_silver(
            Lake.at(spark, args.lake),
            DATASETS[args.dataset],
            args.season,
            rules=args.rules,
            **layout,
        )
    ]


def diff(spark: SparkSession, args: Args) -> None:
    """Show what cleaning a dataset again would change in silver, without writing anything."""
    changes = dry_run_clean(
        Lake.at(spark, args.lake),
        DATASETS[args.dataset],
        [*BY_SEASON, *args.key],
        args.season,
    )
    changes.orderBy("season", "column_name").show(MAX_REPORT_LINES, truncate=False)


def refine(spark: SparkSession, args: Args) -> LoadReports:
    """Ingest and then clean the same seasons of a dataset."""
    lake = Lake.at(spark, args.lake)
    dataset = DATASETS[args.dataset]
    return bronze_to_silver(
        lake,
        dataset,
        args.landing,
        args.season,
        partition_by=args.partition_by,
        rules=args.rules,
    )


def backfill(spark: SparkSession, args: Args) -> LoadReports:
    """Load many datasets and seasons; run it again after a stop to do what is left."""
    datasets = [DATASETS[name] for name in dict.fromkeys(args.datasets)]
    seasons = args.season or list_landed_seasons(spark, args.landing, datasets)
    job = Backfill(Lake.at(spark, args.lake), args.landing, seasons, args.name)
    job.run(datasets, args.layers)
    return [report.raise_if_refused() for report in job.reports(datasets, args.layers)]


def preview(spark: SparkSession, args: Args) -> None:
    """Show the first columns of a landed dataset."""
    for ordinal, name, data_type in preview_columns(
        DATASETS[args.dataset].load(spark, args.landing), args.columns
    ):
        print(f"{ordinal:3} {name} {data_type}")


def run(spark: SparkSession, args: Args) -> None:
    """Run a report, gold or model job by name."""
    job = JOBS[args.job]
    result = job(
        spark,
        args.landing,
        **_get_job_options(job, lake_root=args.lake, rules=args.rules),
    )
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=40)


def refresh(spark: SparkSession, args: Args) -> None:
    """Rebuild the game summary for the seasons that received plays since the last refresh."""
    seasons = refresh_game_summary(
        Lake.at(spark, args.lake), read_extract(spark, args.landing, "pbp"), args.until
    )
    print(f"seasons rebuilt: {', '.join(map(str, seasons)) or 'none'}")


def gold(spark: SparkSession, args: Args) -> None:
    """Build seasons of the gold dimensions and facts from silver."""
    lake = Lake.at(spark, args.lake)
    seasons = args.season or get_complete_seasons(lake)
    if not seasons:
        raise PressboxError("silver holds no season with schedules, plays and rosters")
    tables = build_star_schema(lake, StarInputs.silver(lake, seasons))
    print(f"built {', '.join(tables)} for {', '.join(map(str, seasons))}")


def publish(spark: SparkSession, args: Args) -> None:
    """Test seasons of the stored gold dimensions and facts, and send them to a warehouse."""
    lake = Lake.at(spark, args.lake)
    warehouse = Warehouse(args.format, args.options)
    tables = {
        name: get_star_table(lake, name).read() for name in STAR_SCHEMA_EXPECTATIONS
    }
    stored = get_star_table(lake, "dim_game").seasons()
    if missing := sorted(set(args.season or ()) - set(stored)):
        raise MissingSeasonError(lake.path("gold", "dim_game"), missing)
    publish_tables(
        lake, tables, args.season or stored, STAR_SCHEMA_EXPECTATIONS, warehouse
    ).show(MAX_REPORT_LINES, truncate=False)


def stream(spark: SparkSession, args: Args) -> None:
    """Start or resume a streaming job."""
    start, feeds = STREAMING_JOBS[args.job]
    streams = (
        read_feed(spark, args.feeds, name, args.files_per_batch) for name in feeds
    )
    start(
        Lake.at(spark, args.lake), *streams, interval=args.interval
    ).awaitTermination()


def _get_job_options(job: Callable, **options: object) -> dict[str, object]:
    """The options that were given. One that the job cannot use is an error rather than ignored."""
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := sorted(set(given) - set(inspect.signature(job).parameters)):
        raise PressboxError(f"{job.__name__} takes no {' or '.join(unknown)}")
    return given


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="pressbox", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: str, **settings: object
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **settings
        )
        options.set_defaults(action=action)
        for name in shared:
            options.add_argument(name, **SHARED_OPTIONS[name])
        return options

    options = command(
        ingest,
        "dataset",
        "--landing",
        "--lake",
        "--season",
        "--schema",
        "--partition-by",
    )
    options.add_argument(
        "--format", choices=["parquet", *TEXT_FORMATS], default="parquet"
    )
    options.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        help="for text, such as: multiLine false",
    )

    options = command(fetch, "dataset", "--lake", "--schema")
    options.add_argument("--season", type=int, nargs="+", required=True)
    options.add_argument(
        "--client",
        required=True,
        help="module:function that returns the table of one season",
    )

    options = command(
        clean, "dataset", "--lake", "--season", "--partition-by", "--rules"
    )
    options.add_argument(
        "--loaded-at",
        default=LOADED_AT,
        help="name of the load-time column; '' for none",
    )

    options = command(diff, "dataset", "--lake")
    options.add_argument("--season", type=int, nargs="+", required=True)
    options.add_argument(
        "--key",
        nargs="+",
        required=True,
        help="the silver columns that identify a row in a season",
    )

    command(
        refine,
        "dataset",
        "--landing",
        "--lake",
        "--season",
        "--partition-by",
        "--rules",
    )

    options = command(backfill, "--landing", "--lake", "--season")
    options.add_argument(
        "--datasets",
        nargs="+",
        choices=DATASETS,
        default=[core.name for core in CORE_DATASETS],
    )
    options.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    options.add_argument(
        "--name",
        default="backfill",
        help="the same name resumes, a new one starts over",
    )

    options = command(preview, "dataset", "--landing")
    options.add_argument("--columns", type=int, default=MAX_PREVIEW_COLUMNS)

    listing = "\n".join(
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    listed = {
        "epilog": f"jobs:\n{listing}",
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    options = command(run, "--landing", "--rules", **listed)
    options.add_argument("job", choices=JOBS, metavar="job")
    options.add_argument(
        "--lake",
        help="where the job stores its tables (default: a trial run that keeps none)",
    )
    options.add_argument(
        "--output",
        help="a new folder for the whole result (default: show its first rows)",
    )

    options = command(refresh, "--landing", "--lake")
    options.add_argument(
        "--until", help="take in rows received up to this UTC time (default: all)"
    )

    command(gold, "--lake", "--season")

    options = command(publish, "--lake", "--season")
    options.add_argument(
        "--format", required=True, help="a Spark data source, such as jdbc"
    )
    options.add_argument(
        "--options",
        required=True,
        type=_json_file,
        help="JSON file of its options, with {table}",
    )

    options = command(stream, "--lake")
    options.add_argument("job", choices=STREAMING_JOBS)
    options.add_argument(
        "--feeds",
        required=True,
        help="folder with one folder of arriving files per feed",
    )
    options.add_argument(
        "--interval",
        help="such as '1 minute' (default: take what has arrived, then end)",
    )
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on the session that ``spark-submit`` or the defaults describe."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", stream=sys.stdout
    )
    logging.getLogger("pressbox").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"pressbox {args.action.__name__}"
    ).getOrCreate()
    try:
        reports = args.action(spark, args) or ()
    except PressboxError as error:
        print(f"pressbox: {error}", file=sys.stderr)
        return 1
    return 0 if all(report.succeeded for report in reports) else 1
