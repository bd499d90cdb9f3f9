"""The command line. A location is a path if it has a slash, else a name in the catalog."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmate import queries
from shelfmate.operators.lists import list_changes
from shelfmate.plans import direct, incremental, intake, stages
from shelfmate.plans.progress import ProgressTracker
from shelfmate.plans.runs import StageError, run_stages
from shelfmate.session import build_session
from shelfmate.settings import GROUPED, UNGROUPED, Settings
from shelfmate.sources import catalog, inputs
from shelfmate.sources.live_tables import LiveTables
from shelfmate.sources.warehouse import IncompleteTableError, Warehouse
from shelfmate.streaming import jobs
from shelfmate.streaming.feeds import read_parquet_stream

logger = logging.getLogger("shelfmate")

MAX_DISPLAY_ROWS = 20
DERIVED_TABLES = {
    "features": incremental.VECTORS,
    "neighbors": incremental.NEIGHBORS,
    "pairs": incremental.PAIRS,
    "lists": incremental.LISTS,
}
OPTIONS = {
    "--source": {"required": True, "help": "location of the input"},
    "--output": {
        "required": True,
        "help": "folder of the stored tables, or a run's database",
    },
    "--models": {"help": "folder of the saved hash models"},
    "--legacy": {
        "action": "store_true",
        "help": "the source has the older, wider layout",
    },
    "--groups": {"type": int, "help": "user groups (default 10); 0 for none"},
    "--hash-tables": {
        "type": int,
        "help": "default 2, without groups 3; 0 searches exactly",
    },
    "--max-distance": {
        "type": float,
        "help": "bound on the Jaccard distance (default 0.8)",
    },
    "--depth": {
        "type": int,
        "help": "books per liked book (default 10, without groups 50)",
    },
    "--seed": {"type": int, "help": "seed of new hash models"},
    "--keep-liked": {
        "action": "store_true",
        "help": "allow liked books in a user's list",
    },
    "--farthest-first": {
        "action": "store_true",
        "help": "rank single matches by falling distance",
    },
    "--run": {"required": True, "help": "folder or database of a finished run"},
    "--run-id": {"help": "go on after the finished steps of a run with this id"},
    "--groups-per-write": {
        "type": int,
        "help": "store pairs in steps of this many groups",
    },
    "--publish": {
        "metavar": "TABLE",
        "help": "also overwrite this catalog table with the result",
    },
    "--views": {
        "action": "store_true",
        "help": "show the stored tables to SQL, as views",
    },
    "--group": {"type": int, "required": True, "help": "the group to rebuild"},
    "--derive": {
        "nargs": "*",
        "default": [],
        "choices": DERIVED_TABLES,
        "help": "tables to keep",
    },
    "--interval": {
        "help": "time between batches, such as '1 minute'; else catch up and end"
    },
    "--table": {"help": "show the first rows of this table instead"},
}
SETTINGS_OPTIONS = (
    "--groups",
    "--hash-tables",
    "--max-distance",
    "--depth",
    "--seed",
    "--keep-liked",
)
ORDER_OPTION = "--farthest-first"
PUBLISH_OPTIONS = ("--publish", "--views")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all three stages, from behavior to stored lists."""
    lists = run_stages(
        spark,
        args.source,
        args.output,
        args.models,
        _build_settings(args),
        _get_reader(args),
        args.run_id,
        args.groups_per_write,
    )
    _publish(spark, lists, args)


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage one: store user groups, id mappings and feature vectors."""
    behavior = _get_reader(args)(spark, args.source)
    stages.prepare_features(
        behavior, _open_warehouse(spark, args), _build_settings(args)
    )


def similarity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage two: store similar book pairs."""
    stages.find_similar_books(
        _open_warehouse(spark, args), _build_settings(args), args.models
    )


def recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage three: store a list for every user."""
    _publish(
        spark,
        stages.recommend(
            _open_warehouse(spark, args), _build_settings(args), args.models
        ),
        args,
    )


def run_direct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the lists of an exact run without storing its pairs, for large catalogs."""
    lists = direct.recommend(
        _get_reader(args)(spark, args.source), _build_settings(args)
    )
    warehouse = _open_warehouse(spark, args)
    ProgressTracker(warehouse).reopen([stages.LISTS_STEP])
    _publish(spark, warehouse.overwrite(stages.LISTS, lists), args)


def rebuild_group(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one group's pairs from fresh behavior."""
    behavior = _get_reader(args)(spark, args.source)
    warehouse = _open_warehouse(spark, args)
    stages.rebuild_group(
        behavior, warehouse, _build_settings(args), args.group, args.models
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start live tables from a behavior table."""
    tables = LiveTables(spark, args.output)
    behavior = _get_reader(args)(spark, args.source)
    with tables.batch():
        incremental.load(
            tables,
            behavior,
            _get_derived_tables(args),
            _build_settings(args),
            args.models,
        )


def adopt_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start live tables from the tables of a finished run, to keep its lists current."""
    tables = LiveTables(spark, args.output)
    finished = catalog.open_warehouse(spark, args.run)
    with tables.batch():
        incremental.adopt_run(tables, finished, _build_settings(args), args.models)


def apply_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one batch of changes into live tables."""
    tables = LiveTables(spark, args.output)
    with tables.batch():
        incremental.apply_changes(tables, inputs.read_changes(spark, args.source))


def follow_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep live tables current from a folder of change files."""
    changes = read_parquet_stream(spark, args.source, inputs.CHANGES_SCHEMA)
    jobs.follow_changes(
        changes, LiveTables(spark, args.output), args.interval
    ).awaitTermination()


def follow_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build live tables from a folder of event files and keep them current."""
    events = read_parquet_stream(spark, args.source, inputs.EVENTS_SCHEMA)
    tables = LiveTables(spark, args.output)
    options = (
        _get_derived_tables(args),
        args.interval,
        _build_settings(args),
        args.models,
    )
    jobs.follow_events(events, tables, *options).awaitTermination()


def follow_trends(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each day's most favorited books current from a folder of event files."""
    events = read_parquet_stream(spark, args.source, inputs.EVENTS_SCHEMA)
    tables = LiveTables(spark, args.output)
    jobs.follow_trends(events, tables, interval=args.interval).awaitTermination()


def answer_favorites(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the favorites in a folder of event files from the tables of a run without groups."""
    events = read_parquet_stream(spark, args.source, inputs.EVENTS_SCHEMA)
    tables = LiveTables(spark, args.output)
    finished = catalog.open_warehouse(spark, args.run or args.output)
    pairs = stages.read_decoded_pairs(finished, UNGROUPED)
    behavior = finished.read(stages.UNGROUPED_BEHAVIOR)
    answers = jobs.answer_favorites(
        events, behavior, pairs, tables, interval=args.interval
    )
    answers.awaitTermination()


def export_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store, beside a run's lists, the entries by which they differ from an earlier run's."""
    earlier = catalog.open_warehouse(spark, args.run)
    warehouse = _open_warehouse(spark, args)
    changes = list_changes(earlier.read(stages.LISTS), warehouse.read(stages.LISTS))
    warehouse.overwrite(stages.LIST_CHANGES, changes)


def publish_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a catalog table with the current lists of live tables."""
    catalog.publish_table(
        LiveTables(spark, args.output).read(incremental.LISTS), args.table
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split raw behavior into sound and quarantined rows, and count the latter by reason."""
    raw = _get_reader(args)(spark, args.source)
    warehouse = _open_warehouse(spark, args)
    intake.quarantine_invalid_rows(raw, warehouse).groupBy("reason").count().show()


def inspect_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the current database's tables and columns, with row and null counts."""
    database = spark.catalog.currentDatabase()
    if args.table:
        catalog.preview_table(spark, database, args.table).show(catalog.PREVIEW_ROWS)
        return
    for column in catalog.inspect_database(spark, database).toLocalIterator():
        print(*column, sep="\t")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = available_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The queries that the modules of ``shelfmate.queries`` export."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{found.name}")
        for found in pkgutil.iter_modules(queries.__path__)
        if found.name not in ("common", "sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmate", description=__doc__)
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    parser.add_argument(
        "--database", help="the database of tables that are named without one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(handler: Callable, *options: str) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler, farthest_first=False)
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        return command

    places = ("--source", "--output")
    restarts = ("--run-id", "--groups-per-write")
    add(
        run,
        *places,
        "--models",
        "--legacy",
        *SETTINGS_OPTIONS,
        ORDER_OPTION,
        *restarts,
        *PUBLISH_OPTIONS,
    )
    add(features, *places, "--legacy", *SETTINGS_OPTIONS)
    add(similarity, "--output", "--models", *SETTINGS_OPTIONS)
    add(
        recommend,
        "--output",
        "--models",
        *SETTINGS_OPTIONS,
        ORDER_OPTION,
        *PUBLISH_OPTIONS,
    )
    add(
        run_direct,
        *places,
        "--legacy",
        *SETTINGS_OPTIONS,
        ORDER_OPTION,
        *PUBLISH_OPTIONS,
    ).set_defaults(hash_tables=0)
    add(rebuild_group, *places, "--group", "--models", "--legacy", *SETTINGS_OPTIONS)
    add(export_changes, "--run", "--output")
    live = ("--derive", "--models", *SETTINGS_OPTIONS)
    ungrouped = {"groups": 0, "hash_tables": 0, "depth": 10}
    add(load, *places, "--legacy", *live).set_defaults(**ungrouped)
    add(adopt_run, "--run", "--output", "--models", *SETTINGS_OPTIONS)
    add(apply_changes, *places)
    add(follow_changes, *places, "--interval")
    add(follow_events, *places, "--interval", *live).set_defaults(**ungrouped)
    add(follow_trends, *places, "--interval")
    answering = add(answer_favorites, *places, "--interval")
    answering.add_argument(
        "--run", help="folder or database of the run, if not the output"
    )
    add(publish_live, "--output").add_argument("table", help="the table to overwrite")
    add(validate, *places, "--legacy")
    add(inspect_database, "--table")
    named = add(query)
    names = sorted(available_queries())
    named.add_argument("name", choices=names, metavar="NAME", help="%(choices)s")
    named.add_argument("data_dir", help="folder that holds <table>.parquet")
    named.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; the exit code is 1 if it failed for a reason that it can name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session(hive=args.hive)
    if args.database:
        spark.catalog.setCurrentDatabase(args.database)
    try:
        args.handler(spark, args)
    except (StageError, IncompleteTableError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_settings(args: argparse.Namespace) -> Settings:
    names = ("groups", "hash_tables", "max_distance", "depth", "seed")
    given = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    switched_off = {
        name: None for name in ("groups", "hash_tables") if given.get(name) == 0
    }
    defaults = UNGROUPED if "groups" in switched_off else GROUPED
    flags = {
        "exclude_liked": not args.keep_liked,
        "farthest_first": args.farthest_first,
    }
    return replace(defaults, **(given | switched_off | flags))


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return catalog.open_warehouse(spark, args.output)


def _get_reader(args: argparse.Namespace) -> Callable[[SparkSession, str], DataFrame]:
    return inputs.read_legacy_behavior if args.legacy else inputs.read_behavior


def _get_derived_tables(args: argparse.Namespace) -> tuple:
    return tuple(DERIVED_TABLES[name] for name in args.derive)


def _publish(spark: SparkSession, lists: DataFrame, args: argparse.Namespace) -> None:
    if args.publish:
        catalog.publish_table(lists, args.publish)
    if args.views and "/" in args.output:
        catalog.create_views(
            _open_warehouse(spark, args), spark.catalog.currentDatabase()
        )
