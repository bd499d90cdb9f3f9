"""Incrementally maintain the behavior table and its derived tables.

``load`` initializes behavior and the requested derived tables, and ``adopt_run`` bootstraps them
from a batch run. Each later batch is then propagated downstream. Every step looks up only the rows
affected by the previous step, and writes only its own changes:

    behavior -> vectors -> profiles -+-> neighbors
             -> books by group ------+-> pairs
             -> likes by book -------+-> top rankings -> recommendations

Only tables with one row per book are fully scanned, since a changed book may become a neighbor of
any other. Call the functions that write inside ``LiveTables.batch``, so that all tables are
committed together.
"""

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from shelfmate.functions.measures import MEASURES, presence_mask, vector_columns
from shelfmate.functions.metrics import MaskMatch
from shelfmate.operators import features, ids, neighbors
from shelfmate.operators.cleaning import KEY_COLUMNS, clean
from shelfmate.operators.feeds import latest_changes
from shelfmate.operators.groups import with_user_group
from shelfmate.operators.lists import recommend_for_all_users
from shelfmate.operators.picks import head_depth
from shelfmate.operators.rankings import pack, unpack, with_precomputed_top_n
from shelfmate.operators.shelves import MAX_SMALL_HISTORY_SIZE, select_likes
from shelfmate.operators.similarity import similar_pairs_for_books, similar_pairs
from shelfmate.operators.tiles import Profiles
from shelfmate.plans import intake, stages
from shelfmate.plans.progress import ProgressTracker
from shelfmate.session import run_concurrently
from shelfmate.settings import GLOBAL_EXACT, Settings
from shelfmate.sources import inputs
from shelfmate.sources.live_tables import LiveTables, Table
from shelfmate.sources.scratch import Sized, materialize, total_bytes
from shelfmate.sources.warehouse import Warehouse

_BOOK = ("book_id",)
_USER = ("uid",)
_GROUP = ("group_id",)

# Rows record their last change. Deletes leave tombstones, so late-arriving changes can't undo them.
BEHAVIOR = Table("behavior", KEY_COLUMNS, looked_up_by=_USER)
# These two tables are reference-counted: a row is deleted when its last behavior row is.
VECTORS = Table("book_features", (*_BOOK, *MEASURES), looked_up_by=(*_BOOK, *MEASURES))
GROUP_BOOKS = Table("group_books", (*_GROUP, *_BOOK), looked_up_by=_BOOK)
PROFILES = Table("book_profiles", _BOOK, looked_up_by=_BOOK)
NEIGHBORS = Table("book_neighbors", _BOOK, within=_GROUP)
# Upserting either book of a pair replaces the pair.
PAIRS = Table(
    "book_similarity", _BOOK, found_in=(("book1_id",), ("book2_id",)), within=_GROUP
)
# Each book's top-N ranking, deep enough to build the recommendations of any non-heavy user.
TOP_RANKINGS = Table("ranking_heads", _BOOK, within=_GROUP)
# Likes indexed by book, and the users with so many likes that they need more than the top N.
LIKES_BY_BOOK = Table("book_fans", KEY_COLUMNS, looked_up_by=_BOOK)
HEAVY_USERS = Table("heavy_users", _USER)
LISTS = Table("recommendations", _USER)
ID_MAPPINGS = {
    Table(mapping.table, (mapping.column,), looked_up_by=(mapping.column,)): mapping
    for mapping in (intake.USER_IDS, intake.BOOK_IDS)
}

DERIVED_TABLES = (VECTORS, NEIGHBORS, PAIRS, LISTS)


def load(
    tables: LiveTables,
    behavior_df: DataFrame,
    derived_tables: Collection[Table] = (),
    settings: Settings = GLOBAL_EXACT,
    models: str | None = None,
) -> None:
    """Initialize an empty root with behavior, ``derived_tables`` and their dependencies.

    The settings and the hash model path are also persisted, and apply to all later batches.
    """
    if not set(derived_tables) <= set(DERIVED_TABLES):
        raise ValueError(
            f"only these can be derived: {', '.join(table.name for table in DERIVED_TABLES)}"
        )
    _initialize_tables(
        tables, behavior_df, set(derived_tables), settings, models, given={}
    )


def adopt_run(
    tables: LiveTables,
    warehouse: Warehouse,
    settings: Settings,
    models: str | None = None,
) -> None:
    """Bootstrap behavior, mappings, pairs and lists from a completed run with the same settings.

    Copying the pairs is deferred, so pairs replaced by changes in the same batch are never copied.
    """
    ProgressTracker(warehouse).require([stages.LISTS_STEP])
    precomputed = {table: warehouse.read(table.name) for table in (*ID_MAPPINGS, LISTS)}
    pairs_df = stages.read_decoded_pairs(warehouse, settings)
    precomputed[PAIRS] = pairs_df.drop("block_rank")
    ranking = neighbors.ranking_from_pairs(pairs_df, settings.scope)
    precomputed[TOP_RANKINGS] = ranking(head_depth(settings.depth), None)
    behavior_df = warehouse.read(stages.behavior_table_name(settings))
    _initialize_tables(
        tables, behavior_df, {PAIRS, LISTS}, settings, models, precomputed
    )


def current_behavior(tables: LiveTables) -> DataFrame:
    """Return the non-deleted behavior rows, each with its last ``change_id``, if any."""
    return (
        tables.read(BEHAVIOR).filter("NOT is_deleted").drop("changed_at", "is_deleted")
    )


def apply_changes(tables: LiveTables, changes_df: DataFrame) -> DataFrame | None:
    """Merge a change feed batch, ignoring changes that are not newer than the stored row.

    If the vectors table is maintained, returns the changed vectors with a ``status`` of added or
    removed.
    """
    return apply_latest_changes(tables, materialize(latest_changes(changes_df)))


def apply_latest_changes(tables: LiveTables, changes: Sized) -> DataFrame | None:
    """Like ``apply_changes``, for a batch already deduplicated to one change per key."""
    version_expr = "struct(changed_at, change_id)"
    existing_df = materialize(tables.look_up(BEHAVIOR, changes)).frame
    applied_df = existing_df.filter("change_id IS NOT NULL").selectExpr(
        *KEY_COLUMNS, f"{version_expr} AS applied"
    )
    newer_changes = materialize(
        changes.frame.join(applied_df, list(KEY_COLUMNS), "left")
        .filter(f"applied IS NULL OR {version_expr} > applied")
        .drop("applied")
    )
    return _upsert_behavior(
        tables,
        existing_df.join(newer_changes.as_lookup(), list(KEY_COLUMNS), "left_semi"),
        newer_changes,
    )


def upsert_event_totals(tables: LiveTables, totals: Sized) -> None:
    """Upsert behavior rows with their updated totals from the event log."""
    updates = totals.narrow(lambda rows: _with_null_change_columns(clean(rows)))
    _upsert_behavior(tables, tables.look_up(BEHAVIOR, updates), updates)


def upsert_lists(tables: LiveTables, recommendations_df: DataFrame) -> None:
    """Upsert recommendation lists by uid, leaving users outside the batch unchanged."""
    if not tables.has(LISTS):
        tables.overwrite(LISTS, recommendations_df)
        return
    batch = materialize(
        recommendations_df, key_bytes=total_bytes([recommendations_df.schema["uid"]])
    )
    users = Sized(batch.frame.select("uid"), batch.rows, batch.figures["key_bytes"])
    tables.upsert(LISTS, batch.frame, users)


@dataclass(frozen=True)
class _Search:
    """Neighbor search context: the current profiles (per group, if grouped) and match rules."""

    settings: Settings
    profiles: Profiles
    matches: dict[int, MaskMatch]

    @classmethod
    def of(cls, tables: LiveTables) -> "_Search":
        settings = _load_settings(tables)
        profiles_df = tables.read(PROFILES)
        if settings.groups:
            group_profiles_df = features.replicate_per_group(
                profiles_df, tables.read(GROUP_BOOKS)
            )
            profiles = Profiles.store_by_group(group_profiles_df, settings.group_ids)
        else:
            profiles = Profiles(profiles_df, {0: tables.most_rows(PROFILES)})
        rules = stages.match_rules(tables.spark, settings, tables.properties["models"])
        return cls(settings, profiles, rules)

    @property
    def head_depth(self) -> int:
        return head_depth(self.settings.depth)

    def nearest(self, depth: int) -> DataFrame:
        return neighbors.nearest(self.profiles, self.profiles, depth, self.matches)

    def refreshed(
        self, existing_df: DataFrame, changed_books: Sized, depth: int
    ) -> DataFrame:
        return neighbors.refresh_neighbors(
            existing_df, self.profiles, changed_books, depth, self.matches
        )

    def lists(self, top_rankings_df: DataFrame, behavior_df: DataFrame) -> DataFrame:
        ranking = neighbors.ranking_from_profiles(self.profiles, metric=self.matches)
        ranking = with_precomputed_top_n(ranking, top_rankings_df, self.head_depth)
        settings = self.settings
        return recommend_for_all_users(
            behavior_df, ranking, settings.depth, settings.scope, settings.exclude_liked
        )


def _initialize_tables(
    tables: LiveTables,
    behavior_df: DataFrame,
    requested: set[Table],
    settings: Settings,
    models: str | None,
    given: dict[Table, DataFrame],
) -> None:
    if tables.has(BEHAVIOR):
        raise ValueError(f"{tables.root} holds live tables already")
    if settings.farthest_first:
        raise ValueError("live lists are ranked nearest first")
    stages.require_model_path(settings, models)
    tables.properties.update(settings=asdict(settings), models=models)
    prepared_df = _with_group(tables, _with_null_change_columns(clean(behavior_df)))
    initial_data = {BEHAVIOR: prepared_df, **given}
    if PAIRS in given:
        tables.overwrite_later(PAIRS, initial_data.pop(PAIRS))
    if LISTS in requested:
        initial_data |= {
            LIKES_BY_BOOK: select_likes(prepared_df),
            HEAVY_USERS: _find_heavy_users(prepared_df),
        }

    def write_table(table: Table, df: DataFrame) -> None:
        tables.overwrite(table, df, df.count() if table.looked_up_by else 0)

    run_concurrently(
        tables.spark,
        lambda: _build_derived_tables(
            tables, prepared_df, requested, requested - set(given)
        ),
        *(partial(write_table, table, df) for table, df in initial_data.items()),
    )


def _build_derived_tables(
    tables: LiveTables,
    behavior_df: DataFrame,
    requested: set[Table],
    missing: set[Table],
) -> None:
    if requested:
        tables.overwrite(VECTORS, features.vector_counts(behavior_df))
    if requested <= {VECTORS}:
        return
    tables.overwrite(PROFILES, features.mask_profiles(tables.read(VECTORS)))
    if _load_settings(tables).groups:
        counts_df = behavior_df.groupBy(*GROUP_BOOKS.key).agg(
            count("*").alias("behavior_rows")
        )
        tables.overwrite(GROUP_BOOKS, counts_df)
    if not missing:
        return
    search = _Search.of(tables)
    profiles = search.profiles

    def build_recommendations() -> DataFrame:
        tables.overwrite(TOP_RANKINGS, search.nearest(search.head_depth))
        return search.lists(tables.read(TOP_RANKINGS), behavior_df)

    def write_if_missing(table: Table, rows: Callable[[], DataFrame]) -> None:
        if table in missing:
            tables.overwrite(table, rows())

    run_concurrently(
        tables.spark,
        partial(
            write_if_missing,
            NEIGHBORS,
            lambda: unpack(search.nearest(search.settings.depth)),
        ),
        partial(
            write_if_missing,
            PAIRS,
            lambda: similar_pairs(profiles, profiles, search.matches),
        ),
        partial(write_if_missing, LISTS, build_recommendations),
    )


def _upsert_behavior(
    tables: LiveTables, existing_df: DataFrame, updates: Sized
) -> DataFrame | None:
    """Upsert ``updates``, replacing all existing rows per key, and update the derived tables."""
    updates = updates.narrow(partial(_with_group, tables))
    before_df = existing_df.filter("NOT is_deleted")
    after_df = updates.frame.filter("NOT is_deleted")
    deltas = _run_for_maintained_tables(
        tables,
        {
            BEHAVIOR: lambda: tables.upsert(BEHAVIOR, updates.frame, updates),
            LIKES_BY_BOOK: lambda: tables.upsert(
                LIKES_BY_BOOK, select_likes(after_df), updates
            ),
            VECTORS: lambda: _update_row_counts(
                tables, VECTORS, [*_BOOK, *vector_columns()], before_df, after_df
            ),
            GROUP_BOOKS: lambda: _update_row_counts(
                tables, GROUP_BOOKS, GROUP_BOOKS.key, before_df, after_df
            ),
            **{
                table: partial(_extend_id_mapping, tables, table, after_df)
                for table in ID_MAPPINGS
            },
        },
    )
    if updates.rows and tables.has(PROFILES):
        changed_books = _update_profiles(tables, deltas[VECTORS])
        search = _Search.of(tables)
        if search.settings.groups:
            group_books_df = search.profiles.among(changed_books).frame.select(
                *GROUP_BOOKS.key
            )
            changed_books = materialize(
                group_books_df.union(deltas[GROUP_BOOKS].drop("status")).distinct()
            )

        def update_pairs() -> None:
            tables.upsert(
                PAIRS,
                similar_pairs_for_books(search.profiles, changed_books, search.matches),
                changed_books,
            )

        _run_for_maintained_tables(
            tables,
            {
                NEIGHBORS: lambda: _update_neighbors(tables, search, changed_books),
                PAIRS: update_pairs,
                LISTS: lambda: _update_lists(
                    tables, search, changed_books, updates.frame
                ),
            },
        )
    return deltas.get(VECTORS)


def _run_for_maintained_tables(
    tables: LiveTables, steps: dict[Table, Callable]
) -> dict:
    """Run the steps for maintained tables concurrently and return their results by table."""
    maintained = [table for table in steps if tables.has(table)]
    return dict(
        zip(
            maintained,
            run_concurrently(tables.spark, *[steps[table] for table in maintained]),
        )
    )


def _update_row_counts(
    tables: LiveTables,
    table: Table,
    key_columns: Collection[Column | str],
    before_df: DataFrame,
    after_df: DataFrame,
) -> DataFrame:
    """Update ``behavior_rows`` counts and return the added or removed keys with a ``status``."""
    signed_df = before_df.select(*key_columns, lit(-1).alias("gain")).union(
        after_df.select(*key_columns, lit(1))
    )
    deltas = materialize(
        signed_df.groupBy(*table.key).agg(expr("sum(gain) AS gain")).filter("gain != 0")
    )
    updated_counts = materialize(
        deltas.frame.join(
            tables.look_up(table, deltas), list(table.key), "left"
        ).selectExpr(
            *table.key,
            "zeroifnull(behavior_rows) + gain AS behavior_rows",
            "CASE zeroifnull(behavior_rows) WHEN 0 THEN 'added' WHEN -gain THEN 'removed' END"
            " AS status",
        )
    )
    tables.upsert(
        table,
        updated_counts.frame.filter("behavior_rows > 0").drop("status"),
        updated_counts,
    )
    return updated_counts.frame.filter("status IS NOT NULL").drop("behavior_rows")


def _extend_id_mapping(tables: LiveTables, table: Table, rows: DataFrame) -> None:
    _, id_column, numeric_id_column, _ = ID_MAPPINGS[table]
    existing_df = tables.look_up(table, materialize(rows.select(id_column).distinct()))
    new_ids = ids.index_new_ids(
        rows, existing_df, id_column, numeric_id_column, start=tables.most_rows(table)
    )
    tables.upsert(table, new_ids.frame, new_ids)


def _update_profiles(tables: LiveTables, vector_changes_df: DataFrame) -> Sized:
    """Apply added and removed vectors to the profiles and return the books that changed."""
    deltas_df = (
        vector_changes_df.groupBy("book_id", presence_mask().alias("mask"))
        .agg(expr("sum(if(status = 'added', 1, -1)) AS weight"))
        .filter("mask > 0 AND weight != 0")
    )
    changed_books = materialize(deltas_df.select("book_id").distinct())
    counts_df = (
        features.unpack_profiles(tables.look_up(PROFILES, changed_books))
        .union(deltas_df)
        .groupBy("book_id", "mask")
        .agg(expr("sum(weight) AS weight"))
    )
    tables.upsert(
        PROFILES, features.pack_profiles(counts_df.filter("weight > 0")), changed_books
    )
    return changed_books


def _update_neighbors(
    tables: LiveTables, search: _Search, changed_books: Sized
) -> None:
    if changed_books.rows:
        existing_df = pack(tables.read(NEIGHBORS), changed_books.frame.columns)
        refreshed_df = search.refreshed(
            existing_df, changed_books, search.settings.depth
        )
        _upsert_changed_keys(tables, NEIGHBORS, unpack(refreshed_df))


def _update_lists(
    tables: LiveTables, search: _Search, changed_books: Sized, updates_df: DataFrame
) -> None:
    """Recompute recommendations for users whose behavior changed or who like a reranked book.

    Heavy users may depend on neighbors beyond the stored top N, so any changed book affects them.
    """
    affected_users_df = updates_df.select("uid")
    if changed_books.rows:
        refreshed_df = search.refreshed(
            tables.read(TOP_RANKINGS), changed_books, search.head_depth
        )
        reranked_books = _upsert_changed_keys(tables, TOP_RANKINGS, refreshed_df)
        likes_df = _with_group(tables, tables.look_up(LIKES_BY_BOOK, reranked_books))
        if search.settings.groups:
            likes_df = likes_df.join(
                reranked_books.as_lookup(), list(GROUP_BOOKS.key), "left_semi"
            )
        affected_users_df = affected_users_df.union(likes_df.select("uid")).union(
            tables.read(HEAVY_USERS)
        )
    users = materialize(affected_users_df.distinct())
    behavior_df = tables.look_up(BEHAVIOR, users).filter("NOT is_deleted")
    behavior_df = materialize(
        behavior_df.select(*KEY_COLUMNS, *search.settings.scope, "is_favorited")
    ).frame
    run_concurrently(
        tables.spark,
        lambda: tables.upsert(
            LISTS, search.lists(tables.read(TOP_RANKINGS), behavior_df), users
        ),
        lambda: tables.upsert(HEAVY_USERS, _find_heavy_users(behavior_df), users),
    )


def _upsert_changed_keys(
    tables: LiveTables, table: Table, refreshed_df: DataFrame
) -> Sized:
    """Diff ``refreshed_df`` against the stored table, then upsert and return the changed keys."""
    refreshed_df, key_columns = materialize(refreshed_df).frame, [
        *table.scope(refreshed_df),
        *table.key,
    ]
    row_counts_df = (
        tables.read(table)
        .unionByName(refreshed_df)
        .groupBy(refreshed_df.columns)
        .count()
    )
    changed_keys = materialize(
        row_counts_df.filter("count = 1").select(key_columns).distinct()
    )
    tables.upsert(
        table,
        refreshed_df.join(changed_keys.as_lookup(), key_columns, "left_semi"),
        changed_keys,
    )
    return changed_keys


def _find_heavy_users(behavior_df: DataFrame) -> DataFrame:
    return (
        select_likes(behavior_df)
        .groupBy("uid")
        .count()
        .filter(f"count > {MAX_SMALL_HISTORY_SIZE}")
        .select("uid")
    )


def _load_settings(tables: LiveTables) -> Settings:
    return Settings(**tables.properties["settings"])


def _with_group(tables: LiveTables, rows: DataFrame) -> DataFrame:
    num_groups = _load_settings(tables).groups
    return with_user_group(rows, num_groups) if num_groups else rows


def _with_null_change_columns(rows: DataFrame) -> DataFrame:
    default_exprs = (
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS changed_at",
        "false AS is_deleted",
    )
    return rows.selectExpr(*inputs.BEHAVIOR_SCHEMA.names, *default_exprs)
