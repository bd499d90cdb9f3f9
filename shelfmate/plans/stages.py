"""The three stages of the batch pipeline, which exchange data only through warehouse tables.

1. ``prepare_features``: behavior -> user groups, numeric ids and book feature vectors
2. ``find_similar_books``: feature vectors -> similar book pairs, per group if grouping is enabled
3. ``recommend``: liked books and pairs -> a recommendation list for every user
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from shelfmate.functions.measures import MEASURES
from shelfmate.functions.metrics import MaskMatch
from shelfmate.operators import ids, minhash
from shelfmate.operators.cleaning import clean
from shelfmate.operators.farthest import farthest_match_lists
from shelfmate.operators.features import (
    book_vectors,
    mask_profiles,
    replicate_per_group,
)
from shelfmate.operators.groups import user_group, with_user_group
from shelfmate.operators.lists import recommend_for_all_users
from shelfmate.operators.neighbors import ranking_from_pairs
from shelfmate.operators.similarity import ranked_pairs
from shelfmate.operators.tiles import Profiles
from shelfmate.plans.intake import (
    BOOK_IDS,
    USER_IDS,
    extend_id_mapping,
    build_id_mapping,
)
from shelfmate.plans.progress import ProgressTracker
from shelfmate.session import run_concurrently
from shelfmate.settings import Settings
from shelfmate.sources.scratch import Sized
from shelfmate.sources.warehouse import Warehouse

GROUPED_BEHAVIOR = "user_data_counts"
UNGROUPED_BEHAVIOR = "user_behavior_indexed"
FEATURES = "book_features"
GROUP_PAIRS = "book_similarity_by_group"
PAIRS = "book_similarity"
LISTS = "recommendations"
LIST_CHANGES = "list_changes"

_GROUP_PAIR_SCHEMA = (
    "group_id int, book1_id bigint, book2_id bigint, vector_pairs bigint, similarity double, "
    "block_rank int"
)
LISTS_STEP = "lists"


def features_step_name(settings: Settings) -> str:
    return f"features for {settings.groups or 'no'} groups"


def pair_step_names(group_ids: Sequence[int]) -> list[str]:
    return [f"pairs of group {group}" for group in group_ids] or ["pairs of all books"]


def prepare_features(
    behavior: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    run_metadata: dict | None = None,
) -> None:
    """Write the id mappings, the cleaned behavior with numeric ids and groups, and the features.

    This reassigns numeric book ids, so it resets the recorded progress of all downstream stages.
    """
    progress = ProgressTracker(warehouse)
    progress.start(run_metadata)
    cleaned = clean(behavior)
    user_mapping, book_mapping = run_concurrently(
        warehouse.spark,
        lambda: build_id_mapping(cleaned, USER_IDS),
        lambda: build_id_mapping(cleaned, BOOK_IDS),
    )
    indexed = _index_behavior(cleaned, user_mapping, book_mapping, settings)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(FEATURES, _build_features(cleaned, book_mapping)),
        lambda: warehouse.overwrite(behavior_table_name(settings), indexed),
        lambda: warehouse.overwrite_sized(USER_IDS.table, user_mapping.frame),
        lambda: warehouse.overwrite_sized(BOOK_IDS.table, book_mapping.frame),
    )
    progress.finish([features_step_name(settings)])


def find_similar_books(
    warehouse: Warehouse,
    settings: Settings,
    models: str | None = None,
    resume: bool = False,
    groups_per_write: int | None = None,
) -> None:
    """Compute and write similar book pairs, keyed by numeric book id.

    A MinHash search saves its models under ``models``. All groups are written by one Spark job
    unless ``groups_per_write`` sets a smaller batch size; ``resume`` skips completed groups.
    """
    progress = ProgressTracker(warehouse)
    progress.require([features_step_name(settings)])
    progress.reopen(
        [LISTS_STEP] if resume else [LISTS_STEP, *pair_step_names(settings.group_ids)]
    )
    pending_groups = [
        group
        for group in settings.group_ids
        if pair_step_names([group])[0] not in progress.done
    ]
    profiles, rules = _prepare_search_inputs(
        warehouse.read(FEATURES),
        warehouse.read(behavior_table_name(settings)),
        warehouse.read_sized(BOOK_IDS.table),
        settings,
        models,
        pending_groups,
    )
    if not settings.groups:
        warehouse.overwrite(PAIRS, ranked_pairs(profiles, rules))
        progress.finish(pair_step_names([]))
        return
    for batch_index, groups in enumerate(
        batched(pending_groups, groups_per_write or settings.groups)
    ):
        pairs = ranked_pairs(profiles.in_parts(groups), rules)
        if batch_index == 0 and pending_groups == settings.group_ids:
            warehouse.overwrite(GROUP_PAIRS, pairs, partition_by="group_id")
        else:
            warehouse.replace_partitions(GROUP_PAIRS, pairs, "group_id", groups)
        progress.finish(pair_step_names(groups))


def rebuild_group(
    behavior: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    group: int,
    models: str | None = None,
) -> None:
    """Recompute one group's pairs from new behavior, leaving other groups' partitions untouched.

    The group's behavior rows and the shared feature table are also overwritten, so downstream
    stages read data consistent with the pairs. New ids get the next unused numeric ids, so other
    groups' pairs stay valid. If interrupted, rerun this before generating recommendations.
    """
    if group not in settings.group_ids:
        raise ValueError(
            f"there is no group {group} among {settings.groups or 'no'} groups"
        )
    progress = ProgressTracker(warehouse)
    other_group_steps = set(pair_step_names(settings.group_ids)) - set(
        pair_step_names([group])
    )
    progress.require([features_step_name(settings), *sorted(other_group_steps)])
    cleaned = clean(behavior)
    group_rows = cleaned.filter(user_group(settings.groups) == group)
    run_concurrently(
        warehouse.spark,
        lambda: extend_id_mapping(group_rows, warehouse, USER_IDS),
        lambda: extend_id_mapping(cleaned, warehouse, BOOK_IDS),
    )
    user_mapping, book_mapping = (
        warehouse.read_sized(mapping.table) for mapping in (USER_IDS, BOOK_IDS)
    )
    other_rows = warehouse.read(GROUPED_BEHAVIOR).filter(col("group_id") != group)
    refreshed = other_rows.unionByName(
        _index_behavior(group_rows, user_mapping, book_mapping, settings),
        allowMissingColumns=True,
    )
    progress.reopen([LISTS_STEP, *pair_step_names([group])])
    features, indexed_behavior = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(FEATURES, _build_features(cleaned, book_mapping)),
        lambda: warehouse.overwrite(GROUPED_BEHAVIOR, refreshed),
    )
    profiles, rules = _prepare_search_inputs(
        features, indexed_behavior, book_mapping, settings, models, [group]
    )
    warehouse.replace_partitions(
        GROUP_PAIRS, ranked_pairs(profiles, rules), "group_id", [group]
    )
    progress.finish(pair_step_names([group]))


def recommend(
    warehouse: Warehouse, settings: Settings, models: str | None = None
) -> DataFrame:
    """Write every user's ``recommended_books`` and return the persisted table.

    Farthest-first mode uses the features and the MinHash ``models`` and needs no pair table.
    """
    progress = ProgressTracker(warehouse)
    required_pair_steps = (
        [] if settings.farthest_first else pair_step_names(settings.group_ids)
    )
    progress.require([features_step_name(settings), *required_pair_steps])
    progress.reopen([LISTS_STEP])
    behavior = warehouse.read(behavior_table_name(settings))
    top_k, scope = settings.depth, settings.scope
    if settings.farthest_first:
        profiles = _build_profiles(
            warehouse.read(FEATURES), warehouse.read_sized(BOOK_IDS.table)
        )
        rules = match_rules(warehouse.spark, settings, models)
        recommendations = farthest_match_lists(
            behavior, profiles.drop(BOOK_IDS.number), top_k, scope, rules
        )
    else:
        ranking = ranking_from_pairs(read_decoded_pairs(warehouse, settings), scope)
        recommendations = recommend_for_all_users(
            behavior, ranking, top_k, scope, settings.exclude_liked
        )
    recommendations = warehouse.overwrite(LISTS, recommendations)
    progress.finish([LISTS_STEP])
    return recommendations


def stored_pairs(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Read the completed pair table. Filters on ``group_id`` benefit from partition pruning."""
    ProgressTracker(warehouse).require(
        [features_step_name(settings), *pair_step_names(settings.group_ids)]
    )
    if not settings.groups:
        return warehouse.read(PAIRS)
    pairs = warehouse.read(GROUP_PAIRS, _GROUP_PAIR_SCHEMA)
    return pairs.select("group_id", *pairs.drop("group_id").columns)


def read_decoded_pairs(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Read the completed pair table and decode its numeric book ids, dropping unmapped books."""
    pairs = stored_pairs(warehouse, settings)
    return ids.decode(
        pairs, warehouse.read_sized(BOOK_IDS.table), "book1_id", "book2_id"
    )


def summarize(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Count behavior rows, vectors, neighbors and recommendations for each book in each group."""
    ProgressTracker(warehouse).require([LISTS_STEP])
    numeric_keys = ["group_id", BOOK_IDS.number]
    id_keys = ["group_id", "book_id"]

    def count_by(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        return df.groupBy(keys).agg(count("*").alias(alias))

    pairs = stored_pairs(warehouse, settings).withColumnRenamed(
        "book1_id", BOOK_IDS.number
    )
    recommendations = with_user_group(warehouse.read(LISTS), settings.groups)
    recommended_books = recommendations.select(
        "group_id", explode("recommended_books").alias("book_id")
    )
    return (
        count_by(
            warehouse.read(GROUPED_BEHAVIOR),
            [*numeric_keys, "book_id"],
            "behavior_rows",
        )
        .join(
            count_by(warehouse.read(FEATURES), numeric_keys[1:], "vectors"),
            numeric_keys[1:],
            "left",
        )
        .join(count_by(pairs, numeric_keys, "neighbors"), numeric_keys, "left")
        .join(count_by(recommended_books, id_keys, "recommended_to"), id_keys, "left")
        .select(*id_keys, "behavior_rows", "vectors", "neighbors", "recommended_to")
        .fillna(0)
    )


def require_model_path(settings: Settings, models: str | None) -> None:
    if settings.hash_tables and not models:
        raise ValueError("a hashed search needs a location for its models")


def match_rule(
    spark: SparkSession, settings: Settings, models: str | None, group: int = 0
) -> MaskMatch:
    """Return the match rule: exact, or limited to what the (group's) saved MinHash model finds."""
    if not settings.hash_tables:
        return settings.exact_match
    require_model_path(settings, models)
    path = (
        f"{models}/minhash_model_group_{group}" if group else f"{models}/minhash_model"
    )
    model = minhash.load_or_create_model(
        spark, path, settings.hash_tables, settings.model_seed(group)
    )
    return settings.exact_match.found_by(minhash.mask_signatures(spark, model))


def match_rules(
    spark: SparkSession,
    settings: Settings,
    models: str | None,
    groups: list[int] | None = None,
) -> dict[int, MaskMatch]:
    """Map each of ``groups`` (default: all) to its match rule. Ungrouped runs use the key 0."""
    group_ids = (
        (settings.group_ids if groups is None else groups) if settings.groups else [0]
    )
    if not settings.hash_tables:
        return dict.fromkeys(group_ids, settings.exact_match)
    rule_loaders = [
        partial(match_rule, spark, settings, models, group) for group in group_ids
    ]
    return dict(zip(group_ids, run_concurrently(spark, *rule_loaders)))


def behavior_table_name(settings: Settings) -> str:
    return GROUPED_BEHAVIOR if settings.groups else UNGROUPED_BEHAVIOR


def _index_behavior(
    behavior: DataFrame, user_mapping: Sized, book_mapping: Sized, settings: Settings
) -> DataFrame:
    indexed = ids.encode(behavior, user_mapping, USER_IDS.column, USER_IDS.number)
    indexed = ids.encode(indexed, book_mapping, BOOK_IDS.column, BOOK_IDS.number)
    return with_user_group(indexed, settings.groups) if settings.groups else indexed


def _build_profiles(features: DataFrame, book_mapping: Sized) -> DataFrame:
    """Return one row per book with its original id, mask profile and numeric id."""
    encoded_profiles = mask_profiles(
        features.withColumnRenamed(BOOK_IDS.number, "book_id")
    )
    return ids.decode(
        encoded_profiles.selectExpr("*", f"book_id AS {BOOK_IDS.number}"),
        book_mapping,
        "book_id",
    )


def _build_features(behavior: DataFrame, book_mapping: Sized) -> DataFrame:
    encoded_vectors = ids.encode(
        book_vectors(behavior), book_mapping, BOOK_IDS.column, BOOK_IDS.number
    )
    return encoded_vectors.select(BOOK_IDS.number, *MEASURES)


def _prepare_search_inputs(
    features: DataFrame,
    behavior: DataFrame,
    book_mapping: Sized,
    settings: Settings,
    models: str | None,
    groups: list[int],
) -> tuple[Profiles, dict[int, MaskMatch]]:
    """Return book profiles and match rules for the given groups, or for all books if ungrouped.

    Groups only restrict which books are compared: a book has the same profile in all its groups.
    """
    spark = features.sparkSession
    book_profiles = _build_profiles(features, book_mapping)

    def store_profiles() -> Profiles:
        if not settings.groups:
            return Profiles.store(book_profiles)
        group_profiles = replicate_per_group(
            book_profiles, behavior.filter(col("group_id").isin(groups))
        )
        return Profiles.store_by_group(group_profiles, groups)

    load_rules = partial(match_rules, spark, settings, models, groups)
    profiles, rules = run_concurrently(spark, store_profiles, load_rules)
    return replace(profiles, label=BOOK_IDS.number), rules
