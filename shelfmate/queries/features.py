"""User groups, numeric ids and feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfmate.functions.measures import is_like
from shelfmate.operators import features, groups, ids, minhash, reports
from shelfmate.plans import intake, stages
from shelfmate.plans.intake import BOOK_IDS, USER_IDS
from shelfmate.queries import common, sql
from shelfmate.settings import GROUPED, UNGROUPED
from shelfmate.sources.scratch import materialize, new_folder

_USER_ID_MAPPING_SQL = sql.id_mapping(sql.CURRENT_BEHAVIOR, "uid")
_BOOK_ID_MAPPING_SQL = sql.id_mapping(sql.CURRENT_BEHAVIOR, "book_id")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stage and return the feature table with book ids from the saved mapping."""
    warehouse = common.new_warehouse(spark)
    stages.prepare_features(
        common.read_raw_behavior(spark, data_dir), warehouse, GROUPED
    )
    vectors = warehouse.read(stages.FEATURES).selectExpr(
        f"{BOOK_IDS.number} AS book_id", "*"
    )
    return ids.decode(vectors, warehouse.read_sized(BOOK_IDS.table), "book_id")


BOOK_FEATURES_SQL = f"""
    SELECT book_id, number AS numeric_book_id, {sql.VECTOR_COLUMNS}
    FROM ({sql.vectors(sql.CURRENT_BEHAVIOR)}) JOIN ({_BOOK_ID_MAPPING_SQL}) USING (book_id)"""


def legacy_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ungrouped feature stage on the legacy table and return the indexed behavior table."""
    warehouse = common.new_warehouse(spark)
    stages.prepare_features(
        common.read_raw_legacy_behavior(spark, data_dir), warehouse, UNGROUPED
    )
    return warehouse.read(stages.UNGROUPED_BEHAVIOR)


INDEXED_LEGACY_SQL = f"""
    SELECT {sql.BEHAVIOR_COLUMNS}, interaction_count, comment_likes,
        u.number AS numeric_uid, b.number AS numeric_book_id
    FROM ({sql.LEGACY_BEHAVIOR})
    JOIN ({sql.id_mapping(sql.LEGACY_BEHAVIOR, "uid")}) u USING (uid)
    JOIN ({sql.id_mapping(sql.LEGACY_BEHAVIOR, "book_id")}) b USING (book_id)"""


def assign_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group based only on their user id."""
    users = common.behavior(spark, data_dir).select("uid").distinct()
    return groups.with_user_group(users, GROUPED.groups)


USER_GROUPS_SQL = (
    f"SELECT DISTINCT uid, {sql.USER_GROUP} AS group_id FROM ({sql.CURRENT_BEHAVIOR})"
)


def assign_user_groups_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to equal-sized groups, round-robin in random order."""
    return groups.assign_users_round_robin(
        common.behavior(spark, data_dir), GROUPED.groups, GROUPED.seed
    )


def shuffle_rows_into_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign behavior rows to equal-sized groups, round-robin in random order, and write them."""
    grouped_behavior = groups.assign_rows_round_robin(
        common.behavior(spark, data_dir), GROUPED.groups, GROUPED.seed
    )
    return common.new_warehouse(spark).overwrite("dealt_behavior", grouped_behavior)


def group_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts that determine each user group's workload."""
    return reports.group_workload(common.grouped_behavior(spark, data_dir))


GROUP_WORKLOAD_SQL = f"""{sql.with_pairs()}
    SELECT group_id, count(*) AS behavior_rows, count(DISTINCT uid) AS users,
        count(DISTINCT book_id) AS books,
        (SELECT count(*) FROM likes l WHERE l.group_id = kept.group_id) AS likes,
        (SELECT coalesce(sum(weight), 0)::BIGINT FROM members m JOIN weights USING (book_id)
         WHERE m.group_id = kept.group_id AND mask > 0) AS vectors,
        count(DISTINCT book_id) * (count(DISTINCT book_id) - 1) AS book_pairs
    FROM kept GROUP BY group_id"""


def index_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's dense numeric id and row count, indexed by descending frequency."""
    return ids.index_ids(
        common.behavior(spark, data_dir), USER_IDS.column, USER_IDS.number
    ).frame


USER_INDEX_SQL = (
    f"SELECT uid, number AS numeric_uid, row_count FROM ({_USER_ID_MAPPING_SQL})"
)


def index_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mapping of book ids to dense numeric ids, by descending frequency."""
    behavior = common.behavior(spark, data_dir)
    return intake.store_id_mapping(behavior, common.new_warehouse(spark), BOOK_IDS)


BOOK_INDEX_SQL = (
    f"SELECT book_id, number AS recommend_numeric_book_id FROM ({_BOOK_ID_MAPPING_SQL})"
)


def encode_with_saved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each change's user and book ids with the saved mappings; unseen ids map to null."""
    warehouse = common.new_warehouse(spark)
    intake.store_id_mappings(common.behavior(spark, data_dir), warehouse)
    changes = (
        common.changes(spark, data_dir).select("change_id", "uid", "book_id").distinct()
    )
    return intake.encode_ids(changes, warehouse, USER_IDS, BOOK_IDS)


ENCODED_CHANGES_SQL = f"""
    SELECT DISTINCT change_id, uid, book_id, u.number AS numeric_uid, b.number AS numeric_book_id
    FROM behavior_changes
    LEFT JOIN ({_USER_ID_MAPPING_SQL}) u USING (uid) LEFT JOIN ({_BOOK_ID_MAPPING_SQL}) b USING (book_id)"""


def decode_book_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's liked books as numeric ids, with decoded ids for those in the catalog."""
    behavior = common.behavior(spark, data_dir)
    mapping = ids.id_mapping(behavior, "book_id", BOOK_IDS.number)
    catalog_mapping = materialize(
        mapping.frame.join(common.books(spark, data_dir), "book_id", "left_semi")
    )
    likes = behavior.select(
        "uid", when(is_like(), col("book_id")).alias("book_id")
    ).distinct()
    encoded_likes = ids.encode(likes, mapping, "book_id", BOOK_IDS.number)
    return ids.decode_lists(
        encoded_likes.select("uid", BOOK_IDS.number), catalog_mapping
    )


DECODED_LISTS_SQL = f"""
    SELECT uid,
        coalesce(list(number ORDER BY number) FILTER (liked), []) AS numeric_books,
        coalesce(list(book_id ORDER BY number)
            FILTER (liked AND book_id IN (SELECT book_id FROM books)), []) AS decoded_books
    FROM (SELECT uid, book_id, bool_or(is_favorited = 1) AS liked FROM ({sql.CURRENT_BEHAVIOR}) GROUP BY ALL)
    JOIN ({_BOOK_ID_MAPPING_SQL}) USING (book_id) GROUP BY uid"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and mask for each behavior row."""
    assembled = features.assemble(common.behavior(spark, data_dir))
    return assembled.select("uid", "book_id", "features", "mask")


ROW_FEATURES_SQL = f"""
    SELECT uid, book_id, [{sql.VECTOR_COLUMNS}] AS features, {sql.mask()} AS mask
    FROM (SELECT uid, book_id, {sql.VECTOR_AS_DOUBLES} FROM ({sql.CURRENT_BEHAVIOR}))"""


def book_mask_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count behavior rows and distinct feature vectors per book and mask."""
    return features.mask_weights(common.behavior(spark, data_dir))


MASK_WEIGHTS_SQL = f"""
    SELECT book_id, {sql.mask()} AS mask, count(*) AS behavior_rows,
        count(DISTINCT ({sql.VECTOR_COLUMNS})) AS vectors
    FROM ({sql.CURRENT_BEHAVIOR}) GROUP BY ALL"""


def group_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each group, all feature vectors of the books its users interacted with."""
    return features.group_vectors(common.grouped_behavior(spark, data_dir))


GROUP_FEATURES_SQL = f"""{sql.with_pairs()}
    SELECT * FROM members JOIN ({sql.vectors("FROM kept")}) USING (book_id)"""


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signatures for each book's masks using a saved and reloaded MinHash model."""
    model = minhash.load_or_create_model(
        spark, new_folder(spark), UNGROUPED.hash_tables, UNGROUPED.seed
    )
    masks = features.mask_counts(common.behavior(spark, data_dir)).drop("weight")
    return minhash.with_signatures(masks, model)
