"""Input table schemas and readers that validate against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BEHAVIOR_SCHEMA = _build_schema(
    uid=StringType(),
    book_id=StringType(),
    total_reading_duration=DoubleType(),
    is_favorited=IntegerType(),
    rating=DoubleType(),
    share_count=LongType(),
    total_comments=LongType(),
)
LEGACY_BEHAVIOR_SCHEMA = _build_schema(
    uid=StringType(),
    book_id=StringType(),
    total_reading_duration=DoubleType(),
    is_favorited=IntegerType(),
    rating=DoubleType(),
    share_count=LongType(),
    comment_count=LongType(),
    interaction_count=LongType(),
    comment_likes=LongType(),
)
CHANGES_SCHEMA = _build_schema(
    change_id=LongType(),
    changed_at=TimestampType(),
    op=StringType(),
    **{field.name: field.dataType for field in BEHAVIOR_SCHEMA},
)
EVENTS_SCHEMA = _build_schema(
    event_id=LongType(),
    event_time=TimestampType(),
    uid=StringType(),
    book_id=StringType(),
    event_type=StringType(),
    amount=DoubleType(),
)
BOOKS_SCHEMA = _build_schema(
    book_id=StringType(),
    title=StringType(),
    category=StringType(),
    is_available=BooleanType(),
)


class SchemaValidationError(ValueError):
    """Raised when an input table is missing a column or has a non-numeric measure."""


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read ``location`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate, cast and select the columns of ``schema``, in schema order.

    Numeric IDs are cast to strings and boolean measures to 0 or 1. Numeric measures keep their
    source type, because a cast could round a value to zero.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise SchemaValidationError(f"missing columns: {', '.join(missing)}")
    cast_exprs = []
    for field in schema:
        name, data_type = field.name, source_types[field.name]
        if not isinstance(field.dataType, NumericType) or isinstance(
            data_type, BooleanType
        ):
            data_type = field.dataType
        elif not isinstance(data_type, NumericType):
            raise SchemaValidationError(
                f"{name} must be numeric, not {data_type.simpleString()}"
            )
        cast_exprs.append(f"CAST({name} AS {data_type.simpleString()}) AS {name}")
    return df.selectExpr(*cast_exprs)


def read_behavior(spark: SparkSession, location: str) -> DataFrame:
    return conform_to_schema(read_table(spark, location), BEHAVIOR_SCHEMA)


def read_legacy_behavior(spark: SparkSession, location: str) -> DataFrame:
    """Read the wider legacy table, renaming ``comment_count`` to ``total_comments``."""
    legacy_df = conform_to_schema(read_table(spark, location), LEGACY_BEHAVIOR_SCHEMA)
    return legacy_df.withColumnRenamed("comment_count", "total_comments")


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    return conform_to_schema(read_table(spark, location), CHANGES_SCHEMA)


def read_events(spark: SparkSession, location: str) -> DataFrame:
    return conform_to_schema(read_table(spark, location), EVENTS_SCHEMA)


def read_books(spark: SparkSession, location: str) -> DataFrame:
    return conform_to_schema(read_table(spark, location), BOOKS_SCHEMA)
