"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last preserve their input columns. Each stage's output is written to Parquet and read back.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmate.llm import decontamination, mixing, quality, sharding, simhash
from shelfmate.llm.corpus import read_table
from shelfmate.llm.queries import SHARDS, SOURCE_WEIGHTS
from shelfmate.sources.filesystem import OwnedFolder
from shelfmate.sources.scratch import new_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those outside their language's perplexity range."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources above their target weight and upsample those below it."""
    mix_plan = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, mix_plan)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, balancing shards by size in bytes."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is kept under ``spark.checkpoint.dir`` until the next one is written. The
    final output is kept until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = OwnedFolder(spark, new_folder(spark))
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/{name}")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(f"{stage_dir.path}/{name}")
        previous_dir = stage_dir
    return docs
