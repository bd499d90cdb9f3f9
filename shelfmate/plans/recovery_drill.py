"""Inject a worst-case, mid-write failure to verify that a run can recover at an output location."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmate.plans.runs import StageError, run_stages
from shelfmate.settings import Settings
from shelfmate.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised deliberately to interrupt a run during the recovery drill."""


class FailingWarehouse(Warehouse):
    """Fails partway through a partition overwrite, leaving partial output that looks complete."""

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[int]
    ) -> None:
        super().replace_partitions(
            name, df.filter("book1_id < book2_id"), column, values
        )
        raise InjectedFailure(
            f"stopped while storing {name} for {column} in {list(values)}"
        )


def simulate_failure_and_resume(
    spark: SparkSession, source: str, output: str, settings: Settings
) -> DataFrame:
    """Fail a run after writing half the groups' pairs, resume it and return its recommendations."""
    if (settings.groups or 0) < 2:
        raise ValueError("the drill needs at least two groups")
    run_pipeline = partial(
        run_stages,
        spark,
        source,
        models=f"{output}/models",
        settings=settings,
        run_id="recovery-drill",
        groups_per_write=settings.groups // 2,
    )
    try:
        run_pipeline(FailingWarehouse(spark, output))
    except StageError as error:
        if not isinstance(error.__cause__, InjectedFailure):
            raise
        return run_pipeline(output)
    raise RuntimeError(
        f"the run was not interrupted; {output} holds a finished drill already"
    )
