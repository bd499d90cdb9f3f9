"""Run the three batch pipeline stages in order, with support for resuming after a failure."""

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shelfmate.plans import stages
from shelfmate.plans.progress import ProgressTracker
from shelfmate.settings import GROUPED, Settings
from shelfmate.sources.catalog import open_warehouse
from shelfmate.sources.inputs import read_behavior
from shelfmate.sources.scratch import scratch_scope
from shelfmate.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def run_stages(
    spark: SparkSession,
    source: str,
    output: str | Warehouse,
    models: str | None = None,
    settings: Settings = GROUPED,
    reader: Callable[[SparkSession, str], DataFrame] = read_behavior,
    run_id: str | None = None,
    groups_per_write: int | None = None,
) -> DataFrame:
    """Read behavior from ``source``, write recommendations to ``output``, and return them.

    A location containing a slash is a path. Otherwise, ``source`` is a table name and ``output`` is
    a database name.

    ``run_id`` identifies the input snapshot, for example by date. If the id, source, model path and
    settings match the previous run, completed steps are skipped; otherwise all steps are rerun.
    """
    stages.require_model_path(settings, models)
    warehouse = (
        output if isinstance(output, Warehouse) else open_warehouse(spark, output)
    )
    run_metadata = {
        "id": run_id,
        "source": source,
        "models": models,
        **asdict(settings),
    }
    progress = ProgressTracker(warehouse)
    completed_steps = (
        progress.done if run_id and progress.run == run_metadata else set()
    )
    plan = {
        "features": (
            [stages.features_step_name(settings)],
            lambda: stages.prepare_features(
                reader(spark, source), warehouse, settings, run_metadata
            ),
        ),
        "similarity": (
            stages.pair_step_names(settings.group_ids),
            lambda: stages.find_similar_books(
                warehouse,
                settings,
                models,
                resume=True,
                groups_per_write=groups_per_write,
            ),
        ),
        "recommendation": (
            [stages.LISTS_STEP],
            lambda: stages.recommend(warehouse, settings, models),
        ),
    }
    if settings.farthest_first:
        del plan["similarity"]
    for stage, (steps, run_stage) in plan.items():
        if completed_steps.issuperset(steps):
            logger.info("stage %s is finished already", stage)
            continue
        logger.info("running stage %s", stage)
        try:
            with scratch_scope(spark):
                run_stage()
        except Exception as error:
            raise StageError(stage, error) from error
    return warehouse.read(stages.LISTS)
