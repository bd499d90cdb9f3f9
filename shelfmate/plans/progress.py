"""Track which steps of a run have written complete output to a warehouse."""

import json
from collections.abc import Iterable

from shelfmate.sources import filesystem
from shelfmate.sources.warehouse import IncompleteTableError, Warehouse


class ProgressTracker:
    """Records run metadata and completed steps in a checkpoint file alongside the tables.

    A step is marked incomplete before its output is modified and complete only afterwards, so
    partial output from an interrupted step is never treated as valid. If the checkpoint file itself
    is truncated, all steps are considered incomplete.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._path = warehouse.path("_progress.json")
        self.run: dict | None = None
        self.done: set[str] = set()
        if filesystem.exists(self._spark, self._path):
            text = filesystem.read_text(self._spark, self._path)
            if text.endswith("\n"):
                state = json.loads(text)
                self.run = state["run"]
                self.done = set(state["done"])

    def start(self, run_metadata: dict | None) -> None:
        self.run = run_metadata
        self._save(set())

    def finish(self, steps: Iterable[str]) -> None:
        self._save(self.done.union(steps))

    def reopen(self, steps: Iterable[str]) -> None:
        self._save(self.done.difference(steps))

    def require(self, steps: Iterable[str]) -> None:
        missing = [step for step in steps if step not in self.done]
        if missing:
            raise IncompleteTableError(
                f"unfinished steps in {self._path}: {'; '.join(missing)}"
            )

    def _save(self, completed_steps: set[str]) -> None:
        self.done = completed_steps
        state = json.dumps({"run": self.run, "done": sorted(completed_steps)})
        filesystem.write_text(self._spark, self._path, state + "\n")
