"""Distribute a pairwise comparison of two profile sets across the cluster in bounded-size tiles.

Joining on masks or hash buckets would yield only a few dozen join keys, each with a large share of
the pairs. Instead, both sides are hash-partitioned into blocks by book id, and a tile pairs one
block from each side. Tile sizes stay balanced regardless of data skew, and only profiles are
shuffled, never pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from shelfmate.functions.blocks import Kernel, make_tile_udf
from shelfmate.functions.literals import typed_literal
from shelfmate.sources.scratch import MAX_TASKS, Sized, materialize

# Limits on the number of books per block and comparisons per tile.
MAX_BLOCK = 16_384
MIN_TILE_CELLS = 1 << 17
MAX_TILE_CELLS = 1 << 24
# Schedule several tiles per core to balance the load.
TILES_PER_CORE = 3


@dataclass(frozen=True)
class Profiles:
    """Materialized ``book_id`` and ``profile`` rows, with an upper bound on rows per partition.

    ``within`` optionally names a low-cardinality integer column, such as the user group, that
    splits the rows into logical partitions. Profiles are only compared within a partition. If it
    is unset, all rows belong to partition 0.
    Results identify books by the ``label`` column; ties are always broken by ``book_id``.
    """

    frame: DataFrame
    sizes: dict[int, int]
    within: str | None = None
    label: str = "book_id"

    @classmethod
    def of(cls, materialized: Sized) -> "Profiles":
        return cls(materialized.frame, {0: materialized.rows})

    @classmethod
    def store(cls, frame: DataFrame) -> "Profiles":
        return cls.of(materialize(frame))

    @classmethod
    def store_by_group(cls, frame: DataFrame, group_ids: Sequence[int]) -> "Profiles":
        """Materialize profiles scoped by ``group_id``. Only the given groups are compared."""
        count_exprs = ", ".join(
            f"count_if(group_id = {group_id})" for group_id in group_ids
        )
        materialized = materialize(frame, sizes=expr(f"array({count_exprs})"))
        return cls(
            materialized.frame,
            dict(zip(group_ids, materialized.figures["sizes"])),
            "group_id",
        )

    @property
    def scope(self) -> list[str]:
        return [self.within] if self.within else []

    @property
    def count(self) -> int:
        return sum(self.sizes.values())

    def with_scope(self, schema: str) -> str:
        """Prepend the partition column, if any, to a DDL schema string."""
        return f"{self.within} int, {schema}" if self.within else schema

    def reduced_to(self, frame: DataFrame, max_rows: int) -> "Profiles":
        """Wrap a subset of materialized profiles that has at most ``max_rows`` per partition."""
        sizes = {
            partition: min(size, max_rows) for partition, size in self.sizes.items()
        }
        return replace(self, frame=frame, sizes=sizes)

    def among(self, books: Sized) -> "Profiles":
        """Filter the profiles to the given books."""
        matched_df = self.frame.join(
            books.as_lookup(), books.frame.columns, "left_semi"
        )
        return self.reduced_to(matched_df, books.rows)

    def without(self, books: Sized) -> "Profiles":
        """Exclude the profiles of the given books."""
        remaining_df = self.frame.join(
            books.as_lookup(), books.frame.columns, "left_anti"
        )
        return replace(self, frame=remaining_df)

    def in_parts(self, partitions: Sequence[int]) -> "Profiles":
        frame = (
            self.frame.filter(col(self.within).isin(*partitions))
            if self.within
            else self.frame
        )
        return replace(
            self,
            frame=frame,
            sizes={partition: self.sizes[partition] for partition in partitions},
        )


def map_tiles(
    left: Profiles, right: Profiles, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` per tile, covering each left/right pair within a partition exactly once.

    The kernel takes two blocks and their partition id, and returns the columns of ``schema``; the
    partition column is prepended. Right blocks are as large as possible, so a partition with up to
    ``MAX_BLOCK`` right profiles is passed to the kernel as a single block.
    """
    cores = left.frame.sparkSession.sparkContext.defaultParallelism
    grids, num_tasks = plan_tile_grids(left.sizes, right.sizes, cores)
    grid_type = "array<struct<start: int, height: int, width: int>>"
    partition_expr = left.within or "0"
    grid = get(typed_literal(grids, grid_type), expr(partition_expr))

    def replicate_to_tiles(
        profiles: Profiles, is_left: bool, start: str, step: str, count: str
    ) -> DataFrame:
        start = f"grid.start + {start}"
        return profiles.frame.withColumn("grid", grid).selectExpr(
            f"explode(sequence({start}, {start} + ({count} - 1) * {step}, {step})) AS tile",
            f"{partition_expr} AS part",
            f"{is_left} AS is_left",
            f"{profiles.label} AS label",
            "book_id",
            "profile",
        )

    # Replicate each left block across one row of its grid, and each right block down one column.
    grid_row = "pmod(hash(book_id), grid.height)"
    grid_col = "pmod(hash(book_id), grid.width)"
    return (
        replicate_to_tiles(
            left, True, start=f"{grid_row} * grid.width", step="1", count="grid.width"
        )
        .union(
            replicate_to_tiles(
                right, False, start=grid_col, step="grid.width", count="grid.height"
            )
        )
        .repartitionById(num_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(make_tile_udf(kernel, left.within), left.with_scope(schema))
    )


def plan_tile_grids(
    left_sizes: dict[int, int], right_sizes: dict[int, int], cores: int
) -> tuple[list, int]:
    """Return each partition's tile grid (row-major from its ``start``) and the task count."""
    partitions = sorted(
        partition
        for partition, size in left_sizes.items()
        if size and right_sizes.get(partition)
    )
    total_cells = sum(
        left_sizes[partition] * right_sizes[partition] for partition in partitions
    )
    cells_per_tile = min(
        MAX_TILE_CELLS, max(MIN_TILE_CELLS, total_cells / (TILES_PER_CORE * cores))
    )
    grids = [None] * (max(partitions, default=0) + 1)
    num_tiles = 0
    for partition in partitions:
        width = math.ceil(right_sizes[partition] / MAX_BLOCK)
        height = math.ceil(
            left_sizes[partition]
            / min(MAX_BLOCK, cells_per_tile * width / right_sizes[partition])
        )
        grids[partition] = {"start": num_tiles, "height": height, "width": width}
        num_tiles += height * width
    target_tasks = max(cores, math.ceil(total_cells / MAX_TILE_CELLS))
    return grids, max(1, min(num_tiles, target_tasks, MAX_TASKS))
