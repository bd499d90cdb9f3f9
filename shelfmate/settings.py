"""Configuration for a recommender run."""

from dataclasses import dataclass

from shelfmate.functions.measures import MEASURES
from shelfmate.functions.metrics import MaskMatch


@dataclass(frozen=True)
class Settings:
    """Algorithm parameters for a run. Input and output locations are passed separately.

    groups: number of user groups. Candidates are limited to books the group has interacted with.
        None disables grouping.
    hash_tables: number of MinHash tables for the similarity search. None uses exact search.
    max_distance: two vectors match if their Jaccard distance is strictly below this threshold.
    depth: number of books recommended per liked book.
    seed: random seed for new hash models.
    exclude_liked: whether to exclude books a user already likes from their recommendations.
    farthest_first: rank each liked book's individual vector matches by descending distance, for
        comparison with lists built that way. Duplicates and liked books are not removed.
    """

    groups: int | None = 10
    hash_tables: int | None = 2
    max_distance: float = 0.8
    depth: int = 10
    seed: int = 42
    exclude_liked: bool = True
    farthest_first: bool = False

    def __post_init__(self) -> None:
        for name in ("groups", "hash_tables", "depth"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, got {value}")
        if not 0 < self.max_distance <= 1:
            raise ValueError(
                f"max_distance must lie in (0, 1], got {self.max_distance}"
            )

    @property
    def group_ids(self) -> list[int]:
        return list(range(1, (self.groups or 0) + 1))

    @property
    def scope(self) -> list[str]:
        """The grouping columns that determine a user's candidate books."""
        return ["group_id"] if self.groups else []

    @property
    def exact_match(self) -> MaskMatch:
        return MaskMatch.exact(len(MEASURES), self.max_distance)

    def model_seed(self, group_id: int) -> int:
        """Return the seed for a group's own hash model. Group 0 denotes an ungrouped run."""
        return self.seed + group_id


GROUPED = Settings()
GROUPED_EXACT = Settings(hash_tables=None)
UNGROUPED = Settings(groups=None, hash_tables=3, depth=50)
UNGROUPED_EXACT = Settings(groups=None, hash_tables=None, depth=50)
# Exact search over all books, with ten recommendations per liked book.
GLOBAL_EXACT = Settings(groups=None, hash_tables=None)
