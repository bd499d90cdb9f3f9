"""Remove exact and near-duplicate lines by edit distance, using only DataFrame functions.

Two lines are within k edits if and only if they share a deletion *variant*: the result of deleting
k positions from their alignment, where each position holds one character of a line or, opposite an
insertion, none. Variants are hashed together with the deleted positions, so all lines with the same
key are within k edits of each other. Each line is compared only with the earliest in its group,
which avoids generating all pairs.

Generating every variant of every line would produce one row per character of the corpus. However,
lines that match after deleting some positions also match after deleting any blocks that contain
those positions. Candidates are therefore generated coarse to fine: first by deleting large blocks,
then smaller blocks within the variants shared with another line, and finally single positions.
This pruning introduces no false negatives.
"""

from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from shelfmate.llm.corpus import document_key, unique_column_names
from shelfmate.sources.scratch import Sized, materialize

MAX_EDITS = 1

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def remove_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all rows and columns.

    Adds ``n_lines``, the original line count, and ``removed_lines``, the zero-based numbers of the
    removed lines. See ``find_duplicate_lines`` for the matching rules. A null text has no lines and
    stays null.
    """
    duplicates = materialize(
        find_duplicate_lines(docs, max_edits)
        .groupBy("document")
        .agg(sort_array(collect_set("number")).alias("numbers"))
    )
    key_col, numbers_col, lines_col = unique_column_names(
        docs, "document", "numbers", "lines"
    )
    joined = docs.join(
        duplicates.as_lookup().toDF(key_col, numbers_col),
        document_key() == col(key_col),
        "left",
    )
    removed_numbers = coalesce(numbers_col, array())
    retained_numbers = array_except(
        sequence(lit(0), size(lines_col) - 1), removed_numbers
    )
    deduped_text = array_join(
        transform(retained_numbers, lambda i: col(lines_col)[i]), "\n"
    )
    output_cols = {
        "text": when(size(removed_numbers) > 0, deduped_text).otherwise(col("text")),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("bigint"),
        "removed_lines": removed_numbers,
    }
    with_lines = joined.withColumn(lines_col, split("text", "\n"))
    return with_lines.withColumns(output_cols).drop(key_col, numbers_col, lines_col)


def find_duplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return ``document`` and ``number`` for each line within ``max_edits`` of an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls first), then by line number. An edit
    inserts, deletes or substitutes one character. The earlier line may itself be a duplicate. Blank
    lines are ignored. Rows with the same id and text are treated as one document, not as duplicates
    of each other.
    """
    if max_edits < 1:
        raise ValueError("the bound must be at least one edit")
    lines = (
        docs.select(
            document_key().alias("document"), split("text", "\n").alias("lines")
        )
        .select("document", posexplode_outer("lines").alias("number", "line"))
        .filter(col("line").rlike(_NON_WHITESPACE_PATTERN))
        .selectExpr("struct(document, number) AS place", "line", "length(line) AS size")
    )
    variants = _Variants(max_edits)
    # A line's hash plus its coarse variant keys identify it well enough to skip comparing text.
    fingerprint_cols = ["digest", "keys"]
    hashed = lines.select("place", xxhash64("line"), variants.coarse_keys())
    fingerprints = materialize(hashed.toDF("place", *fingerprint_cols)).frame
    distinct_lines = materialize(
        fingerprints.groupBy(*fingerprint_cols).agg(
            F.min("place").alias("first"), count("*").alias("copies")
        )
    ).frame
    repeated = materialize(distinct_lines.filter("copies > 1").drop("copies"))
    exact_dups = (
        fingerprints.join(repeated.as_lookup(), fingerprint_cols)
        .filter("place != first")
        .select("place")
    )

    coarse = distinct_lines.selectExpr(
        "first AS place", "posexplode(keys) AS (kind, key)"
    )
    coarse = coarse.select(
        "place", "key", variants.coarse_gaps()[col("kind")].alias("gaps")
    )
    candidates = materialize(lines.join(variants.shared(coarse).as_lookup(), "place"))
    texts = candidates.narrow(lambda df: df.drop("shared"))
    finer = materialize(variants.refine(candidates.frame, 1)).frame
    finest = variants.refine(
        texts.frame.join(variants.shared(finer).as_lookup(), "place"), 2
    )
    near_dups = _verify_candidates(materialize(finest).frame, texts, variants)
    return exact_dups.union(near_dups).select("place.document", "place.number")


class _Variants:
    """SQL builder for deletion variants at three levels of granularity.

    Expects a ``line`` column and its length in ``size``. A variant is described by its ``gaps``
    struct: for each edit, which block of the alignment is deleted (``block0``, ...) and whether
    this line is missing a character there (``lacks0``, ...).
    """

    def __init__(self, edits: int) -> None:
        self.edits = edits
        self._kinds = [
            (missing_flags, blocks)
            for missing_flags in product((0, 1), repeat=edits)
            for blocks in combinations_with_replacement(range(edits + 1), edits)
        ]

    def coarse_gaps(self) -> Column:
        return array(
            *(
                self._gaps(blocks, missing_flags)
                for missing_flags, blocks in self._kinds
            )
        )

    def coarse_keys(self) -> Column:
        return array(
            *(
                self._key(blocks, missing_flags, 0)
                for missing_flags, blocks in self._kinds
            )
        )

    def refine(self, lines: DataFrame, level: int) -> DataFrame:
        """Expand the coarser ``shared`` variants into ``key`` and ``gaps`` rows at ``level``."""
        missing_flags = [f"gaps.lacks{edit}" for edit in range(self.edits)]
        blocks = [f"block{edit}" for edit in range(self.edits)]
        length = self._length(missing_flags)
        parent_width = self._width(length, level - 1)
        width = self._width(length, level)
        df = lines.withColumn("gaps", explode("shared"))
        df = df.withColumn("parts", expr(f"int({parent_width} div {width})"))
        for block in blocks:
            sub_blocks = (
                f"sequence(gaps.{block} * parts, (gaps.{block} + 1) * parts - 1)"
            )
            df = df.withColumn(block, explode(expr(sub_blocks)))
            df = df.filter(f"{block} * {width} < {length}")
        # Two edits may fall in the same block, but not at the same position.
        for prev_block, next_block in zip(blocks, blocks[1:]):
            df = df.filter(f"{prev_block} {'<' if level == 2 else '<='} {next_block}")
        key = self._key(blocks, missing_flags, level)
        gaps = self._gaps(blocks, missing_flags)
        return df.select("place", key.alias("key"), gaps.alias("gaps"))

    def shared(self, variants: DataFrame) -> Sized:
        """Collect each line's gaps for variants shared with another line. Omit lines with none."""
        # With multiple edits a line can emit the same key twice. With one, a row count is enough.
        has_multiple_lines = (
            "count(*) > 1" if self.edits == 1 else "min(place) != max(place)"
        )
        # If two lines differ, at least one of them has a character at the first edit.
        is_shared = expr(f"{has_multiple_lines} AND min(gaps.lacks0) = 0 AS common")
        shared_keys = materialize(
            variants.groupBy("key").agg(is_shared).filter("common").select("key")
        )
        per_line = variants.join(shared_keys.as_lookup(), "key").groupBy("place")
        return materialize(per_line.agg(collect_list("gaps").alias("shared")))

    def untouched(self) -> tuple[str, str]:
        """Return SQL for the lengths of the unedited prefix and suffix at the finest level."""
        length = self._length([f"gaps.lacks{edit}" for edit in range(self.edits)])
        return "gaps.block0", f"({length} - gaps.block{self.edits - 1} - 1)"

    def _key(self, blocks, missing_flags, level: int) -> Column:
        length = self._length(missing_flags)
        width = self._width(length, level)
        starts = [f"{block} * {width}" for block in blocks]
        segments = [f"substring(line, 1, {starts[0]})"]
        for edit, (start, stop) in enumerate(zip(starts, [*starts[1:], length])):
            missing = " - ".join(map(str, missing_flags[: edit + 1]))
            block_end = f"{start} + {width}"
            segments.append(
                f"substring(line, {block_end} - {missing} + 1, {stop} - ({block_end}))"
            )
        return expr(f"xxhash64({', '.join([length, *starts, *segments])})")

    def _gaps(self, blocks, missing_flags) -> Column:
        fields = [f"{block} AS block{edit}" for edit, block in enumerate(blocks)]
        fields += [f"{flag} AS lacks{edit}" for edit, flag in enumerate(missing_flags)]
        return expr(f"struct({', '.join(fields)})")

    def _width(self, length: str, level: int) -> str:
        """Return SQL for a level's block width: a fraction of ``length``, its square root, or 1."""
        coarse_width = f"{length} / {self.edits + 1}"
        sqrt_width = f"int(ceil(sqrt({coarse_width})))"
        return (
            f"({sqrt_width} * int(ceil({coarse_width} / {sqrt_width})))",
            sqrt_width,
            "1",
        )[level]

    @staticmethod
    def _length(missing_flags) -> str:
        return f"(size + {' + '.join(map(str, missing_flags))})"


def _verify_candidates(
    candidates: DataFrame, texts: Sized, variants: _Variants
) -> DataFrame:
    """Return the ``place`` of each candidate within the edit limit of its key's earliest line."""
    groups = candidates.groupBy("key").agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    earliest = materialize(groups.filter("lines > 1").drop("lines"))
    pairs = (
        candidates.join(earliest.as_lookup(), "key")
        .filter("place != first")
        .dropDuplicates(["place", "first"])
        .join(texts.as_lookup(), "place")
        .join(texts.as_lookup().toDF("first", "other", "other_size"), "first")
    )
    # Levenshtein distance is quadratic in the length, so strip the common prefix and suffix first.
    prefix, suffix = variants.untouched()
    trimmed_lines = [
        f"substring({line_col}, {prefix} + 1, {size_col} - {prefix} - {suffix})"
        for line_col, size_col in (("line", "size"), ("other", "other_size"))
    ]
    return pairs.filter(
        f"left(line, {prefix}) = left(other, {prefix}) AND right(line, {suffix}) = right(other, {suffix}) "
        f"AND levenshtein({', '.join(trimmed_lines)}, {variants.edits}) >= 0"
    ).select("place")
