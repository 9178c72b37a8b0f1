"""Range-partition the ordered rows of a hot key into slices that separate tasks can process.

A row's *position* is its key plus its sort values. A slice ends at a *cut* (C), a boundary at the
position of a sampled row. The next sampled position is the cut's *margin* (M):

    rows of a hot key   . . . . . . C . . M . . . . . C . M . . . .
    slice 0             [-----------]~~~~~~
    slice 1                         ~ [---------------]~~~~            ~ borrowed rows
    slice 2                                           ~ [---------]

Slices overlap by *borrowing* copies of rows from adjacent slices. Both positions come from real
rows, so a slice that extends from the previous cut to the next margin contains the neighbors of
all its own rows. No additional table scan is needed to find them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lead,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from shelftrail.functions.columns import quoted
from shelftrail.operators.skew import SAMPLES_PER_SPLIT, fingerprint, sample_for_splits

SLICE_COL = "_slice"
IS_OWN_COL = "_is_own"

# The default JSON format would reduce timestamps to millisecond precision.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class HotKeySlices:
    """Slice boundaries for a table's hot keys, sorted by `order_by` (ascending, nulls last).

    The table is counted and sampled eagerly. Cold keys are not sliced, and all hot keys together
    get about one cut per split. Null keys form one group; without keys the whole table does.
    Set `is_bounded` to skip sampling and slicing when every key is known to have few rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        is_bounded: bool = False,
    ):
        self.keys, self.order = list(keys), list(order_by)
        self._marks: list[Row] = []
        sample_df = (
            None if is_bounded else sample_for_splits(df, even_if_small=not keys)
        )
        if sample_df is not None:
            positions_df = sample_df.select(self._position().alias("position"))
            self._position_type = positions_df.schema["position"].dataType.toNullable()
            self._marks = _compute_split_boundaries(positions_df, self._position_type)
        self._cuts = [
            boundary
            for boundary in self._marks
            if boundary.position and boundary.margin
        ]

    @property
    def partition(self) -> list[str]:
        """The window partition columns for the output of `assign`."""
        return [SLICE_COL, *self.keys] if self._cuts else self.keys

    @property
    def hot(self) -> Column | None:
        """A predicate matching the rows of sliced keys, or None if there are none."""
        key_hashes = sorted({cut.key for cut in self._cuts})
        return fingerprint(self.keys).isin(key_hashes) if key_hashes else None

    @property
    def crowded(self) -> Column | None:
        """A predicate matching positions that fill at least one split, or None if there are none.

        Rows at the same position cannot be sliced, so they must be reduced before the shuffle.
        """
        position_hashes = [
            boundary.point
            for boundary in self._marks
            if boundary.samples >= SAMPLES_PER_SPLIT
        ]
        return (
            xxhash64(self._position()).isin(position_hashes)
            if position_hashes
            else None
        )

    def assign(self, df: DataFrame, margins: bool = False) -> DataFrame:
        """Add the `partition` columns and `IS_OWN_COL`, which is false for borrowed rows.

        With `margins`, rows in an overlap are duplicated into the adjacent slice.
        """
        if not self._cuts:
            return df.withColumn(IS_OWN_COL, lit(True))
        indexed_df = self._with_cuts_passed(df)
        offset = lit(0)
        if margins:
            position = col("_position")
            cut_index = col("_passed")
            previous_margin = get(
                self._constant([cut.margin for cut in self._cuts]), cut_index - 1
            )
            next_cut = get(
                self._constant([cut.position for cut in self._cuts]), cut_index
            )
            min_offset = when(position <= previous_margin, -1).otherwise(0)
            max_offset = when(position == next_cut, 1).otherwise(0)
            indexed_df = indexed_df.withColumn(
                "_offset", explode(sequence(min_offset, max_offset))
            )
            offset = col("_offset")
        # Use a cold key's fingerprint as its slice ID, so sorting rarely compares key strings.
        slice_id = coalesce(col("_passed") + offset, col("_position.key"))
        assigned_df = indexed_df.withColumns(
            {SLICE_COL: slice_id, IS_OWN_COL: offset == 0}
        )
        return assigned_df.drop("_position", "_passed", "_offset")

    def _with_cuts_passed(self, df: DataFrame) -> DataFrame:
        """Add each row's `_position` and, for hot keys, the number of preceding cuts (`_passed`).

        Uses a binary search with one projection per step, which keeps it in generated code.
        """
        cuts = [cut.position for cut in self._cuts]
        cut_index = col("_passed")
        position = self._position().cast(self._position_type)
        df = df.withColumns({"_position": position, "_passed": when(self.hot, 0)})
        for level in reversed(range(len(cuts).bit_length())):
            pivots = self._constant(cuts[2**level - 1 :: 2 ** (level + 1)])
            is_after_pivot = get(pivots, cut_index) < col("_position")
            df = df.withColumn(
                "_passed", 2 * cut_index + when(is_after_pivot, 1).otherwise(0)
            )
        return df

    def _position(self) -> Column:
        """Build a sortable struct that groups rows by key and matches the window ordering."""
        fields = [fingerprint(self.keys).alias("key")]
        for i, name in enumerate(map(quoted, [*self.keys, *self.order])):
            fields += [expr(f"{name} IS NULL AS null{i}"), expr(f"{name} AS v{i}")]
        return struct(*fields)

    def _constant(self, positions: Sequence[str]) -> Column:
        """Parse JSON-encoded positions into an array that Spark constant-folds."""
        json_array = lit(f"[{','.join(positions)}]")
        return from_json(
            json_array, ArrayType(self._position_type), LOSSLESS_JSON_OPTIONS
        )


def _compute_split_boundaries(
    sample_df: DataFrame, position_type: DataType
) -> list[Row]:
    """Return the sampled positions at which a key fills a split, in ascending order.

    Each boundary has the hashes of its `key` and position (`point`), its number of `samples`, and
    its `position` and `margin` as JSON, each null if it does not survive a JSON round trip.
    """

    def to_lossless_json(name: str) -> Column:
        encoded = to_json(name, LOSSLESS_JSON_OPTIONS)
        return when(
            from_json(encoded, position_type, LOSSLESS_JSON_OPTIONS) == col(name),
            encoded,
        ).alias(name)

    window = Window.partitionBy("position.key").orderBy("position")
    boundaries_df = (
        sample_df.select(
            "position",
            lead("position").over(window).alias("margin"),
            (rank().over(window) - 1).alias("before"),
            row_number().over(window).alias("through"),
        )
        .filter("NOT position <=> margin")
        .filter(f"through DIV {SAMPLES_PER_SPLIT} > before DIV {SAMPLES_PER_SPLIT}")
        .select(
            "position.key",
            "through",
            xxhash64("position").alias("point"),
            expr("through - before AS samples"),
            to_lossless_json("position"),
            to_lossless_json("margin"),
        )
    )
    return sorted(
        boundaries_df.collect(), key=lambda boundary: (boundary.key, boundary.through)
    )
