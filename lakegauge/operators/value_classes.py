"""A compact, lossless summary of value overlap between columns.

Pairwise comparison scans each column once per pair. A self-join on value scales no better: each of
potentially billions of values yields k^2 rows if it appears in k columns. Instead, values that
occur in exactly the same columns are grouped into an equivalence class, and only classes are
joined. For example, a billion IDs shared by the same twenty columns reduce to twenty rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, Lake
from lakegauge.toolkit.joins import join_lookup, tiled_join
from lakegauge.toolkit.measured import materialize_lookup, materialize_with_metrics
from lakegauge.toolkit.scratch import materialize

CLASS_KEY = ["schema_name", "class_high", "class_low"]
PAIR_KEY = ["schema_name", "first_table", "second_table", "column1", "column2"]
FIRST_SIDE_KEY = ["schema_name", "first_table", "column1"]
SECOND_SIDE_KEY = ["schema_name", "second_table", "column2"]
BANDS_PER_SPREAD = 16
MAX_CLASSES_WITHOUT_SPLIT = 10_000

_FINGERPRINT = {name: name for name in CLASS_KEY[1:]}
_SHARED_COUNTS = ["m", "m2", "shared_values"]


def as_first_side(columns: DataFrame, **aliases: str) -> DataFrame:
    """Select `COLUMN_KEY` as `FIRST_SIDE_KEY`, plus the columns renamed by `aliases`."""
    return _as_side(columns, FIRST_SIDE_KEY, aliases)


def as_second_side(columns: DataFrame, **aliases: str) -> DataFrame:
    """Select `COLUMN_KEY` as `SECOND_SIDE_KEY`, plus the columns renamed by `aliases`."""
    return _as_side(columns, SECOND_SIDE_KEY, aliases)


@dataclass(frozen=True)
class ValueClasses:
    """Per-schema equivalence classes of values that occur in the same set of columns.

    Attributes:
        members: One row per class and member column, with the class's `column_count` and
            `value_count`, and the `row_count` of that column's rows with a value in the class.
        most_members: Upper bound on the number of rows in `members`, if known.
        most_pairs: Upper bound on the number of rows in a self-join of `members` on class.
    """

    members: DataFrame
    most_members: float = math.inf
    most_pairs: float = math.inf

    @classmethod
    def of(
        cls,
        lake: Lake,
        value_counts: DataFrame | None = None,
        form: Column | None = None,
    ) -> ValueClasses:
        """Build classes from `value_counts`, or from the lake's values with `form` applied if set."""
        if value_counts is None:
            members = lake.gathered().per_schema_part(
                lambda part: _build_class_members(
                    part.value_counts(form), "schema_hash", COLUMN_HASH_KEY
                )
            )
        else:
            members = _build_class_members(value_counts, "schema_hash", COLUMN_HASH_KEY)
        column_lookup = lake.column_ids()
        max_class_counts = lake.sized_columns().withColumnRenamed(
            "record_count", "count"
        )
        named_members = join_lookup(
            members,
            column_lookup,
            COLUMN_HASH_KEY,
            CLASS_KEY[1:],
            key_counts=max_class_counts,
        )
        return cls._stored(named_members.drop(*COLUMN_HASH_KEY))

    @classmethod
    def of_named(cls, value_counts: DataFrame) -> ValueClasses:
        """Build classes from a DataFrame with `COLUMN_KEY`, `value` and `row_count` columns."""
        return cls._stored(
            _build_class_members(value_counts, "schema_name", COLUMN_KEY)
        )

    @classmethod
    def of_parts(
        cls, lake: Lake, count_values: Callable[[Lake], DataFrame]
    ) -> ValueClasses:
        """Like `of_named`, but per schema partition. `count_values` must preserve partitioning."""

        def build_members(part: Lake) -> DataFrame:
            (schema_col,) = part.placement.columns or ["schema_name"]
            return _build_class_members(count_values(part), schema_col, COLUMN_KEY)

        return cls._stored(lake.per_schema_part(build_members))

    @classmethod
    def _stored(cls, members: DataFrame) -> ValueClasses:
        members, metrics = materialize_with_metrics(
            members, "members", pairs=F.sum("column_count")
        )
        return cls(members, metrics.rows, metrics.pairs)

    def totals(self) -> DataFrame:
        """Return `present_rows` and `distinct_values` for each non-empty column.

        Columns with identical sets of values have the same `value_set` fingerprint.
        """
        return self.members.groupBy(*COLUMN_KEY).agg(
            F.sum("row_count").alias("present_rows"),
            F.sum("value_count").alias("distinct_values"),
            F.array(
                *(F.bit_xor(F.xxhash64(hash_col)) for hash_col in CLASS_KEY[1:])
            ).alias("value_set"),
        )

    def restricted_to(self, columns: DataFrame) -> ValueClasses:
        """Return the same classes with `members` filtered to the given columns."""
        return self._stored(self.members_with(columns.select(*COLUMN_KEY), "left_semi"))

    def members_with(self, column_lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `members` to a lookup table with one row per `COLUMN_KEY`."""
        if self._has_heavy_column:
            column_lookup = materialize_lookup(column_lookup, "columns")
            return join_lookup(self.members, column_lookup, COLUMN_KEY, CLASS_KEY, how)
        return self.members.join(column_lookup, COLUMN_KEY, how)

    def shared(
        self,
        pair_filter: str = "first_table < second_table",
        second: ValueClasses | None = None,
    ) -> DataFrame:
        """Return overlap counts for each column pair that matches `pair_filter` and shares a value.

        `shared_values` counts the distinct values in both columns. `m` and `m2` count the rows with
        a shared value in the first and second column, respectively. Pass a `restricted_to` result
        as `second` to limit the columns on the second side.
        """
        second_side = (second or self)._second_side()
        member_pairs = tiled_join(
            self._first_side(),
            second_side,
            CLASS_KEY,
            FIRST_SIDE_KEY,
            SECOND_SIDE_KEY,
            self.most_pairs,
        )
        return _sum_shared_counts(member_pairs.filter(pair_filter))

    def mostly_shared(
        self, min_share: float, pair_filter: str, second: ValueClasses | None = None
    ) -> DataFrame:
        """Like `shared`, but may skip pairs sharing under `min_share` of the first column's values.

        Prefix filtering avoids pairing columns that share only common values such as 0 and 1. After
        dropping a column's most common values, up to just under `min_share` of them, any column
        that meets the threshold must still contain at least one of the remaining values.
        """
        probes = as_first_side(
            self.rarest(min_share).filter("column_count > 1"), **_FINGERPRINT
        )
        second_side = (second or self)._second_side()
        candidates = tiled_join(
            materialize(probes, "probes"),
            second_side,
            CLASS_KEY,
            FIRST_SIDE_KEY,
            SECOND_SIDE_KEY,
            self.most_pairs,
        )
        return self.shared_by(candidates.filter(pair_filter), second)

    def rarest(self, drop_fraction: float) -> DataFrame:
        """Return the members left after dropping less than `drop_fraction` of each column's values.

        A key with many child columns can have one class per value. To avoid sorting individual
        classes, they are bucketed into bands ordered by descending `column_count`, and the cutoff
        is computed from the cumulative band totals.
        """
        band = F.struct(
            (-F.col("column_count")).alias("rarity"),
            F.pmod(CLASS_KEY[1], F.lit(BANDS_PER_SPREAD)).alias("lot"),
        )
        window = Window.partitionBy(*COLUMN_KEY)
        cumulative_share = F.sum("values").over(window.orderBy("band")) / F.sum(
            "values"
        ).over(window)
        cutoffs = (
            self.members.groupBy(*COLUMN_KEY, band.alias("band"))
            .agg(F.sum("value_count").alias("values"))
            .withColumn("reached", cumulative_share)
            .filter(F.col("reached") >= drop_fraction)
            .groupBy(*COLUMN_KEY)
            .agg(F.min("band").alias("cut"))
        )
        return self.members_with(cutoffs).filter(band >= F.col("cut")).drop("cut")

    def shared_by(
        self, candidates: DataFrame, second: ValueClasses | None = None
    ) -> DataFrame:
        """Like `shared`, but only for the column pairs (`PAIR_KEY`) in `candidates`."""
        classes = self.of_first_columns(candidates.select(*PAIR_KEY).distinct())
        return _sum_shared_counts(
            classes.join(
                (second or self)._second_side(), [*SECOND_SIDE_KEY, *CLASS_KEY[1:]]
            )
        )

    def of_first_columns(self, pairs: DataFrame) -> DataFrame:
        """Join each pair to every value class of its first column."""
        if self._has_heavy_column:
            return tiled_join(
                materialize(pairs, "pairs"),
                self._first_side(),
                FIRST_SIDE_KEY,
                SECOND_SIDE_KEY,
                CLASS_KEY,
            )
        return pairs.join(self._first_side(), FIRST_SIDE_KEY)

    def with_totals(self, pairs: DataFrame) -> DataFrame:
        """Add each side's non-null count (`n1`, `n2`) and cardinality (`distinct1`, `distinct2`)."""
        totals = self.totals()
        first = as_first_side(totals, present_rows="n1", distinct_values="distinct1")
        second = as_second_side(totals, present_rows="n2", distinct_values="distinct2")
        return pairs.join(first, FIRST_SIDE_KEY).join(second, SECOND_SIDE_KEY)

    @cached_property
    def _has_heavy_column(self) -> bool:
        """Whether any column has enough classes that joins on `COLUMN_KEY` need skew handling."""
        if self.most_members <= MAX_CLASSES_WITHOUT_SPLIT:
            return False
        class_counts = self.members.groupBy(*COLUMN_KEY).count()
        return not class_counts.filter(
            F.col("count") > MAX_CLASSES_WITHOUT_SPLIT
        ).isEmpty()

    def _first_side(self) -> DataFrame:
        return as_first_side(
            self.members, **_FINGERPRINT, row_count="m", value_count="shared_values"
        )

    def _second_side(self) -> DataFrame:
        return as_second_side(self.members, **_FINGERPRINT, row_count="m2")


def _sum_shared_counts(member_pairs: DataFrame) -> DataFrame:
    return member_pairs.groupBy(*PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in _SHARED_COUNTS)
    )


def _build_class_members(
    value_counts: DataFrame, schema_col: str, column_key: list[str]
) -> DataFrame:
    """Classify values by a 128-bit fingerprint of their column set and count per class and column.

    The input has one row per value and column, so frequent values do not cause skew. The value hash
    comes first in the window key only so that Spark can sort by a number instead of a string.
    """
    value_window = Window.partitionBy("value_hash", schema_col, "value")
    fingerprint = {
        hash_col: F.bit_xor(F.xxhash64(F.lit(seed), *column_key)).over(value_window)
        for seed, hash_col in enumerate(CLASS_KEY[1:])
    }
    return (
        value_counts.withColumn("value_hash", F.xxhash64(schema_col, "value"))
        .withColumns({**fingerprint, "column_count": F.count("*").over(value_window)})
        .groupBy(*fingerprint, "column_count", *column_key)
        .agg(F.count("*").alias("value_count"), F.sum("row_count").alias("row_count"))
    )


def _as_side(
    columns: DataFrame, side_key: list[str], aliases: dict[str, str]
) -> DataFrame:
    return columns.select(*COLUMN_KEY, *aliases).toDF(*side_key, *aliases.values())
