"""Window functions for oversized groups, where a standard window would send each whole group to a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pressbox.operators.joins import join_lookup
from pressbox.sources.scratch import materialize

SLICE_COLUMN = "_slice"
# A prime, so that evenly spaced ids still spread across all buckets.
NUM_SALT_BUCKETS = 4093
# The maximum size of a group that is sorted in a single task, without salting.
GROUP_ROWS = 100_000


def with_salted_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    id_col: str,
    max_group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Add ``rank`` and ``place`` (row number) within each group by descending score. Ties share only ``rank``.

    The score must have low cardinality, the integer id must be unique, and no column may be null. The highest
    id of a score comes first. A group of up to ``max_group_rows`` is a single bucket. In larger groups, the rows
    of each score are salted into buckets and ranked locally, and only the bucket sizes go to a single task.
    """
    # Materialize so that Spark knows this table is small before it would shuffle the input for the join.
    large_groups = materialize(
        df.groupBy(*group_cols)
        .agg((count("*") > max_group_rows).alias("_crowded"))
        .where("_crowded")
    )
    salted = join_lookup(df, large_groups, group_cols).withColumn(
        "_pile",
        when(
            col("_crowded"),
            struct(score_col, pmod(id_col, lit(NUM_SALT_BUCKETS)).alias("_salt")),
        ),
    )
    bucket_key = [*group_cols, "_pile"]
    by_score, by_id = (
        Window.partitionBy(bucket_key).orderBy(desc(score_col), *tiebreakers)
        for tiebreakers in ([], [desc(id_col)])
    )
    local_ranks = salted.withColumns(
        {"rank": rank().over(by_score), "place": row_number().over(by_id)}
    )

    buckets = (
        salted.where("_crowded")
        .groupBy(*bucket_key, score_col)
        .agg(count("*").alias("size"), F.max(id_col).alias(id_col))
    )
    group_window = Window.partitionBy(*group_cols)
    higher_scores = group_window.orderBy(desc(score_col)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    earlier_buckets = group_window.orderBy(desc(score_col), desc(id_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = buckets.select(
        *bucket_key,
        F.sum("size").over(higher_scores).alias("_rank"),
        F.sum("size").over(earlier_buckets).alias("_place"),
    )
    global_ranks = (
        (col(name) + zeroifnull(f"_{name}")).alias(name) for name in ("rank", "place")
    )
    return join_lookup(local_ranks, offsets, bucket_key).select(
        *df.columns, *global_ranks
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A parallelized window, defined by grouping columns and a sort order with no ties within a group.

    Each group is split into slices of consecutive rows. The rows are shuffled once, by slice, and the slices
    are processed in parallel. Only a few rows per slice are sent to a single task, to propagate results across
    slice boundaries. The results match those of a standard window.

    Call ``cut`` once and then any of the window functions; rows may be filtered in between.
    """

    group: Sequence[str]
    order: Sequence[Column | str]

    def cut(self, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Assign each row to a slice in ``SLICE_COLUMN``.

        By default Spark's range partitioner chooses the boundaries, which balances any data, and the result is
        materialized to keep them stable. Passing ``by`` avoids that shuffle and materialization: each of its values
        must cover a run of consecutive rows, as the high bits of an integer sort key do.
        """
        if by is not None:
            return df.withColumn(SLICE_COLUMN, struct(*self.group, by.alias("_cut")))
        return materialize(
            self.cut(
                df.repartitionByRange(*self.group, *self.order), spark_partition_id()
            )
        )

    def lag(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the value from the previous row in the group, or null for the first row."""
        return self._neighbour(df, value, name, "lag")

    def lead(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the value from the next row in the group, or null for the last row."""
        return self._neighbour(df, value, name, "lead")

    def last_known(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add the previous non-null value of each named expression, or null where the current value is null."""
        return self._nearest(df, values, "lag")

    def running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the cumulative sum of a non-null value within the group, including the current row."""
        # Slices do not overlap, so any row of a slice can serve as that slice's sort key.
        totals = df.groupBy(SLICE_COLUMN).agg(
            first(struct(*df.columns)).alias("_row"), F.sum(value).alias("_total")
        )
        preceding_total = F.sum("_total").over(
            self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = totals.select("_row.*", "_total").select(
            SLICE_COLUMN, preceding_total.alias("_carried")
        )
        local_sum = F.sum(value).over(
            self._within_slice().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        return df.join(offsets, SLICE_COLUMN).select(
            *df.columns, (zeroifnull("_carried") + local_sum).alias(name)
        )

    def _neighbour(
        self, df: DataFrame, value: Column, name: str, offset_func: str
    ) -> DataFrame:
        # Wrap the value in a struct so that IGNORE NULLS does not skip null values.
        wrapped = self._nearest(df, {name: struct(value.alias("value"))}, offset_func)
        return wrapped.withColumn(name, col(name)["value"])

    def _nearest(
        self, df: DataFrame, values: Mapping[str, Column], offset_func: str
    ) -> DataFrame:
        """Add the nearest non-null value before (``lag``) or after (``lead``) each non-null value."""

        def nearest_non_null(name: str, func: str, window: WindowSpec) -> Column:
            return expr(f"{func}(_own_{name}) IGNORE NULLS").over(window)

        def has_value(name: str) -> Column:
            return col(f"_own_{name}").isNotNull()

        within = self._within_slice()
        across = self._across_slices()
        input_cols = {f"_own_{name}": value for name, value in values.items()}
        boundary_flags = (
            has_value(name) & nearest_non_null(name, func, within).isNull()
            for name in values
            for func in ("lag", "lead")
        )
        local_cols = {
            name: when(has_value(name), nearest_non_null(name, offset_func, within))
            for name in values
        }
        flagged = df.withColumns(input_cols).withColumns(
            local_cols | {"_edge": reduce(or_, boundary_flags)}
        )
        boundary_cols = {
            name: when(
                has_value(name),
                coalesce(name, nearest_non_null(name, offset_func, across)),
            )
            for name in values
        }
        return (
            flagged.where("NOT _edge")
            .union(flagged.where("_edge").withColumns(boundary_cols))
            .drop("_edge", *input_cols)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE_COLUMN).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)
