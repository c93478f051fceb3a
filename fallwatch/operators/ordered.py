"""Skew-resistant window functions for keys too large for one task.

``Window.partitionBy("customer")`` sends all rows of a shared account to a single task.
:func:`with_window_measures` gives the same results without that bottleneck: it range-partitions each hot key
into slices at quantiles of the sort order, evaluates the window per slice, and merges in one-row partial
aggregates from the other slices.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from fallwatch.operators.skew import top_n_per_key
from fallwatch.session import materialize

# Session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS = "spark.fallwatch.minSliceRows"

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 20


class SliceTail(NamedTuple):
    """The trailing rows of a slice in the given sort direction."""

    rows: int
    backwards: bool


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function over ``value`` that can be computed per slice and then merged."""

    value: Column
    backwards: bool

    def tail(self) -> SliceTail | None:
        """Return the trailing rows needed to summarize a slice, or None if all rows are needed."""
        return None

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the measure within a single slice."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the partial aggregate that other slices need from this slice."""

    @abstractmethod
    def handed_on(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the carry-over for a slice, given a window over its key's slice summaries."""

    @abstractmethod
    def completed(self, partial: Column, carry_over: Column) -> Column:
        """Merge ``partial`` and ``carry_over`` into the result for the whole key. ``carry_over`` is null if absent."""


@dataclass(frozen=True)
class _RunningMeasure(WindowMeasure):
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, window: WindowSpec) -> Column:
        return self.summary().over(window)

    def summary(self) -> Column:
        return self.aggregate(self.value)

    def handed_on(self, summary: Column, slice_window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def completed(self, partial: Column, carry_over: Column) -> Column:
        return self.combine(partial, carry_over)


class _TotalMeasure(WindowMeasure):
    def within(self, window: WindowSpec) -> Column:
        return self.handed_on(self.value, window)

    def summary(self) -> Column:
        return F.sum(self.value)

    def handed_on(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def completed(self, partial: Column, carry_over: Column) -> Column:
        return F.coalesce(carry_over, partial)


@dataclass(frozen=True)
class _RecentValuesMeasure(WindowMeasure):
    count: int

    def tail(self) -> SliceTail:
        return SliceTail(self.count, self.backwards)

    def within(self, window: WindowSpec) -> Column:
        values = F.array(
            self.value,
            *(
                F.lag(self.value, offset).over(window)
                for offset in range(1, self.count)
            ),
        )
        return F.slice(values, 1, F.row_number().over(window))

    def summary(self) -> Column:
        return F.sort_array(
            F.collect_list(F.struct("_place", self.value.alias("value")))
        )["value"]

    def handed_on(self, summary: Column, slice_window: WindowSpec) -> Column:
        preceding = F.collect_list(summary).over(
            slice_window.rowsBetween(-self.count, -1)
        )
        return F.slice(F.flatten(F.reverse(preceding)), 1, self.count)

    def completed(self, partial: Column, carry_over: Column) -> Column:
        return F.coalesce(
            F.slice(F.concat(partial, carry_over), 1, self.count), partial
        )


def running_sum(value: Column, *, backwards: bool = False) -> WindowMeasure:
    """Return the cumulative sum up to the current row, or from it onward if ``backwards``. Includes tied rows."""
    return _RunningMeasure(
        value,
        backwards,
        F.sum,
        lambda partial, carry: F.coalesce(partial + carry, partial, carry),
    )


def running_count(*, backwards: bool = False) -> WindowMeasure:
    """Return the cumulative count, which equals the 1-based row number if the sort order has no ties."""
    return running_sum(F.lit(1), backwards=backwards)


def running_max(value: Column, *, backwards: bool = False) -> WindowMeasure:
    return _RunningMeasure(value, backwards, F.max, F.greatest)


def running_min(value: Column, *, backwards: bool = False) -> WindowMeasure:
    return _RunningMeasure(value, backwards, F.min, F.least)


def total(value: Column) -> WindowMeasure:
    """Return the sum over all rows of the key."""
    return _TotalMeasure(value, backwards=False)


def recent_values(
    value: Column, count: int, *, backwards: bool = False
) -> WindowMeasure:
    """Return an array of up to ``count`` values from the current and preceding rows, nearest first."""
    return _RecentValuesMeasure(value, backwards, count)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over a window partitioned by ``keys`` and sorted by ``order``."""
    if not keys:
        return with_window_measures(
            rows.withColumn("_all", F.lit(0)), ["_all"], order, **measures
        ).drop("_all")
    observation = Observation()
    rows = materialize(rows.observe(observation, F.count("*").alias("rows")))
    slice_id = compute_slice_id(rows, observation.get["rows"], keys, order)
    if slice_id is None:
        return _apply_measures(rows, keys, order, measures)

    sliced = rows.withColumn("_slice", slice_id)
    result = _apply_measures(sliced, [*keys, "_slice"], order, measures)
    for tail, group in _group_by_tail(measures).items():
        # Safe to broadcast: one row per slice, bounded by _MAX_SLICES regardless of input size.
        carry_over = F.broadcast(
            _compute_carry_over(
                sliced.dropna(subset="_slice"), keys, order, tail, group
            )
        )
        result = (
            result.join(
                carry_over, F.struct(*keys, "_slice") == F.col("_receiver"), "left"
            )
            .withColumns(
                {
                    name: measure.completed(F.col(name), F.col("_received")[name])
                    for name, measure in group.items()
                }
            )
            .drop("_receiver", "_received")
        )
    return result.drop("_slice")


def _group_by_tail(
    measures: Mapping[str, WindowMeasure],
) -> dict[SliceTail | None, dict[str, WindowMeasure]]:
    """Group measures that need the same rows of a slice so they can share one pass over the hot keys."""
    groups = defaultdict(dict)
    for name, measure in measures.items():
        groups[measure.tail()][name] = measure
    return groups


def _sort_columns(order: Sequence[str], backwards: bool) -> list[Column]:
    return [F.desc(name) if backwards else F.asc(name) for name in order]


def _window_spec(
    keys: Sequence[str], order: Sequence[str], measure: WindowMeasure
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*_sort_columns(order, measure.backwards))


def _apply_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    return rows.withColumns(
        {
            name: measure.within(_window_spec(keys, order, measure))
            for name, measure in measures.items()
        }
    )


def _compute_carry_over(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tail: SliceTail | None,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Return one row per slice, with its join key in ``_receiver`` and each measure's carry-over in ``_received``."""
    slice_keys = [*keys, "_slice"]
    if tail:
        sliced = top_n_per_key(
            sliced,
            slice_keys,
            _sort_columns(order, not tail.backwards),
            tail.rows,
            place="_place",
        )
    summaries = sliced.groupBy(slice_keys).agg(
        *(measure.summary().alias(name) for name, measure in measures.items())
    )
    carry_over_cols = (
        measure.handed_on(F.col(name), _window_spec(keys, ["_slice"], measure)).alias(
            name
        )
        for name, measure in measures.items()
    )
    return summaries.select(
        F.struct(*slice_keys).alias("_receiver"),
        F.struct(*carry_over_cols).alias("_received"),
    )


def compute_slice_id(
    rows: DataFrame, row_count: int, keys: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Return a slice ID expression that is null outside hot keys, or None if there are no hot keys.

    Slice boundaries are quantiles of (keys, order), estimated from a fixed-size sample. A poor estimate makes
    the slices uneven but does not affect correctness, because slice IDs are always monotonic in the sort order.
    """
    conf = rows.sparkSession.conf
    num_slices = min(
        int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        row_count // int(conf.get(MIN_SLICE_ROWS, "5000")),
        _MAX_SLICES,
    )
    if num_slices < 2:
        return None
    sort_key = F.struct(*keys, *order)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_size = min(row_count, num_slices * _SAMPLES_PER_SLICE)
    sorted_sample = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("at"), F.expr(key_hash).alias("key")))
    )
    quantiles = F.filter(
        sorted_sample, lambda _, index: index % (sample_size // num_slices) == 0
    )
    boundaries = (
        rows.sample(sample_size / row_count, seed=0)
        .agg(quantiles.alias("cuts"))
        .select("cuts.at", "cuts.key")
    )
    # Pass the boundaries as JSON, which Spark constant-folds into a single literal.
    boundaries_json, boundary_keys = boundaries.select(F.to_json("at"), "key").first()
    # A key is hot if it spans two consecutive boundaries.
    hot_keys = sorted(
        {str(key) for key, next_key in pairwise(boundary_keys) if key == next_key}
    )
    if not hot_keys:
        return None
    slice_id = _count_at_most(
        F.from_json(F.lit(boundaries_json), boundaries.schema["at"].dataType),
        len(boundary_keys),
        sort_key,
    )
    return F.when(F.expr(f"{key_hash} IN ({', '.join(hot_keys)})"), slice_id)


def _count_at_most(sorted_array: Column, length: int, limit: Column) -> Column:
    """Count the elements of an ascending array that are at most ``limit``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_array, count + stride) <= limit, count + stride
        ).otherwise(count)

    strides = [2**power for power in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def exact_median(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return (keys, median, count) over non-null values, averaging the middle two if the count is even."""
    histogram = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    frequency = F.col("copies")
    cumulative = with_window_measures(
        histogram,
        keys,
        [value_col],
        at_most=running_sum(frequency),
        count=total(frequency),
    )
    median_rows = cumulative.filter(
        F.col("count").between(2 * (F.col("at_most") - frequency), 2 * F.col("at_most"))
    )
    return median_rows.groupBy(*keys).agg(
        F.avg(value_col).alias("median"), F.max("count").alias("count")
    )
