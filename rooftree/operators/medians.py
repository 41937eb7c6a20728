"""Exact medians for groups of any size, in at most two passes over the rows.

Spark's `median` buffers a whole group in one task's memory. Here the first pass builds a histogram per group to locate
the bins that contain its median. For small groups these bins determine the median directly. For the rest, a second
pass keeps only the values in those bins and pre-aggregates them into counts before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rooftree.operators.joins import lookup_join, null_safe_join
from rooftree.operators.lineage import (
    evaluate_once,
    materialize,
    materialize_with_count,
)

# Maximum rows of one group that a task may buffer in `trailing_medians`.
GROUP_LIMIT = 65_536

# Histogram bins per factor of e. The full range of doubles fits in fewer than 200,000 bins.
BINS_PER_LOG_UNIT = 128

# The distinct values of a median bin are split into this many sub-bins, which are sorted in parallel.
SUB_BINS_PER_BIN = 65_536


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, Column],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with its `keys`, any extra `aggregates`, and the median of each value in `medians`.

    Null values are ignored, an even count averages the middle two, and null keys form their own groups.
    Values must not be NaN.
    """
    keys, measures = list(keys), list(medians)
    values = df.withColumns(
        {name: value.cast("double") for name, value in medians.items()}
    )
    unresolved = Observation()
    metrics = (F.count_if(_is_unresolved(F.col(name))).alias(name) for name in measures)
    groups = materialize(
        _find_median_ranges(values, keys, measures, aggregates).observe(
            unresolved, *metrics
        ),
        "middle-spans",
    )
    resolved = {name: F.col(name)["median"] for name in measures}
    if not any(unresolved.get.values()):
        return groups.withColumns(resolved)

    series_keys = [*keys, "_measure"]
    median_range = F.col("_span")
    ranges = groups.unpivot(keys, measures, "_measure", "_span")
    unpivoted = values.unpivot(keys, measures, "_measure", "_value").dropna(
        subset="_value"
    )
    sizes = ranges.select(*series_keys, median_range["total"].alias("count"))
    with_ranges = lookup_join(
        unpivoted,
        ranges.filter(_is_unresolved(median_range)),
        series_keys,
        nulls_match=True,
        key_counts=sizes,
    )
    in_range = with_ranges.filter(
        F.col("_value").between(median_range["low"], median_range["high"])
    )
    by_value = in_range.groupBy(
        *series_keys,
        "_value",
        median_range["before"].alias("_before"),
        median_range["total"].alias("_total"),
    )
    middle_values = _select_middle_values(
        materialize(by_value.agg(F.count("*").alias("_weight")), "middle-values"),
        series_keys,
    )
    measure_values = (
        F.when(F.col("_measure") == name, F.col("_value")) for name in measures
    )
    median_array = F.array(
        *(_midpoint(F.min(value), F.max(value)) for value in measure_values)
    ).alias("_found")
    joined = null_safe_join(
        groups, middle_values.groupBy(keys).agg(median_array), keys, "left"
    )
    final_medians = {
        name: F.coalesce(resolved[name], F.col("_found")[index])
        for index, name in enumerate(measures)
    }
    return joined.withColumns(final_medians).drop("_found")


def trailing_medians(
    df: DataFrame, query_days: DataFrame, keys: Sequence[str], lookback_days: int
) -> DataFrame:
    """Return the `count` and `median` of each group's values over the `lookback_days` before each requested `day`.

    `df` has a `day` and a non-null `value`. `query_days` is a materialized table with one `days` array per group.
    Null keys never match, and days with no values in their window are omitted.

    Groups within `GROUP_LIMIT` are collected into an array once and filtered per day. Only rows of larger groups are
    replicated per day, and those are aggregated into histograms before any shuffle.
    """
    keys = list(keys)
    sizes = df.groupBy(keys).count()
    hot_keys, num_hot_keys = materialize_with_count(
        sizes.filter(F.col("count") > GROUP_LIMIT).select(keys), "crowded-groups"
    )
    if num_hot_keys:
        df = materialize(df.select(*keys, "day", "value"), "dated-values")

    def is_in_window(value_day: Column) -> Column:
        return F.datediff("day", value_day).between(1, lookback_days)

    small_groups = lookup_join(df, hot_keys, keys, "anti") if num_hot_keys else df
    histories = small_groups.groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct("value", "day"))).alias("history")
    )
    window_values = F.filter("history", lambda entry: is_in_window(entry["day"]))[
        "value"
    ]
    medians = (
        histories.join(query_days.hint("merge"), keys)
        .withColumn("day", F.explode("days"))
        .withColumn("recent", evaluate_once(window_values))
        .select(
            *keys,
            "day",
            F.array_size("recent").cast("bigint"),
            sorted_array_median(F.col("recent")),
        )
        .toDF(*keys, "day", "count", "median")
        .filter(F.col("count") > 0)
    )
    if not num_hot_keys:
        return medians

    hot_key_days = materialize(lookup_join(query_days, hot_keys, keys), "crowded-days")
    large_groups = lookup_join(
        df.withColumnRenamed("day", "value_day"), hot_key_days, keys
    )
    exploded = large_groups.withColumn("day", F.explode("days")).filter(
        is_in_window(F.col("value_day"))
    )
    hot_key_medians = group_medians(
        exploded,
        [*keys, "day"],
        {"median": F.col("value")},
        F.count("*").alias("count"),
    )
    return medians.unionByName(hot_key_medians)


def sorted_array_median(ascending: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.array_size(ascending)
    return _midpoint(
        F.get(ascending, F.shiftright(size - 1, 1)),
        F.get(ascending, F.shiftright(size, 1)),
    )


def _find_median_ranges(
    values: DataFrame,
    keys: list[str],
    measures: list[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return each group with its `aggregates` and, per measure, the value range of the bins containing the median.

    A range has `low` and `high` bounds, the number of values `before` it and in `total`, and the `median` if the bin
    bounds determine it. Each row is exploded into one slot per measure, plus one for any aggregates.
    """
    slot = F.col("_slot")
    value = F.col("_value")
    weight = F.col("_weight")
    slots = F.array(*measures, *([F.lit(None)] if aggregates else []))
    bins = (
        values.select("*", F.posexplode(slots).alias("_slot", "_value"))
        .groupBy(*keys, slot, _log_bin(value, BINS_PER_LOG_UNIT).alias("_bin"))
        .agg(
            F.count(value).alias("_weight"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
            F.struct(*aggregates).alias("_aggregates"),
        )
    )
    window = Window.partitionBy(*keys, slot)
    sums = {
        "_total": F.sum(weight).over(window),
        "_before": F.sum(weight).over(window.orderBy("_bin")) - weight,
    }
    median_bins = bins.repartition(*keys).withColumns(sums).filter(_contains_median())

    def value_at(rank: Column) -> Column:
        offset = rank - F.col("_before")
        low = F.col("_low")
        high = F.col("_high")
        is_low = (offset == 0) | ((low == high) & offset.between(0, weight - 1))
        return F.when(is_low, low).when(offset == weight - 1, high)

    def build_range(index: int) -> Column:
        def slot_min(column: Column) -> Column:
            return F.min(F.when(slot == index, column))

        lower, upper = (
            slot_min(value_at(F.shiftright(F.col("_total") - delta, 1)))
            for delta in (1, 0)
        )
        bounds = slot_min(F.col("_low")).alias("low"), F.max(
            F.when(slot == index, F.col("_high"))
        ).alias("high")
        counts = slot_min(F.col("_before")).alias("before"), slot_min(
            F.col("_total")
        ).alias("total")
        return F.struct(
            *bounds, *counts, _midpoint(lower, upper).alias("median")
        ).alias(measures[index])

    agg_names = bins.schema["_aggregates"].dataType.names
    agg_columns = (
        F.max(F.when(slot == len(measures), F.col("_aggregates")[name])).alias(name)
        for name in agg_names
    )
    return median_bins.groupBy(keys).agg(
        *agg_columns, *map(build_range, range(len(measures)))
    )


def _select_middle_values(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Select each series' one or two middle values from the `_weight` counts in its range, sorting per sub-bin."""
    weight = F.col("_weight")
    count_before = F.col("_before")
    values = value_counts.withColumn(
        "_part", _log_bin(F.col("_value"), BINS_PER_LOG_UNIT * SUB_BINS_PER_BIN)
    )

    def filter_median_rows(
        df: DataFrame, partition_by: list[str], order_by: str
    ) -> DataFrame:
        preceding_weight = (
            F.sum(weight).over(Window.partitionBy(*partition_by).orderBy(order_by))
            - weight
        )
        return df.withColumn("_before", count_before + preceding_weight).filter(
            _contains_median()
        )

    sub_bins = values.groupBy(*keys, "_part", "_before", "_total").agg(
        F.sum(weight).alias("_weight")
    )
    median_sub_bins = filter_median_rows(sub_bins, keys, "_part").drop("_weight")
    candidates = null_safe_join(
        values.drop("_before", "_total"), median_sub_bins, [*keys, "_part"]
    )
    return filter_median_rows(candidates, [*keys, "_part"], "_value")


def _log_bin(value: Column, bins_per_log_unit: int) -> Column:
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * bins_per_log_unit)


def _is_unresolved(median_range: Column) -> Column:
    return (median_range["total"] > 0) & median_range["median"].isNull()


def _contains_median() -> Column:
    count_before = F.col("_before")
    total = F.col("_total")
    return (2 * count_before <= total) & (
        2 * (count_before + F.col("_weight")) >= total
    )


def _midpoint(low: Column, high: Column) -> Column:
    """Average two values, halving each first to avoid overflow."""
    return F.when(low == high, low).otherwise(low / 2 + high / 2)
