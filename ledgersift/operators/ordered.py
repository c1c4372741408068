"""Running totals, ranking and top-N selection that scale to very large groups.

A standard window function processes each group in a single task. That is fine for one account's
daily rows, but not for a scoring run, class or feature, each of which covers much of the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.expressions import quoted
from ledgersift.operators.lookup import lookup_join
from ledgersift.sources.scratch import checkpoint

_SLICE = "_slice"
_SAMPLES_PER_SLICE = 30

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    weight_cols: Sequence[str],
    within: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add ``cum_``, ``tied_`` and ``total_<weight>`` for each weight. Weights must be non-null.

    ``tied_`` sums the current row and its ties, ``cum_`` also includes all preceding rows in the
    group, and ``total_`` sums the whole group. ``within`` maps a weight column to additional
    grouping columns for that weight.

    ``order_by`` sorts ascending, nulls first; negate a numeric column to sort descending. Rows are
    range-partitioned on sampled boundaries into slices of similar size, so a large group spans
    many tasks and the rows are shuffled once. Each slice is summed independently, then offset by
    the sums of the other slices. Ties stay in one slice, so pre-aggregate heavily repeated values
    to avoid skew.
    """
    df = checkpoint(df)
    sort_key = F.struct(*group_cols, *order_by)
    boundaries = _slice_boundaries(df, sort_key)
    sliced_df = df.withColumn(_SLICE, _slice_index(sort_key, boundaries))
    n_slices = len(boundaries) + 1
    weights_by_group: dict[tuple[str, ...], list[str]] = {}
    for weight in weight_cols:
        weights_by_group.setdefault(
            (*group_cols, *(within or {}).get(weight, ())), []
        ).append(weight)

    result = sliced_df.repartitionById(n_slices, _SLICE) if n_slices > 1 else sliced_df
    for group, group_weights in weights_by_group.items():
        result = result.withColumns(_sums_within_slice(group_weights, group, order_by))
    if n_slices > 1:
        for group, group_weights in weights_by_group.items():
            result = _add_slice_offsets(result, sliced_df, group, group_weights)
    return result.drop(_SLICE)


def _slice_boundaries(checkpointed_df: DataFrame, sort_key: Column) -> list[Column]:
    """Sample ascending boundaries for roughly equal slices, one per expected shuffle partition."""
    conf = checkpointed_df.sparkSession.conf
    n_slices = int(conf.get("spark.sql.shuffle.partitions"))
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        n_slices = min(n_slices, checkpointed_df.rdd.getNumPartitions() // 4)
    if n_slices < 2:
        return []
    keys = checkpointed_df.select(sort_key.alias("key"))
    fraction = min(_SAMPLES_PER_SLICE * n_slices / max(checkpointed_df.count(), 1), 1.0)
    sample = (
        keys.sample(fraction, seed=0)
        .agg(F.sort_array(F.collect_list("key")))
        .first()[0]
    )
    boundary_indices = sorted(
        {len(sample) * i // n_slices for i in range(n_slices)} - {0}
    )
    return [
        _literal(sample[index]).cast(keys.schema[0].dataType)
        for index in boundary_indices
    ]


def _literal(value: object) -> Column:
    return F.struct(*map(_literal, value)) if isinstance(value, tuple) else F.lit(value)


def _slice_index(
    sort_key: Column, boundaries: Sequence[Column], start_index: int = 0
) -> Column:
    """Build an expression that finds a row's slice index by binary search over the boundaries."""
    if not boundaries:
        return F.lit(start_index)
    middle = len(boundaries) // 2
    left = _slice_index(sort_key, boundaries[:middle], start_index)
    right = _slice_index(sort_key, boundaries[middle + 1 :], start_index + middle + 1)
    return F.when(sort_key < boundaries[middle], left).otherwise(right)


def _sums_within_slice(
    weight_cols: Sequence[str], group_cols: Sequence[str], order_by: Order
) -> dict[str, Column]:
    window = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_by)
    frames = {
        "cum": window,
        "tied": window.rangeBetween(Window.currentRow, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{prefix}_{weight}": F.sum(weight).over(frame)
        for weight in weight_cols
        for prefix, frame in frames.items()
    }


def _add_slice_offsets(
    sums_df: DataFrame,
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add offsets to the per-slice sums. Only the few groups spanning multiple slices need them."""
    slice_totals = sliced_df.groupBy(_SLICE, *group_cols).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    offset_exprs = {
        f"_{prefix}_{weight}": F.sum(weight).over(frame) - F.col(weight)
        for weight in weight_cols
        for prefix, frame in (
            ("cum", group_window.orderBy(_SLICE)),
            ("total", group_window),
        )
    }
    offsets = (
        slice_totals.withColumns(offset_exprs)
        .filter(" OR ".join(f"{name} != 0" for name in offset_exprs))
        .drop(*weight_cols)
    )
    global_sums = {
        name[1:]: F.expr(f"{name[1:]} + coalesce({name}, 0)") for name in offset_exprs
    }
    return (
        lookup_join(sums_df, offsets, [_SLICE, *group_cols])
        .withColumns(global_sums)
        .drop(*offset_exprs)
    )


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    ``order_by`` must be unique within each group.
    """
    return (
        running_totals(df.withColumn("one", F.lit(1)), group_cols, order_by, ["one"])
        .withColumnsRenamed({"cum_one": "position", "total_one": "group_size"})
        .drop("one", "tied_one")
    )


def first_per_key(
    df: DataFrame, key: str, order_col: str, *agg_exprs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key, plus any extra aggregates.

    ``order_col`` values must be unique. Using an aggregation reduces hot keys before the shuffle
    and lets Spark prune unused columns.
    """
    non_key_cols = [quoted(name) for name in df.columns if name != key]
    first_exprs = [
        F.expr(f"min_by({name}, {quoted(order_col)}) AS {name}")
        for name in non_key_cols
    ]
    return df.groupBy(key).agg(*first_exprs, *agg_exprs)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Each input partition is reduced to its own top rows first, so only those reach the single task
    that ranks the whole group.
    """
    for partition_cols in ([*group_cols, _SLICE], group_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(_SLICE, F.spark_partition_id()).withColumn(
            rank_col, row_number
        )
        df = df.filter(F.col(rank_col) <= limit).drop(_SLICE)
    return df
