"""Time series operations on readings, which must have one row per `mission_id` and `ts`.

A high-frequency logger left running can heavily skew the data, so no window here spans all of a mission's readings.
Readings are ordered within time slices. Operations that cross a slice boundary either replicate rows to the adjacent
slice, if their time range is bounded, or merge results afterwards from one or two summary rows per slice.

Since timestamps are unique, slice size is bounded by the sampling rate rather than the data volume: about
22 million rows for a logger that samples every millisecond.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthlog.functions.clock import HOUR, MICROS_PER_SECOND, elapsed, period_index
from hearthlog.operators import shuffles

SLICE_SECONDS = 6 * HOUR
SLICE_KEY = ["mission_id", "slice"]

# The columns that identify a run after `link_fragments`.
RUN_KEY = ("mission_id", "inner_slice", "run_no")

Aggregates = Mapping[str, Callable[[Column], Column]]


def slice_window() -> WindowSpec:
    """Return a window partitioned by mission and slice, ordered by timestamp."""
    return Window.partitionBy("mission_id", "slice").orderBy("ts")


def with_slice(df: DataFrame) -> DataFrame:
    """Add the `slice` that contains `ts`."""
    return df.withColumn("slice", period_index("ts", SLICE_SECONDS))


def repartition_by_mission_slice(df: DataFrame) -> DataFrame:
    """Add `slice` and repartition by mission and slice. Input that already has a `slice` is returned unchanged.

    Consecutive readings go to the same partition, so they compress well. The partition key is an expression on `ts`,
    so later steps can reuse the partitioning even if `slice` is dropped and added again.
    """
    if "slice" in df.columns:
        return df
    return with_slice(
        shuffles.repartition_by_keys(
            df, "mission_id", period_index("ts", SLICE_SECONDS)
        )
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Like `repartition_by_mission_slice`, but range partition by slice alone. `df` should be cheap to read twice."""
    return (
        df
        if "slice" in df.columns
        else shuffles.repartition_by_range(with_slice(df), "slice")
    )


def with_slice_overlap(
    readings: DataFrame,
    before: int = 0,
    after: int = 0,
    length: int = SLICE_SECONDS,
    n_rows: int | None = None,
) -> DataFrame:
    """Assign readings to slices, adding `before` and `after` seconds of overlap rows with `is_own` set to false.

    Slices are `length` seconds long. Pass `n_rows` to size the partitions if later steps increase the row count.
    """
    first_slice, last_slice = (
        f"floor((unix_seconds(ts) + {seconds}) / {length})"
        for seconds in (-after, before)
    )
    replicated = readings.withColumn(
        "slice", F.expr(f"explode(sequence({first_slice}, {last_slice}))")
    )
    repartitioned = shuffles.repartition_by_keys(replicated, *SLICE_KEY, n_rows=n_rows)
    return repartitioned.withColumn(
        "is_own", F.col("slice") == period_index("ts", length)
    )


def with_neighbours(readings: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Add `previous_ts` and `previous_temp`, `next_ts` and `next_temp`, or both pairs.

    A pair is null unless that neighbour is within `before` or `after` seconds. The rows keep their `slice`.
    Input from `with_slice_overlap` is not reshuffled, so its overlap must already cover that range.
    """
    df = (
        readings
        if "is_own" in readings.columns
        else with_slice_overlap(readings, before, after)
    )
    for direction, offset_fn, max_gap in (
        ("previous", F.lag, before),
        ("next", F.lead, after),
    ):
        if max_gap:
            ts_column, temp_column = f"{direction}_ts", f"{direction}_temp"
            within_max_gap = F.abs(elapsed("ts", ts_column)) <= max_gap
            df = df.withColumns(
                {
                    ts_column: offset_fn("ts").over(slice_window()),
                    temp_column: offset_fn("temp_c").over(slice_window()),
                }
            )
            df = df.withColumns(
                {
                    column: F.when(within_max_gap, F.col(column))
                    for column in (ts_column, temp_column)
                }
            )
    return df.filter("is_own").drop("is_own")


def filter_with_neighbours(
    readings: DataFrame, condition: Column, max_gap: int
) -> DataFrame:
    """Add the `with_neighbours` columns, looking `max_gap` seconds in both directions, and filter by `condition`.

    Only matching rows and the first and last reading of each slice are reshuffled, so this suits selective conditions.
    """
    reading = F.struct("ts", F.col("temp_c").alias("temp"))
    offset_fns = {"previous": F.lag, "next": F.lead}
    neighbour_structs = {
        f"_{direction}": offset_fn(reading).over(slice_window())
        for direction, offset_fn in offset_fns.items()
    }
    neighbour_columns = {
        f"{direction}_{field}": F.when(
            F.abs(elapsed("ts", f"_{direction}.ts")) <= max_gap,
            F.col(f"_{direction}.{field}"),
        )
        for direction in offset_fns
        for field in ("ts", "temp")
    }
    is_boundary = F.expr("_previous IS NULL OR _next IS NULL")
    return (
        with_slice(readings)
        .withColumns(neighbour_structs)
        .withColumns(neighbour_columns)
        .filter(is_boundary | condition)
        .withColumn("slice", F.when(~is_boundary, F.col("slice")))
        .withColumns(
            {
                name: F.coalesce(name, fallback)
                for name, fallback in neighbour_structs.items()
            }
        )
        .withColumns(neighbour_columns)
        .filter(condition)
        .drop("slice", *neighbour_structs)
    )


def number_fragments(
    readings: DataFrame, state: Column, max_gap: int | None = None
) -> DataFrame:
    """Number the runs of equal `state` within each slice as `fragment_no`, starting at 1.

    A gap of more than `max_gap` seconds also ends a fragment. `is_last` marks the last reading of each slice.
    """
    df = readings.withColumns(
        {"slice": period_index("ts", SLICE_SECONDS), "state": state}
    )
    return df.withColumns(
        {
            "_opens": ~_continues_previous(slice_window(), "ts", "ts", max_gap),
            "is_last": F.lead("ts").over(slice_window()).isNull(),
        }
    ).withColumn(
        "fragment_no",
        F.count_if("_opens").over(
            slice_window().rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def summarize_fragments(
    numbered_readings: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return one row per fragment, with its `state`, `first_ts`, `last_ts`, `n_readings` and any `extra_aggregates`.

    `at_edge` is true for the first and last fragment of a slice. All other fragments are already complete runs.
    """
    return numbered_readings.groupBy("mission_id", "slice", "fragment_no").agg(
        F.first("state").alias("state"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_readings"),
        F.expr("fragment_no = 1 OR bool_or(is_last)").alias("at_edge"),
        *extra_aggregates,
    )


def link_fragments(fragments: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Assign the same `RUN_KEY` to fragments that form one run across slice boundaries.

    Fragments that are not `at_edge` may have been filtered out beforehand.
    """
    fragment_window = Window.partitionBy("mission_id", "inner_slice").orderBy(
        "first_ts"
    )
    is_continuation = (F.col("fragment_no") == 1) & _continues_previous(
        fragment_window, "first_ts", "last_ts", max_gap
    )
    return (
        fragments.withColumn(
            "inner_slice", F.expr("CASE WHEN NOT at_edge THEN slice END")
        )
        .withColumn("_opens", ~is_continuation)
        .withColumn(
            "run_no",
            F.count_if("_opens").over(
                fragment_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )


def _continues_previous(
    window: WindowSpec, start_column: str, end_column: str, max_gap: int | None
) -> Column:
    is_continuation = F.lag("state").over(window) == F.col("state")
    if max_gap is not None:
        is_continuation &= (
            elapsed(F.lag(end_column).over(window), start_column) <= max_gap
        )
    return F.coalesce(is_continuation, F.lit(False))


def with_trailing_window(
    readings: DataFrame, seconds: int, aggregates: Aggregates
) -> DataFrame:
    """Add a rolling `min`, `max`, `sum` or `count` of `temp_c` over the `seconds` up to each reading, bounds inclusive.

    A sliding frame would recompute the aggregate for every row, at a cost quadratic in the sampling rate. Instead,
    time is split into tiles of the window's length (van Herk, 1992). Each window then consists of a prefix of one tile
    and a suffix of the previous one, both of which are running aggregates. To compute the suffix, each reading is
    copied and shifted forward by one tile, to the last timestamp whose window still includes it.
    """
    return with_trailing_windows(readings, [(seconds, aggregates)])


def with_trailing_windows(
    readings: DataFrame, windows: Sequence[tuple[int, Aggregates]]
) -> DataFrame:
    """Compute several `with_trailing_window` aggregations using one shuffle.

    Shifted copies are created after the shuffle, so only overlap rows are shuffled twice.
    If the default slice length is long enough for the windows, the rows keep their `slice`.
    """
    max_window_seconds = max(seconds for seconds, _ in windows)
    length = max(SLICE_SECONDS, 2 * max_window_seconds)
    n_expanded_rows = (
        2
        * shuffles.count_source_rows(readings)
        * (length + max_window_seconds)
        // length
    )
    df = with_slice_overlap(
        readings, before=max_window_seconds, length=length, n_rows=n_expanded_rows
    )
    for seconds, aggregates in sorted(windows, key=lambda window: -window[0]):
        df = _aggregate_over_tiles(
            df.filter(f"unix_seconds(ts) + {seconds} >= slice * {length}"),
            seconds,
            aggregates,
        )
    without_overlap = df.filter("is_own").drop("is_own")
    return without_overlap if length == SLICE_SECONDS else without_overlap.drop("slice")


def _aggregate_over_tiles(
    readings: DataFrame, seconds: int, aggregates: Aggregates
) -> DataFrame:
    tile_micros = seconds * MICROS_PER_SECOND
    expanded = (
        readings.selectExpr("*", "explode(array(false, true)) AS _is_echo")
        .selectExpr("*", f"unix_micros(ts) + if(_is_echo, {tile_micros}L, 0) AS _at")
        .selectExpr("*", f"_at - pmod(_at, {tile_micros}L) AS _tile")
    )
    tile_window = Window.partitionBy(*SLICE_KEY, "_tile")
    suffix_window = tile_window.orderBy(F.desc("_at"), F.desc("_is_echo")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = tile_window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    shifted_temp = F.expr("if(_is_echo, temp_c, NULL)")
    combiners = {
        F.min: F.least,
        F.max: F.greatest,
        F.sum: _add_partial_aggregates,
        F.count: _add_partial_aggregates,
    }
    suffix_aggregates = {
        name: aggregate(shifted_temp).over(suffix_window)
        for name, aggregate in aggregates.items()
    }
    combined_aggregates = {
        name: combiners[aggregate](
            aggregate(F.col("temp_c")).over(prefix_window), F.col(name)
        )
        for name, aggregate in aggregates.items()
    }
    return (
        expanded.withColumns(suffix_aggregates)
        .filter("NOT _is_echo")
        .withColumns(combined_aggregates)
        .drop("_is_echo", "_at", "_tile")
    )


def _add_partial_aggregates(head: Column, tail: Column) -> Column:
    return head + F.zeroifnull(tail)
