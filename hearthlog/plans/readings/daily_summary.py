"""Incremental daily temperature summary that handles late-arriving and corrected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.functions.clock import utc_date
from hearthlog.operators import readings
from hearthlog.sources.outputs import Outputs
from hearthlog.sources.scratch import stage

_DAY_KEY = ["mission_id", "reading_date"]
_CHECKSUM_SQL = "concat(count(*), '-', hex(bit_xor(xxhash64(ts_text, mission_id, line_no, value_text))))"


class DailySummary:
    """Maintains the summary table and the valid lines used to recompute it. Both are organized by date.

    The lines are retained because a minimum cannot be corrected from the aggregates alone. Each batch covers one
    month of `loaded_at`, and its name combines that month with a checksum of its lines.
    """

    def __init__(self, outputs: Outputs):
        self.lines = outputs.dated_table(
            "summarized_lines",
            "mission_id long, line_no long, ts timestamp, temp_c double, month string",
            utc_date("ts"),
            ["mission_id", "ts"],
        )
        self.days = outputs.dated_table(
            "refresh_daily_summary",
            "mission_id long, reading_date date, n_readings long, min_temp double, max_temp double, mean_temp double",
            F.col("reading_date"),
            ["mission_id"],
        )

    def refresh(self, raw_readings: DataFrame) -> list[str]:
        """Finish any interrupted batch, then apply new, changed or deleted months. Return the applied batch names."""
        applied_batches = [
            batch_name
            for batch_name in self.lines.tags()[-1:]
            if not self.days.is_at(batch_name)
        ]
        for batch_name in applied_batches:
            self._summarize(batch_name)
        committed_batches = {
            _get_batch_month(batch_name): batch_name for batch_name in self.days.tags()
        }
        checksums = dict(
            raw_readings.groupBy(F.substring(utc_date("loaded_at"), 1, 7))
            .agg(F.expr(_CHECKSUM_SQL))
            .collect()
        )
        for month in sorted({*committed_batches, *checksums}):
            batch_name = f"{month}/{checksums.get(month, 'empty')}"
            if committed_batches.get(month) != batch_name:
                self.apply(raw_readings.filter(_is_loaded_in_month(month)), batch_name)
                applied_batches.append(batch_name)
        return applied_batches

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        """Replace all lines for the month in `batch_name` with `batch_df`. This operation is idempotent."""
        month = F.lit(_get_batch_month(batch_name))
        valid_lines = readings.filter_valid_lines(
            readings.parse_lines(batch_df)
        ).select("mission_id", "line_no", "ts", "temp_c", month.alias("month"))
        if prior_tags := [
            tag
            for tag in self.lines.tags()
            if _get_batch_month(tag) == _get_batch_month(batch_name)
        ]:
            stale_lines = self.lines.on_dates_of(prior_tags[-1]).filter(
                F.col("month") == month
            )
            self.lines.upsert(valid_lines, ["month"], stale_lines, batch_name)
        else:
            self.lines.append(valid_lines, batch_name)
        self._summarize(batch_name)

    def _summarize(self, batch_name: str) -> None:
        """Recompute the days for which the latest write inserted or deleted lines."""
        changed_lines = self.lines.last_changed().filter(
            F.col("month") == _get_batch_month(batch_name)
        )
        date = utc_date("ts").alias("reading_date")
        changed_keys = stage(changed_lines.select("mission_id", date).distinct())
        affected_lines = (
            self.lines.near(changed_keys, F.col("reading_date"))
            .select("*", date)
            .join(changed_keys, _DAY_KEY, "semi")
        )
        self.days.upsert(
            readings.compute_daily_summary(
                readings.deduplicate_readings(affected_lines)
            ),
            _DAY_KEY,
            changed_keys,
            batch_name,
        )


def _get_batch_month(batch_name: str) -> str:
    return batch_name.partition("/")[0]


def _is_loaded_in_month(month: str) -> Column:
    month_starts = (
        F.add_months(F.lit(f"{month}-01").cast("date"), offset) for offset in (0, 1)
    )
    start, stop = (
        F.concat(day, F.lit("T00:00:00Z")).cast("timestamp") for day in month_starts
    )
    return (F.col("loaded_at") >= start) & (F.col("loaded_at") < stop)
