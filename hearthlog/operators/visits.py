"""Field visit logs that include every form field of each device slot, regardless of the form's schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions.aggregates import named_aggregates
from hearthlog.functions.parsing import parse_date
from hearthlog.operators.form_layout import parse_device_columns
from hearthlog.operators.forms import RECORD_KEY, unpivot_device_fields, build_step_log
from hearthlog.operators.joins import join_on

VISIT_KEY = [*RECORD_KEY, "crf_copy"]

_VISIT_NUMBER = "max(cell) FILTER (WHERE field = 'visit' AND slot IS NULL)"


def build_visit_log(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per visit that has a step, with its slot cells and the days since the household's previous visit."""
    step_codes = {"installs": "ins", "download_steps": "dl", "stops": "stop"}
    step_counts = (
        F.count_if(F.col("step") == code).alias(name)
        for name, code in step_codes.items()
    )
    visits = (
        build_step_log(records, config)
        .groupBy(*VISIT_KEY, "crf_date")
        .agg(*step_counts)
    )
    slot_cells = "sort_array(collect_list(struct(slot, field, cell, cell_date)) FILTER (WHERE slot IS NOT NULL))"
    details = (
        _parse_cells(records, config)
        .groupBy(*VISIT_KEY)
        .agg(*named_aggregates(visit=_VISIT_NUMBER, slot_cells=slot_cells))
    )
    day_key = ["irc", "hhid", "crf_date"]
    previous_date = F.lag("crf_date").over(
        Window.partitionBy("irc", "hhid").orderBy("crf_date")
    )
    visit_dates = visits.select(*day_key).dropna(subset=["hhid", "crf_date"]).distinct()
    visit_gaps = visit_dates.withColumn(
        "days_since_previous", F.datediff("crf_date", previous_date)
    )
    return join_on(
        join_on(visits, details, VISIT_KEY), visit_gaps, day_key, "left"
    ).selectExpr(
        *VISIT_KEY,
        *("crf_date", "visit", *step_codes, "slot_cells", "days_since_previous"),
        f"days_since_previous - least(days_since_previous, {config.followup_days}) AS days_late",
    )


def build_detailed_step_log(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the step log with `visit` and one column per slot field. Fields with "date" in the name are parsed as dates."""
    cells = _parse_cells(records, config)
    visit_numbers = cells.groupBy(*VISIT_KEY).agg(
        *named_aggregates(visit=_VISIT_NUMBER)
    )
    steps = join_on(
        build_step_log(records, config).drop("dot_id", "stove", "area", "dot_continue"),
        visit_numbers,
        VISIT_KEY,
    )
    slot_fields = sorted(
        {
            column.field
            for column in parse_device_columns(records.columns, config)
            if column.slot is not None
        }
    )
    if not slot_fields:
        return steps
    pivot_columns = (
        F.max(
            F.when(
                F.col("field") == field,
                F.col("cell_date" if "date" in field else "cell"),
            )
        ).alias(f"slot_{field}" if field in steps.columns else field)
        for field in slot_fields
    )
    return join_on(
        steps,
        cells.groupBy(*VISIT_KEY, "slot").agg(*pivot_columns),
        [*VISIT_KEY, "slot"],
    )


def _parse_cells(records: DataFrame, config: StudyConfig) -> DataFrame:
    cell_date = F.when(F.col("field").contains("date"), parse_date(F.col("cell")))
    return unpivot_device_fields(records, RECORD_KEY, config).withColumn(
        "cell_date", cell_date
    )
