"""Parse the layout of a wide-format form from its column names while the query plan is built."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from hearthlog.config import DEFAULT_CONFIG, StudyConfig

# Device step types (install, download, stop), in their sort order within a day.
STEPS = ("ins", "dl", "stop")
STEP_FIELDS = tuple(f"{step}_{part}" for step in STEPS for part in ("date", "time"))
DEVICE_FIELDS = ("dot", "stove", "area", "dot_continue")

# Matches a full field name: form code, field, optional slot number and copy number.
_FIELD_NAME_PATTERN = re.compile(
    r"(?P<form_code>[^_]+)_(?P<field>[^0-9]+)(?P<slot>[0-9]+)?_v(?P<crf_copy>[0-9]+)"
)
_COPY_SUFFIX_PATTERN = re.compile(r"_v[0-9]$")


@dataclass(frozen=True)
class FormColumn:
    """A parsed device column. For example, `h40_ins_date2_v2` is field `ins_date` of slot 2 on the second form copy.

    The parsed parts are None if the name does not match that pattern; `slot` is also None for visit-level fields.
    """

    column: str
    field_name: str
    form_code: str | None = None
    field: str | None = None
    slot: int | None = None
    crf_copy: int | None = None


def parse_device_columns(
    columns: Iterable[str], config: StudyConfig = DEFAULT_CONFIG
) -> list[FormColumn]:
    """Select and parse the device fields in `columns`. Supports any number of slots and form copies."""
    include_pattern = re.compile(
        f"{re.escape(config.form_code)}_.*(?:{config.field_pattern})", re.IGNORECASE
    )
    exclude_pattern = re.compile(
        f"{config.ignored_field_pattern}|{re.escape(date_column(1, config))}",
        re.IGNORECASE,
    )
    return [
        _parse_column(column, config)
        for column in columns
        if include_pattern.search(column) and not exclude_pattern.search(column)
    ]


def date_column(crf_copy: int, config: StudyConfig = DEFAULT_CONFIG) -> str:
    """Return the name of the date column for a form copy."""
    return f"{config.form_code}_date" + ("" if crf_copy == 1 else f"_v{crf_copy}")


def required_columns(config: StudyConfig = DEFAULT_CONFIG) -> list[str]:
    """Return the columns that every export must contain."""
    return ["hhid", "study_event", date_column(1, config), date_column(2, config)]


def _parse_column(column: str, config: StudyConfig) -> FormColumn:
    name = column if _COPY_SUFFIX_PATTERN.search(column) else f"{column}_v1"
    for misspelling, correction in config.field_misspellings:
        name = name.replace(misspelling, correction)
    match = _FIELD_NAME_PATTERN.fullmatch(name)
    if match is None:
        return FormColumn(column, name)
    slot = int(match["slot"]) if match["slot"] else None
    return FormColumn(
        column, name, match["form_code"], match["field"], slot, int(match["crf_copy"])
    )
