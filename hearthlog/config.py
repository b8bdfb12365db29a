"""Study configuration: sites, device id conventions and form layout."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    """Study-specific settings. The defaults describe a four-country gas stove trial."""

    # A campaign belongs to the study if its name contains a capitalized site name.
    sites: tuple[str, ...] = ("guatemala", "india", "peru", "rwanda")
    campaign_prefix: str = "trial-"
    # Missions from other sites get misfiled under this one; the creator's account name identifies the correct site.
    catch_all_site: str = "guatemala"

    # Additional logger timestamp formats for `recover_reading_times`, as Java regexes with these six named groups.
    time_spellings: tuple[str, ...] = (
        r"(?<year>\d{4})[-/.: T]?(?<month>\d\d)[-/.: T]?(?<day>\d\d)[-/.: T]?"
        r"(?<hour>\d\d)[-/.: T]?(?<minute>\d\d)[-/.: T]?(?<second>\d\d)",
    )

    # Manually entered device ids: the prefix to strip, placeholders for a missing id, and the zero-padded width.
    device_prefix_pattern: str = "dot[^0-9]"
    placeholder_ids: tuple[str, ...] = ("LBC",)
    device_id_width: int = 4

    # Setup form: the column prefix, and the include and exclude patterns for device fields.
    form_code: str = "h40"
    field_pattern: str = "visit|time|date|dot|area|stove"
    ignored_field_pattern: str = "complete|problem|action|other|add"
    field_misspellings: tuple[tuple[str, str], ...] = (("countinue", "continue"),)
    # Column aliases for delivered form files, as (lowercase header, canonical name) pairs.
    header_aliases: tuple[tuple[str, str], ...] = ()
    followup_days: int = 15

    # Reconciliation status labels, in rank order.
    status_labels: tuple[str, ...] = (
        "matched",
        "awaiting_download",
        "missing_sensor_data",
        "unlisted_mission",
    )

    # Usage metrics.
    cooking_kind: str = "cooking"
    gas_marker: str = "gas"
    # Whether a recording counts towards usage only if its device id matches exactly in both sources.
    strict_usage_match: bool = True
    # Whether recordings not listed on any form count towards usage, grouped as one household without an id.
    count_unlisted: bool = True
    # Whether a labelled reading is repeated for every event that covers it.
    repeat_overlaps: bool = True

    # Dashboard panels. Temperatures are clamped to this minimum so that they can be plotted on a log scale.
    temp_floor_c: float = 1.0
    guide_c: float = 50.0
    default_utc_offset_minutes: int = -360
    # Whether panels use each site's local time instead of the default UTC offset.
    panels_use_site_clocks: bool = False
    overlay_minutes: int = 5
    overlay_date: str = "2018-01-01"

    def __post_init__(self) -> None:
        if (
            isinstance(self.sites, str)
            or not self.sites
            or any(site != site.lower() for site in self.sites)
        ):
            raise ValueError("sites must be a list of lower-case names")
        if len(set(self.status_labels)) != 4:
            raise ValueError("status_labels must be four different labels")
        if min(self.followup_days, self.overlay_minutes, self.temp_floor_c) <= 0:
            raise ValueError(
                "followup_days, overlay_minutes and temp_floor_c must be positive"
            )

    @classmethod
    def from_json(cls, text: str) -> StudyConfig:
        """Build a configuration from a JSON object of overrides to the defaults."""
        return cls(**{name: _freeze(value) for name, value in json.loads(text).items()})

    def digest(self) -> str:
        """Return a short hash of the settings for change detection."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


def _freeze(value: object) -> object:
    return tuple(_freeze(item) for item in value) if isinstance(value, list) else value


DEFAULT_CONFIG = StudyConfig()
