"""Normalization of manually entered campaign names, device names, stove descriptions and file names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig

LPG = "lpg"
TRADITIONAL = "traditional"
STOVE_TYPES = (LPG, TRADITIONAL)

# Patterns for lowercase device names: a right/left marker separated from its id, and the delimiter between ids.
_DETACHED_SIDE_PATTERN = "([rl])[^a-z0-9]+([a-z0-9]+)"
_ID_SEPARATOR = "[^a-z0-9]+"


def is_study_campaign(campaign: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Return whether `campaign` contains the capitalized name of a study site."""
    return campaign.rlike("|".join(re.escape(site.title()) for site in config.sites))


def mission_site(
    campaign: Column, creator: Column, config: StudyConfig = DEFAULT_CONFIG
) -> Column:
    """Derive a mission's site from its campaign, or from the creator's account name if the mission was misfiled."""
    campaign_site = F.replace(F.lower(campaign), F.lit(config.campaign_prefix))
    other_sites_pattern = "|".join(
        re.escape(site) for site in config.sites if site != config.catch_all_site
    )
    if not other_sites_pattern:
        return campaign_site
    is_misfiled = (campaign_site == config.catch_all_site) & creator.rlike(
        other_sites_pattern
    )
    return F.when(
        is_misfiled, F.regexp_replace(creator, f"(?d).+({other_sites_pattern}).+", "$1")
    ).otherwise(campaign_site)


def strip_device_prefix(name: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Lowercase a device name and strip its prefix: `DOT-119` becomes `119`."""
    return F.regexp_replace(F.lower(name), config.device_prefix_pattern, "")


def device_tokens(name: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Split a name into device tokens: `R-12 / L-345` becomes `r12` and `l345`. A missing id yields one empty token."""
    normalized = F.when(
        name.isNull() | name.isin(*config.placeholder_ids), ""
    ).otherwise(F.lower(name))
    return F.split(
        F.regexp_replace(normalized, _DETACHED_SIDE_PATTERN, "$1$2"), _ID_SEPARATOR
    )


def token_side(token: Column) -> Column:
    """Extract the side prefix (`r` or `l`) from a device token, or return null if it has none."""
    return F.when(token.rlike("^[rl]."), F.substring(token, 1, 1))


def token_id(token: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Strip a device token's side prefix and zero-pad the id without truncating. Return null for an empty token."""
    bare_id = F.regexp_replace(token, "^[rl](?=.)", "")
    return F.when(
        token != "",
        F.concat(
            F.repeat(F.lit("0"), config.device_id_width - F.length(bare_id)), bare_id
        ),
    )


def stove_type(stove: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Return `lpg` if the stove description contains the gas marker, and `traditional` otherwise, including for null."""
    return F.when(stove.contains(config.gas_marker), LPG).otherwise(TRADITIONAL)


def export_site(path: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Extract the site from a form export path, or return null if the path does not follow the naming convention."""
    return _extract_export_name_part(path, 1, config)


def export_stamp(path: Column, config: StudyConfig = DEFAULT_CONFIG) -> Column:
    """Extract the date stamp string from a form export path, or return null if the path does not follow the convention."""
    return _extract_export_name_part(path, 2, config)


def _extract_export_name_part(path: Column, group: int, config: StudyConfig) -> Column:
    # Form exports are named `<site><any text>_<date stamp>.csv`.
    pattern = f"(?dm)^.*({'|'.join(map(re.escape, config.sites))}).*?_([-_0-9]+)[.]csv"
    return F.get(F.regexp_extract_all(F.lower(path), F.lit(pattern), group), 0)
