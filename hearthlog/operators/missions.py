"""Filter the catalog of recordings to the study and normalize its device ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.config import DEFAULT_CONFIG, StudyConfig
from hearthlog.functions import names


def clean_catalog(
    catalog: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter to the study's missions and map `id`, `campaign` and `dot_name` to `mission_id`, `irc` and `dot_id`."""
    return (
        catalog.filter(names.is_study_campaign(F.col("campaign"), config))
        .select(
            F.col("id").alias("mission_id"),
            names.mission_site(
                F.col("campaign"), F.col("creator_username"), config
            ).alias("irc"),
            names.strip_device_prefix(F.col("dot_name"), config).alias("dot_id"),
            "*",
        )
        .drop("id", "campaign", "dot_name")
    )


def harmonize_ids(df: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Explode each row into one row per device listed in its `dot_id`.

    `dot_id` becomes that device's padded id. The raw value moves to `old_id`; `side` and `token_no` are added.
    """
    token = F.col("_token")
    return (
        df.withColumnRenamed("dot_id", "old_id")
        .select(
            "*",
            F.posexplode(names.device_tokens(F.col("old_id"), config)).alias(
                "token_no", "_token"
            ),
        )
        .withColumns(
            {
                "token_no": F.col("token_no") + 1,
                "side": names.token_side(token),
                "dot_id": names.token_id(token, config),
            }
        )
        .drop("_token")
    )


def filter_since_first_install(
    recordings: DataFrame, first_installs: DataFrame
) -> DataFrame:
    """Drop practice runs: recordings whose `start_date` precedes their site's first install, or missing either date."""
    installs = first_installs.selectExpr("irc AS site", "first_install_date")
    return recordings.join(
        installs, F.expr("irc = site AND start_date >= first_install_date"), "semi"
    )


def with_utc_offset(
    df: DataFrame, site_offsets: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the `utc_offset_minutes` of each row's site, falling back to the study default if the site has none."""
    return df.join(
        site_offsets.select("irc", "utc_offset_minutes"), "irc", "left"
    ).fillna({"utc_offset_minutes": config.default_utc_offset_minutes})
