"""URL allowlist and blocklist filtering. All rules are evaluated together in one bit-parallel automaton."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.columns import ascii_lower
from hearthlog.llm.shift_and import GlobAutomaton, escape
from hearthlog.llm.tasks import map_text_metrics, get_cached_model, text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or not self.path.startswith("/")
        ):
            raise ValueError(f"not a verdict, a host and a path: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{escape(self.name)}**"


SITE_RULES = (
    SiteRule(ALLOW, "org"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)

# Hosts that suggest gambling, adult content, online pharmacies, spam or advertising, and paths with no prose content.
_BLOCKED_HOST_GLOBS = (
    "*casino*",
    "*poker*",
    "*-bets.*",
    "*porn*",
    "*.adult-*",
    "*.xxx",
    "*-pills.*",
    "*.spam-*",
    "*.ads-*",
)
_BLOCKED_PATH_GLOBS = (
    "**/wp-admin/**",
    "**/login",
    "**/cart",
    "*/**.exe",
    "*/**.zip",
    "*/**.mp?",
)
BLOCKED_GLOBS = (
    *(host + suffix for host in _BLOCKED_HOST_GLOBS for suffix in ("", "/**")),
    *_BLOCKED_PATH_GLOBS,
)

# Equivalent DuckDB query for the default rules above. Expects a `pages` table.
URL_VERDICTS_SQL = r"""
    WITH rules(verdict, host, path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
               ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ), urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages
    ), ruled AS (
        SELECT *, (SELECT arg_max(r, length(r.host || r.path)) FROM rules AS r
                   WHERE ends_with('.' || urls.host, '.' || r.host) AND starts_with(urls.path, r.path)) AS best,
               regexp_matches('.' || host, 'casino|poker|-bets\.|porn|\.adult-|\.xxx$|-pills\.|\.spam-|\.ads-')
               OR regexp_matches(path, '/wp-admin/|(/login|/cart|\.exe|\.zip|\.mp[^/])$') AS unwanted
        FROM urls
    )
    SELECT page_id, host, path, best.host || best.path AS rule,
           coalesce(best.verdict, if(unwanted, 'block', 'allow')) AS verdict
    FROM ruled"""


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = SITE_RULES,
    blocked_globs: Sequence[str] = BLOCKED_GLOBS,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matched site `rule`, `verdict` and matched `glob`.

    The longest matching site rule takes precedence, with ties broken by input order. If no site rule matches, the
    page is blocked by the first match in `blocked_globs`, or allowed by default. Globs are matched against the
    canonical URL: a leading dot, the ASCII-lowercased host and the path, without the query string or fragment. A URL
    that is null or lacks `://` has an empty host and path. Rows are not deduplicated, and other columns are ignored.
    No shuffle is required.
    """
    sorted_rules = sorted(site_rules, key=lambda rule: -len(rule.name))
    globs = (*(rule.glob for rule in sorted_rules), *blocked_globs)
    outcomes = [
        *((rule.name, rule.verdict, rule.glob) for rule in sorted_rules),
        *((None, BLOCK, g) for g in blocked_globs),
    ]
    lookup_columns = [
        pa.array(column, pa.string()) for column in zip((None, ALLOW, None), *outcomes)
    ]

    def classify_batch(urls: list[str]) -> list[pa.Array]:
        matches = get_cached_model(GlobAutomaton, globs).first_matches(urls)
        return [column.take(matches + 1) for column in lookup_columns]

    canonical_df = (
        pages.select("page_id", text_or_empty("url"))
        .select(
            "page_id",
            ascii_lower(F.regexp_extract("text", _HOST_AND_PATH_PATTERN, 1)).alias(
                "host"
            ),
            F.regexp_extract("text", _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        .withColumn("text", F.concat(F.lit("."), "host", "path"))
    )
    return map_text_metrics(
        canonical_df, classify_batch, "rule string, verdict string, glob string"
    )
