"""Language identification with a Bayesian model that combines four signals.

    P(language | row)  ∝  P(text | language) · P(declared | language) · P(suffix | language) · P(language | host)

The host prior is estimated from the corpus. The posteriors of all other rows are summed by host, domain, suffix and
corpus, and each level is smoothed towards its parent, so a host with few rows backs off to its domain. The text
likelihood dominates for long texts; the other signals decide short and ambiguous ones.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.columns import KeySet
from hearthlog.llm.language_model import UNDETERMINED, TrigramModel
from hearthlog.llm.tasks import map_text_metrics, text_or_empty
from hearthlog.sources.scratch import stage

# Top-level domains of countries and regions with one dominant language.
LANGUAGE_TLDS = {
    "de": ("at", "de", "li"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "gt", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Ordered from coarsest to finest.
_PRIOR_LEVELS = ("suffix", "domain", "host")

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]+)"""
_HTML_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_HOST_PATTERN = r"://(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class PriorConfig:
    """Reliability of the declared language and the TLD, and the weight of the parent prior as a pseudo-count."""

    declared: float = 0.9
    suffix: float = 0.6
    prior_rows: float = 10.0
    min_confidence: float = 0.65

    def __post_init__(self) -> None:
        if (
            not (0 <= self.declared < 1 and 0 <= self.suffix < 1)
            or self.prior_rows <= 0
        ):
            raise ValueError(
                "reliabilities must lie in [0, 1), and prior_rows must be positive"
            )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the inputs to `identify_languages` from raw pages: visible text, HTML `lang` attribute and host."""
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", _HTML_MARKUP_PATTERN, " ").alias("text"),
        F.regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        F.regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
    )


def extract_document_features(
    docs: DataFrame, row_id: Column | None = None
) -> DataFrame:
    """Extract the inputs to `identify_languages` from plain documents: no declared language, `source` as the host."""
    return docs.select(
        (F.col("doc_id") if row_id is None else row_id).alias("id"),
        "text",
        F.lit("").alias("declared"),
        F.col("source").alias("host"),
    )


def identify_languages(
    features: DataFrame, model: TrigramModel, config: PriorConfig = PriorConfig()
) -> DataFrame:
    """Classify rows of (`id`, `text`, `declared`, `host`), returning `id`, `language`, `confidence` and `kept`.

    `kept` is true if the row is in one of the model's languages with at least `config.min_confidence`. Null texts and
    texts without letters are undetermined. Null or unknown declared languages are ignored, and rows without a host
    form one group. Ties resolve to the language code that sorts last. Each input row, including duplicates, produces
    one output row. Other columns are ignored. Texts are read once and never shuffled.
    """
    class_indices = range(len(model.languages))
    row_posteriors = stage(_compute_row_posteriors(features, model, config))

    def sum_votes(df: DataFrame, votes_col: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.array(*(F.sum(F.col(votes_col)[k]) for k in class_indices)).alias("votes")
        )

    host_votes = stage(sum_votes(row_posteriors, "own", *_PRIOR_LEVELS))
    corpus_votes = [votes or 0.0 for votes in sum_votes(host_votes, "votes").first()[0]]
    level_votes = host_votes.withColumnRenamed("votes", "host_votes")
    for level in _PRIOR_LEVELS[:-1]:
        level_votes = level_votes.join(
            stage(sum_votes(host_votes, "votes", level)).withColumnRenamed(
                "votes", f"{level}_votes"
            ),
            level,
        )
    # Leave-one-out prior: subtract each level's votes from its parent's, so all other rows count exactly once.
    hierarchy = [
        F.lit(corpus_votes),
        *(f"{level}_votes" for level in _PRIOR_LEVELS),
        "own",
    ]
    exclusive_votes = [
        F.zip_with(*pair, lambda parent, child: F.greatest(parent - child, F.lit(0.0)))
        for pair in pairwise(hierarchy)
    ]
    prior = F.aggregate(
        F.array(*exclusive_votes),
        F.lit([1 / len(class_indices) for _ in class_indices]),
        lambda acc, votes: _normalize(
            F.zip_with(votes, acc, lambda n, prob: n + config.prior_rows * prob)
        ),
    )
    posterior = _normalize(
        F.zip_with("own", prior, lambda row_prob, prior_prob: row_prob * prior_prob)
    )
    languages = F.lit(list(model.languages))
    candidates = F.zip_with(
        posterior,
        languages,
        lambda prob, code: F.struct(prob.alias("share"), code.alias("code")),
    )
    return (
        row_posteriors.join(stage(level_votes.drop(*_PRIOR_LEVELS[:-1])), "host")
        .withColumn("best", F.array_max(candidates))
        .select(
            "id",
            F.when(F.col("n_letters") > 0, F.col("best.code"))
            .otherwise(UNDETERMINED)
            .alias("language"),
            F.when(F.col("n_letters") > 0, F.round("best.share", 9))
            .otherwise(1.0)
            .alias("confidence"),
        )
        .withColumn(
            "kept",
            (F.col("language") != UNDETERMINED)
            & (F.col("confidence") >= config.min_confidence),
        )
    )


def filter_by_language(
    docs: DataFrame, model: TrigramModel, config: PriorConfig = PriorConfig()
) -> DataFrame:
    """Return the documents that `identify_languages` marks as `kept`, preserving all columns."""
    row_key = F.xxhash64("text", F.col("text").isNull(), "source")
    rejected = identify_languages(
        extract_document_features(docs, row_key), model, config
    ).filter("NOT kept")
    return KeySet(stage(rejected.select("id").distinct())).drop(docs, row_key)


def _compute_row_posteriors(
    features: DataFrame, model: TrigramModel, config: PriorConfig
) -> DataFrame:
    """Return each row's grouping keys and its language probabilities given its text, declared language and TLD."""
    broadcast_model = features.sparkSession.sparkContext.broadcast(model)

    def compute_likelihoods(texts: list[str]) -> list[np.ndarray]:
        n_letters, scores = broadcast_model.value.score(texts)
        return [n_letters, *np.exp(scores - scores.max(axis=1, keepdims=True)).T]

    def likelihood_ratio(is_match: Column, reliability: float) -> Column:
        # Model the signal as either correct or drawn uniformly at random from all languages.
        return F.when(
            is_match, 1 + len(model.languages) * reliability / (1 - reliability)
        ).otherwise(1.0)

    host = F.rtrim(F.lower(F.coalesce("host", F.lit(""))), F.lit("."))
    normalized = features.select(
        "id",
        F.lower(F.substring_index(F.translate("declared", "_", "-"), "-", 1)).alias(
            "declared"
        ),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.substring_index(host, ".", -2).alias("domain"),
        host.alias("host"),
        text_or_empty(),
    )
    joint_likelihoods = [
        F.col(f"likelihood_{k}")
        * likelihood_ratio(F.col("declared") == language, config.declared)
        * likelihood_ratio(
            F.col("suffix").isin(*LANGUAGE_TLDS.get(language, ())), config.suffix
        )
        for k, language in enumerate(model.languages)
    ]
    schema = ", ".join(
        [
            "n_letters bigint",
            *(f"likelihood_{k} double" for k in range(len(joint_likelihoods))),
        ]
    )
    scored = map_text_metrics(normalized, compute_likelihoods, schema)
    return scored.select(
        "id",
        *_PRIOR_LEVELS,
        "n_letters",
        _normalize(F.array(*joint_likelihoods)).alias("own"),
    )


def _normalize(weights: Column) -> Column:
    """Divide each element of an array by the array's sum."""

    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda total: F.transform(values, lambda x: x / total),
        )

    # Bind the array to a lambda variable so its expression is evaluated only once, even when calls are nested.
    return F.transform(F.array(weights), divide_by_sum)[0]
