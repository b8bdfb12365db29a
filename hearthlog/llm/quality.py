"""Quality filtering with weak supervision, using only native Spark SQL expressions.

Each rule is a labeling function that votes good, votes bad, or abstains. No ground-truth labels are needed:
expectation-maximisation estimates each rule's class-conditional vote probabilities from the agreement between rules
(Dawid and Skene, 1979). Documents are scored by their posterior probability of being good, so a single unreliable rule
cannot reject a document, as it could if every rule had to pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.sources.scratch import stage

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
# The corpus is aggregated by vote pattern, so at most 3**MAX_RULES rows are collected to the driver.
MAX_RULES = 12

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates over the output of `compute_text_metrics`. The rule abstains if neither is true."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# The thresholds for bad votes mostly follow the filters of Rae et al. (2021).
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule("repeated_phrases", "n_repeat_words > 0.5 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.3 * n_letters"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    Rule("vocabulary", "n_distinct_words < pow(n_words, 0.7)"),
    Rule(
        "line_endings",
        "n_closed_lines < 0.3 * n_lines",
        "n_closed_lines > 0.7 * n_lines",
    ),
)

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# DuckDB query for the base counts. Expects a `documents` table with unique ids.
BASE_COUNTS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), phrases AS (
        SELECT doc_id, place, word || ' ' || lead(word, 1) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
        FROM places WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    ), covered AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts"""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# An alphabetic word, optionally containing hyphens or apostrophes and surrounded by standard punctuation.
_PLAIN_WORD_PATTERN = r"""(?<!\S)[("'\p{Pi}¿¡]?\p{L}[\p{L}\p{M}'’-]*+[)"\p{Pf}]?[.,;:!?]?[)"\p{Pf}]?(?!\S)"""
_TERMINAL_PUNCTUATION = '.!?"”»。'


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the text metrics available to rules. Metrics are computed per row, without a shuffle.

    Words are delimited by ASCII whitespace. `n_repeat_words` counts the words covered by any trigram that occurs
    more than once, and `n_dup_lines` counts the non-blank lines that duplicate an earlier line.
    """
    text = F.col("text")

    def count_matching_chars(pattern: str) -> Column:
        return F.length("signs") - F.length(F.regexp_replace("signs", pattern, ""))

    word_chars = F.length(F.concat_ws("", "words"))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matching_chars(r"[#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        # Each repeated trigram contributes three words, minus any overlap with the previous one.
        "n_repeat_words": F.expr(
            "aggregate(transform(repeats, (at, i) -> least(3, at - get(repeats, i - 1))), 0, (sum, n) -> sum + n)"
        ),
        "n_lines": F.size("lines"),
        "n_closed_lines": F.size(
            F.filter(
                "lines",
                lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(
                    *_TERMINAL_PUNCTUATION
                ),
            )
        ),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_plain_words": F.regexp_count(text, F.lit(_PLAIN_WORD_PATTERN)),
        "n_letters": word_chars - count_matching_chars(r"[^\p{L}\p{M}]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
    }
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
        .withColumn("signs", F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""))
        .transform(_with_repeated_trigrams)
        .select(
            "doc_id",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
    )


def _with_repeated_trigrams(rows: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted start positions of the trigrams that occur more than once in `words`.

    Sorting makes duplicates adjacent. Integers are cheap to sort, so the first pass packs each trigram's hash and
    position into a bigint. Only the few candidates with duplicate hashes are then compared as strings.
    """
    column_exprs = {
        "hashes": """sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (word, at) -> shiftleft(bigint(hash(word, words[at + 1], words[at + 2])), 32) | at))""",
        "suspects": """transform(
            filter(hashes, (this, i) -> (this >> 32) IN (get(hashes, i - 1) >> 32, get(hashes, i + 1) >> 32)),
            this -> int(this & 2147483647))""",
        "phrases": """sort_array(transform(
            suspects, at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS phrase, at AS at)))""",
        "repeats": """sort_array(filter(
            phrases, (this, i) -> this.phrase IN (get(phrases, i - 1).phrase, get(phrases, i + 1).phrase)).at)""",
    }
    # Every array read inside a lambda is referenced at least twice, so Catalyst does not inline it into the lambda.
    for name, expression in column_exprs.items():
        rows = rows.withColumn(name, F.expr(expression))
    return rows


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's class-conditional vote probabilities."""

    good_share: float
    on_good: list[dict[int, float]]
    on_bad: list[dict[int, float]]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Run expectation-maximisation on document counts per vote pattern, initialised by soft majority vote."""
        posteriors = {votes: _logistic(sum(votes)) for votes in pattern_counts}
        for _ in range(_MAX_ITERATIONS):
            good_counts = {
                votes: n * posteriors[votes] for votes, n in pattern_counts.items()
            }
            bad_counts = {
                votes: n - good_counts[votes] for votes, n in pattern_counts.items()
            }
            model = cls(
                (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
                [
                    _estimate_vote_probabilities(good_counts, rule_index, GOOD)
                    for rule_index in range(n_rules)
                ],
                [
                    _estimate_vote_probabilities(bad_counts, rule_index, BAD)
                    for rule_index in range(n_rules)
                ],
            )
            weights, previous = model.weights(), posteriors
            posteriors = {
                votes: _logistic(
                    model.prior_log_odds()
                    + sum(weight[vote] for weight, vote in zip(weights, votes))
                )
                for votes in pattern_counts
            }
            if all(
                abs(posteriors[votes] - previous[votes]) < _CONVERGENCE_TOLERANCE
                for votes in pattern_counts
            ):
                break
        return model

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""

        def compute_accuracy(
            on_good: dict[int, float], on_bad: dict[int, float]
        ) -> float:
            p_correct = (
                self.good_share * on_good[GOOD] + (1 - self.good_share) * on_bad[BAD]
            )
            p_incorrect = (
                self.good_share * on_good[BAD] + (1 - self.good_share) * on_bad[GOOD]
            )
            return p_correct / (p_correct + p_incorrect)

        return [*map(compute_accuracy, self.on_good, self.on_bad)]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def weights(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good over bad) of each vote, per rule."""
        return [
            {vote: math.log(good[vote] / bad[vote]) for vote in VOTES}
            for good, bad in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for rule_index, weight in enumerate(self.weights()):
            log_odds += F.lit([weight[vote] for vote in VOTES])[votes[rule_index] - BAD]
        return F.round(1 / (1 + F.exp(-log_odds)), 9)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return per-row metrics with `votes`, `quality`, `base_failed` and `kept`, plus the model fitted on all rows.

    A row is kept if its quality is at least `min_quality` and it passes the base filter, which rejects texts with
    fewer than 50 words or with more than half of their words in repeated trigrams. Null text is treated as empty and
    therefore fails. Every row, including duplicates, is scored and used in the fit. Other columns are ignored.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    votes_df = stage(compute_text_metrics(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): n
        for votes, n in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = LabelModel.fit(pattern_counts, len(rules))
    scored_df = votes_df.withColumns(
        {
            "quality": model.posterior(F.col("votes")),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    return (
        scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
        ),
        model,
    )


def _estimate_vote_probabilities(
    pattern_counts: Mapping[tuple[int, ...], float], rule_index: int, correct_vote: int
) -> dict[int, float]:
    # Pseudocounts biased towards the correct vote prevent label switching when one class is nearly absent.
    counts = {vote: 2.0 if vote in (correct_vote, ABSTAIN) else 0.1 for vote in VOTES}
    for votes, n in pattern_counts.items():
        counts[votes[rule_index]] += n
    return {vote: n / sum(counts.values()) for vote, n in counts.items()}


def _logistic(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
