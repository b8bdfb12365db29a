"""Temperature-based source mixing with a reproducible training order.

A source with a fraction p of all tokens gets a weight proportional to p raised to an exponent: 1 keeps the natural
distribution and 0 makes it uniform. The weights split a token budget into quotas. Each source's documents are hashed
into blocks, the blocks are permuted for each epoch, and the source is sampled until its quota is reached.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthlog.llm.token_counts import count_tokens
from hearthlog.operators.joins import join_on
from hearthlog.operators.ordering import running_totals
from hearthlog.sources.scratch import stage

# One aggregation evaluates every exponent the next six bisection steps could need; four passes give 24 steps.
_GRID_STEPS = 2**6
_GRID_PASSES = 4


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The exponent is the largest whose weights have `target_bits` of entropy, but never so small that a source is
    repeated for more than `max_epochs`. Without `target_bits`, the target is interpolated by `flattening` from the
    natural entropy to that of uniform weights. The budget defaults to the corpus size and is capped at `max_epochs`
    times that size.
    """

    budget_tokens: int | None = None
    target_bits: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    block_tokens: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.flattening <= 1:
            raise ValueError("flattening must lie in [0, 1]")
        if (self.budget_tokens or 0) < 0 or min(
            self.max_epochs, self.block_tokens
        ) <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs and block_tokens must be positive"
            )


def compute_source_weights(
    doc_sizes: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute `source_tokens`, `exponent`, `weight` and token `quota` per `source` from rows with positive `n_tokens`.

    Sources are never collected to the driver, so this scales to millions of them.
    """
    sources = stage(
        doc_sizes.filter("n_tokens > 0")
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("source_tokens"))
    )
    total_tokens = sources.agg(F.sum("source_tokens")).first()[0] or 0
    budget = min(
        total_tokens if config.budget_tokens is None else config.budget_tokens,
        config.max_epochs * total_tokens,
    )
    exponent, normalizer = (
        _search_exponent(sources, budget, config) if total_tokens else (1.0, 1.0)
    )
    weight = F.pow("source_tokens", F.lit(exponent)) / normalizer
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "quota": F.round(weight * budget).cast("long"),
        }
    )


def build_training_schedule(
    doc_sizes: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Sample rows of (`doc_id`, `source`, `n_tokens`) into a training order defined by `step` and `place`.

    Returns one row per sample, with its `epoch` and the source's `weight` and `exponent`. A step is one block of one
    source, and each source's steps are spread evenly across the schedule. Each source meets its quota to within half a
    document, and the sample counts of its documents differ by at most one. Rows with null or zero tokens are never
    sampled, null is a valid source, and duplicate rows count as separate documents. Other columns are ignored.
    """
    doc_sizes = stage(
        doc_sizes.select("doc_id", "source", F.col("n_tokens").cast("long")).filter(
            "n_tokens > 0"
        )
    )
    doc_hash = F.xxhash64("doc_id", "n_tokens", F.lit(config.seed))
    block_window = Window.partitionBy("source", "block").orderBy(
        doc_hash, "doc_id", "n_tokens"
    )
    block_assignments = stage(
        join_on(doc_sizes, compute_source_weights(doc_sizes, config), ["source"])
        .withColumn(
            "block",
            F.pmod(doc_hash, F.ceil(F.col("source_tokens") / config.block_tokens)),
        )
        .withColumn("place", F.row_number().over(block_window))
        .withColumn(
            "end",
            F.sum("n_tokens").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    return (
        join_on(
            block_assignments,
            stage(_order_blocks(block_assignments, config)),
            ["source", "block"],
        )
        .filter("spent + end - n_tokens / 2 < quota")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "step",
            "place",
            "weight",
            "exponent",
        )
    )


def resample(
    docs: DataFrame, config: MixConfig = MixConfig(), tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document as many times as `build_training_schedule` samples it, preserving all columns.

    A document's size is its token count plus the end token, so null and empty texts can also be sampled. Rows with
    the same id, source and text count as one document, and all are returned each time it is sampled.
    """
    doc_key = F.xxhash64(F.to_json(F.struct("doc_id", "source")), "text")
    token_counts = count_tokens(
        docs.select(doc_key.alias("doc_id"), "source", "text"),
        tokenizer_path,
        ("doc_id", "source"),
    )
    doc_sizes = token_counts.groupBy("doc_id", "source").agg(
        F.sum(F.col("n_tokens") + 1).alias("n_tokens")
    )
    sampled_keys = stage(
        build_training_schedule(doc_sizes, config).select(F.col("doc_id").alias("key"))
    )
    return (
        docs.select(doc_key.alias("key"), F.struct("*").alias("row"))
        .join(sampled_keys, "key")
        .select("row.*")
    )


def _order_blocks(block_assignments: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a `step` to each block in each epoch, with the source's cumulative tokens before it as `spent`."""
    block_epochs = stage(
        block_assignments.groupBy("source", "block", "source_tokens", "quota")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int(quota div source_tokens)))")
        )
    )
    sort_keys = [
        "epoch",
        F.xxhash64("source", "epoch", "block", F.lit(config.seed)),
        "block",
    ]
    blocks_within_quota = stage(
        running_totals(block_epochs, ["source"], sort_keys, {"spent": F.col("size")})
        .withColumn("spent", F.expr("spent - size"))
        .filter("spent < quota")
    )
    progress = F.expr("(spent + least(size, quota - spent) / 2) / quota")
    steps = running_totals(
        blocks_within_quota, [], [progress, "source", "spent"], {"step": F.lit(1)}
    )
    return steps.select("source", "block", "epoch", "spent", "step")


def _search_exponent(
    sources: DataFrame, budget: float, config: MixConfig
) -> tuple[float, float]:
    """Find the exponent and its normalizing constant by bisection. Higher exponents reduce entropy and repetition."""
    low, high, target_bits = 0.0, 1.0, config.target_bits
    for _ in range(_GRID_PASSES):
        grid = [
            low + (high - low) * step / _GRID_STEPS for step in range(_GRID_STEPS + 1)
        ]
        grid_stats = sorted(
            sources.select("source_tokens", F.explode(F.lit(grid)).alias("exponent"))
            .withColumn("power", F.pow("source_tokens", "exponent"))
            .groupBy("exponent")
            .agg(
                F.expr("sum(power) AS mass"),
                F.expr(
                    "log2(sum(power)) - sum(power * log2(power)) / sum(power) AS bits"
                ),
                F.expr("max(power / source_tokens) / sum(power) AS epochs_per_token"),
            )
            .collect()
        )
        if target_bits is None:
            target_bits = grid_stats[-1].bits + config.flattening * (
                grid_stats[0].bits - grid_stats[-1].bits
            )
        left, right = 0, _GRID_STEPS
        while right - left > 1:
            mid = grid_stats[(left + right) // 2]
            meets_target = mid.bits > target_bits or math.isclose(
                mid.bits, target_bits, rel_tol=1e-12, abs_tol=1e-12
            )
            if meets_target or budget * mid.epochs_per_token > config.max_epochs:
                left = (left + right) // 2
            else:
                right = (left + right) // 2
        low, high = grid[left], grid[right]
    return high, grid_stats[right].mass
