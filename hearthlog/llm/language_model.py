"""A character-trigram model that scores the likelihood of a text in each language."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.tasks import slice_batches, text_or_empty
from hearthlog.llm.words import LETTERS, iter_casefolded_segments
from hearthlog.workers import map_batches

# The ISO 639 code for an undetermined language, used here for any language the model was not trained on.
UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_SMOOTHING = 0.1
# Odd multipliers that mix a trigram's three characters into a 32-bit hash.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities by hashed trigram and language. The last language, `UNDETERMINED`, is uniform over trigrams."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, rows_per_language: int = 2_000
    ) -> "TrigramModel":
        """Fit the model on trigram counts from a random sample of about `rows_per_language` full texts per `lang`.

        Rows without a label or text are ignored. A model fitted on no rows classifies every text as undetermined.
        """
        valid_docs = labelled_docs.filter(
            (F.col("lang") != UNDETERMINED) & F.col("text").isNotNull()
        )
        lang_counts = sorted(
            valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"lang has more than {MAX_LANGUAGES} values, so it cannot be a language label"
            )
        lang_lookup = labelled_docs.sparkSession.createDataFrame(
            pa.table(
                [
                    [lang for lang, _ in lang_counts],
                    range(len(lang_counts)),
                    [n_rows for _, n_rows in lang_counts],
                ],
                schema=pa.schema(
                    {"lang": pa.string(), "column": pa.int32(), "n_rows": pa.int64()}
                ),
            )
        )
        sample = (
            valid_docs.select("lang", text_or_empty())
            .join(F.broadcast(lang_lookup), "lang")
            .filter(F.pmod(F.xxhash64("text"), "n_rows") < rows_per_language)
            .select("column", "text")
            .distinct()
        )
        partial_counts = map_batches(
            sample, _count_trigrams, "column int, bucket bigint, n bigint"
        )
        bucket_counts = partial_counts.groupBy("bucket", "column").sum("n").toArrow()
        counts = np.full((2**_BUCKET_BITS, len(lang_counts) + 1), _SMOOTHING)
        counts[
            bucket_counts["bucket"].to_numpy(), bucket_counts["column"].to_numpy()
        ] += bucket_counts[2].to_numpy()
        log_probabilities = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        return cls(
            (*(lang for lang, _ in lang_counts), UNDETERMINED), log_probabilities
        )

    def score(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's letter count and its log likelihood in every language."""
        n_letters = np.zeros(len(texts), np.int64)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for buckets, offsets in _iter_trigram_buckets(texts):
            n_letters += np.diff(offsets)
            for index in np.flatnonzero(np.diff(offsets)):
                log_probs = self.log_probabilities.take(
                    buckets[offsets[index] : offsets[index + 1]], axis=0
                )
                log_likelihoods[index] += np.einsum("ij->j", log_probs)
        # Each letter appears in three trigrams but should only count once.
        return n_letters, log_likelihoods / 3


def _iter_trigram_buckets(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each segment, yield the hash buckets of the trigrams centred on its letters, and the per-text offsets."""
    for codes, offsets in iter_casefolded_segments(texts, LETTERS):
        hashes = (
            codes[:-2] * _HASH_MULTIPLIERS[0]
            + codes[1:-1] * _HASH_MULTIPLIERS[1]
            + codes[2:] * _HASH_MULTIPLIERS[2]
        )
        letter_indices = np.flatnonzero(codes[1:-1] != 0)
        yield hashes[letter_indices] >> (32 - _BUCKET_BITS), np.searchsorted(
            letter_indices, offsets
        )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang_index in batch["column"].unique():
            texts = (
                batch["text"]
                .filter(batch["column"].to_numpy() == lang_index.as_py())
                .to_pylist()
            )
            counts = sum(
                np.bincount(buckets, minlength=2**_BUCKET_BITS)
                for buckets, _ in _iter_trigram_buckets(texts)
            )
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "column": pa.repeat(lang_index, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )
