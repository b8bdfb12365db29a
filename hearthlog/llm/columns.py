"""Column expressions and row filters shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit keys to broadcast: 32 MB before the hash table is built.
MAX_BROADCAST_KEYS = 4_000_000


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


class KeySet:
    """A materialized single-column table of 64-bit join keys, used to filter documents with semi and anti joins.

    The keys are counted on construction. Up to `MAX_BROADCAST_KEYS` keys are broadcast to avoid shuffling document text;
    above that, both sides are shuffled. Both strategies return the same rows with their columns unchanged.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df.toDF("_listed_key")
        self.size = self._keys.count()

    def pick(self, df: DataFrame, key: Column) -> DataFrame:
        return self._join(df, key, "left_semi")

    def drop(self, df: DataFrame, key: Column) -> DataFrame:
        return self._join(df, key, "left_anti")

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        keys_df = (
            F.broadcast(self._keys) if self.size <= MAX_BROADCAST_KEYS else self._keys
        )
        return df.join(keys_df, key == keys_df["_listed_key"], how)
