"""Tests that invalid config values fail at construction rather than partway through a corpus pass."""

import pytest

from hearthlog.llm.decontamination import DecontaminationConfig
from hearthlog.llm.language import PriorConfig
from hearthlog.llm.mixing import MixConfig
from hearthlog.llm.near_duplicates import SimilarityConfig


@pytest.mark.parametrize(
    ("settings", "name", "value"),
    [
        (MixConfig, "flattening", 1.5),
        (MixConfig, "budget_tokens", -1),
        (MixConfig, "max_epochs", 0),
        (MixConfig, "block_tokens", 0),
        (PriorConfig, "declared", 1.0),
        (PriorConfig, "suffix", -0.1),
        (PriorConfig, "prior_rows", 0),
        (DecontaminationConfig, "radius", -1),
        (SimilarityConfig, "threshold", 0),
    ],
)
def test_rejects_out_of_range_value(settings, name, value):
    with pytest.raises(ValueError):
        settings(**{name: value})
