"""Tests for full and incremental summary runs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.config import load_config
from tests.frames import utc_timestamp

EXAMPLE_CONFIG = Path(__file__).parents[1] / "examples" / "summaries.toml"

FEED_SCHEMA = "line_no bigint, product_id bigint, movement_type string, quantity string, modified_date string"


def test_unknown_config_key_is_rejected(tmp_path):
    (tmp_path / "run.toml").write_text(
        EXAMPLE_CONFIG.read_text().replace("trend_days", "trend_dayz")
    )
    with pytest.raises(ValueError, match="trend_dayz"):
        load_config(str(tmp_path / "run.toml"))
