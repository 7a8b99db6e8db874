"""Tests for intermediate tables materialized in the shared directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from tallyhouse.session import (
    discarding_intermediates,
    materialize,
    run_concurrently,
    get_shared_dir,
)


def _folder(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_job_cleans_up_only_its_own_intermediates(spark):
    existing_dir = _folder(materialize(spark.range(1)))
    with discarding_intermediates():
        (job_dir,) = run_concurrently(
            spark, [lambda: _folder(materialize(spark.range(1)))]
        )
        assert (
            job_dir.parent == Path(urlparse(get_shared_dir(spark)).path)
            and job_dir.exists()
        )
    assert existing_dir.exists() and not job_dir.exists()


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
