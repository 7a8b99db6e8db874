"""The TOML file that describes a summary run. ``examples/summaries.toml`` shows every setting."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from typing import Any

from tallyhouse.jobs.etl import Sources
from tallyhouse.model import EXTERNAL_MOVEMENTS, INVENTORY, Table
from tallyhouse.settings import Settings
from tallyhouse.sources.extracts import (
    CsvSource,
    DatabaseSource,
    EmptySource,
    ParquetSource,
    Source,
)

_SOURCE_TYPES = {"database": DatabaseSource, "csv": CsvSource, "parquet": ParquetSource}


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a summary run: incremental if ``state_dir`` is set, otherwise a full load."""

    sources: Sources
    settings: Settings
    out_dir: str
    state_dir: str | None = None
    csv: bool = True


def load_config(path: str) -> RunConfig:
    """Load a run configuration. Unknown keys raise an error so that typos are caught."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    try:
        sources = config.pop("sources")
        for name, table in (
            ("inventory", INVENTORY),
            ("movements", EXTERNAL_MOVEMENTS),
        ):
            sources[name] = _build_source(sources[name], table)
        settings = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in config.pop("settings", {}).items()
        }
        return RunConfig(Sources(**sources), Settings(**settings), **config)
    except (KeyError, TypeError) as error:
        raise ValueError(f"missing or unknown setting in {path}: {error}") from error


def _build_source(options: dict[str, Any], table: Table) -> Source:
    if not options.pop("enabled", True):
        return EmptySource(table)
    source_cls = _SOURCE_TYPES[options.pop("kind")]
    return (
        CsvSource(table=table, **options)
        if source_cls is CsvSource
        else source_cls(**options)
    )
