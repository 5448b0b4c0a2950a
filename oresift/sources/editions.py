"""Versioned outputs that later runs can replace at the same path without deleting data.

The latest version is always the regular directory ``<path>/current``. Each run writes to a staging directory. Only
after the write completes is the previous version archived in ``<path>/_earlier`` and the staged one promoted. A
failed write leaves the published output unchanged, and a mistyped path cannot cause data loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from oresift.sources import filesystem


def _current_path(path: str) -> str:
    return f"{path.rstrip('/')}/current"


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is promoted to ``<path>/current`` if the block exits without error."""
    root = path.rstrip("/")
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{root}/_drafts/{version}"
    yield staging_dir
    if filesystem.exists(spark, _current_path(path)):
        filesystem.rename(
            spark, _current_path(path), f"{root}/_earlier/until-{version}"
        )
    filesystem.rename(spark, staging_dir, _current_path(path))


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest published version, falling back to the archive if a publish was interrupted."""
    if filesystem.exists(spark, _current_path(path)):
        return _current_path(path)
    archive_dir = f"{path.rstrip('/')}/_earlier"
    if not (
        latest_version := filesystem.last_file_name(spark, f"{archive_dir}/until-*")
    ):
        raise FileNotFoundError(f"Nothing is published at {path}")
    return f"{archive_dir}/{latest_version}"
