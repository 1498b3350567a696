"""Versioned output directories, so a rerun supersedes a result without overwriting it.

Each write goes to a new directory (``v00000001``, ``v00000002``, ...) and adds a commit marker on success.
Readers only see committed versions, so a job that fails midway leaves the previous version current.
Concurrent writers to the same location are not supported.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfcast.sources.files import glob_paths, write_text

_VERSION_DIGITS = 8
_VERSION_DIR_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_COMMIT_MARKER = "_PUBLISHED"


@contextmanager
def publish(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the next version directory and commit it if the block exits without an error."""
    existing_dirs = glob_paths(spark, f"{location}/{_VERSION_DIR_GLOB}")
    next_version = parse_version_number(existing_dirs[-1]) + 1 if existing_dirs else 1
    version_dir = f"{location}/v{next_version:0{_VERSION_DIGITS}}"
    yield version_dir
    write_text(spark, f"{version_dir}/{_COMMIT_MARKER}")


def list_published_versions(spark: SparkSession, location: str) -> list[str]:
    """Return the directories of all committed versions, oldest first."""
    markers = glob_paths(spark, f"{location}/{_VERSION_DIR_GLOB}/{_COMMIT_MARKER}")
    return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


def latest_version(spark: SparkSession, location: str) -> str | None:
    """Return the directory of the latest committed version, or None if there is none."""
    versions = list_published_versions(spark, location)
    return versions[-1] if versions else None


def parse_version_number(version_dir: str) -> int:
    """Extract the version number from a version directory path."""
    return int(version_dir[-_VERSION_DIGITS:])
