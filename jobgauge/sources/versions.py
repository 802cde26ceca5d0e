"""Versioned JSON manifests in a folder's ``_versions/``. The highest version is current."""

import json

from pyspark.sql import SparkSession

from jobgauge.sources import files


def get_latest_version(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the latest version number and manifest, or ``(0, {})`` if nothing is published."""
    latest_file = next(files.glob_names(spark, f"{folder}/_versions/*.json"), None)
    if not latest_file:
        return 0, {}
    manifest = json.loads(files.read_text(spark, f"{folder}/_versions/{latest_file}"))
    return int(latest_file.removesuffix(".json")), manifest


def publish_version(
    spark: SparkSession, folder: str, version: int, manifest: dict
) -> None:
    """Write a manifest atomically. Raises ``FileExistsError`` if another job wrote this version."""
    files.create_text_atomically(
        spark, f"{folder}/_versions/{version:010d}.json", json.dumps(manifest)
    )
