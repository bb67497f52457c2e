"""Versioned output directories with atomic overwrites."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gleanery import files

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v\d{6}")


@dataclass(frozen=True)
class VersionedOutput:
    """A directory of numbered versions, where the latest complete version is the current output.

    Each write goes to a new subdirectory (``v000001``, ``v000002``, ...), with the success marker
    written last. A successful write supersedes earlier results and partial output from interrupted
    runs, while a failed write leaves the previous result readable. Nothing is deleted.
    """

    spark: SparkSession
    path: str

    def is_complete(self) -> bool:
        return self._newest_complete() is not None

    def current(self) -> str:
        """Return the directory of the latest complete version, or raise if there is none."""
        version_dir = self._newest_complete()
        if version_dir is None:
            raise FileNotFoundError(f"no complete output in {self.path}")
        return version_dir

    def overwrite(self, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn``, mark it complete and return its directory."""
        versions = self._versions()
        next_version = int(versions[-1][-6:]) + 1 if versions else 1
        version_dir = f"{self.path}/v{next_version:06d}"
        write_fn(version_dir)
        if not files.exists(self.spark, f"{version_dir}/{SUCCESS_MARKER}"):
            files.create_text(self.spark, f"{version_dir}/{SUCCESS_MARKER}", "")
        return version_dir

    def write_once(self, write_fn: Callable[[str], None]) -> str:
        """Return the current version's directory, writing it first if no version is complete."""
        return self._newest_complete() or self.overwrite(write_fn)

    def superseded(self) -> list[str]:
        """List the versions older than the current one, for a retention policy to expire."""
        latest = self._newest_complete()
        return [
            version_dir
            for version_dir in self._versions()
            if latest and version_dir < latest
        ]

    def _versions(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in names if _VERSION_PATTERN.fullmatch(name)
        ]

    def _newest_complete(self) -> str | None:
        for version_dir in reversed(self._versions()):
            if files.exists(self.spark, f"{version_dir}/{SUCCESS_MARKER}"):
                return version_dir
        return None


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a new Parquet version of the output and read it back."""
    spark = df.sparkSession
    version_dir = VersionedOutput(spark, path).overwrite(df.write.parquet)
    return spark.read.schema(df.schema).parquet(version_dir)


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the latest complete version under ``path``, or ``path`` itself if there is none."""
    output = VersionedOutput(spark, path)
    return output.current() if output.is_complete() else path


def read_parquet_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table from a plain path or a versioned output directory."""
    return spark.read.parquet(resolve_data_path(spark, path))
