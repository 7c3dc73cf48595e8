"""Publish exports to fixed paths for downstream tools that do not read store manifests."""

import uuid

from pyspark.sql import SparkSession

from mastwatch.sources.filesystem import Folder
from mastwatch.validation import InputError

_EXPORT_MARKER = "_EXPORTED"


class StagedExport:
    """One run's exports, staged under ``draft_path`` and then moved to their final paths.

    A previous export with the same name is archived under ``_superseded``; nothing is deleted.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.root = Folder(spark, output)
        self._run = uuid.uuid4().hex[:12]
        self.draft = f"_drafts/{self._run}"
        self.draft_path = f"{self.root.path}/{self.draft}"

    def publish(self, name: str) -> str:
        """Move the staged directory ``name`` to its final path and return that path.

        Raises:
            InputError: If the target exists and is not a previous export.
        """
        self.root.create_text(f"{self.draft}/{name}/{_EXPORT_MARKER}", "")
        if self.root.exists(f"{name}/{_EXPORT_MARKER}"):
            self.root.move(name, f"_superseded/{self._run}/{name}")
        elif self.root.exists(name):
            raise InputError(
                f"{self.root.path}/{name} is in the way and is not an earlier export"
            )
        self.root.move(f"{self.draft}/{name}", name)
        return f"{self.root.path}/{name}"
