"""Numbered versions below a fixed folder, which later runs find again.

A version is claimed by creating a file that must not exist yet, so two jobs that write
at the same time never get the same name.  It is visible only after its marker is
written, which happens last.  Names rise in the order of the claims.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CLAIMS, MARKERS = "_claims", "_complete"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


class Versions:
    """The complete versions below ``root``, each a label and the folder that holds it.

    A label may be written by several attempts; readers all take the same one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *names: str):
        return hadoop_path(self.spark, "/".join([self.root, *names]))

    def _names(self, folder: str) -> list[str]:
        files, path = self._path(folder)
        if not files.exists(path):
            return []
        return sorted(status.getPath().getName() for status in files.listStatus(path))

    def _create(self, *names: str) -> bool:
        """Create an empty file; false if it is there already."""
        files, path = self._path(*names)
        try:
            return files.createNewFile(path)
        except Py4JJavaError:
            if files.exists(path):  # another job was faster
                return False
            raise

    def claim(self) -> str:
        """A label that sorts after all others and that no other job gets."""
        taken = self._names(CLAIMS)
        number = int(taken[-1][1:]) + 1 if taken else 1
        while not self._create(CLAIMS, f"v{number:09d}"):
            number += 1
        return f"v{number:09d}"

    @staticmethod
    def new_folder(label: str) -> str:
        """A folder for one attempt to write ``label``."""
        return f"{label}-{uuid.uuid4().hex[:8]}"

    def publish(self, folder: str) -> None:
        """Make a folder from :meth:`new_folder` visible as its label's version."""
        self._create(MARKERS, folder)

    def complete(self) -> list[tuple[str, str]]:
        """Label and folder of every complete version, oldest first."""
        found: dict[str, str] = {}
        for folder in self._names(MARKERS):
            found.setdefault(folder.rsplit("-", 1)[0], folder)
        return sorted(found.items())

    def latest(self) -> tuple[str, str] | None:
        found = self.complete()
        return found[-1] if found else None

    def find(self, label: str) -> str | None:
        return dict(self.complete()).get(label)
