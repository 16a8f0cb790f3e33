"""The deployed model, found by every later application.

A registry is a folder under the cluster's shared storage with one small file
for each deployment, numbered in order. A file appears complete by a rename,
which fails if another application took the number first; the highest number
is the deployed model. So a reader sees the old model or the new one, never
something in between, and the history of deployments stays readable.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from churnscope.session import shared_dir


@dataclass(frozen=True)
class Deployed:
    """A saved model, its name and version, and what it was trained on (any text; compared as it is)."""

    path: str
    name: str
    version: str
    trained_on: str = ""
    accuracy: float | None = None


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        folder = self._path(self.root)
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def deploy(self, model: Deployed) -> int:
        """Make this the deployed model; returns the number of the deployment."""
        draft = self._path(f"{self.root}/.draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(json.dumps(asdict(model)).encode())
        out.close()
        number = max(self._numbers(), default=0) + 1
        while self._fs.exists(self._path(f"{self.root}/{number}.json")) or not self._fs.rename(draft, self._path(f"{self.root}/{number}.json")):
            number += 1
        return number

    def current(self) -> Deployed | None:
        """The model deployed last, or None if there never was one."""
        numbers = self._numbers()
        if not numbers:
            return None
        file = self._path(f"{self.root}/{numbers[-1]}.json")
        stream = self._fs.open(file)
        try:
            return Deployed(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()


def shared_registry(spark: SparkSession, name: str) -> ModelRegistry:
    """The registry of that name that all applications with the same shared storage use."""
    return ModelRegistry(spark, f"{shared_dir(spark)}/churnscope-deployed/{name}")
