"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any filesystem accessible through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    @property
    def escaped_uri(self) -> str:
        """The percent-encoded URI, as required by Python tasks."""
        return quote(self.uri, safe=":/@")

    @property
    def name(self) -> str:
        return self._path.getName()

    def sibling(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri.rpartition('/')[0]}/{name}")

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri}/{name}")

    def children(self) -> list["Folder"]:
        """List the immediate children. Use only for small metadata folders."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return [self.child(name) for name in names]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_empty(self) -> bool:
        return not self.exists() or not self._files.listStatus(self._path)

    def move_data_to(self, target: "Folder") -> set[str]:
        """Move non-hidden files to ``target``, preserving layout; return relative leaf folder paths."""
        folders = set()
        target.create()
        for entry in self._files.listStatus(self._path):
            path = entry.getPath()
            if (name := path.getName())[0] in "._":
                continue
            if entry.isDirectory():
                subfolders = self.child(name).move_data_to(target.child(name))
                folders |= {f"{name}/{subfolder}" for subfolder in subfolders} or {name}
            elif not self._files.rename(path, target._path.suffix(f"/{name}")):
                raise OSError(f"Could not move {name} to {target.uri}.")
        return folders

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.createNewFile(self.child(marker)._path)

    def is_marked(self, marker: str) -> bool:
        return self.child(marker).exists()

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_child(prefix)
        self._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def working_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a uniquely named subfolder that is deleted only if the ``with`` block succeeds."""
        folder = self._new_child(prefix)
        yield folder
        self._files.delete(folder._path, True)

    def _new_child(self, prefix: str) -> "Folder":
        folder = self.child(f"{prefix}-{uuid.uuid4().hex}")
        folder.create()
        return folder


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all machines share, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session that names none is given a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="trendlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage, deleted on application exit, and return its URI."""
    return Folder(spark, get_shared_root(spark)).temporary_child(prefix).uri


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that downstream steps do not recompute it."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and read it back.

    This enables column and partition pruning and gives the planner the actual size, whereas
    :func:`checkpoint` propagates a size estimate that compounds with each loop iteration.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "stage")
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
