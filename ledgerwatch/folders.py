"""Utilities for accessing the cluster's shared file system through the Hadoop FileSystem API."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A file system path or URI that may not exist yet. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._location).toString()

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def stream_path(self) -> str:
        """Return a streaming source path. Spark requires a directory or glob, so a file path becomes a glob."""
        return (self.parent / f"{{{self.name}}}").path if self._is_file() else self.path

    def visible_parts(self) -> list["Folder"]:
        """List the non-hidden entries that Spark would read, or the path itself if it is a file."""
        return (
            [self]
            if self._is_file()
            else [self / name for name in self.children() if name[0] not in "_."]
        )

    def is_local(self) -> bool:
        """Return whether the folder is on a locally mounted file system rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def count(self, pattern: str) -> int:
        """Count the entries under the folder that match the glob ``pattern``."""
        return len(self._files.globStatus((self / pattern)._location) or ())

    def named_like(self, pattern: str) -> list[str]:
        """Return the `children` that match the glob ``pattern``. Filtering happens in the JVM."""
        if not self.exists():
            return []
        entries = self._files.listStatus(
            self._location, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def numbered(self, prefix: str, greater_than: int | None = None) -> list[int]:
        """Return the sorted numbers N of entries named ``<prefix>N``, limited to N > ``greater_than`` if set."""
        names = (
            self.children()
            if greater_than is None
            else self.named_like(prefix + _glob_greater_than(greater_than))
        )
        suffixes = [name[len(prefix) :] for name in names if name.startswith(prefix)]
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def create(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._location)

    def publish_as(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique hidden staging subfolder. Unpublished contents are deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir._files.delete(staging_dir._location, True)

    @contextmanager
    def written_atomically(self) -> Iterator["Folder"]:
        """Yield a temporary folder that is renamed to this path only if the block succeeds."""
        with self.parent.staging() as staging_dir:
            temp_dir = staging_dir / "draft"
            yield temp_dir
            temp_dir.publish_as(self)

    def _is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def literal_path(uri: str) -> str:
    """Decode a file URI reported by a scan and escape glob characters so it matches only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique scratch folder for one run, under the shared checkpoint directory."""
    return Folder(spark, _get_checkpoint_root(spark)) / f"{prefix}_{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint that survives executor loss.

    The checkpoint retains Spark's size estimate, so iterative self-joins should write
    a table instead.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _glob_greater_than(number: int) -> str:
    """Build a glob for integers above ``number``: those with more digits, or a higher digit after a common prefix."""
    digits = str(number)
    same_length_patterns = [
        f"{digits[:i]}[{int(digit) + 1}-9]{'?' * len(digits[i + 1 :])}"
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    return "{" + ",".join([*same_length_patterns, "?" * len(digits) + "?*"]) + "}"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-"))
    return sc.getCheckpointDir()
