"""File-system checks and removals through Hadoop's FileSystem, so any URI scheme works."""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


@dataclass
class OwnedFolder:
    """A folder this run created; only folders listed here may be removed by the library."""

    root: str
    made: set[str] = field(default_factory=set)

    def claim(self, path: str) -> str:
        self.made.add(path.rstrip("/"))
        return path

    def _check(self, path: str) -> None:
        path = path.rstrip("/")
        if not any(path == m or path.startswith(m + "/") for m in self.made):
            raise PermissionError(f"{path} was not created by this run")

    def remove(self, spark: SparkSession, path: str) -> bool:
        self._check(path)
        fs, p = _fs(spark, path)
        return bool(fs.delete(p, True))

    def remove_if_empty(self, spark: SparkSession, path: str) -> bool:
        """Remove a folder unless something lies in it, were it written this very moment."""
        self._check(path)
        fs, p = _fs(spark, path)
        try:
            return not fs.listStatus(p) and bool(fs.delete(p, False))
        except Py4JJavaError:
            return False

    def empty(self, spark: SparkSession, path: str) -> None:
        """Remove what lies in ``path``, but not the folder itself."""
        fs, p = _fs(spark, path)
        for s in fs.listStatus(p):
            self.remove(spark, f"{path.rstrip('/')}/{s.getPath().getName()}")


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` that start with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files at any depth below ``path``, relative to it; names starting with ``_`` or ``.`` are left out."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    root, found, walk = fs.getFileStatus(p).getPath().toString(), [], fs.listFiles(p, True)
    while walk.hasNext():
        name = walk.next().getPath().toString()[len(root):].lstrip("/")
        if not any(n.startswith(("_", ".")) for n in name.split("/")):
            found.append(name)
    return sorted(found)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the target's parent folders; fails if the target exists."""
    fs, p = _fs(spark, target)
    if fs.exists(p):
        raise FileExistsError(target)
    fs.mkdirs(p.getParent())
    if not fs.rename(_fs(spark, source)[1], p):
        raise OSError(f"could not move {source} to {target}")


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file in one piece; it must not exist. Stores show such a file whole or not at all."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray("\n".join(lines).encode()))
    finally:
        out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode().split("\n")
    finally:
        source.close()
