"""Named tables under one root folder.

A data set is a folder holding one Parquet table per name
(``<root>/<name>.parquet``).  :class:`Tables` reads each table at most once per
run and hands out the same lazy ``DataFrame`` afterwards, so a job that uses a
lookup in many rules plans one scan of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Row counts of table files already counted, by path and file version.
_COUNTS: dict[tuple, int] = {}


def _file_version(spark: SparkSession, path: str) -> tuple | None:
    """Size, file count and latest modification time of a file or folder,
    read from the file system's metadata; None when it cannot be read."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        fs_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = fs_path.getFileSystem(conf)
        status = fs.getFileStatus(fs_path)
        if not status.isDirectory():
            return (status.getLen(), 1, status.getModificationTime())
        files = fs.listFiles(fs_path, True)
        size = count = latest = 0
        while files.hasNext():
            f = files.next()
            size, count = size + f.getLen(), count + 1
            latest = max(latest, f.getModificationTime())
        return (size, count, latest)
    except Exception:  # unreadable metadata: count every time
        return None


class Tables:
    """Lazy, memoised access to ``<root>/<name>.parquet`` tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            frame = self.spark.read.parquet(self.path(name))
            self._frames[name] = frame
        return frame

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of this data set in which the named tables are replaced by
        the given frames (for example, only the submissions that just
        arrived)."""
        other = Tables(self.spark, self.root)
        other._frames = {**self._frames, **frames}
        other._counts = dict(self._counts)
        return other

    def row_count(self, name: str) -> int:
        """Rows of a table (answered from Parquet footers); used to prove a
        lookup small enough to broadcast.  Counted once per version of the
        files: the count is remembered against the table's size and
        modification time, so later jobs on unchanged files run no job."""
        if name not in self._counts:
            version = _file_version(self.spark, self.path(name))
            key = (self.path(name), version)
            if version is None or key not in _COUNTS:
                count = self[name].count()
                if version is None:
                    self._counts[name] = count
                    return count
                _COUNTS[key] = count
            self._counts[name] = _COUNTS[key]
        return self._counts[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder with its own schema."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str, fmt: str | None = None,
               options: dict | None = None) -> DataFrame:
    """A whole warehouse table: a catalog table by name, or, with ``fmt``,
    any source Spark has a connector for (``options`` are passed through)."""
    if fmt is None:
        return spark.table(name)
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(name) if name else reader.load()
