"""Checkpoint directory and small-file utilities for any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Files and directories created by this run, which it is therefore allowed to delete.
_made_here: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` if given, otherwise a unique path under the shared directory."""
    return (
        path.rstrip("/")
        if path
        else f"{shared_folder(spark)}/riskloom/{uuid.uuid4().hex}"
    )


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    # Assign new attribute IDs, or joining the checkpoint back to its source can fail.
    return frame.checkpoint().toDF(*frame.columns)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it is missing."""
    fs, path = _resolve(spark, directory)
    statuses = fs.listStatus(path) if fs.exists(path) else ()
    return sorted(status.getPath().getName() for status in statuses)


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty ones, without collecting to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def mark_created(location: str) -> None:
    """Record a file or directory as newly created by this run."""
    _made_here.add(location)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. The destination must not exist."""
    (fs, src_path), (_, dst_path) = _resolve(spark, source), _resolve(
        spark, destination
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{source} could not be moved to {destination}.")
    if source in _made_here:
        _made_here.remove(source)
        _made_here.add(destination)


def delete_or_archive(spark: SparkSession, location: str, archive_dir: str) -> None:
    """Remove an obsolete file or directory from its location.

    It is deleted only if this run created it. Otherwise it is moved to ``archive_dir``.
    """
    parts = location.split("/")
    if any("/".join(parts[: depth + 1]) in _made_here for depth in range(len(parts))):
        fs, path = _resolve(spark, location)
        fs.delete(path, True)
        _made_here.discard(location)
    else:
        move(spark, location, f"{archive_dir}/{uuid.uuid4().hex}-{parts[-1]}")


def uri_path(spark: SparkSession, location: str) -> str:
    """Return the absolute, percent-encoded path of a location, without scheme or host."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().getRawPath().rstrip("/")


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Journal:
    """A commit log that records a job's completed work as numbered JSON files in a directory.

    Entries are immutable and written atomically. Only the latest is authoritative, so a run
    retains just its last two entries; the older one protects readers that are about to open it.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark, self._folder = spark, directory

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        if not (version := self._last_number()):
            return None
        fs, path = _resolve(self._spark, self._entry(version))
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def append(self, entry: dict) -> None:
        """Commit an entry as the next version. A concurrent append by another job is an error."""
        version = self._last_number() + 1
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        fs, path = _resolve(self._spark, temp_path)
        with closing(fs.create(path)) as stream:
            stream.write(json.dumps(entry).encode())
        mark_created(temp_path)
        move(self._spark, temp_path, self._entry(version))
        if (expired_path := self._entry(version - 2)) in _made_here:
            delete_or_archive(self._spark, expired_path, self._folder)

    def _last_number(self) -> int:
        names = (
            name
            for name in list_folder(self._spark, self._folder)
            if name.endswith(".json")
        )
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
