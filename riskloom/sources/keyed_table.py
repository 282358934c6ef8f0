"""Upserts into a plain Parquet table, for clusters without a table format that supports MERGE."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.joins import fits_broadcast, join_lookup
from riskloom.operators.messages import latest_per_key
from riskloom.sources.sinks import read_table, write_by_target
from riskloom.sources.storage import (
    Journal,
    list_folder,
    cut_lineage,
    glob_escape,
    mark_created,
    delete_or_archive,
)
from riskloom.sources.tables import create_local_df

# Data files are identified by relative path: write=<id>/target_bucket=<target>/<name>.
FILE = "_file"
_FILE_DEPTH = 3
_FILE_NO = "_file_no"
_ROW_NO = "_row_no"

# Number of 64-bit words per page of the deletion bitmap that marks replaced rows.
_WORDS_PER_PAGE = 16

# Compaction skips files of this size or larger.
SMALL_FILE_BYTES = 16 * 1024 * 1024


class KeyedTable:
    """A copy-on-write table, partitioned by target, that stores the latest row per key.

    A merge rewrites only the files that contain replaced rows, then atomically commits the new
    file list to a journal. Readers see the previous snapshot until that commit, so merges are
    idempotent and safe to interrupt. Concurrent writers are not supported.

    After each merge, unreferenced files are removed from ``data`` so that any Parquet reader sees
    only the current rows. Files from this run are deleted, and files from earlier runs are
    archived in ``retired``. A DataFrame read before a merge must be reloaded afterwards.

    Large batches are sorted by key. Most changes affect recent keys, so they touch few files.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, order_by: Sequence[str]
    ):
        """For rows with the same ``key``, the latest by ``order_by`` takes precedence."""
        self._spark = spark
        self._data = f"{path}/data"
        self._shelf = f"{path}/retired"
        self._journal = Journal(spark, f"{path}/versions")
        self._key = key
        self._order = order_by

    def files(self) -> list[str]:
        """Return the data files in the current snapshot."""
        snapshot = self._journal.latest()
        return snapshot["files"] if snapshot else []

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only ``files``, with each row's source file in `FILE`."""
        snapshot = self._journal.latest()
        if snapshot is None:
            raise FileNotFoundError(f"Nothing has been written to {self._data} yet.")
        schema = StructType.fromJson(snapshot["schema"])
        paths = self._paths(snapshot["files"] if files is None else files)
        df = read_table(self._spark, schema, *paths, basePath=self._data)
        relative_path = F.substring_index("_metadata.file_path", "/", -_FILE_DEPTH)
        return df.select(*schema.names, relative_path.alias(FILE))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._commit(df, kept_files=[])

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``: insert new keys and replace rows that have a newer version.

        Full existing rows are never shuffled. Only keys are joined, by broadcast if the batch is
        small, and replaced rows are then filtered out of their files by row position.
        """
        key, version = self._key, F.struct(*self._order)
        latest = latest_per_key(changes, key, self._order)
        files = self.files()
        if not files:
            self.replace(latest.repartitionByRange(key))
            return
        latest = cut_lineage(latest)
        source_keys = latest.select(key, *self._order)
        source_count, min_key, max_key, can_broadcast = source_keys.agg(
            F.count("*"), F.min(key), F.max(key), fits_broadcast(source_keys.schema)
        ).first()

        def maybe_broadcast(df: DataFrame) -> DataFrame:
            return F.broadcast(df) if can_broadcast else df

        # Scan only the key and ordering columns, and skip files outside the batch's key range.
        matches = cut_lineage(
            self._placed(files, files)
            .filter(F.col(key).between(min_key, max_key))
            .join(
                maybe_broadcast(source_keys.select(key, version.alias("_offered"))), key
            )
            .select(
                key, _FILE_NO, _ROW_NO, (F.col("_offered") > version).alias("replaced")
            )
        )
        file_stats = (
            matches.groupBy(_FILE_NO).agg(F.count("*"), F.bool_or("replaced")).collect()
        )
        stale_files = {
            files[file_idx] for file_idx, _, is_stale in file_stats if is_stale
        }
        if (
            not stale_files
            and sum(match_count for _, match_count, _ in file_stats) == source_count
        ):
            # This may be a retry of a merge that committed but was interrupted before cleanup.
            self._retire_all_but(files)
            return

        outdated_keys = matches.filter("NOT replaced").select(key)
        upserts = latest.join(maybe_broadcast(outdated_keys), key, "left_anti")
        if not can_broadcast:
            upserts = upserts.repartitionByRange(key).sortWithinPartitions(key)
        unchanged = _exclude_row_positions(
            self._placed(stale_files, files), matches.filter("replaced")
        )
        rewritten = upserts.unionByName(unchanged.select(*upserts.columns))
        self._commit(
            rewritten, kept_files=[file for file in files if file not in stale_files]
        )

    def exchange(self, groups: DataFrame, df: DataFrame) -> None:
        """Delete all rows matching ``groups`` and insert ``df`` in a single commit."""
        matched_files = (
            join_lookup(self.read(), groups, groups.columns, "semi")
            .select(FILE)
            .distinct()
        )
        stale_files = {file for (file,) in matched_files.collect()}
        unchanged = join_lookup(self.read(stale_files), groups, groups.columns, "anti")
        kept_files = [file for file in self.files() if file not in stale_files]
        self._commit(df.unionByName(unchanged.select(*df.columns)), kept_files)

    def compact(self) -> None:
        """Compact the small files left by merges into key ranges, without reading large files."""
        files = self.files()
        listing = self._listing(self._paths(files)).filter(
            F.col("length") < SMALL_FILE_BYTES
        )
        relative_paths = listing.select(F.substring_index("path", "/", -_FILE_DEPTH))
        if small_files := {file for (file,) in relative_paths.collect()}:
            compacted = self.read(small_files).drop(FILE).repartitionByRange(self._key)
            self._commit(
                compacted,
                kept_files=[file for file in files if file not in small_files],
            )

    def _placed(self, files: Collection[str], all_files: list[str]) -> DataFrame:
        """Read ``files``, adding each row's file index in ``all_files`` and in-file row index."""
        file_indexes = create_local_df(
            self._spark, enumerate(all_files), f"{_FILE_NO} int, {FILE} string"
        )
        df = self.read(files).withColumn(_ROW_NO, F.col("_metadata.row_index"))
        return df.join(F.broadcast(file_indexes), FILE)

    def _paths(self, files: Collection[str]) -> list[str]:
        return [f"{self._data}/{file}" for file in sorted(files)]

    def _listing(self, paths: list[str]) -> DataFrame:
        escaped_paths = [glob_escape(path) for path in paths]
        return self._spark.read.load(
            escaped_paths, "binaryFile", recursiveFileLookup=True
        )

    def _commit(self, df: DataFrame, kept_files: list[str]) -> None:
        write_dir = f"{self._data}/write=w{uuid.uuid4().hex}"
        mark_created(write_dir)
        written = write_by_target(df, write_dir)
        files = sorted([*kept_files, *_file_names(written)])
        self._journal.append({"schema": written.schema.jsonValue(), "files": files})
        self._retire_all_but(files)

    def _retire_all_but(self, active_files: list[str]) -> None:
        """Remove unreferenced files found on disk, including orphans from interrupted merges."""
        write_dirs = {
            name
            for name in list_folder(self._spark, self._data)
            if name.startswith("write=")
        }
        active_dirs = {file.partition("/")[0] for file in active_files}
        stale_files = _file_names(self._listing(self._paths(active_dirs))) - set(
            active_files
        )
        for location in self._paths((write_dirs - active_dirs) | stale_files):
            delete_or_archive(self._spark, location, self._shelf)


def _exclude_row_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Drop rows using a deletion bitmap. At one bit per row, over 200M rows fit in a broadcast."""
    word_idx = F.shiftright(_ROW_NO, 6)
    mask = F.expr(f"shiftleft(1L, int({_ROW_NO} % 64))")
    page = F.floor(word_idx / _WORDS_PER_PAGE)
    offset = (word_idx % _WORDS_PER_PAGE).cast("int")
    words = (F.bit_or(F.when(offset == i, mask)) for i in range(_WORDS_PER_PAGE))
    bitmaps = positions.groupBy(_FILE_NO, page.alias("_page")).agg(
        F.array(*words).alias("_words")
    )
    joined = join_lookup(
        df.withColumn("_page", page), bitmaps, [_FILE_NO, "_page"], "left"
    )
    return joined.filter(
        F.coalesce(F.get("_words", offset).bitwiseAND(mask), F.lit(0)) == 0
    )


def _file_names(df: DataFrame) -> set[str]:
    return {"/".join(uri.split("/")[-_FILE_DEPTH:]) for uri in df.inputFiles()}
