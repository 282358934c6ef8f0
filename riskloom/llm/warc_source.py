"""The ``warc`` data source, which reads and writes web archives with one row per record.

Columns map to WARC headers. Besides those in ``HEADERS``, a string or bigint column such as
``warc_ip_address`` maps to the hyphenated header of the same name. The content block is exposed as
``payload``, ``payload_bytes``, ``payload_sha1`` (base32, computed) and ``http_status``; ``path``
is the source file. Files are opened with pyarrow, so paths may be local, HDFS, S3, GCS or Azure.
"""

import base64
import hashlib
import io
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from http.client import responses
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.batches import chunk_by_size
from riskloom.llm.warc_records import WarcRecord, encode_record, read_records

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in HEADERS)
    + ", content_length bigint, http_status int, payload binary, path string"
)
FILE_BYTES = 128 << 20

_BATCH_BYTES = 8 << 20
_BYTES_PER_ROW = 1024
_BYTES_PER_OPENED_FILE = 4 << 20

_CONTENT_EXTRACTORS: dict[str, Callable[[int | None, bytes], object]] = {
    "http_status": lambda status, payload: status,
    "payload": lambda status, payload: payload,
    "payload_bytes": lambda status, payload: len(payload),
    "payload_sha1": lambda status, payload: base32_sha1(payload),
}
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Read records matching ``where`` from a file, or a directory tree of .warc and .warc.gz files.

    Header filters are evaluated before a block is read, and blocks are decoded only if ``schema``
    includes a content column. Missing headers are null, an empty directory or file yields no rows,
    and a corrupt file raises an error that includes its path.

    Pass filters through ``where`` to push them down. Spark caches one plan per load of a Python
    data source, so a filter pushed down by one query would silently apply to other queries on the
    same DataFrame. The returned DataFrame therefore blocks any further filter pushdown.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    reader = spark.read.format("warc").schema(schema)
    records = reader.option(
        "minPartitions", spark.sparkContext.defaultParallelism
    ).load(path)
    filtered = records if where is None else records.where(where)
    return filtered.select(F.inline(F.array(F.struct("*"))))


def write_warc(
    records: DataFrame,
    output_dir: str,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append one record per row to ``output_dir``, in new files of up to about ``file_bytes``.

    A row with an ``http_status`` is written as an HTTP response, with ``payload_type`` as its
    content type if present. Null payloads are written as empty, and null headers are omitted. Files
    are committed only after all tasks succeed, so task retries do not duplicate records.
    """
    records.sparkSession.dataSource.register(WarcSource)
    writer = records.write.format("warc").options(
        compress=compress, fileBytes=file_bytes
    )
    writer.mode("append").save(output_dir)


def base32_sha1(payload: bytes) -> str:
    """Return the payload's base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcSource(datasource.DataSource):
    """Options: ``minPartitions`` for reading; ``compress`` and ``fileBytes`` for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"], schema, int(self.options.get("minPartitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode 'append'.")
        compress = self.options.get("compress", "true").lower() == "true"
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(self.options["path"], compress, file_bytes)


class WarcReader(datasource.DataSourceReader):
    """Reads whole files, since gzip is not splittable; small files share a partition."""

    def __init__(self, location: str, schema: StructType, min_partitions: int):
        self._files, self._path = _resolve_filesystem(location)
        self._schema = to_arrow_schema(schema)
        self._min_partitions = min_partitions
        self._numbers = {
            field.name for field in self._schema if pa.types.is_integer(field.type)
        }
        self._conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        for condition in filters:
            if _is_header_filter(condition):
                self._conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        files = [self._files.get_file_info(self._path)]
        if not files[0].is_file:
            entries = self._files.get_file_info(
                fs.FileSelector(self._path, recursive=True)
            )
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        files.sort(key=lambda file: (-file.size, file.path))
        sizes = np.array([file.size + _BYTES_PER_OPENED_FILE for file in files])
        chunks = chunk_by_size(
            sizes, min(FILE_BYTES, sizes.sum() // self._min_partitions)
        )
        groups = [[file.path for file in files[chunk]] for chunk in chunks]
        return [datasource.InputPartition(paths) for paths in groups or [[]]]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            size += _BYTES_PER_ROW + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        names = self._schema.names
        with io.BufferedReader(self._files.open_input_file(path), 1 << 20) as file:
            try:
                for record in read_records(file):
                    if all(
                        self._holds(condition, record, path)
                        for condition in self._conditions
                    ):
                        yield {name: self._value(name, record, path) for name in names}
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged. {error}") from error

    def _value(self, column: str, record: WarcRecord, path: str) -> object:
        if column in _CONTENT_EXTRACTORS:
            return _CONTENT_EXTRACTORS[column](*record.content)
        value = (
            path
            if column == "path"
            else record.headers.get(_header_name(column).lower())
        )
        if column in self._numbers:
            return int(value) if value and value.removeprefix("-").isdecimal() else None
        return value

    def _holds(
        self, condition: datasource.Filter, record: WarcRecord, path: str
    ) -> bool | None:
        """Evaluate a filter. As with SQL nulls, a comparison with a missing header returns None."""
        if isinstance(condition, datasource.Not):
            return self._holds(condition.child, record, path) is False
        value = self._value(condition.attribute[0], record, path)
        if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
            return (value is None) == isinstance(condition, datasource.IsNull)
        return (
            None
            if value is None
            else _FILTER_OPERATORS[type(condition)](value, condition.value)
        )


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes staging files that readers ignore, then renames successful tasks' files on commit."""

    def __init__(self, location: str, compress: bool, file_bytes: int):
        self._files, self._folder = _resolve_filesystem(location)
        self._compress = compress
        self._file_bytes = file_bytes
        self._files.create_dir(self._folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        slices = (
            b.slice(offset, 256)
            for b in iterator
            for offset in range(0, b.num_rows, 256)
        )
        records = (self._encoded(row) for rows in slices for row in rows.to_pylist())
        paths = []
        for first_record in records:
            paths.append(
                f"{self._folder}/{uuid.uuid4().hex}.warc{'.gz' * self._compress}.draft"
            )
            with self._files.open_output_stream(
                paths[-1], None, buffer_size=1 << 20
            ) as file:
                size = file.write(first_record)
                while size < self._file_bytes and (record := next(records, None)):
                    size += file.write(record)
        return _StagedFiles(paths)

    def commit(self, messages: list[_StagedFiles]) -> None:
        for path in chain.from_iterable(message.paths for message in messages):
            self._files.move(path, path.removesuffix(".draft"))

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            self._files.delete_file(path)

    def _encoded(self, row: dict) -> bytes:
        block = row.get("payload") or b""
        payload_type = row.pop("payload_type", None)
        if (status := row.get("http_status")) is not None:
            type_header = (
                f"Content-Type: {' '.join(payload_type.split())}\r\n"
                if payload_type
                else ""
            )
            block = (
                f"HTTP/1.1 {status} {responses.get(status, '')}\r\n{type_header}\r\n".encode()
                + block
            )
            row["content_type"] = "application/http; msgtype=response"
        headers = {
            _header_name(name): str(value)
            for name, value in row.items()
            if value is not None
            and name not in (*_CONTENT_EXTRACTORS, "content_length", "path")
        }
        return encode_record(headers, block, self._compress)


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    if type(condition) in _FILTER_OPERATORS:
        values = (
            condition.value
            if isinstance(condition, datasource.In)
            else [condition.value]
        )
        if not all(isinstance(value, str | int) for value in values):
            return False
    elif not isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return False
    return condition.attribute[0] not in _CONTENT_EXTRACTORS


def _header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":/")
    if rest and scheme != "file":
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), (
        "/" + rest.lstrip("/") if rest else os.path.abspath(location)
    )
