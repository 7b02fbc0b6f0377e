"""Landing directory I/O: one file per response, partitioned by ``se=/quote_date=/fetch_ms=``."""

import re
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.files import Folder
from closebell.tables import PAYLOADS, RESPONSE_KEY

FILE_NAME = "payload.xml"

# By default Spark silently skips files a week older than the newest, such as a moved-in backlog.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PATH_KEYS_PATTERN = "/se=([^/]*)/quote_date=([^/]*)/fetch_ms=(-?[0-9]+)/[^/]*$"
_SUFFIX = ".xml"
_SCAN_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{_SUFFIX}"}
_HIDDEN_NAME = re.compile(r"\..*|_[^=]*|.*\._COPYING_")
_ENTRY_SCHEMA = "path string, is_file boolean"
# Exchange and date directories are distributed across tasks; one task reads each date's subtree.
_PARALLEL_LISTING_DEPTH = 2
_BYTES_PER_BATCH = 8 << 20


def land_payloads(payloads: DataFrame, landing_dir: str) -> int:
    """Write each distinct response's non-null payload verbatim to its own file.

    Tasks write the files directly because Spark's text writer would append a newline. Each file is
    renamed to a path determined by its keys and existing files are skipped, so task retries are
    idempotent. Returns the number of responses.
    """
    root = Folder(payloads.sparkSession, landing_dir)
    root.file_system.mkdirs(root.handle)
    uri = root.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = open_landing(uri)
        for batch in batches:
            for row in batch.to_pylist():
                folder = request_folder(base, row["se"], row["quote_date"])
                _write_file(
                    file_system, f"{folder}/fetch_ms={row['fetch_ms']}", row["payload"]
                )
            yield pa.record_batch({"files": [batch.num_rows]})

    responses = payloads.filter(F.col("payload").isNotNull()).dropDuplicates(
        RESPONSE_KEY
    )
    contents = responses.select(*RESPONSE_KEY, F.col("payload").cast("binary"))
    return (
        contents.mapInArrow(write_files, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )


def payload_scan(
    spark: SparkSession,
    landing_dir: str,
    exchanges: Collection[str] | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read each landed file as one row, with the request keys parsed from its path.

    Spark's built-in reader keeps an entry for every file on the driver, so full scans list and read
    files in tasks instead. The built-in reader is used when filtering by ``exchanges`` or ``days``,
    and for file systems that Arrow cannot open.
    """
    if (
        exchanges is None
        and days is None
        and _is_arrow_accessible(uri := Folder(spark, landing_dir).uri)
    ):
        return _files_to_responses(_read_in_tasks(spark, uri))
    folders = [landing_dir]
    if exchanges is not None or days is not None:
        dates = None if days is None else [f"{day:%Y%m%d}" for day in days]
        folders = Folder(spark, landing_dir).matching(
            f"se={_build_key_glob(exchanges)}/quote_date={_build_key_glob(dates)}"
        )
    if not folders:
        return PAYLOADS.empty(spark)
    reader = (
        spark.read.format("binaryFile").schema(_FILE_SCHEMA).options(**_SCAN_OPTIONS)
    )
    return _files_to_responses(reader.load(folders))


def payload_stream(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream the same rows as ``payload_scan`` as files land, regardless of file age."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    rate_limited_reader = reader.options(
        **_SCAN_OPTIONS, **ANY_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
    )
    return _files_to_responses(rate_limited_reader.load(landing_dir))


def open_landing(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI, for use inside a task."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, '/:@')}"
    )


def request_folder(base: str, se: str, quote_date: str) -> str:
    """Return a request's partition directory. Keys are percent-encoded to make them path-safe."""
    return f"{base}/se={quote(se, safe='')}/quote_date={quote(quote_date, safe='')}"


def _build_key_glob(keys: Collection[str] | None) -> str:
    return (
        "*"
        if keys is None
        else "{" + ",".join(quote(key, safe="") for key in set(keys)) + "}"
    )


def _is_arrow_accessible(uri: str) -> bool:
    try:
        file_system, base = open_landing(uri)
        return file_system.get_file_info(base).type == pyarrow.fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _read_in_tasks(spark: SparkSession, uri: str) -> DataFrame:
    """Read each landed file's ``path`` and ``content``, listing directory levels in parallel."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = open_landing(uri)
        for path, is_file in _iter_entries(batches):
            if children := (
                [(path, True)] if is_file else _list_entries(file_system, path)
            ):
                yield pa.record_batch(
                    list(map(list, zip(*children))), ["path", "is_file"]
                )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = open_landing(uri)
        files, batch_bytes = [], 0
        for path in _walk_files(file_system, _iter_entries(batches)):
            with file_system.open_input_stream(path) as stream:
                content = stream.read()
            if content:
                files.append({"path": path, "content": content})
                batch_bytes += len(path) + len(content)
            if batch_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files)
                files, batch_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files)

    _, base = open_landing(uri)
    entries = spark.range(1, numPartitions=1).select(
        F.lit(base).alias("path"), F.lit(False).alias("is_file")
    )
    # Use a fixed partition count, since a path's size does not reflect the amount of data under it.
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries = entries.mapInArrow(list_children, _ENTRY_SCHEMA).repartition(
            num_partitions, "path"
        )
    return entries.mapInArrow(read_files, "path string, content binary")


def _iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bool]]:
    for batch in batches:
        yield from zip(batch["path"].to_pylist(), batch["is_file"].to_pylist())


def _list_entries(
    file_system: pyarrow.fs.FileSystem, folder: str
) -> list[tuple[str, bool]]:
    """List subdirectories and XML files, excluding those that Spark's readers treat as hidden."""
    return [
        (entry.path, entry.is_file)
        for entry in file_system.get_file_info(pyarrow.fs.FileSelector(folder))
        if entry.type == pyarrow.fs.FileType.Directory
        or (entry.is_file and entry.path.endswith(_SUFFIX))
        if not _HIDDEN_NAME.fullmatch(entry.base_name)
    ]


def _walk_files(
    file_system: pyarrow.fs.FileSystem, entries: Iterable[tuple[str, bool]]
) -> Iterator[str]:
    for path, is_file in entries:
        if is_file:
            yield path
        else:
            yield from _walk_files(file_system, _list_entries(file_system, path))


def _write_file(
    file_system: pyarrow.fs.FileSystem, folder: str, content: bytes
) -> None:
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    target_path = f"{folder}/{FILE_NAME}"
    if file_system.get_file_info(target_path).is_file:
        return
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, target_path)


def _files_to_responses(files: DataFrame) -> DataFrame:
    keys = {
        name: _extract_path_key(index)
        for index, name in enumerate(RESPONSE_KEY, start=1)
    }
    landed = files.filter(F.col("path").rlike(_PATH_KEYS_PATTERN))
    return PAYLOADS.conform(landed.withColumns({**keys, "payload": F.col("content")}))


def _extract_path_key(group_index: int) -> Column:
    encoded = F.regexp_extract("path", _PATH_KEYS_PATTERN, group_index)
    # Plus signs are literal in directory names; escape them so they are not decoded as spaces.
    return F.coalesce(
        F.try_url_decode(F.regexp_replace(encoded, r"\+", "%2B")), encoded
    )
