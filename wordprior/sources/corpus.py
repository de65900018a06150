"""Read corpora stored as one directory per class and one file per document.

Listing and reading both run on executors. Spark's built-in file sources hold every file name on the
driver and skip zero-byte files, which are valid documents. Directories are repartitioned at each
level, as are the files to read, so a large class is spread across all executors.

Listing a single directory cannot be parallelized. If one contains millions of files, write a
Parquet table of all relative paths, in the column ``path``, to ``<root>/_manifest``. The manifest
replaces all directory listing, so it must be kept complete.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from wordprior.errors import MissingDocumentError
from wordprior.functions import paths
from wordprior.functions.text import decode_text, lines
from wordprior.runtime import materialize_with_metrics, task_count
from wordprior.sources.locations import Location

MANIFEST = "_manifest"

_PATHS_PER_BATCH = 10_000
_CONTENT_BYTES_PER_BATCH = 32 * 1024 * 1024
_PARALLEL_READS = 16
_ARROW_SCHEMES = {"s3a": "s3"}
_MISSING_DOCUMENT_ERROR = "a listed document is missing: "


def open_folder(spark: SparkSession, folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a directory to an Arrow filesystem and path that executors can use."""
    uri = urlsplit(Location(spark, folder).uri)
    if uri.scheme == "file":
        return arrow_fs.LocalFileSystem(), unquote(uri.path)
    scheme = _ARROW_SCHEMES.get(uri.scheme, uri.scheme)
    filesystem, path = arrow_fs.FileSystem.from_uri(
        uri._replace(scheme=scheme).geturl()
    )
    return filesystem, path.rstrip("/")


def list_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list non-hidden files as ``(path, label, name)``, without reading them.

    The label is the name of the file's parent directory.
    """
    return _list_files(spark, root, ~paths.is_hidden(), recursive=True).select(
        "path",
        paths.parent_folder(Location(spark, root).name).alias("label"),
        paths.file_name().alias("name"),
    )


def list_documents(spark: SparkSession, root: str) -> DataFrame:
    """List non-hidden files at ``label/name`` as ``(doc_id, label, name)``; the path is the id."""
    files = _list_files(spark, root, ~paths.is_hidden(), recursive=False)
    return files.where(paths.is_document()).select(*_document_keys())


def read_texts(documents: DataFrame, root: str) -> DataFrame:
    """Add a ``text`` column read from ``<root>/<doc_id>``. A missing file fails the job."""
    files = _with_content(documents, root, "doc_id")
    return files.select(*documents.columns, decode_text("content").alias("text"))


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Read every document in a corpus directory as ``(doc_id, label, name, text)``."""
    return read_texts(list_documents(spark, root), root)


def read_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read non-hidden files as ``(doc_id, text)`` for classification."""
    return read_texts(list_corpus_files(spark, root).selectExpr("path AS doc_id"), root)


def read_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw bytes of every file, including hidden files, as ``(path, content)``."""
    return _with_content(
        _list_files(spark, root, lit(True), recursive=True), root, "path"
    )


def read_class_lines(
    spark: SparkSession, root: str, labels: Sequence[str]
) -> DataFrame:
    """Recursively read only the given classes' files as ``(label, name, line)``."""
    path_filter = paths.top_folder().isin(list(labels)) & ~paths.is_hidden()
    files = _list_files(spark, root, path_filter, recursive=True).where(
        paths.depth() > 1
    )
    texts = _with_content(files, root, "path").withColumn(
        "text", decode_text("content")
    )
    return texts.select(
        paths.top_folder().alias("label"),
        paths.file_name().alias("name"),
        explode(lines()).alias("line"),
    )


def with_file_exists(documents: DataFrame, root: str) -> DataFrame:
    """Add a ``found`` column that is true if ``<root>/<doc_id>`` is a file, even an empty one.

    Tasks fetch metadata for these paths only, without listing directories or opening files.
    """
    spark = documents.sparkSession
    filesystem, base = open_folder(spark, root)

    def is_file(path: str) -> bool:
        return filesystem.get_file_info(f"{base}/{path}").is_file

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_PARALLEL_READS) as pool:
            map_fn = map if filesystem.type_name == "local" else pool.map
            for batch in batches:
                exists = list(map_fn(is_file, batch["doc_id"].to_pylist()))
                yield batch.append_column("found", pa.array(exists, pa.bool_()))

    schema = StructType([*documents.schema, StructField("found", BooleanType())])
    return documents.repartition(task_count(spark), "doc_id").mapInArrow(
        check_batches, schema
    )


def require_files_exist(documents: DataFrame) -> None:
    """Raise a one-line error naming the first file `with_file_exists` flagged missing, if any."""
    n_missing, first_id = (
        documents.where("NOT found").agg(count("*"), F.min("doc_id")).first()
    )
    if n_missing:
        name = first_id if first_id.isprintable() else repr(first_id)
        suffix = f" (and {n_missing - 1} more)" if n_missing > 1 else ""
        raise MissingDocumentError(f"{_MISSING_DOCUMENT_ERROR}{name}{suffix}")


@contextmanager
def missing_documents_reported() -> Iterator[None]:
    """Re-raise a task failure caused by a missing file as a `MissingDocumentError`."""
    try:
        yield
    except PythonException as error:
        if match := re.search(f"{_MISSING_DOCUMENT_ERROR}.*", str(error)):
            raise MissingDocumentError(match[0]) from error
        raise


def _document_keys() -> tuple[Column, ...]:
    return (
        col("path").alias("doc_id"),
        paths.top_folder().alias("label"),
        paths.file_name().alias("name"),
    )


def _list_files(
    spark: SparkSession, root: str, wanted: Column, recursive: bool
) -> DataFrame:
    """List the ``path`` of each file matching ``wanted``, pruning non-matching directories."""
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"there is no corpus folder at {root}")
    if (location / MANIFEST).exists():
        return (
            spark.read.parquet(f"{location}/{MANIFEST}")
            .select("path")
            .where(wanted)
            .distinct()
        )

    def list_children(entries: DataFrame) -> DataFrame:
        folders = entries.where("is_folder").repartition(task_count(spark))
        return _open_folders(folders, root).where(wanted)

    root_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    levels = [_open_folders(root_df, root).where(wanted)]
    if not recursive:
        return list_children(levels[0]).where("NOT is_folder").select("path")
    while True:
        level, metrics = materialize_with_metrics(
            list_children(levels[-1]), n_folders=count_if("is_folder")
        )
        levels.append(level)
        if not metrics["n_folders"]:
            return reduce(DataFrame.union, levels).where("NOT is_folder").select("path")


def _open_folders(folders: DataFrame, root: str) -> DataFrame:
    """List the direct children of each directory in ``path`` as ``(path, is_folder)``."""
    filesystem, base = open_folder(folders.sparkSession, root)
    schema = pa.schema([("path", pa.string()), ("is_folder", pa.bool_())])

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["path"].to_pylist():
                entries = _iter_entries(
                    filesystem, f"{base}/{folder}" if folder else base
                )
                while chunk := list(islice(entries, _PATHS_PER_BATCH)):
                    rel_paths = [path[len(base) + 1 :] for path, _ in chunk]
                    yield pa.record_batch(
                        [rel_paths, [is_dir for _, is_dir in chunk]], schema=schema
                    )

    return folders.mapInArrow(list_entries, "path string, is_folder boolean")


def _iter_entries(
    filesystem: arrow_fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` for each entry in a directory.

    Local and mounted storage is streamed in constant memory. Arrow loads other listings in full.
    """
    if filesystem.type_name != "local":
        for info in filesystem.get_file_info(arrow_fs.FileSelector(folder)):
            yield info.path, info.type == arrow_fs.FileType.Directory
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            yield entry.path, entry.is_dir()


def _with_content(files: DataFrame, root: str, path_column: str) -> DataFrame:
    """Add each file's bytes as a ``content`` column, batching output to bound memory per task."""
    spark = files.sparkSession
    filesystem, base = open_folder(spark, root)

    def read_file(path: str) -> bytes:
        try:
            with filesystem.open_input_file(f"{base}/{path}") as file:
                return file.read()
        except FileNotFoundError:
            raise FileNotFoundError(_MISSING_DOCUMENT_ERROR + path) from None

    def read_files(wanted: list[str]) -> Iterator[bytes]:
        """Yield each file's bytes, reading remote files concurrently to hide latency."""
        if filesystem.type_name == "local":
            yield from map(read_file, wanted)
            return
        with ThreadPoolExecutor(_PARALLEL_READS) as pool:
            for start in range(0, len(wanted), _PARALLEL_READS):
                yield from pool.map(read_file, wanted[start : start + _PARALLEL_READS])

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, content in enumerate(
                read_files(batch[path_column].to_pylist()), start=1
            ):
                contents.append(content)
                buffered_bytes += len(content)
                if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or end == batch.num_rows:
                    rows = batch.slice(end - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    schema = StructType([*files.schema, StructField("content", BinaryType())])
    return files.repartition(task_count(spark), path_column).mapInArrow(
        read_batches, schema
    )
