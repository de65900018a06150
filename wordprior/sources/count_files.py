"""Read and write count files: unquoted ``key TAB count`` lines, sorted by key within each file.

Each counting run is a folder with this layout, and the folder name is its ``run_id``::

    doc_counts/part-r-00000        label TAB documents
    terms/<label>/part-r-00000     word TAB occurrences

This module writes the same layout, so new counts can be merged with those of older runs.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from wordprior.errors import CountFilesError
from wordprior.functions import count_lines, paths
from wordprior.functions.arrays import array_literal
from wordprior.functions.count_lines import (
    DOC_COUNTS_FOLDER,
    RESULT_PREFIX,
    TERMS_FOLDER,
)
from wordprior.functions.text import BYTE_ORDER_MARK
from wordprior.runtime import broadcast_if_small, materialize
from wordprior.sources.corpus import open_folder
from wordprior.sources.locations import Location
from wordprior.sources.outputs import OutputFolder

_RUN_FILE_PATTERN = re.compile(
    f"[^/]+/({DOC_COUNTS_FOLDER}|{TERMS_FOLDER}/[^/]+)/[^/]+"
)
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_FILES_PER_TASK = 500
_PARALLEL_RENAMES = 16


def write_doc_counts(doc_counts: DataFrame, folder: str) -> None:
    """Write ``(label, n_docs)`` to a new folder, sorted by label across its files."""
    doc_counts.orderBy("label").select(concat_ws("\t", "label", "n_docs")).write.text(
        folder
    )
    _rename_all(_plan_result_renames(Location(doc_counts.sparkSession, folder)))


def write_term_counts(term_counts: DataFrame, folder: str) -> None:
    """Write ``(label, token, n)`` to a new folder, with a folder of its own for each class.

    Tasks get ranges of ``(label, token)``, so a large class is written as several files at once.
    """
    is_invalid = (
        (col("label") == "") | (paths.depth("label") > 1) | paths.is_hidden("label")
    )
    label_error = raise_error(concat(lit("label cannot be a folder name: "), "label"))
    label = when(is_invalid, label_error).otherwise(col("label"))
    (
        term_counts.repartitionByRange("label", "token")
        .withColumn("label", label)
        .sortWithinPartitions("label", "token")
        .select("label", concat_ws("\t", "token", "n"))
        .write.partitionBy("label")
        .text(folder)
    )
    root = Location(term_counts.sparkSession, folder)
    class_renames = [
        (root / name, root / unquote(name.removeprefix("label=")))
        for name in root.children()
        if name.startswith("label=")
    ]
    _rename_all(
        [
            rename
            for source, _ in class_renames
            for rename in _plan_result_renames(source)
        ]
    )
    _rename_all(class_renames)


def read_doc_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(label, n_docs)`` from a folder's result files. Fails on any line without a count."""
    lines = read_result_lines(spark, folder).where(paths.depth() == 1)
    return lines.select(
        count_lines.extract_key().alias("label"), _parse_count_or_fail().alias("n_docs")
    )


def read_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(label, token, n)`` from the result files in each class subfolder.

    Skips lines without a count and fails on non-integer counts. Every other line yields one row;
    use `wordprior.plans.count_runs` for files that may contain duplicate words.
    """
    lines = read_result_lines(spark, folder).where(
        (paths.depth() == 2) & count_lines.has_count()
    )
    return lines.select(
        paths.top_folder().alias("label"),
        count_lines.extract_key().alias("token"),
        _parse_count_or_fail().alias("n"),
    )


def read_run_lines(
    spark: SparkSession, runs_folder: str, skip: Collection[str] = ()
) -> DataFrame:
    """Read ``(run_id, folder, file_name, line_no, line)`` from the result files of all runs.

    Files of the runs in ``skip`` are not opened. In an output folder, only the current version is
    treated as a run. Fails if result files exist but none matches the expected run layout.
    """
    root = Location(spark, runs_folder)
    if not root.exists():
        raise FileNotFoundError(f"there is no folder of counting runs at {runs_folder}")
    lines = _scan(spark, list(_folders_to_scan(root, skip)))
    files = _scanned_paths(lines, root)
    if files and not skip and not any(map(_RUN_FILE_PATTERN.fullmatch, files)):
        raise CountFilesError(
            f"{runs_folder} has no <run>/{TERMS_FOLDER}/<label> or <run>/{DOC_COUNTS_FOLDER} "
            f"folder with counts, only files like {files[0]}"
        )
    path_cols = (
        paths.top_folder().alias("run_id"),
        regexp_extract("path", "(?s)/(.*)/", 1).alias("folder"),
        paths.file_name().alias("file_name"),
    )
    return _with_line_numbers(
        lines, root, _find_files_with_bom(root, files), *path_cols
    ).where("folder != ''")


def read_single_run(
    spark: SparkSession, terms_folder: str, doc_counts_folder: str
) -> DataFrame:
    """Read one run from two folders at arbitrary paths, with the schema of `read_run_lines`.

    The ``run_id`` is empty. Fails if a folder is missing or has no result file at the right depth.
    """
    terms_root = _resolve_count_folder(spark, terms_folder)
    doc_counts_root = _resolve_count_folder(spark, doc_counts_folder)

    def read_lines(
        root: Location, scan_folders: list[str], depth: int, folder: Column
    ) -> DataFrame:
        lines = _scan(spark, scan_folders)
        files = [
            path for path in _scanned_paths(lines, root) if path.count("/") == depth - 1
        ]
        if not files:
            raise CountFilesError(
                f"{root} has no file {'<label>/' * (depth - 1)}{RESULT_PREFIX}*"
            )
        path_cols = (
            lit("").alias("run_id"),
            when(paths.depth() == depth, folder).alias("folder"),
            paths.file_name().alias("file_name"),
        )
        numbered_lines = _with_line_numbers(
            lines, root, _find_files_with_bom(root, files), *path_cols
        )
        return numbered_lines.where("folder IS NOT NULL")

    class_paths = {f"{terms_root}/{name}" for name in terms_root.subfolders()} - {
        str(doc_counts_root)
    }
    class_folder = concat(lit(f"{TERMS_FOLDER}/"), paths.top_folder())
    doc_count_lines = read_lines(
        doc_counts_root, [str(doc_counts_root)], 1, lit(DOC_COUNTS_FOLDER)
    )
    return doc_count_lines.union(
        read_lines(terms_root, sorted(class_paths), 2, class_folder)
    )


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read result files as ``(path, line)``. Paths are relative to the folder."""
    root = _resolve_count_folder(spark, folder)
    lines = _scan(spark, [str(root)])
    if bom_files := _find_files_with_bom(root, _scanned_paths(lines, root)):
        return _with_line_numbers(lines, root, bom_files, col("path")).drop("line_no")
    return lines.select(_relative_path(root).alias("path"), "line")


def _resolve_count_folder(spark: SparkSession, folder: str) -> Location:
    root = Location(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"there is no folder of count files at {folder}")
    return root


def _scan(spark: SparkSession, folders: list[str]) -> DataFrame:
    escaped_paths = [
        _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", folder) for folder in folders
    ]
    lines = spark.read.text(
        escaped_paths, recursiveFileLookup=True, pathGlobFilter=f"{RESULT_PREFIX}*"
    )
    return lines.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _scanned_paths(lines: DataFrame, root: Location) -> list[str]:
    """Return the relative paths of a scan's input files, reusing Spark's file listing."""
    prefix_len = len(unquote(urlsplit(root.uri).path)) + 1
    return [unquote(urlsplit(uri).path)[prefix_len:] for uri in lines.inputFiles()]


def _find_files_with_bom(root: Location, files: list[str]) -> list[str]:
    """Return the files that start with a BOM (U+FEFF), which Spark strips from the first key.

    If Arrow cannot access the storage, files are checked sequentially through Hadoop's file system.
    """
    try:
        filesystem, base_path = open_folder(root.spark, str(root))
    except (OSError, pa.ArrowException):
        return [path for path in files if (root / path).starts_with(BYTE_ORDER_MARK)]

    def has_bom(path: str) -> bool:
        with filesystem.open_input_stream(f"{base_path}/{path}") as file:
            return file.read(len(BYTE_ORDER_MARK)) == BYTE_ORDER_MARK

    def filter_bom_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(map(has_bom, batch["path"].to_pylist()), pa.bool_())
            )

    if len(files) <= _FILES_PER_TASK:
        return list(filter(has_bom, files))
    file_paths = root.spark.createDataFrame(pa.table({"path": files}))
    repartitioned = file_paths.repartition(len(files) // _FILES_PER_TASK)
    return [
        row.path
        for row in repartitioned.mapInArrow(
            filter_bom_files, file_paths.schema
        ).collect()
    ]


def _with_line_numbers(
    lines: DataFrame, root: Location, bom_files: list[str], *path_cols: Column
) -> DataFrame:
    """Return ``(*path_cols, line_no, line)``, where ``path_cols`` derive from a file's ``path``.

    Large files are split into blocks read by different tasks. A line's number is its position in
    its block plus the line count of all preceding blocks. The BOM is restored for ``bom_files``.
    """
    indexed_lines = materialize(
        lines.withColumn("row_id", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("uri").orderBy("block")
    blocks = (
        indexed_lines.groupBy("uri", "block")
        .agg(F.max("row_id").alias("last_id"), count("*").alias("n_lines"))
        .withColumn("path", _relative_path(root))
        .select(
            "uri",
            "block",
            (F.sum("n_lines").over(cumulative_window) - col("last_id")).alias("shift"),
            array_contains(array_literal(bom_files, "string"), col("path")).alias(
                "has_mark"
            ),
            *path_cols,
        )
    )
    line_no = col("row_id") + col("shift")
    bom_prefix = when(
        col("has_mark") & (line_no == 1), BYTE_ORDER_MARK.decode()
    ).otherwise("")
    return indexed_lines.join(broadcast_if_small(blocks), ["uri", "block"]).select(
        *blocks.columns[-len(path_cols) :],
        line_no.alias("line_no"),
        concat(bom_prefix, "line").alias("line"),
    )


def _folders_to_scan(root: Location, skip: Collection[str]) -> Iterator[str]:
    """Yield run folders, plus hidden class folders, which Spark skips unless listed explicitly."""
    runs = set(root.children())
    if current := OutputFolder(root.spark, str(root)).latest():
        if superseded_runs := runs.intersection(skip) - {current.name}:
            raise CountFilesError(
                f"{current.path()} replaces {min(superseded_runs)}, which was merged"
            )
        runs = {current.name}
    for run in sorted(runs.difference(skip)):
        if not run.startswith(paths.HIDDEN_PREFIXES):
            yield f"{root}/{run}"
            terms_root = root / run / TERMS_FOLDER
            for label in terms_root.children():
                if label.startswith(paths.HIDDEN_PREFIXES):
                    yield f"{terms_root}/{label}"


def _relative_path(root: Location) -> Column:
    decoded = url_decode(replace("uri", lit("+"), lit("%2B")))
    return substr(decoded, lit(len(str(root)) + 2))


def _parse_count_or_fail() -> Column:
    message = concat(lit("no valid count in "), "path", lit(": "), "line")
    return coalesce(count_lines.count(), raise_error(message))


def _plan_result_renames(folder: Location) -> list[tuple[Location, Location]]:
    """Pair each part file written by Spark with its result file path, in partition order."""
    part_files = [name for name in folder.children() if name.startswith("part-")]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    return [
        (folder / name, folder / f"{RESULT_PREFIX}-{i:05d}")
        for i, name in enumerate(part_files)
    ]


def _rename_all(renames: Sequence[tuple[Location, Location]]) -> None:
    """Run renames concurrently, because object stores implement a rename as a copy."""
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        for future in [
            pool.submit(source.rename, target) for source, target in renames
        ]:
            future.result()
