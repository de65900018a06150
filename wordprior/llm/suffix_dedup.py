"""Remove substrings that occur in an earlier document, using a partitioned suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the smallest
hash among its substrings of a shorter, fixed length, so equal windows have equal anchors. A
*fragment* is a run of consecutive windows with the same anchor, shuffled as a single unit.

An exact duplicate of an earlier document is removed in full and contributes no new windows. Exact
duplicates are filtered out first, and the remaining documents go through three steps.

1. Shuffle only the anchors. Windows whose anchor is unique to one document cannot be duplicates,
   so they are pruned and only the remaining passages are materialized.
2. Hash-partition the fragments of those passages into small buckets by anchor. Each bucket builds
   a suffix array, in which equal windows are adjacent, and emits every occurrence outside the
   window's earliest document. Because fragments overlap, buckets are processed in sequential
   passes of at most half the corpus size.
3. Split buckets skewed by a frequent anchor into partitions by document. The earliest occurrences
   within each partition are then compared across partitions by aggregating on the window bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    inline,
    lit,
    pmod,
    size,
    struct,
    substring,
    xxhash64,
)

from wordprior.llm import batches
from wordprior.llm.columns import unique_column_name, text_or_empty, with_struct_fields
from wordprior.llm.deep_shallow import sort_suffixes
from wordprior.llm.spans import merge_spans, slice_outside_spans
from wordprior.llm.steps import materialize_step, map_chunks
from wordprior.operators.id_sets import IdSet
from wordprior.runtime import broadcast_if_small, materialize_with_metrics, task_count

MIN_LENGTH = 50
BUCKET_WINDOWS = 250_000

_TEXT_BYTES_PER_SHARD = 8 << 20
_SMALLEST_WAVE_BYTES = 256 << 20
_CHUNK_BYTES = 1 << 17
_FRAGMENT_WINDOWS = 1 << 10

# ``version`` is a hash of the text that distinguishes rows with the same id.
_ROW_KEYS = ("doc_id", "version")
_LOCATION_COLUMNS = (*_ROW_KEYS, "start", "n_windows")
_LOCATION_SCHEMA = "doc_id long, version int, start int, n_windows short"
_FRAGMENT_TYPE = pa.struct(
    {"offset": pa.int32(), "n_windows": pa.int16(), "anchor": pa.int32()}
)


def deduplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Add ``removed``, the merged spans of duplicate bytes, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is a duplicate if it falls in a ``min_length``-byte substring that also
    occurs in a document with a smaller ``doc_id``. Substrings are compared byte for byte and full
    texts by SHA-256, so the result is exact. Spans have a zero-based ``start`` and an exclusive
    ``end``. They may split a multi-byte character, which is why ``kept`` is binary.
    ``bucket_windows`` controls the size of the suffix arrays and does not affect the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id are excluded from matching and kept in full.
    """
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        col("doc_id").cast("long"),
        F.hash(text_bytes).alias("version"),
        text_bytes.alias("text"),
    ).where(col("doc_id").isNotNull() & (F.length("text") >= min_length))
    runs = _merge_runs(
        _find_repeated_runs(texts, min_length, bucket_windows), min_length - 1
    )

    key_col = unique_column_name(docs, "row")
    runs_col = unique_column_name(docs, "found")
    runs_by_row = runs.select(struct(*_ROW_KEYS), "runs").toDF(key_col, runs_col)
    join_condition = (col("doc_id") == col(key_col)["doc_id"]) & (
        F.hash(text_bytes) == col(key_col)["version"]
    )
    removed_spans = coalesce(col(runs_col), array())
    kept_bytes = array_join(slice_outside_spans(text_bytes, removed_spans), "").cast(
        "binary"
    )
    result = struct(removed_spans.alias("removed"), kept_bytes.alias("kept"))
    return with_struct_fields(
        docs.join(runs_by_row, join_condition, "left"), result
    ).drop(key_col, runs_col)


def _find_repeated_runs(
    texts: DataFrame, length: int, bucket_windows: int
) -> DataFrame:
    """Find runs of consecutive windows that also occur in an earlier document."""
    digests, metrics = materialize_with_metrics(
        texts.selectExpr(
            *_ROW_KEYS, "length(text) AS size", "unhex(sha2(text, 256)) AS digest"
        ),
        n_bytes=F.sum("size"),
    )
    n_bytes = metrics["n_bytes"] or 0
    exact_duplicates = materialize_step(_find_exact_duplicates(digests, length))
    passages = materialize_step(
        _shared_passages(IdSet(exact_duplicates).exclude(texts), length, n_bytes)
    )
    totals = passages.agg(
        F.sum(F.length("text") - (length - 1)), F.sum(size("fragments"))
    )
    n_windows, n_fragments = (total or 0 for total in totals.first())
    offset = col("offset")
    fragments = passages.select("*", inline("fragments")).select(
        *_ROW_KEYS,
        (col("start") + offset).alias("start"),
        "n_windows",
        substring("text", offset + 1, col("n_windows") + (length - 1)).alias("text"),
        pmod(xxhash64("anchor"), lit(n_windows // bucket_windows + 1)).alias("bucket"),
    )
    skewed_buckets = (
        fragments.groupBy("bucket")
        .agg(floor(F.sum("n_windows") / bucket_windows).alias("n_parts"))
        .where("n_parts > 1")
    )
    salt = pmod(xxhash64("doc_id", floor(col("start") / bucket_windows)), "n_parts")
    salted = fragments.join(
        broadcast_if_small(skewed_buckets), "bucket", "left"
    ).withColumn("part", salt)
    n_passes = (n_windows + n_fragments * length) // max(
        n_bytes // 2, _SMALLEST_WAVE_BYTES
    ) + 1
    pass_dfs = (salted.where(col("bucket") % n_passes == i) for i in range(n_passes))
    bucket_results = reduce(
        DataFrame.union,
        (materialize_step(_sort_buckets(df, length)) for df in pass_dfs),
    )

    unresolved = bucket_results.where(col("text").isNotNull())
    earliest_docs = unresolved.groupBy("text").agg(F.min("doc_id").alias("owner"))
    cross_partition_duplicates = unresolved.join(earliest_docs, "text").where(
        "owner < doc_id"
    )
    local_duplicates = bucket_results.where(col("text").isNull())
    return (
        local_duplicates.select(*_LOCATION_COLUMNS)
        .union(cross_partition_duplicates.select(*_LOCATION_COLUMNS))
        .union(exact_duplicates)
    )


def _find_exact_duplicates(digests: DataFrame, length: int) -> DataFrame:
    """Return one run covering all windows for each exact duplicate of an earlier document.

    Duplicates are excluded by id, so rows that share an id qualify only if all are duplicates.
    """
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), count("*").alias("n")
    )
    # Materialize first: Spark only splits the skewed partition of a heavily duplicated text if the
    # join's stage contains no aggregate.
    originals = materialize_step(digest_stats.where("n > 1").drop("n"))
    has_earlier_match = coalesce("owner", "doc_id") < col("doc_id")
    is_duplicate = bool_and(has_earlier_match).over(Window.partitionBy("doc_id"))
    duplicates = (
        digests.join(originals, "digest", "left")
        .withColumn("is_copy", is_duplicate)
        .where("is_copy")
    )
    return duplicates.select(*_ROW_KEYS, lit(0), col("size") - (length - 1)).toDF(
        *_LOCATION_COLUMNS
    )


def _merge_runs(locations: DataFrame, end_padding: int) -> DataFrame:
    """Extend each range of windows by ``end_padding``, then merge them into ``runs`` per row."""
    end = col("start") + col("n_windows") + end_padding
    runs = merge_spans(collect_set(struct("start", end.alias("end"))))
    return locations.groupBy(*_ROW_KEYS).agg(runs.alias("runs"))


def _shared_passages(texts: DataFrame, length: int, n_bytes: int) -> DataFrame:
    """Return the ``start``, ``text`` and ``fragments`` of passages with shared anchors."""
    n_shards = max(n_bytes // _TEXT_BYTES_PER_SHARD, task_count(texts.sparkSession))
    schema = (
        "doc_id array<long>, version array<int>, start array<int>, n_windows array<short>, "
        "anchor array<int>, known array<boolean>, shard long"
    )
    shared_locations = (
        texts.mapInArrow(
            partial(_shard_anchors, length=length, n_shards=n_shards), schema
        )
        .groupBy("shard")
        .applyInArrow(_filter_shared_anchors, _LOCATION_SCHEMA)
    )
    runs = texts.join(
        materialize_step(_merge_runs(shared_locations, 0)), list(_ROW_KEYS)
    ).select("*", inline("runs"))
    passage = substring(
        "text", col("start") + 1, col("end") - col("start") + (length - 1)
    )

    def list_fragments(passages: pa.Array) -> list[pa.Array]:
        row_idx, *fields, anchors = _find_fragments(passages, length)
        fragments = pa.StructArray.from_arrays(
            [*fields, anchors.astype(np.int32)], type=_FRAGMENT_TYPE
        )
        return [
            batches.to_list_array(
                fragments, row_idx.searchsorted(np.arange(len(passages) + 1))
            )
        ]

    passages = runs.select(*_ROW_KEYS, "start", passage.alias("text")).distinct()
    output_fields = {"fragments": pa.list_(_FRAGMENT_TYPE)}
    return map_chunks(passages, ["text"], list_fragments, output_fields, _CHUNK_BYTES)


def _shard_anchors(
    rows: Iterator[pa.RecordBatch], length: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's fragment locations and anchors into one row per shard.

    Once an anchor appears in two documents of a chunk, its remaining fragments are flagged as
    ``known`` to be shared and salted across shards, so frequent anchors do not cause skew. Anchors
    are truncated to 32 bits within a shard, since a collision only adds a fragment to the sort.
    """
    for chunk in batches.chunk_batches(rows, _TEXT_BYTES_PER_SHARD):
        subchunks = batches.chunk_batches([chunk], _CHUNK_BYTES)
        fragments = pa.concat_batches(
            [_locate_fragments(subchunk, length) for subchunk in subchunks]
        )
        ids = fragments["doc_id"].to_numpy()
        anchors = fragments["anchor"].to_numpy()
        codes, second_doc_rows = _find_second_doc_rows(fragments["anchor"], ids)
        known_shared = np.arange(len(ids)) > second_doc_rows[codes]
        shard_hashes = batches.mix64(
            (anchors + known_shared * np.arange(len(ids))).view(np.uint64)
        )
        shards = (shard_hashes % np.uint64(n_shards)).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        bounds = batches.find_run_bounds(shards[order])
        columns = {name: fragments[name].to_numpy() for name in _LOCATION_COLUMNS}
        columns |= {"anchor": anchors.astype(np.int32), "known": known_shared}
        packed = {
            name: batches.to_list_array(values[order], bounds)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            packed | {"shard": shards[order[bounds[:-1]]].astype(np.int64)}
        )


def _locate_fragments(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    row_idx, *fields = _find_fragments(rows["text"], length)
    return pa.record_batch(
        [*rows.select(_ROW_KEYS).take(row_idx).columns, *fields],
        [*_LOCATION_COLUMNS, "anchor"],
    )


def _find_fragments(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Return each fragment's row index, offset within its text, window count and anchor."""
    data, offsets = batches.flatten_bytes(texts)
    anchors = _window_anchors(data, length)
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[::_FRAGMENT_WINDOWS] = is_boundary[offsets[:-1]] = is_boundary[
        offsets[1:] - length + 1
    ] = True
    bounds = np.flatnonzero(is_boundary)
    row_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds[:-1], offsets))
    )
    within_text = bounds[:-1] + length <= offsets[row_idx + 1]
    row_idx = row_idx[within_text]
    starts = bounds[:-1][within_text]
    sizes = np.diff(bounds)[within_text].astype(np.int16)
    return (
        row_idx,
        (starts - offsets[row_idx]).astype(np.int32),
        sizes,
        anchors[starts].view(np.int64),
    )


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute each window's anchor by doubling the hashed span, then the sliding-minimum span."""
    anchor_length = (length + 1) // 2
    span = min(anchor_length, 8)
    hashes = batches.sliding_uint64(data)[: len(data) - span + 1] << np.uint64(
        64 - 8 * span
    )
    while span < anchor_length:
        step = min(span, anchor_length - span)
        hashes = batches.mix64(hashes[:-step]) + hashes[step:]
        span = span + step
    hashes = batches.mix64(hashes)
    while span < length:
        step = min(span - anchor_length + 1, length - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _find_second_doc_rows(
    anchors: pa.Array, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the anchors and find the first row where each occurs in a second document.

    Anchors that occur in only one document get the sentinel row index ``len(ids)``.
    """
    encoded = anchors.dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_rows, second_doc_rows = np.full((2, len(encoded.dictionary)), len(ids))
    np.minimum.at(first_rows, codes, np.arange(len(ids)))
    other_doc_rows = np.flatnonzero(ids != ids[first_rows[codes]])
    np.minimum.at(second_doc_rows, codes[other_doc_rows], other_doc_rows)
    return codes, second_doc_rows


def _filter_shared_anchors(shard: pa.Table) -> pa.Table:
    col_names = (*_LOCATION_COLUMNS, "anchor", "known")
    columns = {name: shard[name].combine_chunks().flatten() for name in col_names}
    known_shared = columns.pop("known").to_numpy(zero_copy_only=False)
    codes, second_doc_rows = _find_second_doc_rows(
        columns.pop("anchor"), columns["doc_id"].to_numpy()
    )
    return pa.table(columns).filter(
        known_shared | (second_doc_rows[codes] < len(codes))
    )


def _sort_buckets(fragments: DataFrame, length: int) -> DataFrame:
    """Return the runs of duplicate windows in each bucket, with null ``text``.

    A group with a non-null ``part`` is only one partition of a skewed bucket, so it also returns
    each unresolved window with its ``text`` for comparison across partitions.
    """

    def sort_group(key: tuple, rows: pa.Table) -> pa.Table:
        return _sort_bucket(
            rows.combine_chunks().to_batches()[0], length, key[1].is_valid
        )

    projected = fragments.select(*_LOCATION_COLUMNS, "text", "bucket", "part")
    return projected.groupBy("bucket", "part").applyInArrow(
        sort_group, f"{_LOCATION_SCHEMA}, text binary"
    )


def _sort_bucket(fragments: pa.RecordBatch, length: int, is_partial: bool) -> pa.Table:
    ids = fragments["doc_id"].to_numpy()
    encoded = fragments["text"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), batches.flatten_bytes(
        encoded.dictionary
    )
    fragment_min_ids = np.full(len(offsets) - 1, ids.max())
    np.minimum.at(fragment_min_ids, codes, ids)

    distinct_idx, window_offsets = batches.expand_indices(
        np.diff(offsets) - (length - 1)
    )
    suffixes, run_bounds = sort_suffixes(
        data, offsets[distinct_idx] + window_offsets, length
    )
    window_min_ids = np.repeat(fragment_min_ids, np.diff(offsets))
    window_min_ids[suffixes] = np.repeat(
        np.minimum.reduceat(window_min_ids[suffixes], run_bounds[:-1]),
        np.diff(run_bounds),
    )

    row_idx, window_offsets = batches.expand_indices(fragments["n_windows"].to_numpy())
    positions = offsets[codes][row_idx] + window_offsets
    is_duplicate = window_min_ids[positions] < ids[row_idx]

    def build_output(
        window_idx: np.ndarray, n_windows: np.ndarray, text: pa.Array
    ) -> pa.Table:
        rows = fragments.select([*_ROW_KEYS, "start"]).take(row_idx[window_idx])
        starts = rows["start"].to_numpy() + window_offsets[window_idx]
        columns = [
            *rows.columns[:-1],
            starts.astype(np.int32),
            n_windows.astype(np.int16),
        ]
        return pa.table(
            [*columns, text.cast(pa.binary())], [*_LOCATION_COLUMNS, "text"]
        )

    bounds = batches.find_run_bounds(2 * row_idx + is_duplicate)
    is_duplicate_run = is_duplicate[bounds[:-1]]
    duplicate_runs = build_output(
        bounds[:-1][is_duplicate_run],
        np.diff(bounds)[is_duplicate_run],
        pa.nulls(is_duplicate_run.sum()),
    )
    if not is_partial:
        return duplicate_runs
    unresolved = np.flatnonzero(~is_duplicate)
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[
        positions[unresolved]
    ]
    text = batches.to_binary_array(
        windows.ravel(), np.arange(len(unresolved) + 1) * length
    )
    return pa.concat_tables(
        [duplicate_runs, build_output(unresolved, np.ones(len(unresolved)), text)]
    )
