"""Partition shingle sets into small tiles so that any two similar sets share a tile.

This is prefix filtering: under a global ordering with frequent shingles last, similar sets must
overlap within their prefixes. Each shared shingle has an *anchor*, the first document containing
it. A tile holds the sets for one anchor and one size *band*, from one power of two to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from wordprior.llm import batches
from wordprior.llm.shingles import (
    Signatures,
    to_arrow_lists,
    build_shingle_sets,
    signature,
)
from wordprior.llm.steps import materialize_step, map_groups
from wordprior.runtime import broadcast_budget

TILE_KEYS = ["anchor", "band"]

_SETS_PER_BLOCK = 2048
_SIGNATURES_PER_SET = 8
_COUNTING_BYTES = 8 << 20
_MIN_RECURRENCE = 3
_BROADCAST_BYTES_PER_SHINGLE = 64


def sketch_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute ``n_shingles``, ``digest``, ``signature`` and the prefix of each shingle set.

    The prefix length is one more than the number of shingles that a similar set may be missing. It
    consists of ``rare`` shingles and, if there are too few, the ``anchors`` of frequent ones.
    """
    frequent_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, width).to_pandas().set_index("shingle")
    )

    def sketch_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, anchors = (
            frequent_shingles.value[name].to_numpy() for name in ("level", "anchor")
        )
        for chunk in batches.chunk_batches(rows):
            sets = list(build_shingle_sets(chunk["text"], width))
            sizes = np.array([len(shingles) for shingles in sets])
            frequent_indices = frequent_shingles.value.index.get_indexer(
                np.concatenate(sets)
            )
            rare_prefixes, prefix_anchors = [], []
            for shingles, indices in zip(
                sets, np.split(frequent_indices, np.cumsum(sizes))
            ):
                prefix_len = len(shingles) * (100 - percent) // 100 + 1
                rare_prefixes.append(shingles[indices < 0][:prefix_len])
                indices = indices[indices >= 0]
                rarest = np.argsort(levels[indices], kind="stable")[
                    : prefix_len - len(rare_prefixes[-1])
                ]
                prefix_anchors.append(anchors[indices[rarest]])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(map(_digest, sets), pa.binary()),
                    "signature": to_arrow_lists(list(map(signature, sets))),
                    "rare": to_arrow_lists(rare_prefixes),
                    "anchors": to_arrow_lists(prefix_anchors),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, n_shingles long, digest binary, "
        "signature array<long>, rare array<long>, anchors array<long>",
    )


def build_tile_members(
    sketches: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Materialize the tile memberships of distinct sets, with each tile's ``n_members`` and ``lead``.

    A set is assigned to every band that could contain a smaller match. It is a ``host`` in its own
    band if enough shingles remain from the first shared one to match a set of equal size. Every
    similar pair has a tile in which its smaller set is a host. The lead is the host with the fewest
    unshared shingles.

    Many sets become candidates only because they share a passage, so tiles are first split into
    connected components by signature, unless the signatures themselves are too many for one task.
    """
    size = col("n_shingles")
    size_band = floor(log2(size))
    min_band = floor(log2(ceil(size * percent / 100)))
    passes_position_filter = (size - col("at")) * (100 + percent) >= 2 * percent * size
    members = _with_tile_stats(
        materialize_step(_candidate_anchors(sketches))
        .withColumn("band", explode(sequence(min_band, size_band)))
        .withColumn("host", (col("band") == size_band) & passes_position_filter)
    )

    fits_in_task = col("n_members") <= signature_capacity(block_shingles)
    signatures = sketches.select("doc_id", "n_shingles", "signature").distinct()
    components = map_groups(
        members.where(fits_in_task)
        .drop("n_members", "lead")
        .join(signatures, ["doc_id", "n_shingles"]),
        TILE_KEYS,
        "n_shingles",
        "signature",
        partial(_split_tiles, percent=percent),
        "doc_id long, band long, at int, host boolean, anchor long",
    )
    regrouped = components.union(
        members.where(~fits_in_task).select(components.columns)
    ).groupBy("doc_id", *TILE_KEYS)
    deduplicated = regrouped.agg(F.min("at").alias("at"), bool_or("host").alias("host"))
    return _with_tile_stats(materialize_step(deduplicated))


def block_capacity(block_shingles: int) -> Column:
    """Return how many sets in the row's band total roughly ``block_shingles`` shingles."""
    capacity = floor(block_shingles / F.pow(lit(2), col("band") + 1))
    return least(greatest(capacity, lit(2)), lit(_SETS_PER_BLOCK))


def signature_capacity(block_shingles: int) -> Column:
    """Return how many signatures in the row's band use about as much memory as a block of sets."""
    return block_capacity(_SIGNATURES_PER_SET * block_shingles)


def _find_frequent_shingles(texts: DataFrame, width: int) -> pa.Table:
    """Return the most frequent shingles and their anchors, up to the broadcast budget.

    These only affect the ordering within each set; any ordering yields the same similar pairs.
    """
    recurring = materialize_step(
        texts.where("doc_id IS NOT NULL")
        .mapInArrow(
            partial(_count_recurring_shingles, width=width),
            "shingle long, n long, anchor long",
        )
        .groupBy("shingle")
        .agg(
            floor(8 * log2(F.sum("n"))).alias("level"), F.min("anchor").alias("anchor")
        )
    )
    capacity = broadcast_budget(texts.sparkSession) // _BROADCAST_BYTES_PER_SHINGLE
    min_level = None
    for level, n_shingles in sorted(
        recurring.groupBy("level").count().collect(), reverse=True
    ):
        if (capacity := capacity - n_shingles) >= 0:
            min_level = level
    return recurring.where(col("level") >= lit(min_level)).toArrow()


def _count_recurring_shingles(
    rows: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count the shingles that occur in several distinct sets within each input chunk."""
    for chunk in batches.chunk_batches(rows, _COUNTING_BYTES):
        sets = zip(chunk["doc_id"].to_numpy(), build_shingle_sets(chunk["text"], width))
        ids, distinct_sets = zip(
            *{
                _digest(shingles): (doc_id, shingles) for doc_id, shingles in sets
            }.values()
        )
        hashes = np.concatenate(distinct_sets)
        sorted_hashes = np.sort(hashes)
        lag = _MIN_RECURRENCE - 1
        is_recurring = pd.Index(hashes).isin(
            sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
        )
        shingle_doc_ids = np.repeat(ids, [len(shingles) for shingles in distinct_sets])
        occurrences = pa.table(
            {"shingle": hashes[is_recurring], "doc_id": shingle_doc_ids[is_recurring]}
        )
        counts = occurrences.group_by("shingle", use_threads=False).aggregate(
            [("doc_id", "count"), ("doc_id", "min")]
        )
        yield from counts.rename_columns(["shingle", "n", "anchor"]).to_batches()


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def _candidate_anchors(sketches: DataFrame) -> DataFrame:
    """Return each representative's candidate anchors with their earliest position in its prefix."""
    representatives = sketches.groupBy("digest", "n_shingles", "rare", "anchors").agg(
        F.min("doc_id").alias("doc_id")
    )
    shingle_window = Window.partitionBy("shingle")
    rare_anchors = (
        representatives.select(
            "doc_id", "n_shingles", posexplode("rare").alias("at", "shingle")
        )
        .withColumns(
            {
                "anchor": F.min("doc_id").over(shingle_window),
                "n": count("*").over(shingle_window),
            }
        )
        .where("n > 1")
    )
    frequent_anchors = representatives.select(
        "*", posexplode("anchors").alias("at", "anchor")
    )
    frequent_anchors = frequent_anchors.withColumn("at", col("at") + F.size("rare"))
    return (
        rare_anchors.unionByName(frequent_anchors, allowMissingColumns=True)
        .groupBy("doc_id", "n_shingles", "anchor")
        .agg(F.min("at").alias("at"))
    )


def _with_tile_stats(members: DataFrame) -> DataFrame:
    """Add each tile's size and lead, and drop tiles that cannot contain a similar pair."""
    tile_stats = members.groupBy(*TILE_KEYS).agg(
        count("*").alias("n_members"),
        min_by("doc_id", when(col("host"), struct("at", "doc_id"))).alias("lead"),
    )
    return materialize_step(
        members.join(tile_stats.where("n_members > 1 AND lead IS NOT NULL"), TILE_KEYS)
    )


def _split_tiles(
    sets: pa.RecordBatch, bounds: list[int], percent: int
) -> pa.RecordBatch:
    """Return the sets with a candidate match, anchored at their component's smallest ``doc_id``."""
    words, offsets = batches.flatten_lists(sets["signature"])
    ids, sizes, is_host = (
        np.asarray(sets[name]) for name in ("doc_id", "n_shingles", "host")
    )
    all_anchors = ids.copy()
    has_candidate = np.zeros(len(ids), bool)
    for start, end in pairwise(bounds):
        signatures = Signatures(words, offsets[start : end + 1], sizes[start:end])
        anchors = all_anchors[start:end]
        for host in np.flatnonzero(is_host[start : end - 1]):
            others = host + np.flatnonzero(anchors[host:] != anchors[host])
            if len(others) and len(
                candidates := signatures.may_link(host, others, percent)
            ):
                merged_anchors = anchors[np.append(candidates, host)]
                in_component = np.isin(anchors, merged_anchors)
                anchors[in_component], has_candidate[start:end][in_component] = (
                    merged_anchors.min(),
                    True,
                )
    passthrough_columns = {
        name: sets[name] for name in ("doc_id", "band", "at", "host")
    }
    return pa.record_batch(passthrough_columns | {"anchor": all_anchors}).filter(
        has_candidate
    )
