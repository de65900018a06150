"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one *representative*.
2. Candidate representatives are grouped into size-banded tiles; see
   `wordprior.llm.tiles`.
3. Large tiles are split into blocks. A *cell* compares two blocks, or one block with itself, by
   prefiltering on bitmap signatures and then intersecting the sorted arrays.

No step introduces false negatives. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from wordprior.llm import batches
from wordprior.llm.bloom import look_up
from wordprior.llm.columns import unique_column_name
from wordprior.llm.shingles import (
    Signatures,
    to_arrow_lists,
    is_similar,
    intersection_size,
    build_shingle_sets,
    signature,
)
from wordprior.llm.steps import materialize_step, map_groups
from wordprior.llm.tiles import (
    TILE_KEYS,
    block_capacity,
    signature_capacity,
    sketch_texts,
    build_tile_members,
)
from wordprior.operators.components import connected_components
from wordprior.operators.id_sets import IdSet
from wordprior.runtime import materialize

SHINGLE_WIDTH = 5
THRESHOLD_PERCENT = 80
BLOCK_SHINGLES = 1 << 18

_CELL_KEYS = [*TILE_KEYS, "one", "two"]
_EDGE_TYPE = pa.struct({"low": pa.int64(), "high": pa.int64(), "jaccard": pa.float64()})


class JaccardJoin:
    """Match documents that share at least ``percent`` of their ``width``-word shingles.

    Texts are split on ASCII whitespace, with A to Z lowercased and no truncation. A text shorter
    than ``width`` words is one shingle. Rows with a null id, null text or no words never match.
    Rows with the same id are treated as one document with the union of their edges.
    ``block_shingles`` limits how much a task compares at a time and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WIDTH,
        percent: int = THRESHOLD_PERCENT,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )
        self._percent = percent
        self._capacity = block_capacity(block_shingles)
        self._signature_capacity = signature_capacity(block_shingles)
        texts = docs.select(col("doc_id").cast("long"), "text")
        self._sketches = materialize(sketch_texts(texts, width, percent))
        valid_sketches = self._sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("low")
        )
        self._copies = valid_sketches.join(representatives, "digest").where(
            "low < doc_id"
        )
        self._members = build_tile_members(valid_sketches, percent, block_shingles)
        self._sets = materialize_step(_build_member_sets(texts, self._members, width))

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` with the same shingle set as a smaller id to its ``representative``."""
        return self._copies.select(
            "doc_id", col("low").alias("representative")
        ).distinct()

    def pairs(self) -> DataFrame:
        """Return matching pairs of representatives as ids ``low`` < ``high`` with their ``jaccard``."""
        members = self._members.withColumns(
            {"label": col("doc_id"), "settled": lit(False)}
        )
        edges = self._compare(
            _assign_block_pairs(members, self._capacity), all_pairs=True
        )
        return edges.groupBy("low", "high").agg(F.max("jaccard").alias("jaccard"))

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and the smallest id in its component.

        Already connected sets are not compared. Each block is first compared with itself and with
        its tile's most typical set, which connects most of a large near-duplicate cluster in linear
        time. Only the remaining sets are then compared with all other blocks: by signature first,
        and in full only if they pass that prefilter.
        """
        members = self._members.withColumn("label", col("doc_id"))
        edges = self._compare(self._own_blocks(members), all_pairs=False).select(
            "low", "high"
        )
        duplicate_edges = self._copies.select("low", col("doc_id").alias("high"))
        roots = connected_components(
            materialize_step(edges.unionByName(duplicate_edges))
        )

        large_tiles = self._members.where(col("n_members") > self._capacity)
        if not large_tiles.isEmpty():
            labelled = _label(
                _label(large_tiles, roots, "doc_id", "label"), roots, "lead", "core"
            )
            members = materialize(
                labelled.withColumn("settled", col("label") == col("core"))
            )
            assignments = _assign_block_pairs(self._screen(members), self._capacity)
            edges = materialize_step(self._compare(assignments, all_pairs=False))
            if not edges.isEmpty():
                roots = connected_components(
                    roots.unionByName(edges.select("low", "high"))
                )
        doc_sizes = self._sketches.select("doc_id", "n_shingles")
        return _label(doc_sizes, roots, "doc_id", "component_id")

    def _own_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each set to its block's diagonal cell, replicating a tile's lead to every block."""
        n_blocks = ceil(col("n_members") / self._capacity)
        lead_blocks = when(col("doc_id") == col("lead"), sequence(lit(0), n_blocks - 1))
        blocks = lead_blocks.otherwise(
            array(pmod(xxhash64("doc_id", *TILE_KEYS), n_blocks))
        )
        assignments = members.withColumn("block", explode(blocks))
        return assignments.withColumn("partner", col("block"))

    def _screen(self, members: DataFrame) -> DataFrame:
        """Filter tiles to the sets whose signature may match a set with a different label."""
        signatures = self._sketches.where("n_shingles > 0")[
            "doc_id", "n_shingles", "signature"
        ]
        signatures = IdSet(members).select(signatures).distinct()
        candidates = map_groups(
            _with_cell_keys(
                _assign_block_pairs(members, self._signature_capacity)
            ).join(signatures, "doc_id"),
            _CELL_KEYS,
            "n_shingles",
            "signature",
            partial(_prefilter_cells, percent=self._percent),
            "anchor long, band long, doc_id long",
        )
        filtered = materialize_step(
            members.drop("n_members").join(candidates.distinct(), candidates.columns)
        )
        return filtered.join(
            filtered.groupBy(*TILE_KEYS).agg(count("*").alias("n_members")), TILE_KEYS
        )

    def _compare(self, assignments: DataFrame, all_pairs: bool) -> DataFrame:
        return map_groups(
            _with_cell_keys(assignments)
            .join(self._sets, "doc_id")
            .withColumn("n_shingles", size("shingles")),
            _CELL_KEYS,
            "n_shingles",
            "shingles",
            partial(_compare_cells, percent=self._percent, all_pairs=all_pairs),
            "low long, high long, jaccard double",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each `JaccardJoin` component, with all its columns.

    Ties on id are broken by text, in ascending code point order. Rows with a null id are always
    kept.
    """
    is_root = bool_and(col("doc_id") == col("component_id"))
    keep_flags = (
        JaccardJoin(docs, width, percent)
        .components()
        .groupBy(col("doc_id").alias("key"))
        .agg(is_root.alias("value"), count("*").alias("n"))
        .where("NOT value OR n > 1")
    )
    keep_col = unique_column_name(docs, "stays")
    rank_col = unique_column_name(docs, "turn")
    flagged = look_up(docs, col("doc_id"), keep_flags, keep_col)
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    deduped = (
        flagged.where(col(keep_col))
        .withColumn(rank_col, rank)
        .where(col(rank_col) == 1)
        .drop(rank_col)
    )
    return flagged.where(col(keep_col).isNull()).unionByName(deduped).drop(keep_col)


def _build_member_sets(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Build full shingle sets for documents that belong to a tile; no other text is shuffled."""

    def shingle_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batches.chunk_batches(rows):
            sets = list(build_shingle_sets(chunk["text"], width))
            columns = [
                chunk["doc_id"],
                to_arrow_lists(sets),
                to_arrow_lists(list(map(signature, sets))),
            ]
            yield pa.record_batch(columns, ["doc_id", "shingles", "signature"])

    member_texts = IdSet(members).select(texts).distinct()
    return member_texts.mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>, signature array<long>"
    )


def _assign_block_pairs(members: DataFrame, capacity: Column) -> DataFrame:
    """Assign each set to one cell per partner block, skipping pairs of ``settled`` blocks."""
    id_hash = xxhash64("doc_id")
    is_settled = col("settled")
    open_counts = (
        members.where(~is_settled).groupBy(*TILE_KEYS).agg(count("*").alias("n_open"))
    )
    n_open = ceil(col("n_open") / capacity)
    n_settled = ceil((col("n_members") - col("n_open")) / capacity)
    block = when(is_settled, n_open + pmod(id_hash, n_settled)).otherwise(
        pmod(id_hash, n_open)
    )
    n_partners = when(is_settled, n_open).otherwise(n_open + n_settled)
    assignments = members.join(open_counts, TILE_KEYS).withColumn("block", block)
    return assignments.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))


def _with_cell_keys(assignments: DataFrame) -> DataFrame:
    """Key each row's cell by its block pair, with the lower block first."""
    block_pair = least("block", "partner").alias("one"), greatest(
        "block", "partner"
    ).alias("two")
    return assignments.select(
        *TILE_KEYS, *block_pair, "block", "doc_id", "label", "host"
    )


def _prefilter_cells(
    rows: pa.RecordBatch, bounds: list[int], percent: int
) -> pa.RecordBatch:
    """Return the sets whose signatures indicate a possible match across their cell's two blocks."""
    words, offsets = batches.flatten_lists(rows["signature"])
    is_diagonal = np.equal(rows["one"], rows["two"])
    keep_mask = np.zeros(len(rows), bool)
    columns = [
        np.asarray(rows[name]) for name in ("n_shingles", "block", "label", "host")
    ]
    for start, end in pairwise(bounds):
        sizes, blocks, labels, hosts = (column[start:end] for column in columns)
        signatures = Signatures(words, offsets[start : end + 1], sizes)
        cell_mask = keep_mask[start:end]
        for host in np.flatnonzero(hosts[:-1]):
            in_partner_block = is_diagonal[start] | (blocks[host:] != blocks[host])
            eligible = (
                in_partner_block
                & (labels[host:] != labels[host])
                & ~(cell_mask[host:] & cell_mask[host])
            )
            if len(
                candidates := signatures.may_link(
                    host, host + np.flatnonzero(eligible), percent
                )
            ):
                cell_mask[host] = cell_mask[candidates] = True
    return rows.select([*TILE_KEYS, "doc_id"]).filter(keep_mask)


def _compare_cells(
    rows: pa.RecordBatch, bounds: list[int], percent: int, all_pairs: bool
) -> pa.RecordBatch:
    """Return each cell's edges: all if ``all_pairs``, otherwise enough to preserve connectivity."""
    shingles, offsets = batches.flatten_lists(rows["shingles"])
    words, word_offsets = batches.flatten_lists(rows["signature"])
    columns = [np.split(shingles, offsets[1:-1]), np.diff(offsets)]
    columns += [np.asarray(rows[name]) for name in ("block", "label", "host")]
    is_diagonal = np.equal(rows["one"], rows["two"])
    edges = []
    for start, end in pairwise(bounds):
        sets, sizes, blocks, initial_labels, hosts = (
            column[start:end] for column in columns
        )
        signatures, labels = (
            Signatures(words, word_offsets[start : end + 1], sizes),
            initial_labels.copy(),
        )
        for host in np.flatnonzero(hosts[:-1]):
            in_partner_block = is_diagonal[start] | (blocks[host:] != blocks[host])
            eligible = in_partner_block & (labels[host:] != labels[host])
            candidates = signatures.may_link(
                host, host + np.flatnonzero(eligible), percent
            )
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = intersection_size(sets[host], sets[candidate])
                total_size = sizes[host] + sizes[candidate]
                if not is_similar(overlap, total_size, percent):
                    continue
                low, high = sorted((labels[host], labels[candidate]))
                if all_pairs:
                    edges.append((low, high, overlap / (total_size - overlap)))
                else:
                    labels[labels == high] = low
                    candidates = candidates[labels[candidates] != low]
        edges += [
            (low, high, None)
            for low, high in set(zip(labels, initial_labels))
            if low < high
        ]
    return pa.RecordBatch.from_struct_array(pa.array(edges, _EDGE_TYPE))


def _label(
    rows: DataFrame, roots: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add each id's component root as ``output_col``, defaulting to the id if not in ``roots``."""
    root_lookup = roots.select(col("high").alias(id_col), col("low").alias(output_col))
    return rows.join(root_lookup, id_col, "left").withColumn(
        output_col, coalesce(output_col, id_col)
    )
