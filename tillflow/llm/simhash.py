"""Near-duplicate detection by SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments and indexed in one hash table per segment. Fingerprints
within the distance threshold must be within a smaller radius in at least one segment, so it is
enough to probe a small Hamming ball around each segment's value and verify the full distance of
the candidates.

Identical fingerprints are indexed once. Skewed buckets (the `cell` column) are split into tiles
across tasks, and each task emits a spanning forest of its verified edges instead of every edge.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillflow.llm import arrays
from tillflow.llm.frames import (
    batch_udf,
    document_key,
    map_batches,
    store,
    nest_columns,
    unnest_columns,
)
from tillflow.operators.graphs import connected_components
from tillflow.operators.skew import salted_join

HASH_SEED = 42
# Buckets with more fingerprints than this are split across tasks.
TILE_SIDE = 2_048
_PAIRS_PER_CHUNK = 2**20
# Approximate cost of shuffling one probe, measured in Hamming distance checks.
_PROBE_COST = 100
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    text_bytes = arrays.spaced_bytes(words)
    word_starts = arrays.lengths_to_offsets(arrays.byte_lengths(words) + 1)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    doc_idx = arrays.parent_indices(n_shingles)
    starts = arrays.ranges(offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, offsets[1:][doc_idx])
    spans = zip(word_starts[starts].tolist(), (word_starts[ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(text_bytes[a:b], HASH_SEED) for a, b in spans], "<u8"
    )

    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


class Segment(NamedTuple):
    """A `width`-bit fingerprint slice starting at bit `shift`, with a Hamming search `radius`."""

    shift: int
    width: int
    radius: int

    def cell(self) -> Column:
        """Return the fingerprint's bucket key. The high bits identify the segment."""
        value = shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            2**self.width - 1
        )
        return value + (self.shift << 32)

    def ball(self) -> list[int]:
        """Return the Hamming ball as XOR masks with at most `radius` bits set."""
        sizes = range(self.radius + 1)
        flips = (
            bits
            for size in sizes
            for bits in itertools.combinations(range(self.width), size)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]


def build_segments(count: int, max_distance: int) -> list[Segment]:
    """Build segments so that any pair within `max_distance` is within some segment's radius."""
    offsets = [64 * i // count for i in range(count + 1)]
    radii = [(max_distance + 1 + i) // count - 1 for i in range(count)]
    return [
        Segment(a, b - a, r) for a, b, r in zip(offsets, offsets[1:], radii) if r >= 0
    ]


def _choose_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose two or three segments by estimated cost.

    Two segments need more probes but yield fewer false positives. Both find the same pairs.
    """

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            len(s.ball()) * (_PROBE_COST + n_fingerprints / 2**s.width)
            for s in segments
        )

    return min(
        (build_segments(count, max_distance) for count in (2, 3)), key=estimate_cost
    )


def _probes(entries: DataFrame, segments: list[Segment]) -> DataFrame:
    """Explode each entry into one probe per `cell` in the Hamming ball around its `home` bucket.

    Only equal or higher buckets are probed, so each pair of buckets is compared once.
    """
    masks = from_json(lit(str([s.ball() for s in segments])), "array<array<bigint>>")
    exploded = entries.withColumn("flip", explode(masks[col("segment")]))
    probes = exploded.withColumn("cell", col("home").bitwiseXOR(col("flip")))
    return probes.where(col("cell") >= col("home"))


def _build_tiles(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    """Assign index entries and probes to tiles so each pair in a bucket shares exactly one tile."""
    buckets = posexplode(array(*(segment.cell() for segment in segments)))
    entries = fingerprints.select("fingerprint", buckets.alias("segment", "home"))
    splits = entries.groupBy("segment", "home").agg(
        ceil(F.count("*") / TILE_SIDE).alias("cuts")
    )
    grids = (
        _probes(splits.where(col("cuts") > 1), segments)
        .groupBy("cell")
        .agg(
            F.max(when(col("flip") == 0, col("cuts"))).alias("entry_cuts"),
            F.sum("cuts").alias("probe_cuts"),
        )
    )
    indexed = entries.select(
        "fingerprint", col("home").alias("cell"), lit(False).alias("asks")
    )
    probes = _probes(entries, segments).select(
        "fingerprint", "cell", lit(True).alias("asks")
    )
    combined = indexed.union(probes).join(store(grids).rows, "cell", "left").fillna(1)

    is_probe = col("asks")
    entry_splits = col("entry_cuts")
    probe_splits = col("probe_cuts")
    salt = pmod(
        xxhash64("fingerprint"), when(is_probe, probe_splits).otherwise(entry_splits)
    )
    replicas = sequence(
        lit(0), when(is_probe, entry_splits).otherwise(probe_splits) - 1
    )
    replica = col("other")
    tile_idx = when(is_probe, replica * probe_splits + salt).otherwise(
        salt * probe_splits + replica
    )
    replicated = combined.withColumn("other", explode(replicas))
    return replicated.select(
        xxhash64("cell", tile_idx).alias("tile"), "fingerprint", "asks"
    )


def spanning_forest(links: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, edges = np.unique(links, return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _find_edges_in_tiles(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the probe-entry matches. The batch must be sorted by tile."""
    tile, fingerprint, is_probe = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    entries = fingerprint[~is_probe]
    probes = fingerprint[is_probe]
    starts = np.searchsorted(tile[~is_probe], tile[is_probe], "left")
    n_candidates = np.searchsorted(tile[~is_probe], tile[is_probe], "right") - starts
    forest = np.empty((2, 0), np.int64)
    for chunk in arrays.slices_by_size(n_candidates, _PAIRS_PER_CHUNK):
        src = np.repeat(probes[chunk], n_candidates[chunk])
        dst = entries[arrays.ranges(starts[chunk], n_candidates[chunk])]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        forest = spanning_forest(np.hstack([forest, [src[is_match], dst[is_match]]]))
    return pa.record_batch({"one": forest[0], "other": forest[1]})


def find_near_duplicate_edges(
    fingerprints: DataFrame, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance`.

    The input must contain distinct `fingerprint` values.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            tile = rows["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile, tile[-1]))
            yield _find_edges_in_tiles(rows[:last_tile_start], max_distance)
            pending = [rows[last_tile_start:]]
        for rows in pending:
            yield _find_edges_in_tiles(rows, max_distance)

    tiles = (
        _build_tiles(fingerprints, segments)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(tiles, verify_candidates, "one long, other long")


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and a cluster assignment for each distinct fingerprint.

    Each assignment has the lowest-id row (`first`), row count (`copies`) and cluster `root`.
    """
    simhash = partial(compute_fingerprints, shingle_words=shingle_words)
    fingerprint = batch_udf(docs.sparkSession, simhash, "long")("text").alias(
        "fingerprint"
    )
    fingerprints = store(
        docs.select("doc_id", document_key().alias("key"), fingerprint)
    ).rows
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    aggs = F.min(sort_key).alias("first"), F.count("*").alias("copies")
    distinct = store(fingerprints.groupBy("fingerprint").agg(*aggs), n=F.count("*"))
    segments = _choose_segments(distinct.measures["n"], max_distance)
    roots = connected_components(
        find_near_duplicate_edges(distinct.rows, segments, max_distance)
    )
    clustered = distinct.rows.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return fingerprints, clustered.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its group's lowest id).

    Fingerprints are connected if they differ in at most `max_distance` bits. A text shorter than a
    shingle counts as one shingle. Null and blank texts have fingerprint zero, which is matched like
    any other. Duplicate rows are preserved, null ids are skipped when choosing the lowest id, and
    other columns are ignored.
    """
    fingerprints, clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    aggs = F.min("first.doc_id").alias("component_id"), F.count("*").alias("members")
    groups = store(clustered.groupBy("root").agg(*aggs)).rows
    labels = salted_join(clustered.drop("first"), groups, ["root"], "members")
    labels = store(labels.select("fingerprint", "copies", "component_id")).rows
    labelled = salted_join(fingerprints.drop("key"), labels, ["fingerprint"], "copies")
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id row, with all columns, of each group from `find_near_duplicate_groups`."""
    _, clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance)
    canonical = clustered.groupBy("root").agg(F.min("first").alias("first"))
    # A single non-null join key lets the join and deduplication share one shuffle of the texts.
    rows = nest_columns(docs, identity=concat_ws(":", document_key(), "doc_id"))
    canonical_keys = canonical.select(
        concat_ws(":", "first.key", "first.doc_id").alias("identity")
    )
    return unnest_columns(
        rows.join(canonical_keys, "identity").dropDuplicates(["identity"])
    )
