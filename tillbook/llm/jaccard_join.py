"""Join documents on the Jaccard similarity of their word shingles, pruning candidates by Bayesian inference.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012):

1. Deduplicate documents with identical words, using the smallest id as the representative.
2. Documents that match in a MinHash band share a bucket and become candidates. Each bucket is identified by its
   smallest id, its *leader*. Buckets are grouped by leader, so a document is shuffled per group instead of per bucket.
3. Split each group into blocks of bounded size. Each pair of blocks is a *tile*, processed by a single task.
   The task compares MinHash values incrementally, prunes a pair once its posterior probability of reaching the
   threshold is below the tolerance, and verifies the remaining pairs against their shingles.
4. Each tile emits link counts and a spanning forest instead of its pairs. The connected components of the combined
   forests are the duplicate clusters.

Every link is verified, so there are no false positives. With the defaults, the false negative probability is about
1e-5 for a pair at the threshold and below 1e-8 at a similarity of 0.85.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import minhash
from tillbook.llm.arrays import (
    lengths_to_offsets,
    distinct,
    mix64,
    segment_ids,
    run_starts,
)
from tillbook.llm.documents import select_id_and_text, split_batches, without
from tillbook.llm.groups import with_group_aggregates
from tillbook.llm.staging import stage
from tillbook.llm.words import get_utf8_buffer
from tillbook.operators.components import connected_components
from tillbook.operators.frames import broadcast_if_small

# Approximate maximum number of documents per block, regardless of their length.
_BLOCK_DOCUMENTS = 512


def _compute_sketches(
    texts: DataFrame, shingle_size: int, bands: int, band_size: int
) -> DataFrame:
    """Compute a 128-bit shingle digest, LSH ``buckets`` and MinHash ``values`` (truncated to one byte) per id.

    Truncation causes collisions, but these can only retain pairs that would otherwise be pruned.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, counts = minhash.shingles(batch["text"], shingle_size)
            starts = lengths_to_offsets(counts)[:-1]
            signatures = minhash.compute_signatures(hashes, counts, bands * band_size)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name] for name in ("doc_id", "text_hash", "n_bytes")
                    },
                    "digest": np.add.reduceat(hashes, starts).view(np.int64),
                    "check": np.add.reduceat(mix64(hashes), starts).view(np.int64),
                    "buckets": list(
                        signatures.reshape(-1, bands, band_size)
                        .sum(axis=2)
                        .view(np.int64)
                    ),
                    "values": [row.tobytes() for row in signatures.astype(np.uint8)],
                }
            )

    schema = "doc_id long, text_hash long, n_bytes int, digest long, check long, buckets array<long>, values binary"
    sketches = texts.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
        sketch_batches, schema
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), "text_hash").alias("sketch"))
        .select("sketch.*")
    )


def _assign_tiles(representatives: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per candidate document and tile, keyed by ``leader`` and the ``low`` and ``high`` block ids."""
    banded = representatives.select(
        "doc_id", F.posexplode("buckets").alias("band", "bucket")
    )
    collisions = with_group_aggregates(
        banded, ["bucket"], {"leader": (F.min, "doc_id")}, ["doc_id"]
    ).filter("group_size > 1")
    memberships = collisions.groupBy("doc_id").agg(
        F.collect_list(F.struct("band", "leader")).alias("memberships")
    )
    candidates = stage(representatives.drop("buckets").join(memberships, "doc_id"))

    members = candidates.withColumn(
        "leader", F.explode(F.array_distinct("memberships.leader"))
    )
    weight = F.greatest(
        F.col("n_bytes") / block_bytes, F.lit(1 / _BLOCK_DOCUMENTS)
    ).cast("decimal(20,9)")
    leader_groups = with_group_aggregates(
        members, ["leader"], {"weight": (F.sum, weight)}, ["doc_id"]
    )
    n_blocks = F.least(F.ceil("weight").cast("long"), F.col("group_size"))
    blocked = leader_groups.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
    return blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        *members.columns,
        "block",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high")
    )


def _tile_candidate_pairs(
    tile: pa.Table, leader: int, low: int, high: int, bands: int
) -> np.ndarray:
    """Return the row pairs assigned to this tile: those whose first shared bucket belongs to its leader."""
    memberships = tile["memberships"].combine_chunks()
    row_idx = segment_ids(memberships.value_lengths().to_numpy())
    band_ids, leaders = (field.to_numpy() for field in memberships.flatten().flatten())
    unique_leaders = distinct(leaders)
    # Reindex buckets from 0. A row with no shared bucket in a band gets a unique negative sentinel.
    buckets = np.tile(-1 - np.arange(len(tile), dtype=np.int32), (bands, 1))
    buckets[band_ids, row_idx] = np.searchsorted(unique_leaders, leaders)
    in_leader_bucket = buckets == np.searchsorted(unique_leaders, leader)

    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    unassigned = (
        left[:, None] < right if low == high else np.ones((len(left), len(right)), bool)
    )
    owned = np.zeros_like(unassigned)
    for band in distinct(band_ids):
        matched = unassigned & (buckets[band, left, None] == buckets[band, right])
        owned |= matched & in_leader_bucket[band, right]
        unassigned ^= matched
    left_idx, right_idx = np.nonzero(owned)
    return np.column_stack([left[left_idx], right[right_idx]])


def _find_component_roots(n_rows: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def _verify_candidates(
    tiles: DataFrame,
    threshold: float,
    shingle_size: int,
    bands: int,
    min_matches: Sequence[int],
) -> DataFrame:
    """Verify candidate pairs and return ``root`` and ``n_links`` per tile and linked document.

    ``n_links`` counts the document's matches in the tile, including their exact duplicates.
    """

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        tile = tile.take(run_starts(tile["doc_id"].to_numpy()))
        signatures = get_utf8_buffer(tile["values"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        pairs = minhash.prune_candidates(
            signatures,
            _tile_candidate_pairs(tile, *[field.as_py() for field in key], bands),
            min_matches,
        )
        if len(pairs):
            candidate_rows = distinct(pairs.ravel())
            hashes, counts = minhash.shingles(
                tile["text"].combine_chunks().take(candidate_rows), shingle_size
            )
            pairs = pairs[
                minhash.jaccard(hashes, counts, np.searchsorted(candidate_rows, pairs))
                >= threshold
            ]

        ids = tile["doc_id"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        np.add.at(
            n_links, pairs.ravel(), tile["n_copies"].to_numpy()[pairs[:, ::-1].ravel()]
        )
        return pa.table(
            {
                "doc_id": ids,
                "root": ids[_find_component_roots(len(tile), pairs)],
                "n_links": n_links,
            }
        ).filter(n_links > 0)

    return tiles.groupBy("leader", "low", "high").applyInArrow(
        verify_tile, "doc_id long, root long, n_links long"
    )


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    tolerance: float = 1e-6,
    bands: int = 32,
    band_size: int = 5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Cluster near-duplicates and return one row per ``doc_id`` with ``class_id``, ``n_links`` and ``copy_of``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold`` (inclusive).
    ``n_links`` counts a document's matches, including exact duplicates. ``class_id`` is the smallest id in its
    connected component and ``copy_of`` is the smallest id among its exact duplicates. Either may be the document's
    own id. Lower thresholds require more or smaller bands.

    Matching ignores case and punctuation, and texts are never truncated. A text shorter than one shingle matches only
    texts with identical words, so null, empty and wordless texts are duplicates of each other. Rows with a null id
    are excluded. Rows that share an id are treated as one document, using the text with the smallest hash. Other
    columns are ignored. Empty input produces an empty result.
    """
    texts = (
        select_id_and_text(documents)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("text_hash", F.xxhash64("text"))
    )
    sketches = stage(_compute_sketches(texts, shingle_size, bands, band_size))
    digests = sketches.select("doc_id", "digest", "check")
    copies = with_group_aggregates(
        digests, ["digest", "check"], {"copy_of": (F.min, "doc_id")}, ["doc_id"]
    )
    copies = stage(
        copies.select("doc_id", "copy_of", F.col("group_size").alias("n_copies"))
    )

    representatives = sketches.join(copies.filter("doc_id = copy_of"), "doc_id").drop(
        "digest", "check", "copy_of"
    )
    tiles = _assign_tiles(representatives, block_bytes)
    candidate_ids = broadcast_if_small(tiles.select("doc_id").distinct())
    tiles_with_text = texts.join(candidate_ids, "doc_id", "left_semi").join(
        tiles, ["doc_id", "text_hash"]
    )
    min_matches = minhash.min_match_counts(bands * band_size, threshold, tolerance)
    linked = stage(
        _verify_candidates(tiles_with_text, threshold, shingle_size, bands, min_matches)
    )

    clusters = connected_components(linked.select("doc_id", "root").distinct()).toDF(
        "copy_of", "class_id"
    )
    link_counts = linked.groupBy(F.col("doc_id").alias("copy_of")).agg(
        F.sum("n_links").alias("n_links")
    )
    # Propagate each representative's results via a union, since a join would be skewed if it has many duplicates.
    combined = copies.unionByName(clusters, allowMissingColumns=True).unionByName(
        link_counts, allowMissingColumns=True
    )
    aggregates = {"found_class": (F.min, "class_id"), "found_links": (F.sum, "n_links")}
    return (
        with_group_aggregates(combined, ["copy_of"], aggregates, ["doc_id"])
        .filter(F.col("doc_id").isNotNull())
        .select(
            "doc_id",
            F.coalesce("found_class", "copy_of").alias("class_id"),
            (F.zeroifnull("found_links") + F.col("n_copies") - 1).alias("n_links"),
            "copy_of",
        )
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, preserving all columns. Rows with a null id are also kept."""
    return without(
        documents, jaccard_join(documents, **options).filter("doc_id != class_id")
    )
