"""Split MinHash buckets into bounded-size tiles and find the near-duplicate links within each tile.

A bucket is split into blocks, and each pair of blocks forms a tile. Text pairs are never materialized as rows: for
each text, a tile outputs its link count and one representative of its connected component.

``texts`` holds the distinct texts, with ``text_id``, ``digest``, the number of ``shingles``, the ``signature``, and the
minimum id (``copy_of``) and count of their exact ``copies``. Texts that share a non-null ``group`` are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.arrays import chunk_ranges, ragged_indices, rebatch_by_key
from tenantsync.llm.frames import valid_utf8_text
from tenantsync.llm.minhash import (
    Similarity,
    jaccard_matrix,
    label_connected_components,
)
from tenantsync.operators.joins import join_by_key
from tenantsync.runtime import materialize, materialize_lookup

# Approximate block capacity in texts and in shingles, whichever limit is reached first. A tile holds two blocks.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 20
# A bucket with more blocks than this is oversized, so it is worth checking which of its tiles can be skipped.
CROWDED_BLOCKS = 4

_BUCKET = ("band", "bucket")
_PAIRS_AT_ONCE = 1 << 19


def text_digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("digest")


def text_block_fraction() -> Column:
    """Return the fraction of a block's capacity that a text uses."""
    return F.least(
        F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_TEXTS)),
        F.lit(1.0),
    )


def get_bucket_members(texts: DataFrame) -> tuple[DataFrame, bool]:
    """Return the members and number of ``blocks`` of each multi-text bucket, and whether any bucket is oversized."""
    banded = texts.select(
        "text_id",
        text_block_fraction().alias("load"),
        F.posexplode("signature").alias(*_BUCKET),
    )
    bucket_sizes = banded.groupBy(*_BUCKET).agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks")
    )
    shared_buckets = materialize_lookup(
        bucket_sizes.filter("size > 1").drop("size"), "buckets"
    )
    return (
        join_by_key(banded, shared_buckets, _BUCKET, "inner"),
        not shared_buckets.filter(is_oversized_bucket()).isEmpty(),
    )


def is_oversized_bucket() -> Column:
    return F.col("blocks") > CROWDED_BLOCKS


def build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build all tiles for regular buckets, and only diagonal tiles (a block paired with itself) for oversized ones."""
    block_id = _block_among(F.col("blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    return _build_tiles(
        members,
        block_id,
        F.when(is_oversized_bucket(), F.array(block_id)).otherwise(all_blocks),
    )


def build_cross_group_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Build tiles for all pairs in a bucket except those within its largest group, whose blocks are numbered last."""
    grouped_members = materialize(
        members.join(texts.select("text_id", "group"), "text_id"), "grouped-buckets"
    )
    group_stats = grouped_members.groupBy(*_BUCKET, "group").agg(
        F.sum("load").alias("load"), F.count("*").alias("size")
    )
    largest = F.max(
        F.when(F.isnotnull("group"), F.struct("load", "size", "group"))
    ).alias("largest")
    bucket_stats = group_stats.groupBy(*_BUCKET).agg(
        largest, F.sum("load").alias("total"), F.sum("size").alias("size")
    )
    mixed_buckets = bucket_stats.filter(
        "largest.size IS DISTINCT FROM size"
    ).selectExpr(
        *_BUCKET,
        "largest.group AS inner_group",
        "ceil(coalesce(largest.load, 0)) AS inner_blocks",
        "ceil(total - coalesce(largest.load, 0)) AS outer_blocks",
    )
    in_largest = F.col("group") == F.col("inner_group")
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    block_id = F.when(in_largest, n_outer + _block_among(n_inner)).otherwise(
        _block_among(n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), n_outer - 1 + F.when(in_largest, 0).otherwise(n_inner)
    )
    return _build_tiles(
        join_by_key(grouped_members, mixed_buckets, _BUCKET, "inner"),
        block_id,
        paired_blocks,
    )


def links_within(
    tiles: DataFrame, texts: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``text_id``, ``copy_of``, the component ``root`` and the number of ``links`` per tile and linked text."""
    sorted_df = (
        tiles.join(texts, "text_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "text_id")
    )
    schema = "tile long, member int, text_id long, copy_of long, digest binary, copies long, partners binary"
    candidates = materialize(
        sorted_df.mapInArrow(partial(_prune_candidates, similarity), schema),
        "surviving-candidates",
    )
    sorted_df = (
        with_text(candidates, docs)
        .repartition("tile")
        .sortWithinPartitions("tile", "member")
    )
    schema = "text_id long, copy_of long, root long, links long"
    return materialize(
        sorted_df.mapInArrow(partial(_verify_candidates, similarity), schema), "links"
    )


def with_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``text``. Unneeded documents are shuffled only if there are too many ids to broadcast."""
    required_ids = materialize_lookup(df.select("copy_of").distinct(), "wanted-texts")
    matched = docs.select(F.col("doc_id").cast("long").alias("copy_of"), "text").join(
        required_ids, "copy_of", "left_semi"
    )
    texts = matched.distinct().select("copy_of", text_digest(), valid_utf8_text())
    return df.join(texts, ["copy_of", "digest"]).drop("digest")


def _block_among(num_blocks: Column) -> Column:
    """Hash each text to a block. The assignment differs per band, so one band's blocks connect those of the others."""
    return F.pmod(F.xxhash64("text_id", "band"), num_blocks)


def _build_tiles(
    members: DataFrame, block_id: Column, paired_blocks: Column
) -> DataFrame:
    """Emit one row per text and paired block. ``side`` is 0 when a block is paired with itself, otherwise 1 or 2."""
    return members.select(
        "text_id",
        *_BUCKET,
        block_id.alias("own"),
        F.explode(paired_blocks).alias("other"),
    ).selectExpr(
        "text_id",
        "band",
        "xxhash64(band, bucket, least(own, other), greatest(own, other)) AS tile",
        "CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END AS side",
    )


def _tile_offsets(members: pa.RecordBatch) -> np.ndarray:
    tiles = members["tile"].to_numpy()
    return np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1], [True]]))


def _prune_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep members of pairs that pass the signature filter, each with a bitmap of its later partners in the tile."""
    for members in rebatch_by_key(batches, "tile"):
        offsets = _tile_offsets(members)
        sides = members["side"].to_numpy()
        bands = members["band"].to_numpy()
        signatures = members["signature"].flatten().to_numpy().reshape(len(members), -1)
        groups = members["group"].dictionary_encode().indices.fill_null(-1).to_numpy()
        tile_idx, member_idx = ragged_indices(np.diff(offsets))
        tile_ends = offsets[1:][tile_idx]
        second_side_sizes = np.add.reduceat(sides == 2, offsets[:-1], dtype=np.int64)[
            tile_idx
        ]
        pair_counts = np.select(
            [sides == 0, sides == 1],
            [tile_ends - np.arange(len(members)) - 1, second_side_sizes],
            0,
        )

        bitmaps = [b""] * len(members)
        is_candidate = np.zeros(len(members), bool)
        for start, stop in chunk_ranges(pair_counts, _PAIRS_AT_ONCE):
            left, pair_offset = ragged_indices(pair_counts[start:stop])
            left += start
            right = (tile_ends - pair_counts)[left] + pair_offset
            is_cross_group = (groups[left] != groups[right]) | (groups[left] < 0)
            left, right = similarity.surviving_pairs(
                signatures, bands, left[is_cross_group], right[is_cross_group]
            )
            is_candidate[left] = is_candidate[right] = True
            rows, row_starts = np.unique(left, return_index=True)
            for row, partner_indices in zip(
                rows, np.split(member_idx[right], row_starts[1:])
            ):
                bitmaps[row] = np.packbits(np.bincount(partner_indices)).tobytes()
        passthrough = {
            name: members[name] for name in ("text_id", "copy_of", "digest", "copies")
        }
        keys = {"tile": members["tile"], "member": member_idx.astype(np.int32)}
        yield pa.record_batch(
            {**keys, **passthrough, "partners": pa.array(bitmaps, pa.binary())}
        ).filter(is_candidate)


def _verify_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify pairs by Jaccard similarity. Yield each linked member's link count and minimum connected id per tile."""
    for members in rebatch_by_key(batches, "tile"):
        ids, copies, member_idx = (
            members[name].to_numpy() for name in ("copy_of", "copies", "member")
        )
        bitmaps, shingle_sets = members[
            "partners"
        ].to_pylist(), similarity.shingle_sets(members["text"])
        roots = ids.copy()
        link_counts = np.zeros(len(members), np.int64)
        for start, stop in pairwise(_tile_offsets(members)):
            partners = [
                np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
                for bits in bitmaps[start:stop]
            ]
            left = np.repeat(
                np.arange(stop - start),
                [len(partner_indices) for partner_indices in partners],
            )
            right = np.searchsorted(member_idx[start:stop], np.concatenate(partners))
            is_similar = (
                jaccard_matrix([next(shingle_sets) for _ in partners])[left, right]
                >= similarity.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            components = start + label_connected_components(stop - start, left, right)
            np.minimum.at(roots, components, ids[start:stop])
            roots[start:stop] = roots[components]
        columns = {
            "text_id": members["text_id"],
            "copy_of": ids,
            "root": roots,
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)
