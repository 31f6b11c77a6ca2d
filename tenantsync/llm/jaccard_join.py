"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012):

1. Deduplicate identical texts, keeping one MinHash signature per distinct text.
2. Bucket texts that share a band. Large buckets are split into blocks, and each pair of blocks forms a tile.
3. Within each tile, compare signatures incrementally and prune pairs that are unlikely to reach the threshold.
4. Fetch the texts of the remaining pairs and compute their exact similarity.

The number of tiles is quadratic in bucket size, so large clusters of near-duplicates take a cheaper path with the
same result. Texts are first compared only within their own block, which already connects most of the cluster.
Connected texts need no further comparison to determine their class, and those close enough to their group's centroid
need none to count their links either. Only the remaining texts are then compared with the whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync.llm import tiles
from tenantsync.llm.arrays import to_list_array, iter_text_chunks, text_chunk_ranges
from tenantsync.llm.frames import (
    evaluate_once,
    temp_column_name,
    valid_utf8_text,
    exclude_documents,
)
from tenantsync.llm.minhash import Similarity
from tenantsync.operators.graph import connected_components
from tenantsync.operators.joins import join_by_key
from tenantsync.runtime import materialize, materialize_with_aggregate

_ROUNDING_TOLERANCE = 1e-6
_SIGNATURE_CHUNK_BYTES = 1 << 19


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each row of ``docs``.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts and duplicate rows.
    ``class_id`` is the minimum id in the row's connected component, and ``copy_of`` the minimum id with identical text.
    If ``count_links`` is false, the classes are unchanged and ``n_links`` is omitted.

    Texts are lowercased and split on ASCII whitespace. A text shorter than the shingle size yields one shingle of all
    its words. Rows with a null text, no words or a null id have no links and form singleton classes.
    Sharing an id does not link different texts, though their classes may end up with the same ``class_id``. Texts
    are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"), tiles.text_digest(), valid_utf8_text()
    )
    schema = "doc_id long, digest binary, shingles long, signature array<long>"
    signatures = materialize(
        input_df.mapInArrow(partial(_compute_signatures, similarity), schema),
        "signatures",
    )
    is_eligible = F.isnotnull("doc_id") & (F.col("shingles") > 0)

    by_digest = signatures.filter(is_eligible).groupBy(
        "digest", "shingles", "signature"
    )
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")
    )
    texts = materialize(
        deduplicated.withColumn("text_id", F.monotonically_increasing_id()),
        "distinct-texts",
    )

    links = _find_similarity_links(texts, docs, similarity, count_links)
    link_counts = links.groupBy("text_id", "copy_of").agg(F.sum("links").alias("links"))
    link_counts = link_counts.join(
        _assign_duplicate_classes(links), "copy_of", "left"
    ).drop("copy_of")
    text_classes = texts.join(link_counts, "text_id", "left").selectExpr(
        "digest",
        "coalesce(class_id, copy_of) AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "copy_of",
    )
    doc_classes = (
        signatures.filter(is_eligible)
        .select("doc_id", "digest")
        .join(text_classes, "digest")
        .drop("digest")
    )
    singletons = signatures.filter(~is_eligible).selectExpr(
        "doc_id", "doc_id AS class_id", "0L AS n_links", "doc_id AS copy_of"
    )
    return (
        doc_classes.unionByName(singletons)
        if count_links
        else doc_classes.unionByName(singletons).drop("n_links")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each similarity class, preserving all columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    by_id = (
        similarity_classes(docs, similarity, count_links=False)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        F.count("*").alias("rows"), F.expr("bool_and(class_id = doc_id) AS stays")
    )
    duplicates, n_ids_to_dedupe = materialize_with_aggregate(
        id_stats.filter("rows > 1 OR NOT stays"), "surplus", "count_if(stays)"
    )
    unique_docs = exclude_documents(docs, duplicates)
    if not n_ids_to_dedupe:
        return unique_docs
    temp_col = temp_column_name()
    duplicate_id_docs = docs.join(
        duplicates.filter("stays").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.struct("text")).alias(temp_col)
    )
    return unique_docs.unionByName(deduplicated.select(f"{temp_col}.*"))


def _find_similarity_links(
    texts: DataFrame, docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return ``tiles.links_within`` rows that connect each class. Link totals are exact if ``count_links`` is set."""
    members, has_oversized_buckets = tiles.get_bucket_members(texts)
    ungrouped = texts.withColumn("group", F.lit(None).cast("long"))
    initial_links = tiles.links_within(
        tiles.build_initial_tiles(members), ungrouped, docs, similarity
    )
    if not has_oversized_buckets:
        return initial_links
    components = (
        initial_links.select("text_id", "copy_of")
        .distinct()
        .join(_assign_duplicate_classes(initial_links), "copy_of", "left")
    )
    groups = components.selectExpr("text_id", "coalesce(class_id, copy_of) AS group")
    if count_links:
        initial_links = _find_clique_links(
            texts.join(groups, "text_id"), docs, similarity
        )
        groups = initial_links.select("text_id", "group")
    else:
        members = members.filter(tiles.is_oversized_bucket())
    grouped = texts.join(materialize(groups, "groups"), "text_id", "left")
    cross_group_links = tiles.links_within(
        tiles.build_cross_group_tiles(members, grouped), grouped, docs, similarity
    )
    return cross_group_links.unionByName(
        initial_links.select(*cross_group_links.columns)
    )


def _assign_duplicate_classes(links: DataFrame) -> DataFrame:
    """Map each linked ``copy_of`` to its ``class_id``, omitting the minimum id of each class."""
    return connected_components(links.select("copy_of", "root")).toDF(
        "copy_of", "class_id"
    )


def _find_clique_links(
    grouped: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find a clique of similar texts in each large group and return its links, without pairwise comparisons.

    Let the centroid C be the shingles present in a majority of the group's texts. Two texts with m and m' missing and
    e and e' extra shingles have similarity at least (|C| - m - m') / (|C| + e + e'). This meets the threshold t if
    each satisfies m + t e <= (1 - t) |C| / 2. A centroid is at most twice the size of the group's average text.
    """

    @F.arrow_udf("array<long>")
    def compute_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in text_chunk_ranges(texts):
                sets = list(similarity.shingle_sets(texts[start:stop]))
                yield to_list_array(
                    np.concatenate(sets).view(np.int64),
                    [len(shingles) for shingles in sets],
                )

    sizes = grouped.groupBy("group").agg(
        F.count("*").alias("size"), F.sum(tiles.text_block_fraction()).alias("blocks")
    )
    large_groups = join_by_key(
        grouped.drop("signature"), sizes.filter("blocks > 1"), ["group"], "inner"
    )
    sets = materialize(
        tiles.with_text(large_groups, docs)
        .withColumn("own", compute_shingle_sets("text"))
        .drop("text"),
        "shingle-sets",
    )
    counts = (
        sets.select("group", "size", F.explode("own").alias("shingle"))
        .groupBy("group", "size", "shingle")
        .count()
    )
    centroids = (
        counts.filter("2 * count > size")
        .groupBy("group")
        .agg(F.collect_list("shingle").alias("centre"))
    )

    candidates = join_by_key(sets, centroids, ["group"], "inner")
    candidates = candidates.withColumn(
        "common", evaluate_once(F.size(F.array_intersect("own", "centre")))
    )
    missing = F.size("centre") - F.col("common")
    extra = F.size("own") - F.col("common")
    threshold = similarity.threshold
    cliques = candidates.filter(
        2 * (missing + threshold * extra)
        < (1 - threshold) * F.size("centre") - _ROUNDING_TOLERANCE
    )
    cliques = materialize(
        cliques.select("group", "text_id", "copy_of", "copies"), "cliques"
    )
    totals = cliques.groupBy("group").agg(
        F.min("copy_of").alias("root"), F.sum("copies").alias("total")
    )
    return join_by_key(cliques, totals, ["group"], "inner").withColumn(
        "links", F.col("total") - F.col("copies")
    )


def _compute_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _SIGNATURE_CHUNK_BYTES):
        shingles, counts = similarity.shingles(chunk["text"])
        signatures = similarity.signatures(shingles, counts[counts > 0])
        columns = {
            "shingles": counts,
            "signature": to_list_array(
                signatures.ravel(), (counts > 0) * similarity.bands
            ),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "digest": chunk["digest"], **columns}
        )
