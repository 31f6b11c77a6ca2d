"""Finding benchmark text in training documents by spaced-seed hashing, in DataFrame functions only.

A mask such as ``1101111`` hashes the words under its ones and ignores those under its zeros, so a seed survives a
substituted word (Ma, Tromp and Li, "PatternHunter", 2002). Equal seeds align a document with a benchmark item, and
the words along each such alignment are then compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.bloom import bloom_semi_join
from tenantsync.llm.frames import evaluate_once, exclude_documents
from tenantsync.operators.joins import join_by_key
from tenantsync.runtime import materialize, materialize_lookup

_WORD = r"[\p{L}\p{M}\p{N}]+"
# The benchmark's Bloom filter has at most 2 ** 22 rows of 64 bits, however large the benchmark is.
_FILTER_ROW_BITS = 22


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` aligned places of which at least ``min_matches`` hold equal words.

    An item with fewer words than that must occur whole, and one with under ``min_item_words`` is no evidence.
    Masks that could miss an overlap are refused, so the search is exact. A seed that the benchmark holds more than
    ``common_above`` times is common; that changes how it is looked up, and never what is found.
    """

    window: int = 16
    min_matches: int = 13
    min_item_words: int = 8
    masks: tuple[str, ...] = ("111111", "1101111", "1111011")
    common_above: int = 32

    def __post_init__(self) -> None:
        layouts = [
            range(self.min_item_words),
            *combinations(range(self.window), self.min_matches),
        ]
        for equal in map(set, layouts):
            if not any(
                equal >= {start + step for step in steps}
                for steps in self.steps
                for start in equal
            ):
                raise ValueError(
                    f"The masks miss an overlap whose equal words stand at {sorted(equal)}"
                )

    @property
    def steps(self) -> list[list[int]]:
        return [
            [step for step, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Every alignment on which a document overlaps an item of ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, compared in lower case and counted from 0. A row has ``doc_id`` and
    ``item_id``; ``doc_start``, ``item_start`` and ``n_words``, the stretch from the first to the last equal word of
    any qualifying window; and ``n_substituted``, the words in it that differ.

    Null and empty texts overlap nothing. Repeated rows on either side give one result, and null ids are reported
    as they are. Texts of any length are searched in full, other columns are ignored, and if either table is empty
    there are no rows.
    """
    items = materialize(
        _with_words(benchmark, "item_id", "item_key", "item_words", rule).distinct(),
        "benchmark",
    )
    worded = _with_words(docs, "doc_id", "doc_key", "words", rule)
    sizes = items.select("item_key", F.size("item_words").alias("item_size"))
    alignments = materialize_lookup(
        find_candidate_alignments(worded, items, rule).join(sizes, "item_key"),
        "seed-hits",
    )

    suspects = docs.select("doc_id", "text").join(
        alignments, _row_key("doc_id") == F.col("doc_key"), "left_semi"
    )
    aligned = _with_words(suspects, "doc_id", "doc_key", "words", rule).join(
        alignments, "doc_key"
    )
    around_hits = aligned.select(
        "doc_id",
        "item_key",
        "shift",
        _aligned_doc_words(F.col("item_size")).alias("words"),
    )
    return _verify_alignments(around_hits.join(items, "item_key"), rule).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop all rows of each ``doc_id`` for which :func:`find_overlaps` finds anything."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, rule))


def find_candidate_alignments(
    docs: DataFrame, items: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The ``doc_key``, ``item_key`` and ``shift`` on which ``words`` of a document may overlap ``item_words``.

    Items often share a prompt, and a document that quotes only the prompt must not be aligned with them all. So a
    common seed is looked up together with each single word around it, and items are filed under their rarer words.
    """
    item_seeds = _generate_seeds(items, "item_words", "item_key", rule)
    index = materialize(item_seeds.drop("hashes"), "benchmark-seeds")
    hits = bloom_semi_join(
        _generate_seeds(docs, "words", "doc_key", rule), index, "seed", _FILTER_ROW_BITS
    )
    common = materialize_lookup(
        index.groupBy("seed").count().filter(F.col("count") > rule.common_above),
        "common-seeds",
    )
    if not common.isEmpty():
        crowded = _with_context_hashes(item_seeds, rule).join(
            common, "seed", "left_semi"
        )
        index = index.join(common, "seed", "left_anti").unionByName(
            _extend_frequent_seeds(crowded, rule)
        )
        index = materialize(index, "extended-seeds")
        extended = F.when(F.isnotnull("count"), _extended_seeds(rule)).otherwise(
            F.array()
        )
        hits = _with_context_hashes(hits, rule).join(common, "seed", "left")
        hits = hits.select(
            "doc_key",
            "place",
            F.explode(F.array_append(extended, F.col("seed"))).alias("seed"),
        )
    met = hits.join(index.withColumnRenamed("place", "item_place"), "seed")
    return met.selectExpr(
        "doc_key", "item_key", "place - item_place AS shift"
    ).distinct()


def _row_key(id_column: str) -> Column:
    return F.xxhash64(id_column, "text")


def _with_words(
    rows: DataFrame, id_column: str, key: str, words: str, rule: OverlapRule
) -> DataFrame:
    split = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    keyed = rows.select(id_column, _row_key(id_column).alias(key), "text")
    return keyed.select(id_column, key, evaluate_once(split).alias(words)).filter(
        F.size(words) >= rule.min_item_words
    )


def _generate_seeds(
    rows: DataFrame, words: str, key: str, rule: OverlapRule
) -> DataFrame:
    """One row per word ``place`` and mask, with the ``seed`` that starts there. All of it stays in generated code."""
    hashed = rows.select(
        key,
        evaluate_once(F.transform(words, lambda word: F.xxhash64(word))).alias(
            "hashes"
        ),
    )
    placed = hashed.select(key, "hashes", F.posexplode("hashes").alias("place", "hash"))
    hashes, place = F.col("hashes"), F.col("place")
    seeds = [
        F.when(
            place + steps[-1] < F.size(hashes),
            F.xxhash64(F.lit(number), *(hashes[place + step] for step in steps)),
        )
        for number, steps in enumerate(rule.steps)
    ]
    return placed.select(
        key, "hashes", "place", F.explode(F.array(*seeds)).alias("seed")
    ).filter("seed IS NOT NULL")


def _left_context_length(rule: OverlapRule) -> Column:
    return F.least("place", F.lit(rule.window - 1))


def _with_context_hashes(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Of a text's word ``hashes``, keep as ``around`` those that can share a window with the seed."""
    before = _left_context_length(rule)
    around = F.slice("hashes", F.col("place") - before + 1, before + rule.window)
    return seeds.withColumn("around", around).drop("hashes")


def _extended_seeds(rule: OverlapRule) -> Column:
    return F.transform(
        "around",
        lambda word, at: F.xxhash64("seed", at - _left_context_length(rule), word),
    )


def _extend_frequent_seeds(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Replace each of the items' common seeds by extended ones, of which every overlap through it must hit one.

    An overlap needs n equal words around the seed, so the n - 1 commonest can be left out. If one of the rest is
    still common, the items have a whole overlap's worth of words in common, and the plain seed stays.
    """
    needed = F.least(F.size("around"), F.lit(rule.min_matches)).alias("needed")
    extended = seeds.select(
        "item_key",
        "place",
        "seed",
        needed,
        F.explode(_extended_seeds(rule)).alias("extended"),
    )
    counted = join_by_key(
        extended, extended.groupBy("extended").count(), ["extended"], "inner"
    )
    commonest_first = F.sort_array(
        F.collect_list(F.struct("count", "extended")), asc=False
    )
    rest = F.slice(commonest_first, F.col("needed"), 2 * rule.window).alias("rest")
    ranked = counted.groupBy("item_key", "place", "seed", "needed").agg(rest)
    filed = F.when(
        F.col("rest")[0]["count"] > rule.common_above, F.array("seed")
    ).otherwise(F.col("rest.extended"))
    return ranked.select("item_key", "place", F.explode(filed).alias("seed"))


def _aligned_doc_words(count: Column) -> Column:
    """The document's words that face an item's, with an empty word for each place before the document's start."""
    missing = F.greatest(-F.col("shift"), F.lit(0))
    return F.concat(
        F.array_repeat(F.lit(""), missing),
        F.slice("words", F.col("shift") + missing + 1, count),
    )


def _verify_alignments(facing: DataFrame, rule: OverlapRule) -> DataFrame:
    """With the equal places in order, a window qualifies where the needed number of them lie close enough together."""
    places = F.transform(
        "item_words", lambda word, place: F.when(word == F.get("words", place), place)
    )
    compared = facing.select(
        "doc_id",
        "item_id",
        "shift",
        (F.least(F.size("item_words"), F.lit(rule.min_matches)) - 1).alias("further"),
        evaluate_once(F.array_compact(places)).alias("equal"),
    )
    spans = F.expr(
        "transform(equal, (place, at) -> struct(place AS first, get(equal, at + further) AS last))"
    )
    windows = F.filter(spans, lambda span: span["last"] - span["first"] < rule.window)
    found = compared.withColumn("windows", evaluate_once(windows)).filter(
        "size(windows) > 0"
    )
    first = F.array_min("windows.first")
    last = F.array_max("windows.last")
    bounded = found.withColumns({"item_start": first, "n_words": last - first + 1})
    equal_inside = F.filter(
        "equal",
        lambda place: (place - F.col("item_start")).between(0, F.col("n_words") - 1),
    )
    return bounded.select(
        "doc_id",
        "item_id",
        (F.col("item_start") + F.col("shift")).alias("doc_start"),
        "item_start",
        "n_words",
        (F.col("n_words") - F.size(equal_inside)).alias("n_substituted"),
    )
