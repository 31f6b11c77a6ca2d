"""License notice detection via an exact set-similarity join of text blocks and templates, using no UDFs.

A block matches a template if it contains at least a given fraction of the template's distinct words. The join uses
the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008), with words ordered by ascending corpus frequency. The filters introduce no false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.frames import evaluate_once
from tenantsync.llm.license_templates import LICENSE_TEMPLATES
from tenantsync.runtime import (
    MAX_CONTROL_ROWS,
    collect_control_rows,
    create_control_df,
    materialize,
)

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Any non-word character. Enumerated because Java uses a lookup table for listed characters but tests ranges one by one.
_SEPARATOR = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not re.match(WORD, chr(code)))
    + "]"
)
# Matches any run of separators other than a single space.
_UNEVEN_GAP = rf"{_SEPARATOR}(?:{_SEPARATOR}++|(?<! ))"
# A block ends at a line that ends a sentence or contains no words, so line-wrapped sentences are not split.
# The pattern starts with a single character class so that most positions are rejected in one step.
BLOCK_END = r"[.!?\n](?:(?<!\n)[ \t\r]*+|(?<=\n)[ \t\r#*/;-]*+)\n"


class _Template(NamedTuple):
    """A template's distinct words and the minimum overlap required for a block to match."""

    label: str
    words: set[str]
    needed: int


def match_templates(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Match each block to every (label, text) template whose containment in the block is at least ``threshold``.

    Returns ``doc_id``, ``block`` and ``template`` (both zero-based), ``label``, ``containment`` and ``shared`` (the
    overlapping words, rarest first). Null and empty texts have no matches. Duplicate rows produce duplicate matches.
    """
    prepared = _prepare_templates(templates, threshold)
    return _join_templates(_extract_text_features(docs, prepared, {}), prepared).drop(
        "row"
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    templates: Iterable[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Label each row with the licenses detected in its text.

    ``phrases`` maps exact word sequences to labels that apply regardless of template matches. Returns ``doc_id``,
    ``n_words``, ``places`` (the word index and label of each phrase occurrence), ``labels`` (the sorted, distinct
    phrase and template labels) and ``containment`` (of the best matching template, or 0 if none match).

    Licenses in the same family differ by only a word or two, so within a block a match is superseded by one whose
    overlap is a strict superset, or is identical with higher containment. Tied matches are all retained.

    Null text is treated as empty. Each input row produces one output row, including duplicates and rows with a
    null ID. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    prepared = _prepare_templates(templates, threshold)
    features = _extract_text_features(docs, prepared, phrases or {})
    by_block = _join_templates(features, prepared).groupBy("row", "block")
    block_matches = by_block.agg(
        F.collect_list(F.struct("label", "containment", "shared")).alias("matches")
    )
    best_matches = F.filter(
        "matches",
        lambda match: ~F.exists("matches", lambda other: _supersedes(other, match)),
    )
    by_doc = block_matches.select("row", F.inline(best_matches)).groupBy("row")
    doc_matches = by_doc.agg(
        F.collect_set("label").alias("labels"),
        F.max("containment").alias("containment"),
    )

    labels = F.sort_array(
        F.array_union(F.col("places.label"), F.coalesce("labels", F.array()))
    ).alias("labels")
    containment = F.coalesce("containment", F.lit(0.0)).alias("containment")
    return features.join(doc_matches, "row", "left").select(
        "doc_id", "n_words", "places", labels, containment
    )


def _prepare_templates(
    templates: Iterable[tuple[str, str]], threshold: float
) -> list[_Template]:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    word_sets = [
        (label, set(re.findall(WORD, text.lower()))) for label, text in templates
    ]
    if not word_sets or not all(words for _, words in word_sets):
        raise ValueError("There must be templates, and each must have a word")
    if sum(len(words) for _, words in word_sets) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"The templates may hold at most {MAX_CONTROL_ROWS} words together"
        )
    return [
        _Template(label, words, math.ceil(Fraction(str(threshold)) * len(words)))
        for label, words in word_sets
    ]


def _build_vocabulary(templates: Iterable[_Template]) -> list[str]:
    return sorted(set().union(*(template.words for template in templates)))


def _tokenize(lowered: Column) -> Column:
    """Return the tokens matching WORD. Splitting on a literal space avoids a regex match per word."""
    return F.array_remove(F.split(F.regexp_replace(lowered, _UNEVEN_GAP, " "), " "), "")


def _extract_text_features(
    docs: DataFrame, templates: Sequence[_Template], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract features in a single pass. Blocks retain only template vocabulary words, as no others can match."""
    vocabulary = _build_vocabulary(templates)
    lowered = docs.select(
        "doc_id", evaluate_once(F.lower(F.coalesce("text", F.lit("")))).alias("text")
    )
    tokenized = lowered.select(
        "doc_id",
        "text",
        F.transform(F.split("text", BLOCK_END), _tokenize).alias("blocks"),
    )
    pruned = F.transform(
        "blocks",
        lambda words: F.array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    features = tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.aggregate(
            "blocks", F.lit(0).cast("long"), lambda acc, words: acc + F.size(words)
        ).alias("n_words"),
        _find_phrase_positions(F.col("text"), phrases).alias("places"),
        pruned.alias("blocks"),
    )
    return materialize(features, "license-blocks")


def _join_templates(features: DataFrame, templates: Sequence[_Template]) -> DataFrame:
    blocks = features.select(
        "row", "doc_id", F.posexplode("blocks").alias("block", "words")
    )
    word_counts = (
        blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    frequency = dict(collect_control_rows(word_counts, "template words"))
    vocabulary = sorted(
        _build_vocabulary(templates), key=lambda word: (frequency.get(word, 0), word)
    )
    rank_by_word = {word: position for position, word in enumerate(vocabulary)}
    prefix_index = []
    for template_id, (label, words, required) in enumerate(templates):
        ranks = sorted(map(rank_by_word.get, words))
        prefix_index += [
            (ranks[i], i, template_id, label, ranks, required)
            for i in range(len(ranks) - required + 1)
        ]
    schema = "rank int, template_at int, template int, label string, template_ranks array<int>, needed int"
    index = F.broadcast(create_control_df(features.sparkSession, prefix_index, schema))

    min_overlap = min(template.needed for template in templates)
    prefix_words = sorted({vocabulary[entry[0]] for entry in prefix_index})
    eligible = blocks.filter(
        (F.size("words") >= min_overlap)
        & F.exists("words", lambda word: word.isin(prefix_words))
    )
    ranks = F.sort_array(
        F.transform(
            "words",
            lambda word: (F.array_position(F.lit(vocabulary), word) - 1).cast("int"),
        )
    )
    ranked = eligible.select(
        "row", "doc_id", "block", evaluate_once(ranks).alias("ranks")
    )
    prefix = F.slice("ranks", 1, F.size("ranks") - min_overlap + 1)
    candidates = ranked.select("*", F.posexplode(prefix).alias("at", "rank")).join(
        index, "rank"
    )

    length_filter = F.size("ranks") >= F.col("needed")
    max_overlap = F.least(
        F.size("ranks") - F.col("at"), F.size("template_ranks") - F.col("template_at")
    )
    overlaps = candidates.filter(
        length_filter & (max_overlap >= F.col("needed"))
    ).withColumn("shared", evaluate_once(F.array_intersect("ranks", "template_ranks")))
    is_first_shared_word = F.col("shared")[0] == F.col("rank")
    return overlaps.filter(
        is_first_shared_word & (F.size("shared") >= F.col("needed"))
    ).select(
        "row",
        "doc_id",
        "block",
        "template",
        "label",
        (F.size("shared") / F.size("template_ranks")).alias("containment"),
        F.transform("shared", lambda position: F.lit(vocabulary)[position]).alias(
            "shared"
        ),
    )


def _supersedes(other: Column, match: Column) -> Column:
    is_superset = F.size(F.array_except(match["shared"], other["shared"])) == 0
    has_larger_overlap = F.size(other["shared"]) > F.size(match["shared"])
    return is_superset & (
        has_larger_overlap | (other["containment"] > match["containment"])
    )


def _find_phrase_positions(lowered: Column, phrases: Mapping[str, str]) -> Column:
    """Locate phrase occurrences, scanning tokens only if every word of the phrase is a substring of the text."""
    empty_array = F.array().cast("array<struct<word: bigint, label: string>>")

    def find_phrase(phrase: str, label: str) -> Column:
        phrase_words = re.findall(WORD, phrase.lower())

        def scan_tokens(words: Column) -> Column:
            def match_at(_: Column, start: Column) -> Column:
                is_match = reduce(
                    and_,
                    (
                        F.get(words, start + i) == word
                        for i, word in enumerate(phrase_words)
                    ),
                )
                return F.when(
                    is_match,
                    F.struct(
                        start.cast("long").alias("word"), F.lit(label).alias("label")
                    ),
                )

            return F.array_compact(F.transform(words, match_at))

        has_all_words = reduce(
            and_,
            (
                lowered.contains(word)
                for word in sorted(phrase_words, key=len, reverse=True)
            ),
        )
        return F.when(
            has_all_words, F.transform(F.array(_tokenize(lowered)), scan_tokens)[0]
        ).otherwise(empty_array)

    return F.sort_array(
        F.concat(empty_array, *(find_phrase(*entry) for entry in phrases.items()))
    )
