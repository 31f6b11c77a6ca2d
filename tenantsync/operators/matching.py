"""Name-based physician record linkage for suggesting a National Provider Identifier (NPI).

Blocking avoids pairwise comparison. Each record has a few *blocking keys*: combinations of its name parts,
some of which tolerate one typo. An inverted index maps each selective key to all known physicians who have it.
Looking up a record's keys yields a small set of candidates and their features, which a logistic regression
model scores. The cost is linear in the number of records, regardless of how common a name is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantsync import TENANT
from tenantsync.functions.text import string_sql
from tenantsync.operators.joins import join_by_key
from tenantsync.operators.physicians import PHYSICIAN_KEY
from tenantsync.runtime import create_control_df, materialize

INTERCEPT = "intercept"

# Set below 0.5 because a model trained on few records scores the rarer kinds of true match too low.
MIN_SCORE = 0.3

# Keys shared by more physicians than this are not selective. Those physicians are found by more specific keys.
MAX_CANDIDATES_PER_KEY = 16

# Each blocking key type has two SQL expressions: one matched exactly, and one that tolerates a typo.
# A record has no key of that type if either is null.
_BLOCKING_KEYS = {
    "local_id": (f"{TENANT} || ' ' || ehr_id", "''"),
    "whole_name": ("last || ' ' || first || ' ' || middle_initial", "''"),
    "last_first": (
        "if(last < first, last || ' ' || first, first || ' ' || last)",
        "''",
    ),
    "last_initial": ("last || ' ' || first_initial", "''"),
    "last_middle": ("last || ' ' || middle_initial", "''"),
    "last": ("last", "''"),
    "born_first": ("born || ' ' || first", "''"),
    "first_middle": ("first || ' ' || middle", "''"),
    "near_last_first": ("first", "last"),
    "near_last_initial": ("first_initial", "last"),
    "last_near_first": ("last", "first"),
    "name_with_middle": ("last || ' ' || first || ' ' || middle", "''"),
    "name_in_tenant": (f"{TENANT} || ' ' || last || ' ' || first", "''"),
    "name_in_facility": (
        f"{TENANT} || ' ' || facility_id || ' ' || last || ' ' || first_initial",
        "''",
    ),
}
FEATURES = [
    *(f"{sign}_{kind}" for sign in ("for", "against") for kind in _BLOCKING_KEYS),
    "typicality",
]

# Name parts used in blocking keys. A hyphenated surname usually starts with the birth surname.
_NAME_PARTS = {
    "last": "last_name",
    "first": "first_name",
    "middle": "middle_name",
    "born": "split_part(last_name, '-', 1)",
}
_NON_ALPHANUMERIC_PATTERN = string_sql(r"[^\p{L}\p{M}\p{N}]+")

_HOLDOUT_FRACTION = 0.3
_REGULARIZATION = 0.03
_MAX_ITERATIONS = 15


def extract_blocking_keys(records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record and hashed blocking key (``clue``).

    ``kind`` is the key type, and ``kinds`` is a bitmask of the record's key types. Case, whitespace and
    punctuation in names are ignored. A fuzzy-matched string yields a key for itself and for each
    single-character deletion, since strings one typo apart share one of these variants.
    """
    retained_cols = [*PHYSICIAN_KEY, *passthrough_cols]
    name_parts_sql = ", ".join(
        f"nullif(regexp_replace(lower({expr}), {_NON_ALPHANUMERIC_PATTERN}, ''), '') AS {part}"
        for part, expr in _NAME_PARTS.items()
    )
    # Inlining a one-element array stops Spark from re-evaluating the regex wherever a name part is used.
    normalized_df = records_df.selectExpr(
        *retained_cols,
        "ehr_id",
        "facility_id",
        f"inline(array(struct({name_parts_sql})))",
    ).selectExpr(
        *retained_cols,
        "nullif(ehr_id, '') AS ehr_id",
        "facility_id",
        "last",
        "born",
        *(
            f"if(length({part}) > 1, {part}, NULL) AS {part}"
            for part in ("first", "middle")
        ),
        *(f"left({part}, 1) AS {part}_initial" for part in ("first", "middle")),
    )
    key_exprs = list(enumerate(_BLOCKING_KEYS.values()))
    bitmask_sql = " + ".join(
        f"if(isnull({exact}) OR isnull({fuzzy}), 0, {1 << n})"
        for n, (exact, fuzzy) in key_exprs
    )
    structs_sql = ", ".join(
        f"struct({n} AS kind, {exact} AS exact, {fuzzy} AS loose)"
        for n, (exact, fuzzy) in key_exprs
    )
    return (
        normalized_df.selectExpr("*", f"{bitmask_sql} AS kinds")
        .selectExpr(*retained_cols, "kinds", f"inline(array({structs_sql}))")
        .filter("exact IS NOT NULL")
        .selectExpr("*", "explode(sequence(1, length(loose) + 1)) AS dropped")
        .filter(
            "dropped = 1 OR substr(loose, dropped, 1) <> substr(loose, dropped - 1, 1)"
        )
        .selectExpr(
            *retained_cols,
            "kinds",
            "kind",
            "xxhash64(kind, exact, overlay(loose, '', dropped, 1)) AS clue",
        )
    )


def build_blocking_index(labeled_df: DataFrame) -> DataFrame:
    """Map each selective blocking key in the labeled records to every ``candidate`` NPI that has it.

    ``share`` is the fraction of the key's records that belong to the candidate. ``typicality`` is the fraction
    of the candidate's records that have the key, which is low if the key comes only from a mislabeled record.
    """
    npi_counts_df = labeled_df.groupBy("npi").agg(F.count("*").alias("records"))
    keys_df = extract_blocking_keys(
        join_by_key(labeled_df, npi_counts_df, ["npi"], "inner"), "npi", "records"
    )
    support_df = keys_df.groupBy("clue", "npi", "records").agg(
        F.count("*").alias("support")
    )
    support_df = materialize(support_df, "clue-support")
    totals_df = support_df.groupBy("clue").agg(
        F.sum("support").alias("total"), F.count("*").alias("namesakes")
    )
    selective_df = join_by_key(
        support_df,
        totals_df.filter(F.col("namesakes") <= MAX_CANDIDATES_PER_KEY),
        ["clue"],
        "inner",
    )
    ratio_exprs = ["support / total AS share", "support / records AS typicality"]
    return selective_df.selectExpr("clue", "npi AS candidate", *ratio_exprs)


def build_candidate_features(
    records_df: DataFrame, index_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per record and candidate with the ``FEATURES`` columns.

    For each key type, ``for_*`` is the candidate's highest ``share`` among matching keys. ``against_*`` is 1
    if the record has that key type but it does not match the candidate.
    """
    # Spark's size estimate ignores explode, so without the hint it might broadcast all the blocking keys.
    matches_df = join_by_key(
        extract_blocking_keys(records_df, *passthrough_cols),
        index_df.hint("merge"),
        ["clue"],
        "inner",
    )
    key_types = list(enumerate(_BLOCKING_KEYS))
    features_df = matches_df.groupBy(
        *PHYSICIAN_KEY, *passthrough_cols, "kinds", "candidate"
    ).agg(
        *(
            F.expr(f"max(if(kind = {n}, share, 0)) AS for_{kind}")
            for n, kind in key_types
        ),
        F.max("typicality").alias("typicality"),
    )
    return features_df.selectExpr(
        "*",
        *(
            f"double(getbit(kinds, {n}) = 1 AND for_{kind} = 0) AS against_{kind}"
            for n, kind in key_types
        ),
    )


def fit_weights(labeled_df: DataFrame) -> dict[str, float]:
    """Fit the model weights by matching a holdout set of labeled records against an index of the rest."""
    is_holdout = F.xxhash64(*PHYSICIAN_KEY) / 2.0**64 + 0.5 < _HOLDOUT_FRACTION
    features_df = build_candidate_features(
        labeled_df.filter(is_holdout),
        build_blocking_index(labeled_df.filter(~is_holdout)),
        "npi",
    )
    examples_df = features_df.selectExpr(
        f"array({', '.join(FEATURES)}) AS evidence", "double(candidate = npi) AS label"
    )
    # One synthetic match and one non-match keep the fit well defined when there are very few examples.
    synthetic_rows = [
        (
            [float(name.startswith("against") != label) for name in FEATURES],
            float(label),
        )
        for label in (0, 1)
    ]
    examples_df = examples_df.unionByName(
        create_control_df(
            labeled_df.sparkSession,
            synthetic_rows,
            "evidence array<double>, label double",
        )
    )
    weighted_df = materialize(
        examples_df.groupBy("evidence", "label").count(), "match-examples"
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector("evidence"))
    )
    named_weights = zip(
        [INTERCEPT, *FEATURES], [model.intercept, *model.coefficients], strict=True
    )
    return {name: round(float(weight), 4) for name, weight in named_weights}


def suggest_npis(
    records_df: DataFrame,
    index_df: DataFrame,
    weights: Mapping[str, float],
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each record's top ``suggested_npi`` and ``score``, or nulls if no candidate reaches ``min_score``."""
    logit_sql = " + ".join(
        [f"{weights[INTERCEPT]}D", *(f"{weights[name]}D * {name}" for name in FEATURES)]
    )
    scored_df = build_candidate_features(records_df, index_df).withColumn(
        "score", F.expr(f"1 / (1 + exp(-({logit_sql})))")
    )
    candidate_groups = scored_df.filter(F.col("score") >= min_score).groupBy(
        *PHYSICIAN_KEY
    )
    best_match_df = candidate_groups.agg(
        F.expr("max(struct(score, candidate AS suggested_npi)) AS best")
    )
    suggestions_df = records_df.select(*PHYSICIAN_KEY).join(
        best_match_df, list(PHYSICIAN_KEY), "left"
    )
    return suggestions_df.select(*PHYSICIAN_KEY, "best.suggested_npi", "best.score")
