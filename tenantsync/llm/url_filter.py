"""Allow or block URLs using rules, falling back to link-graph host reputation when no rule matches.

Trust propagates forward along links from trusted seeds (Gyongyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backward from blocked seeds to the hosts that link to them (Krishnan and Raj, "Web Spam Detection
with Anti-Trust Rank", 2006). Both are personalised PageRank, computed together.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantsync.llm.frames import ascii_lower
from tenantsync.operators.joins import join_by_key, union_all
from tenantsync.runtime import (
    materialize,
    materialize_lookup,
    materialize_with_aggregate,
)

ALLOW, BLOCK = "allow", "block"
EDGES_PER_SLICE = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_WRITE = 5


class UrlRule(NamedTuple):
    """A rule that matches a host and all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    threshold: float = 0.3,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Classify the ``url`` of every page (``page_id``, ``url``, ``html``) as allowed or blocked.

    The longest matching rule applies, and block rules take precedence on ties. Unmatched pages use host reputation.
    Each host's trust and distrust seed weights are the fractions of its pages that rules allow and block. A host is
    blocked if its propagated distrust is at least ``threshold`` and exceeds its trust.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every input row,
    including duplicates. A url that is null or lacks ``://`` gets an empty host and path, is excluded from the graph
    and is allowed. A null ``html`` has no links, and long values are never truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    parsed = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    with_rules = parsed.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id", "host", "path", "fit.*"
    )
    allow_rate, block_rate = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    seeds = (
        with_rules.filter("host <> ''")
        .groupBy("host")
        .agg(allow_rate.alias("trusted"), block_rate.alias("blocked"))
    )
    reputation = materialize_lookup(
        host_reputation(host_edges(pages), seeds, damping, steps), "host-reputation"
    )

    scored = with_rules.join(reputation, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def url_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def host_edges(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host link graph.

    Each host also gets bidirectional edges to its parent domain, up to two-label domains. This lets a new subdomain
    inherit part of its site's reputation before it has any inbound links.
    """
    host_pages = pages.select(url_host(F.col("url")).alias("source"), "html").filter(
        "source <> ''"
    )
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)
    )
    links = host_pages.select("source", F.explode(linked_hosts).alias("target"))
    links = links.withColumn("target", ascii_lower(F.col("target"))).filter(
        "source <> target"
    )

    hostnames = (
        host_pages.select("source")
        .distinct()
        .filter(~F.col("source").rlike(r"^[\d.:]+$"))
    )
    labels = hostnames.select(F.split("source", r"\.").alias("labels")).filter(
        "size(labels) > 2"
    )
    parent_edges = labels.selectExpr(
        "labels", "explode(sequence(1, size(labels) - 2)) AS level"
    ).selectExpr(
        "array_join(slice(labels, level, size(labels)), '.') AS source",
        "array_join(slice(labels, level + 1, size(labels)), '.') AS target",
    )
    bidirectional_edges = parent_edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return links.unionByName(bidirectional_edges).distinct()


def host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Propagate ``seeds`` (``host``, and weights ``trusted`` and ``blocked`` from 0 to 1) over distinct ``edges``.

    Returns ``host``, ``trust`` and ``distrust``. Each score is the host's personalised PageRank divided by its standard
    PageRank: the fraction of its rank that comes from the seeds. Unlike raw ranks, these scores don't shrink as the
    graph grows, so one threshold works for any crawl. Null weights are treated as 0, null hosts are ignored, and
    duplicate seeds use their maximum weights.
    """
    directed_edges = edges.dropna(subset=["source", "target"]).selectExpr(
        "stack(2, false, source, target, true, target, source) AS (backward, host, target)"
    )
    directed_edges = materialize(directed_edges, "host-edges")
    seed_weights = seeds.dropna(subset=["host"]).selectExpr(
        "stack(2, false, double(trusted), true, double(blocked)) AS (backward, seed)",
        "host",
        "0L AS degree",
    )
    endpoints = directed_edges.selectExpr(
        "backward", "0D AS seed", "stack(2, host, 1L, target, 0L) AS (host, degree)"
    )
    hosts = seed_weights.unionByName(endpoints).groupBy("backward", "host")
    hosts = hosts.agg(
        F.expr("coalesce(max(seed), 0D) AS seed"), F.sum("degree").alias("degree")
    )
    hosts, hub_count = materialize_with_aggregate(
        hosts, "hosts", f"count_if(degree > {EDGES_PER_SLICE})"
    )

    # Salt the join key to avoid skew: split each hub's edges into slices and replicate its rank to every slice.
    # Without hubs, skip salting so that ranks keep their partitioning from the aggregation.
    num_slices = F.ceil(F.col("degree") / EDGES_PER_SLICE)
    join_keys = ["backward", "host"]
    if hub_count:
        salted = join_by_key(directed_edges, hosts.drop("seed"), join_keys, "inner")
        salted = salted.select(
            *join_keys,
            F.pmod(F.xxhash64("target"), num_slices).alias("slice"),
            "target",
        )
        directed_edges = materialize(salted, "sliced-edges")
        join_keys = [*join_keys, "slice"]

    ranks = restart = hosts.selectExpr(
        "backward", "host", "degree", "seed AS seeded", "1D AS plain"
    )
    for step in range(1, steps + 1):
        source_ranks = ranks.filter("degree > 0").withColumn(
            "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
        )
        contributions = directed_edges.join(source_ranks, join_keys).select(
            "backward",
            F.col("target").alias("host"),
            F.lit(0).alias("degree"),
            *(
                (F.col(rank) * damping / F.col("degree")).alias(rank)
                for rank in ("seeded", "plain")
            ),
        )
        ranks = union_all([restart, contributions]).groupBy("backward", "host")
        ranks = ranks.agg(
            *(F.sum(name).alias(name) for name in ("degree", "seeded", "plain"))
        )
        if step % _STEPS_PER_WRITE == 0:
            ranks = materialize(ranks, "host-ranks")

    # Round so that Spark's nondeterministic floating-point summation order cannot affect ties.
    score = F.round(F.col("seeded") / F.col("plain"), 9)
    return ranks.groupBy("host").agg(
        F.max(F.when(~F.col("backward"), score)).alias("trust"),
        F.max(F.when(F.col("backward"), score)).alias("distrust"),
    )


def _match_longest_rule(rules: Iterable[UrlRule]) -> Column:
    match_exprs = []
    for host, path, verdict in sorted(
        rules, key=lambda rule: (-len(rule[0] + rule[1]), rule[2] != BLOCK, rule)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict must be {ALLOW} or {BLOCK}, got {verdict!r}"
            )
        host_matches = (F.col("host") == host.lower()) | F.col("host").endswith(
            f".{host.lower()}"
        )
        outcome = F.struct(
            F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
        )
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(path), outcome)
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
