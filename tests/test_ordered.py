import random
from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from tenantsync.operators.ordered import Ordering
from tests.helpers import as_if_large, collect_multiset, create_df


@pytest.mark.parametrize("size", [nullcontext, as_if_large])
def test_scan_matches_sequential_computation_per_group(spark, size):
    rng = random.Random(1)
    groups = {
        "hot": [None, *range(100), *range(150, 250)],
        None: range(40),
        "small": range(2),
        "single": [5],
    }
    rows, expected = [], Counter()
    for key, positions in groups.items():
        latest, total = None, 0
        for index, position in enumerate(positions):
            value = rng.randint(-9, 9) if rng.random() < 0.15 else None
            rows.append((key, position, index, value))
            expected[
                (
                    *rows[-1],
                    latest,
                    index + 1 if index + 1 < len(positions) else None,
                    total,
                )
            ] += 1
            latest, total = (latest, total) if value is None else (value, total + value)
    df = create_df(
        spark,
        "key string, position int, index int, value int",
        *rng.sample(rows, len(rows)),
    )
    filtered_out_df = create_df(
        spark,
        "key string, position int",
        *(("hot", position) for position in range(100, 150)),
    )
    with size():
        ordering = Ordering.fit(
            df.select("key", "position").union(filtered_out_df), ["key"], ["position"]
        )
    assert (ordering.cuts is not None) == (size is as_if_large)
    value = F.col("value")
    assert (
        collect_multiset(
            ordering.scan(
                df, {"latest": value}, {"next": F.col("index")}, {"total": value}
            )
        )
        == expected
    )
    assert collect_multiset(ordering.scan(df, {"latest": value})) == Counter(
        row[:5] for row in expected
    )


def test_scan_handles_group_split_into_tens_of_thousands_of_ranges(spark):
    df = spark.range(200_000).withColumn("key", F.lit(0))
    with as_if_large():
        ordering = Ordering.fit(df, ["key"], ["id"])
    assert ordering.most_cuts > 60_000
    assert (
        ordering.scan(df, total_before={"earlier": F.lit(1)})
        .filter("earlier = id")
        .count()
        == 200_000
    )


def test_only_skewed_groups_are_split(spark):
    df = spark.range(600_000).selectExpr("if(id < 200000, -1, id div 10) AS key", "id")
    [(key, split_points)] = Ordering.fit(df, ["key"], ["id"]).cuts.collect()
    bounds = [0, *(point.id for point in split_points), 200_000]
    assert key == -1
    assert max(high - low for low, high in zip(bounds, bounds[1:])) < 80_000
