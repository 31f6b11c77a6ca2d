"""Test approximate jobs against exact results computed by brute force."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenantsync.jobs import audits, estimates
from tenantsync.jobs.clinic import SCHEMA_OF
from tenantsync.operators import sketches
from tenantsync.operators.forecast import forecast_volumes
from tenantsync.operators.reconcile import compute_control_totals, spot_check
from tenantsync.plans.match_model import MatchModel
from tests.helpers import collect_multiset, day, create_df, run_sql, values
from tests.shop import ORDER_SCHEMA, ORDERS


@pytest.fixture(params=["generated", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def without_tenant(record):
    return repr({name: value for name, value in record.items() if name != "tenant"})


def assert_near_rank(estimate, population, rank, tolerance):
    count = len(population)
    assert estimate in population
    assert (
        sum(value < estimate for value in population) <= (rank + tolerance) * count + 1
    )
    assert (
        sum(value <= estimate for value in population) >= (rank - tolerance) * count - 1
    )


def test_approx_consolidated_size(spark, data_dir):
    result = {
        row.source_table: row
        for row in estimates.approx_consolidated_size(spark, data_dir).collect()
    }
    for table_name in SCHEMA_OF:
        rows = records(data_dir, table_name)
        assert result[table_name].source_rows == len(rows)
        assert result[table_name].distinct_rows == pytest.approx(
            len(set(map(without_tenant, rows))), rel=0.03, abs=2
        )


def test_distinct_row_estimate_distinguishes_nulls_and_empty_values(spark):
    df = create_df(
        spark,
        "a string, b string, c array<string>",
        *(("x", None, None), (None, "x", None), ("", None, None)),
        *((None, None, items) for items in (None, [], [None], [None, None], [""])),
    )
    assert tuple(sketches.estimate_distinct_rows(df.union(df)).first()) == (16, 8)


def test_approx_tenant_overlap(spark, data_dir):
    row_sets = defaultdict(set)
    for record in records(data_dir, "procedure_code"):
        row_sets[record["tenant"]].add(without_tenant(record))
    expected = {
        (a, b): len(row_sets[a] & row_sets[b]) / len(row_sets[a] | row_sets[b])
        for a, b in combinations(sorted(row_sets), 2)
    }
    result = {
        (a, b): similarity
        for a, b, similarity in estimates.approx_tenant_overlap(
            spark, data_dir
        ).collect()
    }
    assert result == pytest.approx(expected, abs=0.05)


def test_tenant_overlap_is_accurate_beyond_sketch_capacity(spark):
    first_df = spark.range(150_000)
    second_df = spark.range(100_000, 200_000)
    df = first_df.withColumn("tenant", F.lit("a")).union(
        second_df.withColumn("tenant", F.lit("b"))
    )
    assert sketches.estimate_tenant_overlap(df).first().similarity == pytest.approx(
        0.25, abs=0.04
    )


def test_approx_commit_lag(spark, data_dir):
    lags_by_tenant = defaultdict(list)
    for row in records(data_dir, "observation"):
        if row["created_at"]:
            lags_by_tenant[row["tenant"]].append(
                (row["committed_at"] - row["created_at"]) // timedelta(microseconds=1)
            )
    result = estimates.approx_commit_lag(spark, data_dir).collect()
    assert len(result) == 4 * len(lags_by_tenant)
    for tenant, per_mille, row_count, lag in result:
        assert row_count == len(lags_by_tenant[tenant])
        assert_near_rank(lag, lags_by_tenant[tenant], per_mille / 1000, 0.001)


def test_approx_read_bounds(spark, data_dir):
    ids_by_tenant = defaultdict(list)
    for row in records(data_dir, "observation"):
        ids_by_tenant[row["tenant"]].append(row["id"])
    result = estimates.approx_read_bounds(spark, data_dir).collect()
    assert len(result) == 7 * len(ids_by_tenant)
    for tenant, boundary_number, boundary_id, row_count in result:
        assert row_count == len(ids_by_tenant[tenant])
        assert_near_rank(boundary_id, ids_by_tenant[tenant], boundary_number / 8, 0.001)


def test_quantiles_are_accurate_beyond_sketch_capacity(spark):
    df = spark.range(2**62, 2**62 + 2_000_000).withColumn("tenant", F.lit("a"))
    quantiles = values(
        sketches.estimate_quantiles(df, F.col("id"), {1: 0.5, 2: 0.999}), "quantile"
    )
    assert [value - 2**62 for value in quantiles] == pytest.approx(
        [1_000_000, 1_998_000], abs=2000
    )


def test_approx_hot_keys(spark, data_dir):
    expected = set()
    for table_name, column in estimates.JOIN_COLUMNS:
        rows = records(data_dir, table_name)
        counts = Counter(
            (row["tenant"], str(row[column])) for row in rows if row[column] is not None
        )
        expected |= {
            (f"{table_name}.{column}", *key, n)
            for key, n in counts.items()
            if n > 0.002 * len(rows)
        }
    assert collect_multiset(
        estimates.approx_hot_keys(spark, data_dir)
    ) == dict.fromkeys(expected, 1)


def test_sampled_heavy_hitter_candidates_are_counted_exactly(spark):
    key_expr = "CASE WHEN id < 333333 THEN -1 WHEN id < 335334 THEN -2 WHEN id < 337334 THEN -3 WHEN id < 900000 THEN id END"
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(1_000_000).selectExpr(f"{key_expr} AS key"), ["key"], 0.002
    )
    assert dict(heavy_hitters_df.collect()) == {-1: 333_333, -2: 2001}


def test_approx_distinct_patients(spark, data_dir):
    _, expected_rows = run_sql(
        data_dir,
        """SELECT coalesce(tenant, '*'), coalesce(month, '*'), count(*), count(DISTINCT person)
           FROM (SELECT tenant, strftime(created_at, '%Y-%m') AS month, (tenant, patient_id) AS person FROM observation
                 WHERE patient_id IS NOT NULL AND created_at IS NOT NULL)
           GROUP BY CUBE (tenant, month)""",
    )
    result = sorted(estimates.approx_distinct_patients(spark, data_dir).collect())
    for actual, expected in zip(result, sorted(expected_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert actual.patients == pytest.approx(expected[3], rel=0.03, abs=2)


def test_approx_delete_probe(spark, data_dir):
    source_keys = {(row["tenant"], row["id"]) for row in records(data_dir, "patient")}
    landed_counts = Counter(
        (row["tenant"], row["id"])
        for row in records(data_dir, "landed_patient")
        if row["id"] is not None
    )
    expected = Counter(
        (*key, count) for key, count in landed_counts.items() if key not in source_keys
    )
    actual = collect_multiset(estimates.approx_delete_probe(spark, data_dir))
    assert actual <= expected
    assert len(expected - actual) <= 2


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bloom_filter_df = sketches.build_bloom_filter(spark.range(90_000), ["id"])
    missing_keys_df = sketches.find_keys_not_in_bloom_filter(
        spark.range(190_000), ["id"], bloom_filter_df
    )
    min_id, count = missing_keys_df.agg(F.min("id"), F.count("*")).first()
    assert bloom_filter_df.count() <= 30_001
    assert min_id >= 90_000
    assert count > 99_700


def test_reconcile_checksums(spark, data_dir):
    rows_by_tenant_day = defaultdict(lambda: ([], []))
    for side, table_name in enumerate(("patient", "landed_patient")):
        for row in records(data_dir, table_name):
            created_day = (
                row["created_at"].date().isoformat() if row["created_at"] else "none"
            )
            rows_by_tenant_day[row["tenant"], created_day][side].append(
                (row["id"], row["amount"], row["updated_at"])
            )
    result = audits.reconcile_checksums(spark, data_dir).collect()
    assert len(result) == len(rows_by_tenant_day)
    for row in result:
        source, landed = sides = rows_by_tenant_day[row.tenant, row.created_day]
        assert row[2:6] == (
            len(source),
            len(landed),
            *(sum(amount or 0 for _, amount, _ in side) for side in sides),
        )
        assert (
            row.matches
            == (Counter(source) == Counter(landed))
            == (row.source_checksum == row.landed_checksum)
        )


def test_checksums_detect_differing_duplicate_pairs_and_swapped_nulls(spark):
    schema = "tenant string, a int, b int, amount int"
    source_df = create_df(
        spark,
        schema,
        ("pair", 1, 1, 0),
        ("pair", 1, 1, 0),
        ("moved", 1, None, 0),
        ("same", 1, 2, 0),
    )
    landed_df = create_df(
        spark,
        schema,
        ("pair", 2, 2, 0),
        ("pair", 2, 2, 0),
        ("moved", None, 1, 0),
        ("same", 1, 2, 0),
    )
    assert values(
        compute_control_totals(source_df, landed_df, [], "amount", ["a", "b"]).filter(
            "matches"
        ),
        "tenant",
    ) == ["same"]


def test_spot_check_sample(spark, data_dir):
    patients = {(row["tenant"], row["id"]): row for row in records(data_dir, "patient")}
    patient_counts = Counter(tenant for tenant, _ in patients)
    landed_rows = records(data_dir, "landed_patient")
    result = audits.spot_check_sample(spark, data_dir).collect()
    expected_ranks = [
        (tenant, index + 1)
        for tenant, count in patient_counts.items()
        for index in range(min(count, 5))
    ]
    assert sorted(row[:2] for row in result) == sorted(expected_ranks)
    assert len({(row.tenant, row.id) for row in result}) == len(result)
    for row in result:
        patient = patients[row.tenant, row.id]
        timestamps = [
            landed["updated_at"]
            for landed in landed_rows
            if (landed["tenant"], landed["id"]) == (row.tenant, row.id)
        ]
        latest = max(filter(None, timestamps), default=None)
        assert row[3:] == (
            patient["full_name"],
            patient["updated_at"],
            len(timestamps),
            latest,
            patient_counts[row.tenant],
        )


def test_spot_check_samples_uniformly_and_ignores_row_order(spark):
    orders = [
        (f"tenant{tenant}", order_id, None, day(1))
        for tenant in range(500)
        for order_id in range(10)
    ]
    orders_df, reversed_df = (
        create_df(spark, ORDER_SCHEMA, *rows) for rows in (orders, orders[::-1])
    )
    sample = collect_multiset(
        spot_check(orders_df, orders_df, ORDERS, 2), "tenant", "id"
    )
    assert sample == collect_multiset(
        spot_check(reversed_df, orders_df, ORDERS, 2), "tenant", "id"
    )
    assert list(Counter(order_id for _, order_id in sample).values()) == pytest.approx(
        [100] * 10, abs=35
    )


def test_forecast_beats_mean_baseline_on_held_out_days(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    training_filter = "created_at >= '2024-01-01' AND created_at < '2024-03-18'"
    _, means = run_sql(
        data_dir,
        f"SELECT tenant, count(DISTINCT id) / 77 FROM observation WHERE {training_filter} GROUP BY 1",
    )
    _, volumes = run_sql(
        data_dir,
        "SELECT (tenant, created_at::DATE), count(DISTINCT id) FROM observation GROUP BY 1",
    )
    means, volumes = dict(means), dict(volumes)
    result = estimates.load_volume_forecast(spark, data_dir).collect()
    assert len(result) == 14 * len(means)
    assert all(row.actual_rows == volumes.get(row[:2], 0) for row in result)
    total_abs_error = sum(abs(row.predicted_rows - row.actual_rows) for row in result)
    assert total_abs_error < 0.6 * sum(
        abs(means[row.tenant] - row.actual_rows) for row in result
    )


def test_forecast_reproduces_weekly_seasonality_and_ignores_rows_outside_training_window(
    spark,
):
    weekly_pattern = [10, 20, 30, 40, 50, 0, 5]
    training_rows = [
        ("a", date(2024, 1, 1 + offset), volume)
        for offset, volume in enumerate(weekly_pattern * 2)
        if volume
    ]
    out_of_window_rows = [
        ("a", date(2024, 1, 15), 999),
        ("b", date(2023, 12, 31), 999),
        ("a", None, 999),
    ]
    volumes_df = create_df(
        spark,
        "tenant string, day date, volume bigint",
        *training_rows,
        *out_of_window_rows,
    )
    forecast_df = forecast_volumes(volumes_df, date(2024, 1, 1), date(2024, 1, 14), 7)
    assert [
        row.predicted_rows for row in sorted(forecast_df.collect())
    ] == pytest.approx(weekly_pattern)


def test_npi_suggestions_meet_precision_and_recall_on_held_out_records(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    valid_filter = "regexp_full_match(npi, '[0-9]{10}') AND npi <> '0000000000' AND created_at IS NOT NULL"
    _, labelled_rows = run_sql(
        data_dir,
        f"SELECT (tenant, id), npi, created_at FROM physician WHERE {valid_filter}",
    )
    training_npis = {
        npi for _, npi, created_at in labelled_rows if created_at < datetime(2024, 1, 1)
    }
    result = estimates.physician_match_model(spark, data_dir).collect()
    assert all(
        row.score is None if row.suggested_npi is None else 0 <= row.score <= 1
        for row in result
    )
    suggestions = {row[:2]: row.suggested_npi for row in result}
    holdout_pairs = [
        (npi, suggestions[key])
        for key, npi, created_at in labelled_rows
        if created_at >= datetime(2024, 1, 1)
    ]
    correct_count = sum(npi == suggestion for npi, suggestion in holdout_pairs)
    assert correct_count >= 0.9 * sum(
        suggestion is not None for _, suggestion in holdout_pairs
    )
    assert correct_count >= 0.85 * sum(npi in training_npis for npi, _ in holdout_pairs)


def test_match_model_is_deterministic_and_ignores_npi_of_scored_record(
    spark, warehouse, awkward_dir
):
    physicians_df = spark.read.parquet(f"{awkward_dir}/physician.parquet")
    model = MatchModel.stored_in(warehouse)
    model.train(physicians_df)
    first_result = collect_multiset(model.suggest(physicians_df))
    model.train(physicians_df.repartition(3))
    assert (
        collect_multiset(
            model.suggest(physicians_df.withColumn("npi", F.lit("1" * 10)))
        )
        == first_result
    )
    assert len(first_result) == physicians_df.count()
