import re
from random import Random

import pytest

from tenantsync.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    find_candidate_alignments,
)
from tests.helpers import collect_multiset, create_df, get_physical_plan
from tests.llm.corpus import documents, prose, substitute_words, with_clashing_columns

BENCHMARK_ITEM = prose(1, 30)


def benchmark(spark, *rows):
    return with_clashing_columns(create_df(spark, "item_id long, text string", *rows))


def has_overlap(text, item):
    words, item_words = text.split(), item.split()
    for shift in range(-len(item_words), len(words)):
        matches = [
            0 <= i + shift < len(words) and words[i + shift] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 8 and any(
            sum(matches[i : i + 16]) >= min(13, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def test_overlaps_match_brute_force_alignment(spark):
    rng = Random(5)
    items = [prose(seed, rng.randint(6, 30), vocabulary=20) for seed in range(12)]
    texts = []
    for seed in range(150):
        excerpt = " ".join(rng.choice(items).split()[rng.randint(0, 4) :])
        mutated = substitute_words(excerpt, *rng.sample(range(30), rng.randint(0, 9)))
        texts.append(
            f"{prose(100 + seed, rng.randint(0, 5))} {mutated} {prose(300 + seed, 3)}"
        )
    overlaps = find_overlaps(
        documents(spark, *enumerate(texts)), benchmark(spark, *enumerate(items))
    )
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if has_overlap(text, item)
    }
    assert set(collect_multiset(overlaps, "doc_id", "item_id")) == expected
    assert 30 < len(expected) < 120


@pytest.mark.parametrize("common_above", [1, 3])
def test_finds_all_overlaps_when_items_share_prompts(spark, common_above):
    rng = Random(8)
    prompts = [
        prose(seed, num_words) for seed, num_words in enumerate([6, 7, 10, 12, 15])
    ]
    items = [
        f"{prose(20 + i, rng.choice([0, 0, 5]), 6)} {prompts[i % 5]} {prose(70 + i, i % 9, 6)}"
        for i in range(40)
    ]
    texts = [
        f"{prose(200 + i, i % 20)} {substitute_words(rng.choice(items), *rng.sample(range(24), i % 7))}"
        for i in range(200)
    ]
    docs = documents(spark, *enumerate(texts))
    rule = OverlapRule(common_above=common_above)
    overlaps = find_overlaps(docs, benchmark(spark, *enumerate(items)), rule)
    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if has_overlap(text, item)
    }
    assert set(collect_multiset(overlaps, "doc_id", "item_id")) == expected
    assert 50 < len({doc_id for doc_id, _ in expected}) < 180


def test_shared_prompt_does_not_cause_candidate_explosion(spark):
    prompt = prose(1, 12).split()
    items = [(i, [*prompt, *(f"own{i}x{pos}" for pos in range(9))]) for i in range(300)]
    texts = [
        *((i, [*prompt, *prose(i + 2, 9).split()]) for i in range(100)),
        (100, items[7][1]),
    ]
    docs = create_df(spark, "doc_key long, words array<string>", *texts)
    candidates = find_candidate_alignments(
        docs, create_df(spark, "item_key long, item_words array<string>", *items)
    )
    assert collect_multiset(candidates) == {(100, 7, 0): 1}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(candidates)
    )


def test_finds_overlap_without_six_consecutive_matching_words(spark):
    text = f"Three words first. {substitute_words(BENCHMARK_ITEM, 5, 11, 17, 23, 28).upper().replace(' ', ', ')}"
    overlaps = find_overlaps(
        documents(spark, (1, text)), benchmark(spark, (7, BENCHMARK_ITEM))
    )
    assert collect_multiset(overlaps) == {(1, 7, 3, 0, 30, 5): 1}
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(overlaps)
    )


def test_twelve_matching_words_are_below_overlap_threshold(spark):
    docs = documents(
        spark,
        *((count, " ".join(BENCHMARK_ITEM.split()[-count:])) for count in (12, 13)),
    )
    assert collect_multiset(
        find_overlaps(docs, benchmark(spark, (7, BENCHMARK_ITEM)))
    ) == {(13, 7, 0, 17, 13, 0): 1}


def test_short_and_long_items_are_compared_in_full(spark):
    long_item = prose(4, 5_000)
    docs = documents(
        spark,
        (1, f"{BENCHMARK_ITEM} {prose(5, 6_000)}"),
        (2, f"one more {long_item} {BENCHMARK_ITEM}"),
    )
    overlaps = find_overlaps(
        docs, benchmark(spark, (7, BENCHMARK_ITEM), (8, long_item))
    )
    assert collect_multiset(overlaps) == {
        (1, 7, 0, 0, 30, 0): 1,
        (2, 8, 2, 0, 5_000, 0): 1,
        (2, 7, 5_002, 0, 30, 0): 1,
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_edge_case_rows(spark):
    clean_rows = [(1, None), (2, ""), (3, "clean text")]
    docs = documents(
        spark,
        *clean_rows,
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (5, f"{prose(2, 150_000)} {BENCHMARK_ITEM}"),
    )
    items = benchmark(
        spark, (7, BENCHMARK_ITEM), (7, BENCHMARK_ITEM), (8, None), (None, "")
    )
    assert collect_multiset(find_overlaps(docs, items), "doc_id", "doc_start") == {
        (None, 0): 1,
        (4, 0): 1,
        (5, 150_000): 1,
    }
    assert collect_multiset(drop_contaminated(docs, items)) == collect_multiset(
        documents(spark, *clean_rows)
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark), benchmark(spark, (7, BENCHMARK_ITEM))
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, (1, BENCHMARK_ITEM)), benchmark(spark)
        ).count()
        == 1
    )
