import re
from random import Random

import pytest

from tenantsync.llm import license_scan
from tenantsync.llm.license_scan import WORD, match_templates, scan_licenses
from tests.helpers import collect_multiset, get_physical_plan
from tests.llm.corpus import documents, prose


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = Random(3)
    templates = [
        (f"label{i}", prose(i, rng.randint(1, 14), vocabulary=25)) for i in range(15)
    ]
    texts = [
        [prose(100 * i + j, rng.randint(1, 30), vocabulary=30) for j in range(3)]
        for i in range(1, 41)
    ]
    docs = documents(
        spark, *((doc_id, ".\n".join(blocks)) for doc_id, blocks in enumerate(texts))
    )
    expected = {
        (doc_id, block_index, template_index, containment): 1
        for doc_id, blocks in enumerate(texts)
        for block_index, block in enumerate(blocks)
        for template_index, (_, template) in enumerate(templates)
        if (
            containment := len({*template.split()} & {*block.split()})
            / len({*template.split()})
        )
        >= threshold
    }
    matches = match_templates(docs, templates, threshold)
    assert (
        expected
        and collect_multiset(matches, "doc_id", "block", "template", "containment")
        == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(matches)
    )


def test_assigns_most_specific_license_label(spark):
    notices = {
        "# This work is licensed under the GNU\n# General Public License, version 3.": "gpl-3",
        "Licensed under the GNU Affero General Public License, version 3": "agpl-3",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc-sa",
        "Released under the BSD license.": "",
        "All seats are reserved.\nYou have rights.": "",
    }
    result = scan_licenses(documents(spark, *enumerate(notices)))
    assert {row.doc_id: ",".join(row.labels) for row in result.collect()} == dict(
        enumerate(notices.values())
    )


def test_matches_phrases_across_lines_and_at_text_boundaries(spark):
    docs = documents(spark, (1, "CC-BY\nNC, cc by é nc; cc_by_nc"))
    (row,) = scan_licenses(docs, {"cc by nc": "short"}).collect()
    assert (row.n_words, row.places, row.labels, row.containment) == (
        10,
        [(0, "short"), (7, "short")],
        ["short"],
        0,
    )


def test_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (3, "other"),
        (4, "x " * 300_000 + notice),
    ]
    result = scan_licenses(documents(spark, *rows)).selectExpr(
        "doc_id", "n_words", "array_join(labels, ',')"
    )
    expected = {
        (1, 0, ""): 1,
        (2, 0, ""): 1,
        (None, 5, "mit"): 1,
        (3, 5, "mit"): 2,
        (3, 1, ""): 1,
    }
    assert collect_multiset(result) == expected | {(4, 300_005, "mit"): 1}
    assert scan_licenses(documents(spark)).isEmpty()


def test_tokenization_and_block_splitting_handle_arbitrary_characters(spark):
    # Fuzz input: every ASCII character, non-ASCII whitespace and letters, and frequent line breaks.
    rng = Random(5)
    fragments = [
        *map(chr, range(128)),
        *"\x85\xa0  Éß漢😀",
        *[*"\n\n\n\r\t  .!?#*/;-", "Free", " free"] * 15,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    docs = documents(spark, *enumerate(texts))
    words_by_doc = [re.findall(WORD, text.lower()) for text in texts]
    result = scan_licenses(docs, {"free": "phrase"}, [("template", "free")]).select(
        "doc_id", "n_words", "places.word"
    )
    assert sorted(map(tuple, result.collect())) == [
        (doc_id, len(words), [i for i, word in enumerate(words) if word == "free"])
        for doc_id, words in enumerate(words_by_doc)
    ]
    assert collect_multiset(
        match_templates(docs, [("template", "free")]), "doc_id", "block"
    ) == {
        (doc_id, block_index): 1
        for doc_id, text in enumerate(texts)
        for block_index, block in enumerate(
            re.split(r"(?:[.!?][ \t\r]*|\n[ \t\r#*/;-]*)\n", text.lower())
        )
        if "free" in re.findall(WORD, block)
    }


def test_plan_avoids_per_word_regex_extraction(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        license_scan,
        "materialize",
        lambda df, _: plans.append(get_physical_plan(df)) or df,
    )
    scan_licenses(
        documents(spark, (1, "free to use")),
        {"to use": "phrase"},
        [("template", "free")],
    )
    assert len(plans) == 1 and "regexp_extract_all" not in plans[0]


def test_tied_templates_return_both_labels(spark):
    result = scan_licenses(
        documents(spark, (1, "free to use")),
        templates=[("a", "free to use"), ("b", "use to free")],
    )
    assert result.first().labels == ["a", "b"]
