"""Tests for benchmark decontamination, including substituted values. All questions are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest

from basketry.llm import decontamination
from basketry.llm.decontamination import check_contamination, drop_contaminated
from tests.comparing import to_multiset
from tests.llm.corpora import (
    make_documents,
    collect_ids_and_texts,
    edge_case_rows,
    prose,
)
from tests.measuring import measure_work

QUESTION = (
    "{} walks {} {} to the market with {}, and then {} carries the basket home while {} rests. "
    "How far does {} walk in all?"
)
ORIGINAL = QUESTION.format("Ann", 3, "miles", "Bob", "Ann", "Bob", "Ann")
SHORT_ITEM = "which river runs through both deserts"
FILLER = prose(Random(1), 40)
LEAKS = {
    "verbatim": f"{FILLER} é {ORIGINAL} {FILLER}",
    "at the end of a long text": f"{prose(Random(2), 30_000)} {ORIGINAL}",
    "in capitals": ORIGINAL.upper(),
    "in lower case with other signs": ORIGINAL.lower().replace(" ", " |\n"),
    "other values": QUESTION.format(
        "Émile", "1,250.5", "km", "Zoë", "Émile", "Zoë", "Émile"
    ),
    "number in words": QUESTION.format(
        "Bob", "twelve", "yards", "Ann", "Bob", "Ann", "Bob"
    ),
    "in part": " ".join(ORIGINAL.split()[3:18]),
    "short item": f"{FILLER} {SHORT_ITEM}?",
}
CLEAN = {
    "unrelated": FILLER,
    "inconsistent slots": QUESTION.format("Ann", 3, "miles", "Bob", "Cy", "Dee", "Eve"),
    "a common phrase": " ".join(ORIGINAL.split()[4:13]),
    "another story": re.sub("market|carries|rests", "swims", ORIGINAL),
    "too short an item": "yes or no",
    "a list of other names": "Ida Jo Kim Lee Max Ned Oda Pia Quin",
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    items = [
        (1, ORIGINAL),
        (1, ORIGINAL),
        (None, SHORT_ITEM),
        (3, None),
        (4, ""),
        (5, "yes or no"),
    ]
    items.append((6, "Abe Bea Cal Dot Eli Fay Gus Hal Ivy"))
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("filter_cells", [1, 2**20])
def test_detects_contamination_without_false_positives(
    spark, benchmark_items, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_CELLS", filter_cells)
    case_names, texts = zip(*(LEAKS | CLEAN).items())
    results = check_contamination(
        make_documents(spark, enumerate(texts)), benchmark_items
    ).collect()
    results_by_case = {case_names[row.doc_id]: row for row in results}
    assert {name: row.n_items for name, row in results_by_case.items()} == {
        name: name in LEAKS for name in case_names
    }
    verbatim = results_by_case["verbatim"]
    substituted = results_by_case["other values"]
    assert LEAKS["verbatim"][verbatim.start : verbatim.end] == ORIGINAL.rstrip("?")
    assert (verbatim.item_id, verbatim.coverage, verbatim.changed_slots) == (1, 1, 0)
    assert (substituted.item_id, substituted.coverage, substituted.changed_slots) == (
        1,
        1,
        7,
    )
    assert results_by_case["in part"].matched_words == 15


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(
    spark, benchmark_items
):
    contaminated_rows = [(7, ORIGINAL), (7, ORIGINAL), (None, LEAKS["other values"])]
    docs_df = make_documents(spark, [*edge_case_rows(), *contaminated_rows])
    assert to_multiset(
        collect_ids_and_texts(drop_contaminated(docs_df, benchmark_items), docs_df)
    ) == to_multiset(edge_case_rows())
    flags_df = check_contamination(docs_df, benchmark_items).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(flags_df) == to_multiset(
        [
            (row[0], row in contaminated_rows)
            for row in [*edge_case_rows(), *contaminated_rows]
        ]
    )


def test_empty_benchmark_drops_no_rows(spark, benchmark_items):
    docs_df = make_documents(spark, [(1, ORIGINAL)])
    assert drop_contaminated(docs_df, benchmark_items.limit(0)).count() == 1


def as_benchmark(spark, texts):
    return make_documents(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "item_id"
    )


def test_number_heavy_questions_fully_match_with_substituted_values(spark):
    templates = [
        "{} drives {} miles in {} hours {} minutes. How far in {} hours?",
        "{} runs {} miles {} yards in {} hours {} minutes {} seconds, then {} miles.",
        "{} wants the mean of {}, {}, {}, {}, {}, {}, {}, {}, {}, {}.",
    ]
    benchmark_df = as_benchmark(
        spark, [template.format("Tom", *range(2, 12)) for template in templates]
    )
    variants = [template.format("Sue", *range(20, 30)) for template in templates]
    hard_negatives = [
        " ".join(map(str, range(40))),
        "Sue of " + " ".join(map(str, range(40))),
    ]
    docs_df = make_documents(
        spark,
        enumerate(f"{FILLER} {text} {FILLER}" for text in variants + hard_negatives),
    )
    result_df = check_contamination(docs_df, benchmark_df).select(
        "doc_id", "item_id", "coverage"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, None, None), (4, None, None)]
    )


def test_number_list_does_not_mask_match_or_inflate_shuffle(spark):
    passage = prose(Random(5), 15)
    benchmark_df = as_benchmark(spark, [f"{passage} 1 2 3 4 5 {'7 ' * 200}"])
    docs_df = make_documents(
        spark, [(1, f"{passage} {' '.join(map(str, range(2_000)))}")]
    )
    results = []
    metrics = measure_work(
        spark,
        lambda: results.extend(check_contamination(docs_df, benchmark_df).collect()),
    )
    assert [row.matched_words for row in results] == [20] and metrics.shuffled < 10_000
