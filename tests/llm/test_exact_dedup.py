"""Tests that documents share a deduplication key if and only if their texts are equal."""

from __future__ import annotations

import hashlib
from itertools import product

from basketry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import to_multiset
from tests.llm.corpora import make_documents, collect_ids_and_texts, edge_case_rows


def brute_force_dedup(rows):
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest


def test_distinct_texts_with_shared_blocks_are_not_duplicates(spark, as_if_huge):
    texts = [
        "".join(chars) for length in range(8) for chars in product("aé", repeat=length)
    ]
    rows = list(enumerate([*texts, *texts[::5], *["aééaé"] * 150]))
    assert to_multiset(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=3)
    ) == to_multiset(brute_force_dedup(rows))


def test_edge_case_rows_match_brute_force(spark):
    result_df = find_exact_duplicates(
        make_documents(spark, edge_case_rows()), block_bytes=2**16
    )
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(edge_case_rows()))


def test_keeps_one_row_per_distinct_text(spark):
    rows = [
        (1, "a"),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_rows = collect_ids_and_texts(drop_exact_duplicates(docs_df), docs_df)
    assert to_multiset(deduplicated_rows) == to_multiset(
        [(3, "a"), (3, "b"), (None, "c"), (5, "")]
    )
