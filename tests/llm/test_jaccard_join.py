"""Tests that the Jaccard similarity join has no false positives or false negatives."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from basketry.llm import jaccard_join, link_counts, queries
from basketry.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    make_documents,
    collect_ids_and_texts,
    edge_case_rows,
    split_ascii_words,
    prose,
    words,
)
from tests.measuring import measure_work


def shingles(text, shingle_size=5):
    tokens = split_ascii_words(text)
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(1, len(tokens) - shingle_size + 1))
    } - {()}


def links(left, right, threshold_pct=80):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def brute_force_clusters(rows, shingle_size=5, threshold_pct=80):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if j not in clusters[i] and links(
            shingle_sets[i], shingle_sets[j], threshold_pct
        ):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingle_set, cluster in zip(rows, shingle_sets, clusters):
        yield doc_id, len(shingle_set), min(
            {rows[member][0] for member in cluster} - {None}, default=None
        )


def apply_random_edits(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


def test_clusters_match_brute_force_on_chains_skew_and_edge_cases(spark, as_if_huge):
    rng = Random(1)
    base_text = prose(rng, 90)
    passage = prose(rng, 60)
    chain = [prose(rng, 70)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *chain,
        *[base_text] * 20,
        *(apply_random_edits(rng, base_text, n % 4) for n in range(80)),
    ]
    texts += [f"{prose(rng, n // 2)} {passage}" for n in range(40)]
    # An overlap of 8/10 shingles is exactly at the threshold; 7/9 is just below it.
    boundary_cases = [("a", 14), ("a", 12), ("b", 13), ("b", 11)]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(length))
        for prefix, length in boundary_cases
    ]
    texts += ["Two Words", "two  words", "two words more"]
    rows = [*enumerate(rng.sample(texts, len(texts)), start=100), *edge_case_rows()]
    assert to_multiset(
        find_near_duplicate_groups(make_documents(spark, rows))
    ) == to_multiset(brute_force_clusters(rows))


def test_links_and_clusters_match_brute_force_on_random_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 7)
    rng = Random(2)
    texts = [
        " ".join(map(str, rng.sample(range(30), rng.randint(5, 9)))) for _ in range(300)
    ]
    texts += [*texts[:40], "", ""]
    join = JaccardJoin.of(
        make_documents(spark, enumerate(texts)), words_per_shingle=1, percent=55
    )
    clusters_df = join.groups().selectExpr(
        "row.doc_id", "size", "first.doc_id AS component_id"
    )
    assert to_multiset(clusters_df) == to_multiset(
        brute_force_clusters(list(enumerate(texts)), 1, 55)
    )

    sets_by_id = {
        row.set_id: shingles(texts[row.row.doc_id], 1) for row in join.members.collect()
    }
    expected_links = {
        (a, b): len(sets_by_id[a] & sets_by_id[b]) / len(sets_by_id[a] | sets_by_id[b])
        for a, b in combinations(sorted(sets_by_id), 2)
        if links(sets_by_id[a], sets_by_id[b], 55)
    }
    actual_links = join.links().collect()
    assert len(actual_links) == len(expected_links) > 20
    assert {(link.a, link.b): link.jaccard for link in actual_links} == pytest.approx(
        expected_links
    )

    shingle_sets = [shingles(text, 1) for text in texts]
    expected_counts = [
        max(0, sum(links(left, right, 55) for right in shingle_sets) - 1)
        for left in shingle_sets
    ]
    assert to_multiset(
        join.link_counts().select("row.doc_id", "n_links")
    ) == to_multiset(enumerate(expected_counts))


def test_shuffle_scales_linearly_with_cluster_size(spark):
    rng = Random(3)
    base_text = " ".join(words(rng, 120))

    def assert_single_cluster(size):
        docs_df = make_documents(
            spark, enumerate(apply_random_edits(rng, base_text, 1) for _ in range(size))
        )
        assert to_multiset(
            find_near_duplicate_groups(docs_df).select("component_id")
        ) == {(0,): size}

    small_shuffle, large_shuffle = (
        measure_work(spark, lambda size=size: assert_single_cluster(size)).shuffled
        for size in (200, 1_600)
    )
    assert large_shuffle < 16 * small_shuffle


def test_keeps_one_row_per_cluster_and_all_empty_texts(spark):
    text = prose(Random(4), 100)
    rows = [
        (None, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (9, text),
        (5, "other"),
    ]
    docs_df = make_documents(spark, [*rows, (1, None), (2, "")])
    deduplicated_rows = collect_ids_and_texts(drop_near_duplicates(docs_df), docs_df)
    assert to_multiset(deduplicated_rows) == to_multiset(
        [(5, f"{text} more"), (5, "other"), (1, None), (2, "")]
    )


def test_snapshot_query_returns_cluster_and_link_count_per_row(spark, tmp_path):
    rng = Random(5)
    base_text = prose(rng, 90)
    rows = [
        *enumerate(
            (apply_random_edits(rng, base_text, n % 4) for n in range(40)), start=100
        ),
        *edge_case_rows(),
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    shingle_sets = [shingles(text) for _, text in rows]
    expected_counts = [
        max(0, sum(links(left, right) for right in shingle_sets) - 1)
        for left in shingle_sets
    ]
    expected = [
        (*cluster_row, count)
        for cluster_row, count in zip(brute_force_clusters(rows), expected_counts)
    ]
    assert to_multiset(queries.near_copy_groups(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_counts_links_without_materializing_pairs(spark):
    rng = Random(6)
    base_text = " ".join(words(rng, 120))
    num_docs = 1_600
    docs_df = make_documents(
        spark, enumerate(apply_random_edits(rng, base_text, 1) for _ in range(num_docs))
    )
    join, results = JaccardJoin.of(docs_df), []
    join.groups()
    metrics = measure_work(
        spark, lambda: results.append(to_multiset(join.link_counts().select("n_links")))
    )
    assert results == [{(num_docs - 1,): num_docs}] and metrics.shuffled < 20 * num_docs


def test_link_counts_are_exact_across_blocks_and_stripes(spark, monkeypatch):
    monkeypatch.setattr(link_counts, "KINDS_PER_BLOCK", 9)
    monkeypatch.setattr(link_counts, "BUNDLES_PER_STRIPE", 5)
    rng = Random(7)
    base_text = prose(rng, 90)
    chain = [prose(rng, 70)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *chain,
        *chain[:5],
        *(apply_random_edits(rng, base_text, n % 4) for n in range(80)),
    ]
    # Texts with a unique 3-word suffix match each other; with 15 words, they match only shorter texts.
    texts += [
        base_text + "".join(f" end{n}x{m}" for m in range(3 + n % 2 * 12))
        for n in range(10)
    ]
    shingle_sets = [shingles(text) for text in texts]
    expected_counts = [
        sum(links(left, right) for right in shingle_sets) - 1 for left in shingle_sets
    ]
    result_df = JaccardJoin.of(make_documents(spark, enumerate(texts))).link_counts()
    assert to_multiset(result_df.select("row.doc_id", "n_links")) == to_multiset(
        enumerate(expected_counts)
    )
