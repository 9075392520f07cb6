"""Tests that span deduplication keeps only the first occurrence of a repeated sentence span."""

from __future__ import annotations

from itertools import accumulate
from random import Random

from basketry.llm.sentence_spans import SpanRule, drop_repeated_spans
from tests.comparing import to_multiset
from tests.llm.corpora import make_documents, edge_case_rows, prose


def find_reference_spans(sentences, rule):
    """Yield each span's word offsets and fully covered sentences, extending one sentence at a time."""
    bounds = list(
        accumulate((len(sentence.split()) for sentence in sentences), initial=0)
    )
    for offsets, direction in ((bounds, 1), (bounds[::-1], -1)):
        for i, anchor in enumerate(offsets):
            for num_sentences, boundary in enumerate(offsets[i + 1 :], start=1):
                num_words = abs(boundary - anchor)
                if num_words >= rule.enough_words or (
                    num_sentences >= rule.sentences and num_words >= rule.words
                ):
                    num_words = (
                        num_words
                        if num_sentences == 1
                        else min(num_words, rule.enough_words)
                    )
                    start, end = sorted([anchor, anchor + direction * num_words])
                    sentence_indices = [
                        n for n in range(len(sentences)) if start <= bounds[n] < end
                    ]
                    yield start, end, tuple(
                        n for n in sentence_indices if bounds[n + 1] <= end
                    )
                    break


def brute_force_span_dedup(corpus, rule):
    seen = set()
    for doc_id, sentences in enumerate(corpus):
        tokens, dropped_indices = "".join(sentences).lower().split(), set()
        for start, end, sentence_indices in sorted(
            set(find_reference_spans(sentences, rule))
        ):
            if tuple(tokens[start:end]) in seen:
                dropped_indices.update(sentence_indices)
            seen.add(tuple(tokens[start:end]))
        yield doc_id, "".join(
            sentence for n, sentence in enumerate(sentences) if n not in dropped_indices
        )


def test_span_dedup_matches_brute_force(spark, as_if_huge):
    rng = Random(1)
    rule = SpanRule(sentences=3, words=6, enough_words=9)
    terminators = [". ", "?\n", '!" ', "\n\n", ".)  "]
    sentence_pool = [
        prose(rng, num_words, "south") + rng.choice(terminators)
        for num_words in [1, 2, 3, 4, 11] * 3
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 15)) for _ in range(150)]
    results = drop_repeated_spans(
        make_documents(spark, enumerate(map("".join, corpus))), rule
    ).collect()
    assert to_multiset([row[:2] for row in results]) == to_multiset(
        brute_force_span_dedup(corpus, rule)
    )
    for row in results:
        text_bytes = bytearray("".join(corpus[row.doc_id]).encode())
        assert row.removed_bytes == len(text_bytes) - len(row.text.encode())
        for start, end in reversed(row.removed_spans):
            del text_bytes[start:end]
        assert text_bytes.decode() == row.text


def test_detects_duplicates_starting_mid_sentence_and_keeps_short_phrases(spark):
    rng = Random(2)
    opening, middle, closing = (prose(rng, num_words) for num_words in (24, 4, 23))
    passage = f"{opening}. {middle}. {closing}"
    short_phrases = "Yes. No. Thank you."
    rows = [
        (1, f"{short_phrases} First {passage} here."),
        (2, f"{short_phrases} Then {passage.upper()} there."),
    ]
    texts_by_id = dict(
        drop_repeated_spans(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts_by_id == {
        1: rows[0][1],
        2: rows[1][1].replace(f"{middle.upper()}. ", ""),
    }


def test_preserves_edge_case_texts_unless_duplicated_at_lower_id(spark):
    duplicate_text = edge_case_rows()[6][1]
    expected = [
        (doc_id, "" if (doc_id, text) == (None, duplicate_text) else text or "")
        for doc_id, text in edge_case_rows()
    ]
    result_df = drop_repeated_spans(make_documents(spark, edge_case_rows()))
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected)
