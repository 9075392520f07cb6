"""Tests that code lengths match a reference PPM implementation and distinguish languages."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm.corpus import sample_within_byte_limit
from basketry.llm.language_id import (
    ContextTree,
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
    keep_identified,
    extract_byte_ngrams,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    collect_ids_and_texts,
    edge_case_rows,
    prose,
)


def reference_ppm_bits(train_text, text, order):
    """Compute the code length in bits, byte by byte, using PPM with escape method C and exclusion."""
    train_text, text = (
        (" " * order + raw_text + " ").encode() for raw_text in (train_text, text)
    )
    bits = 0.0
    for pos in range(order, len(text)):
        excluded = set()
        for length in range(order, -1, -1):
            context = text[pos - length : pos]
            match_positions = (
                n
                for n in range(order, len(train_text))
                if train_text[n - length : n] == context
            )
            counts = Counter(train_text[n] for n in match_positions)
            denominator = sum(counts[byte] for byte in counts.keys() - excluded) + len(
                counts
            )
            if text[pos] in counts:
                bits -= math.log2(counts[text[pos]] / denominator)
                break
            if counts:
                bits -= math.log2(len(counts) / denominator)
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(1)
    rows = [
        (n, prose(rng, 60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        (None, None, "north"),
        (1, "1 2 3", "digits"),
        (2, "unlabelled words", None),
    ]
    return fit_language_identifier(make_documents(spark, rows, ", lang string"))


@pytest.mark.parametrize("order", [0, 2, 4, 7])
def test_code_lengths_match_reference_ppm(order):
    rng = Random(2)
    train_text = prose(rng, 80)
    texts = [prose(rng, 8), prose(rng, 5, "south"), "q"]
    tree = ContextTree.of(extract_byte_ngrams(pa.array([train_text]), order)[0], order)
    bits = LanguageIdentifier({"north": tree}, order).code_lengths(pa.array(texts))[
        :, 0
    ]
    assert bits == pytest.approx(
        [reference_ppm_bits(train_text, text, order) for text in texts]
    )
    for ngram in extract_byte_ngrams(pa.array(texts), order)[0]:
        continuations = ngram >> 8 << 8 | np.arange(256, dtype=np.uint64)
        assert np.exp2(-tree.code_lengths(continuations)).sum() == pytest.approx(1)


def test_classifies_unseen_texts_regardless_of_case_and_punctuation(spark, identifier):
    rng, languages = Random(3), list(SYLLABLES) * 30
    texts = [prose(rng, 4, language) for language in languages]
    texts[::2] = [text.upper().replace(" ", "!! 42 | ") for text in texts[::2]]
    # This text is mostly "south", but scoring only a prefix would classify it as "north".
    texts.append(f"{prose(rng, 2_000)} {prose(rng, 9_000, 'south')}")
    predictions = identify_languages(
        make_documents(spark, enumerate(texts)), identifier
    ).collect()
    assert sorted(identifier.trees) == sorted(SYLLABLES)
    assert {row.doc_id: row.lang_pred for row in predictions} == dict(
        enumerate([*languages, "south"])
    )
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*edge_case_rows(), (8, "12 – 34 €")]
    predictions = identify_languages(make_documents(spark, rows), identifier).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert to_multiset(
        [(row.doc_id, row.lang_pred == "und") for row in predictions]
    ) == to_multiset(expected)
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, identifier):
    known_language_rows = [(1, "kari stovel"), (1, "kari stovel"), (None, "шало вике")]
    docs_df = make_documents(
        spark, [*known_language_rows, (2, "ελληνικό κείμενο"), (3, "123"), (4, None)]
    )
    assert to_multiset(
        collect_ids_and_texts(keep_identified(docs_df, identifier), docs_df)
    ) == to_multiset(known_language_rows)
    untrained_identifier = fit_language_identifier(
        docs_df.selectExpr("*", "string(NULL) AS lang")
    )
    assert keep_identified(docs_df, untrained_identifier).count() == 4
    assert to_multiset(
        identify_languages(docs_df, untrained_identifier).drop("doc_id")
    ) == {("und", 0): 6}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    examples_df = spark.range(4_000).selectExpr(
        "if(id < 200, 0, 1) AS label", "lpad(id, 50) AS text"
    )
    sample = sample_within_byte_limit(examples_df.union(examples_df), 10_000)
    assert all(
        90 <= count <= 100 for count in Counter(sample["label"].to_pylist()).values()
    )
    assert sample == sample_within_byte_limit(examples_df.repartition(5), 10_000)
