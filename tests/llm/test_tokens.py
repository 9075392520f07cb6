"""Token ids match the reference tokenizer and are preserved by compression, storage and packing."""

from __future__ import annotations

import os
from functools import cache
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from basketry.llm import pfor, token_files, tokenizing
from basketry.llm.packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_in_hilbert_order,
)
from basketry.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from basketry.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from tests.comparing import to_multiset
from tests.llm.corpora import SYLLABLES, make_documents, edge_case_rows, prose

END_ID = 50_256
FRAGMENTS = [*"aZé×中7 \t\n\r\x0b\x1c\x85  　'.,<|", "  ", "'s", "'ll", "<|endoftext|>"]


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ids_of(text, name=DEFAULT_TOKENIZER):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, END_ID]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def encode_to_lists(encoder, texts):
    [(_, ids, offsets)] = encoder.encode([pa.record_batch({"text": texts})])
    return [document.tolist() for document in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder.from_file(spark, END_ID)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_to_lists(encoder, texts) == list(map(ids_of, texts))


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoding_matches_each_tokenizer_when_cache_is_full(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 1_000)
    encoder = Encoder.from_file(
        spark, END_ID, os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    for seed in range(3):
        texts = [prose(Random(seed), 200).title(), ""]
        assert encode_to_lists(encoder, texts) == [ids_of(text, name) for text in texts]


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_pfor_round_trips_full_segments_and_ranges(percentile):
    rng = np.random.default_rng(percentile)
    for size, bits in product([0, 1, 127, 128, 129, 1_000], range(33)):
        values = rng.integers(2**bits, size=size, dtype=np.uint32)
        values[rng.random(size) < 0.03] = 2**32 - 1
        segment = pfor.encode(values, percentile)
        start, stop = rng.integers(size + 5, size=2).tolist()
        assert np.array_equal(pfor.decode(segment), values)
        assert np.array_equal(pfor.decode(segment, start, stop), values[start:stop])


def test_pfor_compresses_large_values_with_outliers_and_rejects_invalid_input():
    values = np.random.default_rng(1).integers(10**9, 10**9 + 16, 12_800, np.uint32)
    values[::50] += 10**6
    assert len(pfor.encode(values)) < 0.7 * len(values)
    with pytest.raises(ValueError):
        pfor.decode(b"made-up bytes of another format")


def test_token_files_store_all_rows_sorted_by_doc_id(
    spark, encoder, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(token_files, "IDS_PER_SEGMENT", 500)
    rng = Random(2)
    output_dir = str(tmp_path / "tokens")
    rows = [
        *edge_case_rows(),
        *((n, prose(rng, n)) for n in rng.sample(range(10, 200), 100)),
    ]
    write_token_files(make_documents(spark, rows), output_dir, encoder)
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert to_multiset(
        [(row.doc_id, unpack_ids(row.ids)) for row in actual]
    ) == to_multiset([(doc_id, ids_of(text)) for doc_id, text in rows])
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*sorted_doc_ids, None, None, None]
    assert actual[0].start == 0 and all(
        a.start + a.n_tokens == b.start for a, b in pairwise(actual)
    )

    tokens = unpack_ids(b"".join(row.ids for row in actual))
    chunks = sorted(
        read_token_range(
            spark, output_dir, len(tokens) - 3_000, len(tokens) - 7
        ).collect()
    )
    assert (
        len(chunks) > 1
        and unpack_ids(b"".join(chunk.ids for chunk in chunks)) == tokens[-3_000:-7]
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents(spark, rows), output_dir, encoder)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_is_lossless_contiguous_and_independent_of_partitioning(
    spark, encoder, as_if_huge
):
    docs_df = make_documents(spark, edge_case_rows())
    seq_length = 100
    packed_df = pack_in_hilbert_order(docs_df, encoder, seq_length)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    rebuilt_docs, tokens = [], []
    for chunk in chunks:
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert divmod(len(tokens), seq_length) == (chunk.sequence_id, chunk.offset)
        assert (
            chunk.start == len(rebuilt_docs[-1][2])
            and chunk.offset + chunk.length <= seq_length
        )
        rebuilt_docs[-1][2].extend(unpack_ids(chunk.ids))
        tokens += unpack_ids(chunk.ids)
    expected = [
        (doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(rebuilt_docs) == to_multiset(expected)
    assert to_multiset(
        pack_in_hilbert_order(docs_df.coalesce(1), encoder, seq_length)
    ) == to_multiset(chunks)

    sequences = sorted(assemble_sequences(packed_df, 7, seq_length).collect())
    padding = [7] * (-len(tokens) % seq_length)
    assert unpack_ids(b"".join(row.ids for row in sequences)) == tokens + padding


def test_packing_clusters_similar_documents(spark, encoder):
    rng, languages = Random(3), list(SYLLABLES) * 40
    docs_df = make_documents(
        spark, enumerate(prose(rng, 400, language) for language in languages)
    )
    first_chunks_df = (
        pack_in_hilbert_order(docs_df, encoder)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    language_runs = groupby(languages[row.doc_id] for row in first_chunks_df.collect())
    assert len(list(language_runs)) <= 15
