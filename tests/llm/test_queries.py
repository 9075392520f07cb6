"""End-to-end tests of each operator and the pipeline on full snapshots with default settings."""

from __future__ import annotations

import zlib
from random import Random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketry.llm import queries
from basketry.sources.scratch import materialize
from basketry.sqltext import load_sql
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import make_documents, collect_ids_and_texts, prose
from tests.running import start_cases

# The last text is deliberately invalid UTF-8. Each text is also a benchmark item.
DEGENERATE_TEXTS = {
    "no_rows": [],
    "no_words": [None, b""],
    "damaged": [b"a text \xff that was cut in a letter \xc3"],
}


def table(shop, name):
    return pd.read_parquet(f"{shop}/{name}.parquet")


def assert_fold(found, num_folds, held_out_fold):
    fold_ids = found.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds
    )
    assert found.held_out.equals(fold_ids == held_out_fold)


def beats_token_counts(found, shop):
    assert_fold(found, 10, 0)
    held_out_pdf = found[found.held_out]
    assert (found.train_tokens == found.n_tokens[~found.held_out].sum()).all()
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() > 0.15 * held_out_pdf.n_tokens.sum()


def agrees_with_toxic_labels(found, shop):
    assert_fold(found, 5, 0)
    eval_pdf = found[found.held_out].merge(table(shop, "labels"))
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() >= 0.8
    assert eval_pdf.predicted[eval_pdf.toxic == 0].mean() <= 0.05


def agrees_with_languages(found, shop):
    assert_fold(found, 4, 2)
    eval_pdf = found[found.held_out].merge(table(shop, "documents"))
    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() >= 0.98


def flags_the_documents_that_quote_an_item(found, shop):
    docs_pdf = table(shop, "documents")
    benchmark_texts = table(shop, "benchmark").text
    contaminated_ids = docs_pdf.doc_id[
        docs_pdf.text.map(lambda text: any(item in text for item in benchmark_texts))
    ]
    assert set(found.doc_id[found.contaminated]) == set(contaminated_ids) != set()


def groups_at_least_the_copies(found, shop):
    components_by_text = (
        found.merge(table(shop, "documents")).groupby("text").component_id
    )
    assert (
        components_by_text.nunique() == 1
    ).all() and found.component_id.nunique() < components_by_text.ngroups


def keeps_one_of_each_text(found, shop):
    assert found.kept.sum() == table(shop, "documents").text.nunique()


def removes_a_little_text(found, shop):
    assert (
        0.8
        < found.text.str.len().sum() / table(shop, "documents").text.str.len().sum()
        < 1
    )


def lies_end_to_end(found, shop):
    found = found.sort_values("doc_id")
    assert (found.start + found.n_tokens).equals(found.n_tokens.cumsum())


def fills_all_but_the_last_sequence(found, shop):
    assert (found.groupby("sequence_id").length.sum().iloc[:-1] == 2048).all()


QUERY_CHECKS = {
    corpus_pipeline.run: fills_all_but_the_last_sequence,
    queries.language_model_scores: beats_token_counts,
    queries.exact_copy_groups: keeps_one_of_each_text,
    queries.toxicity_scores: agrees_with_toxic_labels,
    queries.benchmark_leaks: flags_the_documents_that_quote_an_item,
    queries.language_predictions: agrees_with_languages,
    queries.texts_without_template_lines: removes_a_little_text,
    queries.stored_token_ids: lies_end_to_end,
    queries.packed_pieces: fills_all_but_the_last_sequence,
    queries.near_copy_groups: groups_at_least_the_copies,
    queries.texts_without_repeated_spans: removes_a_little_text,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, larger_shop):
    def check_query(query):
        result_pdf = query(spark, larger_shop).toPandas()
        if query is not corpus_pipeline.run:
            assert set(result_pdf.doc_id) == set(table(larger_shop, "documents").doc_id)
        QUERY_CHECKS[query](result_pdf, larger_shop)

    yield from start_cases(request, check_query)


@pytest.mark.parametrize("query", QUERY_CHECKS)
def test_query_output_passes_checks(outcomes, request, query):
    outcomes[request.node.name].result()


@pytest.fixture(scope="module")
def barren_outcomes(request, spark, tmp_path_factory):
    snapshot_dirs = {name: tmp_path_factory.mktemp(name) for name in DEGENERATE_TEXTS}
    for name, texts in DEGENERATE_TEXTS.items():
        ids = pa.array(range(len(texts)), pa.int64())
        text_array = pa.array(texts, pa.binary())
        columns = {
            "doc_id": ids,
            "item_id": ids,
            "toxic": ids,
            "lang": ids.cast(pa.string()),
        }
        for filename in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
            pq.write_table(
                pa.table(columns | {"text": text_array.view("string")}),
                snapshot_dirs[name] / filename,
            )

    def check_query(query, corpus):
        results = query(spark, str(snapshot_dirs[corpus])).collect()
        texts = DEGENERATE_TEXTS[corpus]
        expected_ids = [] if query is corpus_pipeline.run else range(len(texts))
        assert sorted(row.doc_id for row in results) == list(expected_ids)

    yield from start_cases(request, check_query)


@pytest.mark.parametrize("corpus", DEGENERATE_TEXTS)
@pytest.mark.parametrize("query", QUERY_CHECKS)
def test_query_handles_empty_or_malformed_corpus(
    barren_outcomes, request, query, corpus
):
    barren_outcomes[request.node.name].result()


def test_exact_duplicate_groups_match_reference_sql(spark, small_shop):
    sql = load_sql("llm/exact_copy_groups")
    assert_matches_sql(queries.exact_copy_groups(spark, small_shop), sql, small_shop)


def test_each_pipeline_stage_drops_only_expected_rows(spark, tmp_path):
    rng = Random(1)
    duplicate_text, near_duplicate_text, benchmark_text, null_id_text = (
        prose(rng, 80) for _ in range(4)
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [
        (20, duplicate_text),
        (30, near_duplicate_text),
        (None, null_id_text),
        (20, prose(rng, 20_000)),
    ]
    expected_drops = {
        "language_id": [(1, None), (2, ""), (None, "12 34")],
        "exact_dedup": [
            (3, duplicate_text),
            (20, duplicate_text),
            (None, duplicate_text),
        ],
        "jaccard_join": [
            (31, f"{near_duplicate_text} kari"),
            (None, f"vel {near_duplicate_text}"),
        ],
        "decontamination": [(4, f"{prose(rng, 200)} {benchmark_text}")],
    }
    clean_rows, rows = rows, sum(expected_drops.values(), rows)
    labeled_rows = [(*row, None if row[0] is None else "north") for row in rows]
    docs_df = make_documents(spark, labeled_rows, ", lang string")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert to_multiset(rows) - to_multiset(
            collect_ids_and_texts(filtered_df, docs_df)
        ) == to_multiset(expected_drops[name]), name
        docs_df, rows = filtered_df, collect_ids_and_texts(filtered_df, docs_df)
    assert to_multiset(rows) == to_multiset(clean_rows)
    first_chunks_df = (
        packing_stage(spark, docs_df, str(tmp_path)).where("start = 0").select("doc_id")
    )
    assert to_multiset(first_chunks_df) == to_multiset([row[:1] for row in clean_rows])
