"""Tests for removing lines whose template recurs across documents. Logs and names are synthetic."""

from __future__ import annotations

from random import Random

from basketry.llm.line_templates import drop_template_lines, find_recurring_lines
from tests.comparing import to_multiset
from tests.llm.corpora import make_documents, edge_case_rows, prose

NAMES = "ann bob cy dee eve fay gus hal ida jo kim lee".split()


def test_masks_variable_fields_and_drops_only_recurring_lines(spark, as_if_huge):
    rng, rows, expected = Random(1), [], []
    for n, name in enumerate(NAMES):
        boilerplate = [
            "All rights reserved.",
            f"  Comment posted by {name} at 12:{n}0 from the\tmobile app\r",
            f"2025-03-{n} worker{n} lost its connection",
        ]
        content = [
            f"Comment posted {prose(rng, 8)}",
            "",
            f"{n} {n * 7} {n * 9}",
            *["Only four documents have this."] * (3 * (n < 4)),
        ]
        rows.append(
            (
                n,
                "\n".join(
                    [
                        boilerplate[0],
                        *content[:2],
                        boilerplate[1],
                        *content[2:],
                        boilerplate[2],
                    ]
                ),
            )
        )
        expected.append((n, "\n".join(content), 3 + len(content), 3))
    docs_df = make_documents(spark, rows)
    assert to_multiset(drop_template_lines(docs_df)) == to_multiset(expected)
    assert to_multiset(
        find_recurring_lines(docs_df).select("template", "documents")
    ) == {
        ("All rights reserved.", 12): 12,
        ("Comment posted by <*> at <*> from the mobile app", 12): 12,
        ("<*> <*> lost its connection", 12): 12,
    }


def test_masks_low_cardinality_fields(spark):
    lines = [
        f"The file was moved by {a} to the desk of {b}"
        for a in NAMES[:6]
        for b in NAMES[6:]
    ]
    templates_df = find_recurring_lines(make_documents(spark, enumerate(lines))).select(
        "template"
    )
    assert to_multiset(templates_df) == {
        ("The file was moved by <*> to the desk of <*>",): 36
    }


def test_preserves_edge_case_texts_and_counts_duplicate_rows_once(spark):
    rows = [*edge_case_rows(), *[(8, "one row, six times")] * 6]
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0) for doc_id, text in rows
    ]
    rows += [(None, f"{name}\nback to top") for name in NAMES[:4]] + [
        (9, "back to top\n" * 20_000)
    ]
    expected += [(None, name, 2, 1) for name in NAMES[:4]] + [(9, "", 20_001, 20_000)]
    assert to_multiset(drop_template_lines(make_documents(spark, rows))) == to_multiset(
        expected
    )
