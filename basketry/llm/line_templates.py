"""Remove boilerplate lines by template mining, using built-in Spark functions.

As in the Drain log parser (He et al.), a fixed-depth tree routes each line to a leaf by its token
count and leading tokens. Lines in a leaf that match at most positions share a template, with
wildcards at the other positions. Drain processes lines sequentially; here templates are derived
from counts over the whole leaf, so the result is order-independent and no task has to hold a leaf
in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.corpus import raw_text, row_key
from basketry.sources.scratch import materialize

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Line parsing settings and the minimum document frequency for dropping a template.

    Tokens are split on whitespace, and those containing a digit are always masked as wildcards.
    ``similarity`` is the fraction of its tokens that a line must share with the others in its leaf.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5


def drop_template_lines(
    docs: DataFrame, config: TemplateTree = TemplateTree()
) -> DataFrame:
    """Drop recurring lines and return ``doc_id``, ``text``, ``n_lines`` and ``n_dropped`` per row.

    Every occurrence of a recurring line is removed, including the first, so deduplicate documents
    beforehand. Texts are split on line feeds and never truncated. Blank lines are kept, and a null
    text is treated as one empty line. Rows with the same id and text count as one document and get
    the same result; null ids are treated like any other id. Empty input returns no rows.
    """
    dropped_lines = (
        find_recurring_lines(docs, config)
        .groupBy("row")
        .agg(F.collect_set("line_no").alias("gone"))
    )
    joined = docs.select(row_key(), raw_text()).join(dropped_lines, "row", "left")
    split_docs = joined.select(
        "row.doc_id",
        F.split("text", "\n").alias("lines"),
        F.nvl("gone", F.array()).alias("gone"),
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return split_docs.select(
        "doc_id",
        F.array_join(
            F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size("gone").cast("bigint").alias("n_dropped"),
    )


def find_recurring_lines(
    docs: DataFrame, config: TemplateTree = TemplateTree()
) -> DataFrame:
    """Find lines whose template appears in at least ``config.min_documents`` documents.

    Returns ``row``, the zero-based ``line_no``, the ``template`` and its ``documents`` count.
    """
    lines = materialize(_get_frequent_leaf_lines(docs, config), "template_lines")
    templates = materialize(_extract_templates(lines, config), "templates")
    parsed = lines.select("row", "line_no", "wording").join(templates, "wording")
    parsed = materialize(parsed.drop("wording"), "parsed_lines")
    frequent_templates = materialize(
        _find_frequent_keys(parsed, "template", config), "recurring_templates"
    )
    return parsed.join(frequent_templates, "template").select(
        "row", "line_no", "template", "documents"
    )


def _get_frequent_leaf_lines(docs: DataFrame, config: TemplateTree) -> DataFrame:
    """Return masked lines from leaves with enough documents to contain a recurring template."""
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = docs.select(row_key(), raw_text()).select("row", exploded_lines)
    line = F.col("line")
    # Explode a one-element array so Spark does not inline the normalization into every expression.
    lines = lines.withColumn(
        "line", F.explode(F.array(_normalize_whitespace(line)))
    ).filter(line != "")
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    prefix = _mask_tokens_with_digits(
        F.substring_index(line, " ", config.leading_tokens)
    )
    lines = lines.withColumn("leaf", F.xxhash64(n_spaces, prefix))
    frequent_leaves = materialize(
        _find_frequent_keys(lines, "leaf", config), "busy_leaves"
    )
    masked = lines.join(frequent_leaves, "leaf", "left_semi").withColumn(
        "line", _mask_tokens_with_digits(line)
    )
    return masked.withColumn("wording", F.xxhash64(line))


def _extract_templates(lines: DataFrame, config: TemplateTree) -> DataFrame:
    """Derive a ``template`` for each distinct line (``wording``) similar enough to its leaf.

    A token's support is the number of lines in the leaf that have it at the same position. A line's
    ``core`` is the lowest support among its top ``similarity`` fraction of tokens. Tokens with at
    most half that support are treated as variable fields.
    """
    distinct_lines = lines.groupBy("leaf", "wording", "line").agg(
        F.count_distinct("row").alias("uses")
    )
    exploded_tokens = F.posexplode(F.split("line", " ")).alias("place", "token")
    fields = materialize(distinct_lines, "wordings").select(
        "leaf", "wording", "uses", exploded_tokens
    )
    fields = fields.withColumn("field", F.xxhash64("leaf", "place", "token"))
    support = fields.groupBy("field").agg(F.sum("uses").alias("support"))
    support = materialize(
        support.filter(F.col("support") >= config.min_documents), "support"
    )

    with_support = fields.join(support, "field", "left").fillna(0, "support")
    line_stats = with_support.groupBy("wording").agg(
        F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
            "fields"
        ),
        F.expr(
            f"percentile_disc({config.similarity}) WITHIN GROUP (ORDER BY support DESC) AS core"
        ),
    )

    def mask_variable_field(field: Column) -> Column:
        return F.when(2 * field["support"] > F.col("core"), field["token"]).otherwise(
            WILDCARD
        )

    template = F.array_join(F.transform("fields", mask_variable_field), " ").alias(
        "template"
    )
    templates = line_stats.filter("core > 0").select("wording", template)
    # Exclude all-wildcard templates: purely numeric lines are data, however often the pattern recurs.
    return templates.filter(F.trim(F.replace("template", F.lit(WILDCARD))) != "")


def _normalize_whitespace(line: Column) -> Column:
    """Collapse and trim whitespace, skipping the regex where possible as most lines don't need it."""
    needs_regex = reduce(
        or_, (line.contains(separator) for separator in ("  ", *"\t\r\v\f"))
    )
    return F.trim(
        F.when(needs_regex, F.regexp_replace(line, r"\s+", " ")).otherwise(line)
    )


def _mask_tokens_with_digits(line: Column) -> Column:
    return F.regexp_replace(line, r"(?<![^ ])[^ \d]*+\d[^ ]*+", WILDCARD)


def _find_frequent_keys(lines: DataFrame, key: str, config: TemplateTree) -> DataFrame:
    counts = lines.groupBy(key).agg(F.count_distinct("row").alias("documents"))
    return counts.filter(F.col("documents") >= config.min_documents)
