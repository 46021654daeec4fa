"""Boilerplate removal: drop lines whose template recurs across documents.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017). Tokens containing
a digit are masked. The first level of the tree is the token count, and the next levels are the leading
tokens. Within a leaf, each line's least frequent tokens are replaced with wildcards, as far as the similarity
threshold allows. This replaces Drain's sequential merging, so templates are independent of row order
and a leaf is never collected into a single task. The threshold allows little variation in short lines,
so they also get a loose template with a higher document threshold. Only DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    lit,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from spikewatch.functions.evaluation import pushdown_barrier
from spikewatch.llm.rows import row_key, join_findings
from spikewatch.llm.staging import materialize, materialize_scoped
from spikewatch.operators.joins import join_null_safe

WILDCARD = "<*>"

# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese do not separate words with spaces. Treat their
# characters as token boundaries; otherwise a single digit would mask the whole line.
_BOUNDARY = r"\s\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
_TOKEN_WITH_DIGIT = rf"(?<![^{_BOUNDARY}])[^{_BOUNDARY}\d]*+\d[^{_BOUNDARY}]*+"
_IRREGULAR_SPACE = r"\s\s++|[\t\x0B\f\r]"

# A loose template masks up to two tokens, such as a first and last name, provided at least three are retained.
_LOOSE_VARYING, _LOOSE_STAYING = 2, 3


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting templates and deciding which ones recur.

    leading_tokens: number of leading tokens that, with the token count, determine the leaf.
    similarity: minimum fraction of a line's tokens retained in its strict template. A value of 1 also
        disables loose templates.
    min_documents: minimum number of distinct texts for a template to count as recurring. Exact duplicates
        count once, so a duplicated document is not mistaken for boilerplate.
    min_literals: minimum number of non-wildcard tokens for ``min_documents`` to be sufficient.
    chance_factor: multiplier on ``min_documents`` for shorter templates, since a line such as "Yes." also
        recurs by chance. All-wildcard templates, such as a row of numbers, share no wording and are discarded.
        The multiplier also applies to loose templates, and applies twice if a template is both loose and short.
    """

    leading_tokens: int = 3
    similarity: float = 0.8
    min_documents: int = 5
    min_literals: int = 3
    chance_factor: int = 4

    def __post_init__(self):
        below_minimum = (
            self.leading_tokens < 0
            or self.min_documents < 2
            or self.min_literals < 1
            or self.chance_factor < 1
        )
        if below_minimum or not 0 < self.similarity <= 1:
            raise ValueError(f"Unusable rules: {self}")


def find_recurring_templates(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring ``template`` with its counts of distinct ``texts`` and matching ``lines``."""
    lines = _find_recurring_lines(documents, rules)
    return lines.groupBy("template", "texts").agg(count("*").alias("lines"))


def drop_recurring_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``, and add ``n_lines`` and ``dropped_lines``.

    Lines are split on line feeds; ``dropped_lines`` lists the zero-based indices of those removed. Other lines,
    including blank ones, are unchanged. Every document is kept, even if its text becomes empty. Null text
    stays null; both null and empty texts have zero lines. Lines that repeat only within one text are kept.

    With ``keep_first``, a template's lines are kept in the text with the smallest ``doc_id`` that contains
    it, so no template is removed from the corpus entirely.
    """
    lines = _find_recurring_lines(documents, rules)
    if keep_first:
        lines = lines.filter(col("text_hash") != col("first_text"))
    findings = lines.groupBy("row_key").agg(
        sort_array(collect_set("place")).alias("places")
    )
    text_lines = split(nullif("text", lit("")), "\n")
    return join_findings(
        documents,
        findings,
        lambda finding: {
            "text": when(finding.isNull(), col("text")).otherwise(
                _join_remaining_lines(text_lines, finding["places"])
            ),
            "n_lines": zeroifnull(array_size(text_lines)).cast("long"),
            "dropped_lines": coalesce(finding["places"], array()),
        },
    )


def _join_remaining_lines(text_lines: Column, dropped_indices: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), dropped_indices),
            lambda index: lines[index],
        )

    return array_join(transform(array(text_lines), filter_lines)[0], "\n")


def _find_recurring_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return lines matching a recurring ``template``, with its ``texts`` count and ``first_text`` hash."""
    with materialize_scoped(_parse_lines(documents, rules), "lines") as lines:
        # Each template belongs to one leaf, so leaves with too few distinct texts can be pruned.
        leaf_counts = lines.groupBy("leaf").agg(
            count_distinct("text_hash").alias("texts")
        )
        frequent_leaves = leaf_counts.filter(
            col("texts") >= rules.min_documents
        ).select("leaf")
        candidates = materialize(
            join_null_safe(lines, frequent_leaves, ["leaf"], "left_semi"),
            "crowded-lines",
        )
    with materialize_scoped(
        _extract_templates(candidates, rules), "templates"
    ) as templates:
        lines = candidates.join(templates, "shape")
        first_text_hash = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash"))[
            "text_hash"
        ]
        recurring = (
            lines.groupBy("template", "needed")
            .agg(
                count_distinct("text_hash").alias("texts"),
                first_text_hash.alias("first_text"),
            )
            .filter(col("texts") >= col("needed"))
        )
        # If a shape's strict and loose templates both recur, use the one that appears in more texts.
        best_templates = (
            join_null_safe(templates, recurring, ["template", "needed"])
            .groupBy("shape")
            .agg(F.max(struct("texts", "template", "first_text")).alias("widest"))
        )
        shapes = materialize(
            best_templates.select("shape", "widest.*"), "recurring-shapes"
        )
    return candidates.join(shapes, "shape")


def _parse_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return one row per non-blank line, with its ``shape`` (masked tokens joined by single spaces) and ``leaf``."""
    lines = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    lines = lines.select(
        "doc_id",
        "row_key",
        "text_hash",
        posexplode(split("text", "\n")).alias("place", "line"),
    )
    line = col("line")
    masked = when(
        line.rlike(r"\d"), regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    normalised_lines = lines.withColumn(
        "shape", pushdown_barrier(trim(regexp_replace(masked, _IRREGULAR_SPACE, " ")))
    )
    token_count = octet_length("shape") - octet_length(replace("shape", lit(" "))) + 1
    leaf = xxhash64(token_count, substring_index("shape", " ", rules.leading_tokens))
    return (
        normalised_lines.filter(col("shape") != "")
        .withColumn("leaf", leaf)
        .drop("line")
    )


def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each distinct ``shape`` with its ``template`` and the number of texts ``needed`` for it to recur.

    A token's support is its frequency at that position within the leaf. The highest-support tokens are retained,
    up to the ``similarity`` fraction of the line, including ties. Short lines get a second row for the loose
    template, which retains fewer tokens. Templates without a literal token are dropped.
    """
    shapes = lines.groupBy("leaf", "shape").agg(
        count_distinct("text_hash").alias("texts")
    )
    shapes = materialize(shapes.withColumn("shape_key", unhex(md5("shape"))), "shapes")
    tokens = split("shape", " ")
    fields = shapes.select(
        "shape_key", "leaf", "texts", posexplode(tokens).alias("position", "token")
    ).select(
        "shape_key",
        "position",
        "texts",
        xxhash64("leaf", "position", "token").alias("field"),
    )
    field_support = fields.groupBy("field").agg(F.sum("texts").alias("support"))
    shape_supports = (
        join_null_safe(fields, field_support, ["field"])
        .groupBy("shape_key")
        .agg(
            sort_array(collect_list(struct("position", "support")))["support"].alias(
                "supports"
            )
        )
    )
    strict_keep_count = ceil(
        size("supports") * lit(rules.similarity).cast("decimal(7, 6)")
    ).cast("int")
    loose_keep_count = greatest(size("supports") - _LOOSE_VARYING, lit(_LOOSE_STAYING))
    has_loose = (loose_keep_count < strict_keep_count) & lit(rules.similarity < 1)
    variants = shape_supports.withColumn(
        "staying",
        explode(
            when(has_loose, array(strict_keep_count, loose_keep_count)).otherwise(
                array(strict_keep_count)
            )
        ),
    )
    min_support = element_at(sort_array("supports", False), col("staying"))
    template_tokens = zip_with(
        tokens,
        "supports",
        lambda token, support: when(support >= col("least"), token).otherwise(WILDCARD),
    )
    literal_count = size(array_remove("tokens", WILDCARD))
    min_texts = lit(rules.min_documents).cast("long")
    for needs_higher_threshold in (literal_count < rules.min_literals, col("loose")):
        min_texts *= when(needs_higher_threshold, rules.chance_factor).otherwise(1)
    return (
        shapes.join(
            variants.withColumns(
                {"least": min_support, "loose": col("staying") < strict_keep_count}
            ),
            "shape_key",
        )
        .select("shape", "loose", pushdown_barrier(template_tokens).alias("tokens"))
        .filter(literal_count > 0)
        .select(
            "shape",
            array_join("tokens", " ").alias("template"),
            min_texts.alias("needed"),
        )
    )
