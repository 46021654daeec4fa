"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from spikewatch.llm import decontamination, line_templates, packing, simhash
from spikewatch.llm.queries import quality_model, read_table
from spikewatch.llm.rows import apply_preserving_columns
from spikewatch.llm.staging import materialize_scoped


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return quality_model(spark, docs, sf_dir).keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and drop documents left blank.

    The first occurrence must be kept because this stage runs before near-duplicate removal, so every line of a
    heavily duplicated page recurs. ``n_chars``, if present, is updated when the text changes. Documents with
    null or empty text are kept.
    """

    def deduplicate_lines(texts_df: DataFrame) -> DataFrame:
        cleaned_df = line_templates.drop_recurring_lines(texts_df, keep_first=True)
        return cleaned_df.filter(
            (size("dropped_lines") == 0) | col("text").rlike(r"\S")
        )

    return apply_preserving_columns(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Documents with no words form a single group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark. Documents with null or empty text are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs,
        lambda df: decontamination.drop_contaminated(
            decontamination.find_contamination(df, benchmark_df)
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. Null text yields a single end token."""
    return packing.pack(packing.tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filter_stages:
            docs = stack.enter_context(
                materialize_scoped(stage(spark, docs, sf_dir), name)
            )
        return pack_stage(spark, docs, sf_dir)
