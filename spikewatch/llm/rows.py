"""Schema-agnostic helpers for column naming, row keys and row numbering."""

import re
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from spikewatch.llm.staging import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return a 128-bit hash of ``doc_id`` and ``text``. Including the ID avoids key skew from duplicate texts."""
    return unhex(
        md5(
            concat_ws(
                ":", coalesce(col("doc_id").cast("string"), lit("")), text_or_empty()
            )
        )
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a tiebreaker. Maps and variants are not hashable, so they are cast to string."""
    columns = [
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    ]
    return xxhash64(
        *(
            column.cast("string") if re.search("map<|variant", dtype) else column
            for column, dtype in columns
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``findings`` and add the columns that ``build_columns`` derives from each document's finding.

    ``findings`` must have at most one row per ``row_key``. Its other columns are passed as a struct, null if unmatched.
    """
    key_col = unique_column_name(documents, "row_key")
    finding_col = unique_column_name(documents, "finding")
    fields = [name for name in findings.columns if name != "row_key"]
    lookup = findings.select(
        col("row_key").alias(key_col), struct(*fields).alias(finding_col)
    )
    joined = documents.withColumn(key_col, row_key()).join(lookup, key_col, "left")
    return joined.withColumns(build_columns(col(finding_col))).drop(
        key_col, finding_col
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based global row numbers in ``order_by`` order as ``output_col``, and return the row count too.

    Rows are range-partitioned in one shuffle, then sorted and numbered in parallel. Only partition sizes are
    collected. Ties are broken by a hash of all columns, so the numbering is independent of the input
    partitioning. Exact duplicate rows may span several partitions.
    """
    hash_col = unique_column_name(df, "content")
    source_partition_col = unique_column_name(df, "origin")
    keyed = df.withColumns(
        {hash_col: content_hash(df), source_partition_col: spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        *order_by, hash_col, source_partition_col
    ).sortWithinPartitions(*order_by, hash_col)
    numbered = materialize(
        ordered.withColumn(output_col, monotonically_increasing_id()).drop(
            hash_col, source_partition_col
        ),
        "numbered",
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    local_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    return (
        numbered.withColumn(
            output_col, long_array(offsets)[partition_id] + local_index
        ),
        offsets[-1],
    )


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<long>`` literal from a single SQL expression, avoiding a JVM call per element."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to filter rows or edit text, returning exactly the input columns, whatever their names.

    If an ``n_chars`` column exists, it is recomputed for texts that were shortened.
    """
    original_row = struct("*").withField("text", octet_length("text"))
    result = transform(documents.select("doc_id", "text", original_row.alias("others")))
    columns = {name: col("others")[name] for name in documents.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        length_changed = octet_length("text") != col("others.text")
        columns["n_chars"] = when(length_changed, length).otherwise(columns["n_chars"])
    return result.select(*(column.alias(name) for name, column in columns.items()))
