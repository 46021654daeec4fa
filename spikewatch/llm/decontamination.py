"""Detect and remove passages of a corpus that overlap with a benchmark.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each document window is looked up
map-side, and hash matches are verified against the actual words. Only matches and word counts are
shuffled, and only DataFrame functions are used.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    get,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from spikewatch.llm.rows import row_key, text_or_empty, join_findings
from spikewatch.llm.staging import materialize, materialize_scoped

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS_PATTERN = f"{_WORD_PATTERN}[{_SEPARATORS}]*"
_LEADING_SEPARATORS_PATTERN = f"^[{_SEPARATORS}]*"

_CHUNK_WORDS = 256
_ENTRY_OVERHEAD_BYTES = 48


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag benchmark overlap by adding ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``.

    A window is ``window_size`` consecutive words of a ``benchmark`` item (item_id, text), or the whole item if
    it is shorter. Matching ignores ASCII case and separators. ``hit_words`` lists the zero-based positions of
    the document words covered by any matching window, and ``item_ids`` lists the distinct items those windows
    come from. Both are sorted ascending. A document or item without words never matches. An item with a null
    ID still matches, but is omitted from ``item_ids``.

    Each broadcast is limited to roughly ``broadcast_bytes``: the windows are split into as many shards as their
    estimated size requires, and the corpus is scanned once per shard.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")
    with materialize_scoped(
        _build_benchmark_windows(benchmark, window_size), "benchmark-windows"
    ) as windows:
        distinct_windows = windows.select("width", "words").distinct()
        widths, estimated_bytes = distinct_windows.agg(
            collect_set("width"), F.sum(octet_length("words") + _ENTRY_OVERHEAD_BYTES)
        ).first()
        shard_count, widths = (estimated_bytes or 0) // broadcast_bytes + 1, sorted(
            widths
        ) or [window_size]
        shards = (
            distinct_windows.filter(pmod(xxhash64("words"), shard_count) == shard)
            for shard in range(shard_count)
        )
        matches = reduce(
            DataFrame.union,
            (
                materialize(
                    _find_window_matches(documents, shard, widths), "benchmark-hits"
                )
                for shard in shards
            ),
        )
        findings = materialize(
            _aggregate_hits_by_document(matches, windows), "contamination"
        )
    return join_findings(
        documents,
        findings,
        lambda finding: {name: finding[name] for name in findings.columns[1:]},
    )


def drop_contaminated(findings: DataFrame) -> DataFrame:
    """Drop contaminated documents from the output of ``find_contamination``."""
    return findings.filter(~col("contaminated"))


def cut_contaminated_spans(findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from ``find_contamination`` output, keeping every row."""
    retained_words = transform(
        array(regexp_extract_all("text", lit(_WORD_WITH_SEPARATORS_PATTERN), 0)),
        lambda words: transform(
            array_except(sequence(lit(0), size(words) - 1), "hit_words"),
            lambda position: words[position],
        ),
    )[0]
    cleaned_text = concat(
        regexp_extract("text", _LEADING_SEPARATORS_PATTERN, 0),
        array_join(retained_words, ""),
    )
    return findings.withColumn(
        "text", when(col("contaminated"), cleaned_text).otherwise(col("text"))
    )


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0)


def _normalise_words(words: Column) -> Column:
    return translate(
        array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase
    )


def _word_hashes(words: Column | str) -> Column:
    """Hash each lowercased word.

    Full Unicode lowercasing is much faster than lowercasing only A-Z. Verification removes its false positives.
    """
    return transform(words, lambda word: xxhash64(lower(word)))


def _window_hash(start: Column, widths: list[int]) -> Column:
    """Hash ``width`` word ``hashes`` beginning at ``start``, unrolled per width to enable code generation."""
    hash_by_width = {
        width: xxhash64(*(get("hashes", start + offset) for offset in range(width)))
        for width in widths
    }
    return coalesce(
        *(
            when(col("width") == width, hash_expr)
            for width, hash_expr in hash_by_width.items()
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the ``item_id``, ``width`` and normalised ``words`` of each benchmark window."""
    items = benchmark.select("item_id", _words().alias("item")).filter(size("item") > 0)
    width = least(size("item"), lit(window_size))
    starts = sequence(lit(1), size("item") - width + 1)
    windows = transform(
        starts, lambda start: _normalise_words(F.slice("item", start, width))
    )
    return items.select(
        "item_id", width.alias("width"), explode(windows).alias("words")
    ).distinct()


def _find_window_matches(
    documents: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return ``row_key``, ``n_words``, ``start``, ``width`` and ``words`` for each match against ``windows``.

    Every document also emits rows at position 0 to preserve its word count. Their ``words`` is null unless they match.
    """
    hashed_windows = windows.withColumn("hashes", _word_hashes(split("words", " ")))
    hash_lookup = hashed_windows.groupBy(
        _window_hash(lit(0), widths).alias("hash")
    ).agg(collect_set("words").alias("known"))

    # Split into overlapping chunks before exploding to avoid copying a long document once per word.
    chunks = transform(
        sequence(lit(0), size("all"), lit(_CHUNK_WORDS)),
        lambda start: F.slice("all", start + 1, _CHUNK_WORDS + max(widths) - 1),
    )
    position = col("place")
    window_text = _normalise_words(F.slice("stretch", position + 1, col("width")))
    is_match = (position + col("width") <= size("stretch")) & array_contains(
        "known", window_text
    )
    return (
        documents.select(row_key().alias("row_key"), _words().alias("all"))
        .select(
            "row_key",
            size("all").alias("n_words"),
            posexplode(chunks).alias("number", "stretch"),
        )
        .withColumn("hashes", _word_hashes("stretch"))
        .withColumn(
            "place",
            explode(sequence(lit(0), least(size("stretch"), lit(_CHUNK_WORDS - 1)))),
        )
        .withColumn("width", explode(lit(widths)))
        .withColumns(
            {
                "start": col("number") * _CHUNK_WORDS + position,
                "hash": _window_hash(position, widths),
            }
        )
        .join(broadcast(hash_lookup), "hash", "left")
        .filter(col("known").isNotNull() | (col("start") == 0))
        .select(
            "row_key",
            "n_words",
            "start",
            "width",
            when(is_match, window_text).alias("words"),
        )
    )


def _aggregate_hits_by_document(matches: DataFrame, windows: DataFrame) -> DataFrame:
    matched_span = when(
        col("words").isNotNull(), sequence("start", col("start") + col("width") - 1)
    )
    matched_positions = matches.select(
        "row_key", "n_words", explode_outer(matched_span).alias("place")
    )
    matched_items = (
        matches.select("row_key", "words")
        .distinct()
        .join(windows, "words")
        .select("row_key", "item_id")
    )
    return (
        matched_positions.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("row_key")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(collect_set("place")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            (count("place") > 0).alias("contaminated"),
        )
    )
