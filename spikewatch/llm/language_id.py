"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of its letter n-grams. Spherical k-means fits several
centroids per language to cover its scripts and styles. A text is assigned the language of the centroid with the
highest cosine similarity, and is rejected if it is more distant than nearly all training texts of that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    make_valid_utf8,
    percentile,
    when,
)

from spikewatch.llm.features import SparseRows, letter_ngrams, map_slices
from spikewatch.llm.rows import text_or_empty, unique_column_name
from spikewatch.llm.sampling import bounded_sample

UNDETERMINED = "und"
FEATURE_BITS = 16
CENTROIDS_PER_LANGUAGE = 4
MAX_CLUSTERED_ROWS = 2_000
MAX_CLUSTERED_BYTES = 8 << 20
COVERAGE = 0.999
MAX_MODEL_BYTES = 512 << 20

_FEATURES = 1 << FEATURE_BITS
_KMEANS_PASSES = 15
_DISTANCE_STEPS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has one column per entry of ``languages``; ``radii`` are their cosine distance rejection thresholds."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``nearest_lang``, ``score`` (cosine similarity from 0 to 1), ``rejected`` and ``lang_pred``.

        ``lang_pred`` is the nearest language, or ``und`` if the match is rejected. Null texts and texts without
        letters are rejected, with score 0 and ``und`` in both language columns. The same applies to every text
        if the model has no languages. Ties go to the language that sorts first.
        """
        temp_column = unique_column_name(documents, "nearest")
        nearest = col(temp_column)
        prediction_columns = {
            "nearest_lang": nearest["lang"],
            "score": nearest["score"],
            "rejected": nearest["rejected"],
            "lang_pred": when(nearest["rejected"], UNDETERMINED).otherwise(
                nearest["lang"]
            ),
        }
        return (
            documents.withColumn(
                temp_column, self._nearest(_text_with_letters_or_empty())
            )
            .withColumns(prediction_columns)
            .drop(temp_column)
        )

    def _nearest(self, text: Column) -> Column:
        labels = pa.array([*self.languages, UNDETERMINED])
        radii = np.append(self.radii, -1)

        @arrow_udf("struct<lang:string,score:double,rejected:boolean>")
        def nearest_language_udf(column: pa.Array) -> pa.Array:
            similarities = map_slices(
                _tfidf_vectors(column, self.idf),
                lambda vectors: vectors.times(self.centroids),
            )
            similarities = np.column_stack([similarities, np.zeros(len(column))])
            best_indices = np.where(
                pc.binary_length(column).to_numpy() > 0,
                similarities.argmax(axis=1),
                len(self.languages),
            )
            score = similarities.max(axis=1).clip(0, 1)
            fields = [
                labels.take(best_indices),
                pa.array(score),
                pa.array(1 - score > radii[best_indices]),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])

        return nearest_language_udf(text)


def fit(
    documents: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    coverage: float = COVERAGE,
    max_rows: int = MAX_CLUSTERED_ROWS,
    max_bytes: int = MAX_CLUSTERED_BYTES,
) -> LanguageModel:
    """Fit a model on the documents that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and rejection radii (the ``coverage`` quantile of each language's distances) use all of
    them. Only clustering uses a sample: at most ``max_rows`` distinct texts and ``max_bytes`` bytes per
    language. Raises ``ValueError`` if the model would exceed ``MAX_MODEL_BYTES``, since it is sent to every task.
    """
    examples = documents.select(
        col("lang").cast("string").alias("lang"),
        _text_with_letters_or_empty().alias("text"),
    )
    examples = examples.filter(col("lang").isNotNull() & (col("text") != ""))
    if (
        documents.select("lang").distinct().count()
        * centroids_per_language
        * _FEATURES
        * 4
        > MAX_MODEL_BYTES
    ):
        raise ValueError("Too many languages and centroids for one model")
    idf = _inverse_document_frequencies(examples)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = SparseRows.stacked(
            list(_tfidf_vectors(sample.sort_by("draw")["text"].combine_chunks(), idf))
        )
        centroids = spherical_kmeans(vectors, centroids_per_language, _FEATURES)
        return pa.table(
            {
                "lang": sample["lang"][: len(centroids)],
                "centroid": [row.tobytes() for row in centroids],
            }
        )

    sample = bounded_sample(examples, max_rows, max_bytes, per=["lang"])
    centroid_rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, _FEATURES)
    model = LanguageModel(
        idf,
        centroids.T.copy(),
        [row.lang for row in centroid_rows],
        np.ones(len(centroid_rows)),
    )
    return replace(model, radii=_compute_rejection_radii(model, examples, coverage))


def spherical_kmeans(vectors: SparseRows, k: int, width: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids as rows. Clusters are initialised from the first ``k`` vectors."""
    assignments = np.minimum(np.arange(len(vectors)), k)
    for _ in range(_KMEANS_PASSES):
        cell_indices = np.repeat(assignments * width, vectors.sizes) + vectors.columns
        sums = np.bincount(cell_indices, vectors.values, (k + 1) * width).reshape(
            -1, width
        )[:k]
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments, previous_assignments = (
            vectors.times(centroids.T.copy()).argmax(axis=1),
            assignments,
        )
        if np.array_equal(assignments, previous_assignments):
            break
    return centroids


def _text_with_letters_or_empty() -> Column:
    """Return ``text`` as valid UTF-8, or an empty string if it contains no letters."""
    return when(text_or_empty().rlike(r"\p{L}"), make_valid_utf8("text")).otherwise("")


def _ngram_counts(column: pa.Array) -> Iterator[SparseRows]:
    return letter_ngrams(pc.utf8_lower(column), FEATURE_BITS)


def _tfidf_vectors(column: pa.Array, idf: np.ndarray) -> Iterator[SparseRows]:
    return (
        part.normalised((1 + np.log(part.values)) * idf.take(part.columns))
        for part in _ngram_counts(column)
    )


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-partition counts. An extra last cell holds the document count."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for part in _ngram_counts(batch["text"]):
                doc_counts += np.bincount(part.columns, minlength=len(doc_counts))
        yield pa.record_batch(
            {"cell": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    totals = (
        examples.select("text")
        .mapInArrow(count_document_frequencies, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
        .toArrow()
    )
    doc_counts = np.zeros(_FEATURES + 1)
    doc_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])) + 1).astype(np.float32)


def _compute_rejection_radii(
    model: LanguageModel, examples: DataFrame, coverage: float
) -> np.ndarray:
    """Compute the ``coverage`` quantile of cosine distance over each language's correctly classified texts."""
    distance = ceil((1 - col("score")) * _DISTANCE_STEPS).alias("distance")
    correct_count = count_if(col("nearest_lang") == col("lang")).alias("texts")
    histogram = model.identify(examples).groupBy("lang", distance).agg(correct_count)
    radii = dict(
        histogram.groupBy("lang")
        .agg(ceil(percentile("distance", coverage, col("texts"))))
        .collect()
    )
    return (
        np.array([radii[lang] or _DISTANCE_STEPS for lang in model.languages])
        / _DISTANCE_STEPS
    )
