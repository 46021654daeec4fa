"""Named queries that run the corpus operators with production parameters on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from spikewatch.llm import (
    decontamination,
    language_id,
    line_templates,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
)
from spikewatch.llm.ngram import model as ngram
from spikewatch.llm.rows import text_or_empty

SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 1/7 of the corpus held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = ngram.train(documents.filter(~held_out))
    return ngram.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality classifier, holding out 1/5 of the labels for evaluation."""
    return quality.fit(
        documents, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it meets the filter threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality_model(spark, documents, data_dir).score(documents)
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining text."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence results, with 1/4 of the corpus held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = language_id.fit(documents.filter(~held_out)).identify(documents)
    predicted_lang = col("nearest_lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), predicted_lang, "score", "rejected"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document and report which lines were dropped."""
    cleaned = line_templates.drop_recurring_lines(
        read_table(spark, data_dir, "documents")
    )
    num_dropped = size("dropped_lines").cast("long").alias("n_dropped")
    return cleaned.select("doc_id", "text", "n_lines", num_dropped, "dropped_lines")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and hash of the matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle into eight shards of equal row count."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(digests, SHARDS).select(
        *digests.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
