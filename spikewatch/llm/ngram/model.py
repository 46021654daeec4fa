"""Train an n-gram language model on a full corpus and score documents with it.

Probabilities use interpolated absolute discounting, with add-one smoothed unigrams as the base distribution.
No words or n-grams are pruned. The model is a directory whose file count grows with the corpus: a vocabulary,
sharded by word hash, and a trie, sharded by the first two words of each n-gram. Nothing is broadcast. Lookup
requests are shuffled to the tasks that have a shard memory-mapped, and the responses are shuffled back.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, sort_array, struct

from spikewatch.llm.arrays import run_start_mask, lengths_to_offsets, find_runs
from spikewatch.llm.ngram import trie
from spikewatch.llm.ngram.blocks import (
    MESSAGE_SCHEMA,
    inverse_indices,
    iter_rows,
    build_message_batch,
    build_shard_messages,
    partition_ngrams,
    argsort_rows,
    tokenize_into_blocks,
    windows,
)
from spikewatch.llm.ngram.storage import (
    load_arrays,
    pack_columns,
    unpack_columns,
    write_arrays,
)
from spikewatch.llm.staging import create_staging_dir, materialize, materialize_scoped
from spikewatch.sources.files import FileSystemClient

ORDER = 3
DISCOUNT = 0.75
SHARD_TOKENS = 1 << 20
BLOCK_BYTES = 8 << 20

_MERGE_ROWS = 1 << 21
_REQUEST_BATCH_ROWS = 1 << 20
_CACHED_ROWS = 1 << 14

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A model stored in ``folder`` on ``system``, trained on ``tokens`` tokens with a vocabulary of size ``words``.

    Text is split on ASCII whitespace, A-Z is lowercased, and each document gets an end-of-document token.
    Words are identified by a 64-bit hash.
    """

    system: fs.FileSystem
    folder: str
    order: int
    discount: float
    shards: int
    tokens: int
    words: int = 0

    def write(self, kind: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
        write_arrays(self.system, self._path(kind, shard), arrays)

    def read(self, kind: str, shard: int) -> dict[str, np.ndarray]:
        return load_arrays(self.system, self._path(kind, shard))

    def _path(self, kind: str, shard: int) -> str:
        return f"{self.folder}/{kind}-{shard:07d}.arrow"


def train(
    documents: DataFrame,
    model_dir: str | None = None,
    order: int = ORDER,
    discount: float = DISCOUNT,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> NgramModel:
    """Train a model of the given ``order`` on the full text of every row, including duplicates.

    The model is saved to ``model_dir``, which must be new; the default is a staging directory that lasts until
    the process exits. A task needs about 150 * ``shard_tokens`` and 25 * ``block_bytes`` bytes of memory. On a
    large corpus, raise both as far as memory allows, since one message is shuffled per (block, shard) pair.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    spark = documents.sparkSession
    model_dir = (
        FileSystemClient(spark).make_new_folder(model_dir)
        if model_dir
        else create_staging_dir(spark, "ngram-model")
    )
    with ExitStack() as stack:
        with materialize_scoped(
            tokenize_into_blocks(documents, block_bytes), "blocks"
        ) as blocks:
            num_tokens = (
                blocks.select(explode("sizes").alias("size"))
                .agg(F.sum("size"))
                .first()[0]
                or 0
            )
            model = NgramModel(
                *FileSystemClient(spark).for_tasks(model_dir),
                order,
                discount,
                num_tokens // shard_tokens + 1,
                num_tokens,
            )
            word_counts = _map_blocks(
                blocks.select("block", "tokens", "hashes"),
                lambda block: _emit_word_counts(block, model),
            )
            with materialize_scoped(
                _map_shards(word_counts, model, _write_vocabulary, "words long"),
                "sizes",
            ) as vocab_sizes:
                model = replace(model, words=vocab_sizes.agg(F.sum("words")).first()[0])
            encoded_blocks = stack.enter_context(
                _with_lexicon(blocks, model, _make_word_id_lookup)
            )
        ngrams = _map_blocks(
            encoded_blocks.drop("doc_ids"),
            lambda block: _build_ngram_messages(block, model, counted=True),
        )
        successor_counts = stack.enter_context(
            materialize_scoped(
                _map_shards(ngrams, model, _write_trie, MESSAGE_SCHEMA), "followers"
            )
        )
        _map_shards(
            successor_counts, model, _write_backoffs, "words long"
        ).write.format("noop").mode("append").save()
    settings = [
        lit(getattr(model, name)).alias(name)
        for name in ("order", "discount", "shards", "tokens", "words")
    ]
    spark.range(1, numPartitions=1).select(*settings).write.parquet(
        f"{model_dir}/settings"
    )
    return model


def load(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load the model that ``train`` saved to ``model_dir``."""
    settings = spark.read.parquet(f"{model_dir}/settings").first().asDict()
    return NgramModel(*FileSystemClient(spark).for_tasks(model_dir), **settings)


def score(
    documents: DataFrame, model: NgramModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full text; ``base_score`` uses only add-one smoothed unigrams.
    Null or empty text is a single end-of-document token. All out-of-vocabulary words map to one unseen
    word, so scores are finite. A model trained on no documents scores 0. Other columns are dropped.
    """
    with ExitStack() as stack:
        with materialize_scoped(
            tokenize_into_blocks(documents, block_bytes), "blocks"
        ) as blocks:
            encoded_blocks = stack.enter_context(
                _with_lexicon(blocks, model, _make_word_stats_lookup)
            )
        requests = _map_blocks(
            encoded_blocks.drop("doc_ids"),
            lambda block: _build_ngram_messages(block, model, counted=False),
        )
        responses = stack.enter_context(
            materialize_scoped(
                _serve_lookups(requests, model, _make_ngram_code_lookup), "answers"
            )
        )
        id_type = dict(documents.dtypes)["doc_id"]
        schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc_ids, block in zip(batch["doc_ids"], iter_rows([batch])):
                    yield pa.record_batch(
                        {"doc_id": doc_ids.values, **_score_block(block, model)}
                    )

        return materialize(
            _with_messages(encoded_blocks, responses, "answers").mapInArrow(
                score_batches, schema
            ),
            "scores",
        )


def _map_blocks(
    blocks: DataFrame, build_messages: Callable[[dict], Iterator[pa.RecordBatch]]
) -> DataFrame:
    def send_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            yield from build_messages(block)

    return blocks.mapInArrow(send_messages, MESSAGE_SCHEMA)


def _map_shards(
    messages: DataFrame, model: NgramModel, process_shard: Callable, schema: str
) -> DataFrame:
    """Call ``process_shard(model, shard, received)`` for every shard, including those with no messages."""
    all_shards = messages.sparkSession.range(model.shards).select(
        col("id").cast("int").alias("shard")
    )

    def receive_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), lambda row: row["shard"]):
            yield from process_shard(
                model,
                shard,
                (unpack_columns(row["message"]) for row in rows if row["message"]),
            )

    partitioned = messages.unionByName(
        all_shards, allowMissingColumns=True
    ).repartitionById(model.shards, "shard")
    return partitioned.sortWithinPartitions("shard").mapInArrow(
        receive_messages, schema
    )


def _serve_lookups(
    requests: DataFrame, model: NgramModel, open_shard: Callable
) -> DataFrame:
    """Serve each request with the lookup function from ``open_shard``. Skewed shards are split across tasks."""

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(iter_rows(batches), lambda row: row["shard"]):
            lookup = open_shard(model, shard)
            for block_ids, payloads in _batch_requests(rows):
                columns = list(
                    lookup([np.concatenate(column) for column in zip(*payloads)])
                )
                offsets = lengths_to_offsets([len(payload[0]) for payload in payloads])
                responses = [
                    pack_columns(*(column[start:stop] for column in columns))
                    for start, stop in pairwise(offsets)
                ]
                yield build_message_batch(
                    block_ids, [shard] * len(block_ids), responses
                )

    return (
        requests.hint("rebalance", "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(serve_requests, MESSAGE_SCHEMA)
    )


def _batch_requests(rows: Iterator[dict]) -> Iterator[tuple[list[int], list[Columns]]]:
    """Group requests into lookup batches, yielding the source block ids and unpacked payloads of each."""
    block_ids, payloads, num_rows = [], [], 0
    for row in rows:
        block_ids.append(row["block"])
        payloads.append(unpack_columns(row["message"]))
        num_rows += len(payloads[-1][0])
        if num_rows >= _REQUEST_BATCH_ROWS:
            yield block_ids, payloads
            block_ids, payloads, num_rows = [], [], 0
    if block_ids:
        yield block_ids, payloads


def _with_messages(
    blocks: DataFrame, received: DataFrame, output_col: str
) -> DataFrame:
    """Add each block's messages as an array column, ordered by shard."""
    sorted_messages = sort_array(collect_list(struct("shard", "message")))[
        "message"
    ].alias(output_col)
    return blocks.join(
        received.groupBy("block").agg(sorted_messages).hint("merge"), "block"
    )


@contextmanager
def _with_lexicon(
    blocks: DataFrame, model: NgramModel, open_shard: Callable
) -> Iterator[DataFrame]:
    """Yield the blocks with ``hashes`` replaced by ``lexicon``, the vocabulary lookup result for each word."""

    def build_requests(block: dict) -> Iterator[pa.RecordBatch]:
        return _build_word_messages(block, model, np.arange(len(block["hashes"]) // 8))

    with ExitStack() as stack:
        responses = _serve_lookups(
            _map_blocks(blocks.select("block", "hashes"), build_requests),
            model,
            open_shard,
        )
        with materialize_scoped(responses, "lexicons") as lexicons:
            encoded_blocks = stack.enter_context(
                materialize_scoped(
                    _with_messages(blocks.drop("hashes"), lexicons, "lexicon"), "coded"
                )
            )
        yield encoded_blocks


def _build_word_messages(
    block: dict, model: NgramModel, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    hashes = np.frombuffer(block["hashes"], "<u8")
    shards = hashes % np.uint64(model.shards)
    sort_indices = np.argsort(
        shards.astype(np.min_scalar_type(model.shards)), kind="stable"
    )
    return build_shard_messages(
        block["block"],
        shards[sort_indices],
        [hashes[sort_indices], values[sort_indices]],
    )


def _emit_word_counts(block: dict, model: NgramModel) -> Iterator[pa.RecordBatch]:
    return _build_word_messages(
        block, model, np.bincount(unpack_columns(block["tokens"])[0])
    )


def _write_vocabulary(
    model: NgramModel, shard: int, received: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    """Write a vocabulary shard.

    Ids are interleaved across shards and assigned by descending frequency, so common words encode compactly
    in the trie.
    """
    hashes, counts = _sum_by_key(received, 2, 1)
    ids = (
        np.argsort(np.argsort(-counts.astype(np.int64), kind="stable")) * model.shards
        + shard
        + 1
    )
    model.write(
        "vocabulary",
        shard,
        {"hashes": hashes.astype(np.uint64), "ids": ids, "counts": counts},
    )
    yield pa.record_batch({"words": [len(ids)]})


def _write_trie(
    model: NgramModel, shard: int, received: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    """Write a trie shard and emit each first word's local count of distinct successors to its vocabulary shard."""
    *ngrams, first_word_counts, counts = _sum_by_key(
        received, model.order + 2, model.order
    )
    model.write(
        "trie",
        shard,
        trie.to_arrays(
            trie.build_trie(ngrams, counts, first_word_counts, model.discount)
        ),
    )
    first_words = ngrams[0][
        run_start_mask(ngrams[0]) | run_start_mask(ngrams[1])
    ].astype(np.int64)
    starts, successor_counts = find_runs(first_words)
    ranks, vocab_shards = np.divmod(first_words[starts] - 1, model.shards)
    sort_indices = np.argsort(vocab_shards, kind="stable")
    return build_shard_messages(
        shard,
        vocab_shards[sort_indices],
        [ranks[sort_indices], successor_counts[sort_indices]],
    )


def _write_backoffs(
    model: NgramModel, shard: int, received: Iterator[Columns]
) -> Iterator[pa.RecordBatch]:
    """Write the unigram backoff weights for a vocabulary shard.

    Every word has a successor, since the end-of-document token also serves as the start token.
    """
    _, successor_counts = _sum_by_key(received, 2, 1)
    vocabulary = model.read("vocabulary", shard)
    backoffs = (
        model.discount
        * successor_counts[(vocabulary["ids"] - 1) // model.shards]
        / vocabulary["counts"]
    )
    model.write("backoffs", shard, {"backoffs": trie.quantise(backoffs)})
    yield pa.record_batch({"words": [len(backoffs)]})


def _sum_by_key(
    received: Iterator[Columns], num_columns: int, num_keys: int
) -> list[np.ndarray]:
    """Group by the first ``num_keys`` columns and sum the last column. The result is sorted by key."""

    def merge_parts(parts: list[Columns]) -> list[np.ndarray]:
        *columns, counts = map(np.concatenate, zip(*parts))
        sort_indices, is_run_start = argsort_rows(columns[:num_keys])
        sums = np.add.reduceat(
            counts[sort_indices], np.flatnonzero(is_run_start), dtype=np.uint64
        )
        return [*(column[sort_indices[is_run_start]] for column in columns), sums]

    parts, pending_rows = [[np.zeros(0, np.uint8)] * num_columns], 0
    for part in received:
        parts.append(part)
        pending_rows += len(part[0])
        if pending_rows > max(_MERGE_ROWS, len(parts[0][0])):
            parts, pending_rows = [merge_parts(parts)], 0
    return merge_parts(parts)


def _make_word_id_lookup(
    model: NgramModel, shard: int, *further: np.ndarray
) -> Callable[[Columns], Columns]:
    """Return a lookup from (hash, position) to position, id, count and any ``further`` columns.

    Unknown words get zeros in every column except position.
    """
    vocabulary = model.read("vocabulary", shard)

    def lookup(request: Columns) -> Iterator[np.ndarray]:
        hashes = request[0].astype(np.uint64)
        positions = request[1]
        index = np.searchsorted(vocabulary["hashes"], hashes)
        is_known = np.searchsorted(vocabulary["hashes"], hashes, "right") > index
        yield positions
        for column in (vocabulary["ids"], vocabulary["counts"], *further):
            values = np.zeros(len(hashes), column.dtype)
            values[is_known] = column[index[is_known]]
            yield values

    return lookup


def _make_word_stats_lookup(
    model: NgramModel, shard: int
) -> Callable[[Columns], Columns]:
    return _make_word_id_lookup(model, shard, model.read("backoffs", shard)["backoffs"])


def _make_ngram_code_lookup(
    model: NgramModel, shard: int
) -> Callable[[Columns], Columns]:
    """Return a lookup from n-grams to their quantised probability and backoff codes.

    N-grams are sorted first so that they share prefix lookups and read each trie level sequentially.
    """
    levels = trie.from_arrays(model.read("trie", shard), model.order)

    def lookup(ngrams: Columns) -> Columns:
        sort_indices, is_run_start = argsort_rows(ngrams)
        unique_indices = sort_indices[is_run_start]
        inverse = inverse_indices(sort_indices, is_run_start)
        chunks = np.array_split(unique_indices, len(unique_indices) // _CACHED_ROWS + 1)
        codes = zip(
            *(
                list(trie.look_up(levels, [column.take(chunk) for column in ngrams]))
                for chunk in chunks
            )
        )
        return [np.concatenate(column).take(inverse) for column in codes]

    return lookup


def _unpack_and_concat(payloads: Sequence[bytes]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*map(unpack_columns, payloads))]


def _expand_lexicon(block: dict) -> list[np.ndarray]:
    """Expand the block's lexicon columns to one value per token."""
    positions, *columns = _unpack_and_concat(block["lexicon"])
    sort_indices = np.argsort(positions)
    tokens = unpack_columns(block["tokens"])[0].astype(np.intp)
    return [column.take(sort_indices).take(tokens) for column in columns]


def _build_ngram_messages(
    block: dict, model: NgramModel, counted: bool
) -> Iterator[pa.RecordBatch]:
    ids, counts, *_ = _expand_lexicon(block)
    ngrams = windows(ids, block["sizes"], model.order)
    sort_indices, is_run_start, shards = partition_ngrams(ngrams, model.shards)
    unique_indices = sort_indices[is_run_start]
    columns = [column.take(unique_indices) for column in ngrams]
    if counted:
        columns += counts[unique_indices - 1], np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )
    return build_shard_messages(block["block"], shards, columns)


def _score_block(block: dict, model: NgramModel) -> dict[str, np.ndarray]:
    ids, counts, backoffs = _expand_lexicon(block)
    sort_indices, is_run_start, _ = partition_ngrams(
        windows(ids, block["sizes"], model.order), model.shards
    )
    inverse = inverse_indices(sort_indices, is_run_start)
    codes = _unpack_and_concat(block["answers"])
    doc_starts = lengths_to_offsets(block["sizes"])[:-1]

    unigram_probs = (counts + 1.0) / (model.tokens + model.words + 1)
    probs = unigram_probs
    backoffs = np.roll(backoffs, 1)
    # The n-gram ending at a token starts in the window of the token ``lag`` positions earlier.
    for lag, (prob_codes, backoff_codes) in enumerate(zip(codes[::2], codes[1::2])):
        probs = (
            trie.PROBABILITIES.take(np.roll(prob_codes.take(inverse), lag))
            + trie.BACKOFFS.take(backoffs) * probs
        )
        backoffs = np.roll(backoff_codes.take(inverse), lag + 1)
    return {
        "n_tokens": np.array(block["sizes"], np.int64),
        "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
        "score": np.add.reduceat(np.log10(probs), doc_starts),
    }
