"""Pack documents into training sequences so that each sequence holds lexically related texts.

The BM25 index is sharded by topic: documents are partitioned by their highest-weighted term, which co-locates those
that share it. Within a shard, a seed document starts a context window and queries the index with all of its terms,
and the highest-scoring unused neighbours fill the window. A document that overflows the window is split, and its
remainder seeds the next one. As a result, only the last window of a shard needs padding, and texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from fareloom.llm.bm25 import CorpusStatistics, ShardIndex
from fareloom.llm.ragged import RaggedArray
from fareloom.llm.tasks import (
    rebatch_by_bytes,
    select_id_and_text,
    broadcast_with_worker_cache,
    make_text_udf,
)
from fareloom.llm.tokenizing import broadcast_encoder
from fareloom.runtime import repartition_small_input

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, bm25 double, ids binary"
# Minimum document frequency of a topic term. Rarer terms yield too few neighbours to be useful partition keys.
MIN_TOPIC_DOCS = 3
# Frequent terms are salted into groups of at most about this many documents to avoid skewed shards.
TOPIC_GROUP_DOCS = 64
# Rows with the same id and text that occur at least this often in one batch are also salted by input partition id.
MIN_HOT_ROW_DUPLICATES = 16


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences of `window` tokens from shards of about `shard_bytes` of text.

    Terms are hashed to `term_bits` bits, which caps the broadcast document frequencies at four bytes per hash bucket.
    """

    window: int = 2048
    shard_bytes: int = 8 << 20
    term_bits: int = 22


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Split all documents into pieces (`PIECE_SCHEMA`) that fill sequences without gaps.

    Each text is encoded with the `tokenizers` file at `tokenizer_file` and terminated with `end_id`; `doc_tokens` is
    the total token count. A piece covers `length` ids from `start`, is placed at `offset` in its sequence, and stores
    them in `ids` as little-endian unsigned 32-bit integers. `bm25` is its score against the seed document of its
    sequence, and is null for the seed itself.

    A null or empty text is encoded as just the end id. Every row is packed, including duplicates and rows with a null
    id. Ties between neighbours are broken by topic and id, so with unique ids the result does not depend on input
    partitioning or order. An empty table produces no pieces.
    """
    spark = docs.sparkSession
    texts = repartition_small_input(select_id_and_text(docs))
    statistics = CorpusStatistics.of(texts, settings.term_bits)
    get_corpus_stats = broadcast_with_worker_cache(
        spark, CorpusStatistics, *astuple(statistics)
    )
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for table in rebatch_by_bytes(batches, 2 * settings.shard_bytes):
            shard = RaggedArray.from_arrow(table["text"])
            token_ids = get_encoder().encode(shard)
            pieces = fill_windows(
                ShardIndex(shard, get_corpus_stats()), token_ids.lengths, settings
            )
            yield _build_piece_batch(
                table["doc_id"].combine_chunks(),
                token_ids,
                list(pieces),
                next_sequence_id,
                settings.window,
            )
            next_sequence_id += -(-len(token_ids.values) // settings.window)

    topic = make_text_udf(
        lambda batch: _assign_topics(batch, get_corpus_stats()),
        "struct<term: long, n_groups: long>",
    )("text")
    row_hash = xxhash64("doc_id", "text")
    annotated = texts.withColumns(
        {
            "topic": topic,
            "draw": row_hash,
            "is_hot": arrow_udf(_flag_hot_rows, "boolean")(row_hash),
        }
    )
    salt_expr = (
        "pmod(if(is_hot, xxhash64(draw, spark_partition_id()), draw), topic.n_groups)"
    )
    salted = annotated.selectExpr(
        "doc_id", "text", "draw", f"xxhash64(topic.term, {salt_expr}) AS group"
    )
    shards = salted.repartition(statistics.n_bytes // settings.shard_bytes + 1, "group")
    sorted_shards = shards.sortWithinPartitions("group", "doc_id", "draw")
    return sorted_shards.select("doc_id", "text").mapInArrow(pack_shard, PIECE_SCHEMA)


def fill_windows(
    index: ShardIndex, doc_lengths: np.ndarray, settings: PackingSettings
) -> Iterator[tuple[int, int, int, float]]:
    """Yield the pieces of a shard in sequence order, as (document index, start, length, score or NaN)."""
    doc_lengths = doc_lengths.tolist()
    window = settings.window
    # Additive score mask that excludes documents that have already been used.
    used_mask = np.zeros(len(doc_lengths))
    n_unused = len(doc_lengths)
    doc, start, scores, remaining = 0, 0, None, window
    while n_unused or start:
        if start == 0:
            doc = int((used_mask if scores is None else scores).argmax())
            used_mask[doc] = -np.inf
            n_unused -= 1
        length = min(doc_lengths[doc] - start, remaining)
        yield doc, start, length, np.nan if scores is None else scores[doc]
        start = (start + length) % doc_lengths[doc]
        remaining = remaining - length
        if remaining == 0:
            scores, remaining = None, window
        elif scores is None:
            scores = index.scores(doc) + used_mask
        else:
            scores[doc] = -np.inf


def _assign_topics(texts: RaggedArray, corpus_stats: CorpusStatistics) -> pa.Array:
    """Return each text's highest-weighted term that meets `MIN_TOPIC_DOCS`, and that term's number of salt groups."""
    terms, weights = corpus_stats.weigh(texts)
    # Positive floats sort like their bit patterns, so one max over the packed values finds both weight and term.
    packed = weights.view(np.int32).astype(np.int64) << 32 | terms.values
    packed[corpus_stats.frequencies[terms.values] < MIN_TOPIC_DOCS] = 0
    max_packed = terms.with_values(packed).reduce(np.maximum, np.int64)
    topics = max_packed & 0xFFFFFFFF
    max_topic_docs = np.where(
        max_packed > 0, corpus_stats.frequencies[topics], corpus_stats.n_docs
    ).astype(np.int64)
    return pa.StructArray.from_arrays(
        [topics, max_topic_docs // TOPIC_GROUP_DOCS + 1], ["term", "n_groups"]
    )


def _flag_hot_rows(draws: pa.Array) -> pa.Array:
    _, inverse_indices, counts = np.unique(
        draws.to_numpy(), return_inverse=True, return_counts=True
    )
    return pa.array(counts[inverse_indices] >= MIN_HOT_ROW_DUPLICATES)


def _build_piece_batch(
    doc_ids: pa.Array,
    token_ids: RaggedArray,
    pieces: list[tuple],
    first_sequence_id: int,
    window: int,
) -> pa.RecordBatch:
    """Build a record batch of pieces, sorted by document so that the token ids need no reordering."""
    doc_indices, starts, lengths, scores = map(np.array, zip(*pieces))
    sequence_indices, offsets = np.divmod(np.cumsum(lengths) - lengths, window)
    order = np.argsort(doc_indices, kind="stable")
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_ids.lengths[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": offsets,
        "bm25": pa.array(scores, mask=np.isnan(scores)),
    }
    piece_tokens = RaggedArray.from_lengths(token_ids.values, lengths[order]).to_arrow()
    return pa.record_batch(columns).take(order).append_column("ids", piece_tokens)
