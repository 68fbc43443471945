"""Read and write a tokenized corpus as Simple-8b files that support streaming and block-level random access.

The folder contains one `.s8b` file per `doc_id` range and a Parquet table, `index`, with one row per frame: its `file`,
byte `position`, `n_bytes`, `n_tokens` and `first_token` (its global token offset). Documents never span frames. A frame
consists of the magic bytes `S8B1`, a CRC-32 of the rest of the frame, the length of each array in `FRAME_ARRAY_DTYPES`
as a 64-bit integer, and the arrays themselves, each padded to a multiple of eight bytes. All values are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from fareloom.folders import Folder
from fareloom.llm import simple8b
from fareloom.llm.files import creating_file, open_file, partition_file_name
from fareloom.llm.ragged import RaggedArray
from fareloom.llm.tasks import rebatch_by_bytes, select_id_and_text
from fareloom.llm.tokenizing import TOKEN_DTYPE, broadcast_encoder
from fareloom.operators.ordering import with_running_totals
from fareloom.runtime import materialize, scratch_scope, get_shuffle_partitions

MAGIC = b"S8B1"
FRAME_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "id_is_null": "?",
    "lengths": "<i8",
    "words": "<u8",
    "word_offsets": "<u4",
    "escapes": "<u4",
    "escape_offsets": "<u4",
}
FRAME_TEXT_BYTES = 8 << 20
_FRAME_SCHEMA = "file string, position long, n_bytes long, n_tokens long"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    frame_text_bytes: int = FRAME_TEXT_BYTES,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    `tokenizer_path` points to a `tokenizers` file. Null or empty text produces only `end_id`. Null document ids sort
    first, ties are broken by text hash, and duplicate rows are preserved. Empty input produces an empty index. The
    folder is created atomically. Texts are shuffled once, before tokenization, because they are smaller than their
    token ids and the range partitioner reads its input twice.
    """
    spark = docs_df.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    # The last two columns let the range partitioner split rows with the same `doc_id`, and even identical rows.
    sort_cols = ["doc_id", "text_hash", "origin"]
    hashed_df = select_id_and_text(docs_df).withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = (
        hashed_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    with Folder(spark, path).creating() as staging_folder, scratch_scope(spark):
        folder_uri = staging_folder.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = rebatch_by_bytes(batches, frame_text_bytes)
            if (first_table := next(tables, None)) is None:
                return
            file_name = partition_file_name(".s8b")
            frames = []
            with creating_file(folder_uri, file_name) as stream:
                for table in chain([first_table], tables):
                    token_ids = get_encoder().encode(
                        RaggedArray.from_arrow(table["text"])
                    )
                    position = stream.tell()
                    n_bytes = stream.write(encode_frame(table["doc_id"], token_ids))
                    frames.append(
                        {
                            "file": file_name,
                            "position": position,
                            "n_bytes": n_bytes,
                            "n_tokens": len(token_ids.values),
                        }
                    )
            yield pa.RecordBatch.from_pylist(frames)

        frames_df = materialize(sorted_df.mapInArrow(write_partition, _FRAME_SCHEMA))
        index_df = with_running_totals(
            frames_df, [], ["file", "position"], ["n_tokens"]
        )
        index_df = index_df.select(
            *frames_df.columns, expr("n_tokens_through - n_tokens AS first_token")
        )
        index_df.write.parquet((staging_folder / "index").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers. A corrupt frame raises `ValueError`.
    """
    folder = Folder(spark, path)
    folder_uri = folder.uri

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.to_pylist():
                with open_file(f"{folder_uri}/{frame['file']}") as file:
                    doc_ids, token_ids = decode_frame(
                        file.read_at(frame["n_bytes"], frame["position"])
                    )
                columns = [
                    doc_ids,
                    frame["first_token"] + token_ids.offsets[:-1],
                    token_ids.lengths,
                    token_ids.to_arrow(),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    index_df = spark.read.schema(f"{_FRAME_SCHEMA}, first_token long").parquet(
        (folder / "index").path
    )
    partitioned_df = index_df.repartition(get_shuffle_partitions(spark), "first_token")
    return partitioned_df.mapInArrow(
        read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_frame(doc_ids: pa.Array | pa.ChunkedArray, token_ids: RaggedArray) -> bytes:
    arrays = {
        "doc_ids": np.asarray(doc_ids.fill_null(0)),
        "id_is_null": np.asarray(doc_ids.is_null()),
        "lengths": token_ids.lengths,
        **vars(simple8b.encode(token_ids.values)),
    }
    parts = [
        np.array([len(arrays[name]) for name in FRAME_ARRAY_DTYPES], "<i8").tobytes()
    ]
    for name, dtype in FRAME_ARRAY_DTYPES.items():
        array_bytes = arrays[name].astype(dtype).tobytes()
        parts += [array_bytes, bytes(-len(array_bytes) % 8)]
    body = b"".join(parts)
    return MAGIC + zlib.crc32(body).to_bytes(4, "little") + body


def decode_frame(frame: bytes) -> tuple[pa.Array, RaggedArray]:
    """Validate and decode a frame, returning each document's `doc_id` and token ids."""
    body = memoryview(frame)[8:]
    if frame[:8] != MAGIC + zlib.crc32(body).to_bytes(4, "little"):
        raise ValueError("a frame of token ids is damaged")
    arrays, position = {}, 8 * len(FRAME_ARRAY_DTYPES)
    for (name, dtype), length in zip(
        FRAME_ARRAY_DTYPES.items(), np.frombuffer(body, "<i8", len(FRAME_ARRAY_DTYPES))
    ):
        arrays[name] = np.frombuffer(body, dtype, length, position)
        position += arrays[name].nbytes + -arrays[name].nbytes % 8
    doc_ids = pa.array(arrays.pop("doc_ids"), mask=arrays.pop("id_is_null"))
    lengths = arrays.pop("lengths")
    token_ids = simple8b.decode(simple8b.PackedIds(**arrays))
    return doc_ids, RaggedArray.from_lengths(
        token_ids.astype(TOKEN_DTYPE, copy=False), lengths
    )
