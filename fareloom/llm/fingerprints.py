"""Document fingerprinting with content-defined chunking.

A gear hash of the last 16 bytes determines the chunk boundaries, so an edit only affects nearby boundaries and the
other chunks keep their digests regardless of offset. Chunk sizes are normalised as in FastCDC (Xia et al., 2016): the
boundary condition is strict before the target size and loose after it. A fingerprint is the set of a text's chunk
digests with their lengths, and containment is the fraction of those bytes also present in another fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fareloom.llm.ragged import RaggedArray, isin_sorted
from fareloom.llm.tasks import select_id_and_text, make_text_udf
from fareloom.llm.words import GOLDEN_RATIO_64, hash_spans, mix64
from fareloom.runtime import repartition_small_input

WINDOW = 16
GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64) >> 48).astype(
    np.uint16
)
# Each chunk is packed into a 64-bit integer: the digest in the high bits and the length in this many low bits.
LENGTH_BITS = 12
_CHUNK_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class ChunkingSettings:
    """Minimum (`smallest`), target (`usual`) and maximum (`largest`) chunk sizes in bytes.

    The boundary probability is divided by `normalisation` before the target size and multiplied by it afterwards.
    """

    smallest: int = WINDOW
    usual: int = 40
    largest: int = 160
    normalisation: float = 2.0

    def __post_init__(self):
        if not WINDOW <= self.smallest <= self.usual <= self.largest < 1 << LENGTH_BITS:
            raise ValueError(
                f"chunk sizes must rise from at least {WINDOW} to under {1 << LENGTH_BITS} bytes"
            )

    @property
    def limits(self) -> tuple[int, int]:
        """The (strict, loose) thresholds that a boundary's hash must be below. Loose applies from the target size."""
        base_threshold = (1 << WINDOW) / self.usual
        return int(base_threshold / self.normalisation), int(
            base_threshold * self.normalisation
        )


def fingerprint(
    text: Column | str, chunking: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Return the text's distinct packed chunks as binary, sorted ascending. Null or empty text gives empty binary."""

    def compute_fingerprints(texts: RaggedArray) -> pa.Array:
        boundaries = find_chunk_boundaries(texts, chunking)
        lengths = np.diff(boundaries)
        chunks = hash_spans(
            texts.values, boundaries[:-1], lengths
        ) << LENGTH_BITS | lengths.astype(np.uint64)
        return (
            RaggedArray(
                chunks.astype(_CHUNK_DTYPE), np.searchsorted(boundaries, texts.offsets)
            )
            .tally()[0]
            .to_arrow()
        )

    return make_text_udf(compute_fingerprints, "binary")(text)


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Return the fraction of chunk bytes in fingerprint `inner` that are also in `outer`, from 0 to 1.

    Null fingerprints are treated as empty. An empty fingerprint scores 1 against another empty one and 0 otherwise.
    """

    def compute_containment(inner_batch: pa.Array, outer_batch: pa.Array) -> pa.Array:
        pairs = zip(
            RaggedArray.from_arrow(inner_batch, _CHUNK_DTYPE),
            RaggedArray.from_arrow(outer_batch, _CHUNK_DTYPE),
        )
        return pa.array(
            [
                _containment_ratio(inner_chunks, outer_chunks)
                for inner_chunks, outer_chunks in pairs
            ],
            pa.float64(),
        )

    return arrow_udf(compute_containment, "double")(inner, outer)


def fingerprint_documents(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicate rows and null ids."""
    return repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", fingerprint("text", chunking).alias("fingerprint")
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = 2 * hash + GEAR_TABLE[byte]` at every byte by doubling the window instead of rolling it."""
    hashes, width = GEAR_TABLE[data], 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def find_chunk_boundaries(texts: RaggedArray, chunking: ChunkingSettings) -> np.ndarray:
    """Return zero followed by the end offset of every chunk.

    The minimum chunk size covers the hash window, so a chunk's end never depends on bytes before its start.
    """
    hashes = gear_hashes(texts.values)
    strict_mask, loose_mask = ((hashes < limit).tobytes() for limit in chunking.limits)
    min_offset = chunking.smallest - 1
    target_offset = chunking.usual - 1
    max_size = chunking.largest
    boundaries, start = [0], 0
    for text_end in texts.offsets[1:].tolist():
        while start < text_end:
            end = strict_mask.find(1, start + min_offset, start + target_offset) + 1
            end = (
                end
                or loose_mask.find(1, start + target_offset, start + max_size) + 1
                or start + max_size
            )
            start = end if end < text_end else text_end
            boundaries.append(start)
    return np.array(boundaries)


def _containment_ratio(inner_chunks: np.ndarray, outer_chunks: np.ndarray) -> float:
    if len(inner_chunks) == 0 or len(outer_chunks) == 0:
        return float(len(inner_chunks) == len(outer_chunks))
    lengths = inner_chunks & ((1 << LENGTH_BITS) - 1)
    return lengths[isin_sorted(inner_chunks, outer_chunks)].sum() / lengths.sum()
