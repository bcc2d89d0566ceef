"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Each piece is placed to minimize the sum
of N(g)^2, which keeps a variety of gap sizes available for later pieces (Csirik, Johnson, Kenyon, Orlin, Shor and
Weber, "On the sum-of-squares algorithm for bin packing", 2006). Since all pieces are known in advance here, they are
placed longest first, and a new sequence is opened only if the piece fits in no open one.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.llm.batches import (
    bounded_slices,
    unflatten_bytes,
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from lakewright.llm.columns import text_or_empty
from lakewright.llm.tokens import ID_BYTES, ID_TYPE, TextEncoder
from lakewright.operators.python_stages import broadcast_with_code

SEQUENCE_TOKENS = 4096
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
DOCUMENTS_PER_POOL = 20_000


class OpenSequences:
    """Tracks the partially filled sequences of one pool, indexed by remaining capacity (gap)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.with_gap = defaultdict(list)
        self.counts = np.zeros(capacity + 1, np.int64)
        self.opened = 0

    def _best_gap(self, length: int) -> int | None:
        """Return the gap that minimizes the sum of squares, or None if none fits. Ties go to the smallest gap."""
        remainders = np.flatnonzero(self.counts[length:])
        if not len(remainders):
            return None
        cost_deltas = (
            1
            - 2 * self.counts[remainders + length]
            + np.where(remainders > 0, 2 * self.counts[remainders] + 1, 0)
        )
        return int(remainders[cost_deltas.argmin()]) + length

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset within it."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {self.capacity}"
            )
        gap = self._best_gap(length)
        if gap is None:
            sequence_index, gap = self.opened, self.capacity
            self.opened += 1
        else:
            sequence_index = self.with_gap[gap].pop()
            self.counts[gap] -= 1
        if gap > length:
            self.with_gap[gap - length].append(sequence_index)
            self.counts[gap - length] += 1
        return sequence_index, self.capacity - gap


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids only if they exceed ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids``. An empty or null text produces only ``end_id``. Every row is treated as a document, including duplicates
    and rows with a null id.
    """
    encoder = broadcast_with_code(documents.sparkSession, TextEncoder(tokenizer))

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, byte_offsets = flatten_bytes(encoder.value.encode(batch["text"]))
        token_ids = np.insert(data.view(ID_TYPE), byte_offsets[1:] // ID_BYTES, end_id)
        token_counts = np.diff(byte_offsets) // ID_BYTES + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        piece_lengths = np.minimum(
            capacity, token_counts[doc_indices] - piece_indices * capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": unflatten_bytes(
                    token_ids, lengths_to_offsets(piece_lengths) * ID_BYTES
                ).cast(pa.binary()),
            }
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use larger slices than usual, since each one costs a pass over the encoder's word cache.
        return (
            split_batch(batch[row_slice])
            for batch in batches
            for row_slice in bounded_slices(batch["text"], scale=2)
        )

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        split_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def count_pools(
    documents: DataFrame, documents_per_pool: int = DOCUMENTS_PER_POOL
) -> int:
    """Return the number of pools (partitions) to pack the documents in. Each adds about half a sequence of padding."""
    return max(1, math.ceil(documents.count() / documents_per_pool))


def pack_pieces(
    pieces: DataFrame, num_pools: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Pieces are contiguous from offset 0.

    Pieces are hash-partitioned into ``num_pools`` pools, so each pool has the corpus's length distribution regardless
    of source or document skew. Each task streams one pool and keeps only the indices of its open sequences in memory.
    Pieces of equal length are ordered by ``doc_id`` and ``piece``, so task retries are deterministic.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequences = OpenSequences(capacity)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            assignments = np.array(
                [
                    open_sequences.place(length)
                    for length in batch["length"].to_pylist()
                ],
                np.int64,
            )
            sequence_indices, offsets = assignments.reshape(-1, 2).T
            with_sequence_ids = batch.append_column(
                "sequence_id", pa.array(base_id + sequence_indices)
            )
            yield with_sequence_ids.append_column("offset", pa.array(offsets))

    limit_arrow_batch_size(pieces.sparkSession)
    partitioned = pieces.drop("sequence_id", "offset").repartition(
        num_pools, "doc_id", "piece", "length"
    )
    schema = (
        StructType(list(partitioned.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return partitioned.sortWithinPartitions(
        F.desc("length"), "doc_id", "piece"
    ).mapInArrow(pack_partition, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and pack them with ``pack_pieces``, using a single shuffle."""
    pieces = split_into_pieces(documents, tokenizer, capacity, end_id)
    return pack_pieces(pieces, count_pools(documents, documents_per_pool), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )
