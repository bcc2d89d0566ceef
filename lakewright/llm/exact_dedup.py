"""Exact deduplication with Patricia tries.

Texts are partitioned by length and content hash, and each partition inserts the full byte strings into a trie. The hash
is used only for partitioning; equality is determined by the trie.

To handle skew, each input task first deduplicates its own rows in the same way. Even a text that makes up a third of
the corpus is therefore shuffled only about once per task. Its other rows get their result from that representative row,
in groups of bounded size.
"""

import pickle
from collections.abc import Callable, Iterator
from itertools import count
from typing import Literal, NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.llm.batches import limit_arrow_batch_size
from lakewright.llm.columns import text_or_empty
from lakewright.llm.owner_trie import OwnerTrie, Terminal
from lakewright.operators.python_stages import map_partition_rows
from lakewright.sources import files
from lakewright.sources.objects import ObjectFolder
from lakewright.sources.workspace import new_workspace

TRIE_BYTES = 128 * 2**20

KeepPolicy = Literal["smallest", "largest"]


class _Candidate(NamedTuple):
    """A row in a duplicate group. The smallest candidate is kept. ``columns`` holds the row's other values, pickled."""

    lacks_id: bool
    rank: int
    columns: bytes
    local_group: int = 0


_REDUCED_SCHEMA = "text binary, copies bigint, lacks_id boolean, rank bigint, columns binary, local_group bigint"


def _rank(doc_id: Column, keep: KeepPolicy) -> Column:
    """Map ids to a sort key in which the id to keep sorts first. The mapping is its own inverse."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return doc_id if keep == "smallest" else F.bitwise_not(doc_id)


def _dedup_and_repartition(
    documents: DataFrame,
    payload: Column,
    keep: KeepPolicy,
    trie_bytes: int,
    with_losers: bool,
) -> DataFrame:
    """Deduplicate within each task, keeping the best candidate per text, then repartition by text length and hash.

    ``with_losers`` also emits the duplicates, with null text. They share a ``local_group`` with the kept candidate.
    """

    def aggregate_with_bounded_memory(
        rows: Iterator[tuple],
    ) -> Iterator[tuple[bytes, Terminal]]:
        trie = OwnerTrie()
        for text, rank, values in rows:
            candidate = _Candidate(rank is None, rank or 0, pickle.dumps(values))
            trie.insert(
                text,
                Terminal(candidate, 1, [] if with_losers else None),
                len(candidate.columns),
            )
            if trie.nbytes > trie_bytes // 4:
                yield from trie.terminals()
                trie = OwnerTrie()
        yield from trie.terminals()

    def deduplicate_locally(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_id, (text, terminal) in zip(
            count(TaskContext.get().partitionId() << 32),
            aggregate_with_bounded_memory(rows),
        ):
            yield text, terminal.copies, *terminal.owner._replace(local_group=group_id)
            for duplicate in terminal.others or ():
                yield None, None, *duplicate._replace(local_group=group_id)

    limit_arrow_batch_size(documents.sparkSession)
    rank = _rank(F.col("doc_id").cast("bigint"), keep)
    keyed_df = documents.select(
        text_or_empty().cast("binary").alias("text"),
        rank.alias("rank"),
        payload.alias("values"),
    )
    # Sorting makes duplicates adjacent and ensures that a retried task produces the same local groups.
    sorted_df = keyed_df.sortWithinPartitions(F.xxhash64("text"), "rank")
    partition_key = F.when(F.col("text").isNull(), F.col("local_group")).otherwise(
        F.xxhash64("text")
    )
    return map_partition_rows(
        sorted_df, deduplicate_locally, _REDUCED_SCHEMA
    ).repartition(F.length("text"), partition_key)


def _make_spilling_insert(
    documents: DataFrame, trie_bytes: int
) -> Callable[[OwnerTrie, bytes, Terminal], None]:
    """Return an insert function that keeps a trie within ``trie_bytes`` by spilling subtrees to shared storage."""
    spill_uri = files.as_uri(
        documents.sparkSession, new_workspace(documents.sparkSession, "subtrees")
    )

    def insert(trie: OwnerTrie, text: bytes, terminal: Terminal) -> None:
        trie.insert(text, terminal, len(_Candidate(*terminal.owner).columns))
        if trie.nbytes > trie_bytes:
            trie.spill_largest_subtree(ObjectFolder(spill_uri))

    return insert


def exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Flag exact duplicates, returning every row without ``text`` and with ``keep_id``, ``group_size`` and ``kept``.

    Among rows with identical text, the one with the smallest or largest id is kept. Null and empty texts are equal, and
    null ids rank last. Fully identical rows are ordinary duplicates, so exactly one row per group is kept.
    """
    insert = _make_spilling_insert(documents, trie_bytes)

    def flag_duplicates(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = OwnerTrie()
        for text, copies, *fields in rows:
            if text is None:
                duplicate = _Candidate(*fields)
                yield pickle.loads(
                    duplicate.columns
                ), duplicate.local_group, None, None, False
            else:
                insert(trie, text, Terminal(tuple(fields), copies, []))
        for _, terminal in trie.terminals():
            canonical, *duplicates = (
                _Candidate(*fields) for fields in [terminal.owner, *terminal.others]
            )
            for candidate in [canonical, *duplicates]:
                best_rank = None if canonical.lacks_id else canonical.rank
                yield pickle.loads(
                    candidate.columns
                ), candidate.local_group, best_rank, terminal.copies, candidate is canonical

    documents = documents.drop("keep_id", "group_size", "kept")
    payload = F.struct("*").dropFields("text")
    schema = (
        StructType()
        .add("values", documents.drop("text").schema)
        .add("local_group", "long")
    )
    schema.add("rank", "long").add("copies", "long").add("kept", "boolean")
    flagged_df = map_partition_rows(
        _dedup_and_repartition(documents, payload, keep, trie_bytes, with_losers=True),
        flag_duplicates,
        schema,
    )
    return flagged_df.select(
        "values.*",
        _rank(F.expr("max(rank) OVER (PARTITION BY local_group)"), keep).alias(
            "keep_id"
        ),
        F.expr("max(copies) OVER (PARTITION BY local_group)").alias("group_size"),
        "kept",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, unchanged, using one shuffle and no join."""
    insert = _make_spilling_insert(documents, trie_bytes)

    def deduplicate_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = OwnerTrie()
        for text, copies, *fields in rows:
            insert(trie, text, Terminal(tuple(fields), copies, None))
        return (
            (pickle.loads(_Candidate(*terminal.owner).columns), text)
            for text, terminal in trie.terminals()
        )

    # The text is shuffled as the key, so the payload's text field only records whether it was null.
    payload = F.struct("*").withField("text", F.substring("text", 1, 0))
    schema = StructType().add("values", documents.schema).add("text", "binary")
    deduped_df = map_partition_rows(
        _dedup_and_repartition(documents, payload, keep, trie_bytes, with_losers=False),
        deduplicate_partition,
        schema,
    )
    restored_row = F.col("values").withField(
        "text", F.concat("values.text", F.col("text").cast("string"))
    )
    return deduped_df.select(restored_row.alias("row")).select("row.*")
