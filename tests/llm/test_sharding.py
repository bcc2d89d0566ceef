"""Tests for sharding: longest-processing-time (LPT) scheduling, group co-location and contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from lakewright.llm import queries, sharding
from lakewright.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_text_df
from tests.support import assert_rows, read_records


def _shard_sizes(rows, size_fn, group_fn):
    """Assert that slots are contiguous and no group spans shards, and return the sorted shard sizes."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[group_fn(row)].add(row.shard)
        shard_sizes[row.shard] += size_fn(row)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(shard_sizes.values())


def _text_shard_sizes(df):
    return _shard_sizes(
        df.collect(),
        lambda row: len((row.text or "").encode()) + 1,
        lambda row: row.text or "",
    )


def _variable_length_texts(count):
    rng = random.Random(0)
    return [f"{i} " + "é" * int(rng.expovariate(0.01)) for i in range(count)]


def test_single_partition_matches_sequential_lpt_schedule(spark):
    rows = [
        *enumerate(
            [
                *_variable_length_texts(300),
                *_variable_length_texts(20),
                *EDGE_CASE_TEXTS,
            ]
        ),
        (0, "again"),
        (0, "again"),
        (None, "no id"),
    ]
    group_sizes, expected = Counter(), [0] * 5
    for _, text in rows:
        group_sizes[text or ""] += len((text or "").encode()) + 1
    for size in sorted(group_sizes.values(), reverse=True):
        expected[expected.index(min(expected))] += size
    sharded_df = sharding.assign_shards(create_text_df(spark, rows), shards=5)
    assert _text_shard_sizes(sharded_df) == sorted(expected)
    assert_rows(sharded_df.select("doc_id", "text"), rows)


@pytest.mark.usefixtures("as_if_large")
def test_multiple_partitions_balance_shards_with_hot_group_and_oversized_text(spark):
    texts = [*_variable_length_texts(6000), *["hot " * 50] * 3000, "x" * 10**6]
    *other_sizes, hot_group_size, long_text_size = _text_shard_sizes(
        sharding.assign_shards(documents(spark, texts), shards=8, groups_per_part=300)
    )
    assert (
        (hot_group_size, long_text_size) == (3000 * 201, 10**6 + 1)
        and len(other_sizes) == 6
        and max(other_sizes) < 1.002 * min(other_sizes)
    )


def test_supports_custom_group_and_size_columns_with_nulls_and_ties(spark, tmp_path):
    rows = [
        (doc_id, f"site {doc_id % 4}" if doc_id % 4 else None, doc_id // 4 % 2 or None)
        for doc_id in range(40)
    ]
    df = create_small_df(spark, rows, "doc_id bigint, site string, weight int")
    sharded_df = sharding.assign_shards(df, shards=2, group="site", size="weight")
    assert _shard_sizes(
        sharded_df.collect(), lambda row: row.weight or 0, lambda row: row.site
    ) == [10, 10]
    assert_rows(
        sharding.assign_shards(
            df.repartition(5), shards=2, group="site", size="weight"
        ),
        sharded_df,
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns),
        sharded_df,
    )


def test_sample_corpus_shards_are_balanced(spark, tables):
    texts = {
        record["doc_id"]: (record["text"] or "").encode()
        for record in read_records(tables, "documents")
    }
    rows = queries.balanced_shards(spark, tables).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    shard_sizes = _shard_sizes(
        rows, lambda row: row.size, lambda row: texts[row.doc_id]
    )
    assert len(shard_sizes) == 16 and shard_sizes[-1] < 1.002 * shard_sizes[0]
