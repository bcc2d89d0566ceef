"""Tests for exact deduplication and its underlying trie."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewright.llm import exact_dedup, queries
from lakewright.llm.owner_trie import OwnerTrie, Terminal
from lakewright.sources.objects import ObjectFolder
from tests.llm.support import documents, create_text_df
from tests.support import assert_matches_sql, assert_rows

_KEYS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"x" * 300]), max_size=5
).map(b"".join)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(_KEYS, st.integers(), st.booleans()), max_size=40))
def test_trie_resolves_owners_regardless_of_spills(tmp_path_factory, inserts):
    spill_dir = tmp_path_factory.mktemp("spill")
    trie = OwnerTrie()
    expected = {}
    for key, identifier, should_spill in inserts:
        trie.insert(key, Terminal((identifier,), 1, []))
        expected.setdefault(key, []).append((identifier,))
        if should_spill:
            trie.spill_largest_subtree(ObjectFolder(spill_dir.as_uri()))
    actual = [
        (key, [terminal.owner, *sorted(terminal.others)], terminal.copies)
        for key, terminal in trie.terminals()
    ]
    assert actual == [
        (key, sorted(identifiers), len(identifiers))
        for key, identifiers in sorted(expected.items())
    ]
    assert not list(spill_dir.iterdir())


def test_trie_stores_shared_prefix_once_and_frees_spilled_subtree(tmp_path):
    trie = OwnerTrie()
    for key in (b"p" * 100_000 + b"1", b"p" * 100_000 + b"2", b"q"):
        trie.insert(key, Terminal((0,), 1, None))
    assert 100_000 < trie.nbytes < 105_000
    trie.spill_largest_subtree(ObjectFolder(tmp_path.as_uri()))
    assert trie.nbytes < 1000 and list(trie.root.children) == [ord("q")]


def test_keeps_one_row_per_text_for_edge_cases(spark):
    long_text = "x" * 3_000_000
    rows = [
        (1, "a"),
        (2, "a "),
        (3, "A"),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (5, None),
        (6, ""),
        (None, "b"),
        (1, "c"),
    ]
    df = create_text_df(
        spark, [*rows, (7, long_text), (8, long_text + "y"), (-(2**63), long_text)]
    )
    duplicates = [
        (1, 4, 4, False),
        (4, 4, 4, False),
        (None, 4, 4, False),
        (5, 6, 2, False),
        (-(2**63), 7, 2, False),
    ]
    representatives = [
        (4, 4),
        (2, 1),
        (3, 1),
        (6, 2),
        (None, 1),
        (1, 1),
        (7, 2),
        (8, 1),
    ]
    expected = duplicates + [
        (doc_id, doc_id, group_size, True) for doc_id, group_size in representatives
    ]
    assert_rows(exact_dedup.exact_duplicates(df, keep="largest"), expected)
    deduped_rows = [(1, "a"), (2, "a "), (3, "A"), (5, None), (None, "b"), (1, "c")]
    deduped_rows += [(8, long_text + "y"), (-(2**63), long_text)]
    assert_rows(exact_dedup.drop_exact_duplicates(df), deduped_rows)
    with pytest.raises(ValueError, match="keep must be"):
        exact_dedup.exact_duplicates(df, keep="first")


def test_compares_texts_by_bytes_when_hashes_collide_and_tries_spill(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1).cast("bigint"))
    df = documents(spark, [f"{i % 90:03d}" * 50 for i in range(270)])
    expected = [(i, i % 90, 3, i < 90) for i in range(270)]
    assert_rows(exact_dedup.exact_duplicates(df, trie_bytes=4000), expected)
    assert_rows(
        exact_dedup.drop_exact_duplicates(df, trie_bytes=4000), df.filter("doc_id < 90")
    )


def test_hot_key_is_shuffled_once_per_task(spark):
    df = spark.range(9000, numPartitions=6).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    shuffled_df = exact_dedup._dedup_and_repartition(
        df, F.struct("doc_id"), "smallest", exact_dedup.TRIE_BYTES, with_losers=True
    )
    assert shuffled_df.filter(F.col("text") == b"hot").count() == 6
    assert (
        shuffled_df.groupBy("local_group").count().agg(F.max("count")).first()[0] == 500
    )
    assert_rows(
        exact_dedup.exact_duplicates(df).groupBy("group_size").count(),
        [(1, 6000), (3000, 3000)],
    )


def test_report_matches_reference_sql(spark, tables):
    assert assert_matches_sql(spark, queries.exact_copies, tables) > 0
