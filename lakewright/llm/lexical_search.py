"""Top-k BM25 search with integer scores, evaluated in stages by term document frequency.

Terms are split into a few tiers (the ``owner`` column), from the rarest to the most common. Query items are batched
into bundles, which are replicated for each index segment. Each item has a sparse accumulator of matched documents and
their partial scores. A stage cogroups the bundles with one tier's postings and adds that tier's score contributions.
The last stage selects the top documents per segment, and these are merged into the global top k.

A document is pruned from an accumulator only if the maximum possible contribution of the remaining tiers would still
leave it below the current k-th best score, so the result is identical to exhaustive scoring. Each group holds at most
one segment and one bundle, so neither common terms nor heavily duplicated documents produce oversized groups.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakewright.llm.postings import (
    POSTING_DTYPE,
    InvertedIndex,
    build_index,
    extract_terms,
)
from lakewright.operators.joins import look_up
from lakewright.operators.ordering import top_n_per_group
from lakewright.sources.workspace import materialize

TOP_K = 10
BUNDLE_ITEMS = 256
# Document frequency, as a fraction of the corpus, above which a term falls into the second tier, the third and so on.
OWNER_SHARE_THRESHOLDS = (0.01, 0.1)

# Upper bound on a term's score contribution per unit of weight.
_SATURATION = 1_000_000
# Terms with more posting lists than this are spread across several tasks in the join with the items, to limit skew.
_LISTS_PER_TASK = 10_000
_GROUP_KEYS = ("segment", "bundle")
_BUNDLES_SCHEMA = pa.schema(
    dict.fromkeys([*_GROUP_KEYS, "item_id"], pa.int64())
    | dict.fromkeys(["places", "scores"], pa.binary())
)
_HITS_SCHEMA = pa.schema(dict.fromkeys(["item_id", "doc_id", "score"], pa.int64()))


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in tenths and b in hundredths. Scores are integers, so they do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    @staticmethod
    def weight(doc_freq: Column, num_docs: int) -> Column:
        """Return a term's inverse document frequency (IDF), scaled by 1000. The result is never negative."""
        return F.floor(1000 * F.log(F.lit(2.0 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization, ``k1 * (1 - b + b * length / avg_length)``, scaled by 1000."""
        scaled_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * num_docs)
            // max(1, total_length)
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths)


@dataclass(frozen=True)
class _ScoringStage:
    """Scores one bundle against one tier. ``index_rows`` holds the tier's posting lists and their segment's row."""

    scoring: Bm25
    documents: int
    total_length: int
    hits: int

    def _add(
        self, bundle: pa.Table, index_rows: pa.Table
    ) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
        """Yield each item with the positions and updated scores of the documents that can still reach its top k."""
        doc_lengths = index_rows["lengths"].drop_null()[0].values.to_numpy()
        length_norms = self.scoring.damping(
            doc_lengths, self.documents, self.total_length
        )
        contributions = defaultdict(list)
        remaining_weight = {}
        for row in bundle.to_pylist():
            accumulator = np.frombuffer(row["places"], "<i4"), np.frombuffer(
                row["scores"], "<i8"
            )
            contributions[row["item_id"]].append(accumulator)
        for term in (
            index_rows.select(["postings", "weight", "askers"]).drop_null().to_pylist()
        ):
            postings = np.frombuffer(term["postings"], POSTING_DTYPE)
            positions = postings["place"].astype(np.intp)
            term_freqs = postings["count"] * np.int64(1000)
            contribution = positions, term["weight"] * (
                _SATURATION * term_freqs // (term_freqs + length_norms[positions])
            )
            for item in term["askers"]:
                contributions[item["item_id"]].append(contribution)
                remaining_weight[item["item_id"]] = item["weight_ahead"]
        for item_id, item_contributions in contributions.items():
            scores = np.zeros(len(doc_lengths), np.int64)
            min_score = 1
            for positions, partial_scores in item_contributions:
                scores[positions] += partial_scores
            if item_id in remaining_weight and len(scores) > self.hits:
                min_score = max(
                    1,
                    np.partition(scores, -self.hits)[-self.hits]
                    - remaining_weight[item_id] * _SATURATION,
                )
            positions = np.flatnonzero(scores >= min_score)
            yield item_id, positions, scores[positions]

    def pass_on(
        self, group_key: tuple, bundle: pa.Table, index_rows: pa.Table
    ) -> pa.Table:
        """Return the bundle with updated accumulators, as input for the next stage."""
        key_columns = {
            name: value.as_py() for name, value in zip(_GROUP_KEYS, group_key)
        }
        rows = [
            key_columns
            | {
                "item_id": item_id,
                "places": positions.astype("<i4").tobytes(),
                "scores": scores.tobytes(),
            }
            for item_id, positions, scores in self._add(bundle, index_rows)
        ]
        return pa.Table.from_pylist(rows, _BUNDLES_SCHEMA)

    def select(self, bundle: pa.Table, index_rows: pa.Table) -> pa.Table:
        """Return the segment's top documents per item. Positions are in id order, so ties go to the smaller id."""
        doc_ids = index_rows["doc_ids"].drop_null()[0].as_py()
        rows = [
            {"item_id": item_id, "doc_id": doc_ids[positions[i]], "score": scores[i]}
            for item_id, positions, scores in self._add(bundle, index_rows)
            for i in np.argsort(-scores, kind="stable")[: self.hits]
        ]
        return pa.Table.from_pylist(rows, _HITS_SCHEMA)


def _build_term_routes(
    item_terms: DataFrame, index: InvertedIndex, scoring: Bm25, bundle_count: int
) -> DataFrame:
    """Return one row per term and bundle with the term's tier (``owner``) and IDF (``weight``).

    ``askers`` lists the items that contain the term, each with the total weight of its terms in later tiers.
    """
    doc_freqs = materialize(
        index.lists.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    tier = sum(
        (
            (F.col("holders") > threshold * index.documents).cast("int")
            for threshold in OWNER_SHARE_THRESHOLDS
        ),
        F.lit(0),
    )
    weighted_terms = look_up(item_terms, doc_freqs, ["term"]).withColumns(
        {"owner": tier, "weight": scoring.weight(F.col("holders"), index.documents)}
    )
    later_tiers = (
        Window.partitionBy("item_id")
        .orderBy(F.desc("owner"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        weighted_terms.withColumn(
            "weight_ahead", F.coalesce(F.sum("weight").over(later_tiers), F.lit(0))
        )
        .groupBy(
            "term",
            "owner",
            "weight",
            F.pmod(F.xxhash64("item_id"), F.lit(bundle_count)).alias("bundle"),
        )
        .agg(F.collect_list(F.struct("item_id", "weight_ahead")).alias("askers"))
    )


def search(
    corpus: DataFrame | InvertedIndex,
    items: DataFrame,
    top_k: int = TOP_K,
    scoring: Bm25 = Bm25(),
    bundle_items: int = BUNDLE_ITEMS,
) -> DataFrame:
    """Return each item's ``top_k`` documents with a positive score, as item_id, rank (1-based), doc_id and score.

    ``corpus`` is a DataFrame of documents, or a prebuilt index to reuse across searches. ``items`` has an integer
    ``item_id`` and a ``text``, whose terms are deduplicated. Ties are broken by ascending doc_id, nulls last. Every
    document row, including duplicates, counts toward the statistics and can be a hit. Item rows with the same id,
    including null, are merged into one item with the union of their terms. Items without terms or matches produce no
    rows. Extra columns in either input are ignored.
    """
    tokenized_items = items.select(
        F.col("item_id").cast("bigint"), extract_terms("text").alias("terms")
    )
    item_terms = materialize(
        tokenized_items.select("item_id", F.explode("terms").alias("term")).distinct()
    )
    index = (
        corpus if isinstance(corpus, InvertedIndex) else build_index(corpus, item_terms)
    )
    bundle_count = max(
        1, math.ceil(item_terms.select("item_id").distinct().count() / bundle_items)
    )
    routes = _build_term_routes(item_terms, index, scoring, bundle_count)
    segments = index.segments.withColumn(
        "bundle", F.explode(F.expr(f"sequence(0L, {bundle_count - 1}L)"))
    )
    stage = _ScoringStage(scoring, index.documents, index.total_length, top_k)

    def cogroup_with_tier(bundles: DataFrame, tier: int):
        posting_lists = look_up(
            index.lists,
            routes.where(F.col("owner") == tier),
            ["term"],
            task_rows=_LISTS_PER_TASK,
        )
        index_rows = posting_lists.select(
            *_GROUP_KEYS, "postings", "weight", "askers"
        ).unionByName(segments, allowMissingColumns=True)
        return bundles.groupBy(*_GROUP_KEYS).cogroup(index_rows.groupBy(*_GROUP_KEYS))

    bundles = items.sparkSession.createDataFrame(_BUNDLES_SCHEMA.empty_table())
    for tier in range(len(OWNER_SHARE_THRESHOLDS)):
        bundles = cogroup_with_tier(bundles, tier).applyInArrow(
            lambda key, bundle, index_rows: stage.pass_on(key, bundle, index_rows),
            bundles.schema,
        )
    final_groups = cogroup_with_tier(bundles, len(OWNER_SHARE_THRESHOLDS))
    segment_hits = final_groups.applyInArrow(
        lambda bundle, index_rows: stage.select(bundle, index_rows),
        from_arrow_schema(_HITS_SCHEMA),
    )
    ranked = top_n_per_group(
        segment_hits,
        ["item_id"],
        [F.desc("score"), F.asc_nulls_last("doc_id")],
        top_k,
        "rank",
    )
    return ranked.select("item_id", "rank", "doc_id", "score")
