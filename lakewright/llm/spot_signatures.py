"""Fingerprint documents with spot signatures, using only built-in DataFrame functions.

A signature is a very common word, the *antecedent*, plus a short chain of the content words that follow it (Theobald,
Siddharth and Paepcke, "SpotSigs", 2008). Antecedents are frequent in prose and rare in menus and banners, so the
signature set describes a page's main content rather than its boilerplate.

Sets are partitioned by length. Two sets can reach a Jaccard threshold only if their partitions are the same or
adjacent, so all other pairs are pruned before any signatures are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm import set_join
from lakewright.llm.components import connected_components, merge_components
from lakewright.sources.workspace import materialize

# Articles and auxiliary verbs of English, German, French and Spanish, one language per line.
ANTECEDENTS = tuple("""
    a an the this that is are was were be been has have had do does did can will
    der die das den dem ein eine ist sind war hat haben wird
    le la les un une des du est sont était ont
    el los las una unos es son fue está han
    """.split())
# Other very common words in the same languages, skipped when building chains.
STOPWORDS = tuple("""
    and or but of to in on at by for from with as it he she we they you i not
    und oder aber zu von mit auf für im sich nicht er sie
    et ou mais de à au en dans sur par pour avec que qui il elle pas
    y o pero del al con por para se su lo no
    """.split())


def _bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element in each lambda that references it."""
    return F.transform(F.array(value), func)[0]


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Settings for spot signature extraction.

    A chain has ``chain_length`` content words: the first after the antecedent, then every ``distance``-th.

    A run of more than ``longest_frame`` content words without an antecedent is treated not as boilerplate, but as text
    in a language or style that the antecedents do not cover. The same applies to a whole text with fewer than
    ``least_spots`` antecedents. In both cases, every content word starts a chain.
    """

    antecedents: tuple[str, ...] = ANTECEDENTS
    stopwords: tuple[str, ...] = STOPWORDS
    chain_length: int = 3
    distance: int = 1
    longest_frame: int = 32
    least_spots: int = 3

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation.

        Only the last of several consecutive antecedents is used. A text without content words is hashed as a single
        signature, and an empty or null text has no signatures.
        """

        def is_antecedent(word: Column) -> Column:
            return word.isin(*self.antecedents)

        def extract_content_words(words: Column) -> Column:
            def with_previous_word(word: Column, index: Column) -> Column:
                return F.struct(
                    word.alias("word"), F.get(words, index - 1).alias("before")
                )

            word_pairs = F.transform(words, with_previous_word)
            return F.filter(word_pairs, lambda pair: ~is_antecedent(pair["word"]))

        def hash_chains(content: Column) -> Column:
            def hash_chain(start: Column) -> Column:
                chain_words = (
                    F.get(content, start + i * self.distance)["word"]
                    for i in range(self.chain_length)
                )
                return F.xxhash64(
                    F.coalesce(F.get(content, start)["before"], F.lit("")), *chain_words
                )

            def find_chain_starts(spots: Column) -> Column:
                max_gap = F.when(
                    F.size(spots) >= self.least_spots, self.longest_frame
                ).otherwise(0)

                def expand_long_gap(start: Column, end: Column) -> Column:
                    return F.when(end - start > max_gap, F.sequence(start, end - 1))

                gaps = F.zip_with(
                    F.array_prepend(spots, 0),
                    F.array_append(spots, F.size(content)),
                    expand_long_gap,
                )
                return F.concat(spots, F.flatten(F.filter(gaps, F.isnotnull)))

            spots = F.transform(
                content,
                lambda pair, index: F.when(is_antecedent(pair["before"]), index),
            )
            chain_hashes = F.transform(
                _bound(F.filter(spots, F.isnotnull), find_chain_starts), hash_chain
            )
            return F.when(F.size(content) > 0, chain_hashes).otherwise(
                F.array(F.xxhash64(text))
            )

        skipped_words = sorted({"", *self.stopwords}.difference(self.antecedents))
        words = F.filter(
            F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"),
            lambda word: ~word.isin(*skipped_words),
        )
        hashes = F.sort_array(
            F.array_distinct(_bound(_bound(words, extract_content_words), hash_chains))
        )
        return F.when(text != "", hashes).otherwise(F.array().cast("array<bigint>"))


def fingerprint(signatures: Column) -> Column:
    """Serialise a signature set as its size, a colon, and 16 hexadecimal digits per signature."""
    hex_digits = F.array_join(
        F.transform(signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")), ""
    )
    return F.concat_ws(":", F.size(signatures), hex_digits)


def length_partition(
    size: Column, percent: int = set_join.SIMILARITY_PERCENT
) -> Column:
    """Return the length partition for a set size. Partition bounds grow by a factor just over 100 / ``percent``."""
    return F.floor(
        F.log(F.greatest(size, F.lit(1))) / (math.log(100 / percent) + 1e-9)
    ).cast("int")


def signature_similarity(left: Column, right: Column, percent: int = 0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Pairs whose sizes alone rule out reaching ``percent`` are pruned: they score 0 and their signatures are not compared.
    """
    left_size = F.size(left)
    right_size = F.size(right)
    jaccard = _bound(
        F.size(F.array_intersect(left, right)),
        lambda n: n / (left_size + right_size - n),
    )
    passes_length_filter = set_join.is_similar(
        F.least(left_size, right_size), left_size, right_size, percent
    )
    return (
        F.when(left_size + right_size == 0, 1.0)
        .when(passes_length_filter, jaccard)
        .otherwise(0.0)
    )


def is_match(
    left: Column, right: Column, percent: int = set_join.SIMILARITY_PERCENT
) -> Column:
    """Check whether two signature sets reach the threshold. Only sets in equal or adjacent partitions are compared."""
    left_size = F.size(left)
    right_size = F.size(right)
    are_neighbours = (
        F.abs(
            length_partition(left_size, percent) - length_partition(right_size, percent)
        )
        <= 1
    )
    overlap = F.size(F.array_intersect(left, right))
    return F.when(
        are_neighbours, set_join.is_similar(overlap, left_size, right_size, percent)
    ).otherwise(False)


def with_fingerprints(
    documents: DataFrame,
    text: str = "text",
    prefix: str = "",
    rule: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` columns for a text column, prepending ``prefix`` to both names.

    Equal texts get equal values, and null is treated as empty. Rows are processed independently, without a shuffle.
    """
    signatures_df = documents.withColumn(
        f"{prefix}signatures", rule.signatures(F.col(text))
    )
    return signatures_df.withColumn(
        f"{prefix}fingerprint", fingerprint(F.col(f"{prefix}signatures"))
    )


def signature_classes(
    documents: DataFrame,
    percent: int = set_join.SIMILARITY_PERCENT,
    rule: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures``, ``component_id`` and ``kept`` for every row.

    The search is exact. Each set is indexed by its rarest signatures, in its own length partition and the next, and
    only sets that share a bucket are compared. ``component_id`` is the smallest id in the connected component, and that
    document is kept. Empty texts, null texts and null ids match nothing. Duplicate rows get the same result.
    """

    def find_components(distinct_sets: DataFrame) -> DataFrame:
        def verify_pairs(pairs: DataFrame) -> DataFrame:
            pairs_with_elements = set_join.with_both(pairs, distinct_sets, "elements")
            return pairs_with_elements.filter(
                is_match(F.col("elements"), F.col("other_elements"), percent)
            )

        prefixes = set_join.prefix_entries(
            distinct_sets.withColumn("component", F.col("doc_id")), percent
        )
        partition = length_partition(F.col("size"), percent)
        buckets = F.explode(
            F.array(
                F.xxhash64("bucket", partition), F.xxhash64("bucket", partition + 1)
            )
        )
        members = set_join.with_pivots(
            prefixes.select("doc_id", "size", "rest", buckets.alias("bucket"))
        )
        components = connected_components(
            verify_pairs(set_join.pivot_pairs(members, percent)), "doc_id", "other_id"
        )
        unresolved_members = materialize(
            set_join.find_unresolved_members(members, components)
        )
        candidate_pairs = set_join.find_cross_component_pairs(
            unresolved_members, distinct_sets, percent
        )
        return merge_components(
            components, verify_pairs(candidate_pairs), "component", "other_component"
        )

    signature_sets = with_fingerprints(
        documents.select("doc_id", "text"), rule=rule
    ).select(
        "doc_id",
        F.size("signatures").cast("bigint").alias("size"),
        F.unhex(F.sha2("fingerprint", 256)).alias("digest"),
        F.col("signatures").alias("elements"),
    )
    clusters = set_join.with_clusters(materialize(signature_sets), find_components)
    return clusters.select(
        "doc_id", F.col("size").alias("n_signatures"), "component_id", "kept"
    )
