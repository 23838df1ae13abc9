"""Jaccard similarity self-join over word shingles, with Bayesian candidate pruning.

1. Texts with the same word sequence are exact duplicates and collapse into one *node* with one
   MinHash signature.
2. Nodes that match on an LSH band share a bucket. Large buckets are split into blocks, and each
   pair of blocks forms a *tile*, which covers every pair with at most two blocks per unit of work.
3. Within a tile, MinHash values are compared incrementally, and a pair is pruned as soon as its
   posterior probability of reaching the threshold falls below the tolerance (`minhash.py`).
4. Text is joined in only for nodes that still have a candidate pair, and those pairs are verified
   exactly.

Candidate pairs never leave a task. For clustering, each tile emits one row per linked node. When
link counts are not needed, tiles that cannot merge two clusters are skipped, so a very large group
of near-duplicates takes linear work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starload.llm.frames import (
    Materializer,
    map_arrow_column,
    select_one_row_per_key,
    row_key,
    to_valid_text,
    workspace,
)
from starload.llm.jaccard_tiles import BUCKET_KEY, TILE_KEY, TileMatcher
from starload.llm.minhash import MinHash
from starload.operators.components import find_connected_components
from starload.storage.scratch import materialize, scratch_scope

# For block sizing, a document adds one unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT = 1000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose Jaccard similarity over word shingles is at least `threshold`.

    Text is lowercased and split on whitespace. A text with fewer than `shingle_words` words is a
    single shingle, so it matches only its exact duplicates; null and empty texts are duplicates of
    one another. Texts are never truncated. There are no false positives, and a pair exactly at the
    threshold is missed with a probability of about `tolerance`. A block holds about `block_size`
    documents, fewer if they are long. Duplicate rows and rows with a null `doc_id` count as
    separate documents. Empty input returns no rows, and only `doc_id` and `text` are read.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7
    block_size: int = 1000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `class_id` and `n_links` (the number of linked rows).

        A cluster is a connected component of the link graph; `class_id` is its smallest `doc_id`.
        """
        members = self._members(docs, self._all_links)
        return members.select(
            "row_key.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the smallest `doc_id` (nulls last) in each cluster."""
        members = self._members(docs, self._connecting_links)
        return select_one_row_per_key(
            docs, members.filter(col("row_key") == col("leader"))
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return each linked pair once, as `doc_id`, `other_id` and their exact `jaccard`.

        Exact duplicates link only to the first row of their group, which represents the group in
        links to other texts.
        """
        with workspace(docs.sparkSession) as store:
            signatures, nodes = self._nodes(docs, store)
            members, _ = self._bucket_members(nodes, store)
            tiles = self._tiles_to_verify(
                docs, nodes, members, _all_block_ids(col("blocks")), store
            )
            links = tiles.mapInArrow(
                self._tiles.list_links, "node long, other long, jaccard double"
            )
            other_nodes = nodes.select(
                col("node").alias("other"), col("first").alias("second")
            )
            pair_keys = (
                least("first", "second").row_key,
                greatest("first", "second").row_key,
            )
            near_pairs = (
                links.join(nodes, "node")
                .join(other_nodes, "other")
                .select(*pair_keys, "jaccard")
            )
            exact_pairs = (
                signatures.select("row_key", "words_digest")
                .join(nodes.filter(col("copies") > 1), "words_digest")
                .filter(col("row_key") != col("first.row_key"))
                .select("first.row_key", "row_key", lit(1.0))
            )
            all_pairs = (
                near_pairs.union(exact_pairs).toDF("one", "other", "jaccard").distinct()
            )
            id_pairs = all_pairs.select(
                "one.doc_id", col("other.doc_id").alias("other_id"), "jaccard"
            )
            return materialize(id_pairs, "pairs")

    @cached_property
    def _tiles(self) -> TileMatcher:
        return TileMatcher(MinHash(self.threshold, self.tolerance), self.shingle_words)

    def _members(
        self, docs: DataFrame, find_links: Callable[..., DataFrame]
    ) -> DataFrame:
        """Return each row's `row_key`, cluster representative key (`leader`) and `n_links` found."""
        with workspace(docs.sparkSession) as store:
            signatures, nodes = self._nodes(docs, store)
            with scratch_scope():
                links = find_links(docs, nodes, store)
                link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
                clustered = store(
                    nodes.join(_find_roots(links), "node", "left")
                    .join(link_counts, "node", "left")
                    .select(
                        "words_digest",
                        "first",
                        coalesce("parent", "node").alias("root"),
                        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
                    )
                    .filter(col("n_links") > 0)
                )
            leaders = store(
                clustered.groupBy("root").agg(F.min("first").row_key.alias("leader"))
            )
            members = signatures.join(
                clustered.join(leaders, "root"), "words_digest", "left"
            ).select(
                "row_key",
                coalesce("leader", "row_key").alias("leader"),
                zeroifnull("n_links").alias("n_links"),
            )
            return materialize(members, "classes")

    def _nodes(
        self, docs: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return per-row signatures, and one node with a unique ID per exact-duplicate group."""
        result_schema = "words_digest binary, shingles long, signature array<long>"
        signatures = store(
            map_arrow_column(
                docs, [row_key()], to_valid_text(), self._tiles.sign, result_schema
            )
        )
        weight = least(
            ceil(first("shingles") / _SHINGLES_PER_WEIGHT), lit(self.block_size)
        )
        nodes = signatures.groupBy("words_digest").agg(
            F.min(struct(col("row_key.doc_id").isNull(), "row_key")).alias("first"),
            count("*").alias("copies"),
            weight.alias("weight"),
            first("signature").alias("signature"),
        )
        return signatures, store(
            nodes.withColumn("node", monotonically_increasing_id())
        )

    def _bucket_members(
        self, nodes: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return multi-node buckets' members with their `block`, and each bucket's block count."""
        banded = nodes.select(
            "node", "weight", posexplode("signature").alias(*BUCKET_KEY)
        )
        num_blocks = self._blocks_for(F.sum("weight")).alias("blocks")
        buckets = banded.groupBy(*BUCKET_KEY).agg(
            num_blocks, count("*").alias("members")
        )
        shared_buckets = store(buckets.filter(col("members") > 1).drop("members"))
        return (
            banded.join(shared_buckets, BUCKET_KEY).withColumn(
                "block", _assign_block(col("blocks"))
            ),
            shared_buckets,
        )

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self.block_size).cast("int")

    def _all_links(
        self, docs: DataFrame, nodes: DataFrame, store: Materializer
    ) -> DataFrame:
        members, _ = self._bucket_members(nodes, store)
        return self._links(docs, nodes, members, _all_block_ids(col("blocks")), store)

    def _connecting_links(
        self, docs: DataFrame, nodes: DataFrame, store: Materializer
    ) -> DataFrame:
        """Find a subset of links that yields the same connected components as the full set.

        The first pass compares each block with itself and its neighbours in a ring, which fully
        covers buckets of up to three blocks. For larger buckets, a second pass compares the nodes
        outside the largest cluster with all other nodes in the bucket.
        """
        members, buckets = self._bucket_members(nodes, store)
        adjacent_blocks = array(
            *[pmod(col("block") + offset, "blocks") for offset in (-1, 0, 1)]
        )
        links = self._links(
            docs, nodes, members, array_distinct(adjacent_blocks), store
        )
        is_large = col("blocks") > 3
        if buckets.filter(is_large).isEmpty():
            return links

        clustered = members.filter(is_large).join(_find_roots(links), "node", "left")
        clustered = store(
            clustered.select(
                *BUCKET_KEY, "node", "weight", coalesce("parent", "node").alias("root")
            )
        )
        cluster_weights = clustered.groupBy(*BUCKET_KEY, "root").agg(
            F.sum("weight").alias("weight")
        )
        layout = cluster_weights.groupBy(*BUCKET_KEY).agg(
            F.max(struct("weight", "root")).root.alias("main"),
            self._blocks_for(F.max("weight")).alias("inner"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        is_main = col("root") == col("main")
        n_main_blocks = col("inner")
        n_other_blocks = col("outer")
        block = when(is_main, n_other_blocks + _assign_block(n_main_blocks)).otherwise(
            _assign_block(n_other_blocks)
        )
        reassigned = clustered.join(
            store(layout.filter(n_other_blocks > 0)), BUCKET_KEY
        ).withColumn("block", block)
        partner_blocks = _all_block_ids(
            when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
        )
        return links.union(self._links(docs, nodes, reassigned, partner_blocks, store))

    def _links(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        partner_blocks: Column,
        store: Materializer,
    ) -> DataFrame:
        tiles = self._tiles_to_verify(docs, nodes, members, partner_blocks, store)
        return store(
            tiles.mapInArrow(
                self._tiles.sum_links, "node long, parent long, links long"
            )
        )

    def _tiles_to_verify(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        partner_blocks: Column,
        store: Materializer,
    ) -> DataFrame:
        """Return members with an unpruned candidate in `partner_blocks`, joined to their text."""
        tiled = (
            members.join(nodes.select("node", "signature"), "node")
            .withColumn("partner", explode(partner_blocks))
            .withColumn("low_block", least("block", "partner"))
            .withColumn("high_block", greatest("block", "partner"))
            .select(*TILE_KEY, "block", "node", "signature")
        )
        pruned = _partition_by_tile(tiled).mapInArrow(
            self._tiles.prune, tiled.drop("signature").schema
        )

        node_details = nodes.select("node", "signature", "copies", "first.row_key")
        candidates = store(pruned.join(node_details, "node"))
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy("row_key")
        )
        texts = docs.select(row_key(), to_valid_text().alias("text")).withColumn(
            "place", row_number
        )
        with_text = candidates.join(texts.filter(col("place") == 1), "row_key")
        return _partition_by_tile(with_text.drop("row_key", "place"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(F.hash("node"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0), num_blocks - 1)


def _find_roots(links: DataFrame) -> DataFrame:
    return find_connected_components(links.filter(col("parent") < col("node")))


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")
