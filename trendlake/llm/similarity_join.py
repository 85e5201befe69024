"""Similarity self-join on documents' word n-gram (shingle) sets, using a MinHash LSH forest.

Each tree is a trie over its own MinHash values (Bawa, Condie and Ganesan, 2005), stored as sorted
labels. Texts under the same node are candidates. A text's prefix is shortened until a pair at the
threshold would collide with the target recall, and further where the trie is sparse enough that
extra recall is cheap. Candidates are then verified with exact Jaccard similarity.

Candidate pairs are never materialized as rows, since a group of near-duplicates has too many.
Instead, texts are grouped with their near neighbours into *blocks* of bounded size, and each text
probes the blocks that contain its candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.arrays import as_lists, mix, random_keys, split_batches
from trendlake.llm.corpus import (
    ROW_KEY,
    make_batch_udf,
    join_totals,
    row_key,
    materialize,
    valid_utf8_text,
    expand_struct,
)
from trendlake.llm.shingles import OverlapIndex, min_hashes, set_digests, shingle_sets
from trendlake.operators.graphs import connected_components
from trendlake.session import pickle_module_by_value, get_shuffle_partitions

pickle_module_by_value(__name__)

# A label is a 48-bit hash of a path from the root, followed by one byte for each lower level.
_DIGIT_BITS, _LOWER_LEVELS = 8, 2
_MIN_TEXT_LOAD = 256


@dataclass(frozen=True)
class Forest:
    """Similarity criteria and tuning parameters for the LSH forest.

    Two texts match if the Jaccard similarity of their ``shingle_words``-grams is at least
    ``threshold``. Each matching pair is found with probability at least ``target_recall``, with no
    false positives. Prefixes are shortened further while a node has at most ``sparse_node`` texts.
    A block holds about ``block_shingles`` n-grams, which bounds task memory, and is replicated to
    one more task for every ``block_visitors`` texts that probe it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    max_depth: int = 16
    sparse_node: int = 8
    block_shingles: int = 500_000
    block_visitors: int = 5_000

    def recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depths(self) -> range:
        """The allowed prefix lengths, all of which meet the target recall."""
        depth = self.max_depth
        while depth and self.recall(depth) < self.target_recall:
            depth -= 1
        if not depth:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}."
            )
        return range(max(depth - _LOWER_LEVELS, 1), depth + 1)


def similarity_classes(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other rows a document matches, including exact duplicates. A class is a
    connected component of the match graph, identified by its minimum id, which is null only if all
    its ids are null.

    The full text is split on whitespace and compared in lowercase. A text too short for an n-gram
    gets a single shingle of all its words, so null, empty and blank texts form one class.
    Repeated rows count as duplicates of each other. Other columns are ignored.
    """
    signatures = _compute_signatures(docs, forest)
    sets, representatives = _build_clusters(docs, _deduplicate_sets(signatures), forest)
    labeled = join_totals(
        sets, representatives.withColumn("class_id", F.col("keeper.doc_id")), "class"
    )
    labeled = materialize(labeled.select("digest", "class_id", "n_links"))
    return signatures.join(labeled, "digest").select("doc_id", "class_id", "n_links")


def keep_one_per_class(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return the row with the minimum id in each class of :func:`similarity_classes`, unchanged.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the row.
    """
    representatives = _build_clusters(
        docs, _deduplicate_sets(_compute_signatures(docs, forest)), forest
    )[1]
    rows = docs.select(*row_key(), F.struct("*").alias("row"))
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated = rows.groupBy(*ROW_KEY).agg(canonical_row)
    return deduplicated.join(
        representatives.select("keeper.*"), ROW_KEY, "semi"
    ).select("row.*")


def similar_pairs(docs: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Return matching pairs of distinct n-gram sets: ``left_id``, ``right_id``, ``similarity``.

    Each set is represented by its minimum ``doc_id``. A group of ``n`` near-duplicates produces up
    to ``n * (n - 1) / 2`` rows, which :func:`similarity_classes` avoids.
    """
    sets = _deduplicate_sets(_compute_signatures(docs, forest))

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, matches in _compare_candidates(batches, forest):
            for probe, match_indices, similarities in matches:
                endpoints = {
                    "a": np.full(len(match_indices), probe["set"]),
                    "b": members["set"][match_indices],
                }
                yield pa.record_batch(endpoints | {"similarity": similarities})

    pairs = _colocate_candidates(docs, sets, forest).mapInArrow(
        emit_pairs, "a long, b long, similarity double"
    )
    for side in "ab":
        pairs = pairs.join(
            sets.select("set", "first.doc_id").toDF(side, f"{side}_id"), side
        )
    sorted_ids = F.array_sort(F.array("a_id", "b_id"))
    return pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "similarity"
    )


def _compute_signatures(docs: DataFrame, forest: Forest) -> DataFrame:
    """Compute each document's set ``digest``, ``shingles`` count and per-tree ``labels``."""
    depths = forest.depths

    def compute_batch_signatures(texts: pa.Array):
        sets = shingle_sets(texts, forest.shingle_words)
        paths = min_hashes(sets, forest.trees * depths[-1]).reshape(-1, depths[-1])
        paths = mix(paths + random_keys(depths[-1], 1))
        labels = paths[:, : depths[0]].sum(axis=1) >> _DIGIT_BITS * _LOWER_LEVELS
        for level in depths[:-1]:
            labels = labels << _DIGIT_BITS | paths[:, level] >> 64 - _DIGIT_BITS
        bounds = np.arange(len(texts) + 1) * forest.trees
        return (
            set_digests(sets),
            list(map(len, sets)),
            as_lists(labels.view(np.int64), bounds),
        )

    rows = docs.select("doc_id", *row_key(), valid_utf8_text().alias("text"))
    signature = make_batch_udf(
        compute_batch_signatures, "digest binary, shingles long, labels array<long>"
    )("text")
    return materialize(expand_struct(rows, signature).drop("text"))


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per n-gram set: its ``set`` id, ``copies`` count and ``first`` document."""
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY)
    ).alias("first")
    sets = signatures.groupBy("digest", "shingles").agg(
        F.count("*").alias("copies"), first_doc, F.any_value("labels").alias("labels")
    )
    return materialize(sets.withColumn("set", F.monotonically_increasing_id()))


def _assign_nodes(sets: DataFrame, forest: Forest) -> DataFrame:
    """Assign each ``set`` to a ``node`` per tree, dropping nodes that contain only one set.

    ``least`` is the minimum set id under the node.
    """
    entries = sets.select("set", F.posexplode("labels").alias("tree", "label"))
    leaf_aggs = F.count("*").alias("sets"), F.min("set").alias("least")
    leaves = entries.groupBy("tree", "label").agg(*leaf_aggs)

    def label_prefix(depth: int) -> Column:
        return F.shiftright("label", _DIGIT_BITS * (forest.depths[-1] - depth))

    def ancestor_stats(depth: int) -> Column:
        # Window partitions stay bounded under skew: two one-byte levels allow at most 2**16 leaves.
        prefix_window = (
            Window.partitionBy("tree", "root")
            .orderBy(label_prefix(depth))
            .rangeBetween(0, 0)
        )
        return F.struct(
            F.xxhash64("tree", F.lit(depth), label_prefix(depth)).alias("node"),
            F.sum("sets").over(prefix_window).alias("size"),
            F.min("least").over(prefix_window).alias("least"),
        )

    leaves = leaves.withColumn("root", label_prefix(forest.depths[0]))
    leaves = leaves.withColumn("matched", ancestor_stats(forest.depths[-1]))
    for depth in reversed(forest.depths[:-1]):
        sparse_parent = F.when(
            F.col("parent.size") <= forest.sparse_node, F.col("parent")
        )
        leaves = leaves.withColumn("parent", ancestor_stats(depth))
        leaves = leaves.withColumn("matched", F.coalesce(sparse_parent, "matched"))
    shared_nodes = leaves.select("tree", "label", "matched.*").filter(F.col("size") > 1)
    return entries.join(shared_nodes, ["tree", "label"]).select("set", "node", "least")


def _assign_blocks(nodes: DataFrame, sets: DataFrame, forest: Forest) -> DataFrame:
    """Assign each set that has candidates to a ``block``, grouping by minimum candidate id."""
    keyed_sets = (
        nodes.groupBy("set").agg(F.min("least").alias("home")).join(sets, "set")
    )
    load = F.sum(F.greatest("shingles", F.lit(_MIN_TEXT_LOAD)))
    sets_with_load = join_totals(
        keyed_sets, keyed_sets.groupBy("home").agg(load.alias("load")), "home"
    )
    salt = F.pmod(F.xxhash64("digest"), F.ceil(F.col("load") / forest.block_shingles))
    block = F.struct("load", "home", salt.alias("part"))
    return sets_with_load.select("set", "copies", "first.*", block.alias("block"))


def _route_sets_to_blocks(
    nodes: DataFrame, blocks: DataFrame, forest: Forest
) -> DataFrame:
    """Collect the destinations of each ``set`` in ``stops``.

    Each has a block replica (``host``) and a ``visits`` flag: true for probes, false for members.
    """
    members = nodes.join(blocks, "set").select("node", "set", "block")
    target_blocks = members.select("node", F.col("block").alias("host")).distinct()
    # For each pair of blocks, texts from the one with the lower load probe the other.
    probes = members.join(target_blocks, "node").filter(F.col("host") > F.col("block"))
    routes = probes.select("set", "host", F.lit(True).alias("visits")).distinct()
    routes = materialize(routes.union(blocks.select("set", "block", F.lit(False))))

    n_replicas = F.floor(F.count_if("visits") / forest.block_visitors) + 1
    routes = join_totals(
        routes, routes.groupBy("host").agg(n_replicas.alias("tasks")), "host"
    )
    probe_task = F.array(F.pmod(F.xxhash64("set"), "tasks") + 1)
    all_tasks = F.sequence(F.lit(1), "tasks")
    routes = routes.withColumn(
        "task", F.explode(F.when(F.col("visits"), probe_task).otherwise(all_tasks))
    )
    route = F.struct(F.struct("host.*", "task").alias("host"), "visits")
    return routes.groupBy("set").agg(F.collect_list(route).alias("stops"))


def _colocate_candidates(docs: DataFrame, sets: DataFrame, forest: Forest) -> DataFrame:
    """Partition and sort texts by block replica (``host``), with members before probes."""
    nodes = materialize(_assign_nodes(sets, forest))
    blocks = materialize(_assign_blocks(nodes, sets, forest))
    texts = docs.select(*row_key(), valid_utf8_text().alias("text")).dropDuplicates(
        ROW_KEY
    )
    return (
        texts.join(
            blocks.join(_route_sets_to_blocks(nodes, blocks, forest), "set"), ROW_KEY
        )
        .select(F.inline("stops"), "set", "copies", "text")
        .repartition(get_shuffle_partitions(docs.sparkSession), "host")
        .sortWithinPartitions("host", "visits")
    )


def _compare_candidates(batches: Iterator[pa.RecordBatch], forest: Forest):
    """Yield each block's members and an iterator of (row, matched member indices, similarities).

    Only the members are held in memory. Each match is emitted once.
    """

    def iter_shingled_rows() -> Iterator[dict]:
        for batch in split_batches(batches, "text"):
            shingles = shingle_sets(batch["text"], forest.shingle_words)
            for row, row_shingles in zip(
                batch.drop_columns("text").to_pylist(), shingles
            ):
                yield row | {"shingles": row_shingles}

    def find_matches(members: list[dict], probes: Iterator[dict]):
        index = OverlapIndex([member["shingles"] for member in members])
        # Compare members with each other only in the block's first replica.
        n_skipped = 0 if members[0]["host"]["task"] == 1 else len(members)
        for position, row in enumerate(
            chain(members[n_skipped:], probes), start=n_skipped
        ):
            similarities = index.similarities(row["shingles"])[:position]
            match_indices = np.flatnonzero(similarities >= forest.threshold)
            if len(match_indices):
                yield row, match_indices, similarities[match_indices]

    for _, block_rows in groupby(iter_shingled_rows(), lambda row: row["host"]):
        by_role = groupby(block_rows, lambda row: row["visits"])
        members = list(next(by_role)[1])
        columns = {
            name: np.array([row[name] for row in members]) for name in ("set", "copies")
        }
        yield columns, find_matches(members, next(by_role, (True, ()))[1])


def _aggregate_links(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[tuple[int, ...]]:
    """Yield (set id, link count, local component root) for the matched sets in each block."""
    for members, matches in _compare_candidates(batches, forest):
        roots, link_counts = members["set"].copy(), np.zeros_like(members["copies"])
        emitted_roots = set()
        for row, match_indices, _ in matches:
            link_counts[match_indices] += row["copies"]
            roots_to_merge = np.append(
                roots[match_indices], roots[members["set"] == row["set"]]
            )
            if (root := roots_to_merge.min()) != roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = root
            emitted_roots.add(root)
            yield row["set"], members["copies"][match_indices].sum(), root
        is_updated = (link_counts > 0) | (roots != members["set"])
        yield from zip(
            members["set"][is_updated], link_counts[is_updated], roots[is_updated]
        )
        # Probes may reference a root that was merged later. A self-link connects it to the new root.
        yield from (
            (stale_root, 0, stale_root)
            for stale_root in emitted_roots.difference(roots)
        )


def _build_clusters(
    docs: DataFrame, sets: DataFrame, forest: Forest
) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``class`` and ``n_links``, and each class's representative (``keeper``)."""

    def emit_link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _aggregate_links(batches, forest)
        while chunk := list(islice(rows, 10_000)):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), ["set", "links", "root"]
            )

    candidates = _colocate_candidates(docs, sets, forest)
    block_links = materialize(
        candidates.mapInArrow(emit_link_counts, "set long, links long, root long")
    )
    link_aggs = F.sum("links").alias("links"), F.min("root").alias("node")
    linked_sets = materialize(block_links.groupBy("set").agg(*link_aggs))
    # Components are already merged within each block, so only edges between their roots remain.
    root_edges = block_links.join(linked_sets, "set").filter(
        F.col("root") != F.col("node")
    )
    components = connected_components(
        root_edges.select("root", "node").toDF("a", "b").distinct()
    )
    linked_sets = linked_sets.join(components, "node", "left")

    sets = materialize(
        sets.join(linked_sets, "set", "left").select(
            "digest",
            "first",
            F.coalesce("component", "node", "set").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return sets, sets.groupBy("class").agg(F.min("first").alias("keeper"))
