"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

Any match for a text with n shingles must appear in T = ceil(threshold * n) of its n posting lists. This bound
prunes the search at two levels.

1. Across the cluster, prefix filtering drops each text's T - 1 longest lists, which are too few to produce a
   match on their own. Singleton lists yield no candidates, so most texts have no lists left and are pruned.
   A first pass detects these by counting only a prefix of each set, and full sets are ranked only for the
   other texts. The remaining texts are partitioned into cells of bounded size. Two cells whose texts share a
   remaining list form a tile.
2. Within a tile, `divide_skip` heap-merges the short lists, probes the long ones and computes exact overlaps.

Each pair of texts is compared in at most one tile, and a tile returns link counts and a spanning forest rather
than pairs. Exact duplicates are searched once. In a large group of near-duplicates, texts close to the centroid
all match by the triangle inequality and are not compared with each other. The remaining comparisons are
distributed over many tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.llm.arrays import flatten_lists, mix64, split_words, text_slices
from moodline.llm.divide_skip import InvertedIndex
from moodline.llm.frames import WORD_REGEX, text_or_empty, with_computed_columns
from moodline.plans.components import connected_components
from moodline.plans.joins import (
    MAX_HOT_KEYS,
    build_hot_key_predicate,
    salted_lookup_join,
    prefiltered_by,
)
from moodline.plans.ranking import top_per_group
from moodline.plans.workspace import Scratch, materialize
from moodline.session import halved_splits


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two texts are linked if the Jaccard similarity of their `words`-word shingles is at least `percent` percent.
    ASCII letters are lowercased. A text shorter than `words` words is a single shingle, and a text with no
    words matches nothing. Shingles are compared by 64-bit hashes. `cell_shingles` controls task size and never
    affects the result.
    """

    words: int = 5
    percent: int = 80
    cell_shingles: int = 100_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be from 1 to 100."
            )

    def overlap(self, size):
        """Return the minimum number of shingles that a set of this size shares with any match."""
        return (size * self.percent + 99) // 100

    def head_margin(self, size):
        """Return the minimum number of shingles that a set's prefix (head) shares with any match.

        The prefix is the set's first shingles in hash order. Its length is the maximum number of shingles
        that a match can be missing, plus this margin.
        """
        return np.minimum(self.overlap(size), size // 6 + 8)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        for text_slice in text_slices(texts):
            words = split_words(pc.ascii_lower(texts[text_slice]))
            vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
                words.codes
            ]
            shingles = _compute_window_hashes(hashes, self.words)
            for start, end in pairwise(words.offsets.tolist()):
                if end - start >= self.words:
                    text_shingles = np.sort(shingles[start : end - self.words + 1])
                    yield text_shingles[
                        np.append(True, text_shingles[1:] != text_shingles[:-1])
                    ]
                else:
                    yield _compute_window_hashes(hashes[start:end], end - start)


def link_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    `component_id` is the minimum ID in the document's connected component, including its own, and `n_links` is
    the number of other rows it matches. Only `doc_id` and the full `text` are read. Null text is treated as
    empty. Duplicate rows count as separate documents and are linked like any other duplicates. `component_id`
    is null only if every ID in the component is null. The similarity threshold is inclusive. Empty input gives
    empty output. Texts may have any length, and other columns may have any name.
    """
    with Scratch() as scratch:
        doc_keys = scratch.keep(docs.select("doc_id", _text_key().alias("key")))
        clusters = _cluster_texts(docs, similarity, scratch)
        joined = salted_lookup_join(doc_keys, clusters, ["key"], spread=F.col("doc_id"))
        return materialize(
            joined.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the minimum ID in each `link_similar_documents` component.

    All columns are preserved. Ties between different texts with the same ID are broken by the smallest digest,
    and only one copy of a duplicate row is kept.
    """
    with Scratch() as scratch:
        canonical_keys = materialize(
            _cluster_texts(docs, similarity, scratch).filter("leads").select("key")
        )
    keyed_docs = docs.select(_text_key().alias("key"), F.struct("*").alias("doc"))
    deduplicated = top_per_group(
        keyed_docs, ["key"], [F.col("doc.doc_id").asc_nulls_last()], 1
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("doc.*")


def _text_key() -> Column:
    """Return a hash key for exact deduplication. Texts with no words match nothing, so they are keyed by ID."""
    text = text_or_empty()
    id_key = F.concat(F.lit(b"\xff"), F.concat_ws("", "doc_id").cast("binary"))
    return F.substring(
        F.unhex(
            F.sha2(
                F.when(text.rlike(WORD_REGEX), text.cast("binary")).otherwise(id_key),
                256,
            )
        ),
        1,
        16,
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return `key`, `n_shingles`, `n_links`, `component_id` and `leads` for each distinct text.

    `leads` is true for the canonical text of each connected component.
    """
    texts = docs.select(
        "doc_id", _text_key().alias("key"), text_or_empty().alias("text")
    )
    nodes = _build_prefix_nodes(texts, similarity, scratch)
    candidates = nodes.filter(F.col("may_link") & (F.col("n_shingles") > 0)).drop(
        "may_link"
    )
    with prefiltered_by(candidates), halved_splits(docs.sparkSession):
        shingle_sets = scratch.keep(_with_shingle_sets(candidates, texts, similarity))
    min_overlap = F.ceil(F.col("n_shingles") * similarity.percent / 100)
    postings = _select_candidate_postings(shingle_sets, "set", min_overlap, scratch)
    bucketed = scratch.keep(
        _assign_home_buckets(postings).join(
            shingle_sets.select("node", "copies", "n_shingles"), "node"
        )
    )
    grouped = scratch.keep(
        _assign_groups(
            bucketed, shingle_sets.select("node", "set"), similarity, scratch
        )
    )
    tile_links = (
        _assign_tiles(grouped)
        .join(shingle_sets.select("node", "copies", "set"), "node")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _search_tile(tile, similarity),
            "node long, root long, partners long",
        )
    )
    core_links = grouped.filter("in_core").select(
        "node", "root", F.col("rows") - F.col("copies")
    )
    links = scratch.keep(tile_links.union(core_links))
    components = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    labelled = scratch.keep(
        nodes.drop("may_link")
        .join(components, "node", "left")
        .join(
            links.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    sort_key = F.struct(F.col("first_id").isNull().alias("nameless"), "first_id", "key")
    canonical_nodes = labelled.groupBy("component").agg(F.min(sort_key).alias("leader"))
    n_links = F.coalesce("partners", F.lit(0)) + F.col("copies") - 1
    return salted_lookup_join(
        labelled, canonical_nodes, ["component"], spread=F.col("node")
    ).select(
        "key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, n_links).otherwise(0).alias("n_links"),
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.key") == F.col("key")).alias("leads"),
    )


def _build_prefix_nodes(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Materialise one row per distinct text, with a `node` ID and the prefix filter result in `may_link`.

    The first k shingles shared by two matching sets appear in both prefixes, where k is the smaller of their
    margins. Only the prefixes, a fraction of all shingles, therefore need to be counted across the cluster.
    A text is pruned if more than `spare` of its prefix shingles occur in no other text's prefix.
    """

    def compute_prefixes(batch: pa.Array) -> tuple:
        shingle_sets = list(similarity.shingle_sets(batch))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        lengths = sizes - similarity.overlap(sizes) + similarity.head_margin(sizes)
        min_match_sizes = similarity.overlap(sizes)
        return (
            sizes,
            lengths - similarity.head_margin(min_match_sizes),
            [s[:n] for s, n in zip(shingle_sets, lengths)],
        )

    with_prefixes = with_computed_columns(
        texts,
        F.col("text"),
        compute_prefixes,
        "n_shingles long, spare int, head array<long>",
    )
    agg_exprs = [F.min(name).alias(name) for name in ("node", "n_shingles", "spare")]
    # Use smaller splits, as a task that counts posting lists holds an entry for nearly every shingle it reads.
    with halved_splits(texts.sparkSession):
        prefixes = scratch.keep(
            with_prefixes.drop("text").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        nodes = scratch.keep(
            prefixes.groupBy("key")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
                *agg_exprs,
            )
            .join(_count_lists_by_first_node(prefixes), ["node", "copies"], "left")
            .withColumn("may_link", F.zeroifnull("n_lists") <= F.col("spare"))
            .drop("n_lists", "spare")
        )
    scratch.free(prefixes)
    return nodes


def _count_lists_by_first_node(prefixes: DataFrame) -> DataFrame:
    """Count prefix posting lists (`n_lists`), grouped by their minimum `node` and their length (`copies`).

    Identical texts appear in the same lists. If a list's length equals the number of copies of its first text,
    it contains no other text. This avoids joining the lists back to their postings.
    """
    postings = prefixes.select("node", F.explode("head").alias("shingle"))
    list_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("copies")
    )
    return list_stats.groupBy("node", "copies").agg(F.count("*").alias("n_lists"))


def _select_candidate_postings(
    nodes: DataFrame, shingles_col: str, min_overlap: Column, scratch: Scratch
) -> DataFrame:
    """Materialise a subset of the (`node`, `shingle`) postings in which every matching pair shares a shingle.

    A node shares at least `min_overlap` shingles with any match, so its `min_overlap - 1` longest posting lists
    are dropped. All nodes rank lists in the same order, so two matching nodes both keep their shortest common
    list. A node with too many singleton lists (`alone`) would drop all its other lists, so its postings are
    counted but not ranked.
    """
    postings = nodes.select("node", F.explode(shingles_col).alias("shingle"))
    # Use smaller splits: the input is mostly shingles, and a task holds a node and a count for nearly every one.
    with halved_splits(nodes.sparkSession, times=2):
        list_stats = scratch.keep(
            postings.groupBy("shingle").agg(
                F.min("node").alias("node"), F.count("*").alias("count")
            )
        )
    singleton_counts = (
        list_stats.filter(F.col("count") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    node_stats = scratch.keep(
        nodes.select("node", "n_shingles", min_overlap.alias("shares")).join(
            singleton_counts, "node", "left"
        )
    )
    candidates = node_stats.filter(
        F.col("n_shingles") - F.zeroifnull("alone") >= F.col("shares")
    ).select("node", "shares")
    list_lengths = list_stats.filter(F.col("count") > 1).drop("node")
    hot_keys = [
        row.shingle for row in list_lengths.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]
    shared_postings = salted_lookup_join(
        postings,
        list_lengths,
        ["shingle"],
        "inner",
        F.col("shingle").isin(hot_keys),
        F.col("node"),
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    # A shuffle hash join stores two numbers per node in the partition, which uses less memory than a second sort.
    ranked = shared_postings.withColumn("rank", rank).join(
        candidates.hint("shuffle_hash"), "node"
    )
    with prefiltered_by(candidates):
        candidate_postings = scratch.keep(
            ranked.filter(F.col("rank") >= F.col("shares")).select("node", "shingle")
        )
    scratch.free(list_stats)
    return candidate_postings


def _assign_home_buckets(postings: DataFrame) -> DataFrame:
    """Return each node that shares posting lists with other nodes, with those `lists` and its `home` bucket.

    The bucket is the minimum node ID in those lists, which co-locates near-duplicates.
    """
    node_bounds = postings.groupBy("shingle").agg(
        F.min("node").alias("home"), F.max("node").alias("last")
    )
    return (
        salted_lookup_join(
            postings,
            node_bounds.filter(F.col("home") < F.col("last")),
            ["shingle"],
            "inner",
            spread=F.col("node"),
        )
        .groupBy("node")
        .agg(F.min("home").alias("home"), F.collect_list("shingle").alias("lists"))
    )


def _with_shingle_sets(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each node's full shingle set as the `set` column."""
    joined = texts.select("key", "text").dropDuplicates(["key"]).join(nodes, "key")
    shingled = with_computed_columns(
        joined,
        F.col("text"),
        lambda t: [list(similarity.shingle_sets(t))],
        "set array<long>",
    )
    return shingled.drop("key", "text")


def _assign_groups(
    bucketed: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Assign each node to its home bucket's core or non-core `group`, which is split into `parts` cells.

    Only buckets larger than one cell have a core, so shingle sets are fetched only for those buckets.
    """
    node = F.col("node")
    size_in_cells = F.sum("n_shingles") / similarity.cell_shingles
    bucket_stats = bucketed.groupBy("home").agg(
        F.count("*").alias("nodes"), size_in_cells.alias("load")
    )
    is_hot = build_hot_key_predicate(bucketed, ["home"])
    with_stats = scratch.keep(
        salted_lookup_join(
            bucketed.drop("copies", "lists"),
            bucket_stats,
            ["home"],
            "inner",
            is_hot,
            node,
        )
    )
    large_bucket_nodes = with_stats.filter(F.col("load") > 1).drop("load")
    with prefiltered_by(large_bucket_nodes):
        large_bucket_sets = scratch.keep(shingle_sets.join(large_bucket_nodes, "node"))
    members = scratch.keep(
        bucketed.join(
            _flag_core_nodes(large_bucket_sets, similarity, is_hot), "node", "left"
        )
        .fillna({"in_core": False})
        .select(
            "node",
            "copies",
            "n_shingles",
            "lists",
            "in_core",
            F.xxhash64("home", "in_core").alias("group"),
        )
    )
    scratch.free(large_bucket_sets)
    n_cells = F.least(F.ceil(size_in_cells), F.count("*"))
    agg_exprs = (
        n_cells.alias("parts"),
        F.sum("copies").alias("rows"),
        F.min(node).alias("root"),
    )
    return salted_lookup_join(
        members, members.groupBy("group").agg(*agg_exprs), ["group"], spread=node
    )


def _flag_core_nodes(
    bucket_sets: DataFrame, similarity: SimilarityConfig, is_hot: Column
) -> DataFrame:
    """Flag each `node` as `in_core` if it is close to the centroid of its home bucket.

    The centroid is the set of shingles that occur in more than half of the bucket's `nodes`. Jaccard distance
    is a metric, so all nodes within half the maximum distance of the centroid match each other.
    """
    centroids = (
        bucket_sets.select("home", "nodes", F.explode("set").alias("shingle"))
        .groupBy("home", "nodes", "shingle")
        .count()
        .filter(2 * F.col("count") > F.col("nodes"))
        .groupBy("home")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    overlap = F.size(F.array_intersect("set", "centre")).cast("long")
    is_close = 200 * overlap >= (100 + similarity.percent) * (
        F.col("n_shingles") + F.size("centre") - overlap
    )
    with_centroids = salted_lookup_join(
        bucket_sets, centroids, ["home"], "inner", is_hot, F.col("node")
    )
    return with_centroids.select("node", is_close.alias("in_core"))


def _assign_tiles(grouped: DataFrame) -> DataFrame:
    """Return each `node` and its `cell` once per tile to search, identified by the cell pair (`low`, `high`)."""
    node, other = F.col("node"), F.col("other")
    cell = F.xxhash64("group", F.pmod(F.xxhash64(node), "parts")).alias("cell")
    postings = grouped.select(
        node, cell, "group", "parts", "in_core", F.explode("lists").alias("shingle")
    )
    shingle_groups = postings.select(
        "shingle", F.struct("group", "parts").alias("other")
    ).distinct()
    other_cell = F.xxhash64(other.group, "part")
    return (
        salted_lookup_join(postings, shingle_groups, ["shingle"], "inner", spread=node)
        .filter(~F.col("in_core") | (other.group != F.col("group")))
        .select("node", "cell", "other")
        .distinct()
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), other.parts - 1))
        )
        .select(
            "node",
            "cell",
            F.least("cell", other_cell).alias("low"),
            F.greatest("cell", other_cell).alias("high"),
        )
    )


def _search_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Index the texts in the `low` cell and query the index with the texts in the `high` cell.

    If the two cells are the same, each text is compared only with those before it. Returns each linked `node`,
    its number of matching rows (`partners`) and the `root` of its tree in the spanning forest.
    """
    tile = tile.sort_by("cell")
    nodes, copies, cells = (
        tile[name].to_numpy() for name in ("node", "copies", "cell")
    )
    n_indexed = np.sum(cells == tile["low"][0].as_py())
    queries = np.flatnonzero(cells == tile["high"][0].as_py())
    shingles, offsets = flatten_lists(tile["set"].combine_chunks())
    sizes = np.diff(offsets)
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    index = InvertedIndex(shingles[: offsets[n_indexed]], offsets[: n_indexed + 1])
    for query in queries[np.minimum(queries, n_indexed) > 0].tolist():
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        candidates, overlaps = index.search(
            query_shingles,
            similarity.overlap(len(query_shingles)),
            min(query, n_indexed),
        )
        matches = candidates[
            100 * overlaps
            >= similarity.percent * (sizes[query] + sizes[candidates] - overlaps)
        ]
        if len(matches):
            match_counts[matches] += copies[query]
            match_counts[query] += copies[matches].sum()
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[matches]] = merge_mask[roots[query]] = True
            roots[merge_mask[roots]] = np.flatnonzero(merge_mask)[
                nodes[merge_mask].argmin()
            ]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "partners": match_counts}
    ).filter(match_counts > 0)


def _compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` consecutive hashes."""
    windows = hashes
    for shift in range(1, width):
        windows = mix64(windows[:-1]) + hashes[shift:]
    return windows.view(np.int64)
