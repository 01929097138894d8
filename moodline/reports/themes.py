"""Group frequently co-occurring hashtags into themes.

Links are found with an exact set-similarity join of hashtags over the posts that contain them. Two
optimizations avoid generating every pair for posts with many hashtags:

- A hashtag that mostly appears in small sets generates no candidates from large ones. This is the prefix
  filter of Bayardo, Ma and Srikant (2007), with posts ordered by hashtag count.
- A linear pass first links adjacent hashtags within each set. Hashtags connected by this pass, such as
  those of a spam post and its variants, need no further links and are never paired with each other.

The remaining pairs of a large set are distributed across tasks in blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.scores import is_finite
from moodline.functions.text import hashtags
from moodline.plans.components import connected_components
from moodline.plans.joins import build_hot_key_predicate, salted_lookup_join
from moodline.plans.workspace import materialize
from moodline.session import get_shuffle_partitions

# Two hashtags are linked if they co-occur in at least two posts and have a Jaccard similarity of at least 1/5.
MIN_COOCCURRENCES = 2
INVERSE_MIN_JACCARD = 5

# Up to this many hashtags per post, counting pairs directly is cheaper than verifying them afterwards.
MAX_NARROW_WIDTH = 8
# A task pairs at most two blocks of this many hashtags from one set.
BLOCK_SIZE = 256


def hashtag_themes(
    scored: DataFrame,
    narrow_width: int = MAX_NARROW_WIDTH,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each linked hashtag with its theme and the theme's size, post count and average sentiment.

    A theme is a connected component of linked hashtags, named after the one that sorts first.
    `narrow_width` and `block_size` affect performance only, never the result.
    """
    postings = hashtag_postings(scored)
    is_hot = build_hot_key_predicate(postings, ["hashtag"])
    links = hashtag_links(postings, narrow_width, block_size, is_hot)
    members = connected_components(links).toDF("hashtag", "theme")
    totals = (
        salted_lookup_join(
            postings, members, ["hashtag"], "inner", is_hot, F.col("set_id")
        )
        .select("theme", "set_id", "posts", "score_sum")
        .distinct()
        .groupBy("theme")
        .agg(
            F.sum("posts").alias("post_count"),
            (F.sum("score_sum") / F.sum("posts")).alias("avg_sentiment"),
        )
    )
    themes = (
        members.groupBy("theme")
        .agg(F.count("*").alias("theme_size"))
        .join(totals, "theme")
    )
    return salted_lookup_join(
        members, themes, ["theme"], spread=F.col("hashtag")
    ).select("hashtag", *themes.columns)


def hashtag_postings(scored: DataFrame) -> DataFrame:
    """Build an inverted index with one row per `hashtag` and distinct hashtag set that contains it.

    The sets are materialized. Each has a `set_id`, a size (`width`), and the count (`posts`) and
    `score_sum` of the posts with exactly that set.
    """
    hashtag_sets = materialize(
        scored.filter(is_finite("sentiment") & F.col("text").contains("#"))
        .groupBy(F.sort_array(hashtags("text")).alias("tags"))
        .agg(F.count("*").alias("posts"), F.sum("sentiment").alias("score_sum"))
        .withColumns(
            {"set_id": F.monotonically_increasing_id(), "width": F.size("tags")}
        )
    )
    return hashtag_sets.withColumn("hashtag", F.explode("tags")).drop("tags")


def hashtag_links(
    postings: DataFrame,
    narrow_width: int = MAX_NARROW_WIDTH,
    block_size: int = BLOCK_SIZE,
    is_hot: Column | None = None,
) -> DataFrame:
    """Return hashtag edges (`a`, `b`) with the same connected components as the full link graph."""
    prefix_postings, clusters = cluster_candidate_postings(
        postings, narrow_width, is_hot
    )
    wide_postings = postings.filter(F.col("width") > narrow_width)
    cross_links = _verify_candidate_pairs(
        materialize(candidate_pairs(prefix_postings, block_size)), wide_postings, is_hot
    )
    return cross_links.union(
        clusters.filter(F.col("cluster") != F.col("hashtag")).select(
            "cluster", "hashtag"
        )
    )


def cluster_candidate_postings(
    postings: DataFrame,
    narrow_width: int = MAX_NARROW_WIDTH,
    is_hot: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix-filtered postings and the `cluster` assignments from linking adjacent hashtags."""
    multi_tag_postings = postings.filter(F.col("width") > 1)
    salt_source = F.col("set_id")
    with_cutoffs = salted_lookup_join(
        multi_tag_postings,
        _compute_width_cutoffs(postings, narrow_width),
        ["hashtag"],
        "inner",
        is_hot,
        salt_source,
    )
    prefix_postings = materialize(with_cutoffs.filter(F.col("width") <= F.col("reach")))
    clusters = connected_components(_link_adjacent_hashtags(prefix_postings)).toDF(
        "hashtag", "cluster"
    )
    clustered = salted_lookup_join(
        prefix_postings, clusters, ["hashtag"], "left", is_hot, salt_source
    )
    return clustered.withColumn("cluster", F.coalesce("cluster", "hashtag")), clusters


def _link_adjacent_hashtags(prefix_postings: DataFrame) -> DataFrame:
    """Sort each set by hashtag frequency and return the pairs that are adjacent often enough to be linked."""
    set_window = Window.partitionBy("set_id").orderBy("uses", "hashtag")
    return (
        prefix_postings.withColumn(
            "next", F.lead(F.struct("uses", "hashtag")).over(set_window)
        )
        .filter(F.col("next").isNotNull())
        .groupBy("hashtag", "uses", "next")
        .agg(F.sum("posts").alias("shared"))
        .filter(_is_link(F.col("shared"), F.col("uses") + F.col("next.uses")))
        .select(F.col("hashtag").alias("a"), F.col("next.hashtag").alias("b"))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, wide_postings: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Return the candidate pairs that meet the link thresholds."""
    overlap = F.col("shared")
    total_uses = F.col("uses")
    confirmed = candidates.filter(_is_link(overlap, total_uses))
    borderline = candidates.filter(
        ~_is_link(overlap, total_uses)
        & _is_link(overlap + F.col("beyond_reach"), total_uses)
    )

    # For the few borderline pairs, add the exact co-occurrence count from sets above the width cutoff.
    by_hashtag = borderline.withColumn("hashtag", F.col("a"))
    verified = (
        salted_lookup_join(
            wide_postings, by_hashtag, ["hashtag"], "inner", is_hot, F.col("set_id")
        )
        .filter(F.col("width") > F.col("reach"))
        .join(
            wide_postings.select("set_id", F.col("hashtag").alias("b")), ["set_id", "b"]
        )
        .groupBy("a", "b", "uses", "shared")
        .agg(F.sum("posts").alias("more"))
        .filter(_is_link(overlap + F.col("more"), total_uses))
    )
    return confirmed.select("a", "b").union(verified.select("a", "b"))


def _is_link(overlap: Column, total_uses: Column) -> Column:
    """Check the link thresholds. `total_uses` sums both post counts, so the union is `total_uses - overlap`."""
    return (overlap >= MIN_COOCCURRENCES) & (
        overlap * INVERSE_MIN_JACCARD >= total_uses - overlap
    )


def _compute_width_cutoffs(postings: DataFrame, narrow_width: int) -> DataFrame:
    """Compute the post count (`uses`) and width cutoff (`reach`) of each hashtag that could be linked.

    `beyond_reach` counts its posts in sets above the cutoff, which are too few to form a link alone. Any
    linked pair must therefore also co-occur within the cutoff, so only those sets generate candidates.
    """
    hashtag_window = Window.partitionBy("hashtag")
    cumulative_posts = F.sum("posts").over(hashtag_window.orderBy(F.desc("width")))
    could_link = (F.col("remaining") >= MIN_COOCCURRENCES) & (
        F.col("remaining") * INVERSE_MIN_JACCARD >= F.col("uses")
    )
    within_cutoff = could_link | (F.col("width") <= narrow_width)
    return (
        postings.groupBy("hashtag", "width")
        .agg(F.sum("posts").alias("posts"))
        .withColumns(
            {"uses": F.sum("posts").over(hashtag_window), "remaining": cumulative_posts}
        )
        .filter(F.col("uses") >= MIN_COOCCURRENCES)
        .groupBy("hashtag", "uses")
        .agg(
            F.max(F.when(within_cutoff, F.col("width"))).alias("reach"),
            F.sum(F.when(within_cutoff, 0).otherwise(F.col("posts"))).alias(
                "beyond_reach"
            ),
        )
    )


def candidate_pairs(
    prefix_postings: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Generate cross-cluster pairs of similar frequency; `shared` counts co-occurrences within both cutoffs."""
    set_window = Window.partitionBy("set_id")
    own_block = F.col("own")
    other_block = F.col("other")
    tag = F.struct("cluster", "uses", "hashtag", "reach", "beyond_reach")
    block_columns = {
        "own": F.floor(
            (F.row_number().over(set_window.orderBy("cluster", "hashtag")) - 1)
            / block_size
        ),
        "last": F.floor((F.count("*").over(set_window) - 1) / block_size),
        "mixed": F.min("cluster").over(set_window) < F.max("cluster").over(set_window),
    }
    return (
        prefix_postings.withColumns(block_columns)
        .filter("mixed")
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .groupBy(
            "set_id",
            "posts",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        )
        .agg(
            F.collect_list(F.when(own_block <= other_block, tag)).alias("earlier"),
            F.collect_list(F.when(own_block >= other_block, tag)).alias("later"),
        )
        .repartition(
            get_shuffle_partitions(prefix_postings.sparkSession),
            "set_id",
            F.get("earlier", 0),
            F.get("later", 0),
        )
        .withColumn("b", F.explode("later"))
        .select("posts", F.explode("earlier").alias("a"), "b")
        .filter(F.col("a.cluster") < F.col("b.cluster"))
        .filter(
            F.greatest("a.uses", "b.uses")
            <= F.least("a.uses", "b.uses") * INVERSE_MIN_JACCARD
        )
        .groupBy(
            F.col("a.hashtag").alias("a"),
            F.col("b.hashtag").alias("b"),
            (F.col("a.uses") + F.col("b.uses")).alias("uses"),
            F.least("a.reach", "b.reach").alias("reach"),
            F.greatest("a.beyond_reach", "b.beyond_reach").alias("beyond_reach"),
        )
        .agg(F.sum("posts").alias("shared"))
    )
