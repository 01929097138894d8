"""Unsupervised topic discovery by agglomerative clustering of co-occurring words.

Posts are so short that raw co-occurrence mostly captures stock phrases and sentiment. Two corrections
isolate the topics. First, co-occurrences at a fixed distance, as within a phrase, are discounted. Second,
expected counts are stratified by sentiment, so words do not cluster just because they share a polarity.

Each word starts in its own group. In each iteration, a group merges into the larger group with which its
co-occurrence is most significant, until no merges remain. Stop words co-occur evenly with all groups and
remain singletons. All distinct texts and all their words are used, with hashtags treated as ordinary words,
and there is no limit on the number or size of topics. The model is a table that is applied with a join and
never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import is_finite
from moodline.functions.text import fingerprint, words
from moodline.functions.times import utc_day
from moodline.operators.windows import filter_valid_event_time
from moodline.plans.columns import with_once
from moodline.plans.joins import MAX_HOT_KEYS, salted_lookup_join, with_share
from moodline.plans.prefix import with_prefix_aggregate
from moodline.plans.ranking import top_per_group
from moodline.plans.workspace import Scratch, materialize

# Label for topic 0, assigned to posts that contain no topic words.
OTHER_TOPIC_LABEL = "(other)"

# Maximum distance between co-occurring words. Covers a typical post and keeps the cost linear for long ones.
_COOCCURRENCE_WINDOW = 20
# Posts are bucketed by rounding their score to the nearest of these levels.
_SENTIMENT_LEVELS = (-8, -4, 0, 4, 8)
# Groups merge if their co-occurrence count exceeds `_LIFT` times the expected count, and the likelihood-ratio
# statistics against the expected and lifted counts exceed the respective thresholds.
_LIFT = 1.6
_AGAINST_CHANCE = 18.0
_AGAINST_LIFT = 9.0
_WORDS_IN_LABEL = 8


def learn_topics(scored_posts: DataFrame) -> DataFrame:
    """Return each topic `word` with its frequency (`uses`) and `topic_id`, starting at 1 for the largest topic."""
    mean_score = F.avg(F.when(is_finite("sentiment"), F.col("sentiment")))
    with Scratch() as scratch:
        text_sentiment = scored_posts.groupBy("text").agg(
            _nearest_sentiment_level(mean_score).alias("mood")
        )
        tokenized = scratch.keep(
            text_sentiment.select("mood", words("text").alias("words"))
        )
        vocabulary = scratch.keep(_build_vocabulary(tokenized))
        cooccurrences = scratch.keep(_count_cooccurrences(tokenized))
        level_totals = vocabulary.agg(
            *(F.sum(f"mood{level}") for level in _SENTIMENT_LEVELS)
        ).first()
        while True:
            profiles = scratch.keep(_build_group_profiles(vocabulary, level_totals))
            hot_keys = [
                row.group for row in profiles.orderBy(F.desc("size")).take(MAX_HOT_KEYS)
            ]
            merges = scratch.keep(
                _find_merge_targets(cooccurrences, profiles, hot_keys)
            )
            if merges.isEmpty():
                return materialize(_assign_topic_ids(vocabulary))
            # Follow merge chains for two more hops, since a target may itself merge in this iteration.
            merge_map = scratch.keep(
                _remap_groups(
                    _remap_groups(merges, "b", merges, hot_keys), "b", merges, hot_keys
                )
            )
            vocabulary = scratch.keep(
                _remap_groups(vocabulary, "group", merge_map, hot_keys)
            )
            remapped = _remap_groups(
                _remap_groups(cooccurrences, "a", merge_map, hot_keys),
                "b",
                merge_map,
                hot_keys,
            )
            previous, cooccurrences = cooccurrences, scratch.keep(
                _group_by_pair(remapped).agg(F.sum("met").alias("met"))
            )
            scratch.free(previous)


def with_topic(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the `topic_id` matching the most words in each post, or 0 if none match. Ties go to the larger topic."""
    keyed_posts = posts.withColumn("_text", fingerprint("text"))
    distinct_texts = keyed_posts.select("_text", "text").dropDuplicates(["_text"])
    hot_words = [row.word for row in topics.orderBy(F.desc("uses")).take(MAX_HOT_KEYS)]
    text_words = distinct_texts.select(
        "_text", F.explode(F.array_distinct(words("text"))).alias("word")
    )
    topic_assignments = (
        salted_lookup_join(
            text_words,
            topics,
            ["word"],
            "inner",
            F.col("word").isin(hot_words),
            F.col("_text"),
        )
        .groupBy("_text", "topic_id")
        .count()
        .groupBy("_text")
        .agg(
            F.max_by("topic_id", F.struct("count", -F.col("topic_id"))).alias(
                "topic_id"
            )
        )
    )
    return (
        salted_lookup_join(keyed_posts, topic_assignments, ["_text"])
        .fillna({"topic_id": 0})
        .drop("_text")
    )


def compute_topic_trend(scored_posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the top words, post count, daily share and mean finite score for each topic and scoring day."""
    top_words = top_per_group(
        topics, ["topic_id"], [F.desc("uses"), "word"], _WORDS_IN_LABEL
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).word, ", "
    )
    daily_stats = (
        with_topic(filter_valid_event_time(scored_posts), topics)
        .groupBy("topic_id", utc_day("event_time").alias("day"))
        .agg(
            F.count("*").alias("post_count"),
            F.avg(F.when(is_finite("sentiment"), F.col("sentiment"))).alias(
                "avg_sentiment"
            ),
        )
    )
    return (
        with_share(daily_stats, "post_count", "day")
        .join(
            top_words.groupBy("topic_id").agg(label.alias("top_words")),
            "topic_id",
            "left",
        )
        .fillna({"top_words": OTHER_TOPIC_LABEL})
        .select("topic_id", "top_words", "day", "post_count", "share", "avg_sentiment")
    )


def _nearest_sentiment_level(score: Column) -> Column:
    nearest = F.least(
        *(
            F.struct(F.abs(F.zeroifnull(score) - level), F.lit(level).alias("mood"))
            for level in _SENTIMENT_LEVELS
        )
    )
    return nearest.mood


def _build_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return each word with its initial `group`, frequency (`uses`) and context word count per sentiment level."""
    position = F.col("place")
    context_size = F.least(position, F.lit(_COOCCURRENCE_WINDOW)) + F.least(
        F.col("length") - 1 - position, F.lit(_COOCCURRENCE_WINDOW)
    )
    context_counts = (
        F.sum(F.when(F.col("mood") == level, context_size).otherwise(0)).alias(
            f"mood{level}"
        )
        for level in _SENTIMENT_LEVELS
    )
    return (
        tokenized.withColumn("length", F.size("words"))
        .select("mood", "length", F.posexplode("words").alias("place", "word"))
        .groupBy("word")
        .agg(F.count("*").alias("uses"), *context_counts)
        .withColumn("group", F.xxhash64("word"))
    )


def _count_cooccurrences(tokenized: DataFrame) -> DataFrame:
    """Count co-occurrences (`met`) per word pair, discounting fixed phrases.

    The count at a pair's most frequent distance is capped at the mean count of its other distances plus one.
    """
    hashed = with_once(
        tokenized, "groups", F.transform("words", lambda word: F.xxhash64(word))
    )
    pairs = hashed.select("groups", F.posexplode("groups").alias("place", "a")).select(
        "a",
        F.posexplode(F.slice("groups", F.col("place") + 2, _COOCCURRENCE_WINDOW)).alias(
            "gap", "b"
        ),
    )
    distance = F.when(F.col("a") < F.col("b"), F.col("gap")).otherwise(
        -1 - F.col("gap")
    )
    other_count = F.sum("count") - F.max("count")
    capped_max_count = F.least(
        F.max("count"), other_count / F.greatest(F.count("*") - 1, F.lit(1)) + 1
    )
    return (
        _group_by_pair(pairs, distance)
        .count()
        .groupBy("a", "b")
        .agg((other_count + capped_max_count).alias("met"))
    )


def _group_by_pair(pairs: DataFrame, *extra_keys: Column):
    pair_keys = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return pairs.filter(F.col("a") != F.col("b")).groupBy(*pair_keys, *extra_keys)


def _build_group_profiles(vocabulary: DataFrame, level_totals: tuple) -> DataFrame:
    """Compute each group's size and profile. The dot product of two profiles is their expected co-occurrence count."""
    profile = (
        F.sum(f"mood{level}") / (total or 1) ** 0.5
        for level, total in zip(_SENTIMENT_LEVELS, level_totals)
    )
    return vocabulary.groupBy("group").agg(
        F.sum("uses").alias("size"), F.array(*profile).alias("profile")
    )


def _find_merge_targets(
    cooccurrences: DataFrame, profiles: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Find the best larger group `b`, if any, for each group `a` to merge into.

    Allowing only one, larger target prevents a single word from bridging two topics.
    """
    cooccurrences = cooccurrences.filter(F.col("met") > 2)
    for side in "ab":
        side_profiles = profiles.select(
            F.col("group").alias(side),
            F.struct("size", "group", "profile").alias(f"of_{side}"),
        )
        cooccurrences = salted_lookup_join(
            cooccurrences,
            side_profiles,
            [side],
            "inner",
            F.col(side).isin(hot_keys),
            F.struct("a", "b"),
        )
    observed = F.col("met")
    expected = sum(
        F.col("of_a.profile")[i] * F.col("of_b.profile")[i]
        for i in range(len(_SENTIMENT_LEVELS))
    )
    chance_llr, lift_llr = (
        2 * (observed * F.ln(observed / rate) - observed + rate)
        for rate in (expected, _LIFT * expected)
    )
    smaller_group = F.least("of_a", "of_b").group
    larger_group = F.greatest("of_a", "of_b").group
    return (
        cooccurrences.filter(observed > _LIFT * expected)
        .filter((chance_llr > _AGAINST_CHANCE) & (lift_llr > _AGAINST_LIFT))
        .groupBy(smaller_group.alias("a"))
        .agg(F.max_by(larger_group, F.struct(lift_llr, larger_group)).alias("b"))
    )


def _remap_groups(
    df: DataFrame, column: str, merge_map: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Remap the group IDs in `column` using `merge_map` (`a` to `b`), leaving unmatched IDs unchanged."""
    is_hot = F.col(column).isin(hot_keys)
    salt_source = F.struct(*df.columns)
    joined = salted_lookup_join(
        df, merge_map.toDF(column, "partner"), [column], "left", is_hot, salt_source
    )
    return joined.withColumn(column, F.coalesce("partner", column)).select(*df.columns)


def _assign_topic_ids(vocabulary: DataFrame) -> DataFrame:
    """Assign topic IDs to groups of at least two words, in descending order of total word frequency."""
    group_sizes = vocabulary.groupBy("group").agg(
        (-F.sum("uses")).alias("place"), F.count("*").alias("words")
    )
    ranked = with_prefix_aggregate(
        group_sizes.filter(F.col("words") > 1),
        "larger",
        F.sum,
        F.lit(1),
        ["place", "group"],
    )
    topic_id = (F.zeroifnull("larger") + 1).cast("int").alias("topic_id")
    return salted_lookup_join(
        vocabulary, ranked, ["group"], "inner", spread=F.col("word")
    ).select("word", "uses", topic_id)
