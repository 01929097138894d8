"""Sentiment breakdowns by post text, word and hashtag."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.scores import is_finite, is_on_scale, polarity
from moodline.functions.text import hashtags, phrase, words
from moodline.functions.times import utc_day
from moodline.operators.windows import filter_valid_event_time, filter_valid_scores
from moodline.plans.columns import with_once
from moodline.plans.joins import scalar_aggregate
from moodline.plans.ranking import top_per_group
from moodline.plans.workspace import checkpointed


def extreme_texts(scored_posts: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's `k` most positive and `k` most negative texts, by the mean of in-range scores."""
    mean = F.col("avg_sentiment")
    texts = (
        filter_valid_event_time(
            scored_posts.filter(F.col("text").isNotNull() & is_on_scale("sentiment"))
        )
        .groupBy(utc_day("event_time").alias("day"), "text")
        .agg(*_volume_and_mean())
        .filter(mean != 0)
        .withColumn("side", polarity(mean))
    )
    ranked = top_per_group(
        texts, ["day", "side"], [F.abs(mean).desc(), F.desc("post_count"), "text"], k
    )
    return ranked.select("day", "side", "rank", "text", "post_count", "avg_sentiment")


def keyword_trend(scored_posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return daily volume, sentiment and share of all posts per keyword or phrase, matching whole words."""
    # Tokenization is expensive, so skip texts that do not contain the first token of any keyword.
    first_tokens = [
        _fold_case(F.substring_index(phrase(F.lit(keyword)), " ", 1))
        for keyword in keywords
    ]
    may_match = reduce(or_, map(F.col("folded").contains, first_tokens), F.lit(False))
    posts = (
        filter_valid_scores(scored_posts)
        .withColumn("folded", _fold_case(F.col("text")))
        .transform(
            with_once, "phrase", F.when(may_match, _padded_phrase(F.col("text")))
        )
    )
    matched_keywords = F.array(
        *(
            F.when(F.col("phrase").contains(_padded_phrase(F.lit(keyword))), keyword)
            for keyword in dict.fromkeys(keywords)
        )
    )
    # Also count every post under a null keyword to get the daily total in the same pass.
    keyword_stats = (
        posts.withColumn(
            "keyword", F.explode(_append_null(F.array_compact(matched_keywords)))
        )
        .groupBy("keyword", utc_day("event_time").alias("day"))
        .agg(*_volume_and_mean())
    )
    share = F.col("post_count") / F.max("post_count").over(Window.partitionBy("day"))
    return keyword_stats.withColumn("share", share).filter(F.col("keyword").isNotNull())


def word_lift(scored_posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compare the mean score of posts with and without each word found in at least `min_posts` posts."""
    # Also count every post under a null word to get the grand totals in the same pass.
    word_totals = checkpointed(
        scored_posts.filter(F.col("text").isNotNull() & is_on_scale("sentiment"))
        .withColumn("word", F.explode(_append_null(F.array_distinct(words("text")))))
        .groupBy("word")
        .agg(F.count("*").alias("post_count"), F.sum("sentiment").alias("score_sum"))
        .filter(F.col("post_count") >= min_posts)
    )
    grand_totals = word_totals.filter(F.col("word").isNull())
    sum_without_word = scalar_aggregate(grand_totals, F.sum("score_sum")) - F.col(
        "score_sum"
    )
    count_without_word = scalar_aggregate(grand_totals, F.sum("post_count")) - F.col(
        "post_count"
    )
    return (
        word_totals.filter(F.col("word").isNotNull())
        .select(
            "word",
            "post_count",
            (F.col("score_sum") / F.col("post_count")).alias("avg_with"),
            F.try_divide(sum_without_word, count_without_word).alias("avg_without"),
        )
        .withColumn("lift", F.col("avg_with") - F.col("avg_without"))
    )


def hashtag_summary(scored_posts: DataFrame) -> DataFrame:
    """Return the post count, mean score and shares of positive and negative posts per hashtag."""
    return (
        scored_posts.filter(is_finite("sentiment"))
        .withColumn("hashtag", F.explode(hashtags("text")))
        .groupBy("hashtag")
        .agg(
            *_volume_and_mean(),
            (F.count_if(F.col("sentiment") > 0) / F.count("*")).alias("positive_share"),
            (F.count_if(F.col("sentiment") < 0) / F.count("*")).alias("negative_share"),
        )
    )


def rising_hashtags(scored_posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` hashtags by day-over-day growth, with add-one smoothing for small counts."""
    previous_day_window = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    rising = (
        filter_valid_scores(scored_posts)
        .withColumn("hashtag", F.explode(hashtags("text")))
        .groupBy(utc_day("event_time").alias("day"), "hashtag")
        .agg(*_volume_and_mean())
        .withColumn(
            "previous_count",
            F.coalesce(F.sum("post_count").over(previous_day_window), F.lit(0)),
        )
        .filter(F.col("post_count") > F.col("previous_count"))
        .withColumn("growth", (F.col("post_count") + 1) / (F.col("previous_count") + 1))
    )
    ranked = top_per_group(
        rising, ["day"], [F.desc("growth"), F.desc("post_count"), "hashtag"], k
    )
    return ranked.select(
        "day",
        "rank",
        "hashtag",
        "post_count",
        "previous_count",
        "growth",
        "avg_sentiment",
    )


def _volume_and_mean() -> tuple[Column, Column]:
    return F.count("*").alias("post_count"), F.avg("sentiment").alias("avg_sentiment")


def _append_null(strings: Column) -> Column:
    return F.array_append(strings.cast("array<string>"), F.lit(None).cast("string"))


def _fold_case(text: Column) -> Column:
    """Lowercase text and normalize the Greek final sigma so that case folding is context-independent."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _padded_phrase(text: Column) -> Column:
    """Return the text's words with one space around each, so that a substring match is a whole-word match."""
    return F.concat(F.lit(" "), phrase(text), F.lit(" "))
