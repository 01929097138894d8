"""Test reports not expressible in SQL against pure Python references, and the options of the other reports."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodline.archive.windows import append_batch_windows
from moodline.monitoring.quality import spot_check_sample
from moodline.reports import attribution, content, phases, queries, themes, trend
from moodline.schemas import RAW_SCHEMA
from moodline.sources.dataset import load_table
from moodline.sources.tables import scan_window_aggregates
from tests.support import (
    DAY,
    HOUR,
    assert_same_rows,
    at,
    expected_hourly_means,
    iso,
    physical_plan,
    rows,
    make_scored_df,
    scoring,
)


def create_tagged_posts_df(spark, tag_lists):
    texts = (" ".join(f"#{tag}" for tag in tags) for tags in tag_lists)
    return make_scored_df(spark, [scoring(0, 1.0, text=text) for text in texts])


def compute_themes_brute_force(tag_lists):
    tag_counts = Counter(tag for tags in tag_lists for tag in tags)
    pair_counts = Counter(
        pair for tags in tag_lists for pair in itertools.combinations(sorted(tags), 2)
    )
    theme_by_tag = {}
    for (a, b), pair_count in pair_counts.items():
        if (
            pair_count >= 2
            and 5 * pair_count >= tag_counts[a] + tag_counts[b] - pair_count
        ):
            merged = theme_by_tag.get(a, {a}) | theme_by_tag.get(b, {b})
            theme_by_tag.update(dict.fromkeys(merged, merged))
    return [
        (
            tag,
            min(theme),
            len(theme),
            sum(not theme.isdisjoint(tags) for tags in tag_lists),
            1.0,
        )
        for tag, theme in theme_by_tag.items()
    ]


def compute_phases_brute_force(hourly_means):
    hours, values = zip(*sorted(hourly_means.items()))

    def compute_cost(boundaries):
        return sum(
            statistics.pvariance(values[a:b]) * (b - a)
            for a, b in itertools.pairwise(boundaries)
        )

    boundaries = [0, len(values)]
    while len(boundaries) <= 8:
        candidates = [
            i
            for i in range(len(values))
            if all(abs(i - boundary) >= 6 for boundary in boundaries)
        ]
        best_boundaries = min(
            (sorted([*boundaries, i]) for i in candidates),
            key=compute_cost,
            default=boundaries,
        )
        if compute_cost(best_boundaries) >= compute_cost(boundaries):
            break
        boundaries = best_boundaries
    return [
        (phase_number, hours[a], hours[b - 1], b - a, statistics.fmean(values[a:b]))
        for phase_number, (a, b) in enumerate(itertools.pairwise(boundaries), 1)
    ]


def test_trend_range_is_half_open_sorted_and_supports_partition_pruning(spark, folder):
    append_batch_windows(
        make_scored_df(spark, [scoring(n * 12 * HOUR, float(n)) for n in range(8)]),
        folder,
    )
    windows_df = scan_window_aggregates(spark, folder)
    for prune_partitions in (False, True):
        series_df = trend.sentiment_trend(
            windows_df, at(DAY), iso(3 * DAY), prune_partitions
        )
        assert rows(series_df, "avg_sentiment") == [(2.0,), (3.0,), (4.0,), (5.0,)]
        assert ("PartitionFilters" in physical_plan(series_df)) == prune_partitions


@pytest.mark.parametrize(
    "query", [queries.sentiment_trend, queries.sentiment_trend_for_range]
)
def test_trend_is_sorted_by_time(spark, data_dir, query):
    starts = [start for start, *_ in rows(query(spark, data_dir))]
    assert starts and starts == sorted(starts)


def test_keyword_trend_accepts_custom_keywords_and_matches_whole_words(spark):
    texts = ["Hash\nRATE!", "hashrate", "rate hash", None]
    posts = make_scored_df(spark, [scoring(0, 2.0, text=text) for text in texts])
    result = content.keyword_trend(posts, ["hash-Rate", "rate", "rate", "rat"])
    assert sorted(rows(result, "keyword", "post_count", "share")) == [
        ("hash-Rate", 1, 0.25),
        ("rate", 2, 0.5),
    ]
    assert rows(content.keyword_trend(posts, [])) == []


def test_keyword_matches_despite_context_sensitive_lowercasing(spark):
    posts = make_scored_df(spark, [scoring(0, 2.0, text="ΟΔΟΣ.Β")])
    assert rows(content.keyword_trend(posts, ["οδος"]), "keyword") == [("οδος",)]


def test_phases_match_brute_force(spark, data_dir):
    expected = compute_phases_brute_force(expected_hourly_means(data_dir))
    assert_same_rows(rows(queries.sentiment_change_points(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "levels",
    [
        [0.1] * 30,
        [1.0] * 5 + [9.0] * 6,
        [1.0] * 6 + [5.0] + [1.0] * 6,
        [0.0] * 3 + [4.0] * 20 + [-2.0] * 7,
    ],
    ids=["flat", "too short", "tied cuts", "turn too near the start"],
)
def test_phases_match_brute_force_on_edge_case_series_with_gaps(spark, levels):
    posts = [scoring(n * 5 * HOUR, level) for n, level in enumerate(levels)]
    result = phases.segment_by_change_points(
        make_scored_df(spark, [*posts, scoring(HOUR, math.nan), scoring(0, None)])
    )
    hourly_means = {at(n * 5 * HOUR): level for n, level in enumerate(levels)}
    assert_same_rows(rows(result), compute_phases_brute_force(hourly_means))


@pytest.mark.parametrize(("narrow", "block"), [(1, 100), (4, 3), (100, 100), (2, 1)])
def test_themes_match_brute_force(spark, narrow, block):
    rng = random.Random(narrow)
    tag_lists = []
    for topic in range(25):
        tag_pool = [f"s{topic}t{number}" for number in range(24)]
        for num_tags in (1, 1, 2, 2, 2, 3, 3, 5, 8, 12):
            tags = rng.sample(tag_pool, num_tags) + ["everywhere"] * (
                rng.random() < 0.4
            )
            tag_lists += [tags] * rng.choice([1, 1, 1, 1, 2, 9 if num_tags < 3 else 1])
    result = themes.hashtag_themes(
        create_tagged_posts_df(spark, tag_lists), narrow, block
    )
    assert_same_rows(rows(result), compute_themes_brute_force(tag_lists))


def test_duplicated_hashtag_spam_yields_one_link_per_hashtag(spark):
    spam_df = create_tagged_posts_df(
        spark, [[f"t{number:04}" for number in range(3000)]] * 2
    )
    links = rows(themes.hashtag_links(themes.hashtag_postings(spam_df)))
    assert sorted(links) == [("t0000", f"t{number:04}") for number in range(1, 3000)]


def test_candidate_pair_count_stays_linear_with_hashtag_spam_among_normal_posts(spark):
    spam_text = " ".join(f"#t{number}" for number in range(2000))
    text = F.when(F.col("id") < 2, spam_text).otherwise(
        F.format_string("#o%d #o%d", "id", F.col("id") + 1)
    )
    posts = spark.range(140_002).select(
        text.alias("text"), F.lit(1.0).alias("sentiment")
    )
    candidate_postings, clusters = themes.cluster_candidate_postings(
        themes.hashtag_postings(posts)
    )
    assert clusters.count() == 2000
    assert themes.candidate_pairs(candidate_postings).count() <= 140_000


def test_near_duplicate_hashtag_spam_yields_one_link_per_hashtag(spark):
    rng = random.Random(0)
    tag_pool = [f"t{number:04}" for number in range(1000)]
    variants_df = create_tagged_posts_df(
        spark, [rng.sample(tag_pool, 900) for _ in range(50)]
    )
    links = rows(themes.hashtag_links(themes.hashtag_postings(variants_df)))
    assert sorted(links) == [(tag_pool[0], tag) for tag in tag_pool[1:]]


def test_hashtag_contributions_sum_to_daily_shift(spark, data_dir):
    contributions = attribution.hashtag_contributions(
        load_table(spark, data_dir, "scored_posts")
    )
    daily_totals = rows(contributions.groupBy("day", "day_shift").sum("contribution"))
    assert daily_totals and all(
        total == pytest.approx(shift) for _, shift, total in daily_totals
    )


def test_spot_check_samples_distinct_posts_per_stratum_regardless_of_input_order(spark):
    positive_posts = [scoring(n, 1.0, str(n % 50)) for n in range(150)]
    invalid_posts = [
        scoring(0, math.nan),
        scoring(0, 1.0, None),
        scoring(0, 1.0, text=None),
    ]
    posts = [
        *positive_posts,
        scoring(0, 0.0),
        scoring(9, -0.0),
        scoring(DAY, -1.0),
        *invalid_posts,
    ]
    baseline, reordered, reseeded = (
        sorted(rows(spot_check_sample(make_scored_df(spark, records), seed=seed)))
        for records, seed in ((posts, 0), (posts[::-1], 0), (posts, 1))
    )
    assert baseline == reordered != reseeded
    expected_sample_sizes = {("positive", 50): 20, ("zero", 1): 1, ("negative", 1): 1}
    assert Counter(post[1:3] for post in set(baseline)) == expected_sample_sizes


def test_spot_check_samples_uniformly(spark):
    posts = [
        scoring(day * DAY, 1.0, str(number))
        for day in range(300)
        for number in range(10)
    ]
    sample_counts = Counter(
        rows(spot_check_sample(make_scored_df(spark, posts), size=3), "id")
    )
    # Each ID is sampled on 90 of the 300 days on average, with a standard deviation of about 8.
    assert len(sample_counts) == 10 and all(
        abs(count - 90) < 32 for count in sample_counts.values()
    )
