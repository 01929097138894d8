"""Extract scores from the call log of a bulk scoring run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import FALLBACK_SCORE, parse_number
from moodline.functions.text import strip_space
from moodline.models.interface import SCORING_SETTINGS
from moodline.plans.columns import with_once
from moodline.plans.ranking import max_per_group


def with_scores(replies: DataFrame) -> DataFrame:
    """Add `answer` (null if the call failed) and `score` (null unless the answer is a finite number).

    The answer is the first line of the first choice, with surrounding whitespace stripped.
    """
    first_line = F.substring_index(F.get("choices", 0), SCORING_SETTINGS.stop, 1)
    answer_df = replies.withColumn(
        "answer", F.when(F.col("error_code").isNull(), strip_space(first_line))
    )
    return with_once(answer_df, "score", parse_number("answer"))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate calls and return each with its `status` ("ok", "unparsed" or "failed") and `sentiment`."""
    calls = (
        with_scores(replies).select("call_id", "post_id", "answer", "score").distinct()
    )
    status = (
        F.when(F.col("answer").isNull(), "failed")
        .when(F.col("score").isNull(), "unparsed")
        .otherwise("ok")
    )
    sentiment = F.coalesce("score", F.lit(FALLBACK_SCORE))
    return calls.select(
        "call_id",
        "post_id",
        status.alias("status"),
        "answer",
        sentiment.alias("sentiment"),
    )


def latest_scores(calls: DataFrame) -> DataFrame:
    """Return the most recently requested call with a `score` per model and post, breaking ties by `call_id`."""
    usable_calls = calls.filter(
        F.col("post_id").isNotNull() & F.col("score").isNotNull()
    )
    order_cols = ["requested_at", "call_id", "score", "completed_at"]
    return max_per_group(usable_calls, ["model_name", "post_id"], order_cols)
