"""Generate and score posts with a caller-supplied language model.

Only prompts are sent to Python, in Arrow batches; prompt construction and response parsing stay in the JVM.
Every action on a result calls the model again, as does a task retry. Materialize the result once and have
downstream consumers read the stored copy.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, TimestampType

from moodline.functions import ColumnOrName, as_column
from moodline.functions.scores import FALLBACK_SCORE, parse_number
from moodline.functions.text import strip_space
from moodline.functions.times import format_processed
from moodline.models.interface import (
    SCORE_TEMPLATE,
    SCORING_SETTINGS,
    GENERATION_SETTINGS,
    Model,
    Request,
    SamplingSettings,
    PromptTemplate,
    run_inference_batches,
)
from moodline.schemas import schema_of

# Post text published when the generation model fails.
FALLBACK_TEXT = "Watching the coin today!"

REPLY_SCHEMA = schema_of(
    completion=StringType(), error=StringType(), completed_at=TimestampType()
)


def complete_prompts(
    df: DataFrame,
    model: Model,
    settings: SamplingSettings,
    prompt: ColumnOrName = "prompt",
    system_prompt: ColumnOrName | None = None,
    into: str = "reply",
    attempt: int = 1,
) -> DataFrame:
    """Call the model once per row and add a struct of `completion`, `error` and `completed_at`.

    The completion is the first choice, truncated at the stop sequence. If the call fails or the prompt is
    null, the completion is null and `error` is set. Null prompts are not sent to the model.
    """
    reply_type = to_arrow_type(REPLY_SCHEMA)

    @F.arrow_udf(REPLY_SCHEMA)
    def call_model(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        request_batches = (
            [
                Request(p, settings, s, attempt)
                for p, s in zip(prompts.to_pylist(), system_prompts.to_pylist())
            ]
            for prompts, system_prompts in batches
        )
        for replies in run_inference_batches(model, request_batches):
            yield pa.array(replies, reply_type)

    if model.tasks:
        df = df.repartition(model.tasks)
    messages = (
        prompt,
        F.lit(None).cast("string") if system_prompt is None else system_prompt,
    )
    # Mark the UDF nondeterministic so the optimizer does not duplicate it into filters or other expressions.
    reply_df = df.withColumn(
        into, call_model.asNondeterministic()(*map(F.make_valid_utf8, messages))
    )
    if settings.stop is None:
        return reply_df
    truncated = F.substring_index(F.col(into)["completion"], settings.stop, 1)
    return reply_df.withColumn(into, F.col(into).withField("completion", truncated))


def generate_text(
    prompts: DataFrame,
    model: Model,
    system_prompt: ColumnOrName = "system_prompt",
    user_prompt: ColumnOrName = "user_prompt",
    fallback: str = FALLBACK_TEXT,
    settings: SamplingSettings = GENERATION_SETTINGS,
) -> DataFrame:
    """Make one chat call per row and add the stripped `text`, `used_fallback` (true on failure) and `written_at`."""
    completion = F.col("_reply.completion")
    return (
        complete_prompts(
            prompts, model, settings, user_prompt, system_prompt, into="_reply"
        )
        .withColumns(
            {
                "text": F.coalesce(strip_space(completion), F.lit(fallback)),
                "used_fallback": completion.isNull(),
                "written_at": F.col("_reply.completed_at"),
            }
        )
        .drop("_reply")
    )


def build_score_prompt(
    posts: DataFrame,
    text: ColumnOrName = "text",
    template: PromptTemplate = SCORE_TEMPLATE,
    into: str = "prompt",
) -> DataFrame:
    """Add a prompt column with the full, unescaped text between the template's prefix and suffix."""
    return posts.withColumn(
        into, F.concat(F.lit(template.before), text, F.lit(template.after))
    )


def parse_score(
    df: DataFrame,
    completion: ColumnOrName = "reply.completion",
    fallback: float | None = FALLBACK_SCORE,
) -> DataFrame:
    """Parse the entire stripped completion into an unclamped `sentiment`, using `fallback` if parsing fails.

    The default fallback biases averages toward neutral when calls fail. Pass None to exclude failures.
    """
    score = parse_number(strip_space(completion))
    return df.withColumn("sentiment", F.coalesce(score, F.lit(fallback).cast("double")))


def score_texts(
    df: DataFrame,
    model: Model,
    text: ColumnOrName = "text",
    fallback: float | None = FALLBACK_SCORE,
    template: PromptTemplate = SCORE_TEMPLATE,
    into: str = "reply",
    attempt: int = 1,
) -> DataFrame:
    """Score each text, adding `sentiment` and the model's reply. Null texts are not sent to the model."""
    prompt_df = build_score_prompt(df, text, template, into="_prompt")
    reply_df = complete_prompts(
        prompt_df, model, SCORING_SETTINGS, "_prompt", into=into, attempt=attempt
    )
    return parse_score(reply_df, F.col(into)["completion"], fallback).drop("_prompt")


def enrich_posts(
    posts: DataFrame,
    model: Model,
    clock: ColumnOrName | None = None,
    fallback: float | None = FALLBACK_SCORE,
    template: PromptTemplate = SCORE_TEMPLATE,
) -> DataFrame:
    """Add or overwrite `sentiment` and `processed_timestamp`, preserving all other columns.

    `clock` defaults to the completion time of each row's model call. `current_timestamp()` is constant
    within a batch and would put an entire backlog into a single window.
    """
    scored_at = F.col("_reply.completed_at") if clock is None else as_column(clock)
    scored = score_texts(
        posts, model, fallback=fallback, template=template, into="_reply"
    )
    return scored.withColumn("processed_timestamp", format_processed(scored_at)).drop(
        "_reply"
    )
