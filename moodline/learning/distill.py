"""A linear text model distilled from historical LLM scores, with no per-call cost."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.scores import MAX_SCORE, MIN_SCORE, is_trusted
from moodline.functions.text import WORD_REGEX
from moodline.functions.times import format_processed
from moodline.plans.workspace import cached
from moodline.sources.streams import Stream, read_stream_earliest
from moodline.streaming.scorer import score_and_publish

# Extract unigrams and bigrams. Bigrams distinguish "not terrible" from "terrible".
_EXTRACT_TERMS_SQL = f"""
    SELECT * EXCEPT (_words),
           concat(_words, transform(_words, (word, i) -> concat(nvl(get(_words, i - 1), '^'), ' ', word)))
               AS _terms
    FROM (SELECT *, transform(regexp_extract_all(nvl(text, ''), r'{WORD_REGEX}', 0), word -> lower(word)) AS _words
          FROM __THIS__)
"""
_CLAMP_SCORE_SQL = f"""
    SELECT * EXCEPT (_terms, _present, _features, _estimate),
           greatest({MIN_SCORE}D, least({MAX_SCORE}D, _estimate)) AS predicted
    FROM __THIS__
"""


def select_training_posts(scored_posts: DataFrame) -> DataFrame:
    """Select posts with text and a trusted score. Zero scores are excluded as they may indicate a failed call."""
    return scored_posts.filter(F.col("text").isNotNull() & is_trusted("sentiment"))


def train_scorer(
    posts: DataFrame,
    path: str,
    num_features: int = 2**16,
    l2_penalty: float = 2.0,
    max_iter: int = 20,
) -> PipelineModel:
    """Fit a ridge regression of `sentiment` on `text`, save it to `path` (which must not exist) and return it.

    Feature hashing avoids building a vocabulary and keeps the model size fixed. Posts are deduplicated by
    text and labeled with their mean score, so heavily duplicated texts do not dominate training.
    """
    feature_stages = _build_feature_stages(num_features)
    labeled_texts = posts.groupBy("text").agg(F.avg("sentiment").alias("label"))
    with cached(
        PipelineModel(feature_stages)
        .transform(labeled_texts)
        .select("_features", "label")
    ) as examples:
        num_examples = examples.count()
        if not num_examples:
            raise ValueError("There are no scored posts to learn from.")
        regression = LinearRegression(
            featuresCol="_features",
            predictionCol="_estimate",
            solver="l-bfgs",
            regParam=l2_penalty / num_examples,
            standardization=False,
            maxIter=max_iter,
        ).fit(examples)
    scorer = PipelineModel(
        [*feature_stages, regression, SQLTransformer(statement=_CLAMP_SCORE_SQL)]
    )
    scorer.save(path)
    return scorer


def load_scorer(path: str) -> PipelineModel:
    """Load a saved scorer. Its `transform` adds `predicted` to any batch or stream with a `text` column."""
    return PipelineModel.load(path)


def start_distilled_scorer(
    spark: SparkSession,
    scorer: PipelineModel,
    source: Stream,
    sink: Stream,
    run_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start the scoring stream without LLM calls, for example during an outage or a costly traffic spike.

    Scoring latency is negligible, so arrival time is used as the processed timestamp. This also keeps
    backlogged posts in their original windows.
    """

    def score_posts(posts: DataFrame) -> DataFrame:
        predictions = scorer.transform(posts).withColumnRenamed(
            "predicted", "sentiment"
        )
        return predictions.withColumn(
            "processed_timestamp", format_processed("arrival_ts")
        )

    return score_and_publish(
        read_stream_earliest(spark, source),
        score_posts,
        sink,
        run_dir,
        interval=interval,
    )


def _build_feature_stages(num_features: int) -> list[Transformer]:
    return [
        SQLTransformer(statement=_EXTRACT_TERMS_SQL),
        HashingTF(
            inputCol="_terms",
            outputCol="_present",
            numFeatures=num_features,
            binary=True,
        ),
        Normalizer(inputCol="_present", outputCol="_features"),
    ]
