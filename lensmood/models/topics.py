"""Topic modelling with latent Dirichlet allocation (LDA)."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    expr,
    lit,
    size,
    when,
)

from lensmood.functions.text import content_words
from lensmood.models.features import most_frequent_terms, build_term_hasher
from lensmood.operators.partitioning import get_task_count
from lensmood.workspace import materialize_and_count

STOP_WORD_LANGUAGES = ("english", "spanish", "german")
# Just above the EM optimiser's lower bound of 1, to favour few topics per short text and few words per topic.
CONCENTRATION = 1.05


def discover_topics(
    texts: DataFrame,
    topics: int = 8,
    words_per_topic: int = 10,
    updates: int = 20,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit LDA and return each topic's `top_words`, and each text's `topic_mix` and dominant `topic_id`.

    `updates` is the number of iterations, each a full pass over the texts.
    A text containing only stop words gets a uniform `topic_mix` and a null `topic_id`.
    """
    spark = texts.sparkSession
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", stopWords=stop_words, locale="en_US"
    )
    all_words = texts.repartition(get_task_count(spark), "tweet_id").withColumn(
        "all_words", content_words("tweet")
    )
    tokenized = remover.transform(all_words).select("tweet_id", "words")
    tokenized, n_non_empty = materialize_and_count(tokenized, size("words") > 0)
    uniform_mix = array_repeat(lit(1 / topics), topics)
    if not n_non_empty:
        empty_topics = spark.createDataFrame(
            [], "topic_id int, top_words array<string>"
        )
        return empty_topics, tokenized.select(
            "tweet_id", expr("int(NULL) AS topic_id"), uniform_mix.alias("topic_mix")
        )

    hasher = build_term_hasher(tokenized, "words")
    vectorized = hasher.transform(tokenized)
    # Use EM: the online optimiser samples with replacement, so it skips a third of the texts per iteration even at rate 1.
    priors = {"docConcentration": [CONCENTRATION], "topicConcentration": CONCENTRATION}
    model = LDA(k=topics, optimizer="em", maxIter=updates, seed=seed, **priors).fit(
        vectorized
    )

    topic_words = (
        model.describeTopics(words_per_topic)
        .selectExpr("topic AS topic_id", "posexplode(termIndices) AS (place, feature)")
        .join(most_frequent_terms(tokenized, hasher), "feature")
        .groupBy("topic_id")
        .agg(expr("sort_array(collect_list(struct(place, term))).term AS top_words"))
    )
    max_weight = array_max("mix")
    doc_topics = model.transform(vectorized).withColumn(
        "mix", vector_to_array("topicDistribution")
    )
    return topic_words, doc_topics.select(
        "tweet_id",
        when(max_weight > 0, array_position("mix", max_weight) - 1)
        .cast("int")
        .alias("topic_id"),
        when(max_weight > 0, col("mix")).otherwise(uniform_mix).alias("topic_mix"),
    )
