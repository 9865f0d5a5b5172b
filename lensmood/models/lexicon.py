"""Lexicon-based sentiment scoring. This is a baseline that ignores negation and word order."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    lower,
    sha2,
    struct,
    when,
    zeroifnull,
)

from lensmood.functions.documents import once
from lensmood.functions.sentiment import (
    lexicon_scores,
    round_score,
    top_class,
    top_score,
)
from lensmood.functions.text import is_scorable, words
from lensmood.workspace import materialize

DEFAULT_LANGUAGE = "en"
MAX_INLINE_ENTRIES = 20_000
POLARITIES = ("positive", "negative")


class LexiconScorer:
    """Scores texts by counting matches against a (`word`, `lang`, `polarity`) lexicon.

    `language` is a single language code for all texts, or a column. A lexicon of up to `max_inline_entries`
    entries is inlined in the query plan as hash sets, avoiding a shuffle. A larger one is joined on exploded words.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        language: str | Column = DEFAULT_LANGUAGE,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self.language = lit(language)
        if isinstance(language, str):
            lexicon = lexicon.filter(col("lang") == language)
        self.entries = lexicon.select(
            "lang", "polarity", lower("word").alias("word")
        ).filter(col("polarity").isin(*POLARITIES) & col("word").rlike(r"\A\p{L}+\z"))
        first_entries = self.entries.limit(max_inline_entries + 1).collect()
        self.inline = (
            first_entries if len(first_entries) <= max_inline_entries else None
        )

    def __call__(self, texts: DataFrame) -> DataFrame:
        with_counts = (
            self._count_by_join(texts)
            if self.inline is None
            else self._count_inline(texts)
        )
        n_positive, n_negative = (
            zeroifnull(f"hits.{polarity}") for polarity in POLARITIES
        )
        return with_counts.select(
            *texts.columns, once(lexicon_scores(n_positive, n_negative)).alias("scores")
        )

    def _count_inline(self, texts: DataFrame) -> DataFrame:
        word_sets = defaultdict(set)
        for lang, polarity, word in self.inline:
            word_sets[lang, polarity].add(word)

        def count_matches(lang: str, polarity: str) -> Column:
            # Entries contain only letters, so they need no escaping in SQL literals.
            quoted = "', '".join(sorted(word_sets[lang, polarity]))
            return expr(
                f"size(filter(_words, word -> word IN ('{quoted}'))) AS {polarity}"
            )

        counts_by_language = [
            when(
                self.language.isin(lang),
                struct(*(count_matches(lang, polarity) for polarity in POLARITIES)),
            )
            for lang in sorted({lang for lang, _ in word_sets})
        ]
        counts = coalesce(
            *counts_by_language, expr("struct(0 AS positive, 0 AS negative)")
        )
        return texts.withColumn("_words", once(words("tweet"))).withColumn(
            "hits", once(counts)
        )

    def _count_by_join(self, texts: DataFrame) -> DataFrame:
        """Count matches once per distinct text and language, so duplicate ids are allowed."""
        counts = [
            count_if(col("polarity") == polarity).alias(polarity)
            for polarity in POLARITIES
        ]
        keyed = texts.withColumn(
            "_text",
            struct(self.language.alias("lang"), sha2("tweet", 256).alias("digest")),
        )
        match_counts = (
            keyed.select("_text", "tweet")
            .distinct()
            .select("_text", "_text.lang", explode(words("tweet")).alias("word"))
            .join(self.entries.distinct(), ["lang", "word"])
            .groupBy("_text")
            .agg(struct(*counts).alias("hits"))
        )
        return keyed.join(materialize(match_counts), "_text", "left")


def score_by_declared_language(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score deduplicated tweets with the lexicon for their `lang`, defaulting to English when it is null.

    `outcome` is `scored`, `invalid_text`, or `unsupported_language` if the language is not in the lexicon.
    """
    supported_languages = lexicon.selectExpr(
        "lang AS used_lang", "true AS is_supported"
    ).distinct()
    outcome = (
        when(~is_scorable("tweet"), "invalid_text")
        .when(col("is_supported"), "scored")
        .otherwise("unsupported_language")
    )
    texts = tweets.select(
        "tweet_id", "tweet", coalesce("lang", lit(DEFAULT_LANGUAGE)).alias("used_lang")
    )
    scores = col("scores")
    is_scored = col("outcome") == "scored"
    return (
        LexiconScorer(lexicon, col("used_lang"))(texts)
        .join(supported_languages, "used_lang", "left")
        .withColumn("outcome", outcome)
        .select(
            "tweet_id",
            "used_lang",
            "outcome",
            when(is_scored, top_class(scores)).alias("sentiment"),
            when(is_scored, round_score(top_score(scores))).alias("top_score"),
        )
    )
