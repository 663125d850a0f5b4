"""Topic modelling of staff shift comments."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    unwrap_udt,
)

from brewtally.functions.aggregates import row_count
from brewtally.functions.times import month_of
from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.kpis import MONTH_KEY
from brewtally.plans.tables.shift_reports import common_field_ids
from brewtally.session import keeps_only_result, materialize
from brewtally.sources import Source

TOPICS = 6
TERMS_PER_TOPIC = 5
ITERATIONS = 20

# Every task holds the topic-term matrix in memory. Hashing terms into a fixed number of buckets
# bounds its size without dropping any terms.
TERM_BUCKETS = 2**16

# Japanese has no spaces, but its content words are runs of kanji or katakana between hiragana.
_TERM_PATTERN = r"[\p{IsHan}]+|[\p{IsKatakana}ー]{2,}|\p{IsLatin}{3,}"
# Sentences contain hiragana or several words; counts, checkbox values and file names never do.
_PROSE_PATTERN = r"\p{IsHiragana}{2}|(?:\p{IsLatin}+ ){2}\p{IsLatin}"


def extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def extract_shift_comments(
    reports: DataFrame, excluded_question_ids: list[str]
) -> DataFrame:
    """Return (month, store_code, terms) for each free-text answer with at least one term.

    A question is treated as free text if any of its answers contains a sentence.
    """
    answer_rows = where_present(reports, "store_code").select(
        month_of("shift_in_at").alias("month"), "store_code", inline("answers")
    )
    answer_texts = answer_rows.filter(
        ~col("question_id").isin(excluded_question_ids)
    ).select(*MONTH_KEY, "question_id", explode("text_answers").alias("text"))
    terms = extract_terms(col("text")).alias("terms")
    is_prose = col("text").rlike(_PROSE_PATTERN)
    tokenized = answer_texts.select(
        *MONTH_KEY, "question_id", terms, is_prose.alias("is_prose")
    )
    tokenized = materialize(tokenized.filter("size(terms) > 0"))
    free_text_ids = tokenized.filter("is_prose").select("question_id").distinct()
    return skew_safe_join(
        tokenized, free_text_ids, ["question_id"], "left_semi"
    ).select(*MONTH_KEY, "terms")


def _build_topic_labels(
    model: LDAModel, hashing_tf: HashingTF, comments: DataFrame
) -> list[str]:
    """Label each topic with the most frequent term in each of its top hash buckets."""
    top_buckets = model.describeTopics(TERMS_PER_TOPIC).select(
        "topic", posexplode("termIndices").alias("place", "bucket")
    )
    term_counts = (
        comments.select(explode("terms").alias("term")).groupBy("term").count()
    )
    hashed_terms = hashing_tf.transform(term_counts.withColumn("terms", array("term")))
    top_terms = (
        hashed_terms.withColumn("bucket", unwrap_udt("features")["indices"][0])
        .join(top_buckets, "bucket")
        .groupBy("topic", "place")
        .agg(F.max(struct("count", "term"))["term"].alias("term"))
    )
    term_rows = sorted(top_terms.collect())
    return [
        " ".join(row.term for row in term_rows if row.topic == topic)
        for topic in range(model.getK())
    ]


def _compute_topic_weights(
    comments: DataFrame, distribution: Column, labels: list[str]
) -> DataFrame:
    return (
        comments.select(*MONTH_KEY, posexplode(distribution).alias("topic", "share"))
        .groupBy(*MONTH_KEY, "topic")
        .agg(row_count("comments"), avg("share").alias("weight"))
        .select(
            *MONTH_KEY,
            (col("topic") + 1).cast("long").alias("topic_no"),
            lit(labels)[col("topic")].alias("top_terms"),
            "comments",
            "weight",
        )
    )


def fit_topics(comments: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Fit a latent Dirichlet allocation model and return mean topic weights per month and store.

    Term frequencies are binary so that one very long comment cannot dominate a topic. Each
    iteration uses the full corpus.
    """
    # Inference costs far more per row than reading, so repartition to use every core.
    num_partitions = comments.sparkSession.sparkContext.defaultParallelism
    comments = materialize(comments.repartition(num_partitions))
    if comments.isEmpty():
        return _compute_topic_weights(comments, lit([1.0]), [""])
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True
    )
    vectors = hashing_tf.transform(comments)
    model = LDA(
        k=topics,
        seed=1,
        maxIter=ITERATIONS,
        learningOffset=1e-3,
        subsamplingRate=1.0,
        optimizeDocConcentration=False,
    ).fit(vectors)
    distribution = vector_to_array(col("topicDistribution"))
    return _compute_topic_weights(
        model.transform(vectors),
        distribution,
        _build_topic_labels(model, hashing_tf, comments),
    )


@keeps_only_result
def shift_comment_topics(
    spark: SparkSession, source: Source, topics: int = TOPICS
) -> DataFrame:
    """Extract topics from staff shift comments and report their weights per store and month."""
    tables = CleanTables(spark, source)
    field_ids = common_field_ids(tables.feeds.read("form_items")).values()
    comments = extract_shift_comments(
        tables.shift_reports, [id_ for id_ in field_ids if id_ is not None]
    )
    return fit_topics(comments, topics)
