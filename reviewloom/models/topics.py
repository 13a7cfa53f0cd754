"""Topic extraction from review text, and per-product topic distributions.

A review may cover fit, fabric and delivery, but a clause covers a single topic and is too short
for a per-document mixture model. Topics are instead found by community detection on a graph of
word co-occurrence within clauses. There is no minimum word frequency, and the number of topics
is determined by the data.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from reviewloom.functions.measures import ratio
from reviewloom.functions.text import words
from reviewloom.operators.communities import detect_communities
from reviewloom.operators.joins import salted_join
from reviewloom.operators.overlap import explode_both_directions
from reviewloom.operators.ranking import running_totals, top_k
from reviewloom.operators.sizing import repartition_if_small
from reviewloom.sources.scratch import materialize

# Text is split into clauses at markup or punctuation; long clauses are chunked by word count.
_CLAUSE_DELIMITER_PATTERN = r"<[^<>]*>|[.,;!?\n\x{3002}]+"
_CLAUSE_WORDS = 30
_TERMS_PER_TOPIC_NAME = 6


def tokenize_clauses(reviews: DataFrame) -> DataFrame:
    """Return one row per clause with its `parent_asin` and `words`, excluding stop words."""
    texts = repartition_if_small(reviews.select("parent_asin", "text").dropna())
    clauses = texts.select(
        "parent_asin", explode(split("text", _CLAUSE_DELIMITER_PATTERN)).alias("clause")
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="run", caseSensitive=True
    )
    tokenized = remover.transform(clauses.withColumn("all_words", words("clause")))
    chunk_starts = sequence(lit(1), greatest(size("run"), lit(1)), lit(_CLAUSE_WORDS))
    chunks = transform(chunk_starts, lambda start: F.slice("run", start, _CLAUSE_WORDS))
    return materialize(tokenized.select("parent_asin", explode(chunks).alias("words")))


def fit_topics(clause_words: DataFrame) -> DataFrame:
    """Fit the topic model, returning each assigned `word`, its `topic` and the topic's top terms.

    Topics are numbered from 1 in descending order of volume. Words that never co-occur with
    another word more often than expected by chance, such as filler words, get no topic.
    """
    communities = detect_communities(_cooccurrence_edges(clause_words))
    assignments = materialize(
        communities.withColumnsRenamed({"node": "word", "community": "theme"})
    )
    topic_stats = assignments.groupBy("theme").agg(
        F.sum("volume").alias("volume"), count("*").alias("n")
    )
    order = [desc("volume"), "theme"]
    ranked = running_totals(topic_stats.filter("n > 1"), [], order, {"rank": lit(1)})
    top_terms = sort_array(collect_list(struct("position", "word")))["word"]
    topic_labels = (
        top_k(assignments, ["theme"], [desc("volume"), "word"], _TERMS_PER_TOPIC_NAME)
        .groupBy("theme")
        .agg(array_join(top_terms, ", ").alias("topic_terms"))
        .join(
            ranked.select("theme", col("rank_so_far").cast("int").alias("topic")),
            "theme",
        )
    )
    return assignments.join(materialize(topic_labels), "theme").select(
        "word", "topic", "topic_terms"
    )


def compute_topic_shares(clause_words: DataFrame, topic_words: DataFrame) -> DataFrame:
    """Count word `mentions` per product and topic, with their `share` of the product's total.

    A product whose reviews contain no topic words gets one row with a null topic and a share of 1.
    """
    tokens = clause_words.select("parent_asin", explode_outer("words").alias("word"))
    mentions = (
        salted_join(tokens, topic_words, ["word"], "left", nulls_match=True)
        .groupBy("parent_asin", "topic", "topic_terms")
        .agg(count("topic").alias("mentions"))
    )
    total_mentions = F.sum("mentions").over(Window.partitionBy("parent_asin"))
    shares = mentions.withColumn("share", ratio(col("mentions"), total_mentions))
    return shares.filter(isnotnull("topic") | isnull("share")).fillna(1.0, "share")


def _cooccurrence_edges(clause_words: DataFrame) -> DataFrame:
    """Build word co-occurrence edges, where `weight` is the number of clauses with both words."""
    distinct_words = clause_words.select(
        array_sort(array_distinct("words")).alias("words")
    )
    exploded = distinct_words.select(
        "words", posexplode("words").alias("place", "first")
    )
    second_word = explode(F.slice("words", col("place") + 2, _CLAUSE_WORDS)).alias(
        "second"
    )
    pair_counts = (
        exploded.select("first", second_word).groupBy("first", "second").count()
    )
    return pair_counts.select(
        explode_both_directions("src", "dst"), col("count").alias("weight")
    )
