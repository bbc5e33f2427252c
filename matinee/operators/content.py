"""Clustering of movies by genre, release year, votes and description terms, with per-cluster summaries."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    sort_array,
    struct,
    year,
)

from matinee.functions.text import distinct_genres
from matinee.operators.clustering import KMeansSettings
from matinee.operators.descriptions import parse_release_date, unquote_descriptions
from matinee.operators.features import fit_scales, build_vote_features
from matinee.operators.joins import join_dimension, repartition_if_small
from matinee.operators.ranking import top_per_group
from matinee.operators.texts import description_terms
from matinee.sources.scratch import materialize

_NUMERIC_FEATURES = ("year", "log_votes", "vote_average")


def extract_content_features(enriched: DataFrame) -> DataFrame:
    """Extract each document's distinct ``genres``, ``terms``, release ``year`` and votes, after unquoting its text."""
    return unquote_descriptions(repartition_if_small(enriched, "_id")).select(
        col("_id").alias("movie_id"),
        coalesce(distinct_genres("genres"), array()).alias("genres"),
        description_terms(),
        year(parse_release_date()).alias("year"),
        *build_vote_features(),
    )


def cluster_content(
    content: DataFrame, settings: KMeansSettings, genre_buckets: int, term_buckets: int
) -> DataFrame:
    """Add each movie's ``cluster``. Genre, numeric and text features are scaled to roughly equal weight.

    Feature hashing fixes the size of the vectors, and so of the centres, regardless of vocabulary size.
    """
    if content.isEmpty():
        return content.withColumn("cluster", lit(0))
    scaled = [
        scale.standardized() / math.sqrt(len(_NUMERIC_FEATURES))
        for scale in fit_scales(content, _NUMERIC_FEATURES)
    ]
    features_df = content.withColumn("numbers", array_to_vector(array(*scaled)))
    stages = [
        HashingTF(
            inputCol="genres",
            outputCol="genre_flags",
            numFeatures=genre_buckets,
            binary=True,
        ),
        Normalizer(inputCol="genre_flags", outputCol="genre_vector"),
        HashingTF(inputCol="terms", outputCol="term_counts", numFeatures=term_buckets),
        IDF(inputCol="term_counts", outputCol="term_weights"),
        Normalizer(inputCol="term_weights", outputCol="term_vector"),
        VectorAssembler(
            inputCols=["genre_vector", "numbers", "term_vector"], outputCol="features"
        ),
        settings.estimator(),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*content.columns, "cluster")
    )


def describe_clusters(clustered: DataFrame, top_n: int) -> DataFrame:
    """Summarise each cluster's size, mean year and vote, most common genres and most distinctive terms."""
    cluster_stats = clustered.groupBy("cluster").agg(
        count("*").alias("n_movies"),
        avg("year").alias("mean_year"),
        avg("vote_average").alias("mean_vote"),
    )
    cluster_stats = materialize(cluster_stats)

    def count_values(values: Column) -> DataFrame:
        return (
            clustered.select("cluster", explode(values).alias("value"))
            .groupBy("cluster", "value")
            .count()
        )

    def get_top_values(counts: DataFrame, score_col: str, output_col: str) -> DataFrame:
        top_rows = top_per_group(
            counts, ["cluster"], [desc(score_col), "value"], top_n
        ).groupBy("cluster")
        return top_rows.agg(
            sort_array(collect_list(struct("rank", "value")))["value"].alias(output_col)
        )

    terms = count_values(array_distinct("terms"))
    terms = terms.join(
        terms.groupBy("value").agg(F.sum("count").alias("everywhere")), "value"
    )
    expected_count = (
        col("everywhere")
        * col("n_movies")
        / cluster_stats.agg(F.sum("n_movies")).scalar()
    )
    term_score = col("count") * log(col("count") / expected_count)
    terms = join_dimension(terms, cluster_stats, "cluster").withColumn(
        "surprise", term_score
    )
    summary = cluster_stats.join(
        get_top_values(count_values(col("genres")), "count", "top_genres"),
        "cluster",
        "left",
    )
    return summary.join(
        get_top_values(terms, "surprise", "top_terms"), "cluster", "left"
    )
