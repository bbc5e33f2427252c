"""Numeric movie features for clustering."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    array_size,
    avg,
    col,
    collect_list,
    explode_outer,
    lit,
    log1p,
    stddev_samp,
    struct,
    transform,
    when,
    zeroifnull,
)

from matinee.functions.text import distinct_genres
from matinee.functions.vectors import is_finite
from matinee.operators.catalog import select_catalogue
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import number_rows

MOVIE_FEATURES = ("adult", "log_votes", "vote_average", "log_ratings", "mean_rating")


def encode_genres(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each movie's multi-hot genre ``flags``, and a vocabulary with each genre's 1-based ``position``."""
    movie_genres = select_catalogue(movies).select(
        "movie_id", explode_outer(distinct_genres("genres")).alias("genre")
    )
    vocabulary, vocab_size = number_rows(
        movie_genres.select("genre").dropna().distinct(), ["genre"], "position"
    )
    positions = (
        join_dimension(movie_genres, vocabulary, "genre", "left")
        .groupBy("movie_id")
        .agg(collect_list("position").alias("own"))
    )
    flags = transform(
        array_repeat(lit(0), vocab_size),
        lambda _, i: array_contains("own", i + 1).cast("int"),
    )
    return (
        positions.select(
            "movie_id", flags.alias("flags"), array_size("own").alias("n_genres")
        ),
        vocabulary,
    )


def build_vote_features() -> list[Column]:
    """Build ``log_votes`` and ``vote_average`` for an enriched document. Invalid stored values become null."""
    count = col("description.vote_count")
    average = col("description.vote_average")
    return [
        when(count >= 0, log1p(count)).alias("log_votes"),
        when(is_finite(average), average).alias("vote_average"),
    ]


def build_raw_movie_features(
    enriched: DataFrame, rating_totals: DataFrame
) -> DataFrame:
    """Build the unscaled `MOVIE_FEATURES` from enriched documents and per-movie ``rating_totals``."""
    joined = enriched.withColumnRenamed("_id", "movie_id").join(
        rating_totals, "movie_id", "left"
    )
    return joined.select(
        "movie_id",
        col("description.adult").cast("double").alias("adult"),
        *build_vote_features(),
        log1p(zeroifnull("n_ratings")).alias("log_ratings"),
        "mean_rating",
    )


class FeatureScale(NamedTuple):
    """A feature's mean and sample standard deviation. The deviation is None with fewer than two distinct values."""

    feature: str
    mean: float | None
    deviation: float | None

    def standardized(self) -> Column:
        """Return the feature's z-score, or 0 if the value is null or the feature is constant."""
        if not self.deviation:
            return lit(0.0)
        return zeroifnull((col(self.feature) - self.mean) / self.deviation)


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute each feature's mean and standard deviation in a single pass, ignoring nulls."""
    stat_exprs = (
        struct(avg(name), when(F.min(name) < F.max(name), stddev_samp(name)))
        for name in features
    )
    return [
        FeatureScale(name, *stats)
        for name, stats in zip(features, df.agg(*stat_exprs).first())
    ]
