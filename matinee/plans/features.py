"""Jobs that build numeric features for movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, stack

from matinee import defaults
from matinee.operators import features, texts
from matinee.operators.descriptions import unquote_descriptions
from matinee.operators.ratings import compute_mean_ratings
from matinee.session import create_small_df
from matinee.sources.collections import Source, read_collection
from matinee.sources.scratch import materialize, resolve_output_folder
from matinee.sources.tables import deliver


def one_hot_genres(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Encode each movie's genres as 0/1 flags and write each genre's index to ``genre_vocabulary``."""
    encoded, vocabulary = features.encode_genres(
        read_collection(spark, source, "movies")
    )
    deliver(
        vocabulary,
        f"{resolve_output_folder(spark, output_dir, 'one_hot_genres')}/genre_vocabulary",
    )
    return encoded


def description_tfidf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute TF-IDF for every term in each movie's raw title, overview and tag line."""
    enriched = read_collection(spark, source, "movies_full")
    return texts.tfidf(texts.movie_terms(enriched), enriched.count())


def description_word_vectors(
    spark: SparkSession,
    source: Source,
    *,
    size: int = 32,
    min_count: int = 1,
    window: int = 5,
    passes: int = 3,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train word embeddings on the movie text and return each movie's mean word vector.

    Quoted descriptions are decoded first so that escape sequences are not tokenized as words. The per-word vectors
    are written to ``word_vectors``.
    """
    documents = materialize(
        texts.movie_terms(
            unquote_descriptions(read_collection(spark, source, "movies_full"))
        )
    )
    vectors = texts.learn_word_vectors(documents, size, min_count, window, passes, seed)
    vectors = deliver(
        vectors,
        f"{resolve_output_folder(spark, output_dir, 'description_word_vectors')}/word_vectors",
    )
    return texts.mean_word_vectors(documents, vectors, size)


def assemble_movie_features(
    spark: SparkSession,
    source: Source,
    *,
    scales_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Standardize five numeric features of each enriched movie and return their raw and scaled values.

    Writes the vectors to ``movie_vectors`` for the clustering jobs, and each feature's mean and standard deviation
    to ``feature_scales``. To apply the same scaling to new movies, pass the output directory as ``scales_dir``.
    """
    rating_stats = compute_mean_ratings(read_collection(spark, source, "users"))
    raw = materialize(
        features.build_raw_movie_features(
            read_collection(spark, source, "movies_full"), rating_stats
        )
    )
    if scales_dir is None:
        scales = features.fit_scales(raw, features.MOVIE_FEATURES)
    else:
        saved_scales = {
            row.feature: row
            for row in read_collection(spark, scales_dir, "feature_scales").collect()
        }
        scales = [
            features.FeatureScale(*saved_scales[name])
            for name in features.MOVIE_FEATURES
        ]

    folder = resolve_output_folder(spark, output_dir, "assemble_movie_features")
    deliver(
        create_small_df(spark, scales, "feature string, mean double, deviation double"),
        f"{folder}/feature_scales",
    )
    vector = array(*(scale.standardized() for scale in scales))
    deliver(
        raw.select(col("movie_id").alias("movieid"), vector.alias("features")),
        f"{folder}/movie_vectors",
    )
    exprs = [
        expr
        for scale in scales
        for expr in (lit(scale.feature), scale.feature, scale.standardized())
    ]
    return raw.select(
        "movie_id",
        stack(lit(len(scales)), *exprs).alias("feature", "raw_value", "scaled_value"),
    )
