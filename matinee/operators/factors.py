"""Matrix factorization models stored as user and movie factor tables, and rating prediction."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    count,
    count_if,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from matinee.functions.vectors import dot, is_valid_vector
from matinee.limits import BROADCAST_ELEMENTS
from matinee.operators.joins import (
    Salting,
    hint_shuffle_hash,
    join_dimension,
    lookup_long_tail,
)
from matinee.operators.ratings import (
    Audience,
    extract_movie_ids,
    extract_ratings,
    filter_by_audience,
)


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``users`` (user_id, features) and ``movies`` (movie_id, features).

    Every vector has ``rank`` finite elements.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    def for_users(self, audience: Audience) -> "FactorModel":
        """Return the model filtered to the users in ``audience``."""
        return replace(self, users=filter_by_audience(self.users, audience))

    def for_movies(self, movies: DataFrame) -> "FactorModel":
        """Return the model filtered to the ``movie_id`` values in ``movies``."""
        return replace(self, movies=self.movies.join(movies, "movie_id", "left_semi"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Append the unclamped ``prediction`` to each row; null if the user or the movie has no vector."""
        return self._scored(
            lookup_users_and_movies(pairs, *self._vectors(), "left"), pairs.columns
        )

    def predict_stored(self, documents: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Like `predict`, for the ratings nested in user documents."""
        joined = join_document_ratings(
            documents, *self._vectors(), "left", *passthrough_cols, width=self.rank
        )
        return self._scored(
            joined, ["user_id", "position", "movie_id", "rating", *passthrough_cols]
        )

    def count_stored(self, documents: DataFrame) -> dict[str, int]:
        """Count the scored and dropped ratings in user documents. Ratings are aggregated before the movie join."""
        known_users = self.users.select(
            F.col("user_id").alias("_id"), lit(True).alias("known")
        )
        by_movie = extract_ratings(
            documents.join(known_users, "_id", "left"), "known"
        ).groupBy("movie_id")
        counts = by_movie.agg(count("*").alias("n"), count("known").alias("n_known"))
        counts = counts.join(
            self.movies.select("movie_id", lit(1).alias("has_vector")),
            "movie_id",
            "left",
        )
        n_total, n_scored = (
            zeroifnull(F.sum(value))
            for value in ("n", F.col("n_known") * F.col("has_vector"))
        )
        return (
            counts.agg(
                n_scored.alias("n_scored"), (n_total - n_scored).alias("n_dropped")
            )
            .first()
            .asDict()
        )

    def _vectors(self) -> tuple[DataFrame, DataFrame]:
        users = self.users.select("user_id", F.col("features").alias("user_features"))
        return users, self.movies.select(
            "movie_id", F.col("features").alias("movie_features")
        )

    def _scored(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.select(
            *columns,
            dot("user_features", "movie_features", self.rank).alias("prediction"),
        )


def lookup_users_and_movies(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, how: str
) -> DataFrame:
    """Join user-movie pairs to the user and movie dimension tables, each with one row per id."""
    with_user = join_dimension(pairs, users, "user_id", how)
    return join_dimension(
        with_user, movies, "movie_id", how, salting=Salting(pairs, "movie_id")
    )


def join_document_ratings(
    documents: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    how: str,
    *passthrough_cols: str,
    width: int,
) -> DataFrame:
    """Like `lookup_users_and_movies`, for the ratings nested in user documents.

    Users are joined before the ratings are exploded, while they are still two compact arrays. After exploding, only
    the ratings of long-tail movies are shuffled. Each movie row holds up to ``width`` elements, which determines how
    many frequently rated movies can be broadcast.
    """
    projected = documents.select(
        "_id", *passthrough_cols, "movies.movieid", "movies.rating"
    )
    with_user = projected.join(
        hint_shuffle_hash(users.withColumnRenamed("user_id", "_id")), "_id", how
    )
    with_user = with_user.withColumn("movies", arrays_zip("movieid", "rating"))
    ratings = extract_ratings(
        with_user, *passthrough_cols, *users.drop("user_id").columns
    )
    max_common = BROADCAST_ELEMENTS.of(documents.sparkSession) // max(width, 1)
    return lookup_long_tail(
        ratings,
        movies,
        "movie_id",
        how,
        extract_movie_ids(documents),
        owner="user_id",
        max_common=max_common,
    )


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a per-user and a per-movie table, keyed by ``side`` and ``id``."""

    def tag_side(rows: DataFrame, side: str) -> DataFrame:
        return rows.withColumnRenamed(f"{side}_id", "id").select(
            lit(side).alias("side"), "*"
        )

    return tag_side(users, "user").unionByName(tag_side(movies, "movie"))


def coordinates(rows: DataFrame, vector_col: str, value_col: str) -> DataFrame:
    """Explode ``vector_col`` into one row per element, with a 1-based ``dim`` and the element in ``value_col``."""
    exploded = rows.select(
        *rows.drop(vector_col).columns, posexplode(vector_col).alias("dim", value_col)
    )
    output_cols = [
        col
        for name in rows.columns
        for col in (("dim", value_col) if name == vector_col else (name,))
    ]
    return exploded.withColumn("dim", F.col("dim") + 1).select(output_cols)


def normalize_factor_ids(factors: DataFrame) -> DataFrame:
    """Rename a stored factor table's id column to the standard ``user_id`` or ``movie_id``."""
    return factors.withColumnsRenamed({"userid": "user_id", "movieid": "movie_id"})


def filter_valid_vectors(factors: DataFrame, model_name: str, rank: int) -> DataFrame:
    """Return one model's vectors from a stored factor table, dropping wrong-sized and non-finite vectors."""
    is_valid = (F.col("model_name") == model_name) & is_valid_vector("features", rank)
    return normalize_factor_ids(factors).where(is_valid).drop("model_name")


def count_vectors_by_validity(
    user_factors: DataFrame, movie_factors: DataFrame, model_name: str, rank: int
) -> dict:
    """Count the user and movie vectors of a model that `filter_valid_vectors` keeps and drops."""
    factors = union_users_and_movies(
        normalize_factor_ids(user_factors), normalize_factor_ids(movie_factors)
    )
    is_valid = is_valid_vector("features", rank)
    counts = [
        count_if((F.col("side") == side) & (is_valid == validity)).alias(
            f"{side}s_{outcome}"
        )
        for side in ("user", "movie")
        for outcome, validity in (("kept", True), ("left_out", False))
    ]
    return (
        factors.where(F.col("model_name") == model_name).agg(*counts).first().asDict()
    )


def check_model_health(
    models: DataFrame, user_factors: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """Report total and invalid vector counts and a ``status`` for each model found in any input table.

    Vectors are aggregated by model and size before the metadata join, so only a few rows are joined.
    """
    size = array_size("features")
    by_shape = union_users_and_movies(
        normalize_factor_ids(user_factors), normalize_factor_ids(movie_factors)
    ).groupBy(
        "model_name",
        "side",
        size.alias("size"),
        is_valid_vector("features", size).alias("finite"),
    )
    with_metadata = by_shape.count().join(
        models.select("model_name", "model_rank"), "model_name", "full"
    )
    is_invalid = ~F.col("finite") | (F.col("size") != F.col("model_rank"))
    is_user = F.col("side") == "user"
    is_movie = F.col("side") == "movie"
    conditions = {
        "n_users": is_user,
        "n_movies": is_movie,
        "n_bad_users": is_user & is_invalid,
        "n_bad_movies": is_movie & is_invalid,
    }
    totals = with_metadata.groupBy("model_name", "model_rank").agg(
        *(
            F.sum(when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    n_users, n_movies, n_bad_users, n_bad_movies = map(F.col, conditions)
    status = (
        when(F.col("model_rank").isNull(), "no_metadata")
        .when(n_users + n_movies == 0, "no_factors")
        .when((n_users == n_bad_users) | (n_movies == n_bad_movies), "incomplete")
        .when(n_bad_users + n_bad_movies > 0, "flawed")
        .otherwise("ok")
    )
    return totals.withColumn("status", status)
