"""Point-in-time recommendations: a user's top movies among those still unseen at request time.

A movie counts as always seen if it is in the user's document, and otherwise from when its first event was
received. Requests are never joined with events, since both can be heavily skewed towards one user. Instead they
are unioned and sorted by time descending, and running minima track the top unseen movies at each request.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from matinee.limits import BLOCK_ELEMENTS
from matinee.operators.factors import FactorModel
from matinee.operators.joins import join_dimension
from matinee.operators.ranking import top_per_group
from matinee.operators.recommend import unnest_list
from matinee.operators.search import find_top_matches
from matinee.sources.scratch import materialize, materialize_with_metrics

_MIN_TIME = -(2**63)
_MAX_TIME = 2**63 - 1
_HISTORIES_PER_BLOCK = 16
# Bucket time into periods of 2^32 microseconds (about 72 minutes) to spread a heavy user across tasks.
_PERIOD_BITS = 32


def build_user_histories(
    user_factors: DataFrame, users: DataFrame, events: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return one ``features`` row per user, plus a row with the earliest ``seen_at`` for each candidate they see."""
    initial_views = users.select(
        col("_id").alias("user_id"), explode("movies.movieid"), lit(_MIN_TIME)
    )
    views = events.select(
        "user_id", "movie_id", unix_micros("received_at").alias("seen_at")
    ).union(initial_views)
    views = join_dimension(
        views.dropna(), candidates.select("movie_id"), "movie_id", "left_semi"
    )
    first_views = views.groupBy("user_id", "movie_id").agg(
        F.min("seen_at").alias("seen_at")
    )
    return first_views.unionByName(
        user_factors.select("user_id", "features"), allowMissingColumns=True
    )


def serve_requests(
    requests: DataFrame,
    histories: DataFrame,
    candidates: DataFrame,
    rank: int,
    length: int,
) -> DataFrame:
    """Return each request's top ``candidates`` unseen as of ``requested_at``, using `build_user_histories` output."""
    model = FactorModel(
        histories.select("user_id", "features").dropna(), candidates, rank
    )
    seen = histories.drop("features").dropna()
    seen_later = (
        model.predict(seen.where(col("seen_at") > _MIN_TIME))
        .withColumnRenamed("prediction", "score")
        .dropna()
    )
    movies = seen_later.unionByName(
        _get_top_unseen_movies(model, seen, length).withColumn(
            "seen_at", lit(_MAX_TIME)
        )
    )
    entry = struct((-col("score")).alias("order"), "movie_id", "score").alias("entry")
    movies = materialize(movies.select("user_id", col("seen_at").alias("time"), entry))
    queries = requests.select(
        "request_id", "user_id", unix_micros("requested_at").alias("time")
    ).dropna()

    # Derive the top movies that stay unseen throughout a period from the top movies of each later period.
    period_top = top_per_group(
        movies.withColumn("time", _time_bucket()),
        ["user_id", "time"],
        ["entry"],
        length,
    ).drop("rank")
    periods = queries.select("user_id", _time_bucket().alias("time")).distinct()
    still_unseen = _with_top_entries_after(
        periods, period_top, ["user_id"], length
    ).select("user_id", lit(_MAX_TIME), explode("list"), col("time").alias("period"))
    bucketed = movies.withColumn("period", _time_bucket()).union(still_unseen)
    results = _with_top_entries_after(
        queries.withColumn("period", _time_bucket()),
        bucketed,
        ["user_id", "period"],
        length,
    )
    return unnest_list(results).select(
        "request_id", "rank", "user_id", "movie_id", "score"
    )


def _time_bucket() -> Column:
    return shiftright("time", _PERIOD_BITS)


def _get_top_unseen_movies(
    model: FactorModel, seen: DataFrame, length: int
) -> DataFrame:
    """Return each user's top never-seen movies, possibly more than ``length`` of them.

    Most users are matched against all movies in shard 0 (the ``shelf`` column). For a user whose history is too large
    for one row, movies are hash-partitioned into additional shards, each of which returns its own top matches.
    """
    max_history = BLOCK_ELEMENTS.of(seen.sparkSession) / _HISTORIES_PER_BLOCK
    heavy_users = (
        seen.groupBy("user_id")
        .agg(count("*").alias("n_seen"))
        .where(col("n_seen") > max_history)
    )
    heavy_users, metrics = materialize_with_metrics(
        heavy_users, longest=zeroifnull(F.max("n_seen"))
    )
    if n_shards := math.ceil(metrics["longest"] / max_history):
        is_heavy = isnotnull("n_seen")
        shard = pmod(F.hash("movie_id"), n_shards) + 1
        user_shards = when(is_heavy, sequence(lit(1), lit(n_shards))).otherwise(
            array(lit(0))
        )
        users = (
            model.users.join(heavy_users, "user_id", "left")
            .withColumn("shelf", explode(user_shards))
            .drop("n_seen")
        )
        movies = model.movies.withColumn("shelf", explode(array(lit(0), shard)))
        seen = join_dimension(seen, heavy_users, "user_id", "left").withColumn(
            "shelf", when(is_heavy, shard).otherwise(0)
        )
    else:
        users, movies, seen = (
            df.withColumn("shelf", lit(0)) for df in (model.users, model.movies, seen)
        )
    excluded = seen.groupBy("user_id", "shelf").agg(
        collect_list("movie_id").alias("excluded")
    )
    queries = users.join(excluded, ["user_id", "shelf"], "left")
    matches = find_top_matches(
        queries, movies, ("user_id", "movie_id"), model.rank, length
    )
    return matches.select("user_id", "movie_id", "score")


def _with_top_entries_after(
    queries: DataFrame, movies: DataFrame, group_cols: Sequence[str], length: int
) -> DataFrame:
    """Add to each query a ``list`` of the smallest ``entry`` values among its group's movies with a later ``time``.

    The running minimum is the top entry. At each row, the greater of that minimum and the current entry becomes
    a candidate for the next rank. All ranks share one sort, and the work is linear in the number of rows.
    """
    latest_first = Window.partitionBy(*group_cols).orderBy(desc("time"), "entry")
    preceding_rows = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    df = queries.unionByName(movies, allowMissingColumns=True).withColumn(
        "contender", col("entry")
    )
    rank_cols = [f"place_{i}" for i in range(length)]
    for rank_col in rank_cols:
        df = df.withColumn(rank_col, F.min("contender").over(preceding_rows))
        both_non_null = isnotnull("contender") & isnotnull(rank_col)
        df = df.withColumn(
            "contender", when(both_non_null, greatest("contender", rank_col))
        )
    return df.where(isnull("entry")).select(
        *queries.columns, array_compact(array(*rank_cols)).alias("list")
    )
