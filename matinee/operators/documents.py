"""User documents: parsing them from JSON exports and upserting ratings into them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from matinee.functions.strict_json import is_string_or_null, parse_object
from matinee.operators.ranking import latest_per_key
from matinee.operators.ratings import entry_count, is_complete_event, filter_by_audience
from matinee.operators.segments import DEMOGRAPHICS
from matinee.sources.schemas import RATING_LIST_TYPE

USER_FIELDS = ("_id", "gender", "age", "occupation", "movies")

_TEXT_FIELDS = ("gender", "occupation")
_JSON_FIELDS = f"_id bigint, gender variant, age int, occupation variant, movies {RATING_LIST_TYPE}"


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``doc``, adding a ``status`` and the `USER_FIELDS`, which are null unless the status is ``ok``.

    A line is ``malformed`` if it is not a single JSON object, ``mistyped`` if a value does not match the schema and
    ``no_id`` if it lacks an id. Only lines that fail are parsed a second time, to tell the first two apart.
    """
    user = col("user")
    parsed = lines.withColumn("user", parse_object(col("doc"), _JSON_FIELDS))
    status = (
        when(
            user.isNull(),
            when(parse_object(col("doc")).isNull(), "malformed").otherwise("mistyped"),
        )
        .when(
            ~is_string_or_null(user["gender"]) | ~is_string_or_null(user["occupation"]),
            "mistyped",
        )
        .when(user["_id"].isNull(), "no_id")
        .otherwise("ok")
    )

    def extract_field(name: str) -> Column:
        value = user[name].cast("string") if name in _TEXT_FIELDS else user[name]
        return when(col("status") == "ok", value).alias(name)

    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *map(extract_field, USER_FIELDS)
    )


def document_summary() -> list[Column | str]:
    """Return columns for a user's demographics, entry count and rating sum. The totals are null if ``_id`` is null."""
    rating_sum = aggregate(
        "movies.rating", lit(0).cast("bigint"), lambda acc, x: acc + zeroifnull(x)
    )
    metrics = {"n_entries": entry_count("movies"), "rating_sum": zeroifnull(rating_sum)}
    return [
        *DEMOGRAPHICS,
        *(
            when(isnotnull("_id"), metric).alias(name)
            for name, metric in metrics.items()
        ),
    ]


def latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest complete rating for each user and movie, by ``rated_at`` and then ``event_id``."""
    latest = latest_per_key(
        events.where(is_complete_event()),
        ["user_id", "movie_id"],
        ["rated_at", "event_id"],
    )
    return latest.select("user_id", "movie_id", "rating")


def upsert_ratings(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Upsert ``ratings``, which must have one row per user and movie, and return the affected user documents.

    A rating replaces every existing entry for its movie. The other entries keep their order, and new ones are
    appended in movie id order, so the upsert is idempotent. The only group collected into a single row is the
    document itself, which gets one new entry per movie however many times it was rated.
    """
    existing = filter_by_audience(users, ratings, "_id").select(
        "_id", posexplode("movies").alias("order", "entry")
    )
    is_replaced = (col("_id") == col("user_id")) & (
        col("entry.movieid") == col("movie_id")
    )
    unchanged = existing.join(ratings, is_replaced, "left_anti").withColumn(
        "is_new", lit(False)
    )
    new_entry = struct(col("movie_id").alias("movieid"), "rating")
    merged = unchanged.union(
        ratings.select("user_id", "movie_id", new_entry, lit(True))
    )
    sorted_entries = sort_array(collect_list(struct("is_new", "order", "entry")))
    rating_lists = merged.groupBy("_id").agg(sorted_entries["entry"].alias("movies"))
    return rating_lists.join(users.drop("movies"), "_id", "left").select(*USER_FIELDS)
