"""Column expressions that assign rows to folds.

A row's fold depends only on its key. The assignment is therefore deterministic across reads, task retries
and clusters, and does not change when other rows are added or removed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, when, xxhash64

# A bucket is (48271 * user + 69621 * movie + 42)^2 mod 2147483647 mod 100.
_USER_MULTIPLIER = 48271
_MOVIE_MULTIPLIER = 69621
_OFFSET = 42
_PRIME = 2147483647
BUCKETS = 100

# Buckets 0-63 are for training, 64-79 for validation and 80-99 for testing.
VALIDATION_START = 64
TEST_START = 80


def rating_bucket(user_id: Column, movie_id: Column) -> Column:
    """Hash a (user, movie) pair to a bucket from 0 to 99. The arithmetic cannot overflow for any ids."""
    user, movie = (pmod(key.cast("bigint"), lit(_PRIME)) for key in (user_id, movie_id))
    hashed = (user * _USER_MULTIPLIER + movie * _MOVIE_MULTIPLIER + _OFFSET) % _PRIME
    return (hashed * hashed % _PRIME % BUCKETS).cast("int")


def movie_bucket(movie_id: Column) -> Column:
    """Hash a movie id to a bucket from 0 to 99."""
    return rating_bucket(lit(0), movie_id)


def tuning_fold(bucket: Column) -> Column:
    """Map a bucket to ``train``, ``validation`` or ``test`` in a 64/16/20 split."""
    return (
        when(bucket < VALIDATION_START, "train")
        .when(bucket < TEST_START, "validation")
        .otherwise("test")
    )


def uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) for each key."""
    return (
        shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *key_columns), 11)
        / 2.0**53
    )


def random_fold(
    key_columns: Sequence[str], weights: tuple[float, float], seed: int
) -> Column:
    """Assign each key independently to ``train`` or ``test``, with probabilities proportional to ``weights``."""
    train_weight, test_weight = weights
    if min(weights) < 0 or train_weight + test_weight <= 0:
        raise ValueError(f"weights must not be negative or both zero, got {weights}")
    return when(
        uniform(seed, *key_columns) < train_weight / (train_weight + test_weight),
        "train",
    ).otherwise("test")
