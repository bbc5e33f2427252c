"""Service-wide defaults. Jobs expose each one as a parameter that can be overridden."""

# Recommendation lists: a movie is popular if its rating count is strictly greater than the threshold.
POPULARITY_THRESHOLD = 100
LIST_LENGTH = 7
PREFERENCE_LENGTH = 20
AUDIENCE_LENGTH = 100
LIKED_RATING = 4
REPORT_USER = 200

# The production ALS model and the hyperparameters for a single fit.
MODEL_NAME = "als_model"
MODEL_RANK = 10
ALS_ITERATIONS = 10
ALS_LAMBDA = 0.1
SEED = 42

# Hyperparameter grid and train/test split weights.
GRID_RANKS = (5, 7, 10)
GRID_ITERATIONS = (4, 10, 15)
GRID_LAMBDAS = (0.001, 0.01, 0.1)
SPLIT_WEIGHTS = (0.8, 0.2)

# K-means.
CLUSTERS = 2
CLUSTER_SEED = 1
CLUSTER_ITERATIONS = 20
CLUSTER_TOLERANCE = 1e-4
CONTENT_DIMENSIONS = 16

# Description service: connect and read timeouts, concurrent requests per task, and responses stored per commit.
TIMEOUT_SECONDS = 5.0
CALLS_PER_TASK = 4
IDS_PER_COMMIT = 5_000

# Cosine similarities, distances and errors that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9
