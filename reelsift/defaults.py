"""Constants that define product behaviour. Most are used as default arguments of the operators."""

# Rating scale. Ratings outside this range are invalid and predictions are clipped to it.
MIN_RATING = 1.0
MAX_RATING = 5.0

# Minimum rating for a movie to count as liked in a user profile and as relevant in evaluation.
LIKE_THRESHOLD = 3.5

# A genre appears in an explanation if more than this fraction of the user's liked movies have it.
PREFERENCE_THRESHOLD = 0.3

LIST_LENGTH = 10
METHODS = ("collaborative", "content", "hybrid")

# A blended top-n list is selected from the top min(3n, 100) candidates of each model.
CANDIDATE_POOL_FACTOR = 3
MAX_CANDIDATE_POOL_SIZE = 100
COLLABORATIVE_WEIGHT = 0.7
CONTENT_WEIGHT = 0.3

# Separate seeds keep the train/test split, fold assignment and sampling independent of each other.
SPLIT_SEED = 42
FOLD_SEED = 43
SAMPLE_SEED = 44
TEST_FRACTION = 0.2
NUM_FOLDS = 5
