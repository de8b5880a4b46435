"""Column expressions for genres.

A movie's genres are encoded as an integer bitmask (`genre_set`), where bit `i` represents `GENRES[i]`.
A user profile consists of `n_liked`, the number of liked movies, and `liked_counts`, the number of liked
movies per genre. Both use exact integers, so floating-point error does not break cosine similarity ties.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    expr,
    format_string,
    getbit,
    greatest,
    lit,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
)

from reelsift.defaults import PREFERENCE_THRESHOLD
from reelsift.functions.scores import dot_product

# Genre names, in the same order as the catalogue's flag columns.
GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
FLAG_COLUMNS = tuple("genre_" + genre.lower().replace("-", "_") for genre in GENRES)
GENRE_BITS = range(len(GENRES))

# Explanation template, and the maximum number of genres listed in `explanation` and `matching_genres`.
EXPLANATION_TEMPLATE = "Recommended because you like %s movies"
MAX_EXPLANATION_GENRES = 3
MAX_MATCHING_GENRES = 5


def genre_mask_from_flags() -> Column:
    """Pack the flag columns into a genre bitmask. A bit is set only if its flag equals 1."""
    return expr(
        " + ".join(
            f"if({flag} = 1, {1 << bit}, 0)" for bit, flag in enumerate(FLAG_COLUMNS)
        )
    )


def genre_vector(mask_col: str = "genre_set") -> Column:
    """Convert a genre bitmask to a multi-hot array."""
    return expr(
        "array(" + ", ".join(f"getbit({mask_col}, {bit})" for bit in GENRE_BITS) + ")"
    )


def sum_per_genre(weight_col: str, mask_col: str = "genre_set") -> Column:
    """Return an aggregate expression that sums `weight_col` per genre into an array."""
    return expr(
        "array("
        + ", ".join(
            f"sum({weight_col} * getbit({mask_col}, {bit}))" for bit in GENRE_BITS
        )
        + ")"
    )


def genre_name(bit: Column) -> Column:
    return split(lit(",".join(GENRES)), ",")[bit]


def genre_names() -> Column:
    """Return the names of the genres whose flag equals 1, pipe-delimited in column order."""
    name_exprs = ", ".join(
        f"if({flag} = 1, '{genre}', NULL)" for genre, flag in zip(GENRES, FLAG_COLUMNS)
    )
    return expr(f"concat_ws('|', {name_exprs})")


def count_shared_genres(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseAND(col(right)))


def genre_mask_cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of two genre bitmasks, or 0 if either is empty."""
    return count_shared_genres(left, right) / sqrt(
        greatest(bit_count(left) * bit_count(right), lit(1))
    )


def profile_cosine(
    counts_col: str = "liked_counts", mask_col: str = "genre_set"
) -> Column:
    """Return the cosine similarity of a profile and a genre bitmask: 0 if either is empty, null if either is null."""
    overlap = expr(
        " + ".join(
            f"{counts_col}[{bit}] * getbit({mask_col}, {bit})" for bit in GENRE_BITS
        )
    )
    squared_norms = dot_product(counts_col, counts_col, len(GENRES)) * bit_count(
        mask_col
    )
    return overlap / sqrt(greatest(squared_norms, lit(1.0)))


def favourite_genres(threshold: float = PREFERENCE_THRESHOLD) -> Column:
    """Return the bit indices of genres whose liked fraction exceeds `threshold`, by descending count, then index."""
    genres = transform(
        "liked_counts",
        lambda count, bit: struct((-count).alias("negated"), bit.alias("bit")),
    )
    preferred = F.filter(
        genres, lambda genre: -genre["negated"] / col("n_liked") > threshold
    )
    return sort_array(preferred)["bit"]


def explanation_columns(
    favourites_col: str = "favourites", mask_col: str = "genre_set"
) -> dict[str, Column]:
    """Build `matching_genres` and `explanation` from the movie's genres that are among the user's favourites."""
    matches = transform(
        F.filter(favourites_col, lambda bit: getbit(mask_col, bit) == 1), genre_name
    )
    return {
        "matching_genres": array_join(F.slice(matches, 1, MAX_MATCHING_GENRES), ", "),
        "explanation": format_string(
            EXPLANATION_TEMPLATE,
            array_join(F.slice(matches, 1, MAX_EXPLANATION_GENRES), ", "),
        ),
    }
