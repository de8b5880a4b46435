"""Jobs that refresh stored tables from the rating and movie change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, asc_nulls_last, col, lit

from reelsift.defaults import LIST_LENGTH
from reelsift.functions.genres import genre_names
from reelsift.functions.ratings import RATING_KEY_COLUMNS, is_valid
from reelsift.models.recommender import Recommender
from reelsift.models.similarity import find_all_similar_movies
from reelsift.operators import updates
from reelsift.operators.cleaning import (
    clean_ratings,
    deduplicate_pairs,
    build_catalogue_from_feed,
)
from reelsift.operators.ordering import explode_with_rank
from reelsift.operators.profiles import diff_preferences, fit_profiles
from reelsift.operators.updates import MOVIES, RATINGS
from reelsift.plans.inputs import Inputs
from reelsift.sources.store import get_output_store
from reelsift.sources.workspace import materialize


def merge_rating_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge batches of rating inserts, updates and deletes into the stored, cleaned `ratings` table.

    Each batch is published as a separate version, in `batch_no` order with nulls last. The initial
    load runs only if the table is not in the store yet, and reprocessing a batch that was already
    merged writes no rows.
    """
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "merged-ratings")
    if not store.latest().folders(RATINGS.name):
        with store.publish() as version:
            RATINGS.start(version, clean_ratings(inputs.table("ratings")))

    feed = inputs.table("rating_updates")
    changes = RATINGS.changes(store.latest(), feed, "batch_no")
    change_flags = feed.selectExpr("batch_no", "false AS matters").union(
        changes.selectExpr("batch_no", "true")
    )
    batches = (
        change_flags.groupBy("batch_no")
        .agg(F.max("matters"))
        .orderBy(asc_nulls_last("batch_no"))
    )
    for batch_no, has_changes in batches.collect():
        with store.publish() as version:
            if has_changes:
                RATINGS.apply(
                    version,
                    changes.filter(col("batch_no").eqNullSafe(batch_no)).drop(
                        "batch_no"
                    ),
                )
            version.notes["batch_no"] = batch_no
    return (
        store.latest()
        .read(RATINGS.name)
        .select(*RATING_KEY_COLUMNS, "rating", "ts", "origin")
    )


def merge_movie_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected movies into the stored `movies` table. Each update replaces the full record."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "merged-movies")
    if not store.latest().folders(MOVIES.name):
        movies = inputs.table("movies")
        with store.publish() as version:
            MOVIES.start(
                version,
                movies.filter(MOVIES.is_live()),
                withdrawn=movies.filter(~MOVIES.is_live()),
            )
    with store.publish() as version:
        MOVIES.merge(version, inputs.table("movie_updates"))
    merged = version.read(MOVIES.name).withColumn("genres", genre_names())
    return merged.select("movie_id", "title", "release_date", "genres", "origin")


def refresh_similar_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Recompute and publish each movie's nearest `neighbours` after applying `movie_updates` to the catalogue."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.table("movie_updates")
    unchanged = inputs.catalogue().join(
        feed.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    neighbours = find_all_similar_movies(
        materialize(unchanged.unionByName(build_catalogue_from_feed(feed))), n
    ).drop("other_title")
    return get_output_store(spark, output_dir, "neighbours").write(
        "neighbours", neighbours
    )


def refresh_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish genre `profiles`, update them incrementally from rating updates, and return the changed preferences."""
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "refreshed-profiles")
    ratings = inputs.stored_ratings()
    catalogue = inputs.catalogue()
    with store.publish() as old_version:
        old_version.write(
            updates.PROFILES.name,
            fit_profiles(ratings, catalogue).sortWithinPartitions("user_id"),
        )
    changes = updates.with_old_rating(_get_latest_rating_updates(inputs), ratings)
    with store.publish() as new_version:
        affected_users = updates.PROFILES.add(
            new_version, updates.profile_changes(changes, catalogue)
        )
    return diff_preferences(
        *(
            version.read(updates.PROFILES.name, affected_users)
            for version in (old_version, new_version)
        )
    )


def refresh_content_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Publish `content_lists`, upsert the lists affected by rating updates, and return the ranks that changed.

    A list is affected if its user has a rating update, or has no profile and therefore gets the
    popularity fallback, which depends on all users' ratings.
    """
    inputs = Inputs(spark, data_dir)
    store = get_output_store(spark, output_dir, "refreshed-lists")
    old_ratings = inputs.stored_ratings()
    catalogue = inputs.catalogue()
    with store.publish() as version:
        old_recommender = Recommender.of(old_ratings, catalogue)
        old_recs = version.write(
            "content_lists", old_recommender.lists(inputs.user_ids(), ["content"], n)
        )

    latest_updates = _get_latest_rating_updates(inputs)
    new_ratings = old_ratings.join(
        latest_updates, RATING_KEY_COLUMNS, "left_anti"
    ).unionByName(latest_updates.filter(is_valid()))
    updated_users = latest_updates.select(
        "user_id", lit(True).alias("updated")
    ).distinct()
    is_affected = col("updated") | (col("source") == "popular")
    affected_users = materialize(
        old_recs.join(updated_users, "user_id", "left")
        .filter(is_affected)
        .select("user_id")
    )
    with store.publish() as version:
        new_recommender = Recommender.of(
            materialize(new_ratings), catalogue
        ).narrowed_to(affected_users)
        new_recs = materialize(new_recommender.lists(affected_users, ["content"], n))
        version.upsert("content_lists", new_recs, ["user_id"])
    return _diff_recommendations(old_recs, new_recs)


def _diff_recommendations(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    joined = old_recs.selectExpr("user_id", "content.movie_id AS old_movie_id").join(
        new_recs.selectExpr("user_id", "content.movie_id AS new_movie_id"), "user_id"
    )
    zipped = joined.select(
        "user_id", arrays_zip("old_movie_id", "new_movie_id").alias("places")
    )
    return explode_with_rank(zipped, "places").filter(
        ~col("old_movie_id").eqNullSafe(col("new_movie_id"))
    )


def _get_latest_rating_updates(inputs: Inputs) -> DataFrame:
    return materialize(
        deduplicate_pairs(inputs.table("rating_updates")).select(
            *RATING_KEY_COLUMNS, "rating"
        )
    )
