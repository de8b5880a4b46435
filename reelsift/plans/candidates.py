"""Jobs that rank, blend and evaluate candidate lists from external recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit

from reelsift.defaults import COLLABORATIVE_WEIGHT, CONTENT_WEIGHT, LIST_LENGTH
from reelsift.functions.pools import blend_candidates
from reelsift.functions.ratings import RATING_KEY_COLUMNS
from reelsift.models.content import ContentModel
from reelsift.operators import candidates, metrics
from reelsift.operators.joins import lookup_join
from reelsift.operators.ordering import explode_with_rank
from reelsift.operators.reports import fill_missing_keys
from reelsift.operators.sizing import task_count
from reelsift.plans.inputs import Inputs
from reelsift.sources.workspace import materialize

_MODEL_KEY = ["model_name"]
_BLENDED_MODELS = ("collaborative", "content")


def rank_candidates(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `n` candidates per model and user, with their ranks and titles."""
    inputs = Inputs(spark, data_dir)
    return candidates.top_entries_with_titles(
        inputs.candidate_lists(), inputs.catalogue(), n
    )


def drop_rated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out candidates that the user has already rated or that are not in the catalogue."""
    inputs = Inputs(spark, data_dir)
    return candidates.filter_unrated_entries(
        inputs.candidate_lists(),
        inputs.catalogue(),
        _load_candidate_user_ratings(inputs),
    )


def normalize_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the scores within each candidate list to the range [0, 1]."""
    return candidates.normalize_scores(Inputs(spark, data_dir).candidate_lists())


def score_candidates_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each external candidate by the cosine similarity between its genres and the user's profile."""
    inputs = Inputs(spark, data_dir)
    content_model = ContentModel.fit(
        _load_candidate_user_ratings(inputs), inputs.catalogue()
    )
    return content_model.score(
        inputs.table("candidate_scores").select(RATING_KEY_COLUMNS).distinct()
    )


def blend_candidate_lists(
    spark: SparkSession, data_dir: str, n: int = LIST_LENGTH
) -> DataFrame:
    """Blend the external collaborative and content lists into one weighted list per user."""
    inputs = Inputs(spark, data_dir)
    weights = dict(zip(_BLENDED_MODELS, (COLLABORATIVE_WEIGHT, CONTENT_WEIGHT)))
    blended = candidates.blend_lists(inputs.candidate_lists(), weights, n)
    with_titles = lookup_join(
        blended, inputs.table("movies").select("movie_id", "title"), "movie_id"
    )
    score_exprs = [
        "collaborative AS cf_norm",
        "content AS cb_norm",
        "score AS hybrid_score",
    ]
    return with_titles.selectExpr("user_id", "rank", "movie_id", "title", *score_exprs)


def blend_weight_sweep(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate the blend of the two external models at collaborative weights from 0% to 100%, in steps of 10."""
    inputs = Inputs(spark, data_dir)
    relevant = _load_relevant_pairs(inputs)
    cf_percents = list(range(0, 101, 10))
    pools = candidates.build_candidate_pools(
        inputs.candidate_lists(), _BLENDED_MODELS, k
    )
    eval_pools = pools.join(
        metrics.count_relevant_per_user(relevant), "user_id"
    ).repartition(task_count(pools), "user_id")
    pools_by_weight = eval_pools.withColumn(
        "cf_percent", explode(lit(cf_percents).cast("array<bigint>"))
    )
    blended_top_k = blend_candidates(
        *_BLENDED_MODELS, k, col("cf_percent") / 100, (100 - col("cf_percent")) / 100
    )
    entries = explode_with_rank(
        pools_by_weight.select(
            "cf_percent", "user_id", "n_relevant", blended_top_k.alias("best")
        ),
        "best",
    )
    return fill_missing_keys(
        metrics.mean_precision_recall(entries, relevant, k, ["cf_percent"]),
        "cf_percent",
        cf_percents,
    )


def relevant_hits(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the movies in the top `k` of each candidate list that are relevant to the user."""
    inputs = Inputs(spark, data_dir)
    relevant = metrics.relevant_pairs(_load_candidate_user_ratings(inputs))
    return (
        candidates.top_entries(inputs.candidate_lists(), k)
        .join(relevant, RATING_KEY_COLUMNS)
        .select("model_name", *RATING_KEY_COLUMNS, "rank")
    )


def precision_recall_per_user(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision@k and recall@k per model and user."""
    inputs = Inputs(spark, data_dir)
    entries = candidates.top_entries(inputs.candidate_lists(), k)
    return metrics.precision_recall_per_list(
        entries, _load_relevant_pairs(inputs), k, _MODEL_KEY
    )


def precision_recall_by_k(
    spark: SparkSession, data_dir: str, max_k: int = 30
) -> DataFrame:
    """Compute each model's mean precision@k and recall@k for every k up to `max_k`."""
    inputs = Inputs(spark, data_dir)
    entries = candidates.top_entries(inputs.candidate_lists(), max_k)
    return metrics.precision_recall_curve(
        entries, _load_relevant_pairs(inputs), max_k, _MODEL_KEY
    )


def catalogue_coverage(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the fraction of the catalogue that appears in each model's top-k lists."""
    inputs = Inputs(spark, data_dir)
    return metrics.coverage(
        candidates.top_entries(inputs.candidate_lists(), k),
        inputs.catalogue(),
        _MODEL_KEY,
    )


def list_diversity(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the genre diversity of each top-k list."""
    inputs = Inputs(spark, data_dir)
    return metrics.diversity(
        candidates.top_entries(inputs.candidate_lists(), k),
        inputs.catalogue(),
        _MODEL_KEY,
    )


def recommended_movies(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the distinct user count, distinct model count and best rank of each recommended movie."""
    return (
        candidates.top_entries(Inputs(spark, data_dir).candidate_lists(), k)
        .groupBy("movie_id")
        .agg(
            count_distinct("user_id").alias("n_users"),
            count_distinct("model_name").alias("n_models"),
            F.min("rank").alias("best_rank"),
        )
    )


def _load_candidate_user_ratings(inputs: Inputs) -> DataFrame:
    return inputs.ratings(of_users=inputs.table("candidate_scores"))


def _load_relevant_pairs(inputs: Inputs) -> DataFrame:
    return materialize(metrics.relevant_pairs(_load_candidate_user_ratings(inputs)))
