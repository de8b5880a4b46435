"""Train the matrix factorisation model with alternating least squares (ALS).

The regularisation of an id's factors scales with its number of ratings (Zhou et al., "Large-Scale
Parallel Collaborative Filtering for the Netflix Prize", 2008). MLlib's ALS is not used because it
has no bias terms, supports only 32-bit ids, cannot warm-start from saved factors and sends all of
a movie's ratings to one task.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsift.defaults import MAX_RATING, MIN_RATING
from reelsift.functions.scores import clip
from reelsift.kernels.grids import BlockStep, on_block
from reelsift.kernels.lanes import (
    BLOCK_SCHEMA,
    predict_lane_pairs,
    lane_movie_terms,
    pack_block,
    solve_asked_users,
    solve_lane_users,
)
from reelsift.kernels.ridge import TERM_SCHEMA, WEIGHT_STEP, RidgeSpec
from reelsift.models.bias import DAMPING, MovieTotals, fit_biases
from reelsift.models.factors import FactorModel, center_ratings
from reelsift.operators.joins import lookup_join
from reelsift.operators.least_squares import (
    Forms,
    fit_side,
    pooled,
    solution_schema,
    solve_by_id,
    compute_terms_by_join,
)
from reelsift.operators.reports import union_tables
from reelsift.operators.sizing import task_count
from reelsift.session import map_concurrently
from reelsift.sources.store import Store, Snapshot, create_temp_snapshot
from reelsift.sources.workspace import cached, checkpoint, materialize

logger = logging.getLogger(__name__)

# Block size limits, in ratings. A task unpacks one block at a time.
MIN_BLOCK_RATINGS = 10_000
MAX_BLOCK_RATINGS = 1_000_000

# A task holds the packed blocks of one lane in memory. Larger lanes aggregate more before the shuffle.
MAX_LANE_BLOCKS = 32

# Maximum number of tasks whose terms a single task pre-aggregates before the shuffle.
MAX_POOL_TASKS = 8

# Approximate maximum size of a movie's term, measured in ratings, regardless of its rating count.
_RATINGS_PER_TERM = 64

# Task limit, raised to the session's shuffle partition count if that is higher.
# With more lanes than tasks, each task processes several lanes sequentially.
MAX_TASKS = 10_000

# A user with more ratings than this would skew a block, and is fitted across many tasks instead.
MAX_USER_RATINGS = 100_000

# Passes over at most this many ratings are short enough to checkpoint only every few passes.
_SHORT_PASS_RATINGS = 2_000_000
_SHORT_PASSES_PER_CHECKPOINT = 5

_INITIAL_FACTOR_RANGE = 0.17


@dataclass(frozen=True)
class TrainingSettings:
    """ALS hyperparameters.

    `regularisation` is the L2 penalty on factors, per rating; `bias_damping` is the L2 penalty on each bias.
    With zero factors only the biases are fitted. If `passes` is also zero, they are plain damped means.
    """

    n_factors: int = 100
    passes: int = 20
    regularisation: float = 0.1
    bias_damping: float = 3.0
    seed: int = 42

    def __post_init__(self):
        if min(self.regularisation, self.bias_damping) <= 0 or self.n_factors < 0:
            raise ValueError(
                f"penalties must be positive, and the number of factors not negative: {self}"
            )
        if self.passes < min(self.n_factors, 1):
            raise ValueError(f"factors take a pass at least: {self}")

    @property
    def form(self) -> RidgeSpec:
        return RidgeSpec(self.n_factors, self.regularisation, self.bias_damping)


DEFAULT_TRAINING = TrainingSettings()
BIASES_ONLY = TrainingSettings(n_factors=0, passes=0, bias_damping=DAMPING)


@dataclass(frozen=True)
class Trainer:
    """Fits models to one set of cleaned ratings.

    A pass (one ALS iteration) solves for the users with the movies fixed and then for the movies
    with the users fixed, so the movie table is the only state carried between passes. Ratings are
    partitioned by user into cached `blocks`, and a lane is a group of blocks held by one task.

    Neither the blocks nor the user factors are shuffled during a pass. Each lane receives the movies
    listed for it in `needs`, fits its users, and emits one bounded-size term (a partial aggregate)
    per movie. Terms are pre-aggregated into `n_pools` partitions before the shuffle when worthwhile,
    and tree-reduced after it when the fan-in is high. Only `busy_ratings`, the ratings of hot users
    too large for a block, are joined and shuffled.
    """

    totals: MovieTotals
    blocks: DataFrame
    n_blocks: int
    n_lanes: int
    max_tasks: int
    needs: DataFrame
    busy_ratings: DataFrame | None
    n_pools: int | None
    block_of_user: Column

    @property
    def n_tasks(self) -> int:
        return min(self.n_lanes, self.max_tasks)

    def fit(
        self, settings: TrainingSettings, snapshot: Snapshot | None = None
    ) -> FactorModel:
        """Fit a model and save it to the `snapshot` being published, or to temporary tables if none is given."""
        movies = self.run_passes(
            self.initial_movies(settings), settings.passes, settings
        )
        return (
            self.complete(movies, settings).save(snapshot)
            if snapshot
            else self.keep([movies], [settings])[0]
        )

    def fit_together(self, param_grid: Sequence[TrainingSettings]) -> list[FactorModel]:
        """Run the equivalent of `fit` for each of `param_grid` in one training run. All must have equal `passes`."""
        spark, (passes,) = self.blocks.sparkSession, {
            settings.passes for settings in param_grid
        }
        initial_movies = _union_model_tables(
            map_concurrently(spark, self.initial_movies, param_grid)
        )
        movies = self._advance(
            initial_movies, passes, [settings.form for settings in param_grid]
        )
        return self.keep(
            [_filter_by_model(movies, model) for model in range(len(param_grid))],
            param_grid,
        )

    def initial_movies(self, settings: TrainingSettings) -> DataFrame:
        """Return the initial movie table, with damped mean deviations as biases and the `initial_factors`."""
        return materialize(
            self.totals.biases(settings.bias_damping).select(
                "*", initial_factors(settings)
            )
        )

    def movies_from(
        self, saved_model: FactorModel, settings: TrainingSettings
    ) -> DataFrame:
        """Warm-start the movie table from a model of other ratings, using `initial_movies` for movies it lacks.

        Saved biases are shifted to offset the change in the global mean, so initial predictions are unchanged.
        """
        movies = self.initial_movies(settings).join(
            saved_model.side("movie"), "movie_id", "left"
        )
        bias = coalesce(
            col("movie_bias") + (saved_model.mean - self.totals.mean), "bias"
        ).alias("bias")
        factors = coalesce(col("movie_factors").cast("array<float>"), "factors").alias(
            "factors"
        )
        return materialize(movies.select("movie_id", "n_ratings", bias, factors))

    def run_passes(
        self, movies: DataFrame, passes: int, settings: TrainingSettings
    ) -> DataFrame:
        """Run `passes` more ALS passes and return the updated movie table."""
        return self._advance(movies, passes, settings.form)

    def complete(self, movies: DataFrame, settings: TrainingSettings) -> FactorModel:
        """Solve for the users given `movies` and return the model. Persist it while the blocks are still cached."""
        form = settings.form
        users = self._block_by_block()._per_lane(
            movies, solve_lane_users, form, solution_schema(form)
        )
        users = users.withColumnRenamed("id", "user_id")
        if self.busy_ratings is not None:
            users = users.unionByName(
                fit_side(self.busy_ratings, "user_id", movies, form)
            )
        mean = round(self.totals.mean / WEIGHT_STEP**2) * WEIGHT_STEP**2
        return FactorModel(mean, settings.n_factors, users, movies)

    def keep(
        self, movies: Sequence[DataFrame], param_grid: Sequence[TrainingSettings]
    ) -> list[FactorModel]:
        """Run `complete` on each movie table and its settings, backed by temporary tables that outlive the trainer."""
        spark = self.blocks.sparkSession
        if self.busy_ratings is not None:
            models = map_concurrently(
                spark, lambda args: self.complete(*args), zip(movies, param_grid)
            )
            return map_concurrently(
                spark, lambda model: model.save(create_temp_snapshot(spark)), models
            )

        stored_blocks = materialize(self.blocks)
        blocks = _partition_by_lane(
            stored_blocks, 1, min(self.n_blocks, self.max_tasks)
        )
        trainer = replace(
            self,
            blocks=blocks,
            n_lanes=self.n_blocks,
            needs=_required_movie_ids(stored_blocks, "block"),
        )

        def build_packed_model(
            movie_table: DataFrame, settings: TrainingSettings
        ) -> FactorModel:
            model = trainer.complete(materialize(movie_table), settings)
            return PackedModel(**vars(model), trainer=trainer, form=settings.form)

        return map_concurrently(
            spark, lambda args: build_packed_model(*args), zip(movies, param_grid)
        )

    def estimate(
        self, pairs: DataFrame, movies: DataFrame, form: RidgeSpec
    ) -> DataFrame:
        """Return each row as a `pair` struct with its predicted `deviation`. Requires one lane per block."""
        requests = pairs.select(
            self.block_of_user.alias("lane"), struct("*").alias("pair")
        )
        required_ids = self.needs.union(
            requests.select("lane", "pair.movie_id")
        ).distinct()
        lane_movies = movies.join(required_ids, "movie_id").select(
            "lane", "movie_id", "bias", "factors"
        )
        inputs = lane_movies.unionByName(requests, allowMissingColumns=True)
        # Movie rows have a null `pair`, which Arrow accepts only if all of the struct's fields are nullable.
        pair_type = pairs.schema.toNullable()
        inputs = inputs.withColumn("pair", col("pair").cast(pair_type)).repartitionById(
            self.n_tasks, "lane"
        )
        schema = StructType().add("pair", pair_type).add("deviation", "double")
        schema = schema.add("user_known", "boolean").add("movie_known", "boolean")
        cogrouped = (
            self.blocks.toDF(*self.blocks.columns)
            .groupBy("lane")
            .cogroup(inputs.groupBy("lane"))
        )
        # Timestamps arrive in the session's time zone, but must be returned in UTC.
        arrow_schema = to_arrow_schema(schema)
        return cogrouped.applyInArrow(
            lambda ratings, rows: predict_lane_pairs(ratings, rows, form).cast(
                arrow_schema
            ),
            schema,
        )

    def users_among(
        self, df: DataFrame, movies: DataFrame, form: RidgeSpec
    ) -> DataFrame:
        """Solve for users as `complete` does, but only those in the materialized `df`. Requires one lane per block.

        Blocks with no requested user are pruned: they are not shuffled and receive no movies.
        """
        requests = df.select(
            self.block_of_user.alias("lane"), col("user_id").cast("bigint")
        )
        lanes = (
            requests.select("lane")
            .distinct()
            .intersect(self.needs.select("lane").distinct())
        )
        is_requested = col("lane").isin([row.lane for row in lanes.collect()])
        lane_movies = movies.join(self.needs, "movie_id").select(
            "lane", "movie_id", "bias", "factors"
        )
        inputs = (
            lane_movies.unionByName(requests, allowMissingColumns=True)
            .where(is_requested)
            .repartitionById(self.n_tasks, "lane")
        )
        cogrouped = (
            self.blocks.where(is_requested)
            .toDF(*self.blocks.columns)
            .groupBy("lane")
            .cogroup(inputs.groupBy("lane"))
        )
        users = cogrouped.applyInArrow(
            lambda ratings, rows: solve_asked_users(ratings, rows, form),
            solution_schema(form),
        )
        return users.withColumnRenamed("id", "user_id")

    def _advance(self, movies: DataFrame, passes: int, form: Forms) -> DataFrame:
        has_short_passes = (
            self.totals.n_ratings <= _SHORT_PASS_RATINGS and self.busy_ratings is None
        )
        checkpoint_interval = _SHORT_PASSES_PER_CHECKPOINT if has_short_passes else 1
        for pass_number in range(1, passes + 1):
            terms = self._per_lane(movies, lane_movie_terms, form, TERM_SCHEMA)
            with (
                pooled(terms, form, self.n_pools)
                if self.n_pools
                else nullcontext(terms)
            ) as terms:
                if self.busy_ratings is not None:
                    terms = terms.unionByName(self._busy_terms(movies, form))
                movies = solve_by_id(
                    terms, "movie_id", form, self.n_tasks, self.n_pools or self.n_lanes
                )
                if pass_number % checkpoint_interval == 0 or pass_number == passes:
                    movies = checkpoint(movies)
                    logger.info(
                        "finished %d of %d passes of %s", pass_number, passes, form
                    )
        return movies

    def _busy_terms(self, movies: DataFrame, form: Forms) -> DataFrame:
        """Fit the hot users against `movies` and return the terms they contribute to each movie."""
        if not isinstance(form, RidgeSpec):
            return _union_model_tables(
                [
                    self._busy_terms(_filter_by_model(movies, model), spec)
                    for model, spec in enumerate(form)
                ]
            )
        hot_users = materialize(fit_side(self.busy_ratings, "user_id", movies, form))
        return compute_terms_by_join(self.busy_ratings, "movie_id", hot_users, form)

    def _block_by_block(self) -> "Trainer":
        """Return a trainer with one lane per block, since a large lane's user factors would not fit in a task."""
        if self.n_lanes == self.n_blocks:
            return self
        blocks = _partition_by_lane(self.blocks, 1, min(self.n_blocks, self.max_tasks))
        return replace(
            self,
            blocks=blocks,
            n_lanes=self.n_blocks,
            needs=_required_movie_ids(self.blocks, "block"),
        )

    def _per_lane(
        self, movies: DataFrame, kernel: BlockStep, form: Forms, schema: str
    ) -> DataFrame:
        """Apply `kernel` to each lane's blocks and movies."""
        if not isinstance(form, RidgeSpec):
            kernel, schema = partial(on_block, kernel), f"{schema}, model int"
        lane_movies = movies.join(self.needs, "movie_id").repartitionById(
            self.n_tasks, "lane"
        )
        # Re-alias the columns to avoid ambiguous references, since `movies` derives from the same blocks.
        blocks = self.blocks.toDF(*self.blocks.columns)
        cogrouped = blocks.groupBy("lane").cogroup(lane_movies.groupBy("lane"))
        return cogrouped.applyInArrow(
            lambda ratings, movie_rows: kernel(ratings, movie_rows, form), schema
        )


@dataclass(frozen=True)
class PackedModel(FactorModel):
    """An unsaved model that holds the packed ratings, a few bytes each, and solves for `users` lazily.

    Pairs are routed to their user's block, so prediction neither writes nor shuffles user factors.
    Save the model before using it repeatedly.
    """

    trainer: Trainer
    form: RidgeSpec

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Return the same predictions as the saved model. Falls back to a join if `pairs` would overload a task."""
        if self._overloaded_by(pairs):
            return super().predict(pairs)
        predicted_rating = clip(
            self.mean + col("deviation"), MIN_RATING, MAX_RATING
        ).alias("predicted_rating")
        predictions = self.trainer.estimate(pairs, self.movies, self.form)
        return predictions.select(
            "pair.*", predicted_rating, "user_known", "movie_known"
        )

    def narrowed_to(self, df: DataFrame) -> FactorModel:
        """Solve only for the users in the materialized `df`, unless its rows would overload a block's task."""
        if self._overloaded_by(df):
            return super().narrowed_to(df)
        return replace(self, users=self.trainer.users_among(df, self.movies, self.form))

    def _overloaded_by(self, df: DataFrame) -> bool:
        block_counts = df.groupBy(self.trainer.block_of_user).count()
        return (
            df.isStreaming
            or not block_counts.where(col("count") > MAX_BLOCK_RATINGS).isEmpty()
        )


def initial_factors(settings: TrainingSettings) -> Column:
    """Return small pseudo-random `factors` that depend only on the seed and the `movie_id`."""

    def sample_factor(_: Column, index: Column) -> Column:
        uniform = xxhash64(lit(settings.seed), "movie_id", index + 1) / 2.0**63
        return (uniform * _INITIAL_FACTOR_RANGE).cast("float")

    return transform(array_repeat(lit(0), settings.n_factors), sample_factor).alias(
        "factors"
    )


def user_hash_fraction() -> Column:
    """Hash each `user_id` to a value in [0, 1)."""
    return F.hash(col("user_id").cast("bigint")) / 2.0**32 + 0.5


@contextmanager
def trainer_for(
    ratings: DataFrame, place: Column | None = None, mean: float | None = None
) -> Iterator[Trainer]:
    """Partition and cache cleaned, materialized `ratings`, and yield a trainer for any number of models.

    Users are range-partitioned into blocks by `place`, which must be uniform over [0, 1) like the
    default, `user_hash_fraction`. Ratings are centred on their own mean, unless the `mean` of a
    saved model is given.
    """
    totals = MovieTotals.of(ratings)
    if mean is not None:
        totals = replace(totals, mean=mean)
    deviations = center_ratings(ratings, totals.mean)
    hot_user_ratings = None
    # A user has at most one rating per movie, so a small catalogue has no hot users.
    if totals.n_movies > MAX_USER_RATINGS:
        hot_users = materialize(
            ratings.groupBy("user_id").count().where(col("count") > MAX_USER_RATINGS)
        )
        if not hot_users.isEmpty():
            hot_user_ratings = materialize(
                lookup_join(deviations, hot_users, "user_id", "left_semi")
            )
            deviations = lookup_join(deviations, hot_users, "user_id", "left_anti")

    n_lanes, blocks_per_lane = _choose_lane_shape(
        totals, ratings.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = n_lanes * blocks_per_lane
    max_tasks = max(MAX_TASKS, task_count(ratings))
    block_id = ((user_hash_fraction() if place is None else place) * n_blocks).cast(
        "int"
    )
    with_block = deviations.withColumn("block", block_id)
    n_pools = _choose_pool_count(totals, n_lanes, max_tasks)
    by_block = with_block.repartitionById(min(n_blocks, max_tasks), "block").groupBy(
        "block"
    )
    blocks = _partition_by_lane(
        by_block.applyInArrow(pack_block, BLOCK_SCHEMA),
        blocks_per_lane,
        min(n_lanes, max_tasks),
    )
    with cached(blocks):
        required_ids = _required_movie_ids(blocks, "lane")
        yield Trainer(
            totals,
            blocks,
            n_blocks,
            n_lanes,
            max_tasks,
            required_ids,
            hot_user_ratings,
            n_pools,
            block_id,
        )


def fit_factors(
    ratings: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING,
    snapshot: Snapshot | None = None,
) -> FactorModel:
    """Fit the factor model to cleaned, materialized ratings, and save it to `snapshot` if one is given."""
    if not settings.passes:
        return fit_biases(ratings, settings.bias_damping).save(
            snapshot or create_temp_snapshot(ratings.sparkSession)
        )
    with trainer_for(ratings) as trainer:
        return trainer.fit(settings, snapshot)


def fit_with_checkpoints(
    ratings: DataFrame,
    store: Store,
    settings: TrainingSettings = DEFAULT_TRAINING,
    save_every: int = 5,
    on_save: Callable[[FactorModel, int, Snapshot], None] | None = None,
) -> FactorModel:
    """Fit like `fit_factors`, but publish the model every `save_every` passes and resume from the latest snapshot.

    `on_save(model, passes_done, snapshot)` may add tables that are published together with the model.
    """
    with trainer_for(ratings) as trainer:
        run_config = asdict(settings) | {"passes": None, "checksum": checksum(ratings)}
        latest_snapshot = store.latest()
        passes_done = latest_snapshot.notes.get("passes_done", 0)
        if passes_done and latest_snapshot.notes["training"] != run_config:
            raise ValueError(
                f"{store.root} holds a model trained with other settings or ratings"
            )
        movies = (
            latest_snapshot.read("movie_factors")
            if passes_done
            else trainer.initial_movies(settings)
        )
        while passes_done < settings.passes:
            passes = min(save_every, settings.passes - passes_done)
            movies, passes_done = (
                trainer.run_passes(movies, passes, settings),
                passes_done + passes,
            )
            with store.publish() as snapshot:
                snapshot.notes |= {"training": run_config, "passes_done": passes_done}
                model = trainer.complete(movies, settings).save(snapshot)
                if on_save:
                    on_save(model, passes_done, snapshot)
    return FactorModel.load(store.latest())


def checksum(ratings: DataFrame) -> int | None:
    """Return an order-independent checksum of the user ids, movie ids and values of cleaned ratings."""
    return ratings.selectExpr(
        "bit_xor(xxhash64(bigint(user_id), bigint(movie_id), double(rating)))"
    ).first()[0]


def _union_model_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union per-model tables, tagging each row with its `model` index."""
    return union_tables(
        table.withColumn("model", lit(model)) for model, table in enumerate(tables)
    )


def _filter_by_model(df: DataFrame, model: int) -> DataFrame:
    return df.where(col("model") == model).drop("model")


def _choose_lane_shape(totals: MovieTotals, n_cores: int) -> tuple[int, int]:
    """Return the number of lanes and the number of blocks per lane.

    Uses the fewest lanes that keep every core busy, adding more if one lane's terms would exceed
    the maximum block size. That only happens with a large catalogue.
    """
    n_full_blocks = totals.n_ratings / MAX_BLOCK_RATINGS
    n_lanes = math.ceil(max(1, min(n_cores, totals.n_ratings / MIN_BLOCK_RATINGS)))
    if n_full_blocks <= n_lanes:
        return n_lanes, 1
    choices = sorted(
        {
            n_lanes * math.ceil(n_full_blocks / n_lanes / (i + 1))
            for i in range(MAX_LANE_BLOCKS)
        }
    )
    choice_sizes = zip(choices, _estimate_term_sizes(totals, choices))
    n_lanes = next(
        (choice for choice, size in choice_sizes if size <= MAX_BLOCK_RATINGS),
        choices[-1],
    )
    return n_lanes, math.ceil(n_full_blocks / n_lanes)


def _choose_pool_count(totals: MovieTotals, n_lanes: int, max_tasks: int) -> int | None:
    """Return the fewest pre-aggregation partitions, at least two, whose terms each fit the same limit as a lane's.

    Pre-aggregation costs one job per pass, so return None for short passes or if it would not halve the shuffle.
    """
    if totals.n_ratings <= _SHORT_PASS_RATINGS:
        return None
    choices = sorted(
        {
            max(2, math.ceil(min(n_lanes, max_tasks) / (i + 1)))
            for i in range(MAX_POOL_TASKS)
        }
    )
    lane_size, *pool_sizes = _estimate_term_sizes(totals, [n_lanes, *choices])
    feasible = (
        (choice, size)
        for choice, size in zip(choices, pool_sizes)
        if size <= MAX_BLOCK_RATINGS
    )
    return next(
        (
            choice
            for choice, size in feasible
            if 2 * choice * size <= n_lanes * lane_size
        ),
        None,
    )


def _estimate_term_sizes(
    totals: MovieTotals, choices: Sequence[int]
) -> Sequence[float]:
    """For each number of equal user partitions, estimate the size of one partition's terms, measured in ratings."""
    size_exprs = (
        F.sum(least(col("n_ratings") / choice, lit(_RATINGS_PER_TERM)))
        for choice in choices
    )
    return totals.biases(DAMPING).agg(*size_exprs).first()


def _partition_by_lane(
    blocks: DataFrame, blocks_per_lane: int, n_tasks: int
) -> DataFrame:
    with_lane = blocks.withColumn("lane", expr(f"int(block DIV {blocks_per_lane})"))
    return with_lane.repartitionById(n_tasks, "lane").sortWithinPartitions(
        "lane", "block"
    )


def _required_movie_ids(blocks: DataFrame, lane_col: str) -> DataFrame:
    return materialize(
        blocks.select(
            col(lane_col).alias("lane"), explode("movie_ids").alias("movie_id")
        ).distinct()
    )
