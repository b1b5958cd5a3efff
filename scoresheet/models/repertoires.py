"""Clustering of players by opening repertoire, and opening recommendations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.errors import NotConvergedError
from scoresheet.functions.outcomes import wilson_lower_bound
from scoresheet.functions.tags import is_unknown, opening_family
from scoresheet.operators.lookup import join_lookup
from scoresheet.operators.ordering import with_global_row_number
from scoresheet.operators.players import get_player_appearances
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.sources.storage import (
    ScratchTables,
    job_folder,
    materialize,
    materialize_with_metrics,
    write_table,
)
from scoresheet.sources.tables import load_table

NUM_CLUSTERS = 6
MIN_WHITE_GAMES = 10
MAX_PASSES = 500
NUM_FAVOURITES = 5
# Sentinel favourite assigned to every player; it does not collide with any known opening name.
_ALL_PLAYERS_KEY = ""


def _composite_key(*columns: str) -> Column:
    """Combine columns into a single ``key`` column for ``join_lookup`` to join and salt on."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns))).alias(
        "key"
    )


def _build_profiles(counts: DataFrame) -> DataFrame:
    """Add the player's ``total`` and each row's ``share`` to counts by ``player`` and ``family``."""
    total = F.sum("count").over(Window.partitionBy("player"))
    return counts.withColumn("total", total).withColumn(
        "share", F.col("count") / F.col("total")
    )


def assign_clusters(profiles: DataFrame, k: int, attempts: int = 1) -> DataFrame:
    """Assign each ``player`` a ``cluster_id`` using k-means on their ``share`` per ``family``.

    Each family is one feature. K-means can converge to a poor local optimum, so it is run
    ``attempts`` times and the lowest-cost model is kept. Raises ``NotConvergedError`` if that
    model has not converged.
    """
    families, metrics = materialize_with_metrics(
        with_global_row_number(profiles.select("family").distinct(), "family", "index"),
        families=F.count("index"),
    )
    if not metrics["families"]:
        return profiles.select("player", F.lit(0).alias("cluster_id"))
    shares = F.transform(
        F.sort_array(F.collect_list(F.struct("index", "share"))),
        lambda entry: F.concat_ws(":", entry["index"], entry["share"]),
    )
    players = (
        join_lookup(profiles, families, "family")
        .groupBy("player")
        .agg(shares.alias("shares"))
    )
    players = materialize(players.withColumn("label", F.monotonically_increasing_id()))
    with ScratchTables(profiles.sparkSession) as scratch:
        # The LIBSVM source is the only way to build these sparse vectors without a Python UDF.
        path = scratch.new_path()
        players.select(F.concat_ws(" ", "label", "shares")).write.text(path)
        features = profiles.sparkSession.read.load(
            path, "libsvm", numFeatures=metrics["families"]
        )
        kmeans = KMeans(
            k=k, maxIter=MAX_PASSES, solver="row", predictionCol="cluster_id"
        )
        models = [kmeans.fit(features, {kmeans.seed: seed}) for seed in range(attempts)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter >= MAX_PASSES:
            raise NotConvergedError(f"the styles still shift after {MAX_PASSES} passes")
        clusters = best_model.transform(features).select(
            F.col("label").cast("long"), "cluster_id"
        )
        return materialize(
            players.join(clusters, "label").select("player", "cluster_id")
        )


def cluster_repertoires(
    games: DataFrame,
    output: str,
    k: int = NUM_CLUSTERS,
    min_games: int = MIN_WHITE_GAMES,
) -> DataFrame:
    """Cluster players by the distribution of opening families they play as White.

    Writes the centroids to ``cluster_profiles`` and returns each player with the exact squared
    distance to their cluster's centroid.
    """
    valid_games = games.filter(
        F.col("white_player").isNotNull() & F.col("opening").isNotNull()
    )
    counts = valid_games.groupBy(
        F.col("white_player").alias("player"),
        opening_family(F.col("opening")).alias("family"),
    ).count()
    profiles = materialize(_build_profiles(counts).filter(F.col("total") >= min_games))
    members = profiles.join(assign_clusters(profiles, k, attempts=3), "player")
    # Each player's shares sum to 1, so a cluster's shares sum to its player count.
    window = Window.partitionBy("cluster_id")
    share = F.col("share")
    mean = F.col("mean_share")
    centroids = members.groupBy("cluster_id", "family").agg(
        (F.sum(share) / F.sum(F.sum(share)).over(window)).alias("mean_share")
    )
    centroids = write_table(
        centroids.withColumn("squared_norm", F.sum(mean**2).over(window)),
        f"{output}/cluster_profiles",
    )
    squared_distance = F.max("squared_norm") + F.sum(share * (share - 2 * mean))
    join_key = _composite_key("cluster_id", "family")
    return (
        join_lookup(
            members.select("*", join_key),
            centroids.select(join_key, mean, "squared_norm"),
            "key",
        )
        .groupBy("player", F.col("total").alias("white_games"), "cluster_id")
        .agg(F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"))
    )


def _rank_openings_by_favourite(player_openings: DataFrame) -> DataFrame:
    """Compute each opening's ``appeal`` and rank (``place``) within each ``favourite`` cohort.

    A cohort is the players who share a favourite. Appeal is the Wilson lower bound of the
    proportion who play the opening, multiplied by their mean score with it. An opening is kept
    only if this is at least its appeal across all players, which filters out sampling noise in
    small cohorts.
    """
    cohort_window = Window.partitionBy("favourite")
    # Each player has one row per opening, so these fractions sum to the cohort size.
    cohort_size = F.sum(F.sum(1 / F.col("openings"))).over(cohort_window)
    appeal = F.round(
        wilson_lower_bound(F.count("*"), F.round(cohort_size)) * F.avg("gain"), 12
    )
    scores = materialize(
        player_openings.groupBy("favourite", "opening").agg(appeal.alias("appeal"))
    )
    is_global = F.col("favourite") == _ALL_PLAYERS_KEY
    baseline = scores.filter(is_global).select(
        "opening", F.col("appeal").alias("general")
    )
    candidates = join_lookup(scores, baseline, "opening").filter(
        F.col("appeal") >= F.col("general")
    )
    rank = F.row_number().over(cohort_window.orderBy(F.desc("appeal"), "opening"))
    return candidates.select("favourite", "opening", "appeal", rank.alias("place"))


def recommend_openings(
    games: DataFrame, output: str, k: int = 5, favourites: int = NUM_FAVOURITES
) -> DataFrame:
    """Recommend each player the top ``k`` unplayed openings that similar players play and win with.

    Two players are similar if their top ``favourites`` most played openings overlap. The opening
    rankings for each favourite are written to ``tastes``. Recommendations are drawn from the
    rankings for the player's own favourites and from the global ranking. For a player with n
    played openings, only the top n + ``k`` entries of each ranking are needed, which avoids a
    self-join of players or a cross join with all openings.
    """
    appearances = get_player_appearances(games.filter(~is_unknown(F.col("opening"))))
    # Smooth the mean score with a prior of one draw, to limit the effect of a single lucky game.
    smoothed_score = (F.zeroifnull(F.sum("score")) + 0.5) / (F.count("score") + 1)
    counts = appearances.groupBy("player", "opening").agg(
        F.count("*").alias("count"), smoothed_score.alias("gain")
    )
    stats = F.struct("count", "gain", "opening")
    repertoires = materialize(
        counts.groupBy("player").agg(
            F.sort_array(F.collect_list(stats), False).alias("tried")
        )
    )
    cohort_keys = F.array_append(
        F.slice("tried.opening", 1, favourites), _ALL_PLAYERS_KEY
    )
    player_openings = repertoires.withColumn(
        "favourite", F.explode(cohort_keys)
    ).select(
        "player", "favourite", F.size("tried").alias("openings"), F.inline("tried")
    )
    rankings = write_table(
        _rank_openings_by_favourite(player_openings), f"{output}/tastes"
    )

    opening_key = _composite_key("favourite", "opening")
    rank_key = _composite_key("favourite", "place")
    played_ranks = F.collect_list("place")
    unplayed_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), F.size(played_ranks) + k), played_ranks),
        1,
        k,
    )
    candidate_ranks = (
        join_lookup(
            player_openings.select("*", opening_key),
            rankings.select(opening_key, "place"),
            "key",
        )
        .groupBy("player", "favourite")
        .agg(F.explode(unplayed_ranks).alias("place"))
        .select("player", rank_key)
    )
    candidates = join_lookup(
        candidate_ranks, rankings.select(rank_key, "opening", "appeal"), "key", "inner"
    )
    deduplicated_df = candidates.groupBy("player", "opening").agg(
        F.max("appeal").alias("appeal")
    )
    ranked_df = top_k_per_group(
        deduplicated_df, ["player"], [F.desc("appeal"), "opening"], k
    )
    return ranked_df.select("player", "rank", "opening", "appeal")


def run_repertoire_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group players into six clusters by the opening families they play as White."""
    games = load_table(spark, data_dir, "games")
    return cluster_repertoires(games, job_folder(spark, output, "repertoires"))


def run_opening_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend to each player five unplayed openings that similar players win with."""
    games = load_table(spark, data_dir, "games")
    return recommend_openings(games, job_folder(spark, output, "recommendations"))
