"""Opening family classification from moves, using an opening book trained on labelled games.

A position is keyed by the moves that each side has made, in any order, so transpositions share a
key. The book stores each position reached by multiple games, with its most frequent family. A game
is assigned the family of the highest-confidence book position that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.functions.movetext import plies
from scoresheet.functions.outcomes import wilson_lower_bound
from scoresheet.functions.tags import is_unknown, opening_family
from scoresheet.models.holdout import TRAIN_BEFORE, Predictions, evaluate, starts_before
from scoresheet.operators.lookup import join_lookup
from scoresheet.sources.storage import (
    job_folder,
    materialize,
    materialize_with_metrics,
    write_table,
)
from scoresheet.sources.tables import load_table

_FIRST_LAYER_DEPTH = 12


def _position_hash(depth: Column) -> Column:
    return F.xxhash64(F.sort_array(F.slice("moves", 1, depth)))


def _positions(games: DataFrame, first: int, last: int) -> DataFrame:
    """Explode each game into one ``position`` per ``depth`` from ``first`` to ``last`` plies."""
    depths = F.sequence(F.lit(first), F.least(F.size("moves"), F.lit(last)))
    exploded = games.filter(F.size("moves") >= first).withColumn(
        "depth", F.explode(depths)
    )
    return exploded.withColumn("position", _position_hash(F.col("depth"))).drop("moves")


def _layer_depth_ranges() -> Iterator[tuple[int, int]]:
    """Yield the inclusive depth range of each book layer, doubling the maximum depth each time."""
    first, last = 0, _FIRST_LAYER_DEPTH
    while True:
        yield first, last
        first, last = last + 1, last * 2


def _is_ambiguous(depth: int) -> Column:
    return (F.col("depth") == depth) & (F.col("votes") < F.col("games"))


def _filter_ambiguous_games(games: DataFrame, book: DataFrame, depth: int) -> DataFrame:
    """Return games that continue past a ``book`` position at ``depth`` with an ambiguous family."""
    longer_games = games.filter(F.size("moves") > depth).withColumn(
        "position", _position_hash(F.lit(depth))
    )
    ambiguous = book.filter(_is_ambiguous(depth)).select("position")
    return materialize(
        join_lookup(longer_games, ambiguous, "position", "left_semi").select(
            *games.columns
        )
    )


def encode_moves(movetext: Column) -> Column:
    """Encode each ply as a hash of the move and the side that made it."""
    return F.transform(plies(movetext), lambda move, index: F.xxhash64(move, index % 2))


@dataclass(frozen=True)
class OpeningBook:
    """Positions with their ``depth``, ``games`` count, most frequent ``family`` and its ``votes``."""

    positions: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> OpeningBook:
        """Fit the book on rows of ``moves`` (see ``encode_moves``) and ``family``.

        The book has no fixed depth. Its depth doubles for as long as any position at the maximum
        depth is shared by games with different families.
        """
        layers = []
        for first, last in _layer_depth_ranges():
            votes = (
                _positions(training, first, last)
                .groupBy("position", "depth", "family")
                .count()
            )
            position_stats = votes.groupBy("position", "depth").agg(
                F.sum("count").alias("games"),
                F.min_by("family", F.struct(-F.col("count"), "family")).alias("family"),
                F.max("count").alias("votes"),
            )
            layer, metrics = materialize_with_metrics(
                position_stats.filter((F.col("games") > 1) | (F.col("depth") == 0)),
                disputed=F.count_if(_is_ambiguous(last)),
            )
            layers.append(layer)
            if not metrics["disputed"]:
                break
            training = _filter_ambiguous_games(training, layer, last)
        return cls(reduce(DataFrame.union, layers))

    def save(self, path: str) -> None:
        """Write the book as a table."""
        write_table(self.positions, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OpeningBook:
        """Read a saved book."""
        return cls(spark.read.parquet(path))

    def predict(self, games: DataFrame) -> DataFrame:
        """Replace ``moves`` with ``predicted_family``. Returns no rows if the book is empty.

        As in training, a game advances to the next layer only while its family is ambiguous.
        """
        columns, matches = games.drop("moves").columns, []
        for first, last in _layer_depth_ranges():
            layer = self.positions.filter(F.col("depth").between(first, last))
            game_positions = _positions(games, first, last)
            matches.append(
                join_lookup(game_positions, layer.drop("depth"), "position", "inner")
            )
            games = _filter_ambiguous_games(games, layer, last)
            if games.isEmpty():
                break
        confidence = F.struct(
            wilson_lower_bound(F.col("votes"), F.col("games")), "depth"
        )
        by_game = reduce(DataFrame.unionByName, matches).groupBy(*columns)
        return by_game.agg(F.max_by("family", confidence).alias("predicted_family"))


def predict_openings(
    moves: DataFrame, games: DataFrame, output: str, cutoff: datetime = TRAIN_BEFORE
) -> Predictions:
    """Predict the opening family of all games with movetext outside the training set.

    The book is trained on games with a known family before ``cutoff``, saved to ``opening_book``
    and reloaded for prediction. The evaluation metric is ``accuracy`` where the family is known.
    """
    family = opening_family(F.col("opening"))
    path = f"{output}/opening_book"
    encoded_moves = moves.filter(F.col("movetext") != "").select(
        "game_id", encode_moves(F.col("movetext")).alias("moves")
    )
    headers = games.select(
        "game_id",
        F.when(~is_unknown(family), family).alias("family"),
        (starts_before(cutoff) & ~is_unknown(family)).eqNullSafe(True).alias("learn"),
    )
    games_with_moves = materialize(encoded_moves.join(headers, "game_id"))
    OpeningBook.fit(games_with_moves.filter("learn")).save(path)
    games_to_predict = games_with_moves.filter(~F.col("learn")).select(
        "game_id", F.col("family").alias("actual_family"), "moves"
    )
    is_correct = (F.col("actual_family") == F.col("predicted_family")).cast("int")
    predictions = OpeningBook.load(games.sparkSession, path).predict(games_to_predict)
    return evaluate(path, predictions, accuracy=F.avg(is_correct))


def run_opening_from_moves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an opening book and predict opening families from moves."""
    moves = load_table(spark, data_dir, "game_moves")
    games = load_table(spark, data_dir, "games")
    return predict_openings(
        moves, games, job_folder(spark, output, "opening-book")
    ).rows
