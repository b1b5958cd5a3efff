"""Test iterative jobs against dense reference implementations and ML models on held-out games."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoresheet.errors import NotConvergedError
from scoresheet.models import (
    accounts,
    imputation,
    network,
    opening_book,
    outcomes,
    repertoires,
    strength,
)
from scoresheet.models.holdout import TRAIN_BEFORE, starts_before
from scoresheet.operators import lookup
from scoresheet.sources.tables import load_table
from tests import whole_files
from tests.samples import played
from tests.support import assert_same_rows, at, executed_plans, make_df, read_rows

POINTS = {"1-0": 1.0, "0-1": 0.0, "1/2-1/2": 0.5}
PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["sf0.01", "awkward"])


@pytest.fixture
def too_many_to_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


@pytest.fixture(params=[lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", request.param)


def contested_results(games):
    matchups = ((game, game["white_player"], game["black_player"]) for game in games)
    return [
        (white, black, POINTS[game["result"]], game["started_at"])
        for game, white, black in matchups
        if game["result"] in POINTS and None not in (white, black) and white != black
    ]


def fit_logistic_newton(features, labels, penalty):
    """Return the weights that minimise total log loss plus 0.5 * sum(penalty * weights**2)."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.diag(
            penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - labels) + penalty * weights
        )
    return weights


def dense_strengths(games):
    games = contested_results(games)
    counts = Counter(name for game in games for name in game[:2])
    features = np.array(
        [
            [1, *((name == white) - (name == black) for name in counts)]
            for white, black, *_ in games
        ]
    )
    intercept, *strengths = fit_logistic_newton(
        features, np.array([game[2] for game in games]), np.ones(len(counts) + 1)
    )
    return [
        (
            name,
            count,
            1500 + 400 * float(value) / math.log(10),
            1 / (1 + math.exp(-intercept)),
        )
        for (name, count), value in zip(counts.items(), strengths)
    ]


def dense_replay(games):
    weeks = defaultdict(lambda: defaultdict(list))
    history = defaultdict(lambda: [1500.0])
    counts = Counter()
    for white, black, points, started_at in contested_results(games):
        if started_at:
            weeks[started_at.isocalendar()[:2]][white].append((black, points))
            weeks[started_at.isocalendar()[:2]][black].append((white, 1 - points))
    for _, week in sorted(weeks.items()):
        prev_ratings = {name: history[name][-1] for name in week}
        for name, results in week.items():
            residual = sum(
                points
                - 1 / (1 + 10 ** ((prev_ratings[opponent] - prev_ratings[name]) / 400))
                for opponent, points in results
            )
            history[name].append(
                prev_ratings[name] + min(20, 400 / len(results)) * residual
            )
            counts[name] += len(results)
    return [
        (name, counts[name], len(ratings) - 1, ratings[-1], max(ratings[1:]))
        for name, ratings in history.items()
    ]


def dense_rank(games):
    edges = [
        (black, white) if points else (white, black)
        for white, black, points, _ in contested_results(games)
        if points != 0.5
    ]
    losses, wins = (Counter(names) for names in zip(*edges))
    names = {*wins, *losses}
    ranks = dict.fromkeys(names, 1 / len(names))
    for _ in range(20):
        contribs = dict.fromkeys(
            names, sum(ranks[name] for name in names - set(losses)) / len(names)
        )
        for loser, winner in edges:
            contribs[winner] += ranks[loser] / losses[loser]
        ranks = {
            name: 0.15 / len(names) + 0.85 * contrib
            for name, contrib in contribs.items()
        }
    return [(name, wins[name], losses[name], ranks[name]) for name in names]


PARAMETRIZE_ITERATIVE_JOBS = pytest.mark.parametrize(
    ("job", "dense", "tolerance"),
    [
        (strength.fit_strengths, dense_strengths, 1e-6),
        (strength.replay_ratings, dense_replay, 1e-12),
        (network.win_graph_rank, dense_rank, 1e-12),
    ],
)


@PARAMETRIZE_ITERATIVE_JOBS
@PARAMETRIZE_DATASETS
def test_iterative_job_matches_dense_reference(
    spark, folders, data, job, dense, tolerance
):
    expected = dense(read_rows(folders[data], "games"))
    assert_same_rows(
        job(load_table(spark, folders[data], "games")), expected, tolerance
    )


@PARAMETRIZE_ITERATIVE_JOBS
def test_iterative_job_without_broadcasts(
    spark, too_many_to_broadcast, job, dense, tolerance
):
    rng = random.Random(3)
    games = [
        played(
            n,
            *rng.sample(["bot", "bot", "ann", "bob", "cy", ""], 2),
            rng.choice(list(POINTS)),
            at(days=n // 3),
        )
        for n in range(45)
    ]
    games.append(played(99, "unbeaten", "bot"))
    assert_same_rows(job(make_df(spark, "games", games)), dense(games), tolerance)


@pytest.mark.parametrize("job", ["fit", "replay", "rank"])
def test_broadcast_count_does_not_grow_with_iterations(spark, monkeypatch, job):
    weekly = [
        played(week, f"guest{week}", "ann", "0-1", at(weeks=week)) for week in range(3)
    ]

    def count_broadcasts(iterations):
        games = make_df(spark, "games", weekly[:iterations])
        monkeypatch.setattr(strength, "MAX_PASSES", iterations)
        with executed_plans(spark) as plans:
            if job == "fit":
                with pytest.raises(NotConvergedError):
                    strength.fit_strengths(games)
            elif job == "replay":
                strength.replay_ratings(games)
            else:
                network.win_graph_rank(games, iterations)
        assert any("Join" in plan for plan in plans)
        return sum(plan.count("BroadcastExchange") for plan in plans)

    assert count_broadcasts(3) == count_broadcasts(1)


def test_strengths_stay_finite_when_white_wins_every_game(spark):
    games = [played(game_id) for game_id in range(3)]
    assert_same_rows(
        strength.fit_strengths(make_df(spark, "games", games)),
        dense_strengths(games),
        1e-6,
    )


def test_player_pools_handle_chain_and_star_graphs(spark, too_many_to_broadcast):
    chain = [played(n, f"link{n:03}", f"link{n + 1:03}") for n in range(150)]
    star = [played(1000 + n, "bot", f"visitor{n}") for n in range(300)]
    unfinished = [played(2000, "bot", "link007", "*")]
    pools = network.find_player_pools(
        make_df(spark, "games", chain + star + unfinished)
    )
    sizes = pools.groupBy("pool", "pool_players", "pool_games").count()
    assert_same_rows(sizes, [("link000", 151, 150, 151), ("bot", 301, 300, 301)])


@PARAMETRIZE_DATASETS
def test_regression_matches_newtons_method(spark, folders, data):
    terms = [
        "intercept",
        "rating_gap",
        "rating_level",
        "Bullet",
        "Rapid",
        "Classical",
        "Unknown",
    ]
    features, labels = [], []
    for game in read_rows(folders[data], "games"):
        white = game["white_elo"] or 0
        black = game["black_elo"] or 0
        if (
            game["result"] in ("1-0", "0-1")
            and 1 <= white <= 4000
            and 1 <= black <= 4000
        ):
            one_hot = [
                whole_files.category(game["time_control"]) == term for term in terms[3:]
            ]
            features.append(
                [1, (white - black) / 400, (white + black - 3000) / 800, *one_hot]
            )
            labels.append(POINTS[game["result"]])
    weights = fit_logistic_newton(
        np.array(features), np.array(labels), np.array([0.0] + [1.0] * 6)
    )
    expected = [
        (term, math.exp(weight), len(labels)) for term, weight in zip(terms, weights)
    ]
    assert_same_rows(
        outcomes.run_white_win_regression(spark, folders[data]), expected, 1e-5
    )


def test_forecast_beats_baseline_without_label_leakage(spark, folders, tmp_path):
    games = load_table(spark, folders["sf0.01"], "games")
    forecast_df, metrics = outcomes.forecast_outcomes(games, str(tmp_path))
    losses = [
        -math.log(row[2 + list(POINTS).index(row.result)])
        for row in forecast_df.collect()
        if row.result in POINTS
    ]
    assert mean(losses) == pytest.approx(metrics["log_loss"])
    assert metrics["log_loss"] < 0.97 * metrics["baseline_log_loss"]
    relabelled_df = games.withColumn(
        "result", F.when(starts_before(TRAIN_BEFORE), F.col("result")).otherwise("0-1")
    )
    rerun_df = outcomes.forecast_outcomes(relabelled_df, str(tmp_path)).rows
    assert_same_rows(rerun_df.drop("result"), forecast_df.drop("result"), 1e-6)


def test_forecast_gives_unseen_results_nonzero_probability(spark, tmp_path):
    games = [
        played(1),
        played(
            2,
            result=None,
            started_at=TRAIN_BEFORE,
            white_elo=4000,
            black_elo=1,
            time_control=None,
        ),
    ]
    [row] = outcomes.forecast_outcomes(
        make_df(spark, "games", games), str(tmp_path)
    ).rows.collect()
    assert row.game_id == 2 and min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1)


def test_imputation_beats_median_without_label_leakage(spark, folders, tmp_path):
    games = load_table(spark, folders["sf0.01"], "games")
    game_rows = read_rows(folders["sf0.01"], "games")
    imputed_df, metrics = imputation.impute_ratings(games, str(tmp_path))
    holdout = imputed_df.filter("role = 'test'").collect()
    baseline = median(game["white_elo"] for game in game_rows if game["white_elo"])
    assert metrics["median_error"] == pytest.approx(
        median(abs(row.white_elo - row.estimated_elo) for row in holdout), abs=1
    )
    assert metrics["median_error"] < 0.5 * median(
        abs(row.white_elo - baseline) for row in holdout
    )
    assert imputed_df.filter("role = 'missing'").count() == sum(
        game["white_elo"] is None for game in game_rows
    )
    masked_df = games.withColumn(
        "white_elo",
        F.when(~starts_before(TRAIN_BEFORE), 1).otherwise(F.col("white_elo")),
    )
    rerun_df = imputation.impute_ratings(masked_df, str(tmp_path)).rows
    assert_same_rows(
        rerun_df.select("game_id", "estimated_elo"),
        imputed_df.select("game_id", "estimated_elo"),
    )


@pytest.mark.usefixtures("either_join")
def test_imputation_falls_back_from_player_to_opponent_to_median(spark, tmp_path):
    training = [
        played(n, f"w{n}", f"b{n}", white_elo=1000 * n, black_elo=500 * n)
        for n in (1, 2, 3)
    ]
    missing = [
        played(4, "b1", white_elo=None, started_at=None),
        played(5, "stranger", white_elo=None, black_elo=3000),
        {"game_id": 6},
    ]
    df = imputation.impute_ratings(
        make_df(spark, "games", training + missing), str(tmp_path)
    ).rows
    assert_same_rows(
        df.select("game_id", "estimated_elo"), [(4, 500.0), (5, 4000.0), (6, 2000.0)]
    )


def test_opening_book_classifies_most_held_out_games_correctly(
    spark, folders, tmp_path
):
    moves, games = (
        load_table(spark, folders["sf0.01"], name) for name in ("game_moves", "games")
    )
    df, metrics = opening_book.predict_openings(moves, games, str(tmp_path))
    is_correct = [
        row.actual_family == row.predicted_family
        for row in df.collect()
        if row.actual_family
    ]
    assert (
        metrics["accuracy"] == pytest.approx(mean(is_correct))
        and mean(is_correct) > 0.75
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/opening_book_metrics"), metrics.items()
    )


@pytest.mark.usefixtures("either_join")
def test_opening_book_handles_late_divergence_and_transpositions(spark, tmp_path):
    prefix = " ".join(f"a{n}" for n in range(30))
    lines = [
        (f"{prefix} Qa1", "Deep A"),
        (f"{prefix} Qb1", "Deep B"),
        ("e4 c5 Nf3", "Short"),
        ("e4 c5 d4", "Wide"),
    ]
    train = [*lines, *lines, lines[3]]
    test = [
        (f"{prefix} Qb1 h6", "Deep B"),
        ("Nf3 c5 e4! d6", "Short"),
        ("{ no moves }", "Wide"),
    ]
    games = [
        played(n, opening=family if n < len(train) else "?")
        for n, (_, family) in enumerate(train + test)
    ]
    moves = [(n, text) for n, (text, _) in enumerate(train + test)]
    df = opening_book.predict_openings(
        make_df(spark, "game_moves", moves),
        make_df(spark, "games", games),
        str(tmp_path),
    ).rows
    assert_same_rows(
        df, [(n, None, family) for n, (_, family) in enumerate(test, len(train))]
    )


def test_clusters_are_compact_and_distances_are_exact(spark, folders, tmp_path):
    families = defaultdict(Counter)
    for game in read_rows(folders["sf0.01"], "games"):
        if None not in (game["white_player"], game["opening"]):
            families[game["white_player"]][
                game["opening"].split(":")[0].strip(" ")
            ] += 1
    rows = repertoires.run_repertoire_clusters(
        spark, folders["sf0.01"], str(tmp_path)
    ).collect()
    assert {row.player: row.white_games for row in rows} == {
        name: counts.total()
        for name, counts in families.items()
        if counts.total() >= 10
    }
    family_names = sorted(set().union(*families.values()))
    points = np.array(
        [
            [families[row.player][name] / row.white_games for name in family_names]
            for row in rows
        ]
    )
    labels = np.array([row.cluster_id for row in rows])
    distances = np.array(
        [((points - points[labels == n].mean(0)) ** 2).sum(1) for n in range(6)]
    )
    assigned_distances = distances[labels, range(len(rows))]
    assert [row.squared_distance for row in rows] == pytest.approx(
        list(assigned_distances)
    )
    assert assigned_distances.sum() < 0.9 * ((points - points.mean(0)) ** 2).sum()
    assert (assigned_distances <= distances.min(0) + 1e-12).mean() >= 0.95
    share_totals = (
        spark.read.parquet(f"{tmp_path}/cluster_profiles")
        .groupBy("cluster_id")
        .sum("mean_share")
    )
    assert_same_rows(share_totals, [(n, 1.0) for n in range(6)])


def test_recommendations_are_unplayed_and_near_popularity_baseline(
    spark, folders, tmp_path
):
    train = defaultdict(set)
    test = defaultdict(set)
    popularity = Counter()
    for game in read_rows(folders["sf0.1"], "games"):
        if (
            game["started_at"]
            and game["white_player"] != game["black_player"]
            and game["opening"] not in (None, "", "?")
        ):
            popularity[game["opening"]] += game["started_at"] < TRAIN_BEFORE
            for name in {game["white_player"], game["black_player"]} - {None}:
                (train if game["started_at"] < TRAIN_BEFORE else test)[name].add(
                    game["opening"]
                )
    games = load_table(spark, folders["sf0.1"], "games").filter(
        starts_before(TRAIN_BEFORE)
    )
    rows = repertoires.recommend_openings(games, str(tmp_path)).collect()
    assert sorted((row.player, row.rank) for row in rows) == [
        (name, n) for name in sorted(train) for n in range(1, 6)
    ]
    assert not any(row.opening in train[row.player] for row in rows)
    popular = [opening for opening, _ in popularity.most_common()]
    baseline_hits = sum(
        len(test[name] & set([o for o in popular if o not in seen][:5]))
        for name, seen in train.items()
    )
    # These players pick their favourites independently, so the popularity baseline is optimal.
    assert sum(row.opening in test[row.player] for row in rows) > 0.95 * baseline_hits


def test_recommendations_recover_held_out_opening_for_each_style(spark, tmp_path):
    # Three synthetic style groups. Each member wins with four of the group's five lines. All but
    # two members also lose with its trap opening, which is as popular as any line.
    games, held_out = [], []
    for style, num_members in (("Big", 30), ("Middle", 15), ("Small", 10)):
        for member in range(num_members):
            name = f"{style}{member}"
            held_out.append((name, f"{style}: line {member % 5}"))
            lines = [
                (f"{style}: line {line}", "1-0")
                for line in range(5)
                if line != member % 5
            ]
            for opening, result in lines + [(f"{style}: a trap", "0-1")] * (member > 1):
                games.append(played(len(games), name, None, result, opening=opening))
    df = repertoires.recommend_openings(
        make_df(spark, "games", games), str(tmp_path), k=1
    )
    assert_same_rows(df.select("player", "opening"), held_out)


def test_recommendations_beat_popularity_with_many_preference_groups(spark, tmp_path):
    # Thirty synthetic preference groups of eight openings each. Every player uses five openings
    # from their group, plus a few globally popular ones.
    rng, games, held_out = random.Random(4), [], set()
    for n in range(900):
        name, preferred = f"player{n}", [f"Taste {n % 30}: {line}" for line in range(8)]
        rng.shuffle(preferred)
        held_out |= {(name, opening) for opening in preferred[5:]}
        for opening in preferred[:5] + [
            f"Fashion {rng.randrange(20)}" for _ in range(3)
        ]:
            for result in rng.choices(list(POINTS), k=rng.randint(1, 3)):
                games.append(played(len(games), name, None, result, opening=opening))

    def compute_recall(num_favourites):
        df = repertoires.recommend_openings(
            make_df(spark, "games", games), str(tmp_path), 3, num_favourites
        )
        return len(
            {(row.player, row.opening) for row in df.collect()} & held_out
        ) / len(held_out)

    assert (
        compute_recall(repertoires.NUM_FAVOURITES) > 0.9
        and compute_recall(num_favourites=0) < 0.1
    )


def test_clustering_separates_styles_by_rarest_of_thousands_of_families(
    spark, tmp_path
):
    games = []
    for n in range(120):
        common = [f"Common {(n * 800 + offset) % 3200}" for offset in range(800)]
        for opening in common + [f"Style {n // 20}"] * 200:
            games.append(played(len(games), f"{n // 20} {n}", opening=opening))
    rows = repertoires.cluster_repertoires(
        make_df(spark, "games", games), str(tmp_path)
    ).collect()
    assert len({(row.player[0], row.cluster_id) for row in rows}) == 6
    assert len({row.cluster_id for row in rows}) == 6


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (strength, strength.run_player_strength_fit),
        (repertoires, repertoires.run_repertoire_clusters),
        (outcomes, outcomes.run_white_win_regression),
        (outcomes, outcomes.run_outcome_forecast),
    ],
)
def test_fit_raises_when_not_converged(spark, folders, monkeypatch, module, job):
    monkeypatch.setattr(module, "MAX_PASSES", 1)
    with pytest.raises(NotConvergedError):
        job(spark, folders["sf0.01"])


def test_long_ambiguous_line_does_not_increase_lookup_depth_for_other_games(
    spark, monkeypatch
):
    def make_encoded_df(rows):
        moves = opening_book.encode_moves(F.col("movetext")).alias("moves")
        return make_df(spark, "movetext string, family string", rows).select(
            "family", moves
        )

    long, other = (" ".join(f"{letter}{n}" for n in range(100)) for letter in "ab")
    book = opening_book.OpeningBook.fit(
        make_encoded_df([(long, "A"), (long, "B"), *[(other, "C")] * 2])
    )
    depths = []
    original_positions = opening_book._positions
    monkeypatch.setattr(
        opening_book,
        "_positions",
        lambda *args: depths.append(args[2]) or original_positions(*args),
    )
    assert_same_rows(
        book.predict(make_encoded_df([(other, None)]).drop("family")), [("C",)]
    )
    assert depths == [12] and book.positions.agg(F.max("depth")).first()[0] == 100


@pytest.mark.usefixtures("too_many_to_broadcast")
def test_hot_key_unseen_in_training_is_salted(spark, tmp_path, monkeypatch):
    salted, join = set(), lookup.LookupJoin.join
    monkeypatch.setattr(
        lookup.LookupJoin,
        "join",
        lambda self, *args: salted.update(self.hot_keys) or join(self, *args),
    )
    games = [
        played(0),
        *(played(n, "bot", started_at=TRAIN_BEFORE) for n in range(1, 9)),
    ]
    imputation.impute_ratings(make_df(spark, "games", games), str(tmp_path))
    assert "bot" in salted


@pytest.mark.usefixtures("either_join")
def test_anomalous_accounts_are_flagged_with_expected_signal(spark):
    # Synthetic data: a club of normal players, plus one account for each anomaly type.
    rng = random.Random(5)
    members = [f"member{n}" for n in range(60)]
    games = []
    moves = []

    def add_game(white, black=None, result=None, started_at=None, fixed_pace=False):
        clocks, plies = [900, 900], []
        for ply in range(40):
            clocks[ply % 2] -= (
                7 if fixed_pace and ply % 2 == 0 else rng.choice([3, 4, 6, 12, 30])
            )
            plies.append(
                f"e4 {{ [%clk 0:{clocks[ply % 2] // 60:02}:{clocks[ply % 2] % 60:02}] }}"
            )
        moves.append((len(games), " ".join(plies)))
        started_at = started_at or at(
            days=rng.randrange(30), hours=rng.randrange(18, 22)
        )
        games.append(
            played(
                len(games),
                white,
                black or rng.choice(members),
                result or rng.choice(["1-0", "0-1"]),
                started_at,
            )
        )

    for n in range(900):
        add_game(rng.choice(members))
    for n in range(120):
        add_game("grinder", started_at=at(seconds=n))
    for n in range(24):
        add_game("owl", started_at=at(hours=n))
        add_game("prodigy", result="1-0")
        add_game("ticker", fixed_pace=True)
        add_game("boosted", "donor", "1-0")
        add_game("boosted", result="0-1")
    scored = accounts.score_accounts(
        make_df(spark, "games", games), make_df(spark, "game_moves", moves)
    )
    flagged = {
        row.player: row.main_signal for row in scored.filter("flagged").collect()
    }
    assert flagged.pop("donor") in ("results", "feeding")
    assert flagged == {
        "grinder": "volume",
        "owl": "sleepless",
        "prodigy": "results",
        "ticker": "metronome",
        "boosted": "feeding",
    }
    [bracket] = accounts.outcomes_without_flagged_accounts(
        make_df(spark, "games", games), scored
    ).collect()
    assert (bracket.total_games, bracket.clean_games) == (len(games), 900)


def test_ml_jobs_handle_edge_case_rows(spark, folders):
    data_dir = folders["awkward"]
    assert (
        accounts.run_unusual_accounts(spark, data_dir)
        .filter("anomaly_score IS NULL")
        .isEmpty()
    )
    assert repertoires.run_repertoire_clusters(
        spark, data_dir
    ).first().squared_distance == pytest.approx(0)
    assert not repertoires.run_opening_recommendations(spark, data_dir).isEmpty()
