"""Toxicity classification with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2009).

Categories are predicted in sequence. Each uses logistic regression on word presence, word density
and the probabilities of all earlier categories. Training uses out-of-fold probabilities, so that
later classifiers learn how reliable the earlier ones are on unseen text.

Spark samples the labelled documents and selects the predictive words for each category. The models
are then fitted on the sample's feature matrix, whose rows and columns are bounded by parameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from scoresheet.llm.tables import load_table, sanitize_text
from scoresheet.llm.words import NOT_ALPHANUMERIC, run_starts, split_words, text_slices
from scoresheet.operators.ranking import top_k_per_group
from scoresheet.sources.storage import materialize

# Keywords used to infer a toxic text's category when the labels do not include that category.
SEED_WORDS = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "obscene": ("asshole", "bastard", "bitch", "crap", "fuck", "shit"),
    "threat": ("hurt", "kill", "murder", "shoot", "strangle"),
}
CATEGORIES = (*SEED_WORDS, "toxic")
# Assumes that training on a toxic document costs three times as much as dropping a clean one.
THRESHOLD = 0.25

# Feature selection thresholds: the minimum factor by which a word multiplies a category's odds,
# and the minimum G statistic, which about one word in a thousand reaches by chance.
_MIN_ODDS_RATIO = 4
_MIN_EVIDENCE = 9.5
# Prior standard deviation for the intercept and the weights of earlier categories' probabilities.
_WEAK_PRIOR_SCALE = 10.0
# Log odds for a category with no positive examples.
_UNSEEN_LOG_ODDS = -40.0
# Text length, in words, at which the density feature equals 1.
_TYPICAL_WORD_COUNT = 250


def _words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lowercase alphanumeric words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
    )
    words, offsets = split_words(normalized, NOT_ALPHANUMERIC)
    return pa.ListArray.from_arrays(
        offsets, words.view(pa.large_string()).cast(pa.string())
    )


def _word_presence_indices(
    words: pa.ListArray, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated row and column indices of the ``vocabulary`` words in each row."""
    columns = pc.index_in(words.flatten(), pa.array(vocabulary, pa.string()))
    rows = words.value_parent_indices().filter(columns.is_valid()).to_numpy()
    flat_indices = np.sort(rows * len(vocabulary) + columns.drop_null().to_numpy())
    return np.divmod(flat_indices[run_starts(flat_indices)], max(len(vocabulary), 1))


def _build_features(
    presence: tuple[np.ndarray, np.ndarray],
    lengths: np.ndarray,
    earlier: Sequence[np.ndarray],
    words: int,
) -> SparseMatrix:
    """Build the feature matrix: word presence, word density, intercept and earlier probabilities.

    Some words are abusive in any context, while others only indicate abuse at high density.
    """
    dense = np.column_stack([np.ones(len(lengths)), *earlier])
    rows, columns = np.indices(dense.shape).reshape(2, -1)
    doc_idx, word_idx = presence
    return SparseMatrix(
        np.concatenate([doc_idx, doc_idx, rows]),
        np.concatenate([word_idx, words + word_idx, 2 * words + columns]),
        np.concatenate(
            [
                np.ones(len(doc_idx)),
                np.sqrt(_TYPICAL_WORD_COUNT / lengths[doc_idx]),
                dense.ravel(),
            ]
        ),
        (len(lengths), 2 * words + dense.shape[1]),
    )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain with one weight vector per category."""

    categories: tuple[str, ...]
    vocabulary: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = _words(texts)
        presence = _word_presence_indices(words, self.vocabulary)
        lengths = words.value_lengths().to_numpy()
        category_probs = []
        for weights in self.weights:
            features = _build_features(
                presence, lengths, category_probs, len(self.vocabulary)
            )
            category_probs.append(sigmoid(features.times(weights)) * (lengths > 0))
        return pa.StructArray.from_arrays(category_probs, self.categories)

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities, all 0 for a text with no words."""

        @F.arrow_udf(", ".join(f"`{name}` double" for name in self.categories))
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(map(self._predict, text_slices(texts)))

        return toxicity(sanitize_text(text))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    seed_words: Mapping[str, Sequence[str]],
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` texts as ``key``, ``length``, distinct ``words`` and ``flags``."""
    label_cols = [
        name for name in categories if name in labels.columns or name not in seed_words
    ]
    flag_cols = {name: f"flag_{index}" for index, name in enumerate(label_cols)}
    flag_aggs = [F.max(flag_col).alias(flag_col) for flag_col in flag_cols.values()]
    sampled_labels = (
        labels.select(
            "doc_id",
            *(F.col(n).cast("boolean").alias(flag_cols[n]) for n in label_cols),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(*flag_aggs)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), *flag_aggs)
        .groupBy("text")
        .agg(*flag_aggs)
    )

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(_words, text_slices(texts)))

    def build_flag(name: str) -> Column:
        if name in flag_cols:
            return F.col(flag_cols[name])
        return F.col(flag_cols[categories[-1]]) & F.arrays_overlap(
            "words", F.lit(list(seed_words[name]))
        )

    sample = texts.withColumn("words", tokenize("text")).select(
        F.xxhash64("text").alias("key"),
        F.size("words").alias("length"),
        F.array_distinct("words").alias("words"),
        F.array(*map(build_flag, categories)).alias("flags"),
    )
    return materialize(sample).filter(F.col("length") > 0)


def _select_predictive_words(
    sample: DataFrame,
    targets: np.ndarray,
    fold_ids: np.ndarray,
    num_folds: int,
    max_words: int,
) -> list:
    """Return the top words per category and held-out fold as ``(category, fold, word)`` rows.

    Fold ``num_folds`` is empty, so its words are selected from the full sample.
    """
    count_aggs = []
    for category, fold in np.ndindex(targets.shape[1], num_folds + 1):
        is_train = F.pmod("key", F.lit(num_folds)) != fold
        train_targets = targets[fold_ids != fold, category]
        count_aggs.append(
            F.struct(
                F.lit(category).alias("category"),
                F.lit(fold).alias("fold"),
                F.lit(
                    float((train_targets.sum() + 0.5) / (len(train_targets) + 1))
                ).alias("rate"),
                F.count_if(is_train).alias("texts"),
                F.count_if(is_train & F.col("flags")[category]).alias("flagged"),
            )
        )
    word_counts = sample.withColumn("word", F.explode("words")).groupBy("word")
    word_counts = word_counts.agg(F.array(*count_aggs).alias("counts")).select(
        "word", F.inline("counts")
    )
    texts = F.col("texts")
    flagged = F.col("flagged")
    base_rate = F.col("rate")
    g_statistic = 2 * sum(
        F.zeroifnull(observed * F.log(F.try_divide(observed, texts * expected_rate)))
        for observed, expected_rate in (
            (flagged, base_rate),
            (texts - flagged, 1 - base_rate),
        )
    )
    meets_odds_ratio = (
        flagged * (1 - base_rate) >= _MIN_ODDS_RATIO * (texts - flagged) * base_rate
    )
    candidates = word_counts.filter(
        (flagged > 0) & meets_odds_ratio & (g_statistic >= _MIN_EVIDENCE)
    )
    top_words = top_k_per_group(
        candidates, ["category", "fold"], [g_statistic.desc(), "word"], max_words
    )
    return top_words.select("category", "fold", "word").collect()


def _fit_category_classifier(
    features: SparseMatrix,
    targets: np.ndarray,
    train_mask: np.ndarray,
    word_mask: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on the rows in ``train_mask`` and the words in ``word_mask``.

    Each word's prior scale grows with its log-count ratio (Wang and Manning, 2012), so that many
    weakly predictive words cannot add up to a false positive on a long, harmless text.
    """
    if not (train_mask & targets).any():
        return np.where(
            np.arange(features.shape[1]) == 2 * len(word_mask), _UNSEEN_LOG_ODDS, 0
        )
    pos_counts, neg_counts = (
        features.transposed_times(train_mask & mask) for mask in (targets, ~targets)
    )
    base_rate = ((train_mask & targets).sum() + 0.5) / (train_mask.sum() + 1)
    log_ratios = (
        np.log1p(pos_counts / base_rate) - np.log1p(neg_counts / (1 - base_rate))
    )[: len(word_mask)]
    prior_scales = np.full(features.shape[1], _WEAK_PRIOR_SCALE)
    prior_scales[: 2 * len(word_mask)] = np.tile(log_ratios * word_mask, 2)
    return fit_logistic(features, targets, train_mask, prior_scales)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_rows: int = 20_000,
    max_words: int = 1_000,
    num_folds: int = 3,
) -> ClassifierChain:
    """Fit a classifier chain over ``categories``, the last of which is the overall label.

    ``labels`` has ``doc_id`` and a flag per category. If a category's column is missing, documents
    are positive for it when they are flagged overall and contain one of its ``seed_words``.
    Training uses at most ``max_rows`` labelled documents, sampled by id hash, and each model uses
    at most ``max_words`` words.

    Labels with a null id or flag and texts with no words are excluded. Texts are deduplicated, and
    conflicting labels resolve to positive. For duplicate ids, the text that sorts last is used.
    With no labels, the chain classifies nothing as toxic.
    """
    sample = _sample_training_data(docs, labels, categories, seed_words, max_rows)
    rows = sample.select("key", "flags").toArrow().sort_by("key")
    targets = np.array(rows["flags"].to_pylist(), bool).reshape(-1, len(categories))
    fold_ids = rows["key"].to_numpy() % num_folds
    selected_words = set(
        map(
            tuple,
            _select_predictive_words(sample, targets, fold_ids, num_folds, max_words),
        )
    )
    vocabulary = sorted({word for _, _, word in selected_words})

    in_vocab_words = F.array_intersect(
        "words", F.split(F.lit(" ".join(vocabulary)), " ")
    )
    rows = (
        sample.select("key", "length", in_vocab_words.alias("words"))
        .toArrow()
        .sort_by("key")
    )
    presence = _word_presence_indices(rows["words"].combine_chunks(), vocabulary)

    weights, category_probs = [], []
    for category in range(len(categories)):
        features = _build_features(
            presence, rows["length"].to_numpy(), category_probs, len(vocabulary)
        )
        out_of_fold_probs = np.zeros(len(rows))
        for fold in range(num_folds + 1):
            word_mask = np.array(
                [(category, fold, word) in selected_words for word in vocabulary], bool
            )
            fold_weights = _fit_category_classifier(
                features, targets[:, category], fold_ids != fold, word_mask
            )
            np.copyto(
                out_of_fold_probs,
                sigmoid(features.times(fold_weights)),
                where=fold_ids == fold,
            )
        weights.append(fold_weights)
        category_probs.append(out_of_fold_probs)
    return ClassifierChain(tuple(categories), tuple(vocabulary), tuple(weights))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``is_toxic`` and each ``<category>_probability`` for every document.

    A document is toxic if its last category's probability exceeds ``threshold``. Null texts and
    texts with no words are not toxic, and long texts are not truncated. Null ids and duplicate
    rows are scored normally. Empty input gives empty output. Other columns are ignored.
    """
    scored = docs.select("doc_id", chain.probabilities().alias("chain"))
    return scored.select(
        "doc_id",
        (F.col("chain")[chain.categories[-1]] > threshold).alias("is_toxic"),
        *(
            F.col("chain")[name].alias(f"{name}_probability")
            for name in chain.categories
        ),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the documents that ``score_toxicity`` marks as toxic, preserving all columns."""
    return docs.filter(chain.probabilities()[chain.categories[-1]] <= threshold)


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier chain on the labelled documents and score all documents."""
    docs = load_table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_chain(docs, load_table(spark, data_dir, "labels")))
