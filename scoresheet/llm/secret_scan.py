"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: assigned values, long tokens and private keys. Most are
hashes, ids, names or placeholders. A random forest trained on labelled findings classifies each
one by its length, character class transitions, dictionary word coverage, document path and
surrounding words.

The forest is trained with MLlib and compiled to a single SQL expression, so a scan is one pass
of built-in functions and never shuffles the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoresheet.llm import secret_words as words
from scoresheet.llm.secret_examples import generate_example_findings
from scoresheet.llm.tables import (
    stashed_column_name,
    restore_columns,
    load_table,
    stash_columns,
    sanitize_text,
)
from scoresheet.operators.projection import with_columns_no_pushdown
from scoresheet.sources.storage import materialize, materialize_with_metrics

MASK = "[SECRET]"
CONTEXT_CHARS = 48

_TOKEN = r"[\w+/-]"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]++|-(?!----)){0,16}+"
    r"-----END [A-Z ]{0,30}PRIVATE KEY-----"
)
_URL_PASSWORD = r"""(?<=:)[^\s"'/:@]{6,}+(?=@[\w-]+[.:/])"""
_ASSIGNED_VALUE = r"""(?<=[=:] ?["']?)(?![/=:])[^\s"',;&]{8,}+"""
_LONG_TOKEN = (
    rf"(?={_TOKEN}{{16}})(?=[A-Za-z_+/-]*+\d|[A-Z]*+[a-z]++[A-Z]|{words.PROVIDER_KEY_PATTERN})"
    rf"""{_TOKEN}++(?:\.{_TOKEN}{{8,}}+){{0,4}}(?:==?+(?![\w"']))?"""
)
CANDIDATE = (
    rf"(?<!{_TOKEN})(?:{_PRIVATE_KEY}|{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)


def _regex_alternation(options: Sequence[str]) -> str:
    return f"(?:{'|'.join(sorted(options, key=len, reverse=True))})"


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Return the feature columns for a non-empty candidate, keyed by feature name."""
    length, lower = F.length(value), F.lower(value)
    before = F.right(before, F.lit(CONTEXT_CHARS))
    after = F.left(after, F.lit(CONTEXT_CHARS))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def contains_keyword(
        text: Column, keywords: Sequence[str], suffix: str = ""
    ) -> Column:
        normalised = F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        return normalised.rlike(
            rf"(?<![a-z]){_regex_alternation(keywords)}s?(?![a-z]){suffix}"
        )

    char_class_runs = F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    within_one_word = r"[^a-z]*+[a-z]*+[^a-z]*+$"
    feature_cols = {
        "length": length,
        "class_transitions": (char_class_runs - 1) / length,
        "same_transitions": match_ratio(value, r"(?s)(.)(?=\1)"),
        "digits": match_ratio(value, "[0-9]"),
        "hex_digits": match_ratio(lower, "[0-9a-f]"),
        "symbols": match_ratio(value, r"[^\p{L}0-9]"),
        "dictionary_coverage": match_ratio(lower, _regex_alternation(words.DICTIONARY)),
        "issued": value.rlike(f"^(?:{words.PROVIDER_KEY_PATTERN}|-----BEGIN)"),
        "variable": value.rlike(r"^(?:\$[{(]|\$[A-Z_]+$|\{\{|<|%\(|\[[A-Z]+\])"),
        "sample_path": contains_keyword(path, words.SAMPLE_PATHS),
        "settings_path": contains_keyword(path, words.SETTINGS_PATHS),
        "assigned": before.rlike(r"""[=:] ?["']?$"""),
        "in_url": before.rlike(r"://[^\s/:@]+:$") & after.startswith("@"),
        "secret_name": contains_keyword(before, words.SECRET_NAMES, within_one_word),
        "harmless_name": contains_keyword(
            before, words.HARMLESS_NAMES, within_one_word
        ),
        "sample_nearby": contains_keyword(
            F.concat_ws(" ", before, after), words.PLACEHOLDER_WORDS, r"(?!\.[a-z])"
        ),
    }
    return {
        name: F.coalesce(c.cast("double"), F.lit(0.0))
        for name, c in feature_cols.items()
    }


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree of an MLlib debug string to a SQL expression over ``f``."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return str(round(float(line.removeprefix("Predict: "))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"if(f.{feature_names[int(feature_index)]} <= {threshold}D, {left}, {right})"


@dataclass(frozen=True)
class Forest:
    """A SQL expression for the fraction of trees that classify feature struct ``f`` as a secret."""

    sql: str

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_rows: int = 50_000,
        num_trees: int = 25,
        max_depth: int = 9,
    ) -> Forest:
        """Train on rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        Uses at most ``max_rows`` distinct findings, sampled by hash. Rows without a value or a
        label are dropped, and null context is treated as empty. With no training data, every
        candidate is classified as a secret.
        """
        input_cols = [F.col(name) for name in ("value", "before", "after", "path")]
        feature_cols = features(*input_cols)
        train_df = (
            findings.select(
                *input_cols, F.col("is_secret").cast("double").alias("label")
            )
            .filter((F.length("value") > 0) & F.col("label").isNotNull())
            .distinct()
            .orderBy(F.xxhash64(*input_cols), "label")
            .limit(max_rows)
        )
        train_df, metrics = materialize_with_metrics(
            train_df.select(
                "label", *(c.alias(name) for name, c in feature_cols.items())
            ),
            findings=F.count("label"),
        )
        if not metrics["findings"]:
            return cls("1D")
        train_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=0
        ).fit(train_df)
        tree_exprs = [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(feature_cols))
            for tree in model.trees
        ]
        return cls(f"({' + '.join(tree_exprs)}) / {num_trees}")


def _score_candidates(docs: DataFrame, forest: Forest, path: str | None) -> DataFrame:
    """Stash the input columns and add candidate ``values``, ``scores`` and surrounding ``gaps``."""
    df = stash_columns(
        docs, text=sanitize_text(), path=F.col(path) if path else F.lit("")
    )
    df = with_columns_no_pushdown(
        df, values=F.regexp_extract_all("text", F.lit(CANDIDATE), 0)
    )
    df = with_columns_no_pushdown(
        df, gaps=F.when(F.size("values") > 0, F.split("text", CANDIDATE))
    )

    def build_feature_struct(value: Column, index: Column) -> Column:
        before = F.concat_ws("", F.get("values", index - 1), F.get("gaps", index))
        feature_cols = features(value, before, F.get("gaps", index + 1), F.col("path"))
        return F.struct(*(column.alias(name) for name, column in feature_cols.items()))

    df = with_columns_no_pushdown(
        df, features=F.transform("values", build_feature_struct)
    )
    return with_columns_no_pushdown(
        df, scores=F.expr(f"transform(features, f -> {forest.sql})")
    )


def find_secrets(
    docs: DataFrame, forest: Forest, path: str | None = "source", threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate with its prediction; ``path`` names the file path column.

    Output columns are ``doc_id``; ``start`` (zero-based) and ``length``, in characters; ``score``;
    ``is_secret``, true when the score exceeds ``threshold``; and ``value_sha256``, which allows
    comparing values without exposing them.

    Null or empty texts have no candidates, and long texts are not truncated. Null paths are
    treated as empty and null ids are preserved. Duplicate rows each produce their own candidates.
    Empty input produces empty output. Other columns are ignored.
    """
    scored = _score_candidates(docs, forest, path).filter(F.size("values") > 0)
    scored = scored.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "gaps": F.transform(
                F.slice("gaps", 1, F.size("values")), lambda gap: F.length(gap)
            ),
        }
    )
    doc_id = F.col(stashed_column_name(docs, "doc_id"))
    candidates = scored.select(
        doc_id.alias("doc_id"),
        "row",
        F.posexplode(F.arrays_zip("gaps", "values", "scores")),
    ).select(
        "doc_id",
        "row",
        "pos",
        F.col("col.gaps").alias("gap"),
        F.length("col.values").cast("long").alias("length"),
        F.col("col.scores").alias("score"),
        F.sha2("col.values", 256).alias("value_sha256"),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row").orderBy("pos")
    )
    # Generated row ids are non-deterministic until materialized.
    return materialize(candidates).select(
        "doc_id",
        (end - F.col("length")).alias("start"),
        "length",
        "score",
        (F.col("score") > threshold).alias("is_secret"),
        "value_sha256",
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str | None = "source", threshold: float = 0.5
) -> DataFrame:
    """Replace each secret detected by ``find_secrets`` with ``MASK``, keeping all rows and columns.

    Texts without secrets, including nulls, are left unchanged.
    """
    masked = F.zip_with(
        "values",
        "scores",
        lambda value, score: F.when(score > threshold, MASK).otherwise(value),
    )
    segments = F.zip_with(
        "gaps", masked, lambda gap, value: F.concat_ws("", gap, value)
    )
    redacted = F.when(F.array_max("scores") > threshold, F.array_join(segments, ""))
    text_col = stashed_column_name(docs, "text")
    df = _score_candidates(docs, forest, path).withColumn(
        text_col, F.coalesce(redacted, text_col)
    )
    return restore_columns(df, docs)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the example findings and scan the documents table for secrets."""
    forest = Forest.fit(generate_example_findings(spark))
    return find_secrets(load_table(spark, data_dir, "documents"), forest)
