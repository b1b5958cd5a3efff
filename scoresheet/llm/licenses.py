"""Detect license notices with a positional index of rare words.

The first pass weights each template word by its inverse document frequency (IDF). Each template's
highest-weighted words are indexed with their positions. In the second pass, indexed words in a
document vote for the template's start position. At each position with enough weighted votes, the
template is aligned with the text. It matches if its key phrases appear word for word and the
aligned words cover enough of its total weight.

Only the word counts are shuffled, and the index is no larger than the templates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scoresheet.llm.license_templates import MENTIONS, TEMPLATES, Template
from scoresheet.llm.tables import load_table, sanitize_text
from scoresheet.llm.words import (
    NOT_ALPHANUMERIC,
    ragged_indices,
    run_starts,
    split_words,
    text_slices,
)

_RESULT_SCHEMA = (
    "n_words bigint, matches array<struct<"
    "template: string, label: string, start: bigint, end: bigint, score: double>>"
)
# Allow one inserted or deleted word per this many template words.
_WORDS_PER_DRIFT = 4
# Fraction of a template's weight that must vote for a candidate start. It is indexed in addition
# to the weight that a match is allowed to miss.
_MIN_MATCH_FRACTION = 0.4
_ROUNDING_TOLERANCE = 1e-6
_OOV_WORD_ID = -1


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of ``vocabulary`` word ids and each text's offsets into it."""
    words, offsets = split_words(texts, NOT_ALPHANUMERIC)
    return pc.index_in(words, vocabulary).fill_null(_OOV_WORD_ID).to_numpy(), offsets


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, with its total document count in the last row."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for texts in (chunk for batch in batches for chunk in text_slices(batch["text"])):
        word_ids, offsets = _encode_words(texts, vocabulary)
        hits = np.flatnonzero(word_ids != _OOV_WORD_ID)
        pair_keys = np.sort(
            np.searchsorted(offsets, hits, "right") * len(counts) + word_ids[hits]
        )
        counts += np.bincount(
            pair_keys[run_starts(pair_keys)] % len(counts), minlength=len(counts)
        )
        counts[-1] += len(texts)
    yield pa.record_batch({"word": np.arange(len(counts)), "documents": counts})


def _compute_idf_weights(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the inverse document frequency of each ``vocabulary`` word over ``docs``."""
    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        partial(_count_document_frequencies, vocabulary=vocabulary),
        "word bigint, documents bigint",
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, n_docs in partial_counts_df.groupBy("word").sum("documents").collect():
        counts[word_id] = n_docs
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))


class _IndexedTemplate:
    """A template encoded as word ids, with positional postings for its rarest words."""

    def __init__(
        self,
        template: Template,
        vocabulary: pa.Array,
        weights: np.ndarray,
        min_score: float,
    ) -> None:
        texts = pa.array([template.text, *template.key_phrases])
        word_ids, offsets = _encode_words(texts, vocabulary)
        self.name = template.name
        self.label = template.label
        self._min_score = min_score
        self._words, *self._phrases = (
            part.tolist() for part in np.split(word_ids, offsets[1:-1])
        )
        self._weights = weights[self._words] / weights[self._words].sum()
        self._drift = len(self._words) // _WORDS_PER_DRIFT
        idf_order = np.argsort(-self._weights, kind="stable")
        cutoff = np.searchsorted(
            np.cumsum(self._weights[idf_order]), 1 - min_score + _MIN_MATCH_FRACTION
        )
        self._offsets = idf_order[: cutoff + 1]
        self.indexed_words = np.array(self._words)[self._offsets]
        self._needed = (
            self._weights[self._offsets].sum() - (1 - min_score) - _ROUNDING_TOLERANCE
        )

    def starts(self, word_ids: np.ndarray, positions: np.ndarray) -> list[int]:
        """Return starts with enough votes, given sorted ``word_ids`` and their ``positions``."""
        left, right = (
            np.searchsorted(word_ids, self.indexed_words, s) for s in ("left", "right")
        )
        postings, hits = ragged_indices(right - left)
        offsets = self._offsets[postings]
        starts = positions[left[postings] + hits] - offsets
        order = np.argsort(starts)
        starts = starts[order]
        cum_votes = np.append(0, np.cumsum(self._weights[offsets[order]]))
        votes = (
            cum_votes[np.searchsorted(starts, starts + self._drift, "right")]
            - cum_votes[:-1]
        )
        return starts[run_starts(starts) & (votes >= self._needed)].tolist()

    def verify(self, word_ids: np.ndarray, start: int, min_start: int) -> dict | None:
        """Return the match near ``start``, if any, ignoring document words before ``min_start``."""
        window_start = max(start - self._drift, min_start)
        window = word_ids[
            window_start : max(start + len(self._words) + self._drift, 0)
        ].tolist()
        for phrase in self._phrases:
            if not any(
                window[i : i + len(phrase)] == phrase for i in range(len(window))
            ):
                return None
        *runs, _ = SequenceMatcher(
            None, self._words, window, autojunk=False
        ).get_matching_blocks()
        score = round(
            float(sum(self._weights[run.a : run.a + run.size].sum() for run in runs)), 9
        )
        if not runs or score < self._min_score:
            return None
        span = {
            "start": window_start + runs[0].b,
            "end": window_start + runs[-1].b + runs[-1].size,
        }
        return {"template": self.name, "label": self.label, **span, "score": score}


def _scan(
    texts: pa.Array, vocabulary: pa.Array, index: Sequence[_IndexedTemplate]
) -> list[dict]:
    word_ids, offsets = _encode_words(texts, vocabulary)
    is_indexed = np.zeros(len(vocabulary) + 1, bool)
    for template in index:
        is_indexed[template.indexed_words] = True
    hits = np.flatnonzero(is_indexed[word_ids])
    hits = hits[np.argsort(word_ids[hits], kind="stable")]
    # Offset documents by a large stride so that votes never cross document boundaries.
    doc_indices = np.searchsorted(offsets, hits, "right") - 1
    stride = 1 << 33
    hit_word_ids = word_ids[hits]
    positions = doc_indices * stride + stride // 2 + hits - offsets[doc_indices]

    results = [{"n_words": count, "matches": []} for count in np.diff(offsets).tolist()]
    for template in index:
        last_match_end = {}
        for position in template.starts(hit_word_ids, positions):
            doc, start = divmod(position, stride)
            doc_words = word_ids[offsets[doc] : offsets[doc + 1]]
            if match := template.verify(
                doc_words, start - stride // 2, last_match_end.get(doc, 0)
            ):
                last_match_end[doc] = match["end"]
                results[doc]["matches"].append(match)
    return results


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.8
) -> DataFrame:
    """Find all matches of ``templates`` in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns
    one row per input row with ``doc_id``, ``n_words`` and ``matches``. Each match has a
    ``template`` and ``label``; zero-based ``start`` and ``end`` word offsets; and a ``score``
    between ``min_score`` and 1, the fraction of the template's weight that matched. Matches of the
    same template do not overlap.

    Null or empty text has no words and no matches, and long texts are not truncated. Null ids and
    duplicate rows are scanned and counted normally. Empty input yields empty output. Other columns
    are ignored.
    """
    template_texts = pa.array([template.text for template in templates], pa.string())
    vocabulary = split_words(template_texts, NOT_ALPHANUMERIC)[0].unique()
    weights = _compute_idf_weights(docs, vocabulary)
    index = [
        _IndexedTemplate(template, vocabulary, weights, min_score)
        for template in templates
    ]
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            pa.array(_scan(chunk, vocabulary, index), result_type)
            for chunk in text_slices(texts)
        )

    return docs.select("doc_id", find_notices(sanitize_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def run_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses. The baseline columns cover name-only mentions."""
    scanned_df = scan_licenses(load_table(spark, data_dir, "documents"))
    matches = F.col("matches")
    mention_names = [template.name for template in MENTIONS]
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(mention_names)
    )

    def format_labels(matches_col: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches_col["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.zeroifnull(F.array_max(matches["score"])).alias("score"),
    )
