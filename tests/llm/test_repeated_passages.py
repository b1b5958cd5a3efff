"""Tests for suffix arrays and repeated passage removal against brute-force references."""

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoresheet.llm import repeated_passages
from scoresheet.llm.repeated_passages import remove_repeated_passages
from scoresheet.llm.suffix_sort import build_lcp_array, build_suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, random_text, table
from tests.support import assert_same_rows


def brute_force_passages(docs, width):
    ranked_docs = [
        (math.inf if n is None else n, n, (text or "").encode()) for n, text in docs
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(ranked_docs, key=lambda doc: -doc[0]):
        min_rank_by_window.update(
            (data[i : i + width], rank) for i in range(len(data) - width + 1)
        )
    rows = []
    for rank, doc_id, data in ranked_docs:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if min_rank_by_window[data[i : i + width]] < rank:
                removal_mask[i : i + width] = b"x" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append((doc_id, len(data), spans, deduplicated))
    return rows


@given(
    text=st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"a" * 9]), min_size=1
    ),
    depth=st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    text = b"".join(text)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [(text[start:] + bytes(depth))[:depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        next((i for i in range(depth) if left[i] != right[i]), depth)
        for left, right in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("width", "hot_segments"), [(50, 4096), (50, 2), (17, 2), (100, 4096)]
)
def test_removal_matches_brute_force(spark, monkeypatch, width, hot_segments):
    monkeypatch.setattr(repeated_passages, "HOT_SEGMENTS", hot_segments)
    rng = random.Random(1)
    passage = random_text("passage", 60)
    original = random_text("original", 300)
    texts = [
        *(
            f"{random_text(n, rng.randrange(30))} {passage} {random_text(-n, 5)}"
            for n in range(60)
        ),
        *(replace_random_words(original, n, n % 12) for n in range(30)),
        *("".join(rng.choices("ab", k=400)) for _ in range(20)),
        *(f"{n}<{original[500:][: width + n]}>{n}" for n in (-1, 0, 1)),
        *(random_text(n, 40, vocabulary=3) for n in range(20)),
    ]
    docs = list(zip(rng.sample(range(-99, 10**12), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        table(spark, docs), width, block_bytes=15_000
    )
    assert_same_rows(deduplicated_df, brute_force_passages(docs, width))


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(0, 30)[:80]
    docs = [(1, text[:40]), (2, text[40:]), (3, text), (4, text), (5, text)]
    deduplicated_df = remove_repeated_passages(table(spark, docs, partitions=1))
    assert_same_rows(deduplicated_df, brute_force_passages(docs, 50))


def test_edge_case_rows(spark):
    long_text = random_text(0, 100_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[(100, long_text), (101, f"new {long_text[1000:]} end"), (102, "a" * 300_000)],
        *[
            (None, long_text[:90]),
            (None, random_text(1, 20)),
            (None, random_text(1, 20)),
        ],
        *[
            (200, random_text(2, 20)),
            (200, random_text(2, 20)),
            (201, random_text(3, 20) * 2),
        ],
    ]
    assert_same_rows(
        remove_repeated_passages(table(spark, docs)), brute_force_passages(docs, 50)
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(1, "short"), (2, random_text(0, 50))]]
)
def test_input_without_repeated_passages(spark, docs):
    assert_same_rows(
        remove_repeated_passages(table(spark, docs)), brute_force_passages(docs, 50)
    )


def test_job_matches_sql(spark, data_root, by_sql):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        repeated_passages.run_repeated_passages(spark, data_dir),
        by_sql("repeated_passages", data_dir),
    )
