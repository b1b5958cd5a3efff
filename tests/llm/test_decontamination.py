"""Tests for benchmark decontamination against a brute-force containment search."""

import random
import re

import pytest

from scoresheet.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    run_benchmark_leaks,
)
from scoresheet.operators import lookup
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, random_text, table
from tests.support import assert_same_rows, read_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_overlaps(docs, items):
    items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in docs)
        for item_id, item_shingles in items
        if 100 * len(item_shingles & doc_shingles) >= 75 * len(item_shingles)
    ]


def pairs(leaks_df):
    return leaks_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "containment"
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_finds_exact_truncated_edited_and_split_items_across_sizes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng, docs = random.Random(0), []
    items = [
        (size, random_text(f"item{size}", size))
        for size in (5, 6, 8, 12, 20, 36, 68, 404)
    ]
    for size, text in items:
        words = text.split()
        min_words = -(-3 * (size - 4) // 4) + 4
        split_item = [*words[size // 2 :], random_text(size, 500), *words[: size // 2]]
        for variant in (
            words,
            words[:min_words],
            words[: min_words - 1],
            [replace_random_words(text, 0, 1)],
            split_item,
        ):
            for length in (0, 40, 3000):
                padding = [random_text(rng.random(), length) for _ in range(2)]
                docs.append((len(docs), " ".join([padding[0], *variant, padding[1]])))
    expected = brute_force_overlaps(docs, items)
    assert (
        50 < len(expected) < 90
        and min(containment for *_, containment in expected) == 0.75
    )
    leaks_df = find_leaks(table(spark, docs), table(spark, items, "benchmark"))
    assert_same_rows(pairs(leaks_df), expected)


def test_edge_case_rows(spark):
    item = random_text("item", 20)
    long_text = random_text(0, 200_000)
    items = [
        (1, None),
        (2, ""),
        (3, "One!"),
        (9, item),
        (8, item),
        (None, "a b c d e f"),
    ]
    clean_docs = [
        (n, text) for n, text in enumerate(EDGE_CASE_TEXTS) if n not in (4, 5)
    ]
    clean_docs += [(None, "one two"), (20, long_text), (30, "same id as a leak")]
    contaminated_docs = [
        *[
            (21, f"{long_text} {item}"),
            (None, item),
            (30, item),
            (30, item),
            (4, "ONE"),
        ],
        *[(31, item.upper().replace(" ", ",\n")), (32, "x a b c d e f")],
    ]
    docs_df = table(spark, clean_docs + contaminated_docs)
    benchmark_df = table(spark, items, "benchmark")
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert_same_rows(
        leaks_df.select("doc_id", "contaminated", "leaks.item_id", "leaks.copies"),
        [
            *((n, False, [], []) for n, _ in clean_docs),
            *((n, True, [8], [2]) for n in (21, None, 30, 30, 31)),
            *[(4, True, [3], [1]), (32, True, [None], [1])],
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_docs)


def test_empty_input(spark):
    rows = [(1, random_text(0, 9))]
    leaks_df = find_leaks(table(spark, rows), table(spark, [], "benchmark"))
    assert_same_rows(leaks_df, [(1, False, [])])
    assert find_leaks(table(spark, []), table(spark, rows, "benchmark")).isEmpty()


def test_job_matches_brute_force_without_python_udfs(spark, data_root, plan_of):
    data_dir = data_root / "sf0.01"
    docs = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    overlaps = brute_force_overlaps(
        docs, [tuple(row.values()) for row in read_rows(data_dir, "benchmark")]
    )
    contaminated_ids = {doc_id for doc_id, *_ in overlaps}
    leaks_df = run_benchmark_leaks(spark, str(data_dir))
    assert contaminated_ids and not re.search(
        "Python|Arrow|Pandas|hashpartitioning", plan_of(leaks_df)
    )
    assert_same_rows(
        leaks_df.select("doc_id", "contaminated"),
        [(n, n in contaminated_ids) for n, _ in docs],
    )
