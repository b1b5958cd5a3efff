"""Tests for license detection against a reference phrase search and on modified notices."""

import pyarrow as pa
import pyarrow.parquet as pq

from scoresheet.llm.license_templates import TEMPLATES
from scoresheet.llm.licenses import run_licenses, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, lowercase_words, random_text, table
from tests.support import assert_same_rows, read_rows

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
TEMPLATE_TEXTS = {template.name: template.text for template in TEMPLATES}


def expected_base_row(doc_id, text):
    words = lowercase_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def find_template_matches(spark, texts):
    rows = scan_licenses(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [{match.template: match for match in row.matches} for row in rows]


def test_base_columns_match_phrase_search(spark, data_root, tmp_path):
    texts = [row["text"] for row in read_rows(data_root / "sf0.01", "documents")] + [
        *EDGE_CASE_TEXTS,
        *["the MIT", "license", "émit license", "mit x license"],
        "mit_LICENSE mit-license(mit\nlicense",
        *["general general public license", "mit license " * 500, "apache license mit"],
        f"{random_text(0, 200_000)} GNU General Public License, version 3",
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = run_licenses(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in rows], [expected_base_row(*doc) for doc in enumerate(texts)]
    )
    for row in rows:
        assert {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0
    assert {"cc-by-nc-4.0", "gpl,gpl-3.0", "all-rights-reserved"} <= {
        row.labels for row in rows
    }


def test_finds_every_template_at_correct_offset(spark):
    texts = [
        f"{random_text(text, 30)} {text.upper()} {random_text(0, 9)}"
        for text in TEMPLATE_TEXTS.values()
    ]
    *individual_matches, combined_matches = find_template_matches(
        spark, [*texts, " ".join(texts)]
    )
    for name, matches in zip(TEMPLATE_TEXTS, individual_matches):
        assert (matches[name].start, matches[name].score) == (30, 1)
        assert sum(matched_name.endswith("-notice") for matched_name in matches) <= 1
    assert set(combined_matches) == set(TEMPLATE_TEXTS)


def test_fuzzy_match_allows_edits_but_requires_key_phrases(spark):
    grant = TEMPLATE_TEXTS["mit-grant"]
    reworded = grant.replace("this software", "the Foo Bar program").replace(
        " merge,", ""
    )
    matches = find_template_matches(
        spark,
        [
            "\n".join(f" * {word}" for word in reworded.split()),
            grant.replace("without restriction", "with restriction"),
            " ".join(sorted(grant.split())),
            "Permission is hereby granted, free of charge, without restriction",
        ],
    )
    assert 0.8 < matches[0]["mit-grant"].score < 1 and matches[1:] == [{}, {}, {}]


def test_null_ids_duplicate_rows_and_empty_input(spark):
    licenses_df = scan_licenses(
        table(spark, [(None, "CC0 1.0"), (1, None), *[(2, "MIT License")] * 2])
    )
    assert_same_rows(
        licenses_df.select("doc_id", "n_words", "matches.label"),
        [(None, 3, ["cc0-1.0"]), (1, 0, []), (2, 2, ["mit"]), (2, 2, ["mit"])],
    )
    assert scan_licenses(table(spark, [])).collect() == []
