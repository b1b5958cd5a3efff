"""Tests for addressable codes and token files: round trips and tokenizers library parity."""

import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoresheet.llm import addressable_codes, token_files
from scoresheet.llm.addressable_codes import AddressableCodes
from scoresheet.llm.tables import tokenizer_path
from scoresheet.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows, read_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\n\n",
        " ",
        "'",
        "'s",
        ".",
        ",",
        "the",
        "é",
        "7",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def description():
    return Path(tokenizer_path(token_files.DEFAULT_TOKENIZER)).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of(description):
    reference_tokenizer = Tokenizer.from_str(description)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def by_words(description):
    return token_files.load_tokenizer(description)


@given(
    size=st.sampled_from([0, 1, 63, 64, 511, 512, 513, 5000]),
    bits=st.integers(0, 32),
    seed=st.integers(0, 99),
)
def test_codes_round_trip_and_support_random_access(size, bits, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bits, size) >> rng.integers(0, bits + 1, size)
    codes = AddressableCodes(addressable_codes.encode(values))
    positions = rng.permutation(size)
    assert codes.to_numpy().tolist() == values.tolist()
    assert codes.take(positions).tolist() == values[positions].tolist()


def test_small_values_are_encoded_compactly():
    values = np.random.default_rng(0).zipf(1.6, 100_000).clip(0, 50_000)
    assert len(addressable_codes.optimal_chunk_widths(values)) > 2
    assert 8 * addressable_codes.encode(values).nbytes < 5.5 * len(values)


def test_rejects_corrupt_data_and_out_of_range_positions():
    encoded = addressable_codes.encode(np.arange(1000))
    with pytest.raises(ValueError, match="should have"):
        AddressableCodes(encoded[:-1])
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(encoded)
    with pytest.raises(IndexError):
        AddressableCodes(encoded).take([1000])


@settings(deadline=None, max_examples=500)
@given(text=st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2)).map("".join))
def test_word_splitting_preserves_token_ids(by_words, ids_of, text):
    assert by_words.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_unknown_tokenizer_falls_back_to_whole_text_encoding(description):
    overrides = {"normalizer": {"type": "Prepend", "prepend": "x"}}
    modified_json = json.dumps(json.loads(description) | overrides)
    ids, _ = token_files.load_tokenizer(modified_json).encode(pa.array(["two words"]))
    assert ids.tolist() == Tokenizer.from_str(modified_json).encode("two words").ids


def test_edge_case_rows_round_trip_in_order_and_support_random_access(
    spark, tmp_path, ids_of
):
    docs = [
        *((50 - 10 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *((2**40 + n, random_text(n, n)) for n in range(200)),
        *[
            (None, "no id"),
            (7, "same"),
            (7, "same"),
            (7, "tie"),
            (8, random_text(0, 200_000)),
        ],
    ]
    output_dir = tmp_path / "with space"
    (output_dir / "tokens").mkdir(parents=True)
    (output_dir / "tokens" / "from-0-lost.dac").write_bytes(
        b"left half-written by a failed attempt"
    )
    manifest_df = write_token_files(
        table(spark, docs), str(output_dir), 70_000, file_text_bytes=5000
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, docs), str(output_dir), end_id=0)

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        [(n, [*ids_of(t), 70_000]) for n, t in docs],
    )
    assert [row.doc_id for row in rows] == [
        *sorted(n for n, _ in docs if n is not None),
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) for row in rows])[:-1],
    ]

    stream = np.concatenate([row.ids for row in rows])
    entries = manifest_df.collect()
    assert len(entries) > 10
    for entry in entries:
        token_file = TokenFile.mapped(output_dir / "tokens" / entry.file)
        positions = np.random.default_rng(0).integers(entry.n_tokens, size=50)
        assert (
            token_file.tokens.take(positions).tolist()
            == stream[entry.start + positions].tolist()
        )
        assert (
            token_file.document(0).tolist()
            == stream[entry.start :][: token_file.bounds[1]].tolist()
        )


def test_empty_input(spark, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path), end_id=2).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_matches_tokenizers_library(spark, data_root, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_rows(data_root / "sf0.01", "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(
        token_files.run_token_files(spark, str(data_root / "sf0.01")), expected
    )
