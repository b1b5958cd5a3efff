"""Tests for the BPE tokenizer against the sentencepiece library."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from scoresheet.llm import sentence_pieces
from scoresheet.llm.sentence_pieces import DEFAULT_MODEL, decode, encode, merge_symbols
from scoresheet.llm.tables import tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows, read_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "▁", "\n", ".", "the", "ing", "é", "--", "aa"]
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return sentence_pieces.Vocabulary(Path(tokenizer_path(DEFAULT_MODEL)).read_bytes())


def test_merges_highest_scoring_pair_first_with_leftmost_tie_break():
    assert merge_symbols("abc", {"ab": -2, "bc": -1}) == ["a", "bc"]
    assert merge_symbols("aaaaa", {"aa": -1}) == ["aa", "aa", "a"]
    assert merge_symbols("abcd", {"bc": -1, "bcd": -2, "abc": -3, "ab": -4}) == [
        "a",
        "bcd",
    ]
    assert merge_symbols("", {"ab": -1}) == []


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_token_ids_match_sentencepiece(library, vocabulary, texts):
    ids = vocabulary.encode(
        pa.array(texts), add_bos=True, add_eos=False, check_every=10**9
    )
    assert ids.to_pylist() == library.encode(texts, add_bos=True)


def test_full_cache_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CACHE_BYTES", 90)
    vocabulary = sentence_pieces.Vocabulary(
        Path(tokenizer_path(DEFAULT_MODEL)).read_bytes()
    )
    for text in ("some words here", "other words there", "some other words"):
        [ids] = vocabulary.encode(pa.array([text]), False, False, 1).to_pylist()
        assert ids == library.encode(text)


def test_raises_on_mismatch_with_sentencepiece(monkeypatch):
    monkeypatch.setattr(
        sentence_pieces, "merge_symbols", lambda word, scores: list(word)
    )
    broken_vocabulary = sentence_pieces.Vocabulary(
        Path(tokenizer_path(DEFAULT_MODEL)).read_bytes()
    )
    with pytest.raises(ValueError, match="encodes a text differently"):
        broken_vocabulary.encode(pa.array(["the text"]), False, True, 16)


def test_edge_case_rows(spark, library):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (4, "one"),
        (99, random_text(0, 400_000)),
    ]
    docs_df = table(spark, docs).withColumnsRenamed({"id": "ids", "key": "decoded"})
    expected = [
        (doc_id, ids := library.encode(text or "", add_eos=True), library.decode(ids))
        for doc_id, text in docs
    ]
    for round_trip_df in (decode(encode(docs_df)), encode(docs_df, round_trip=True)):
        assert_same_rows(round_trip_df.select("doc_id", "ids", "decoded"), expected)


def test_round_trip_encodes_each_text_once(spark, data_root, plan_of):
    digests_df = sentence_pieces.run_sentence_pieces(spark, str(data_root / "sf0.001"))
    assert plan_of(digests_df).count("pieces(") == 1


def test_decode_handles_null_empty_and_special_ids(spark, library):
    id_lists = [None, [], [None], [272, None, 2], [0, 1, 229, 2, 153]]
    decoded_df = decode(
        table(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
    )
    expected = ["", "", "", "the", library.decode(id_lists[-1])]
    assert_same_rows(decoded_df.select("doc_id", "decoded"), enumerate(expected))


def test_empty_input(spark):
    assert decode(encode(table(spark, []))).collect() == []


def test_job_matches_sentencepiece(spark, data_root, library):
    expected = []
    for row in read_rows(data_root / "sf0.01", "documents"):
        ids = library.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    digests_df = sentence_pieces.run_sentence_pieces(spark, str(data_root / "sf0.01"))
    assert_same_rows(digests_df, expected)
