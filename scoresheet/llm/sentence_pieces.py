"""Encode and decode text with a SentencePiece BPE vocabulary.

Each word is split into characters. A priority queue holds every adjacent pair that forms a piece,
ordered by highest score and then leftmost position. The top pair is merged and the resulting
adjacent pairs are enqueued. The sentencepiece library handles model loading, normalisation and
decoding. It also encodes a sample of each Arrow batch as a cross-check, and the job fails if the
ids differ.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoresheet.llm.tables import load_table, tokenizer_path, sanitize_text
from scoresheet.llm.word_cache import (
    WordCache,
    framed,
    find_safe_byte_splits,
    once_per_worker,
)
from scoresheet.llm.words import bounded_slices, text_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
CACHE_BYTES = 16 << 20

_SPACE_MARKER = "▁"
_IDS_PER_BATCH = 1 << 19


def merge_symbols(word: str, scores: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to ``word`` and return its pieces, including any unmerged characters."""
    # The empty string is both the end-of-list sentinel and the tombstone for merged symbols.
    symbols = [*word, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    heap = [
        (-scores[pair], left, pair)
        for left in range(len(word) - 1)
        if (pair := word[left : left + 2]) in scores
    ]
    heapq.heapify(heap)
    while heap:
        _, left, piece = heapq.heappop(heap)
        right = next_index[left]
        if (
            not symbols[left]
            or not symbols[right]
            or symbols[left] + symbols[right] != piece
        ):
            continue
        symbols[left], symbols[right] = piece, ""
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if before >= 0 and (pair := symbols[before] + piece) in scores:
            heapq.heappush(heap, (-scores[pair], before, pair))
        if symbols[after] and (pair := piece + symbols[after]) in scores:
            heapq.heappush(heap, (-scores[pair], left, pair))
    return [symbol for symbol in symbols if symbol]


class Vocabulary:
    """A loaded SentencePiece model. Pieces are stored with plain spaces to match the input text."""

    def __init__(self, model_proto: bytes) -> None:
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        self._ids = {
            processor.id_to_piece(index).replace(_SPACE_MARKER, " "): index
            for index in range(processor.get_piece_size())
            if not any(check(index) for check in special_token_checks)
        }
        self._scores = {
            piece: processor.get_score(index) for piece, index in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        split_table = find_safe_byte_splits(piece.encode() for piece in self._ids)
        self._words = WordCache(
            split_table, partial(map, self._encode_word), CACHE_BYTES
        )

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(word, self._scores):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def encode(
        self, texts: pa.Array, add_bos: bool, add_eos: bool, check_every: int
    ) -> pa.Array:
        """Encode each text to token ids, validating a sample against the sentencepiece library."""
        normalised = (self.library.normalize(text.as_py()) for text in texts)
        utf8_texts = (text.replace(_SPACE_MARKER, " ").encode() for text in normalised)
        ids, offsets = self._words.encode(pa.array(utf8_texts, pa.large_binary()))
        for row in range(0, len(texts), check_every):
            expected = self.library.encode(texts[row].as_py())
            if ids[offsets[row] : offsets[row + 1]].tolist() != expected:
                raise ValueError(
                    "the sentencepiece library encodes a text differently; the model must be of "
                    "the BPE type, with byte fallback and without user-defined symbols"
                )
        bos_id = self.library.bos_id() if add_bos else None
        ids, offsets = framed(
            ids, offsets, bos_id, self.library.eos_id() if add_eos else None
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, rows: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        id_lists = (
            row.values.drop_null().to_numpy().tolist() if row.is_valid else []
            for row in rows
        )
        return pa.array(
            [self.library.decode(ids) if ids else "" for ids in id_lists], pa.string()
        )


def _broadcast_vocabulary(
    spark: SparkSession, model_file: str | None
) -> Callable[[], Vocabulary]:
    model_proto = Path(model_file or tokenizer_path(DEFAULT_MODEL)).read_bytes()
    return once_per_worker(spark, partial(Vocabulary, model_proto))


def encode(
    docs: DataFrame,
    model_file: str | None = None,
    add_bos: bool = False,
    add_eos: bool = True,
    check_every: int = 16,
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece encoding of ``text``, without subword sampling.

    The model is broadcast to the executors. It must have byte fallback and no user-defined
    symbols. In each batch, the first text and every ``check_every``-th after it are validated
    against the sentencepiece library. ``round_trip`` also adds the ``decoded`` column, avoiding
    the second Python worker per task that calling ``decode`` would need.

    Null texts are treated as empty and get only the BOS/EOS tokens. Long texts are not truncated.
    All rows are preserved, including duplicates, regardless of their other columns. An existing
    ``ids`` column is replaced. Empty input produces empty output.
    """
    get_vocab = _broadcast_vocabulary(docs.sparkSession, model_file)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            chunk for batch in batches for chunk in text_slices(batch, CACHE_BYTES // 4)
        ):
            ids = get_vocab().encode(texts, add_bos, add_eos, check_every)
            for row_slice in bounded_slices(
                ids.value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                batch_ids = ids[row_slice]
                decoded = (
                    get_vocab().decode(batch_ids)
                    if round_trip
                    else pa.nulls(len(batch_ids), "string")
                )
                yield pa.StructArray.from_arrays(
                    [batch_ids, decoded], ["ids", "decoded"]
                )

    result = encode_udf(sanitize_text())
    output_cols = ["ids", "decoded"] if round_trip else ["ids"]
    return docs.withColumns({name: result[name] for name in output_cols})


def decode(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Null ids are skipped and null lists are treated as empty. An out-of-vocabulary id fails the job.
    """
    get_vocab = _broadcast_vocabulary(df.sparkSession, model_file)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return get_vocab().decode(ids)

    return df.withColumn("decoded", decode_udf(F.col("ids")))


def run_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of the ids and of the decoded text."""
    return encode(load_table(spark, data_dir, "documents"), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
