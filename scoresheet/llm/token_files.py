"""Read and write binary token files that give training loops random access to any token.

An output folder contains ``tokens/*.dac`` and a Parquet table ``manifest``, which lists each file
with its global token offset. Every task attempt writes uniquely named files and readers use only
those in the manifest, so losing an executor cannot corrupt the output.

Each file is an array of little-endian 64-bit words: a magic number, the document count, the
document ids, their token offsets, and the tokens encoded with ``addressable_codes``.
"""

from __future__ import annotations

import json
import re
import uuid
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoresheet.llm.addressable_codes import WORD, AddressableCodes, encode
from scoresheet.llm.tables import (
    select_id_and_text,
    load_table,
    restore_null_ids,
    tokenizer_path,
)
from scoresheet.llm.word_cache import (
    WordCache,
    framed,
    find_safe_byte_splits,
    once_per_worker,
)
from scoresheet.llm.words import bounded_slices, from_bytes, rebatch
from scoresheet.operators.ordering import RowOrder, with_running_total
from scoresheet.sources.storage import (
    find_files,
    job_folder,
    materialize,
    qualify_path,
    write_table,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
FILE_TEXT_BYTES = 8 << 20
CACHE_BYTES = 32 << 20

_MAGIC_NUMBER = int.from_bytes(b"TOKDAC01", "little")
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_FILES_PER_TASK = 4
_TOKENS_PER_BATCH = 1 << 20

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_REMAPPED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _REMAPPED_BYTES.index(byte) if byte in _REMAPPED_BYTES else byte)
    for byte in range(256)
)
# Matches Latin letters with an optional leading space, which the byte-level regex never splits.
_is_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch


class TokenFile:
    """A parsed token file: ``doc_ids``, their token offsets (``bounds``) and the ``tokens``."""

    def __init__(self, words: np.ndarray) -> None:
        if len(words) < 2 or words[0] != _MAGIC_NUMBER:
            raise ValueError("not a token file")
        num_docs = int(words[1])
        self.doc_ids = words[2 : 2 + num_docs].view("<i8")
        self.bounds = words[2 + num_docs : 3 + 2 * num_docs].view("<i8")
        self.tokens = AddressableCodes(words[3 + 2 * num_docs :])

    @classmethod
    def mapped(cls, path: str | Path) -> TokenFile:
        """Memory-map a local file so that pages are read only on access."""
        return cls(np.memmap(path, WORD, "r"))

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in this file."""
        return self.tokens.take(np.arange(self.bounds[index], self.bounds[index + 1]))


def _is_plain_byte_level(description: dict) -> bool:
    """Return whether a tokenizer applies only byte-level regex splitting and BPE merges."""
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or description["normalizer"])
        and not any(model.get(option) for option in unsupported)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _is_word(token["content"])
            for token in description["added_tokens"]
        )
    )


def _build_split_table(description: dict) -> np.ndarray:
    """Build a table of byte pairs where splitting preserves a plain byte-level tokenizer's ids.

    The pre-tokenizer regex starts a new match at a space and at punctuation after a letter. The
    exception is a run of whitespace, where two bytes can only merge if they are adjacent in some
    token.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[:, ord(" ")] = True
    split_table[np.ix_(list(ascii_letters.encode()), list(b".,;:!?\n"))] = True
    char_to_byte = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}
    vocab = description["model"]["vocab"]
    pieces = [
        piece.translate(char_to_byte).encode("latin-1", "ignore") for piece in vocab
    ]
    pieces += [token["content"].encode() for token in description["added_tokens"]]
    return split_table & find_safe_byte_splits(pieces)


def load_tokenizer(description: str) -> WordCache:
    """Build a text encoder from a ``tokenizers`` JSON config, without truncation or padding."""
    tokenizer = Tokenizer.from_str(description)
    config = json.loads(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_bpe = tokenizer.model.tokenize

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str) -> list[int]:
        if not _is_word(word):
            return encode_text(word)
        byte_level_word, _ = charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)
        return [token.id for token in apply_bpe(byte_level_word)]

    if _is_plain_byte_level(config):
        return WordCache(
            _build_split_table(config), partial(map, encode_word), CACHE_BYTES
        )
    return WordCache(np.zeros((256, 256), bool), partial(map, encode_text), room=0)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Callable[[], WordCache],
    end_id: int,
    file_text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(f"{folder}/tokens")
    fs.create_dir(path)
    for batch in rebatch(batches, file_text_bytes):
        ids, offsets = framed(*tokenizer().encode(batch["text"]), None, end_id)
        doc_ids = batch["doc_id"].to_numpy()
        name = f"from-{doc_ids[0]}-{uuid.uuid4().hex}.dac"
        with fs.open_output_stream(f"{path}/{name}") as stream:
            for section in (
                np.array([_MAGIC_NUMBER, len(doc_ids)]),
                doc_ids,
                offsets,
                encode(ids),
            ):
                stream.write(section.astype(WORD))
        yield pa.record_batch(
            {"file": [name], "n_documents": [len(batch)], "n_tokens": [len(ids)]}
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_json: str | None = None,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``tokenizer_json`` is the path of a ``tokenizers`` config file, which is broadcast to the
    executors; no special tokens are added. Executors access ``folder`` through ``pyarrow.fs``.
    Raises ``FileExistsError`` if it already contains a manifest. Returns the manifest: ``file``,
    ``n_documents``, ``n_tokens`` and ``start``.

    Null or empty texts produce only ``end_id``, and long texts are never truncated or split across
    files. Null ids sort last. Rows with duplicate ids are all written, ordered by text hash. Empty
    input produces an empty manifest. Other columns are ignored.
    """
    if find_files(docs.sparkSession, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    config_json = Path(tokenizer_json or tokenizer_path(DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )
    write_partition = partial(
        _write_files,
        folder=qualify_path(docs.sparkSession, folder),
        tokenizer=once_per_worker(
            docs.sparkSession, partial(load_tokenizer, config_json)
        ),
        end_id=end_id,
        file_text_bytes=file_text_bytes,
    )
    files = (
        select_id_and_text(docs)
        .orderBy("doc_id", F.xxhash64("text"))
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    files = materialize(files.withColumn("place", F.monotonically_increasing_id()))
    files = with_running_total(
        files, RowOrder.by_position("place"), "end", F.col("n_tokens")
    )
    manifest = files.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "place", "end"
    )
    return write_table(manifest, f"{folder}/manifest", replace=False)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(f"{folder}/tokens")
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_stream(f"{path}/{entry['file']}") as stream:
            token_file = TokenFile(np.frombuffer(stream.read(), WORD))
        tokens = token_file.tokens.to_numpy()
        for row_slice in bounded_slices(np.diff(token_file.bounds), _TOKENS_PER_BATCH):
            offsets = token_file.bounds[row_slice.start : row_slice.stop + 1]
            batch_tokens = tokens[offsets[0] : offsets[-1]]
            batch_offsets = offsets - offsets[0]
            if as_bytes:
                ids = from_bytes(
                    batch_tokens, batch_offsets * batch_tokens.itemsize
                ).cast(pa.binary())
            else:
                ids = pa.ListArray.from_arrays(
                    batch_offsets, batch_tokens.astype(np.int32)
                )
            yield pa.record_batch(
                [
                    token_file.doc_ids[row_slice],
                    entry["start"] + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in ``folder``.

    ``start`` is the document's global token offset. ``ids`` is an array, or a binary value of
    little-endian unsigned 32-bit integers when ``as_bytes`` is set.
    """
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    # Set the partition count explicitly, since the manifest is tiny relative to the files it lists.
    manifest = manifest.repartition(manifest.count() // _FILES_PER_TASK + 1)
    ids_type = "binary" if as_bytes else "array<int>"
    df = manifest.mapInArrow(
        partial(_read_files, folder=qualify_path(spark, folder), as_bytes=as_bytes),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )
    return restore_null_ids(df)


def run_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset and checksum."""
    folder = job_folder(spark, output, "token_files")
    write_token_files(load_table(spark, data_dir, "documents"), folder, end_id=2)
    return read_token_files(spark, folder, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
