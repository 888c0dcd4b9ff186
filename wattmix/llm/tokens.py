"""Tokenize documents and split them into pieces of token ids."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wattmix.llm.batches import lengths_to_offsets, iter_slices
from wattmix.llm.corpus import text_or_empty
from wattmix.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Larger batches deduplicate more words but use more memory.
_ENCODE_BATCH_BYTES = 12 * 2**20
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# This delimiter cannot occur within a word, because the text would be split at its space.
_WORD_END, _WORD_END_ID = "[ ]", 2**31 - 1


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer definition. ``directory`` defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizer, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and contiguous byte buffer of a string or binary array."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_offsets_and_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable ones map to their own code point."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): b for n, b in enumerate(non_printable)
    }


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that a tokenizer only applies byte-level pre-tokenization and merges in id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    for token in config["added_tokens"]:
        unsupported_options += [*map(token.get, ("lstrip", "rstrip", "single_word"))]
        unsupported_options.append(token["content"].split() != [token["content"]])
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return (
        merge_ids == sorted(set(merge_ids))
        and _byte_alphabet().keys() <= model["vocab"].keys()
    )


class TextEncoder:
    """Encodes whole texts with any ``tokenizers`` definition."""

    def __init__(self, config: dict) -> None:
        raw_config = config | {"truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(raw_config))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encodings = (
            self._tokenizer.encode(str(text), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class WordEncoder:
    """Matches ``TextEncoder`` for plain byte-level BPE, but encodes each distinct word only once.

    These tokenizers never merge whitespace with a preceding non-whitespace character, so texts can
    safely be split at those boundaries.
    """

    def __init__(self, config: dict) -> None:
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_alphabet()
        ranks = {
            bytes(alphabet[char] for char in token): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens | {_WORD_END: _WORD_END_ID},
        )

    @staticmethod
    def _cuts(text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        # Split only after visible ASCII or U+00C0 to U+07FF, which are never whitespace.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:] = (data > 0x20) & (data < 0x7F)
        is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary[:-1] &= (data == ord(" ")) | (data == ord("\n"))
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode each word's ids as one binary value that Arrow can copy to every occurrence."""
        joined = _WORD_END.encode().join([*words.to_numpy(zero_copy_only=False), b""])
        ids = self._merger.encode_to_numpy(
            joined.decode(errors="replace"), allowed_special="all"
        )
        word_ends = np.flatnonzero(ids == _WORD_END_ID)
        offsets = np.concatenate([[0], word_ends - np.arange(len(word_ends))])
        return _from_offsets_and_bytes(
            offsets * TOKEN_ID_DTYPE.itemsize, np.delete(ids, word_ends)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        text_offsets, data = _to_offsets_and_bytes(texts)
        word_offsets = self._cuts(text_offsets, data)
        words = _from_offsets_and_bytes(word_offsets, data).dictionary_encode()
        id_offsets, ids = _to_offsets_and_bytes(
            self._encode_each(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )


def load_encoder(path: str) -> TextEncoder | WordEncoder:
    """Load the fastest encoder that exactly reproduces the ids of a ``tokenizers`` JSON file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return WordEncoder(config) if _is_plain_byte_bpe(config) else TextEncoder(config)


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split each document's token ids from the end, so only its first piece can be short."""
    piece_counts = -(-np.diff(offsets) // max_length)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    boundaries = np.concatenate(
        [
            [0],
            offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length,
        ]
    )
    packed = _from_offsets_and_bytes(
        boundaries * TOKEN_ID_DTYPE.itemsize, ids.astype(TOKEN_ID_DTYPE, copy=False)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": boundaries[:-1] - offsets[doc_idx],
            "length": np.diff(boundaries),
            "ids": packed.cast(pa.binary()),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Each output row has the ``doc_id``, the ``piece`` index, the token offset within the document
    (``start``), the ``length`` and the ``ids`` as little-endian unsigned 32-bit integers. Only
    documents longer than ``max_length`` are split, and only their first piece can be short.

    A null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with a
    null id are tokenized like any other, extra columns are ignored, and empty input yields no rows.
    The tokenizer file is read on the driver, so executors don't need a copy.
    """
    if max_length < 1:
        raise ValueError("A piece must hold at least one id")
    encoder = load_encoder(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _ENCODE_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_token_ids(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    max_length,
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize, PIECES_SCHEMA)
