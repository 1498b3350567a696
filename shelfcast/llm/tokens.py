"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

import os
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from shelfcast.llm.arrays import offsets
from shelfcast.llm.texts import split_batches, sanitize_text
from shelfcast.llm.workers import (
    release_unused_memory,
    get_or_build_cached,
    broadcast_value,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_BLOCK_BYTES = 4 << 20
_WORD_BATCH_SIZE = 500
# Fits about 500,000 words and their token ids. Each Python worker keeps its own cache, even while idle.
_MEMO_BYTES = 32 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WHITESPACE_PROBE = pa.array(["It's  two\twords,\n\n 12 naïve ones ."])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split only results longer than ``max_length``.

    Output columns are ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed
    little-endian uint32). The tokenizer JSON file is read on the driver. For tokenizers that discard
    whitespace, ``by_word`` produces the same ids several times faster by caching them per word.

    Null and empty texts yield one piece containing only ``eos_id``. Duplicate rows and null ids get no
    special handling. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = _CachedWordEncoder if by_word else _TextEncoder
    if by_word and _CachedWordEncoder(tokenizer_json).encode(
        _WHITESPACE_PROBE
    ) != _TextEncoder(tokenizer_json).encode(_WHITESPACE_PROBE):
        raise ValueError(
            f"{tokenizer_path} keeps white space, so it cannot be applied word by word."
        )
    tokenizer_broadcast = broadcast_value(docs.sparkSession, tokenizer_json)
    eos_bytes = np.array(eos_id, _TOKEN_ID_DTYPE).tobytes()
    max_piece_bytes = max_length * _TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        encoder = get_or_build_cached(tokenizer_broadcast, encoder_cls)
        for batch in split_batches(batches, _BLOCK_BYTES):
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids += eos_bytes
                for piece, offset in enumerate(range(0, len(ids), max_piece_bytes)):
                    piece_ids = ids[offset : offset + max_piece_bytes]
                    rows.append(
                        (
                            doc_id,
                            piece,
                            piece * max_length,
                            len(piece_ids) // _TOKEN_ID_DTYPE.itemsize,
                            piece_ids,
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECES_SCHEMA)
            release_unused_memory()

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(tokenize_batches, from_arrow_schema(_PIECES_SCHEMA))


class _TextEncoder:
    """Encodes each text in full, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [
            np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


class _CachedWordEncoder(_TextEncoder):
    """Encodes texts word by word, caching the token ids of each distinct word.

    A full cache stops accepting entries, since words first seen late tend to be the rarest.
    The cache is an Arrow table because Python objects would use several times more memory.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.memo = _CACHE_SCHEMA.empty_table()

    @property
    def memo_bytes(self) -> int:
        return self.memo.nbytes

    def encode(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        cache_hits = self.memo.filter(pc.is_in(self.memo["word"], words.dictionary))
        cache_misses = words.dictionary.filter(
            pc.invert(pc.is_in(words.dictionary, cache_hits["word"]))
        )
        batches = (
            self._encode_words(cache_misses[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(cache_misses), _WORD_BATCH_SIZE)
        )
        new_entries = pa.Table.from_batches(batches, _CACHE_SCHEMA)
        self._remember(new_entries)
        lookup = pa.concat_tables([cache_hits, new_entries])
        ids = (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(words.dictionary, lookup["word"]).take(words.indices))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        decoded = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        word_starts = offsets(np.fromiter(map(len, decoded), np.int64) + 1)
        byte_offsets = (
            np.searchsorted(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64), word_starts
            )
            * _TOKEN_ID_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(np.array(encoding.ids, _TOKEN_ID_DTYPE)),
        ]
        return pa.record_batch(
            [words, pa.Array.from_buffers(pa.binary(), len(words), buffers)],
            schema=_CACHE_SCHEMA,
        )

    def _remember(self, new_entries: pa.Table) -> None:
        batches = new_entries.to_batches()
        num_to_cache = np.searchsorted(
            np.cumsum([batch.nbytes for batch in batches]),
            _MEMO_BYTES - self.memo_bytes,
            "right",
        )
        if num_to_cache:
            self.memo = pa.Table.from_batches(
                [*self.memo.to_batches(), pa.concat_batches(batches[:num_to_cache])]
            )
