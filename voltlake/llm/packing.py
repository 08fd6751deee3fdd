"""Packs tokenized documents into fixed-length training sequences with little padding.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from array import array
from collections import Counter
from functools import partial
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    rpad,
    sort_array,
    struct,
)
from tokenizers import AddedToken, Tokenizer

from voltlake.llm import arrays
from voltlake.llm.frames import (
    BATCH_BYTES,
    TextFunction,
    map_texts,
    with_group_row_number,
    unused_column_name,
    store,
)
from voltlake.llm.packing_plan import PackingPattern, plan_packing

CONTEXT_LENGTH = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 64
# A tokenizer is assumed to ignore whitespace if it encodes this string the same whole and word by word.
_WHITESPACE_PROBE = " It's 42,\tnot  more:\nword by\r\nword. "
# A similar probe for whether it lowercases ASCII letters and splits them from trailing punctuation.
_STEM_PROBE = [
    ascii_letters,
    "The",
    "THE",
    "tHe",
    *(f"Word{char * n}" for char in punctuation for n in (1, 3)),
]


def _extract_stems(words: pa.Array) -> pa.Array:
    """Strip trailing punctuation and lowercase each word. Return null where the result is not all ASCII letters."""
    stems = pc.ascii_rtrim(words, punctuation)
    return pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), None)


class _WordCache:
    """A bounded cache of token ids, keyed by word."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.string()), pa.array(
            [], pa.large_binary()
        )

    def ids(self, words: pa.Array, encode: TextFunction) -> pa.Array:
        """Return each word's token ids, preserving nulls. Only distinct uncached words are passed to ``encode``."""
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget()
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        uncached_words = dict_encoded.dictionary.take(misses)
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.word_ids = pa.concat_arrays([self.word_ids, encode(uncached_words)])
        return self.word_ids.take(cache_indices).take(dict_encoded.indices)


class Encoder:
    """Encodes texts as token ids. If the tokenizer ignores whitespace, each distinct word is encoded once and cached.

    If it also ignores case and splits off punctuation, stems are cached too, and are encoded directly by the
    tokenizer's model.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = self._ids(_WHITESPACE_PROBE).tobytes() == b"".join(
            self._ids(word).tobytes() for word in _WHITESPACE_PROBE.split()
        )
        self.known_words = _WordCache()
        self.known_stems = _WordCache()
        if self.by_word:
            # Words never contain a newline, so a newline token can delimit many words in one tokenizer call.
            self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self.by_stem = self.by_word and self._parts_stems()

    def _parts_stems(self) -> bool:
        added_tokens = pa.array(
            [
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ]
        )
        probe = pa.array(_STEM_PROBE)
        return _extract_stems(added_tokens).null_count == len(
            added_tokens
        ) and self._parted_ids(probe) == self._word_ids(probe)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        decoded = arrays.decode_strings(words)
        batches = (
            decoded[start : start + _WORDS_PER_CALL]
            for start in range(0, len(decoded) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate([self._ids("\n".join([*batch, ""])) for batch in batches])
        is_separator = ids == self.tokenizer.token_to_id("\n")
        return arrays.binary_array(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        ids, offsets = array("I"), array("q", [0])
        for tokens in map(
            self.tokenizer.model.tokenize, stems.to_numpy(zero_copy_only=False)
        ):
            ids.fromlist([token.id for token in tokens])
            offsets.append(len(ids))
        return arrays.binary_array(np.array(ids, _TOKEN_ID_DTYPE), np.array(offsets))

    def _parted_ids(self, words: pa.Array) -> pa.Array:
        stems = _extract_stems(words)
        remainders = pc.if_else(
            stems.is_valid(), pc.ascii_ltrim(words, ascii_letters), words
        )
        encoded_parts = self.known_stems.ids(stems, self._stem_ids).fill_null(
            b""
        ), self.known_words.ids(remainders, self._word_ids)
        return pc.binary_join_element_wise(
            *encoded_parts, pa.scalar(b"", pa.large_binary())
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [self._ids(text).tobytes() for text in arrays.decode_strings(texts)]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        ids = (
            self._parted_ids(distinct_words)
            if self.by_stem
            else self.known_words.ids(distinct_words, self._word_ids)
        )
        data, offsets = arrays.utf8_bytes(ids.take(dict_encoded.indices))
        return arrays.binary_array(data, offsets[words.offsets.to_numpy()]).to_pylist()


def _make_chunker(definition: str, end_id: int, window: int) -> TextFunction:
    encode = Encoder(definition)
    eos_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    bytes_per_chunk = window * _TOKEN_ID_DTYPE.itemsize

    def chunk_texts(texts: pa.Array) -> pa.Array:
        encoded_docs = [ids + eos_bytes for ids in encode(texts)]
        token_counts = pa.array(
            [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in encoded_docs]
        )
        chunks = pa.array(
            [
                [
                    ids[start : start + bytes_per_chunk]
                    for start in range(0, len(ids), bytes_per_chunk)
                ]
                for ids in encoded_docs
            ]
        )
        return pa.StructArray.from_arrays(
            [token_counts, chunks], ["doc_tokens", "pieces"]
        )

    return chunk_texts


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each row, append the EOS token ``end_id``, and split it into ``window``-sized chunks and a remainder.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. Null or empty text
    produces one chunk containing only the EOS token. The tokenizer file is read on the driver.
    """
    chunker_factory = partial(
        _make_chunker, Path(tokenizer_path).read_text(encoding="utf-8"), end_id, window
    )
    schema = "struct<doc_tokens: long, pieces: array<binary>>"
    chunked = docs.select(
        "doc_id",
        map_texts("text", chunker_factory, schema, BATCH_BYTES // 2).alias("cut"),
    )
    return chunked.select(
        "doc_id", "cut.doc_tokens", posexplode("cut.pieces").alias("nth", "ids")
    ).select(
        "doc_id",
        (col("nth").cast("long") * window).alias("start"),
        expr(f"octet_length(ids) DIV {_TOKEN_ID_DTYPE.itemsize}").alias("length"),
        "doc_tokens",
        "ids",
    )


def _build_pattern_slots(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Build one row per pattern slot, mapping a rank range of same-length chunks to their sequences and offset."""
    slots = []
    assigned_counts = Counter()
    n_sequences = 0
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + repeats - 1,
                    n_sequences,
                    offset,
                )
            )
            assigned_counts[length] += repeats
            offset += length
        n_sequences += repeats
    columns = ["length", "first_rank", "last_rank", "first_sequence", "offset"]
    return spark.createDataFrame(
        pa.table(list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns)
    )


def pack_chunks(chunks: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and an ``offset`` in it, overwriting either if present.

    Requires ``doc_id``, ``start`` and ``length``; other columns pass through. Only the length histogram is
    collected, and only the resulting plan is broadcast. Duplicate rows are packed once per occurrence.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    patterns = plan_packing(
        dict(chunks.select("length").groupBy("length").count().collect()), window
    )
    rank_col = unused_column_name(chunks, "rank")
    slot_col = unused_column_name(chunks, "seat")
    rank, slot = col(rank_col), col(slot_col)
    slots = _build_pattern_slots(chunks.sparkSession, patterns).select(
        struct("*").alias(slot_col)
    )
    ranked = with_group_row_number(chunks, "length", ["doc_id", "start"], rank_col)
    join_condition = (col("length") == slot["length"]) & rank.between(
        slot.first_rank, slot.last_rank
    )
    position_exprs = {
        "sequence_id": slot.first_sequence + rank - slot.first_rank,
        "offset": slot["offset"],
    }
    return (
        ranked.join(broadcast(slots), join_condition)
        .withColumns(position_exprs)
        .drop(rank_col, slot_col)
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``window`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        window * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    metadata_exprs = expr("parts.doc_id AS doc_ids"), expr("parts.length AS lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), *metadata_exprs)
