import random
import zlib
from collections import Counter, defaultdict
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text, tokenizer_path
from tests.support import collect_dict, read_rows
from voltlake.llm import queries
from voltlake.llm.packing import (
    Encoder,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from voltlake.llm.packing_plan import solve_nnls_repeats, plan_packing


def assert_no_gaps(chunks, window):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return sum(sequence_lengths.values()) / window / len(sequence_lengths)


@settings(deadline=None)
@given(st.data(), st.integers(1, 70), st.integers(1, 20))
def test_packing_plan_preserves_length_histogram(data, window, n_bins):
    counts = data.draw(
        st.dictionaries(
            st.integers(1, window), st.integers(1, 20) | st.integers(1, 10**12)
        )
    )
    planned_counts = Counter()
    for lengths, repeats in plan_packing(counts, window, n_bins):
        assert 0 < sum(lengths) <= window and repeats > 0
        for length in lengths:
            planned_counts[length] += repeats
    assert planned_counts == counts


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    plan = plan_packing({51: 6000, 27: 6000, 26: 6000, 23: 12000, 22: 6000}, 100)
    assert sum(repeats for _, repeats in plan) < 10_600
    assert (
        sum(repeats for _, repeats in plan_packing({40: 1000, 30: 2000}, 100)) == 1000
    )


def test_nnls_repeats_are_optimal():
    rng = np.random.default_rng(0)
    combinations = rng.integers(0, 12, (30, 3))
    histogram = rng.integers(0, 50, 12).astype(float) ** 2
    selected, repeats = solve_nnls_repeats(combinations, histogram)
    residual = histogram - np.bincount(selected.ravel(), np.repeat(repeats, 3), 12)
    residual[0] = 0
    assert (repeats >= 0).all() and residual[combinations].sum(axis=1).max() < 0.01
    assert np.abs(residual[selected].sum(axis=1)).max() < 0.01


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [
        "It's ΟΔΟΣ é ́a\x1cb\x85c 12<|endoftext|>x",
        *(random_text(rng, n) for n in range(0, 200, 7)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    chunks_df = tokenize_and_chunk(
        make_corpus(spark, rows, "ids"), tokenizer_path(name), end_id=1, window=64
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "0 AS rank", "0 AS seat", "0 AS offset"), window=64
    )
    sequences = collect_dict(
        assemble_sequences(packed_df, pad_id=0, window=64), "sequence_id", "ids"
    )
    assert {len(ids) for ids in sequences.values()} == {256}
    restored = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        sequence = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        restored[chunk.doc_id] += sequence[chunk.offset :][: chunk.length].tolist()
    expected = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert restored == expected
    assert_no_gaps(packed_df.collect(), 64)


def test_sample_packs_with_under_one_percent_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = read_rows(sample_dir, "documents")
    ids = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in rows
    }
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert assert_no_gaps(chunks, 2048) > 0.99
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    for chunk in chunks:
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )


def test_encoder_avoids_tokenizing_each_variant_of_a_stem(monkeypatch):
    encoder = Encoder(Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).to_str())
    tokenized_words = []
    original_encode = encoder._ids
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda text: tokenized_words.extend(text.split()) or original_encode(text),
    )
    encoder(
        pa.array(["river River RIVER river, River. river!!! rivière", "rivière river?"])
    )
    assert tokenized_words == ["rivière"]


@pytest.mark.parametrize("variant", ["plain", "cased", "marks attached", "added word"])
def test_encoder_matches_reference_tokenizer(variant):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    if variant == "cased":
        tokenizer.normalizer = normalizers.NFC()
    elif variant == "marks attached":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    elif variant == "added word":
        tokenizer.add_tokens(["koba"])
    encoder = Encoder(tokenizer.to_str())
    assert encoder.by_stem == (variant == "plain")
    # The garbled strings are synthetic fuzz inputs.
    parts = [
        *punctuation,
        *"sStd7éİΣ漢😀\u0301\u0338\x00\x1c\x85\xa0\n\t",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    parts += [" ", " ", "ko", "Ba", "ba"] * 10
    for n_texts in (2000, 1, 2000):
        texts = [
            "",
            *(
                "".join(rng.choices(parts, k=rng.randint(0, 30)))
                for _ in range(n_texts - 1)
            ),
        ]
        actual = [
            np.frombuffer(ids, "<u4").tolist() for ids in encoder(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
