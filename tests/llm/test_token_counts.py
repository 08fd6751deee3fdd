import random

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, long_text, tokenizer_path
from tests.support import collect_dict, read_rows, collect_tuples
from voltlake.llm import queries
from voltlake.llm.token_counts import MergeTable, token_count


def reference_tokenizer():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    )


def test_token_counts_match_sentencepiece_on_arbitrary_text():
    model = reference_tokenizer()
    table = MergeTable(model)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text() | st.text("  ▁\n\raeint=-.;"), min_size=1))
    def assert_counts_match(texts):
        assert table.count([model.normalize(text) for text in texts]).tolist() == list(
            map(len, model.encode(texts))
        )

    assert_counts_match()


def test_token_count_handles_edge_cases_and_long_character_runs(spark):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        long_text(),
        long_word,
        " " * 30_001,
        "a" * 30_001,
        "=" * 257,
        "-" * 256,
    ]
    docs_df = make_corpus(spark, enumerate(texts)).withColumn(
        "n", token_count("text", tokenizer_path("piece_bpe_32k.model"))
    )
    assert collect_dict(docs_df, "doc_id", "n") == {
        n: len(reference_tokenizer().encode(text or "")) for n, text in enumerate(texts)
    }


def test_sample_token_counts_match_sentencepiece(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    counts = map(len, reference_tokenizer().encode([row["text"] for row in rows]))
    expected = sorted(
        (row["doc_id"], len(row["text"].encode()), n, n > 4096)
        for row, n in zip(rows, counts)
    )
    assert collect_tuples(queries.document_token_counts(spark, sample_dir)) == expected
