import json

import pyarrow as pa
from pyspark.sql.functions import col

from tests.support import collect_tuples
from voltlake.operators import arrays

PAGES = [
    [
        json.dumps({"ID": 10 * page + pos, "Notes": "x" * 5000})
        for pos in range(page % 9)
    ]
    for page in range(300)
]
CONTENTS = [*(f"[{','.join(docs)}]".encode() for docs in PAGES), None]


def test_large_batch_is_split_into_bounded_chunks():
    chunks = list(arrays._iter_element_chunks(iter([pa.array(CONTENTS)])))
    assert sum(map(len, chunks)) == len(CONTENTS)
    assert (
        max(chunk.nbytes for chunk in chunks)
        < sum(chunk.nbytes for chunk in chunks) / 4
    )


def test_elements_align_with_source_rows_across_chunks(spark):
    pages_df = spark.createDataFrame(
        list(enumerate(CONTENTS)), "page int, content binary"
    ).coalesce(1)
    actual = collect_tuples(
        arrays.elements(pages_df, col("content"), "page"), "page", "pos", "doc"
    )
    assert actual == [
        (page, pos, doc)
        for page, docs in enumerate(PAGES)
        for pos, doc in enumerate(docs)
    ]
