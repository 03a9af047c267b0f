"""Remove byte ranges from document texts."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from telemill.llm.batches import Batches, split_text_batches

_SPAN_REMOVAL_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_spans(
    texts_df: DataFrame,
    ranges_df: DataFrame,
    min_bytes: int = 1,
    min_words: int | None = None,
) -> DataFrame:
    """Remove half-open byte ranges (`doc_id`, `start`, `end`) from the binary texts in `texts_df`.

    Adjacent or overlapping ranges are merged into one span. Spans shorter than `min_bytes` are
    removed only if they contain at least `min_words` whitespace-delimited words.

    Returns one row per document with `doc_id`, `n_bytes`, `n_removed`, the removed `spans`, the
    remaining bytes (`kept`) and their decoded `text`. Characters split by a span boundary are
    replaced with U+FFFD in `text`.
    """

    def remove_batch_spans(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            rows = [
                _remove_text_spans(**row, min_bytes=min_bytes, min_words=min_words)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, _SPAN_REMOVAL_SCHEMA)

    doc_ranges_df = ranges_df.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("ranges")
    )
    return (
        texts_df.join(doc_ranges_df, "doc_id", "left")
        .mapInArrow(remove_batch_spans, from_arrow_schema(_SPAN_REMOVAL_SCHEMA))
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )


def _remove_text_spans(
    doc_id: int,
    text: bytes,
    ranges: list[list[int]] | None,
    min_bytes: int,
    min_words: int | None,
) -> dict:
    spans = [
        [start, end]
        for start, end in _merge_ranges(ranges or [])
        if end - start >= min_bytes
        or (min_words and len(text[start:end].split()) >= min_words)
    ]
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    kept_bytes = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return {
        "doc_id": doc_id,
        "n_bytes": len(text),
        "n_removed": len(text) - len(kept_bytes),
        "spans": [tuple(span) for span in spans],
        "kept": kept_bytes,
    }


def _merge_ranges(ranges: Iterable[list[int]]) -> list[list[int]]:
    spans: list[list[int]] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans
