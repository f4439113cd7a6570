"""Remove spans from document text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sort_array
from pyspark.sql.pandas.types import to_arrow_schema

from careloom.llm.corpus import TEXT_KEY
from careloom.llm.tasks import map_texts

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_spans(texts: DataFrame, spans_to_remove: DataFrame) -> DataFrame:
    """Remove the ``spans`` listed in ``spans_to_remove`` from each string or binary ``text``.

    ``spans_to_remove`` must have at most one row per ``doc_id`` and ``revision``. Spans may
    overlap. The result has the columns of both inputs, with the remaining content in ``text``,
    the merged removed spans in ``spans`` and their total length in ``n_removed``.
    """
    joined = texts.join(spans_to_remove, TEXT_KEY, "left").withColumn(
        "spans", sort_array("spans")
    )
    passthrough_schema = to_arrow_schema(joined.drop("spans").schema.toNullable())
    schema = pa.schema(
        [*passthrough_schema, ("spans", _SPANS_TYPE), ("n_removed", pa.int64())]
    )
    return map_texts(joined, _remove_spans_from_batch, schema)


def _remove_spans_from_batch(batch: pa.RecordBatch) -> dict:
    merged = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
    texts_with_spans = zip(batch["text"].to_pylist(), merged, strict=True)
    return {name: batch[name] for name in batch.schema.names} | {
        "text": [
            _remove_spans_from_text(text, spans) for text, spans in texts_with_spans
        ],
        "spans": merged,
        "n_removed": [
            sum(span["end"] - span["start"] for span in spans) for spans in merged
        ],
    }


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans_from_text[Text: (str, bytes)](text: Text, spans: list[dict]) -> Text:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(starts, ends, strict=True)
    )
