"""A document quality classifier trained from trusted documents, without negative labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from careloom.llm.arrays import to_list_array, flatten_list_column
from careloom.llm.corpus import select_texts
from careloom.llm.pu_learning import PuModel, fit_pu_model
from careloom.llm.tasks import (
    map_partitions,
    map_texts,
    checkpoint_and_clean_shuffles,
    map_text_column,
)
from careloom.llm.text_statistics import STATISTICS, compute_text_statistics

DEFAULT_QUALITY_THRESHOLD = 0.3

_FEATURE_SCHEMA = pa.schema({"doc_id": pa.int64(), "features": pa.list_(pa.float32())})
_SCORE_SCHEMA = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})


def train_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, *, prior: float | None = None
) -> tuple[PuModel, DataFrame]:
    """Fit a positive-unlabelled model and return it with each row's ``doc_id`` and ``score``.

    Documents whose ``doc_id`` is in ``trusted_ids`` are the positives, and all of ``docs`` is the
    unlabelled set. ``prior``, the fraction of high-quality documents, is estimated if omitted.
    Each text is read once in full, with no sampling, and features come from the text only.

    Null text is scored as an empty string. Duplicate rows are each scored. Null, duplicate or
    unknown trusted ids have no effect. If no document is trusted, every score is 0.5, so nothing
    is rejected. Empty input produces an empty result.
    """
    positives = trusted_ids.select("doc_id", lit(True).alias("is_positive")).distinct()
    examples = checkpoint_and_clean_shuffles(
        map_texts(select_texts(docs), _extract_features, _FEATURE_SCHEMA)
        .join(positives, "doc_id", "left")
        .fillna({"is_positive": False})
    )
    model = fit_pu_model(examples, len(STATISTICS), prior=prior)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = flatten_list_column(batch["features"])[0].reshape(
            -1, len(STATISTICS)
        )
        return pa.record_batch(
            [batch["doc_id"], model.probabilities(features)], schema=_SCORE_SCHEMA
        )

    return model, map_partitions(
        examples, lambda batches: map(score_batch, batches), _SCORE_SCHEMA
    )


def keep_good_documents(
    docs: DataFrame, model: PuModel, *, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows scoring at least ``threshold``, keeping all columns. Requires no shuffle."""

    def score_texts(texts: list[str]) -> np.ndarray:
        return model.probabilities(compute_text_statistics(texts))

    return docs.filter(
        map_text_column(docs.sparkSession, score_texts, pa.float64()) >= threshold
    )


def _extract_features(batch: pa.RecordBatch) -> dict:
    statistics = compute_text_statistics(batch["text"].to_pylist())
    features = to_list_array(statistics.ravel(), np.full(len(batch), len(STATISTICS)))
    return {"doc_id": batch["doc_id"], "features": features}
