"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random vector of +1/-1 values. A trigram vector is the element-wise
product (binding) of its letter vectors, each rotated by its position. A text or language vector is
the sum (bundle) of its trigram vectors (Joshi, Halseth and Kanerva, "Language Geometry Using Random
Indexing", 2016). Each trigram is weighted by the square root of its count so that frequent trigrams
do not dominate. All sums are integers, so results do not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from careloom.llm.arrays import GOLDEN_GAMMA, to_list_array, find_runs, mix64
from careloom.llm.characters import Characters, CharClass
from careloom.llm.corpus import select_texts
from careloom.llm.tasks import map_partitions, map_texts, checkpoint_and_clean_shuffles

UNDETERMINED = "und"

_CODE_BITS = 21
_WORD_SEPARATOR = ord(" ")
_WEIGHT_STEPS = 4
_TRIGRAMS_PER_BATCH = 512

# Trigram vectors are computed once per slice, so larger slices allow more reuse.
_SLICE_BYTES = 1 << 20

_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "trigram": pa.int64(), "count": pa.int64()}
)
_BUNDLE_SCHEMA = pa.schema({"lang": pa.string(), "bundle": pa.list_(pa.int64())})
_PREDICTION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned languages, sorted by code point, with one prototype vector per language."""

    languages: list[str]
    prototypes: np.ndarray


def learn_language_profiles(
    docs: DataFrame, *, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageProfiles:
    """Aggregate the trigrams of the full texts into one prototype vector per ``lang`` value.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    The profiles are broadcast, so more than ``max_languages`` languages raises ``ValueError``.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("dimensions must be a multiple of 64, and 256 at least")

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            lang_ids = langs.indices.to_numpy()
            n_langs = len(langs.dictionary)
            trigrams = batch["trigram"].to_numpy()
            counts = batch["count"].to_numpy()
            bundles = bundle_trigrams(
                lang_ids, trigrams, counts, n_langs, dimensions
            ).astype(np.int64)
            bundle_array = to_list_array(bundles.ravel(), np.full(n_langs, dimensions))
            yield pa.record_batch(
                [langs.dictionary, bundle_array], schema=_BUNDLE_SCHEMA
            )

    labelled = select_texts(docs, col("lang").cast("string").alias("lang")).dropna(
        subset="lang"
    )
    trigram_counts = (
        map_texts(labelled, _count_trigrams_by_language, _COUNT_SCHEMA, _SLICE_BYTES)
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
    )
    components = checkpoint_and_clean_shuffles(
        map_partitions(trigram_counts, bundle_partition, _BUNDLE_SCHEMA)
        .select("lang", posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    if components.count() > max_languages * dimensions:
        raise ValueError(f"The column lang has more than {max_languages} values")
    table = components.toArrow().sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    prototypes = table["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageProfiles(table["lang"][::dimensions].to_pylist(), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, nearest language ``lang_pred`` and cosine similarity ``score``.

    Predictions use only the text, in full, and scores are clipped to [0, 1]. Ties are broken by the
    languages' code point order. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if ``profiles`` is empty. Duplicate rows are preserved. No shuffle is required.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    def predict(batch: pa.RecordBatch) -> dict:
        prototypes = broadcast_prototypes.value
        n_rows = len(batch)
        trigram_counts = count_trigrams(batch["text"].to_pylist(), np.arange(n_rows))
        bundles = bundle_trigrams(*trigram_counts, n_rows, prototypes.shape[1])
        norms = np.outer(
            np.linalg.norm(bundles, axis=1), np.linalg.norm(prototypes, axis=1)
        )
        cosines = np.where(
            norms > 0, bundles @ prototypes.T / np.maximum(norms, 1), -np.inf
        )
        cosines = np.column_stack([cosines, np.full(n_rows, -2.0)])
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels[cosines.argmax(axis=1)],
            "score": cosines.max(axis=1).clip(0, 1),
        }

    return map_texts(select_texts(docs), predict, _PREDICTION_SCHEMA, _SLICE_BYTES)


def count_trigrams(texts: list[str], group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return group id, trigram and count arrays for the grouped texts, with equal trigrams adjacent.

    Letters are lowercased, and anything between or around words is normalized to a single space.
    """
    characters = Characters(["", *texts])
    starts = characters.offsets[:-1]
    has_letter = np.logical_or.reduceat(characters.kinds < CharClass.MARK.value, starts)
    in_word = characters.kinds <= CharClass.MARK.value
    in_word &= np.repeat(has_letter, np.diff(characters.offsets))
    keep_mask = in_word | np.concatenate([[True], in_word[:-1]])
    codes = np.where(in_word, characters.lowered, _WORD_SEPARATOR)[keep_mask].astype(
        np.int64
    )
    trigram_groups = np.repeat(
        group_ids, np.add.reduceat(keep_mask, starts, dtype=np.int64)[1:]
    )[:-1]
    is_text_end = np.zeros(len(codes), bool)
    is_text_end[np.cumsum(np.add.reduceat(keep_mask, starts, dtype=np.int64)) - 1] = (
        True
    )
    within_text = ~is_text_end[1:-1]

    trigrams = (codes[:-2] << 2 * _CODE_BITS | codes[1:-1] << _CODE_BITS | codes[2:])[
        within_text
    ]
    encoded = pa.array(trigrams).dictionary_encode()
    composite_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * len(texts)
        + trigram_groups[within_text]
    )
    run_starts, counts = find_runs(composite_keys)
    trigram_ids, trigram_groups = np.divmod(composite_keys[run_starts], len(texts))
    return trigram_groups, encoded.dictionary.to_numpy()[trigram_ids], counts


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one row of +1/-1 values per trigram. Binding is implemented as XOR on packed bits."""
    columns = np.arange(dimensions // 64, dtype=np.uint64)
    packed_vectors = np.zeros((len(trigrams), len(columns)), np.uint64)
    for position in range(3):
        letters = (trigrams >> position * _CODE_BITS & (1 << _CODE_BITS) - 1).astype(
            np.uint64
        )
        letter_vectors = mix64((letters[:, None] << 32 | columns) * GOLDEN_GAMMA)
        packed_vectors ^= np.roll(letter_vectors, position, axis=1)
    signs = 1 - 2 * np.unpackbits(packed_vectors.view(np.uint8), axis=1).view(np.int8)
    return signs.astype(np.float32)


def bundle_trigrams(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Compute the weighted sum of each group's trigram vectors, processing trigrams in batches."""
    bundles = np.zeros((n_groups, dimensions))
    weights = np.rint(_WEIGHT_STEPS * np.sqrt(counts))
    run_starts, run_lengths = find_runs(trigrams)
    for start in range(0, len(run_starts), _TRIGRAMS_PER_BATCH):
        block = slice(start, start + _TRIGRAMS_PER_BATCH)
        columns = np.repeat(np.arange(len(run_starts[block])), run_lengths[block])
        entries = slice(run_starts[start], run_starts[start] + len(columns))
        block_groups, rows = np.unique(group_ids[entries], return_inverse=True)
        weight_matrix = np.zeros((len(block_groups), columns[-1] + 1), np.float32)
        weight_matrix[rows, columns] = weights[entries]
        bundles[block_groups] += weight_matrix @ trigram_vectors(
            trigrams[run_starts[block]], dimensions
        )
    return bundles


def _count_trigrams_by_language(batch: pa.RecordBatch) -> dict:
    langs = batch["lang"].dictionary_encode()
    lang_ids, trigrams, counts = count_trigrams(
        batch["text"].to_pylist(), langs.indices.to_numpy()
    )
    return {
        "lang": langs.dictionary.take(lang_ids),
        "trigram": trigrams,
        "count": counts,
    }
