import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from careloom.llm import queries
from careloom.llm.corpus import read_table
from careloom.llm.language import (
    bundle_trigrams,
    count_trigrams,
    identify_languages,
    learn_language_profiles,
    trigram_vectors,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

TRAINING_ROWS = [
    (n, generate_prose(n, 200, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 4)
]


def get_trigram_vector(trigram):
    first, second, third = map(ord, trigram)
    return trigram_vectors(np.array([first << 42 | second << 21 | third]), 2048)[0]


def compute_reference_profile(*texts):
    padded_texts = [
        " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " " for text in texts
    ]
    counts = Counter(
        text[i : i + 3] for text in padded_texts for i in range(len(text) - 2)
    )
    weighted_vectors = (
        round(4 * n**0.5) * get_trigram_vector(trigram) for trigram, n in counts.items()
    )
    return sum(weighted_vectors, np.zeros(2048))


def test_binding_is_multiplicative_and_order_sensitive():
    assert (
        get_trigram_vector("abc") * get_trigram_vector("xbc")
        == get_trigram_vector("ayz") * get_trigram_vector("xyz")
    ).all()
    assert abs(get_trigram_vector("abc") @ get_trigram_vector("cba")) < 0.1 * 2048


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abÉж .1\n", max_size=20), min_size=1, max_size=5))
def test_profiles_match_reference(texts):
    bundles = bundle_trigrams(
        *count_trigrams(texts, np.arange(len(texts))), len(texts), 2048
    )
    assert (bundles == [compute_reference_profile(text) for text in texts]).all()


def test_prototypes_aggregate_all_texts_across_partitions(spread_out):
    unusable_rows = [(50, "no label", None), (51, None, "dd"), (52, "123", "ee")]
    profiles = learn_language_profiles(
        make_documents_df(spread_out, TRAINING_ROWS + unusable_rows)
    )
    assert profiles.languages == list(SYLLABLES)
    for lang, prototype in zip(profiles.languages, profiles.prototypes, strict=True):
        assert (
            prototype
            == compute_reference_profile(
                *(row[1] for row in TRAINING_ROWS if row[2] == lang)
            )
        ).all()


def test_predictions_use_full_text_and_ignore_other_columns(spark):
    relabelled_rows = [
        (n + 20, text, "zz") for n, text, lang in TRAINING_ROWS if lang == "aa"
    ]
    profiles = learn_language_profiles(
        make_documents_df(spark, TRAINING_ROWS + relabelled_rows)
    )
    rows = [
        (1, generate_prose(90, 8, "bb"), "aa"),
        (2, generate_prose(91, 400) + generate_prose(92, 9000, "cc"), "aa"),
    ]
    predictions = collect_sorted_rows(
        identify_languages(
            make_documents_df(spark, rows + make_edge_case_rows()), profiles
        )
    )
    assert [lang for _, lang, _ in predictions] == [
        "bb",
        "cc",
        *["und"] * 4,
        *["aa"] * 4,
    ]
    assert all(
        0 < score <= 1 or (lang, score) == ("und", 0) for _, lang, score in predictions
    )


def test_empty_training_set(spark):
    profiles = learn_language_profiles(make_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "word")]), profiles)
    ) == [(1, "und", 0)]
    assert (
        collect_sorted_rows(identify_languages(make_documents_df(spark, []), profiles))
        == []
    )


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        learn_language_profiles(
            make_documents_df(spark, TRAINING_ROWS), max_languages=2
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, sample_dir)
        .join(docs_df, "doc_id")
        .filter("held_out")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.95
    )
