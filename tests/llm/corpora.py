"""Small corpora for tests. All texts, names and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro".split(),
    "bb": "sch tz ung ach ein ich pf ü ö heit ver ber".split(),
    "cc": "да не по ко ст ов ми лу жи ры".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *"score spans start end size fingerprint component_id node unit bucket chunk offset".split(),
    *"data features is_positive redacted plan source_key rate unwanted_id row key count".split(),
]


def generate_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate a single line of sentences in a synthetic language."""
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def generate_low_quality_text(seed: int) -> str:
    """Generate prose corrupted with uppercasing, repeated words or extra symbols."""
    words = generate_prose(seed, 40 + seed % 100).split()
    corruptions = [
        lambda w: w.upper() + "!!",
        lambda w: " ".join([w] * 9),
        lambda w: f"<{w}> ##",
    ]
    return " ".join(map(corruptions[seed % 3], words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices("qvwxyz", k=9))
    return " ".join(words)


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows of ``doc_id``, ``text`` and optional ``lang``, ``source``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    return table.set_column(
        4, "n_chars", pc.utf8_length(table["text"]).cast(pa.int64())
    )


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with all ``CONFLICTING_COLUMNS`` added."""
    docs_df = spark.createDataFrame(make_document_table(rows)).repartition(3)
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering nulls in each column, empty, blank and long texts, and duplicates."""
    duplicate_row = (first_id + 5, generate_prose(first_id, 80), "aa", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "aa", "web"),
        (first_id + 2, " \t\n", None, "web"),
        (first_id + 3, "12 \N{GRINNING FACE} \0 !", "aa", None),
        (first_id + 4, generate_prose(first_id + 4, 70_000), "aa", "web"),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(first_id + 6, 80), "aa", "web"),
    ]
