import pyarrow.parquet as pq
import pytest

from careloom.llm import queries
from careloom.llm.decontamination import drop_contaminated, find_benchmark_leaks
from careloom.schemas import LONG, TEXT, literal_table, schema_of
from tests.comparison import collect_sorted_rows
from tests.fixtures import MULTI_PARTITION_CONF, configured
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{a} walks {x} {unit} to meet {b} and then {a2} turns back while {b2} waits for {x2} {unit2}."
ORIGINAL_SLOT_VALUES = {"a": "Ann", "b": "Bob", "x": "12", "unit": "miles"}
OTHER = {"a": "Chloé", "b": "Dev", "x": "3.5", "unit": "km"}
LONGER_SLOT_VALUES = {
    "a": "Mary Jane",
    "b": "Jean-Luc O'Hara",
    "x": "twenty-five",
    "unit": "km",
}
TITLED_TEMPLATE = "who led the {} into the {} during that long winter when no supplies could reach the coast"
DENSE_START_TEMPLATE = (
    "{} has {} kg, {} has {} kg and {} has {} kg. How many kg do they have?"
)
DENSE_END_TEMPLATE = (
    "put these weights into rising order: {} kg, {} kg, {} kg, {} kg, {} kg, {} kg"
)
PASSAGE = generate_prose(1, 40)
SHORT = "which river runs past the mill"


def render_question(values, **overrides):
    return QUESTION_TEMPLATE.format(
        **values, **{f"{slot}2": v for slot, v in values.items()} | overrides
    )


def make_benchmark_df(spark, rows):
    return literal_table(spark, rows, schema_of(item_id=LONG, text=TEXT))


CASES = {
    "verbatim": (render_question(ORIGINAL_SLOT_VALUES), (1, False)),
    "other case and punctuation": (
        render_question(ORIGINAL_SLOT_VALUES).upper().replace(" ", " -\n"),
        (1, False),
    ),
    "other values": (render_question(OTHER), (1, True)),
    "number in words": (render_question(OTHER | {"x": "seven"}), (1, True)),
    "fillings of several words": (render_question(LONGER_SLOT_VALUES), (1, True)),
    "those after a heading": (
        f"Question\n{render_question(LONGER_SLOT_VALUES)}",
        (1, True),
    ),
    "a heading runs into a name": (f"Question {render_question(OTHER)}", (1, True)),
    "half a name changes midway": (
        render_question(LONGER_SLOT_VALUES, a2="Mary Sue"),
        None,
    ),
    "a name is turned round midway": (
        render_question(LONGER_SLOT_VALUES, a2="Jane Mary"),
        None,
    ),
    "fillings of fewer words": (TITLED_TEMPLATE.format("Scouts", "Alps"), (6, True)),
    "a few words around long names": ("who led the Scouts into the Alps during", None),
    "a name changes midway": (render_question(OTHER, a2="Eve"), None),
    "a number changes midway": (render_question(OTHER, x2="9"), None),
    "a unit changes midway": (render_question(OTHER, unit2="hours"), None),
    "two names become one": (render_question(OTHER | {"b": "Chloé"}), None),
    "a slot of another type": (render_question(OTHER | {"x": "Paris", "a": "7"}), None),
    "slots crowd the start": (
        DENSE_START_TEMPLATE.format("Joe", 4, "Sue", 9, "Max", 2),
        (7, True),
    ),
    "phrases crowd the start": (
        DENSE_START_TEMPLATE.format("Jo Lee", 4, "Al Wu", 9, "Max", 2),
        (7, True),
    ),
    "slots crowd the end": (
        DENSE_END_TEMPLATE.format(11, 12, 13, 14, 15, 11),
        (8, True),
    ),
    "crowded names become one": (
        DENSE_START_TEMPLATE.format("Max", 4, "Sue", 9, "Max", 2),
        None,
    ),
    "a crowded number changes": (
        DENSE_END_TEMPLATE.format(11, 12, 13, 14, 15, 16),
        None,
    ),
    "crowded slots alone": (
        "we sold 1 kg, 2 kg, 3 kg, 4 kg, 5 kg, 1 kg, 7 kg, 8 kg",
        None,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[5:18]), (2, False)),
    "twelve words": (" ".join(PASSAGE.split()[5:17]), None),
    "far into a long text": (
        f"{generate_prose(7, 80_000)} {PASSAGE} {PASSAGE}",
        (2, False),
    ),
    "short item": (SHORT, (3, False)),
    "part of a short item": (SHORT[6:], None),
    "item too short to tell": ("yes it is", None),
}
BENCHMARK_ITEMS = [
    (1, render_question(ORIGINAL_SLOT_VALUES)),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, SHORT),
]
BENCHMARK_ITEMS += [(4, "yes it is"), (5, None)]
BENCHMARK_ITEMS += [
    (
        6,
        TITLED_TEMPLATE.format(
            "Royal Northern Mountain Guard", "Great Eastern Salt Desert"
        ),
    )
]
BENCHMARK_ITEMS += [(7, DENSE_START_TEMPLATE.format("Tom", 3, "Ann", 5, "Bob", 7))]
BENCHMARK_ITEMS += [(8, DENSE_END_TEMPLATE.format(8, 3, 5, 9, 4, 8))]
ROWS = [(n, f"xq yq {text} zq") for n, (text, _) in enumerate(CASES.values())]


@pytest.fixture(scope="module")
def leaks(spark):
    with configured(spark, MULTI_PARTITION_CONF):
        docs_df = make_documents_df(spark, ROWS + ROWS[:1] + make_edge_case_rows())
        return find_benchmark_leaks(
            docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()


@pytest.mark.parametrize(("doc_id", "case"), list(enumerate(CASES)))
def test_detects_expected_leaks(leaks, doc_id, case):
    actual = [
        (leak.item_id, leak.reparameterised) for leak in leaks if leak.doc_id == doc_id
    ]
    assert actual == ([CASES[case][1]] if CASES[case][1] else [])


def test_reports_leak_offsets_and_ignores_edge_case_rows(leaks):
    (leak,) = (leak for leak in leaks if leak.doc_id == 2)
    assert ROWS[2][1][leak.start : leak.end] == render_question(OTHER)[:-1]
    assert leak.n_matched == leak.item_words == 18
    assert all(leak.doc_id < len(ROWS) for leak in leaks)


def test_match_spans_all_dense_slots(leaks):
    doc_id = list(CASES).index("slots crowd the start")
    (leak,) = (leak for leak in leaks if leak.doc_id == doc_id)
    assert f"xq yq {ROWS[doc_id][1][leak.start : leak.end]}? zq" == ROWS[doc_id][1]
    assert leak.n_matched == leak.item_words == 19


def test_texts_with_duplicate_ids_bind_slots_independently(spark):
    docs_df = make_documents_df(
        spark, [(1, render_question(OTHER)), (1, render_question(OTHER | {"a": "Eve"}))]
    )
    leaks_df = find_benchmark_leaks(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(1, 1)]


def test_drops_only_contaminated_documents(spark):
    result_df = drop_contaminated(
        make_documents_df(spark, ROWS + make_edge_case_rows()),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    clean_rows = [
        row for row, (_, leak) in zip(ROWS, CASES.values(), strict=True) if not leak
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        make_documents_df(spark, clean_rows + make_edge_case_rows())
    )


@pytest.mark.parametrize(("rows", "items"), [([], BENCHMARK_ITEMS), (ROWS[:2], [])])
def test_empty_tables(spark, rows, items):
    assert (
        collect_sorted_rows(
            find_benchmark_leaks(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            )
        )
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items)) for row in rows
    ]
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == sorted(expected)
