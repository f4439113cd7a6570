"""Synthetic source data covering each report's edge cases, with hand-computed expected results."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from careloom.analytics import queries as analytics
from careloom.clinical import queries as clinical
from careloom.extracts import queries as extracts
from careloom.quality import queries as quality
from careloom.vocabulary import queries as vocabulary
from tests.hospitals import (
    BLOCKED_PATIENT,
    BLOCKED_STAY,
    INFINITY,
    NAN,
    make_concept,
    make_relationship,
    make_standard_concept,
)


@dataclass
class Example:
    """Source ``tables`` and the ``expected`` output rows after applying the ``where`` filter."""

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    where: str = "true"


EXAMPLES: dict[Callable, Example] = {}


def register_example(query, expected, where="true", **tables):
    EXAMPLES[query] = Example(tables, expected, where)


def date_at(day_offset):
    """Return 2022-01-01 plus ``day_offset`` days, or None if the offset is None."""
    return None if day_offset is None else date(2022, 1, 1) + timedelta(day_offset)


def timestamp_at(hours, microseconds=0):
    """Return the timestamp at the given offset from 2022-01-01 00:00."""
    return datetime(2022, 1, 1) + timedelta(hours=hours, microseconds=microseconds)


def stay(idpat, sej, start, end, born=None):
    return (idpat, sej, born, date_at(start), date_at(end))


def make_segment(sej, start, end, ward, *, entry="8", leave="8", care=None, idpat="P"):
    return (idpat, sej, 1, date_at(start), date_at(end), ward, entry, leave, care)


def coded(sej, code="A00", kind="DP", idpat="other"):
    return (idpat, sej, kind, code)


def result(time=None, value=1.0, *, order=1, test=1, unit=1):
    return (order, test, unit, time, value, None)


def make_cim10_concept(concept_id, code):
    return make_concept(concept_id, "Condition", "CIM10", code)


def retired(concept_id):
    return make_concept(concept_id, "Condition", "STD", str(concept_id), invalid="U")


def edges(kind, *pairs):
    return [
        make_relationship(source_id, target_id, kind) for source_id, target_id in pairs
    ]


BLOCKED_STAY_ROW = stay(BLOCKED_PATIENT, BLOCKED_STAY, 9, 0)
ONE_CONDITION = {
    "concept": [make_cim10_concept(1, "A0.0"), make_standard_concept(100, "Condition")],
    "concept_relationship": [make_relationship(1, 100, invalid="D")],
}

register_example(
    vocabulary.local_code_map,
    dict_mode_ent=[("8", "Home"), ("8", "Again"), (None, "None")],
    dict_lab_concepts=[(39, "Test", None, None)],
    dict_lab_units=[(1, "g"), (2, "g")],
    concept=[
        make_standard_concept(1, "Gender"),
        make_standard_concept(2, "Unit"),
        make_concept(3, "Visit", "STD", "3", "S", invalid="D"),
        make_concept(4, "Unit", "STD", "4"),
    ],
    code_mappings=[
        (' "GENDER:M"\N{NO-BREAK SPACE}', "LV_GENDER", 1, None),
        ("GENDER:F", "LV_GENDER", 2, None),
        ("8", "LV_VISIT_FROM", 3, None),
        ("039", "LV_MEASUREMENT", 2, None),
        *(("g", "LV_UNITS", target_id, None) for target_id in (2, 2, 4, 99, None)),
    ],
    expected=[
        ("LV_GENDER", "GENDER:M", 1, 1),
        ("LV_VISIT_FROM", "8", 3, 3),
        *(
            ("LV_DIAGNOSTIC_TYPE", diagnosis_type, None, None)
            for diagnosis_type in ("DP", "DR", "DAS", "DAD")
        ),
        ("LV_MEASUREMENT", "39", None, None),
        ("LV_UNITS", "g", 2, 2),
        ("LV_UNITS", "g", 4, None),
        ("LV_UNITS", "g", 99, None),
    ],
)

CODES_IN_USE = {
    "concept": [
        make_cim10_concept(1, "A0.0"),
        make_standard_concept(100, "Condition"),
        make_standard_concept(101, "Observation"),
    ],
    "concept_relationship": edges("Maps to", (1, 100), (1, 101)),
    "diag": [
        coded("S", code) for code in ["A00"] * 3 + ["a00", "a00", "Z", "Z", "", None]
    ],
    "dict_lab_concepts": [(1, "Used", None, None), (2, "Unused", None, None)],
    "lab_results": [result(), result(), result(test=7)],
}
register_example(
    vocabulary.mapping_coverage,
    **CODES_IN_USE,
    expected=[("LV_CIM10", 4, 1, 8, 3, 3 / 8), ("LV_MEASUREMENT", 1, 0, 2, 0, 0.0)],
)
register_example(
    vocabulary.unmapped_code_worklist,
    **CODES_IN_USE,
    expected=[
        ("LV_CIM10", "Z", 2, 1, 0.4),
        ("LV_CIM10", "a00", 2, 2, 0.8),
        ("LV_CIM10", "", 1, 3, 1.0),
        ("LV_MEASUREMENT", "1", 2, 1, 1.0),
    ],
)

register_example(
    vocabulary.mapping_file_audit,
    dict_mode_ent=[("8", "Home")],
    dict_lab_concepts=[(39, "Test", None, None)],
    concept=[
        make_standard_concept(1, "Measurement"),
        make_standard_concept(2, "Unit"),
        make_concept(3, "Unit", "STD", "3", "C"),
    ],
    code_mappings=[
        *(
            ("39", "LV_MEASUREMENT", target_id, None)
            for target_id in (1, 2, 3, 4, None)
        ),
        ('\t"39"', " LV_MEASUREMENT", 1, None),
        ("039", "LV_MEASUREMENT", 4, None),
        ("8", "LV_VISIT_FROM", 1, None),
        ('""', "ELSEWHERE", 1, None),
    ],
    expected=[
        ("LV_MEASUREMENT", "39", 1, 2, "ok"),
        ("LV_MEASUREMENT", "39", 2, 1, "wrong_domain"),
        ("LV_MEASUREMENT", "39", 3, 1, "not_standard"),
        ("LV_MEASUREMENT", "39", 4, 1, "unknown_target"),
        ("LV_MEASUREMENT", "39", None, 1, "incomplete"),
        ("LV_MEASUREMENT", "039", 4, 1, "unknown_code"),
        ("LV_VISIT_FROM", "8", 1, 1, "unknown_vocabulary"),
        ("ELSEWHERE", None, 1, 1, "incomplete"),
    ],
)

register_example(
    vocabulary.expired_mapping_usage,
    concept=[make_cim10_concept(1, "A0.0")],
    concept_relationship=[
        make_relationship(1, 100, period=(date_at(10), date_at(20))),
        make_relationship(1, 101, invalid="D"),
    ],
    rss=[
        *(stay("P", f"S{n}", n, 50) for n in (9, 10, 20, 21)),
        stay("P", "S", None, None),
        BLOCKED_STAY_ROW,
    ],
    diag=[coded(sej) for sej in ("S9", "S10", "S20", "S21", "S21", "S", BLOCKED_STAY)],
    expected=[(1, 100, "A00", 5, 3, date_at(9))],
)

register_example(
    vocabulary.concept_replacement_resolution,
    concept=[
        *map(retired, range(1, 9)),
        *(make_standard_concept(n, "Condition") for n in (20, 21, 22)),
    ],
    concept_relationship=[
        *edges(
            "Concept replaced by", (1, 2), (2, 22), (2, 21), (3, 2), (3, 22), (21, 20)
        ),
        *edges(
            "Concept replaced by", (4, 5), (5, 4), (6, 99), (99, 20), (8, 4), (8, 1)
        ),
        make_relationship(7, 20, "Concept replaced by", invalid="D"),
    ],
    expected=[
        (1, 21, 2),
        (2, 21, 1),
        (3, 22, 1),
        *((n, None, None) for n in range(4, 8)),
        (8, 21, 3),
    ],
)

register_example(
    vocabulary.diagnosis_fallback_mapping,
    concept=[
        *(
            make_cim10_concept(n, code)
            for n, code in enumerate(["A0", "A0.1", "B", "C", "D0", "D1"], start=1)
        ),
        *(make_standard_concept(n, "Condition") for n in (100, 101, 102)),
    ],
    concept_relationship=[
        *edges("Maps to", (1, 100), (3, 101), (4, 102)),
        *edges("Is a", (2, 1), (2, 3), (3, 4), (5, 6), (6, 5)),
        make_relationship(5, 1, "Is a", invalid="D"),
    ],
    diag=[coded("S", code) for code in ("A0", "a0 ", "A019", "A019", "D0", "Z", None)],
    expected=[
        ("a0 ", 100, 0, 1),
        ("A019", 100, 1, 2),
        ("A019", 101, 1, 2),
        ("D0", None, None, 1),
        ("Z", None, None, 1),
    ],
)

register_example(
    vocabulary.condition_hierarchy_counts,
    concept=[
        make_cim10_concept(1, "A"),
        make_cim10_concept(2, "B"),
        *(make_standard_concept(n, "Condition") for n in range(100, 105)),
    ],
    concept_relationship=[
        *edges("Maps to", (1, 100), (1, 101), (2, 102)),
        *edges("Is a", (100, 102), (101, 102), (102, 103), (103, 102), (103, 999)),
        make_relationship(103, 104, "Is a", invalid="D"),
    ],
    diag=[
        coded("S", code, idpat=idpat)
        for code, idpat in ["AP", "AP", "BP", "BQ", ("A", None)]
    ],
    expected=[(100, 2, 2, 1), (101, 2, 2, 1), (102, 2, 4, 2), (103, 0, 4, 2)],
)

register_example(
    quality.check_source_references,
    rss=[
        stay("P", "S", 0, 1),
        stay("P", "S", 0, 1),
        BLOCKED_STAY_ROW,
        stay("P", None, 0, 1),
    ],
    rum=[
        make_segment("S", 0, 1, "U"),
        make_segment("s", 0, 1, "U", entry=None, leave="5"),
    ],
    diag=[coded("S"), coded(None), coded(None)],
    dict_mode_ent=[("8", "Home"), (None, "None")],
    dict_mode_sor=[("8", "Home")],
    lab_demands=[(1, "P", "S ")],
    dict_lab_concepts=[(1, "Test", None, None)],
    dict_lab_units=[(1, "g")],
    lab_results=[result(), result(order=-2, test=3, unit=None)],
    expected=[
        ("rum", "sej", "s", 1),
        ("diag", "sej", None, 2),
        ("lab_demands", "sej", "S ", 1),
        ("rss", "sej", BLOCKED_STAY, 1),
        ("rss", "sej", None, 1),
        ("rss", "idpat", BLOCKED_PATIENT, 1),
        ("rum", "rummodeentree", None, 1),
        ("rum", "rummodesortie", "5", 1),
        ("lab_results", "demand_id", "-2", 1),
        ("lab_results", "concept_id", "3", 1),
        ("lab_results", "unit_id", None, 1),
    ],
)

register_example(
    quality.stay_date_audit,
    rss=[
        *(stay("P", "adjacent", *days) for days in [(0, 2), (3, 5)]),
        *(stay("P", "gap", *days) for days in [(0, 4), (1, 2), (6, 7), (10, 10)]),
        *[stay("P", "reversed", 5, 1)] * 2,
        stay("P", "lone", 3, None),
        BLOCKED_STAY_ROW,
    ],
    expected=[
        ("P", "gap", date_at(0), date_at(10), 4, 0, 0, 3),
        ("P", "reversed", date_at(1), date_at(5), 2, 2, 0, 0),
        ("P", "lone", None, date_at(3), 1, 0, 1, None),
    ],
)

register_example(
    quality.lab_date_plausibility,
    rss=[stay("P", "S", 2, 3, date_at(5)), stay("P", "fine", 2, 3, date_at(1))],
    lab_demands=[(1, "other", "S"), (2, "P", "fine")],
    lab_results=[
        *map(
            result,
            [
                timestamp_at(24, -1),
                timestamp_at(24),
                timestamp_at(48, -1),
                timestamp_at(48),
                timestamp_at(96, -1),
                timestamp_at(96),
                None,
            ],
        ),
        result(timestamp_at(50), order=2),
    ],
    expected=[("P", "S", 7, 3, 1, 1)],
)

register_example(
    quality.lab_unit_consistency,
    dict_lab_units=[(1, "g"), (2, "g"), (3, "G"), (4, None)],
    lab_results=[
        *(
            result(value=v, unit=u)
            for v, u in [(1.0, 1), (2.0, 2), (4.0, 3), (8.0, 3), (9.0, 4)]
        ),
        result(value=NAN),
        *(result(value=v, unit=u, test=2) for v, u in [(0.0, 1), (0.0, 1), (5.0, 3)]),
        *(result(unit=unit, test=3) for unit in (1, 2)),
    ],
    expected=[
        (1, "G", 2, 0.5, 6.0, True, 1.0),
        (1, "g", 2, 0.5, 1.5, False, 0.25),
        (2, "g", 2, 2 / 3, 0.0, True, None),
        (2, "G", 1, 1 / 3, 5.0, False, None),
    ],
)

register_example(
    quality.source_column_profile,
    lab_results=[
        (None, 1, 1, timestamp_at(0, n % 2), value, text)
        for n, (value, text) in enumerate(
            [
                (0.0, ""),
                (-0.0, ""),
                (NAN, "é\N{GRINNING FACE}"),
                (NAN, " "),
                (NAN, None),
            ]
        )
    ],
    where="table_name = 'lab_results' OR column_name = 'um'",
    expected=[
        ("rum", "um", 0, 0, 0, 0, 0, None),
        ("lab_results", "demand_id", 5, 5, 0, 0, None, None),
        ("lab_results", "concept_id", 5, 0, 1, 5, None, None),
        ("lab_results", "unit_id", 5, 0, 1, 5, None, None),
        ("lab_results", "date_result", 5, 0, 2, 3, None, None),
        ("lab_results", "value", 5, 0, 2, 3, None, None),
        ("lab_results", "verbatim", 5, 1, 3, 2, 2, 2),
    ],
)

register_example(
    extracts.extract_procedures,
    rss=[
        stay("P", "S", 7, 3),
        stay("P", "S", 5, 9),
        stay("P", "no segment", 0, 1),
        BLOCKED_STAY_ROW,
    ],
    rum=[
        make_segment("S", 0, 1, "U"),
        make_segment("S", 1, 2, "V"),
        make_segment(BLOCKED_STAY, 0, 1, "U"),
    ],
    diag=[coded("S"), coded("S", kind=None), coded("no segment"), coded(BLOCKED_STAY)],
    expected=[("P", "S", "A00", date_at(3))] * 2,
)

register_example(
    clinical.care_site_load,
    concept=[make_concept(2_000_000_001, "Ward", "LV_WARD", "b", name="Cardiologie")],
    rum=[
        *(make_segment("S", 0, 1, "b", care=care_type) for care_type in ("HJ", "HC")),
        *(
            make_segment("S", 0, 1, "C", care=care_type)
            for care_type in (None, None, "SE")
        ),
        make_segment("S", 0, 1, None, care="HC"),
    ],
    expected=[(1, "Unité C", "C", "SE"), (2, "Cardiologie", "b", "HC")],
)

register_example(
    clinical.visit_detail_load,
    rss=[stay("Q", "S", 0, 9), stay("P", "shared", 0, 1), stay("Q", "shared", 0, 1)],
    rum=[
        *(
            make_segment("S", *args)
            for args in [(3, 1, "a"), (1, 3, "a"), (1, 3, "B"), (1, 3, None)]
        ),
        make_segment("S", 0, None, "lone"),
        make_segment("shared", 0, 1, "a"),
    ],
    expected=[
        ("S", 1, "Q", date_at(1), date_at(3), "B", "8", "8", None),
        ("S", 2, "Q", date_at(1), date_at(3), "a", "8", "8", "B"),
        ("S", 3, "Q", date_at(1), date_at(3), None, "8", "8", "a"),
        ("S", 4, "Q", None, date_at(0), "lone", "8", "8", None),
    ],
)

register_example(
    clinical.observation_period_load,
    rss=[
        *[stay("P", "S", 5, 6)] * 2,
        stay("P", "undated", None, None),
        stay("Q", "T", 4, None),
        stay("R", "U", None, None),
    ],
    lab_demands=[(1, "R", "undated"), (2, "P", None)],
    lab_results=[result(timestamp_at(10 * 24, -1)), result(timestamp_at(0), order=2)],
    expected=[("P", date_at(5), date_at(9), 5, 2), ("Q", date_at(4), date_at(4), 1, 1)],
)

register_example(
    clinical.condition_era_load,
    **ONE_CONDITION,
    rss=[
        stay("P", "long", 0, 50),
        stay("P", "nested", 1, 2),
        stay("P", "after 30 days", 80, 81),
        stay("P", "without it", 90, 100),
        stay("P", "after 31 days", 112, 112),
        stay("P", "lone", 113, None),
    ],
    diag=[
        *map(
            coded, ["long", "long", "nested", "after 30 days", "after 31 days", "lone"]
        )
    ],
    expected=[
        ("P", 100, date_at(0), date_at(81), 3),
        ("P", 100, date_at(112), date_at(112), 1),
    ],
)

register_example(
    clinical.death_load,
    rss=[
        *(stay("P", *args) for args in [("A", 0, 5), ("B", 5, 5), ("C", 6, 7)]),
        stay("Q", "tie", 0, 1),
        stay("R", "no end", None, 1),
    ],
    rum=[
        make_segment("A", 4, 5, "U"),
        *(
            make_segment(sej, None, 5, "U", leave="9")
            for sej in ("A", "B", "C", "no end")
        ),
        *(make_segment("tie", 0, 1, "U", leave=mode) for mode in "98"),
    ],
    diag=[
        coded("A", "a"),
        coded("A", "Z"),
        coded("A", None),
        coded("A", "B", "DR"),
        coded("B"),
    ],
    expected=[("P", "A", date_at(5), "Z", 1)],
)

register_example(
    analytics.readmissions_30_day,
    rss=[
        stay("P", *args)
        for args in [
            ("A", 0, 5),
            ("B", 5, 6),
            ("c", 36, 36),
            ("D", 36, 40),
            ("lone", 20, None),
        ]
    ],
    expected=[
        ("P", "A", date_at(5), "D", 31, False),
        ("P", "B", date_at(6), "D", 30, True),
        ("P", "c", date_at(36), None, None, False),
        ("P", "D", date_at(40), None, None, False),
    ],
)

register_example(
    analytics.stay_activity_totals,
    rss=[
        stay("P", "A", -1, 0),
        stay("P", "B", 0, 4),
        stay("Q", "C", 3, 3),
        stay("Q", "D", 3, None),
    ],
    rum=[
        make_segment("A", 0, 0, "U"),
        *(
            make_segment("B", start, 4, ward)
            for start, ward in [(0, "V"), (0, "U"), (None, "T")]
        ),
    ],
    expected=[
        ("year_ward", 2021, "U", 1, 1, 1, 1.0),
        ("year_ward", 2022, "U", 1, 1, 4, 4.0),
        ("year_ward", 2022, None, 1, 1, 0, 0.0),
        ("year", 2021, None, 1, 1, 1, 1.0),
        ("year", 2022, None, 2, 2, 4, 2.0),
        ("ward", None, "U", 2, 1, 5, 2.5),
        ("ward", None, None, 1, 1, 0, 0.0),
        ("all", None, None, 3, 2, 5, 1.0),
    ],
)

register_example(
    analytics.daily_ward_census,
    rum=[
        *(
            make_segment("A", *days, "U")
            for days in [(0, 1), (2, 1), (0, 2), (3, 4), (6, 6), (7, None)]
        ),
        make_segment("A", 0, 1, "V"),
        make_segment(BLOCKED_STAY, 1, 2, "U", idpat=BLOCKED_PATIENT),
    ],
    expected=[
        ("U", date_at(0), 1, 1),
        ("U", date_at(1), 2, 1),
        ("U", date_at(3), 1, 1),
        ("V", date_at(0), 1, 1),
    ],
)

register_example(
    analytics.ward_transfer_flows,
    rum=[
        *(
            make_segment("A", *args)
            for args in [(0, 1, "U"), (3, 1, "U"), (9, 9, "V"), (10, 15, "U")]
        ),
        *(
            make_segment("A", *args)
            for args in [(10, 15, "U"), (11, 12, None), (14, 20, "V")]
        ),
        *(make_segment("B", 0, 4, ward) for ward in "aU"),
    ],
    expected=[
        ("U", "V", 2, 1, 2 / 3, 3.5),
        ("U", "a", 1, 1, 1 / 3, 4.0),
        ("V", "U", 1, 1, 1.0, 0.0),
    ],
)

register_example(
    analytics.incident_condition_cohorts,
    **ONE_CONDITION,
    rss=[
        *(stay(f"P{n}", f"first of {n}", 0, 1) for n in (364, 365, 366)),
        *(stay(f"P{n}", f"case {n}", n, 370) for n in (364, 365, 366)),
        stay("P364", "case again", 500, 501),
        stay("P365", "same day", 365, 400),
        stay("P365", "day before", 364, 364),
    ],
    diag=[*map(coded, ["case 364", "case 365", "case 366", "case again"])],
    expected=[
        (100, "P365", date_at(365), 365, 2, date_at(400)),
        (100, "P366", date_at(366), 366, 0, date_at(370)),
    ],
)

register_example(
    analytics.stay_lab_summary,
    dict_lab_concepts=[(1, "Test", 2.0, 5.0), (2, "Reversed", 5.0, 2.0)],
    lab_demands=[(1, "P", "S"), (2, "P", "S"), (3, "P", None)],
    lab_results=[
        *(result(timestamp_at(0), value) for value in (5.0, 2.0)),
        *(result(timestamp_at(1), value) for value in (1.9, 5.1, 5.1, INFINITY)),
        *(result(timestamp_at(2), value, order=2) for value in (4.0, 3.0)),
        result(None, 0.0),
        result(timestamp_at(9), order=3),
        result(timestamp_at(9), unit=None),
        result(timestamp_at(9), 3.0, test=2),
    ],
    expected=[
        ("S", 1, 1, 7, timestamp_at(0), 2.0, 4.0, 1.9, 5.1, 3),
        ("S", 2, 1, 1, timestamp_at(9), 3.0, 3.0, 3.0, 3.0, 1),
    ],
)

register_example(
    analytics.lab_delta_check,
    lab_demands=[(1, "P", None), (2, "P", "S")],
    lab_results=[
        result(timestamp_at(0), 1.0),
        result(timestamp_at(1), 0.0),
        result(timestamp_at(2), 50.0, unit=2),
        *[result(timestamp_at(48), 2.0, order=2)] * 2,
        result(timestamp_at(96, 1), 8.0),
        result(timestamp_at(97), 15.99),
        *(result(timestamp_at(200), value) for value in (12.0, 3.0)),
        result(timestamp_at(201), 6.0),
    ],
    expected=[
        ("P", 1, 1, timestamp_at(48), 2.0, timestamp_at(0), 1.0, 2.0),
        ("P", 1, 1, timestamp_at(200), 12.0, timestamp_at(200), 3.0, 4.0),
        ("P", 1, 1, timestamp_at(201), 6.0, timestamp_at(200), 12.0, 0.5),
    ],
)

register_example(
    analytics.admission_baseline_labs,
    rss=[stay("P", f"day {n}", n, 99) for n in (0, 1, 90, 91)],
    lab_demands=[(1, "P", None)],
    lab_results=[
        result(timestamp_at(0), 9.0),
        *(
            result(timestamp_at(24, -1), v, unit=u)
            for v, u in [(1.0, 1), (2.0, None), (2.0, 3), (2.0, 2)]
        ),
        result(timestamp_at(30), NAN),
    ],
    expected=[
        ("P", "day 1", 1, timestamp_at(24, -1), 2.0, 2, 1),
        ("P", "day 90", 1, timestamp_at(24, -1), 2.0, 2, 90),
    ],
)
