"""Source tables for tests. All patients, codes and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from careloom.schemas import SOURCE_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
DEFAULT_VALIDITY_PERIOD = (date(1970, 1, 1), date(2099, 12, 31))
BLOCKED_PATIENT = "P000000002"
BLOCKED_STAY = "S0000000002"

parse_date = date.fromisoformat
parse_datetime = datetime.fromisoformat


def write_source(source_dir: Path, **tables: list[tuple]) -> str:
    """Write every source table as Parquet, using an empty table for any not provided."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, source_dir / f"{name}.parquet")
    return str(source_dir)


def make_concept(
    concept_id, domain, vocabulary, code, standard=None, *, name=None, invalid=None
):
    """Build a ``concept`` row."""
    return (
        concept_id,
        name,
        domain,
        vocabulary,
        "Class",
        standard,
        code,
        *DEFAULT_VALIDITY_PERIOD,
        invalid,
    )


def make_standard_concept(concept_id, domain, name=None):
    """Build a ``concept`` row for a standard concept."""
    return make_concept(concept_id, domain, "STD", str(concept_id), "S", name=name)


def make_relationship(
    source_id,
    target_id,
    relationship_id="Maps to",
    *,
    period=DEFAULT_VALIDITY_PERIOD,
    invalid=None,
):
    """Build a ``concept_relationship`` row."""
    return (source_id, target_id, relationship_id, *period, invalid)


# A dataset small enough to verify by hand. Tests run it with the blocklist (P2, S5).
SMALL_BLOCKLIST = [("P2", "S5")]
SMALL_HOSPITAL = {
    "rss": [
        (
            "P1",
            "S1",
            parse_date("1980-05-02"),
            parse_date("2024-01-10"),
            parse_date("2024-01-12"),
        ),
        (
            "P1",
            "S1",
            parse_date("1980-05-01"),
            parse_date("2024-01-20"),
            parse_date("2024-01-15"),
        ),
        (
            "P1",
            "S2",
            parse_date("1980-05-02"),
            parse_date("2023-06-01"),
            parse_date("2023-06-03"),
        ),
        ("P2", "S3", parse_date("1990-12-31"), parse_date("2024-02-01"), None),
        (
            "P3",
            "S4",
            parse_date("1970-01-01"),
            parse_date("2024-03-01"),
            parse_date("2024-03-02"),
        ),
        (
            "P2",
            "S5",
            parse_date("1990-12-31"),
            parse_date("2024-04-01"),
            parse_date("2024-04-02"),
        ),
    ],
    "rum": [
        (
            "P1",
            "S1",
            1,
            parse_date("2024-01-10"),
            parse_date("2024-01-12"),
            "U1",
            "8",
            "6",
            "HC",
        ),
        (
            "P1",
            "S1",
            1,
            parse_date("2024-01-15"),
            parse_date("2024-01-20"),
            "U2",
            "6",
            "8",
            "HC",
        ),
        (
            "P1",
            "S2",
            2,
            parse_date("2024-06-03"),
            parse_date("2023-06-01"),
            "U1",
            "8",
            "8",
            "HC",
        ),
        (
            "P2",
            "S3",
            3,
            parse_date("2024-02-01"),
            parse_date("2024-02-02"),
            "U1",
            "7",
            "6",
            "HC",
        ),
        ("P2", "S3", 1, None, None, "U3", "6", "9", "HC"),
        (
            "P2",
            "S5",
            1,
            parse_date("2024-04-01"),
            parse_date("2024-04-02"),
            "U1",
            "8",
            "8",
            "HC",
        ),
        (
            "P4",
            "S6",
            1,
            parse_date("2024-05-01"),
            parse_date("2024-05-02"),
            "U1",
            "8",
            "8",
            "HC",
        ),
    ],
    "diag": [
        ("P1", "S1", "DP", "A001"),
        ("P1", "S1", "DAS", "B002"),
        ("P1", "S1", "XX", "Z511"),
        ("P1", "S2", "DR", "Q999"),
        ("P1", "S2", "XX", "A001"),
        ("P2", "S3", "DAD", "R003"),
        ("P2", "S3", "DAS", "N004"),
        ("P3", "S4", "DP", "A001"),
        ("P2", "S5", "DP", "A001"),
    ],
    "lab_demands": [(1, "P9", "S1"), (2, "P2", "S5")],
    "lab_results": [
        (1, 1, 1, parse_datetime("2024-01-11 08:30"), 5.5, "5,5"),
        (1, 25, 2, parse_datetime("2024-01-11 09:00"), None, "positive"),
        (2, 1, 1, parse_datetime("2024-04-01 10:00"), 7.0, "7"),
        (1, 1, None, parse_datetime("2024-01-12 08:00"), 6.0, "6"),
    ],
    "dict_lab_units": [(1, "mmol/L"), (2, "arb")],
    "dict_lab_concepts": [(1, "Test A", 2.5, 7.5), (25, "Test B", None, None)],
    "dict_mode_ent": [("6", "Ward"), ("7", "Hospital"), ("8", "Home")],
    "dict_mode_sor": [("6", "Ward"), ("8", "Home"), ("9", "Death")],
    "code_mappings": [
        ("GENDER:M", "LV_GENDER", 401, "STD"),
        ("GENDER:F", "LV_GENDER", 402, "STD"),
        ("DP", "LV_DIAGNOSTIC_TYPE", 501, "STD"),
        ("DR", "LV_DIAGNOSTIC_TYPE", 501, "STD"),
        ("DAS", "LV_DIAGNOSTIC_TYPE", 502, "STD"),
        ("DAD", "LV_DIAGNOSTIC_TYPE", 502, "STD"),
        ("1", "LV_MEASUREMENT", 601, "STD"),
        ("mmol/L", "LV_UNITS", 701, "STD"),
    ],
    "concept": [
        make_concept(11, "Condition", "CIM10", "A00.1"),
        make_concept(12, "Condition", "CIM10", "B00.2"),
        make_concept(13, "Condition", "CIM10", "Z51.1"),
        make_concept(14, "Condition", "CIM10", "R00.3"),
        make_concept(15, "Condition", "CIM10", "N00.4"),
        *(
            make_standard_concept(concept_id, "Condition")
            for concept_id in (101, 102, 103)
        ),
        make_concept(104, "Condition", "STD", "104"),
        make_standard_concept(201, "Procedure"),
        make_standard_concept(301, "Observation"),
        *(make_standard_concept(concept_id, "Gender") for concept_id in (401, 402)),
        *(
            make_standard_concept(concept_id, "Condition Status")
            for concept_id in (501, 502)
        ),
        make_standard_concept(601, "Measurement"),
        make_standard_concept(701, "Unit"),
    ],
    "concept_relationship": [
        make_relationship(11, 101),
        make_relationship(12, 102),
        make_relationship(12, 103),
        make_relationship(13, 201),
        make_relationship(14, 301),
        make_relationship(15, 104),
    ],
}

# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_KEYS = ["", " ", "é", "\N{HALFWIDTH WHITE CIRCLE}", "\N{GRINNING FACE}"]
_CODES = ["A001", "A002", "A00", "B10", "B101", "C20", "Z511", "R03", "N04", "Q9"]
_EDGE_CASE_CODES = ["a00.1", " B101", "A0019", "A00.1", "B1", "..", *_EDGE_CASE_KEYS]
_ESCAPES = [
    "\\N",
    "\\\\N",
    "\\",
    "\\t",
    "\\_",
    "a\tb",
    "a\nb",
    "a\r\nb\r",
    " pad ",
    '"q"',
]
_NUMBERS = ["<0,5", "<= 1.25", " >=-3 ", "=7", "12", "-0"]
_MALFORMED_NUMBERS = [
    "1,",
    ",5",
    "1,2,3",
    "1\n",
    "=<1",
    "1e3",
    "\N{ARABIC-INDIC DIGIT THREE}",
]
EDGE_CASE_TEXTS = [*_EDGE_CASE_KEYS, *_ESCAPES, *_NUMBERS, *_MALFORMED_NUMBERS]


def generate_messy_hospital(seed: int) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many nulls, ties, duplicates and unmatched keys."""
    rng = _RandomGenerator(seed)
    stays = _generate_stays(rng)
    return {
        **_generate_discharge_tables(rng, stays),
        **_generate_laboratory_tables(rng, stays),
        **_generate_vocabulary_tables(rng),
    }


class _RandomGenerator(random.Random):
    def maybe(self, value):
        """Return None with 8% probability, otherwise ``value``."""
        return None if self.random() < 0.08 else value

    def any_of(self, values):
        return self.maybe(self.choice(values))

    def mostly(self, value, alternatives):
        return self.any_of(alternatives) if self.random() < 0.06 else self.maybe(value)

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows


def _generate_stays(rng):
    patient_ids = [
        *(f"P{i}" for i in range(14)),
        "p1",
        "P1 ",
        "P000000001",
        *_EDGE_CASE_KEYS,
    ]
    stay_ids = [
        *(f"S{i}" for i in range(130)),
        "s1",
        "S1 ",
        BLOCKED_STAY,
        *_EDGE_CASE_KEYS,
    ]
    # Cluster dates around two year boundaries and the start of daylight saving time.
    base_dates = [
        parse_date("2022-12-20"),
        parse_date("2023-03-20"),
        parse_date("2023-12-15"),
        parse_date("2024-03-25"),
    ]
    return [(BLOCKED_PATIENT, BLOCKED_STAY, base_dates[0])] + [
        (
            rng.choice(patient_ids),
            stay_id,
            rng.choice(base_dates) + timedelta(rng.randrange(45)),
        )
        for stay_id in stay_ids
    ]


def _generate_discharge_tables(rng, stays):
    patient_ids = [patient_id for patient_id, _, _ in stays]
    birth_dates = [
        parse_date("1901-01-01"),
        parse_date("1949-12-31"),
        parse_date("1980-02-29"),
        parse_date("2024-02-01"),
    ]
    birth_date_by_patient = {
        patient_id: rng.choice(birth_dates) for patient_id in patient_ids
    }
    modes = ["6", "7", "8", "9", "9 ", ""]
    rss, rum, diag = [], [], []
    for patient_id, stay_id, start_date in stays:
        days = [start_date + timedelta(offset) for offset in range(6)]
        for table, max_rows in ((rss, 3), (rum, 4), (diag, 8)):
            for _ in range(rng.randint(0 if rng.random() < 0.3 else 1, max_rows)):
                keys = (rng.mostly(patient_id, patient_ids), rng.maybe(stay_id))
                dates = (rng.any_of(days), rng.any_of(days))
                if table is rss:
                    rss.append(
                        (
                            *keys,
                            rng.mostly(birth_date_by_patient[patient_id], birth_dates),
                            *dates,
                        )
                    )
                elif table is diag:
                    diagnosis_type = rng.any_of(
                        ["DP", "DP", "DR", "DAS", "DAS", "DAD", "dp", ""]
                    )
                    diag.append(
                        (
                            *keys,
                            diagnosis_type,
                            rng.any_of(_CODES * 4 + _EDGE_CASE_CODES),
                        )
                    )
                elif keys[0] != "P13":
                    ward = rng.any_of(["U1", "U2", "U3", "u1", *_EDGE_CASE_KEYS])
                    stay_modes = (
                        rng.any_of(modes),
                        rng.any_of(modes),
                        rng.any_of(["HC", "SE"]),
                    )
                    rum.append(
                        (
                            *keys,
                            rng.any_of([0, 1, 1, 2, 2, 3]),
                            *dates,
                            ward,
                            *stay_modes,
                        )
                    )
    mode_labels = [
        ("6", "b"),
        ("6", "a"),
        ("6", None),
        ("7", None),
        ("8", "c"),
        ("8", "c"),
        (None, "d"),
    ]
    return {
        "rss": rng.with_repeats(rss),
        "rum": rng.with_repeats(rum),
        "diag": rng.with_repeats(diag),
        "dict_mode_ent": mode_labels,
        "dict_mode_sor": [*mode_labels[3:], ("", ""), ("9", "e")],
    }


def _generate_laboratory_tables(rng, stays):
    finite_values = [0.0, -0.0, -1.0, 0.1, 0.1, 1.0, 2.0, 2.0, 4.0, 4.5, 9.0]
    values = [*finite_values, NAN, INFINITY, -INFINITY, None]
    orders, results = [], []
    for demand_id in range(-2, 150):
        patient_id, stay_id, start_date = rng.choice(stays)
        if rng.random() < 0.9:
            orders.append(
                (demand_id, rng.mostly(patient_id, ["P1"]), rng.mostly(stay_id, ["S?"]))
            )
        midnight = datetime.combine(start_date, datetime.min.time())
        for _ in range(400 if demand_id == 1 else rng.randrange(9)):
            offset = timedelta(
                days=rng.randrange(-3, 7),
                minutes=rng.choice([0, 0, 150, 720]),
                microseconds=rng.choice([0, 0, 0, 1, -1]),
            )
            ids = (
                rng.maybe(demand_id),
                rng.any_of(range(7)),
                rng.any_of([1, *range(7)]),
            )
            measurement = (rng.choice(values), rng.any_of(EDGE_CASE_TEXTS))
            results.append((*ids, rng.maybe(midnight + offset), *measurement))
    return {
        "lab_demands": orders,
        "lab_results": rng.with_repeats(results),
        "dict_lab_concepts": [
            (1, "Urée", 1.0, 4.0),
            (2, "Urée", 4.0, 1.0),
            (3, None, None, 2.0),
            (4, "", NAN, -INFINITY),
            (5, " SODIUM ", 0.0, NAN),
            (10, "Unused", None, None),
        ],
        "dict_lab_units": [(1, "µg"), (2, "μg"), (3, "µg"), (4, ""), (5, None)],
    }


def _generate_vocabulary_tables(rng):
    cim10_codes = "A00.1 A0.01 A00.2 A00 B10 B10.1 C20 Z51.1 R03 N04 A .".split()
    clinical_domains = ["Condition"] * 9 + ["Procedure"] * 3 + ["Observation"] * 2
    direct_mapping_domains = [
        "Gender",
        "Condition Status",
        "Measurement",
        "Unit",
        "Visit",
    ] * 3
    concepts = [
        *(
            make_concept(1 + i, "Condition", "CIM10", code)
            for i, code in enumerate(cim10_codes)
        ),
        make_concept(20, "Condition", "OTHER", "Q9"),
        *(
            make_standard_concept(100 + i, domain)
            for i, domain in enumerate(clinical_domains)
        ),
        *(
            make_concept(concept_id, "Condition", "STD", "old", invalid="U")
            for concept_id in range(114, 126)
        ),
        *(
            make_standard_concept(200 + i, domain, f"Urée {i}")
            for i, domain in enumerate(direct_mapping_domains)
        ),
        make_concept(2_000_000_004, "Metadata", "None", "LV_UNITS"),
        make_concept(2_000_000_003, "Metadata", "None", "LV_UNITS"),
        make_concept(2_000_000_007, "Condition", "LV_CIM10", "A001"),
        make_concept(2_000_000_008, "Unit", "LV_UNITS", "µg"),
        make_concept(2_000_000_009, "Unit", "LV_UNITS", "µg"),
        make_concept(2_000_000_010, "Ward", "LV_WARD", "U2", name="Kept name"),
    ]
    # IDs 126 and 127 have no row in the concept table.
    source_ids = [*range(1, 13), 20]
    clinical_ids = range(100, 128)
    edges = {
        *(
            (rng.choice(source_ids), rng.choice(range(100, 116)), "Maps to")
            for _ in range(20)
        ),
        *((rng.choice(source_ids), 127, "Maps to") for _ in range(2)),
        *((rng.choice(source_ids), rng.choice(source_ids), "Is a") for _ in range(14)),
        *(
            (rng.choice(clinical_ids), rng.choice(clinical_ids), "Is a")
            for _ in range(40)
        ),
        *(
            (rng.randrange(112, 127), rng.randrange(111, 127), "Concept replaced by")
            for _ in range(20)
        ),
    }
    periods = [
        DEFAULT_VALIDITY_PERIOD,
        (parse_date("2023-01-05"), parse_date("2024-01-05")),
    ]
    relationships = [
        make_relationship(
            *edge, period=rng.choice(periods), invalid=rng.choice([None] * 7 + ["D"])
        )
        for edge in sorted(edges)
    ]
    base_mappings = [
        *(("LV_GENDER", code, 200) for code in ("GENDER:M", "GENDER:F", "GENDER:F")),
        *(
            ("LV_DIAGNOSTIC_TYPE", code, 201)
            for code in ("DP", "DP", "DAS", "DR", "dp")
        ),
        *(("LV_MEASUREMENT", code, 202) for code in ("1", "1", "2", "03", "4", "9")),
        *(("LV_UNITS", code, 203) for code in ("µg", "µg", "", 'a,"b"', "c\nd", "e\\")),
        ("LV_VISIT_FROM", "6", 204),
        ("LV_WARD", "U2", 204),
        ("LV_UNIT", "µg", 203),
    ]
    formats = ["{}", "{}", "{}", " {}\t", "\xa0{}\u2003", '"{}"', ' ""{}" ', '" {}"']
    mappings = [
        (
            rng.maybe(rng.choice(formats).format(code)),
            rng.maybe(rng.choice(formats).format(vocabulary)),
            rng.any_of(
                [target_id, target_id + 5, target_id + 10] * 2 + [100, 114, 127]
            ),
            rng.any_of(["STD", ' "ALT"', '""']),
        )
        for vocabulary, code, target_id in base_mappings * 2
    ]
    return {
        "concept": concepts,
        "concept_relationship": relationships,
        "code_mappings": rng.with_repeats(mappings),
    }
