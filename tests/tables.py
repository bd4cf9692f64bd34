"""Small test datasets. All patients, identity documents and data defects are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def _schema(names: str, **types: pa.DataType) -> pa.Schema:
    return pa.schema([(name, types.get(name, pa.string())) for name in names.split()])


_VALIDITY_DATE_TYPES = {"valid_start_date": pa.date32(), "valid_end_date": pa.date32()}
SCHEMAS = {
    "raw_patients": _schema(
        "id birthdate deathdate ssn drivers passport first_name last_name marital race ethnicity "
        "gender address city zip"
    ),
    "raw_encounters": _schema(
        "id start stop patient organization encounterclass total_claim_cost"
    ),
    "raw_conditions": _schema("start stop patient encounter code description"),
    "raw_medications": _schema(
        "start stop patient encounter code description dispenses totalcost reasoncode"
    ),
    "raw_procedures": _schema(
        "start stop patient encounter code description base_cost"
    ),
    "raw_observations": _schema(
        "date patient encounter category code description value units type"
    ),
    "raw_patient_updates": _schema(
        "update_id exported_at id birthdate deathdate race ethnicity gender",
        update_id=pa.int64(),
        exported_at=pa.timestamp("us"),
    ),
    "export_files": _schema("file_path content"),
    "partner_export_files": _schema("file_path content"),
    "cohort_requests": _schema(
        "request_id requested_at requester operation term top_n",
        request_id=pa.int64(),
        requested_at=pa.timestamp("us"),
    ),
    "source_to_concept_map": _schema(
        "source_code source_vocabulary_id source_code_description target_concept_id "
        "target_vocabulary_id valid_start_date valid_end_date invalid_reason",
        target_concept_id=pa.int64(),
        **_VALIDITY_DATE_TYPES,
    ),
    "concept": _schema(
        "concept_id concept_name domain_id vocabulary_id concept_class_id standard_concept "
        "concept_code valid_start_date valid_end_date invalid_reason",
        concept_id=pa.int64(),
        **_VALIDITY_DATE_TYPES,
    ),
    "concept_relationship": _schema(
        "concept_id_1 concept_id_2 relationship_id valid_start_date valid_end_date invalid_reason",
        concept_id_1=pa.int64(),
        concept_id_2=pa.int64(),
        **_VALIDITY_DATE_TYPES,
    ),
}


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows to a data directory. Unspecified tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def to_csv_text(table: str, rows: Iterable[Mapping], separator: str = ",") -> str:
    """Serialize a table's rows to CSV text with an uppercase header."""
    columns = SCHEMAS[table].names
    buffer = io.StringIO()
    records = [map(str.upper, columns), *[map(row.get, columns) for row in rows]]
    csv.writer(buffer, delimiter=separator).writerows(records)
    return buffer.getvalue()


_CONDITIONS = {
    "044": ["Adult-onset diabetes (disorder)", "DIABETES, adult", None],
    "44": ["Adult-onset diabetes (disorder)"],
    "c-lung": ["Lung cancer", "lung\ncancer"],
    "c-gum": ["Stubborn 30% loss_of \\ gum"],
    "c-rash": ['Gêne éruptive, "sévère"'],
    " c-pad\t": ["Heart and kidney strain"],
    "": ["Mood swing", ""],
    None: ["Diabetes without a code"],
}
_MEASUREMENTS = {
    "8302-2": ["Body Height", "Body height (standing)"],
    "39156-5": ["Body mass index"],
    "8867-4": ["Heart rate"],
    "700101-3": ["Blood pressure"],
    "700105-4": ["Hemoglobin A1c"],
    "29463-7": ["Body Weight"],
    "": [None],
    None: ["Weight without a code"],
}
_ENCOUNTER_CLASSES = ["inpatient", "Inpatient", "URGENTCARE", "home", None]
_MAPPED_CODES = ["44", "c-gum", "c-pad", "d1", "d2", "8302-2", "", None]
_INVALID_NUMBERS = [
    None,
    "",
    "7,2",
    "<5",
    "1d",
    "2f",
    "0x10",
    "1e",
    "\t5",
    "5\n",
    "1 2",
    ".",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-3.5",
    " 7.25 ",
    "+.5",
    "5.",
    "1934e-1",
    "1E7",
    "NaN",
    "-inf",
    "INFINITY",
]
_INVALID_DATES = [
    None,
    "",
    "1984",
    "2021-02-30",
    "03/11/1958",
    "2020-1-5 00",
    " 2020-01-05",
]
_CSV_FILES = {
    "a/immunizations.csv": 'DATE,PATIENT,CODE\n1,"x,""y""\r\nz",007\n\n2, NULL ,""\n3,4\n5,6,7,8',
    "b/immunizations.csv": "\ufeff\r\ncode,Lot,date,base_cost\r\nback\\,L,d,\r\n\r\n,,,\r\n,,,\r\n",
    "immunizations.csv": "DATE,PATIENT\n",
    "a/allergies.csv": '"START","a.b"\n"\n\n",\n',
    "a/devices.csv": "",
    "a/export_notes.csv": "note\nignored\n",
    "a/old_immunizations.csv": "DATE\nignored\n",
    "a/Immunizations.csv": "DATE\nignored\n",
}


class _DirtyExportGenerator:
    """Generate rows from small pools of valid and invalid values so that all kinds co-occur."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.patients = [
            "",
            "é",
            "Z",
            "\U0001f600",
            "\uffee",
            *(f"p{n}" for n in range(55)),
        ]
        self.encounters = ["", *(f"e{n}" for n in range(400))]

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, common_value, *rare_values):
        return common_value if self.random.random() < 0.85 else self.pick(*rare_values)

    def patient(self) -> str | None:
        random_id = self.pick(*self.patients)
        return self.mostly(
            self.pick("p0", random_id, random_id), None, "P1", "stranger"
        )

    def day(self, first_year: int = 2020, days: int = 1200) -> str | None:
        random_date = date(first_year, 1, 1) + timedelta(self.random.randrange(days))
        return self.mostly(random_date.isoformat(), *_INVALID_DATES)

    def span(self, *future_stops: str) -> dict:
        start = date(2020, 1, 1) + timedelta(self.random.randrange(1200))
        stop = start + timedelta(self.pick(-2, 0, 0, 1, 5, 31, 70))
        return {
            "start": self.mostly(f"{start}T23:30:00Z", *_INVALID_DATES),
            "stop": self.mostly(
                f"{stop}T{self.pick('08', '23')}:45:00Z", *_INVALID_DATES, *future_stops
            ),
        }

    def event(self, labels_by_code: Mapping) -> dict:
        code = self.pick(*labels_by_code)
        return {
            "patient": self.patient(),
            "encounter": self.mostly(self.pick(*self.encounters), None, "nowhere"),
            "code": code,
            "description": self.pick(*labels_by_code[code]),
        }

    def person(self) -> dict:
        return {
            "birthdate": self.mostly(self.day(1970), "0999-03-04", "2022-06-01"),
            "deathdate": self.pick(None, "", self.day(2021)),
            "gender": self.pick("M", "F", "f", "m", " M", "U", None),
            "race": self.pick("white", "BLACK", "Asian", "native", "hawaiian ", None),
            "ethnicity": self.pick("hispanic", "NonHispanic", "", None),
        }

    def paper(self) -> str | None:
        document_number = self.pick("X", " x") + str(self.pick(*range(25)))
        return self.pick(None, "000-00", "UNKNOWN", document_number)

    def observation(self) -> dict:
        event = self.event(_MEASUREMENTS)
        edge_cases = (
            _EDGE_CASE_NUMBERS
            if event["code"] in ("29463-7", "8867-4")
            else _EDGE_CASE_NUMBERS[:-3]
        )
        return event | {
            "date": self.span()["start"],
            "value": self.mostly(
                str(self.random.randrange(40, 99) / 10), *edge_cases, *_INVALID_NUMBERS
            ),
            "units": self.mostly("cm", None, "", "in"),
            "type": self.mostly(
                self.pick("numeric", "NUMERIC"), "text", " numeric", "", None
            ),
        }

    def request(self, request_id: int) -> dict:
        operations = [
            "cohort_by_condition",
            "measurement_summary",
            "condition_prevalence",
        ]
        terms = [
            " diabetes\t",
            "ÉRUPTIVE",
            "30%",
            "\\",
            "%",
            "_",
            "e",
            "g_c",
            "(",
            "';",
            "height",
        ]
        return {
            "request_id": request_id,
            "requested_at": datetime(2024, 11, 3)
            + timedelta(minutes=15 * self.pick(*range(150))),
            "requester": self.pick("a", "a", "A", "", None),
            "operation": self.mostly(
                self.pick(*operations), "total_patients", "run_sql", None
            ),
            "term": self.mostly(
                self.pick(*terms), None, " \t", "", "weight", "nothing like it"
            ),
            "top_n": self.pick(
                None, "2", " +3 ", "0", "-7", "9" * 30, "2.5", "", "4\n", "٣"
            ),
        }

    def concept(self, concept_id: int) -> dict:
        words = [
            "adult",
            "onset",
            "diabetes",
            "lung",
            "cancer",
            "Éruptive",
            "gêne",
            "30",
            "(!)",
        ]
        return {
            "concept_id": concept_id,
            "concept_name": " ".join(self.random.sample(words, self.pick(1, 2, 3))),
            "domain_id": self.mostly("Condition", "Drug"),
            "vocabulary_id": self.pick("SNOMED", "RxNorm", "LOINC"),
            "concept_class_id": "Entry",
            "standard_concept": self.mostly("S", "C", None),
            "concept_code": self.pick("044", "44", "d1", "d2", "8302-2", "", "unused"),
            "invalid_reason": self.pick(None, "U"),
        }

    def rows(self, count: int, make_row) -> list[dict]:
        """Generate ``count`` rows, then append duplicates of a random 10% of them."""
        generated = [make_row(index) for index in range(count)]
        return generated + self.random.sample(generated, count // 10)

    def tables(self) -> dict[str, list[dict]]:
        drugs = dict.fromkeys(
            ["d1", "d2", "d3", "44", "", None], ["Tablet", "Syrup", None]
        )
        return {
            "raw_patients": [
                {"id": patient, **self.person()}
                | {column: self.paper() for column in ("ssn", "drivers", "passport")}
                for patient in self.patients
            ],
            "raw_encounters": [
                {
                    "id": encounter,
                    "patient": self.patient(),
                    "organization": self.pick("north", "south", "", None),
                    "encounterclass": self.pick(*_ENCOUNTER_CLASSES),
                    **self.span("9999-12-31", "2031-01-01"),
                }
                for encounter in self.encounters
            ],
            "raw_conditions": self.rows(
                400, lambda _: self.event(_CONDITIONS) | self.span()
            ),
            "raw_medications": self.rows(
                900,
                lambda _: {
                    **self.event(drugs),
                    **self.span(),
                    "reasoncode": self.pick("44", "", None),
                },
            ),
            "raw_procedures": self.rows(100, lambda _: self.event(drugs) | self.span()),
            "raw_observations": self.rows(2000, lambda _: self.observation()),
            "raw_patient_updates": self.rows(
                80,
                lambda update_id: {
                    "update_id": update_id,
                    "exported_at": datetime(2025, 1, self.pick(1, 2, 3)),
                    "id": self.patient(),
                    **self.person(),
                },
            ),
            "export_files": [
                {"file_path": p, "content": c} for p, c in _CSV_FILES.items()
            ],
            "cohort_requests": self.rows(250, self.request),
            "source_to_concept_map": self.rows(
                25,
                lambda _: {
                    "source_code": self.pick(*_MAPPED_CODES),
                    "source_vocabulary_id": self.pick(
                        "ICD10_FR", "ICD10_FR", "CCAM", "icd10_fr"
                    ),
                    "target_concept_id": self.mostly(
                        self.pick(*range(70)), None, 0, 2**33
                    ),
                    "invalid_reason": self.mostly(None, "D", ""),
                },
            ),
            "concept": [self.concept(concept_id) for concept_id in range(1, 61)],
            "concept_relationship": self.rows(
                240,
                lambda _: {
                    "concept_id_1": self.pick(*range(1, 65)),
                    "concept_id_2": self.pick(*range(1, 65)),
                    "relationship_id": self.pick(
                        "Is a", "Maps to", "Concept replaced by"
                    ),
                    "invalid_reason": self.mostly(None, "D"),
                },
            ),
        }


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build a small, complete export with nulls, duplicates, malformed values and patient skew."""
    partner_generator = _DirtyExportGenerator(-seed - 1)
    partner_generator.patients = [f"p{n}" for n in range(45, 75)] + ["p74", None]
    partner_generator.encounters = [f"e{n}" for n in range(350, 500)] + ["e499", None]
    partner_files = [
        {
            "file_path": f"site/{table.removeprefix('raw_')}.csv",
            "content": to_csv_text(table, rows[:200] + rows[-9:], ";") + "too;short\n",
        }
        for table, rows in partner_generator.tables().items()
        if table.startswith("raw_")
    ]
    return _DirtyExportGenerator(seed).tables() | {
        "partner_export_files": partner_files
    }


def make_valid_tables() -> dict[str, list[dict]]:
    """Build a defect-free export with two patients, one visit and one row per domain."""
    timestamp = "2020-03-01T10:00:00Z"
    event = {"patient": "p1", "encounter": "e1", "start": timestamp, "date": timestamp}
    return {
        "raw_patients": [
            {"id": "p1", "birthdate": "1980-01-15", "gender": "M"},
            {
                "id": "p2",
                "birthdate": "1990-06-20",
                "deathdate": "1990-06-20",
                "gender": "F",
            },
        ],
        "raw_encounters": [event | {"id": "e1", "encounterclass": "inpatient"}],
        "raw_conditions": [event | {"code": "007", "description": 'Diabetes, "mild"'}],
        "raw_medications": [event | {"code": "d1"}],
        "raw_procedures": [event | {"code": "x1"}],
        "raw_observations": [
            event
            | {
                "code": "8867-4",
                "description": "Pulse",
                "type": "numeric",
                "value": "72",
            },
            event | {"code": "note", "type": "text", "value": " two\r\nlines "},
        ],
    }
