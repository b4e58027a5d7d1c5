"""Fixed schemas of the fifteen raw extracts, in file column order.

Keys are UUID text, timestamps are UTC instants, money is decimal with two places,
clinical codes are 64-bit integers except observation codes, which are text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
I = T.IntegerType()
L = T.LongType()
MONEY12 = T.DecimalType(12, 2)
MONEY14 = T.DecimalType(14, 2)
COORD = T.DecimalType(10, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "payers": _struct(
        ("id", S), ("name", S), ("address", S), ("city", S), ("state_headquartered", S), ("zip", S),
        ("phone", S), ("amount_covered", MONEY14), ("amount_uncovered", MONEY14), ("revenue", MONEY14),
        ("covered_encounters", I), ("uncovered_encounters", I), ("covered_medications", I),
        ("uncovered_medications", I), ("covered_procedures", I), ("uncovered_procedures", I),
        ("covered_immunizations", I), ("uncovered_immunizations", I), ("unique_customers", I),
        ("qols_avg", COORD), ("member_months", I),
    ),
    "organizations": _struct(
        ("id", S), ("name", S), ("address", S), ("city", S), ("state", S), ("zip", S),
        ("lat", COORD), ("lon", COORD), ("phone", S), ("revenue", MONEY14), ("utilization", I),
    ),
    "providers": _struct(
        ("id", S), ("organization", S), ("name", S), ("gender", S), ("speciality", S), ("address", S),
        ("city", S), ("state", S), ("zip", S), ("lat", COORD), ("lon", COORD), ("utilization", I),
    ),
    "patients": _struct(
        ("id", S), ("birthdate", D), ("deathdate", D), ("ssn", S), ("drivers", S), ("passport", S),
        ("prefix", S), ("first", S), ("last", S), ("suffix", S), ("maiden", S), ("marital", S),
        ("race", S), ("ethnicity", S), ("gender", S), ("birthplace", S), ("address", S), ("city", S),
        ("state", S), ("county", S), ("zip", S), ("lat", COORD), ("lon", COORD),
        ("healthcare_expenses", MONEY14), ("healthcare_coverage", MONEY14),
    ),
    "encounters": _struct(
        ("id", S), ("start", TS), ("stop", TS), ("patient", S), ("organization", S), ("provider", S),
        ("payer", S), ("encounterclass", S), ("code", L), ("description", S),
        ("base_encounter_cost", MONEY12), ("total_claim_cost", MONEY12), ("payer_coverage", MONEY12),
        ("reasoncode", L), ("reasondescription", S),
    ),
    "conditions": _struct(
        ("start", D), ("stop", D), ("patient", S), ("encounter", S), ("code", L), ("description", S),
    ),
    "medications": _struct(
        ("start", TS), ("stop", TS), ("patient", S), ("payer", S), ("encounter", S), ("code", L),
        ("description", S), ("base_cost", MONEY12), ("payer_coverage", MONEY12), ("dispenses", I),
        ("totalcost", MONEY12), ("reasoncode", L), ("reasondescription", S),
    ),
    "procedures": _struct(
        ("date", TS), ("patient", S), ("encounter", S), ("code", L), ("description", S),
        ("base_cost", MONEY12), ("reasoncode", L), ("reasondescription", S),
    ),
    "observations": _struct(
        ("date", TS), ("patient", S), ("encounter", S), ("code", S), ("description", S), ("value", S),
        ("units", S), ("type", S),
    ),
    "immunizations": _struct(
        ("date", TS), ("patient", S), ("encounter", S), ("code", L), ("description", S), ("base_cost", MONEY12),
    ),
    "allergies": _struct(
        ("start", D), ("stop", D), ("patient", S), ("encounter", S), ("code", L), ("description", S),
    ),
    "payer_transitions": _struct(
        ("patient", S), ("start_year", I), ("end_year", I), ("payer", S), ("ownership", S),
    ),
    "careplans": _struct(
        ("id", S), ("start", D), ("stop", D), ("patient", S), ("encounter", S), ("code", L),
        ("description", S), ("reasoncode", L), ("reasondescription", S),
    ),
    "devices": _struct(
        ("start", TS), ("stop", TS), ("patient", S), ("encounter", S), ("code", L), ("description", S), ("udi", S),
    ),
    "imaging_studies": _struct(
        ("id", S), ("date", TS), ("patient", S), ("encounter", S), ("bodysite_code", L),
        ("bodysite_description", S), ("modality_code", S), ("modality_description", S),
        ("sop_code", S), ("sop_description", S),
    ),
}

EXTRACTS: tuple[str, ...] = tuple(SCHEMAS)
# The tables of visits, treatments and payments, which the data-quality reports cover.
TABLE_NAMES: tuple[str, ...] = EXTRACTS[:12]

# Primary keys declared by the source schema.
PRIMARY_KEYS: dict[str, str] = {
    "payers": "id", "organizations": "id", "providers": "id", "patients": "id", "encounters": "id",
}

# Foreign-key relations: (child table, child column, parent table, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("encounters", "patient", "patients", "id"),
    ("conditions", "patient", "patients", "id"),
    ("medications", "patient", "patients", "id"),
    ("procedures", "patient", "patients", "id"),
    ("observations", "patient", "patients", "id"),
    ("immunizations", "patient", "patients", "id"),
    ("allergies", "patient", "patients", "id"),
    ("payer_transitions", "patient", "patients", "id"),
    ("conditions", "encounter", "encounters", "id"),
    ("medications", "encounter", "encounters", "id"),
    ("procedures", "encounter", "encounters", "id"),
    ("observations", "encounter", "encounters", "id"),
    ("providers", "organization", "organizations", "id"),
    ("encounters", "payer", "payers", "id"),
)


class SchemaMismatch(ValueError):
    """A raw extract lacks a declared column or stores it with another type."""


def check_schema(name: str, actual: T.StructType) -> None:
    """Fail when a declared column is missing or typed differently."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, found {have[field.name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
