"""Fixed schemas of the raw and analytics layers, and their key rules as data.

Nothing here is inferred from data: every raw column is text, bound by position
in the order below, and every analytics column has a declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw column order of each export, as the raw layer receives it.
RAW_COLUMNS: dict[str, list[str]] = {
    "patients": [
        "id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first",
        "middle", "last", "suffix", "maiden", "marital", "race", "ethnicity", "gender",
        "birthplace", "address", "city", "state", "county", "fips", "zip", "lat", "lon",
        "healthcare_expenses", "healthcare_coverage", "income",
    ],
    "providers": [
        "id", "organization", "name", "gender", "speciality", "address", "city", "state",
        "zip", "lat", "lon", "encounters", "procedures",
    ],
    "encounters": [
        "id", "start", "stop", "patient", "organization", "provider", "payer",
        "encounter_class", "code", "description", "base_encounter_cost", "total_claim_cost",
        "payer_coverage", "reason_code", "reason_description",
    ],
    "conditions": [
        "start_date", "stop_date", "patient_id", "encounter_id", "system", "code", "description",
    ],
    "claim_transactions": [
        "id", "claim_id", "charge_id", "patient_id", "type", "amount", "method", "from_date",
        "to_date", "place_of_service", "procedure_code", "modifier_1", "modifier_2",
        "diagnosis_ref_1", "diagnosis_ref_2", "diagnosis_ref_3", "diagnosis_ref_4", "units",
        "department_id", "notes", "unit_amount", "transfer_out_id", "transfer_type", "payments",
        "adjustments", "transfers", "outstanding", "appointment_id", "line_note",
        "patient_insurance_id", "fee_schedule_id", "provider_id", "supervising_provider_id",
    ],
    "claims": [
        "id", "patient_id", "provider_id", "primary_patient_insurance_id",
        "secondary_patient_insurance_id", "department_id", "patient_department_id",
        "diagnosis_1", "diagnosis_2", "diagnosis_3", "diagnosis_4", "diagnosis_5",
        "diagnosis_6", "diagnosis_7", "diagnosis_8", "referring_provider_id", "appointment_id",
        "current_illness_date", "service_date", "supervising_provider_id", "status_1",
        "status_2", "status_p", "outstanding_1", "outstanding_2", "outstanding_p",
        "last_billed_date_1", "last_billed_date_2", "last_billed_date_p",
        "healthcare_claim_type_id_1", "healthcare_claim_type_id_2",
    ],
}

# Parents load before children.
RAW_LOAD_ORDER = ["patients", "providers", "encounters", "conditions", "claim_transactions", "claims"]

# Export file of each raw table.
RAW_FILES = {
    "patients": "patients.csv",
    "providers": "providers.csv",
    "encounters": "encounters.csv",
    "conditions": "conditions.csv",
    "claim_transactions": "claims_transactions.csv",
    "claims": "claims.csv",
}


def raw_schema(table: str) -> T.StructType:
    """All-text schema of one raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"

# Analytics column types; a column not listed is a string.
ANALYTICS_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dim_patients": [
        ("id", "string"), ("birth_date", "date"), ("death_date", "date"), ("ssn", "string"),
        ("drives", "string"), ("passport", "string"), ("first_name", "string"),
        ("middle_name", "string"), ("last_name", "string"), ("marital_status", "string"),
        ("race", "string"), ("gender", "string"), ("place_of_birth", "string"),
        ("address", "string"), ("city", "string"), ("state", "string"), ("county", "string"),
        ("fips", "string"), ("zip_code", "string"), ("latitude", "double"),
        ("longitude", "double"), ("healthcare_expenses", MONEY),
        ("healthcare_coverage", MONEY), ("income", MONEY),
    ],
    "dim_providers": [
        ("id", "string"), ("organization", "string"), ("full_name", "string"),
        ("gender", "string"), ("speciality", "string"), ("address", "string"),
        ("city", "string"), ("state", "string"), ("zip_code", "string"),
        ("latitude", "double"), ("longitude", "double"), ("encounters", "int"),
    ],
    "fact_encounters": [
        ("id", "string"), ("start_date", "date"), ("end_date", "date"), ("patient_id", "string"),
        ("organization", "string"), ("provider_id", "string"), ("payer", "string"),
        ("encounter_class", "string"), ("description", "string"),
        ("base_encounter_cost", MONEY), ("total_claim_cost", MONEY), ("payer_coverage", MONEY),
        ("reason_code", "bigint"), ("reason_description", "string"),
    ],
    "fact_conditions": [
        (c, "string") for c in RAW_COLUMNS["conditions"]
    ],
    "fact_claim_transactions": [
        ("id", "string"), ("claim_id", "string"), ("charge_id", "int"), ("patient_id", "string"),
        ("type", "string"), ("amount", MONEY), ("method", "string"), ("from_date", "date"),
        ("to_date", "date"), ("place_of_service", "string"), ("procedure_code", "bigint"),
        ("modifier_1", "string"), ("modifier_2", "string"), ("diagnosis_ref_1", "int"),
        ("diagnosis_ref_2", "int"), ("diagnosis_ref_3", "int"), ("diagnosis_ref_4", "int"),
        ("units", "smallint"), ("department_id", "int"), ("notes", "string"),
        ("unit_amount", MONEY), ("transfer_out_id", "int"), ("transfers", MONEY),
        ("payments", MONEY), ("adjustments", MONEY), ("outstanding", MONEY),
        ("appointment_id", "string"), ("line_note", "string"),
        ("patient_insurance_id", "string"), ("fee_schedule_id", "string"),
        ("provider_id", "string"), ("supervising_provider_id", "string"),
    ],
    "fact_claims": [
        ("id", "string"), ("patient_id", "string"), ("provider_id", "string"),
        ("primary_patient_insurance_id", "string"), ("secondary_patient_insurance_id", "string"),
        ("department_id", "string"), ("patient_department_id", "string"),
        *[(f"diagnosis_{i}", "string") for i in range(1, 9)],
        ("referring_provider_id", "string"), ("appointment_id", "string"),
        ("current_illness_date", "date"), ("service_date", "date"),
        ("supervising_provider_id", "string"), ("status_1", "string"), ("status_2", "string"),
        ("status_p", "string"), ("outstanding_1", MONEY), ("outstanding_2", MONEY),
        ("outstanding_p", MONEY), ("last_billed_date_1", "date"), ("last_billed_date_2", "date"),
        ("last_billed_date_p", "date"), ("healthcare_claim_type_id_1", "smallint"),
    ],
}

# Analytics table built from each raw table.
ANALYTICS_OF_RAW = {
    "patients": "dim_patients",
    "providers": "dim_providers",
    "encounters": "fact_encounters",
    "conditions": "fact_conditions",
    "claim_transactions": "fact_claim_transactions",
    "claims": "fact_claims",
}


# Key rules of the raw layer: primary keys, required columns and references
# (child table, child column, parent table; every parent column is ``id``).
RAW_PRIMARY_KEYS: list[tuple[str, list[str]]] = [
    ("patients", ["id"]),
    ("providers", ["id"]),
    ("encounters", ["id"]),
    ("conditions", ["patient_id", "encounter_id", "start_date", "code"]),
    ("claim_transactions", ["id"]),
    ("claims", ["id"]),
]
RAW_REQUIRED: list[tuple[str, str]] = [
    ("patients", "id"), ("patients", "first"), ("patients", "last"),
    ("providers", "id"), ("providers", "name"),
    ("encounters", "id"), ("encounters", "patient"),
    ("claim_transactions", "id"), ("claim_transactions", "patient_id"),
    ("claims", "id"), ("claims", "patient_id"), ("claims", "provider_id"),
]
RAW_REFERENCES: list[tuple[str, str, str]] = [
    ("encounters", "patient", "patients"),
    ("encounters", "provider", "providers"),
    ("conditions", "patient_id", "patients"),
    ("conditions", "encounter_id", "encounters"),
    ("claim_transactions", "patient_id", "patients"),
    ("claim_transactions", "provider_id", "providers"),
    ("claim_transactions", "supervising_provider_id", "providers"),
    ("claims", "patient_id", "patients"),
    ("claims", "provider_id", "providers"),
    ("claims", "referring_provider_id", "providers"),
    ("claims", "supervising_provider_id", "providers"),
]

# The same rules on the analytics layer.
ANALYTICS_PRIMARY_KEYS: list[tuple[str, list[str]]] = [
    ("dim_patients", ["id"]),
    ("dim_providers", ["id"]),
    ("fact_encounters", ["id"]),
    ("fact_conditions", ["patient_id", "encounter_id", "start_date", "code"]),
    ("fact_claim_transactions", ["id"]),
    ("fact_claims", ["id"]),
]
ANALYTICS_REQUIRED: list[tuple[str, str]] = [
    ("dim_patients", "id"), ("dim_patients", "first_name"), ("dim_patients", "last_name"),
    ("dim_providers", "id"), ("dim_providers", "full_name"),
    ("fact_encounters", "id"), ("fact_encounters", "patient_id"),
    ("fact_claim_transactions", "id"), ("fact_claim_transactions", "patient_id"),
    ("fact_claims", "id"), ("fact_claims", "patient_id"), ("fact_claims", "provider_id"),
]
ANALYTICS_REFERENCES: list[tuple[str, str, str]] = [
    ("fact_encounters", "patient_id", "dim_patients"),
    ("fact_encounters", "provider_id", "dim_providers"),
    ("fact_conditions", "patient_id", "dim_patients"),
    ("fact_conditions", "encounter_id", "fact_encounters"),
    ("fact_claim_transactions", "patient_id", "dim_patients"),
    ("fact_claim_transactions", "provider_id", "dim_providers"),
    ("fact_claim_transactions", "supervising_provider_id", "dim_providers"),
    ("fact_claims", "patient_id", "dim_patients"),
    ("fact_claims", "provider_id", "dim_providers"),
    ("fact_claims", "referring_provider_id", "dim_providers"),
    ("fact_claims", "supervising_provider_id", "dim_providers"),
]

# Text columns that the typed layer casts, with their Spark target type, per raw table.
RAW_CASTS: dict[str, list[tuple[str, str]]] = {
    "patients": [
        ("birthdate", "date"), ("deathdate", "date"), ("lat", "double"), ("lon", "double"),
        ("healthcare_expenses", MONEY), ("healthcare_coverage", MONEY), ("income", MONEY),
    ],
    "providers": [("lat", "double"), ("lon", "double"), ("encounters", "int")],
    "encounters": [
        ("start", "date"), ("stop", "date"), ("base_encounter_cost", MONEY),
        ("total_claim_cost", MONEY), ("payer_coverage", MONEY), ("reason_code", "bigint"),
    ],
    "claim_transactions": [
        ("charge_id", "int"), ("amount", MONEY), ("from_date", "date"), ("to_date", "date"),
        ("procedure_code", "bigint"), ("diagnosis_ref_1", "int"), ("diagnosis_ref_2", "int"),
        ("diagnosis_ref_3", "int"), ("diagnosis_ref_4", "int"), ("units", "smallint"),
        ("department_id", "int"), ("unit_amount", MONEY), ("transfer_out_id", "int"),
        ("transfers", MONEY), ("payments", MONEY), ("adjustments", MONEY),
        ("outstanding", MONEY),
    ],
    "claims": [
        ("current_illness_date", "date"), ("service_date", "date"), ("outstanding_1", MONEY),
        ("outstanding_2", MONEY), ("outstanding_p", MONEY), ("last_billed_date_1", "date"),
        ("last_billed_date_2", "date"), ("last_billed_date_p", "date"),
        ("healthcare_claim_type_id_1", "smallint"),
    ],
}
