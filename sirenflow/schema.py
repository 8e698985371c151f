"""Column lists, types and constants of the incident data model.

Raw records arrive as 31 nullable text fields plus two lineage columns. Staging
types them into the 31-column staged table; enrichment appends eight more.
Only the modules under ``plans`` and ``streaming`` know these names; the
operators take column names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lineage columns stamped on every landed batch.
RUN_ID = "run_id"
INGESTION_TIME = "ingestion_time"

# The arrival-at-hospital instant is spelled differently in raw records and in
# the staged table.
RAW_ARRIVAL = "first_hosp_arrival_datetime"
STAGED_ARRIVAL = "first_to_hosp_arrival_datetime"

# Staged column order, with the type each staged column takes.
STAGED_TYPES: list[tuple[str, str]] = [
    ("cad_incident_id", "string"),
    ("incident_datetime", "timestamp_ntz"),
    ("first_assignment_datetime", "timestamp_ntz"),
    ("first_activation_datetime", "timestamp_ntz"),
    ("first_on_scene_datetime", "timestamp_ntz"),
    ("first_to_hosp_datetime", "timestamp_ntz"),
    (STAGED_ARRIVAL, "timestamp_ntz"),
    ("incident_close_datetime", "timestamp_ntz"),
    ("dispatch_response_seconds_qy", "int"),
    ("incident_response_seconds_qy", "int"),
    ("incident_travel_tm_seconds_qy", "int"),
    ("valid_dispatch_rspns_time_indc", "string"),
    ("valid_incident_rspns_time_indc", "string"),
    ("held_indicator", "string"),
    ("reopen_indicator", "string"),
    ("special_event_indicator", "string"),
    ("standby_indicator", "string"),
    ("transfer_indicator", "string"),
    ("initial_call_type", "string"),
    ("final_call_type", "string"),
    ("initial_severity_level_code", "string"),
    ("final_severity_level_code", "string"),
    ("incident_disposition_code", "string"),
    ("borough", "string"),
    ("incident_dispatch_area", "string"),
    ("zipcode", "string"),
    ("policeprecinct", "int"),
    ("citycouncildistrict", "int"),
    ("communitydistrict", "int"),
    ("communityschooldistrict", "int"),
    ("congressionaldistrict", "int"),
]
STAGED_COLUMNS: list[str] = [name for name, _ in STAGED_TYPES]

# Raw field names: the staged names, with the raw spelling of the arrival time.
RAW_FIELDS: list[str] = [RAW_ARRIVAL if c == STAGED_ARRIVAL else c for c in STAGED_COLUMNS]
RAW_COLUMNS: list[str] = RAW_FIELDS + [RUN_ID, INGESTION_TIME]

# Which staged column each raw field feeds.
RAW_TO_STAGED: dict[str, str] = dict(zip(RAW_FIELDS, STAGED_COLUMNS))

TIME_COLUMNS = [c for c, t in STAGED_TYPES if t == "timestamp_ntz"]
INT_COLUMNS = [c for c, t in STAGED_TYPES if t == "int"]
# Text fields that staging trims; borough is also upper-cased.
TRIMMED_COLUMNS = [
    "cad_incident_id",
    "initial_call_type",
    "final_call_type",
    "borough",
    "incident_dispatch_area",
]
UPPERCASED_COLUMNS = ["borough"]

# Raw fields that carry a typed value (parsed by staging).
RAW_TIME_FIELDS = [f for f in RAW_FIELDS if RAW_TO_STAGED[f] in TIME_COLUMNS]
RAW_INT_FIELDS = [f for f in RAW_FIELDS if RAW_TO_STAGED[f] in INT_COLUMNS]

# Versions of one incident are ordered by these, latest first, NULLs last.
VERSION_ORDER = ["incident_close_datetime", "first_assignment_datetime", "incident_datetime"]

# Columns appended by enrichment, in order.
ENRICHED_EXTRA_TYPES: list[tuple[str, str]] = [
    ("day_of_week_of_incident", "bigint"),
    ("month_of_incident", "bigint"),
    ("year_of_incident", "bigint"),
    ("hour_of_incident", "bigint"),
    ("response_category", "string"),
    ("Description", "string"),
    ("inital_call_type_desc", "string"),
    ("final_call_type_desc", "string"),
]
ENRICHED_COLUMNS = STAGED_COLUMNS + [c for c, _ in ENRICHED_EXTRA_TYPES]

# The five boroughs the staged table accepts.
ACCEPTED_BOROUGHS = ["BROOKLYN", "BRONX", "MANHATTAN", "QUEENS", "RICHMOND / STATEN ISLAND"]
# Borough sentinel that staging drops (NULL boroughs go with it).
UNKNOWN_BOROUGH = "UNKNOWN"

# Response-speed buckets: below 300 s is Fast, below 600 s Moderate, else Slow.
RESPONSE_BOUNDS = [300, 600]
RESPONSE_LABELS = ["Fast", "Moderate", "Slow"]

# Lookup table columns as stored.
CALL_TYPE_CODE = "call_type_code"
CALL_TYPE_DESCRIPTION = "call_type_description"
DISPOSITION_CODE = "disposition_code"
DISPOSITION_DESCRIPTION = "disposition_description"

# The window the source extract asks for, both bounds inclusive.
EXTRACT_START = "2025-05-01 00:00:00.000"
EXTRACT_END = "2025-12-31 23:59:59.999"

# Names of the published tables of a reporting refresh.
STAGED_TABLE = "stg_incident"
ENRICHED_TABLE = "int_enrichment"


def raw_schema() -> T.StructType:
    """Schema of the raw table: 31 text fields, run id and load time."""
    fields = [T.StructField(f, T.StringType(), True) for f in RAW_FIELDS]
    fields.append(T.StructField(RUN_ID, T.StringType(), True))
    fields.append(T.StructField(INGESTION_TIME, T.TimestampNTZType(), True))
    return T.StructType(fields)


def record_schema() -> T.StructType:
    """Schema of one API record: the 31 raw fields as text."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])


def staged_ddl() -> str:
    return ", ".join(f"{c} {t}" for c, t in STAGED_TYPES)


def enriched_ddl() -> str:
    return ", ".join(f"{c} {t}" for c, t in STAGED_TYPES + ENRICHED_EXTRA_TYPES)
