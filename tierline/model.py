"""Table schemas, declared column widths and staging specifications.

Every table of the three layers is a plain bag of rows: no column is declared
NOT NULL and no key is enforced, so every function in this package expects
NULLs and repeated rows anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DECIMAL": DecimalType(38, 0),
}


def columns(spec: str) -> StructType:
    """A nullable schema from 'name TYPE, name TYPE, ...' with the types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

BATCH_EXTRACT = "batch_extract"
ENTITY_EXTRACT = "entity_extract"
STG_CUSTOMERS = "stg_customers"
STG_PRODUCTS = "stg_products"
RECON_RULES = "recon_rules"
RECON_OVERVIEW = "recon_overview"
RECON_DETAIL = "recon_detail"

# Quarantine tables written by the loaders.
QUARANTINE_DELIVERIES = "quarantine_deliveries"
QUARANTINE_CUSTOMERS = "quarantine_customers"
QUARANTINE_PRODUCTS = "quarantine_products"

# Deliveries moved out of the landing table.
BATCH_ARCHIVE = "batch_archive"
# The events that the staging gate judged at its last run, and the batches that it held back, by type.
GATED_EVENTS = "gated_events"
HELD_BATCHES = "held_batches"

# What each erasure of customers removed, and the deliveries that it could not read.
ERASED_CUSTOMERS = "erased_customers"
UNREAD_DELIVERIES = "unread_deliveries"

# Hashes of id ranges, stored for every committed part of the audited tables.
RANGE_HASHES = "range_hashes"

# Tables written by the continuous (streaming) jobs.
LATE_ALERTS = "late_batch_alerts"
LATE_STATE = "late_batch_state"
STREAM_COUNTS = "stream_reconcile_counts"
DELIVERY_SESSIONS = "delivery_sessions"

SCHEMAS: dict[str, StructType] = {
    BATCH_EXTRACT: columns(
        "batch_id BIGINT, extraction_date TIMESTAMP_NTZ, json_data STRING"
    ),
    ENTITY_EXTRACT: columns(
        "batch_id BIGINT, entity_event_id BIGINT, entity_id BIGINT, "
        "extraction_date TIMESTAMP_NTZ, entity_type STRING, entity_json_data STRING"
    ),
    STG_CUSTOMERS: columns(
        "batch_id BIGINT, entity_event_id BIGINT, customer_id BIGINT, "
        "fname STRING, lname STRING, gender STRING"
    ),
    STG_PRODUCTS: columns(
        "batch_id BIGINT, entity_event_id BIGINT, product_id BIGINT, "
        "product_name STRING, unit_price INT"
    ),
    RECON_RULES: columns(
        "reference_id BIGINT, load_phase STRING, source_schema STRING, "
        "source_object STRING, source_column STRING, join_query STRING, "
        "filter_query STRING, target_schema STRING, target_object STRING, "
        "target_column STRING"
    ),
    RECON_OVERVIEW: columns(
        "audit_id BIGINT, audit_job_id BIGINT, load_phase STRING, source_object STRING, "
        "source_column STRING, target_object STRING, target_column STRING, "
        "raw_batch_id_count BIGINT, stg_batch_id_count BIGINT, "
        "batch_id_audit_result STRING, batch_id_audit_difference BIGINT, "
        "raw_records_count BIGINT, stg_records_count BIGINT, "
        "records_audit_result STRING, records_audit_difference BIGINT, "
        "created_date TIMESTAMP_NTZ"
    ),
    RECON_DETAIL: columns(
        "audit_id BIGINT, audit_job_id BIGINT, load_phase STRING, batch_id BIGINT, "
        "source_object STRING, source_column STRING, source_value STRING, "
        "target_object STRING, target_column STRING, target_value STRING, "
        "audit_result STRING, created_date TIMESTAMP_NTZ"
    ),
    QUARANTINE_DELIVERIES: columns(
        "batch_id BIGINT, extraction_date TIMESTAMP_NTZ, reason STRING, json_data STRING"
    ),
    QUARANTINE_CUSTOMERS: columns(
        "batch_id BIGINT, entity_event_id BIGINT, customer_id BIGINT, "
        "fname STRING, lname STRING, gender STRING, reason STRING"
    ),
    QUARANTINE_PRODUCTS: columns(
        "batch_id BIGINT, entity_event_id BIGINT, product_id BIGINT, "
        "product_name STRING, price_text STRING, reason STRING"
    ),
    LATE_ALERTS: columns(
        "batch_id BIGINT, extraction_date TIMESTAMP_NTZ, highest_seen BIGINT"
    ),
    LATE_STATE: columns("latest TIMESTAMP_NTZ, highest_before BIGINT, highest_at BIGINT"),
    BATCH_ARCHIVE: columns("batch_id BIGINT, extraction_date TIMESTAMP_NTZ, json_data STRING"),
    GATED_EVENTS: columns(
        "batch_id BIGINT, entity_event_id BIGINT, entity_id BIGINT, "
        "extraction_date TIMESTAMP_NTZ, entity_type STRING, entity_json_data STRING, reason STRING"
    ),
    HELD_BATCHES: columns("batch_id BIGINT, entity_type STRING"),
    ERASED_CUSTOMERS: columns("customer_id BIGINT, landed_elements BIGINT, raw_events BIGINT, staged_rows BIGINT"),
    UNREAD_DELIVERIES: columns("batch_id BIGINT, extraction_date TIMESTAMP_NTZ, reason STRING, json_data STRING"),
    RANGE_HASHES: columns(
        "segment STRING, level INT, target_object STRING, range_start BIGINT, expected BOOLEAN, rows BIGINT, hash DECIMAL"
    ),
    DELIVERY_SESSIONS: columns("source_system STRING, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, deliveries BIGINT"),
    STREAM_COUNTS: columns(
        "target_object STRING, raw_batch_id_count BIGINT, stg_batch_id_count BIGINT, "
        "raw_records_count BIGINT, stg_records_count BIGINT"
    ),
}

# Declared character widths, enforced when rows are appended to a table.
WIDTHS: dict[str, dict[str, int]] = {
    STG_CUSTOMERS: {"fname": 50, "lname": 50, "gender": 1},
    STG_PRODUCTS: {"product_name": 50},
    RECON_OVERVIEW: {
        "load_phase": 50,
        "source_object": 50,
        "source_column": 50,
        "target_object": 50,
        "target_column": 50,
        "batch_id_audit_result": 20,
        "records_audit_result": 20,
    },
    RECON_DETAIL: {
        "load_phase": 50,
        "source_object": 50,
        "source_column": 50,
        "target_object": 50,
        "target_column": 50,
        "audit_result": 50,
    },
}

# Columns filled with the time of the append when the appended rows lack them.
CREATED_AT_DEFAULT: dict[str, str] = {
    RECON_OVERVIEW: "created_date",
    RECON_DETAIL: "created_date",
}

MATCH = "Match"
MISMATCH = "Mismatch"
MISSING_IN_TARGET = "Missing in target table"
VALUE_MISMATCH = "MISMATCH"
KEY_COLUMN = "entity_event_id"
BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class StagedField:
    """One staged column: the JSON member it comes from (dots lead into objects) and how it is typed."""

    column: str
    member: str
    width: int | None = None
    integer: bool = False


@dataclass(frozen=True)
class StageSpec:
    """How raw events of one entity type become rows of one staging table.

    `optional` fields are filled once the stored table has been widened by them.
    """

    entity_type: str
    table: str
    id_column: str
    fields: tuple[StagedField, ...] = field(default_factory=tuple)
    quarantine_table: str = ""
    optional: tuple[StagedField, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


CUSTOMERS = StageSpec(
    entity_type="customer",
    table=STG_CUSTOMERS,
    id_column="customer_id",
    fields=(
        StagedField("fname", "first_name", width=50),
        StagedField("lname", "last_name", width=50),
        StagedField("gender", "gender", width=1),
    ),
    quarantine_table=QUARANTINE_CUSTOMERS,
    optional=(
        StagedField("email", "email"),
        StagedField("phone", "phone"),
        StagedField("loyalty_tier", "loyalty.tier"),
    ),
)

PRODUCTS = StageSpec(
    entity_type="product",
    table=STG_PRODUCTS,
    id_column="product_id",
    fields=(
        StagedField("product_name", "product_name", width=50),
        StagedField("unit_price", "unit_price", integer=True),
    ),
    quarantine_table=QUARANTINE_PRODUCTS,
)

STAGE_SPECS: tuple[StageSpec, ...] = (CUSTOMERS, PRODUCTS)

# The JSON members that staging reads, for field extraction over any event.
STAGED_MEMBERS = ("first_name", "last_name", "gender", "product_name", "unit_price")


def spec_for_table(table: str) -> StageSpec | None:
    for spec in STAGE_SPECS:
        if spec.table == table:
            return spec
    return None


def member_for_column(table: str, column: str) -> StagedField | None:
    """The staged field that fills `column` of staging table `table`, if any."""
    spec = spec_for_table(table)
    if spec is None:
        return None
    for f in spec.fields + spec.optional:
        if f.column == column:
            return f
    return None
