"""Table specifications and readers for the lead and sale tables.

A ``TableSpec`` names the business key, the row-order column, the batch
column and the role of every attribute.  Operators take a spec instead of
hard-coding column lists, so leads and sales share one implementation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Columns that every type 2 history table adds to the attributes.
VALIDITY_COLUMNS = ["effective_start_date", "effective_end_date", "is_current", "version_id"]


@dataclass(frozen=True)
class TableSpec:
    name: str
    attributes: list[str]
    text: list[str] = field(default_factory=list)
    dates: list[str] = field(default_factory=list)
    booleans: list[str] = field(default_factory=list)
    integral_ids: list[str] = field(default_factory=list)
    doubles: list[str] = field(default_factory=list)
    free_text: str | None = None
    quarantine: list[str] = field(default_factory=list)
    required: list[str] = field(default_factory=list)
    key: str = "id"
    order_by: str = "seq"
    batch: str = "load_date"
    history_types: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """Business key followed by the attributes, in landing order."""
        return [self.key, *self.attributes]

    @property
    def tracked(self) -> list[str]:
        """Attributes compared to detect a change (all but the key)."""
        return list(self.attributes)

    @property
    def history_columns(self) -> list[str]:
        return ["id", "src_id", *self.attributes, *VALIDITY_COLUMNS]


LEADS = TableSpec(
    name="lead",
    attributes=[
        "date_of_last_request", "buyer", "seller", "best_time_to_call", "budget", "created_at",
        "updated_at", "user_id", "location", "date_of_last_contact", "status_name", "commercial",
        "merged", "area_id", "compound_id", "developer_id", "meeting_flag", "do_not_call",
        "lead_type_id", "customer_id", "method_of_contact", "lead_source", "campaign", "lead_type",
    ],
    text=["location", "status_name", "method_of_contact", "lead_source", "campaign", "lead_type", "best_time_to_call"],
    dates=["date_of_last_request", "created_at", "updated_at", "date_of_last_contact"],
    booleans=["buyer", "seller", "commercial", "merged", "do_not_call"],
    integral_ids=["user_id", "area_id", "compound_id", "developer_id"],
    doubles=["budget", "meeting_flag"],
    free_text="best_time_to_call",
    quarantine=["id", "buyer", "seller", "commercial", "do_not_call", "lead_type_id", "customer_id"],
    required=[
        "id", "date_of_last_request", "buyer", "seller", "created_at", "updated_at", "status_name",
        "commercial", "do_not_call", "lead_type_id", "customer_id", "method_of_contact", "lead_type",
    ],
    history_types={
        "id": "bigint", "src_id": "bigint",
        "date_of_last_request": "timestamp_ntz", "buyer": "boolean", "seller": "boolean",
        "best_time_to_call": "string", "budget": "double", "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz", "user_id": "bigint", "location": "string",
        "date_of_last_contact": "timestamp_ntz", "status_name": "string", "commercial": "boolean",
        "merged": "boolean", "area_id": "bigint", "compound_id": "bigint", "developer_id": "bigint",
        "meeting_flag": "double", "do_not_call": "boolean", "lead_type_id": "bigint",
        "customer_id": "bigint", "method_of_contact": "string", "lead_source": "string",
        "campaign": "string", "lead_type": "string",
        "effective_start_date": "timestamp_ntz", "effective_end_date": "timestamp_ntz",
        "is_current": "boolean", "version_id": "bigint",
    },
)

SALES = TableSpec(
    name="sale",
    attributes=[
        "lead_id", "unit_value", "unit_location", "expected_value", "actual_value",
        "date_of_reservation", "reservation_update_date", "date_of_contraction", "property_type_id",
        "area_id", "compound_id", "sale_category", "years_of_payment", "property_type",
    ],
    text=["unit_location", "sale_category", "property_type"],
    dates=["date_of_reservation", "reservation_update_date", "date_of_contraction"],
    integral_ids=["area_id", "compound_id"],
    doubles=["unit_value", "expected_value", "actual_value", "years_of_payment"],
    quarantine=["id", "lead_id", "property_type_id"],
    required=["id", "lead_id", "property_type_id", "property_type"],
    history_types={
        "id": "bigint", "src_id": "bigint", "lead_id": "bigint", "unit_value": "double",
        "unit_location": "string", "expected_value": "double", "actual_value": "double",
        "date_of_reservation": "timestamp_ntz", "reservation_update_date": "timestamp_ntz",
        "date_of_contraction": "timestamp_ntz", "property_type_id": "bigint", "area_id": "bigint",
        "compound_id": "bigint", "sale_category": "string", "years_of_payment": "double",
        "property_type": "string",
        "effective_start_date": "timestamp_ntz", "effective_end_date": "timestamp_ntz",
        "is_current": "boolean", "version_id": "bigint",
    },
)


def history_ddl(spec: TableSpec) -> str:
    """The history schema of ``spec`` as a DDL string."""
    return ", ".join(f"{c} {spec.history_types[c]}" for c in spec.history_columns)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
