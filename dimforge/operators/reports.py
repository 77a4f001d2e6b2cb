"""Reporting views over the histories: current views and the lead-to-sale summary.

Sales are aggregated per lead before they meet the leads, so the join sees
one row per lead on each side; aggregation is partial (map-side) first, so
an investor lead with many sales does not pile its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.changes import current_rows
from dimforge.tables import LEADS, SALES

# Summary columns and their meaning, in output order.
SUMMARY_COLUMNS = [
    "lead_id", "sales_ids", "location", "status_name", "method_of_contact", "campaign",
    "time_from_created", "sales_count", "avg_unit_value", "avg_actual_value",
    "avg_expected_value", "avg_variance_value", "property_types",
]


def current_view(history: DataFrame, attributes: list[str]) -> DataFrame:
    """Current rows with the business key shown as ``id`` and the attributes."""
    return current_rows(history).select(F.col("src_id").alias("id"), *attributes)


def current_leads(lead_history: DataFrame) -> DataFrame:
    """The current-lead view: ``id`` and the 24 lead attributes."""
    return current_view(lead_history, LEADS.attributes)


def current_sales(sale_history: DataFrame) -> DataFrame:
    """The current-sale view: ``id`` and the 14 sale attributes."""
    return current_view(sale_history, SALES.attributes)


def elapsed_days(created: Column, updated: Column) -> Column:
    """Whole 24-hour periods from ``created`` to ``updated``: 0 when
    ``updated`` is missing or earlier, NULL when ``created`` is missing."""
    return F.timestamp_diff("DAY", created, F.greatest(updated, created)).cast("long")


def _json_text(vals: Column, has_null: Column, dtype: str) -> Column:
    arr = F.when(
        F.coalesce(has_null, F.lit(0)) == 1, F.concat(F.array(F.lit(None).cast(dtype)), vals)
    ).otherwise(vals)
    return F.to_json(arr)


def sales_rollup(sale_history: DataFrame) -> DataFrame:
    """Per lead: counts, null-skipping averages and distinct-value arrays of
    its current sales (rows with a NULL ``lead_id`` are left out)."""
    s = current_rows(sale_history).where(F.col("lead_id").isNotNull())
    return s.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.avg("unit_value").alias("avg_unit_value"),
        F.avg("actual_value").alias("avg_actual_value"),
        F.avg("expected_value").alias("avg_expected_value"),
        F.avg(F.col("actual_value") - F.col("expected_value")).alias("avg_variance_value"),
        F.sort_array(F.collect_set("src_id")).alias("_ids"),
        F.max(F.col("src_id").isNull().cast("int")).alias("_ids_null"),
        F.sort_array(F.collect_set("property_type")).alias("_types"),
        F.max(F.col("property_type").isNull().cast("int")).alias("_types_null"),
    )


def sales_metrics(sale_history: DataFrame) -> DataFrame:
    """Per lead: ``sales_count`` and the four averages of its current sales.
    The variance average is over sales having both actual and expected."""
    return sales_rollup(sale_history).select(
        "lead_id", "sales_count", "avg_unit_value", "avg_actual_value", "avg_expected_value", "avg_variance_value"
    )


def sale_arrays(sale_history: DataFrame) -> DataFrame:
    """Per lead: distinct property types and sale ids of its current sales as
    compact JSON arrays, ascending, NULL first when present."""
    r = sales_rollup(sale_history)
    return r.select(
        "lead_id",
        _json_text(F.col("_types"), F.col("_types_null"), "string").alias("property_types"),
        _json_text(F.col("_ids"), F.col("_ids_null"), "bigint").alias("sale_ids"),
    )


def lead_sale_summary(lead_history: DataFrame, sale_history: DataFrame) -> DataFrame:
    """One row per current lead with its current sales rolled up.

    A lead without sales has count 0, NULL averages and ``[null]`` in both
    arrays.  Sales whose lead is not current are ignored.
    """
    leads = current_rows(lead_history).select(
        F.col("src_id").alias("lead_id"), "location", "status_name", "method_of_contact", "campaign",
        "created_at", "updated_at",
    )
    rolled = sales_rollup(sale_history)
    joined = leads.join(rolled, "lead_id", "left")
    none = F.lit("[null]")
    return joined.select(
        "lead_id",
        F.when(F.col("sales_count").isNull(), none)
        .otherwise(_json_text(F.col("_ids"), F.col("_ids_null"), "bigint")).alias("sales_ids"),
        "location", "status_name", "method_of_contact", "campaign",
        elapsed_days(F.col("created_at"), F.col("updated_at")).alias("time_from_created"),
        F.coalesce(F.col("sales_count"), F.lit(0)).cast("long").alias("sales_count"),
        "avg_unit_value", "avg_actual_value", "avg_expected_value", "avg_variance_value",
        F.when(F.col("sales_count").isNull(), none)
        .otherwise(_json_text(F.col("_types"), F.col("_types_null"), "string")).alias("property_types"),
    )


def leads_with_sales(lead_history: DataFrame, sale_history: DataFrame) -> DataFrame:
    """Current leads left-joined to their current sales:
    ``lead_id, sale_id, property_type`` (sale columns NULL without a match)."""
    leads = current_rows(lead_history).select(F.col("src_id").alias("lead_id"))
    sales = current_rows(sale_history).where(F.col("lead_id").isNotNull()).select(
        "lead_id", F.col("src_id").alias("sale_id"), "property_type"
    )
    return leads.join(sales, "lead_id", "left")


def unmatched_sales(lead_history: DataFrame, sale_history: DataFrame) -> DataFrame:
    """Current sales whose lead is NULL or not a current lead."""
    leads = current_rows(lead_history).select(F.col("src_id").alias("lead_id")).distinct()
    sales = current_rows(sale_history).select(F.col("src_id").alias("sale_id"), "lead_id", "actual_value")
    return sales.join(leads, "lead_id", "left_anti").select("sale_id", "lead_id", "actual_value")


# DuckDB statements of the same results, over tables registered under their
# own names; the tests compare the Spark jobs with them.
CURRENT_LEADS_SQL = """
SELECT src_id AS id, date_of_last_request, buyer, seller, best_time_to_call, budget, created_at,
       updated_at, user_id, location, date_of_last_contact, status_name, commercial, merged, area_id,
       compound_id, developer_id, meeting_flag, do_not_call, lead_type_id, customer_id,
       method_of_contact, lead_source, campaign, lead_type
FROM lead_history WHERE is_current
"""

CURRENT_SALES_SQL = """
SELECT src_id AS id, lead_id, unit_value, unit_location, expected_value, actual_value,
       date_of_reservation, reservation_update_date, date_of_contraction, property_type_id, area_id,
       compound_id, sale_category, years_of_payment, property_type
FROM sale_history WHERE is_current
"""

SALES_METRICS_SQL = """
SELECT lead_id, count(*) AS sales_count, avg(unit_value) AS avg_unit_value,
       avg(actual_value) AS avg_actual_value, avg(expected_value) AS avg_expected_value,
       avg(actual_value - expected_value) AS avg_variance_value
FROM sale_history WHERE is_current AND lead_id IS NOT NULL GROUP BY lead_id
"""

SALE_ARRAYS_SQL = """
SELECT lead_id,
       to_json(list_sort(list(DISTINCT property_type), 'ASC', 'NULLS FIRST'))::VARCHAR AS property_types,
       to_json(list_sort(list(DISTINCT src_id), 'ASC', 'NULLS FIRST'))::VARCHAR AS sale_ids
FROM sale_history WHERE is_current AND lead_id IS NOT NULL GROUP BY lead_id
"""

LEAD_SALE_SUMMARY_SQL = """
WITH l AS (SELECT * FROM lead_history WHERE is_current),
     s AS (SELECT * FROM sale_history WHERE is_current)
SELECT l.src_id AS lead_id,
       CASE WHEN count(s.lead_id) = 0 THEN '[null]'
            ELSE to_json(list_sort(list(DISTINCT s.src_id), 'ASC', 'NULLS FIRST'))::VARCHAR END AS sales_ids,
       any_value(l.location) AS location, any_value(l.status_name) AS status_name,
       any_value(l.method_of_contact) AS method_of_contact, any_value(l.campaign) AS campaign,
       CASE WHEN any_value(l.created_at) IS NULL THEN NULL
            WHEN any_value(l.updated_at) IS NULL OR any_value(l.updated_at) < any_value(l.created_at) THEN 0
            ELSE date_sub('day', any_value(l.created_at), any_value(l.updated_at)) END AS time_from_created,
       count(s.lead_id) AS sales_count,
       avg(s.unit_value) AS avg_unit_value, avg(s.actual_value) AS avg_actual_value,
       avg(s.expected_value) AS avg_expected_value,
       avg(s.actual_value - s.expected_value) AS avg_variance_value,
       CASE WHEN count(s.lead_id) = 0 THEN '[null]'
            ELSE to_json(list_sort(list(DISTINCT s.property_type), 'ASC', 'NULLS FIRST'))::VARCHAR END AS property_types
FROM l LEFT JOIN s ON l.src_id = s.lead_id
GROUP BY l.id, l.src_id
"""

LEADS_WITH_SALES_SQL = """
SELECT l.src_id AS lead_id, s.src_id AS sale_id, s.property_type
FROM (SELECT src_id FROM lead_history WHERE is_current) l
LEFT JOIN (SELECT * FROM sale_history WHERE is_current) s ON l.src_id = s.lead_id
"""

UNMATCHED_SALES_SQL = """
SELECT s.src_id AS sale_id, s.lead_id, s.actual_value
FROM sale_history s
WHERE s.is_current AND (s.lead_id IS NULL OR s.lead_id NOT IN
      (SELECT src_id FROM lead_history WHERE is_current))
"""

ELAPSED_DAYS_SQL = """
SELECT id,
       CASE WHEN created_at IS NULL THEN NULL
            WHEN updated_at IS NULL OR updated_at < created_at THEN 0
            ELSE date_sub('day', created_at, updated_at) END AS days
FROM lead_history WHERE is_current
"""
