"""Fixed schemas of the warehouse tables.

Every table is read with one of these schemas and never inferred, so a file
with a drifted column type fails at read time instead of changing results.
Money is decimal(18,2), quantities decimal(18,4), ids and keys bigint and
times zone-free timestamps. Schemas are DDL text, which
``DataFrameReader.schema`` accepts as is.
"""

from __future__ import annotations


TICKET_FACTS = (
    "sales_key BIGINT, date_key INT, product_key BIGINT, customer_key BIGINT, "
    "store_key BIGINT, employee_key BIGINT, ticket_id STRING, line_number INT, "
    "quantity DECIMAL(18,4), unit_price DECIMAL(18,2), discount DECIMAL(18,2), "
    "tax DECIMAL(18,2), total DECIMAL(18,2), cost DECIMAL(18,2), "
    "margin DECIMAL(18,2), processed_at TIMESTAMP_NTZ, batch_id STRING, "
    "source STRING"
)

POS_FEED = (
    "staging_id BIGINT, sold_at TIMESTAMP_NTZ, sale_time STRING, ticket_id STRING, "
    "line_number INT, product_id BIGINT, sku STRING, quantity DECIMAL(18,4), "
    "unit_price DECIMAL(18,2), discount DECIMAL(18,2), tax DECIMAL(18,2), "
    "total DECIMAL(18,2), customer_id BIGINT, store_id BIGINT, employee_id BIGINT, "
    "cashier_id BIGINT, source STRING, loaded_at TIMESTAMP_NTZ, processed BOOLEAN, "
    "errors STRING, batch_id STRING"
)

PRODUCT_VERSIONS = (
    "product_key BIGINT, product_id BIGINT, sku STRING, name STRING, "
    "description STRING, category STRING, subcategory STRING, brand STRING, "
    "model STRING, size STRING, color STRING, weight DECIMAL(10,2), "
    "dimensions STRING, cost_price DECIMAL(10,2), sale_price DECIMAL(10,2), "
    "list_margin_pct DECIMAL(5,2), supplier STRING, status STRING, valid_from DATE, "
    "valid_to DATE, is_current BOOLEAN, version INT, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ"
)

PRODUCT_FEED = (
    "staging_id BIGINT, product_id BIGINT, sku STRING, name STRING, "
    "description STRING, category STRING, subcategory STRING, brand STRING, "
    "model STRING, size STRING, color STRING, cost_price DECIMAL(10,2), "
    "sale_price DECIMAL(10,2), supplier STRING, status STRING, "
    "updated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, processed BOOLEAN, "
    "batch_id STRING"
)

CUSTOMER_VERSIONS = (
    "customer_key BIGINT, customer_id BIGINT, document_number STRING, "
    "document_type STRING, full_name STRING, first_name STRING, middle_name STRING, "
    "first_surname STRING, second_surname STRING, email STRING, phone STRING, "
    "birth_date DATE, age INT, gender STRING, marital_status STRING, "
    "education STRING, occupation STRING, segment STRING, city STRING, "
    "registered_on DATE, valid_from DATE, valid_to DATE, is_current BOOLEAN, "
    "version INT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

CUSTOMER_FEED = (
    "staging_id BIGINT, customer_id BIGINT, document_number STRING, "
    "document_type STRING, full_name STRING, email STRING, phone STRING, "
    "birth_date DATE, gender STRING, address STRING, city STRING, province STRING, "
    "registered_on DATE, segment STRING, loaded_at TIMESTAMP_NTZ, processed BOOLEAN, "
    "batch_id STRING"
)

STORE_VERSIONS = (
    "store_key BIGINT, store_id BIGINT, store_code STRING, store_name STRING, "
    "store_type STRING, store_format STRING, address STRING, city STRING, "
    "province STRING, region STRING, postal_code STRING, country STRING, "
    "latitude DECIMAL(10,8), longitude DECIMAL(11,8), phone STRING, email STRING, "
    "manager STRING, sales_area DECIMAL(10,2), headcount INT, opened_on DATE, "
    "closed_on DATE, status STRING, valid_from DATE, valid_to DATE, "
    "is_current BOOLEAN, version INT, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ"
)

STORE_FEED = (
    "staging_id BIGINT, store_id BIGINT, store_code STRING, store_name STRING, "
    "store_type STRING, address STRING, city STRING, province STRING, region STRING, "
    "postal_code STRING, phone STRING, manager STRING, opened_on DATE, "
    "status STRING, loaded_at TIMESTAMP_NTZ, processed BOOLEAN, batch_id STRING"
)

EMPLOYEE_VERSIONS = (
    "employee_key BIGINT, employee_id BIGINT, employee_number STRING, "
    "full_name STRING, job_title STRING, department STRING, store_id BIGINT, "
    "supervisor_id BIGINT, hired_on DATE, terminated_on DATE, status STRING, "
    "valid_from DATE, valid_to DATE, is_current BOOLEAN, version INT, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

EMPLOYEE_FEED = (
    "staging_id BIGINT, employee_id BIGINT, employee_number STRING, full_name STRING, "
    "job_title STRING, department STRING, store_id BIGINT, hired_on DATE, "
    "terminated_on DATE, status STRING, updated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, "
    "processed BOOLEAN, batch_id STRING"
)

STOCK_SNAPSHOTS = (
    "inventory_key BIGINT, date_key INT, product_key BIGINT, store_key BIGINT, "
    "opening_stock INT, receipts INT, issues INT, sold INT, returns INT, "
    "adjustments INT, shrinkage INT, closing_stock INT, safety_stock INT, "
    "max_stock INT, min_stock INT, stock_value DECIMAL(18,2), "
    "processed_at TIMESTAMP_NTZ, batch_id STRING"
)

BUDGET_PLANS = (
    "budget_key BIGINT, date_key INT, product_key BIGINT, category_key INT, "
    "store_key BIGINT, budget_sales DECIMAL(18,2), budget_quantity DECIMAL(18,4), "
    "budget_margin DECIMAL(18,2), operating_expenses DECIMAL(18,2), "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, owner STRING"
)

RUN_EVENTS = (
    "event_id BIGINT, run_id BIGINT, process STRING, status STRING, "
    "event_at TIMESTAMP_NTZ, error_message STRING, rows_processed BIGINT, "
    "rows_inserted BIGINT, rows_updated BIGINT, batch_id STRING, user_name STRING, "
    "host_name STRING"
)

CUSTOMER_CONTACTS = (
    "contact_id BIGINT, customer_id BIGINT, channel STRING, given_at TIMESTAMP_NTZ, "
    "full_name STRING, document_number STRING, email STRING, phone STRING"
)

ERASURE_REQUESTS = (
    "request_id BIGINT, customer_id BIGINT, document_number STRING, "
    "requested_at TIMESTAMP_NTZ, status STRING"
)

WEEKLY_DEMAND = (
    "demand_id BIGINT, week_start DATE, product_id BIGINT, store_id BIGINT, units INT, "
    "on_offer BOOLEAN, counted INT, safety_stock INT, max_stock INT"
)

TABLES: dict[str, str] = {
    "ticket_facts": TICKET_FACTS,
    "pos_feed": POS_FEED,
    "product_versions": PRODUCT_VERSIONS,
    "product_feed": PRODUCT_FEED,
    "customer_versions": CUSTOMER_VERSIONS,
    "customer_feed": CUSTOMER_FEED,
    "store_versions": STORE_VERSIONS,
    "store_feed": STORE_FEED,
    "employee_versions": EMPLOYEE_VERSIONS,
    "employee_feed": EMPLOYEE_FEED,
    "stock_snapshots": STOCK_SNAPSHOTS,
    "budget_plans": BUDGET_PLANS,
    "run_events": RUN_EVENTS,
    "customer_contacts": CUSTOMER_CONTACTS,
    "erasure_requests": ERASURE_REQUESTS,
    "weekly_demand": WEEKLY_DEMAND,
}
