"""Erasing the personal data of customers who asked for it, while their sales stay countable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.operators.identities import digits

ERASED_NAME = "ELIMINADO"
OPEN_REQUEST = "PENDIENTE"
PERSONAL = ("document_number", "first_name", "middle_name", "first_surname", "second_surname", "email", "phone",
            "birth_date", "address")


def requested_erasures(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """``(request_id, customer_id)`` of every open request and customer it names.

    A request names a customer by id, or by the document number of any of the customer's
    versions. Documents are compared by their digits; one without digits names nobody.
    """
    asked = requests.where(F.col("status") == OPEN_REQUEST)
    known = customers.select("customer_id", digits("document_number").alias("document")).where(
        "document IS NOT NULL").distinct()
    by_document = asked.select("request_id", digits("document_number").alias("document")).join(known, "document")
    by_id = asked.where("customer_id IS NOT NULL").select("request_id", "customer_id")
    return by_id.unionByName(by_document.drop("document")).distinct()


def without_personal_data(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with the personal columns of the ``erased`` customers (``customer_id``) emptied; all else stays."""
    marked = rows.join(erased.select("customer_id").distinct().withColumn("_erased", F.lit(True)), "customer_id", "left")
    empty = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in rows.columns if c in PERSONAL}
    name = F.when(F.col("_erased").isNull(), F.col("full_name")).otherwise(ERASED_NAME)
    return marked.withColumns({**empty, "full_name": name}).select(*rows.columns)
