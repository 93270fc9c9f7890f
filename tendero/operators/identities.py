"""Which customer ids belong to one person, by the contact details they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.functions.graph import connected

PHONE_DIGITS = 9


def digits(value: str | Column) -> Column:
    """The digits 0-9 of a text; NULL if there are none."""
    found = F.regexp_replace(value, "[^0-9]", "")
    return F.when(found != "", found)


def contact_values() -> Column:
    """A contact row's details in the form in which they are compared, each with its kind."""
    email = F.lower(F.trim("email"))
    phone = digits("phone")
    return F.array(
        F.struct(F.lit("document").alias("kind"), digits("document_number").alias("value")),
        F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")),
        F.struct(F.lit("phone").alias("kind"),
                 F.when(F.length(phone) >= PHONE_DIGITS, F.right(phone, F.lit(PHONE_DIGITS))).alias("value")))


def customer_identities(contacts: DataFrame) -> DataFrame:
    """Per customer id, the smallest id of the same person and how many ids that person has.

    Ids that share a document number, an email or a phone belong to one person, through any
    number of other ids. Each value links its ids to the smallest of them, so a value that very
    many share costs one link per id, never one per pair.
    """
    held = contacts.select("customer_id", F.inline(contact_values())).where("value IS NOT NULL").distinct()
    smallest = held.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.count("*").alias("ids"))
    links = held.join(smallest.where("ids > 1"), ["kind", "value"]).select(
        F.col("customer_id").alias("a"), F.col("first").alias("b"))
    persons = connected(links).select(F.col("node").alias("customer_id"), F.col("component").alias("person"))
    ids = contacts.select("customer_id").distinct().join(persons, "customer_id", "left").select(
        "customer_id", F.coalesce("person", "customer_id").alias("person_id")).checkpoint()
    sizes = ids.groupBy("person_id").agg(F.count("*").alias("ids_of_person"))
    return ids.join(sizes, "person_id").select("customer_id", "person_id", "ids_of_person").orderBy("customer_id")
