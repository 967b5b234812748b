"""Group guest ids that belong to one person.

Guest rows link through a shared normalised email (edge white space stripped,
lower case) or identity number (stripped, upper case); persons are the
connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylytics.functions.expressions import strip_whitespace
from staylytics.operators.graph import connected_components
from staylytics.operators.joins import lookup
from staylytics.schemas import SUM_MONEY


def link_values(guests: DataFrame) -> DataFrame:
    """(guest_id, value) edges; empty values never link."""
    email = F.lower(strip_whitespace("email"))
    doc = F.upper(strip_whitespace("id_proof_number"))
    g = guests.filter(F.col("guest_id").isNotNull())
    edges = (g.select("guest_id", F.concat(F.lit("e:"), email).alias("value")).filter(email != "")
             .unionByName(g.select("guest_id", F.concat(F.lit("d:"), doc).alias("value")).filter(doc != "")))
    return edges.distinct()


def resolve_identities(guests: DataFrame) -> DataFrame:
    """(guest_id, person_id, component_size); person_id is the component's smallest id.

    Each guest is linked to the smallest id that shares a value with it, which
    connects the same guests as linking all pairs.
    """
    edges = link_values(guests)
    first = edges.groupBy("value").agg(F.min("guest_id").alias("first_id"))
    found = connected_components(lookup(edges, first, "value", "inner"), "guest_id", "first_id")
    labels = (guests.filter(F.col("guest_id").isNotNull()).select("guest_id").distinct()
              .join(found, F.col("guest_id") == F.col("node"), "left")
              .select("guest_id", F.coalesce("component", "guest_id").alias("person_id")))
    sizes = labels.groupBy("person_id").agg(F.count("*").alias("component_size"))
    return lookup(labels, sizes, "person_id", "inner").select("guest_id", "person_id", "component_size")


GOLDEN_COLUMNS = ["first_name", "last_name", "email", "phone_number", "city", "country"]


def golden_records(guests: DataFrame, persons: DataFrame, stays: DataFrame) -> DataFrame:
    """One record per person: all guest ids, the latest usable value of each detail and totals over all stays.

    ``persons`` comes from ``resolve_identities``; ``stays`` has one row per stay.
    Each detail is chosen on its own, from the last landed guest row in which it is
    not blank.  Stays are summed up by guest id first, so a house account with a
    large share of them is one row when ids are replaced by persons.
    """
    known = guests.filter(F.col("guest_id").isNotNull())
    details = {c: F.nullif(strip_whitespace(c), F.lit("")).alias(c) for c in GOLDEN_COLUMNS}
    totals = stays.filter(F.col("guest_id").isNotNull()).groupBy("guest_id").agg(
        F.count("*").alias("stays"), F.sum("total_amount").alias("revenue"), F.max("checkin_ts").alias("last_checkin"))
    rows = known.select("guest_id", "ingest_seq", *details.values()).unionByName(totals, allowMissingColumns=True)
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("ingest_seq"))).alias(c) for c in GOLDEN_COLUMNS]
    return (lookup(rows, persons.select("guest_id", "person_id"), "guest_id", "inner").groupBy("person_id").agg(
        F.array_sort(F.collect_set("guest_id")).alias("guest_ids"), *latest,
        F.coalesce(F.sum("stays"), F.lit(0)).alias("stays"), F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.max("last_checkin").alias("last_checkin")))
