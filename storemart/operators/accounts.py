"""Customers who are registered more than once, and what each person buys over all accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.operators.components import connected_components
from storemart.operators.enrich import enriched_rollup
from storemart.operators.shopping import EXACT, WALK_IN_CUSTOMER
from storemart.session import materialize
from storemart.sources.tables import Dimensions

PHONE_DIGITS = 10  # a number's last digits; what stands before them is a country or trunk code


def _identities() -> Column:
    """What an account can share with another one of the same person: its phone number, and its name with its address."""
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.array(F.right(digits, F.lit(PHONE_DIGITS))))
    parts = [F.lower(F.trim(c)) for c in ("first_name", "last_name", "address")]
    named = (parts[0] != "") & (parts[1] != "") & (parts[2] != "")
    return F.array_compact(F.array(phone, F.when(named, F.array(*parts))))


def same_person(customer: DataFrame) -> DataFrame:
    """customer_id and person_id, the smallest id among the accounts that shared phones or names with addresses chain together.

    Accounts that share an identity are each linked to the smallest of them, so
    a phone number used by many accounts gives one link per account, not one
    per pair. The walk-in account and accounts without links are persons of
    their own.
    """
    named = customer.where(F.col("customer_id") != WALK_IN_CUSTOMER)
    known = named.select("customer_id", F.explode(_identities()).alias("identity"))
    first = known.groupBy("identity").agg(F.min("customer_id").alias("b"))
    persons = connected_components(known.join(first, "identity").select(F.col("customer_id").alias("a"), "b"))
    linked = persons.select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))
    return customer.select("customer_id").join(linked, "customer_id", "left").select(
        "customer_id", F.coalesce("person_id", "customer_id").alias("person_id")
    )


def customer_account_merge(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Each account with its person, the person's number of accounts, and the sales of both; accounts without sales have 0."""
    spent = enriched_rollup(sales, dims, ["customer_id"]).select("customer_id", F.col("total_cost").alias("spent"))
    accounts = same_person(dims.customer).join(spent, "customer_id", "left").select(
        "customer_id", "person_id", F.coalesce("spent", F.lit(0)).cast(EXACT).alias("account_total")
    )
    accounts = materialize(accounts, "accounts")
    persons = accounts.groupBy("person_id").agg(
        F.count("*").alias("n_accounts"), F.sum("account_total").cast(EXACT).alias("person_total")
    )
    return accounts.join(persons, "person_id").select("customer_id", "person_id", "n_accounts", "account_total", "person_total")
