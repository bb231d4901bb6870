"""Accounts chained by phones and names are one person; payrolls settle what late files change."""

import datetime as dt
from decimal import Decimal

from storemart.operators import accounts, parse, validate
from storemart.plans import payroll
from storemart.schema import CUSTOMER_SCHEMA
from tests.builders import HEADER, dims, landing
from tests.compare import bag


def test_accounts_chain_to_persons(spark):
    # Made-up people and phone numbers.
    rows = [
        (1, "Ann", "Lee", "1 Hill", "9100000001"),
        (2, "Ann", "Lee", "1 Hill", "+91 91000-00002"),
        (3, " ann ", "LEE", "1 hill ", "9100000003"),
        (4, "Bo", "Ray", None, "0091 9100000003"),
        (5, "Bo", "Ray", None, "00003"),
        (6, "", "Lee", "1 Hill", None),
        (7, "", "Lee", "1 Hill", "9100000001"),
    ]
    customer = spark.createDataFrame([(i, f, l, a, None, p, None) for i, f, l, a, p in rows], CUSTOMER_SCHEMA)
    got = {r.customer_id: r.person_id for r in accounts.same_person(customer).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 7}
    assert accounts.same_person(customer.limit(0)).count() == 0


def test_totals_of_persons(spark):
    d = dims(spark, customers=(1, 2, 3, 4))
    shared = d.customer.replace({"9100000003": "9100000002"}, subset=["phone_number"])
    d = type(d)(shared, d.store, d.sales_team, d.product)
    files = landing(spark, {"a.csv": [HEADER, "2,121,tea,2023-03-03,1,5,1,5", "3,121,tea,2023-03-03,1,7,1,7", "3,121,tea,2023-03-03,1,7,1,x"]})
    sales = parse.union_batches(parse.conform_schema(files, validate.file_catalog(files)))
    want = [(1, 1, 1, Decimal("0"), Decimal("0")), (2, 2, 2, Decimal("5"), Decimal("12")), (3, 2, 2, Decimal("7"), Decimal("12")),
            (4, 4, 1, Decimal("0"), Decimal("0"))]
    assert bag(accounts.customer_account_merge(sales, d).collect()) == bag(want)


def test_payrolls_settle_late_sales(spark, scratch):
    d = dims(spark)
    files = {
        "march.csv": (dt.datetime(2023, 3, 31, 23), [HEADER, "1,121,tea,2023-03-03,1,500,1,500", "1,121,tea,2023-03-03,2,400,1,400"]),
        "late.csv": (dt.datetime(2023, 5, 2), [HEADER, "1,121,tea,2023-03-09,2,300,1,300", "1,121,tea,,3,100,1,100"]),
    }

    def run(names, today):
        part = landing(spark, {n: files[n] for n in names})
        catalog = validate.file_catalog(part)
        return payroll.run_payrolls(spark, parse.conform_schema(part, catalog), catalog, d, f"{scratch}/payrolls", today).collect()

    march, may = dt.date(2023, 3, 1), dt.date(2023, 5, 1)
    first = [(march, 121, 1, "2023-03", Decimal("5"), Decimal("5"))]
    assert run(["march.csv"], march.replace(day=31)) == []
    assert bag(run(["march.csv"], dt.date(2023, 4, 1))) == bag(first)
    settled = first + [
        (may, 121, 1, "2023-03", Decimal("0"), Decimal("-5")),
        (may, 121, 2, "2023-03", Decimal("7"), Decimal("7")),
        (may, 121, 3, None, Decimal("1"), Decimal("1")),
    ]
    assert bag(run(files, dt.date(2023, 5, 31))) == bag(first)
    assert bag(run(files, dt.date(2023, 6, 1))) == bag(settled)
    assert bag(run(files, dt.date(2023, 7, 1))) == bag(settled)
