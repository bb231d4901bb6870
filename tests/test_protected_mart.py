"""The protected mart: round trip, format, and no trace of passphrase or key in what Spark keeps."""

import base64
import datetime as dt
import hashlib
import os
import pathlib
import subprocess
import sys
from decimal import Decimal

from storemart.plans import sharing
from storemart.schema import CUSTOMER_MART_SCHEMA
from tests.compare import bag

# Made up for the test.
PASSPHRASE, SALT = "blue heron at dawn", "pinch of März"
ROWS = [
    (1, " Ann Lee ", "12, Main St\nबी", "91 22", dt.date(2023, 3, 1), Decimal("20.00")),
    (2, " Ann Lee ", "", None, None, None),
]


def test_round_trip(spark, scratch):
    mart = spark.createDataFrame(ROWS, CUSTOMER_MART_SCHEMA)
    shared = sharing.publish_protected_mart(mart, scratch, PASSPHRASE, SALT).collect()
    tokens = {r.customer_id: r for r in shared}
    assert tokens[1].full_name_enc != tokens[2].full_name_enc and tokens[2].phone_number_enc is None
    assert len(base64.b64decode(tokens[1].full_name_enc, validate=True)) == 12 + len(" Ann Lee ") + 16
    assert bag(sharing.read_protected_mart(spark, scratch, PASSPHRASE, SALT).collect()) == bag(ROWS)
    for wrong in ((PASSPHRASE + " ", SALT), (PASSPHRASE, "salt")):
        hidden = sharing.read_protected_mart(spark, scratch, *wrong).collect()
        assert {(r.full_name, r.address, r.phone_number) for r in hidden} == {(None, None, None)}
        assert {r.total_sales for r in hidden} == {Decimal("20.00"), None}


SESSION = """
import sys
from storemart.plans import sharing
from storemart.operators import dimensions
from storemart.schema import CUSTOMER_MART_SCHEMA, CUSTOMER_SCHEMA
from storemart.session import build_session
from tests.test_protected_mart import PASSPHRASE, ROWS, SALT, derived
log, out = sys.argv[1:]
spark = build_session("local[2]", **{"spark.eventLog.enabled": "true", "spark.eventLog.dir": log, "spark.eventLog.compress": "false"})
spark.sparkContext.setLogLevel("INFO")
mart = spark.createDataFrame(ROWS, CUSTOMER_MART_SCHEMA)
sharing.publish_protected_mart(mart, out, PASSPHRASE, SALT).count()
clear = sharing.read_protected_mart(spark, out, PASSPHRASE, SALT)
clear.explain("extended")
assert clear.where("full_name is not null").count() == 2
people = spark.createDataFrame([(1, "a", "b", "home", "1", "555", None)], CUSTOMER_SCHEMA)
both = dimensions.decrypt_customer_contacts(dimensions.encrypt_customer_contacts(people, derived()), derived())
both.explain("extended")
assert both.collect()[0].address_plain == "home"
print(spark.sql("SET -v").collect())
spark.stop()
"""


def derived() -> bytes:
    return hashlib.pbkdf2_hmac("sha1", PASSPHRASE.encode(), SALT.encode(), 1000, 32)


def test_neither_logs_nor_settings_hold_the_key(scratch):
    log = pathlib.Path(scratch) / "events"
    log.mkdir()
    root = str(pathlib.Path(__file__).parents[1])
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    run = subprocess.run([sys.executable, "-c", SESSION, str(log), f"{scratch}/mart"], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    events = "".join(p.read_text() for p in log.rglob("*") if p.is_file())
    assert "physicalPlanDescription" in events and "full_name_enc" in events
    key = derived()
    forms = [PASSPHRASE, SALT, key.hex(), base64.b64encode(key).decode(), str(list(key))[1:-1], str([b - 256 if b > 127 else b for b in key])[1:-1]]
    for text in (events, run.stdout, run.stderr):
        assert not [f for f in forms if f.lower() in text.lower()]
