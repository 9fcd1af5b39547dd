"""clean_users and spend_by_city against a plain-Python reading of the rows."""

import ast
import math
import re
from decimal import Decimal

from lakezones.plans import catalog, transactions
from lakezones.sources.tables import raw_transactions, raw_users

INTEGRAL = re.compile(r"^\s*[+-]?[0-9]+(\.0*)?\s*$")
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _int(v):
    if v is None:
        return None
    s = str(v)
    return int(Decimal(s.strip())) if INTEGRAL.match(s) else None


def _float(v):
    if v is None or not NUMBER.match(str(v)):
        return None
    f = float(v)
    return f if math.isfinite(f) else None


def _literal(text):
    try:
        value = ast.literal_eval(text)
        return value if isinstance(value, dict) else {}
    except (ValueError, SyntaxError):
        return {}


def _text(v):
    return None if v is None else str(v)


def _clean(row):
    address, name = _literal(row["address"]), _literal(row["name"])
    geo = address.get("geolocation") or {}
    email = None if row["email"] in (None, "nan_bad") else row["email"].lower()
    phone = None if row["phone"] in (None, "nan_bad") else row["phone"]
    return (_int(row["id"]), email, row["username"], _text(name.get("firstname")),
            _text(name.get("lastname")), phone, _text(address.get("city")),
            _text(address.get("street")), _int(address.get("number")),
            _text(address.get("zipcode")), _float(geo.get("lat")), _float(geo.get("long")),
            row["customer_zip_code_prefix"])


def _brute_force_users(rows):
    best = {}
    for r in rows:
        c = _clean(r)
        if c[0] is None:
            continue
        key = (sum(v is None for v in c),) + tuple((v is None, v if v is not None else 0) for v in c[1:])
        if c[0] not in best or key < best[c[0]][0]:
            best[c[0]] = (key, c)
    return {k: v[1] for k, v in best.items()}


def test_clean_users_matches_python(spark, tables_odd):
    rows = raw_users(spark, tables_odd).collect()
    want = _brute_force_users(rows)
    got = {r["id"]: tuple(r) for r in catalog.clean_users(raw_users(spark, tables_odd)).collect()}
    assert got == want
    assert "password" not in catalog.clean_users(raw_users(spark, tables_odd)).columns


def test_spend_by_city_matches_python(spark, tables_odd):
    users = _brute_force_users(raw_users(spark, tables_odd).collect())
    city = {uid: u[6] for uid, u in users.items()}
    tx = transactions.clean_transactions(raw_transactions(spark, tables_odd)).collect()
    want = {}
    for t in tx:
        c = city.get(t["user_id"])
        buyers, n, spend = want.get(c, (set(), 0, Decimal(0)))
        buyers.add(t["user_id"])
        want[c] = (buyers, n + 1, spend + t["total_amount"])
    want = {c: (len(b), n, s) for c, (b, n, s) in want.items()}
    got = {r["city"]: (r["buyers"], r["transactions"], r["spend"])
           for r in catalog.spend_by_city_report(spark, tables_odd).collect()}
    assert got == want
