"""One customer from records that disagree, and links without a common key."""

import pytest
from pyspark.sql import functions as F

from lakezones.plans import customer_records as C
from lakezones.plans.customer_records_sql import CUSTOMER_MERGE_SQL
from oracle import assert_same

_SCHEMA = "record_id string, export string, customer_id string, email string, phone string, name string, city string, updated_at timestamp"


@pytest.mark.parametrize("tables", ["tables_odd", "tables_mid"])
def test_merge_equals_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(C.customer_merge_table(spark, folder), folder, CUSTOMER_MERGE_SQL)


def test_an_empty_table_has_no_customers(spark):
    labelled = C.with_customers(C.read_records(spark.createDataFrame([], _SCHEMA)))
    assert C.merge_customers(labelled).count() == 0 == C.link_customers(labelled).count()


def test_records_without_keys_find_their_customer(spark, tables_mid):
    """One record of every third customer loses its id and address, and must be found again by the rest."""
    records = C.read_records(spark.read.parquet(f"{tables_mid}/customer_exports.parquet"))
    facts = {r["record_id"]: r for r in C.with_customers(records).collect()}
    groups: dict[str, list[str]] = {}
    for record, fact in facts.items():
        groups.setdefault(fact["customer"], []).append(record)
    hidden = {max(group) for n, (_, group) in enumerate(sorted(groups.items())) if len(group) > 1 and n % 3 == 0}
    lost = F.col("record_id").isin(*hidden)
    blinded = records.select(*[F.when(~lost, F.col(c)).alias(c) if c in ("user_id", "email") else c for c in records.columns])
    links = [(r[0], r[1]) for r in C.link_customers(C.with_customers(blinded)).select("customer", "linked_customer").collect()]
    touched = [pair for pair in links if hidden & set(pair)]
    right = [(a, b) for a, b in touched if facts[a]["customer"] == facts[b]["customer"]]

    def letters(record: str) -> tuple:
        return facts[record]["phone"], sorted((facts[record]["name"] or "").lower().replace(" ", ""))

    # Records that kept neither name nor phone in common with their customer cannot be known again.
    known = {r for r in hidden if facts[r]["phone"] and facts[r]["name"]
             and any(o != r and letters(o) == letters(r) for o in groups[facts[r]["customer"]])}
    assert len(known) > 10 and len(known & {r for pair in right for r in pair}) >= 0.9 * len(known)
    assert len(right) >= 0.9 * len(touched)


def test_frequent_values_prove_nothing(spark):
    """A third of all people share name and city; one pair has a rare name, mistyped, and one phone (all made up)."""
    rows = [(f"shop-{n:04d}", "shop", str(n), f"p{n}@example.test", f"0-555-{n:04d}", "Ann Lee" if n % 3 == 0 else f"{chr(97 + n % 26) * 3} {chr(97 + n // 26) * 4}",
             "Ayton" if n % 3 == 0 else f"town {n % 20}", None) for n in range(600)]
    rows += [("crm-1", "crm", None, "old@example.test", "0-555-7777", "Zoe Quill", "Byton", None),
             ("crm-2", "crm", None, "new@example.test", "0 555 7777", "quill ZEO", "Ceeton", None), ("crm-3", None, None, None, None, None, None, None)]
    # Known pairs from which the rates are learned: one address, twice.  Half of these people have moved.
    rows += [(f"support-{n:04d}", "support", str(n), f"p{n}@example.test", f"0-555-{n:04d}", r[5], r[6] if n % 2 else f"new town {n % 20}", None) for n, r in enumerate(rows[:300])]
    found = C.link_customers(C.with_customers(C.read_records(spark.createDataFrame(rows, _SCHEMA)))).collect()
    assert [(r["customer"], r["linked_customer"], r["agrees"]) for r in found] == [("crm-1", "crm-2", "name,phone")]
