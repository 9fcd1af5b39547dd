import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakezones.plans import transactions as tx
from lakezones.plans import transactions_sql as sql
from oracle import assert_same

CASES = [
    ("top", tx.top_products_report, sql.TOP_PRODUCTS_SQL, True),
    ("daily", tx.daily_transaction_counts_report, sql.DAILY_TRANSACTION_COUNTS_SQL, False),
    ("revenue", tx.revenue_by_day_report, sql.REVENUE_BY_DAY_SQL, False),
    ("per_day", tx.top_products_per_day_report, sql.TOP_PRODUCTS_PER_DAY_SQL, False),
    ("mix", tx.payment_method_mix_report, sql.PAYMENT_METHOD_MIX_SQL, False),
    ("incomplete", tx.incomplete_rate_by_product_report, sql.INCOMPLETE_RATE_BY_PRODUCT_SQL, False),
    ("spend", tx.user_spend_summary_report, sql.USER_SPEND_SUMMARY_SQL, False),
    ("repeat", tx.repeat_buyers_report, sql.REPEAT_BUYERS_SQL, False),
    ("conflicts", tx.conflicting_transaction_ids_report, sql.CONFLICTING_TRANSACTION_IDS_SQL, False),
    ("pairs", tx.product_copurchase_pairs_report, sql.PRODUCT_COPURCHASE_PAIRS_SQL, False),
]


@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, tables_mid, name, job, query, ordered):
    assert_same(job(spark, tables_mid), tables_mid, query, ordered=ordered)


@pytest.mark.parametrize("name,job,query,ordered", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_reports_match_sql_on_odd_rows(spark, tables_odd, name, job, query, ordered):
    assert_same(job(spark, tables_odd), tables_odd, query, ordered=ordered)


def test_cleansed_table_round_trip(spark, tables_mid):
    stored = tx.cleanse_transactions_table(spark, tables_mid)
    assert stored.columns == list(tx.CLEANSED_COLUMNS)
    assert_same(stored, tables_mid, sql.CLEANSE_TRANSACTIONS_SQL)


def test_march_reads_only_march_partitions(spark, tables_mid):
    df = tx.transactions_in_date_range(spark, tables_mid)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert_same(df, tables_mid, sql.TRANSACTIONS_IN_MARCH_SQL)


def test_csv_zones_round_trip(spark, tables_odd):
    assert_same(tx.cleanse_transactions_csv_table(spark, tables_odd), tables_odd,
                sql.CLEANSE_TRANSACTIONS_SQL)
    assert_same(tx.cleanse_from_raw_csv_zone(spark, tables_odd), tables_odd,
                sql.CLEANSE_TRANSACTIONS_SQL)


def test_raw_csv_zone_rejects_reordered_header(spark, tmp_path):
    import pytest
    from lakezones.datasets import TRANSACTION_COLUMNS
    from lakezones.sources.zones import read_raw_csv
    day = tmp_path / "day=2024-01-01"
    day.mkdir()
    # A made-up raw-zone file whose header lists the columns in another order.
    header = ",".join(reversed(TRANSACTION_COLUMNS))
    (day / "part-0.csv").write_text(header + "\n" + ",".join(["x"] * len(TRANSACTION_COLUMNS)) + "\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, str(tmp_path), TRANSACTION_COLUMNS).collect()


def _bought(spark, rows):
    return spark.createDataFrame([(user, date(2024, 1, day) if day else None, product) for user, day, product in rows],
                                 "user_id bigint, date date, product_id bigint")


@pytest.mark.parametrize("min_baskets", [1, 2, 5])
def test_copurchase_pairs_match_plain_counting(spark, min_baskets):
    chance = random.Random(min_baskets)
    rows = [(7, chance.randint(1, 12), chance.randint(1, 40)) for _ in range(300)]
    rows += [(chance.randint(8, 40), chance.randint(1, 5), chance.choice([1, 1, chance.randint(2, 40)])) for _ in range(400)]
    rows += [(-1, 1, 2), (-1, 1, 3), (9, None, 1), (9, None, 2), (9, 1, None)]
    baskets, support, expected = defaultdict(set), Counter(), Counter()
    for user, day, product in rows:
        if user != -1 and product is not None:
            baskets[user, day].add(product)
    for (_, day), products in baskets.items():
        support.update(products)
        if day:
            expected.update(combinations(sorted(products), 2))
    found = tx.product_copurchase_pairs(_bought(spark, rows), min_baskets).collect()
    assert sorted(map(tuple, found)) == sorted(
        (a, b, n, n / support[a]) for (a, b), n in expected.items() if n >= min_baskets)


def test_products_of_a_large_basket_that_rarely_meet_are_not_paired(spark):
    rows = [(7, day, 1000 * (day % 2) + n) for day in range(1, 7) for n in range(300)]
    rows += [(7, day, product) for day in range(1, 7) for product in (5000, 5001)]
    items = _bought(spark, rows).withColumn("basket_size", F.lit(302).cast("bigint"))
    pairs = tx.possible_pairs(items, tx.last_baskets(items, 5)).collect()
    assert [tuple(p) for p in pairs] == [(5000, 5001, 2)]
