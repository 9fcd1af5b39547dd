"""One customer from records that disagree, and links between customers that share no key.

``merge_customers`` joins records that share a customer id or an e-mail
address, also through further records, and takes each value from the newest
record that has it.

``link_customers`` finds customers who seem to be one person although no key
says so.  Every field that agrees or differs adds a weight, as in the record
linkage of Fellegi and Sunter.  An agreement weighs more the rarer the value:
two people called the same in a large city prove little.  How often a field
agrees for one and the same person is learned from the records that share a key.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.functions.values import integer_text
from lakezones.operators.dedup import keep_first
from lakezones.operators.graph import connected_components
from lakezones.plans.catalog import MISSING_MARKER
from lakezones.session import cut_lineage
from lakezones.sources.tables import read_table

_VALUES = ("email", "phone", "name", "city")

#: Fields whose agreement links customers: name and phone in a form that typing
#: errors leave alone, city, and the number that people put in their addresses.
COMPARED = ("name_key", "phone_key", "city_key", "number_key")


def _text(c: str) -> Column:
    """A value without edge white space; empty text and the marker of a lost value are NULL."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(~text.isin("", MISSING_MARKER), text)


def read_records(exports: DataFrame) -> DataFrame:
    """Typed customer records, one row per ``record_id``."""
    rows = exports.select("record_id", "export", integer_text("customer_id").alias("user_id"),
                          F.lower(_text("email")).alias("email"), *[_text(c).alias(c) for c in _VALUES[1:]], "updated_at")
    return keep_first(rows, ["record_id"], [F.desc_nulls_last("updated_at"), F.col("export")])


def with_customers(records: DataFrame) -> DataFrame:
    """Add ``customer``: the smallest ``record_id`` among the records that belong together.

    Every record is tied to one record of each key it has, not to all of them,
    so a key that very many records share gives one link a record."""
    # Written out, as the numbers given to records must not change.
    nodes = cut_lineage(records.withColumn("node", F.monotonically_increasing_id()))
    key = F.explode(F.array(F.concat(F.lit("id:"), F.col("user_id").cast("string")), F.concat(F.lit("email:"), F.col("email"))))
    keys = nodes.select("node", key.alias("key")).filter("key IS NOT NULL")
    links = keys.join(keys.groupBy("key").agg(F.min("node").alias("first")), "key").select(F.col("node").alias("src"), F.col("first").alias("dst"))
    parts = connected_components(links.unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))))
    labelled = nodes.join(parts, "node").drop("node")
    names = labelled.groupBy("component").agg(F.min("record_id").alias("customer"))
    return labelled.join(names, "component").drop("component")


def merge_customers(labelled: DataFrame) -> DataFrame:
    """One row per customer; ``<value>_source`` names the export that a value is from.

    All columns are aggregates that Spark merges before the shuffle, so a
    customer with very many records needs no room."""
    def newest(c: str) -> Column:
        age = F.struct(F.col("updated_at").isNull(), -F.unix_micros("updated_at"), F.col("record_id"))
        return F.min_by(F.struct(F.col(c).alias("value"), "export"), F.when(F.col(c).isNotNull(), age)).alias(c)

    merged = labelled.groupBy("customer").agg(
        F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("export")).cast("bigint").alias("exports"), *[newest(c) for c in _VALUES])
    values = [F.col(f"{c}.{part}").alias(name) for c in _VALUES for part, name in (("value", c), ("export", f"{c}_source"))]
    return merged.select("customer", "user_id", "records", "exports", *values)


# --- links between customers without a common key ----------------------------------

def _with_keys(labelled: DataFrame) -> DataFrame:
    """Add the compared fields.  The sorted letters of a name are the same for swapped letters and names."""
    letters = F.array_sort(F.split(F.regexp_replace(F.lower("name"), r"[^\p{L}]", ""), ""))
    forms = {"name_key": F.array_join(letters, ""), "phone_key": F.regexp_replace("phone", r"[^0-9]", ""), "city_key": F.lower("city"),
             "number_key": F.regexp_extract("email", r"([0-9]+)@", 1)}
    return labelled.select("*", *[F.nullif(form, F.lit("")).alias(name) for name, form in forms.items()])


def agreement_rates(keyed: DataFrame) -> dict[str, float]:
    """How often each field agrees in two records of one person, if both have it.

    Learned from records with one e-mail address; the number in addresses from
    records with one customer id and different addresses.  Each record is
    compared with the first one of its key only."""
    def compared(key: str, *fields: str) -> DataFrame:
        rows = keyed.filter(F.col(key).isNotNull()).select(key, "record_id", *fields)
        first = rows.groupBy(key).agg(F.min_by(F.struct("record_id", *fields), "record_id").alias("first"))
        return rows.join(first, key).filter("record_id <> first.record_id")

    def rates(pairs: DataFrame, *fields: str) -> dict[str, float]:
        same = [F.col(f) == F.col(f"first.{f}") for f in fields]
        # One agreement and one difference more than were seen, so that no rate is 0 or 1.
        found = pairs.agg(*[((F.count_if(s) + 1) / (F.count(s) + 2)).alias(f) for s, f in zip(same, fields)])
        return found.first().asDict()

    by_address = ("user_id", "name_key", "phone_key", "city_key")
    return rates(compared("email", *by_address), *by_address) | rates(
        compared("user_id", "email", "number_key").filter("email <> first.email"), "number_key")


def _weighted_profiles(keyed: DataFrame, rates: dict[str, float], customers: int) -> tuple[DataFrame, dict[str, float]]:
    """The distinct combinations of compared values of each customer, each value
    with the weight (in bits) of an agreement in it; and the weight of a difference per field."""
    users = keyed.groupBy("customer").agg(F.min("user_id").alias("user_id"))
    profiles = cut_lineage(keyed.select("customer", *COMPARED).distinct().join(users, "customer")
                           .withColumn("profile", F.monotonically_increasing_id()))
    fields = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in COMPARED])).alias("f")
    values = profiles.select("profile", "customer", "user_id", fields).select("profile", "customer", "user_id", "f.*").filter("value IS NOT NULL")
    holders = cut_lineage(values.select("customer", "field", "value").distinct().groupBy("field", "value").agg(F.count(F.lit(1)).alias("holders")))
    chance = dict(holders.groupBy("field").agg(F.sum(F.pow(F.col("holders") / customers, F.lit(2)))).collect())
    rate = F.create_map(*[F.lit(x) for f in COMPARED for x in (f, rates[f])])
    weighted = values.join(holders, ["field", "value"]).withColumn("bits", F.log2(rate[F.col("field")] * customers / F.col("holders")))
    of = lambda f, c: F.max(F.when(F.col("field") == f, F.col(c)))
    rows = weighted.groupBy("profile", "customer", "user_id").agg(
        *[of(f, "value").alias(f) for f in COMPARED], *[of(f, "bits").alias(f"{f}_bits") for f in COMPARED])
    chance["user_id"] = 1 / customers
    return rows, {f: math.log2((1 - rates[f]) / max(1 - chance.get(f, 0.0), 1e-9)) for f in ("user_id", *COMPARED)}


def _meeting_points(needed: float) -> Column:
    """Where a profile looks for others: each smallest set of its values whose
    agreement alone reaches ``needed`` bits.

    Two profiles that reach it agree in such a set, so none is missed.  Frequent
    values weigh too little to make a set, so no set is shared by many: with two
    values by fewer than the square root of the number of customers."""
    sets = [s for size in range(1, len(COMPARED) + 1) for s in combinations(COMPARED, size)]

    def reaches(fields: tuple[str, ...]) -> Column:
        total = reduce(add, [F.greatest(F.col(f"{f}_bits"), F.lit(0.0)) for f in fields])
        return reduce(and_, [F.col(f).isNotNull() for f in fields]) & (total >= needed)

    def smallest(fields: tuple[str, ...]) -> Column:
        return reduce(and_, [~reaches(s) for s in sets if set(s) < set(fields)], reaches(fields))

    places = [F.when(smallest(s), F.concat_ws("\x01", F.lit("+".join(s)), *s)) for s in sets]
    return F.explode(F.array_compact(F.array(*places)))


def link_customers(labelled: DataFrame, probability: float = 0.9) -> DataFrame:
    """Pairs of customers who are one person with at least ``probability``.

    Before looking at a pair, one in as many pairs as there are customers is
    taken to be one person.  Returns ``customer``, ``linked_customer`` (the
    later of the two), ``probability`` and ``agrees``, the fields that agree."""
    keyed = _with_keys(labelled)
    customers = max(keyed.select("customer").distinct().count(), 2)
    profiles, differs = _weighted_profiles(keyed, agreement_rates(keyed), customers)
    prior = math.log2(customers)
    needed = prior + math.log2(probability / (1 - probability))
    # A difference may speak for a link in tiny tables; then agreements need less.
    placed = cut_lineage(profiles.withColumn("place", _meeting_points(needed - sum(max(w, 0.0) for w in differs.values()))))
    a, b = placed.alias("a"), placed.alias("b")
    pairs = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.customer") < F.col("b.customer")))

    def bits(f: str, agreement: Column) -> Column:
        same = F.col(f"a.{f}") == F.col(f"b.{f}")
        return F.when(same, agreement).when(~same, F.lit(differs[f])).otherwise(F.lit(0.0))

    total = reduce(add, [bits(f, F.col(f"a.{f}_bits")) for f in COMPARED], bits("user_id", F.lit(0.0)))
    agrees = F.concat_ws(",", *[F.when(F.col(f"a.{f}") == F.col(f"b.{f}"), f.removesuffix("_key")) for f in COMPARED])
    scored = pairs.select(F.col("a.customer").alias("customer"), F.col("b.customer").alias("linked_customer"), total.alias("bits"), agrees.alias("agrees"))
    best = scored.filter(F.col("bits") >= needed).groupBy("customer", "linked_customer").agg(
        F.max("bits").alias("bits"), F.max_by("agrees", F.struct("bits", "agrees")).alias("agrees"))
    return best.select("customer", "linked_customer", (1 / (1 + F.pow(F.lit(2.0), prior - F.col("bits")))).alias("probability"), "agrees")


# --- jobs over a tables folder ---------------------------------------------------

def customer_merge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_customers(with_customers(read_records(read_table(spark, tables_dir, "customer_exports"))))


def customer_links_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the exports who are probably one person, though they share neither id nor e-mail."""
    return link_customers(with_customers(read_records(read_table(spark, tables_dir, "customer_exports"))))
