"""Pseudonyms keep the form of values and never meet.  All personal data here is made up."""

import re
from datetime import date

from corpora import ODD_ROWS, documents
from pyspark.sql import functions as F

from lakezones.llm.pseudonyms import permute_number, permute_text, pseudonymise

KEY = "key for tests"


def _valid_card(number):
    digits = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return sum(d if n % 2 == 0 else d * 2 - 9 * (d > 4) for n, d in enumerate(digits)) % 10 == 0


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(21 * 97).select(permute_number(F.col("id"), 21, 97, KEY).alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(21 * 97))
    texts = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("t")).select(permute_text(F.col("t"), KEY).alias("n"))
    assert sorted(r.n for r in texts.collect()) == [f"{n:03}" for n in range(1000)]


def test_values_keep_their_form_and_stay_linked(spark):
    values = ["4111 1111 1111 1111", "5500005555555559", "+1 (784) 555-8120", "12.197.240.125",
              "jo.b23@mail7.example.com", "1984-02-29"]
    text = "Card: {}; {} call {} from {}, {} born {}.".format(*values)
    rows = ODD_ROWS + [(50, text), (51, "again " + values[0] + " and " + values[4]), (52, "4111 1111 1111 1112 2023-02-30 1.2.3 999.1.1.1")]
    docs = documents(spark, rows)
    found = pseudonymise(docs, KEY)
    assert found.columns == [*docs.columns, "n_personal"]
    new = {r.doc_id: r for r in found.collect()}
    form = re.fullmatch(r"Card: (\d{4} \d{4} \d{4} \d{4}); (\d{16}) call (\+1 \(\d{3}\) \d{3}-\d{4}) from ([\d.]+), "
                        r"([a-z]{2}\.[a-z]\d\d@mail7\.example\.com) born (\d{4}-\d\d-\d\d)\.", new[50].text)
    assert form and new[50].n_personal == 6 and not set(form.groups()) & set(values)
    assert _valid_card(form[1]) and _valid_card(form[2]) and all(int(o) < 256 for o in form[4].split("."))
    assert date(1957, 1, 1) <= date.fromisoformat(form[6]) < date(1985, 1, 1)
    assert new[51].text == f"again {form[1]} and {form[5]}"
    assert new[52].text == rows[-1][1] and new[52].n_personal == 0
    assert {(r.doc_id, r.text) for r in new.values() if r.doc_id in (1, 2, 8)} == {(i, t) for i, t in ODD_ROWS if i in (1, 2, 8)}
    assert pseudonymise(docs.filter("false"), KEY).count() == 0


def test_every_form_is_replaced(spark):
    values = ["(743) 555-3824", "(743)555-3824", "743-555-3824", "743.555.3824", "1-743-555-3824", "0171 5550123", "(030) 5550 1234",
              "06 12 34 56 78", "_jo.b23@mail7.example.com", "-jo@mail7.example.com", "1900-03-01", "1900-12-31", "1984-02-29"]
    rows = [(n, f"see {v}, then") for n, v in enumerate(values)] + [(90, "at 1984-02-29T00:00 and 1984-02-29T00:00:00Z")]
    new = {r.doc_id: r for r in pseudonymise(documents(spark, rows), KEY).collect()}
    for n, value in enumerate(values):
        assert new[n].n_personal == 1 and value not in new[n].text, value
        form = re.sub("[a-z]", "a", re.sub(r"\d", "0", f"see {value}, then"))
        assert re.sub("[a-z]", "a", re.sub(r"\d", "0", new[n].text)) == form
    day = new[len(values) - 1].text[4:14]
    assert new[90].text == f"at {day}T00:00 and {day}T00:00:00Z"


def test_another_key_gives_other_pseudonyms(spark):
    docs = documents(spark, [(1, "mail jo.b23@mail7.example.com")])
    assert pseudonymise(docs, "a").first().text != pseudonymise(docs, "b").first().text
