"""Surrogates of personal data that is long, written in several ways or without a title. All data here is made up."""

from __future__ import annotations

import re

from astrolake.llm.surrogates import Surrogates, replace_entities

REPLACE = Surrogates("a key")


def test_no_length_hides_an_entity():
    for entity in ("ab12" * 35, "ab12" * 2000, "x" * 70 + ".lee@mail.example.com", "ann@" + "m" * 80 + ".example.com"):
        text, found = REPLACE.replace(f"see {entity} there")
        assert [(a, b) for _, a, b in found] == [(4, 4 + len(entity))] and len(text) == len(entity) + 10
        assert entity[:40] not in text and entity[-40:] not in text


def test_names_without_a_title_and_in_capitals():
    text, found = REPLACE.replace("Call John Smith. Smith and JOHN SMITH agree; Mrs. Maria Lopez knows MARIA LOPEZ.")
    assert not re.search("smith|john|maria|lopez", text, re.I)
    names = re.fullmatch(r"Call (\w+) (\w+)\. (\w+) and (\w+) (\w+) agree; Mrs\. (\w+) (\w+) knows (\w+) (\w+)\.", text).groups()
    assert names[1] == names[2] and names[3:5] == (names[0].upper(), names[1].upper())
    assert names[7:] == (names[5].upper(), names[6].upper())
    # A word that also stands in lower case is replaced beside the first name only.
    text, _ = REPLACE.replace("Then Mark Would go. Would he? He would.")
    assert text.endswith(" go. Would he? He would.")
    assert REPLACE.replace("The mark would be Good")[0] == "The mark would be Good"


def test_forms_of_one_entity_share_a_surrogate():
    text, _ = REPLACE.replace("Ann.Lee@Mail.example.com ann.lee@mail.example.com")
    first, second = text.split()
    assert first.lower() == second and first[0].isupper() and "ann.lee" not in text.lower()
    for forms in (("+1 (212) 555-0100", "212-555-0100", "(212) 555 0100"), ("4111 1111 1111 1111", "4111-1111-1111-1111")):
        new = [REPLACE.replace(form)[0] for form in forms]
        digits = {re.sub(r"^\+1|\D", "", n) for n in new}
        assert len(digits) == 1 and digits != {re.sub(r"^\+1|\D", "", forms[0])}
        assert [re.sub(r"\d", "0", n.removeprefix("+1")) for n in new] == [re.sub(r"\d", "0", f.removeprefix("+1")) for f in forms]


def test_a_kept_column_of_the_new_name_gives_way(spark):
    rows = spark.createDataFrame([(1, "Mrs. Maria Lopez", "old", 5), (2, None, None, None)], "doc_id long, text string, entities string, n int")
    got = replace_entities(rows, "a key", keep=("doc_id", "entities", "n")).orderBy("doc_id").collect()
    assert got[0].entities[0].kind == "name" and got[0].n == 5 and (got[1].text, got[1].entities) == (None, [])
