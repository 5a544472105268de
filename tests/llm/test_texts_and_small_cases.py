"""Corpus operators on small rows built here, against plain Python versions of each job."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from astrolake.llm import (bpe_automaton, chat_format, decontaminate, language_id, license_scan, near_dedup, surrogates,
                           token_files, topk_search, toxicity)
from astrolake.llm.queries import tokenizer_file

# Invented texts; credentials and personal data in them are made up for the test.
BASE = [f"w{i}" for i in range(60)]
TEXTS = {
    1: " ".join(BASE), 2: " ".join(BASE).upper(), 3: " ".join([*BASE[:57], "x", "y", "z"]), 4: "two words",
    5: "TWO  words", 6: "", 7: None, 8: "  \n", 9: "Licensed under the Apache\nLicense, Version 2.0. MIT License",
    10: "mail ann.lee@mail.example.com or +1 (212) 555-0100, again ann.lee@mail.example.com. Mrs. Maria Lopez",
    11: "漢字 𝒳 é́   naïve <|endoftext|>", 12: "long " * 30_000,
}
SCHEMA = "doc_id long, text string, score string, id int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 0) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_licenses(docs, empty):
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert (got[9].n_base, got[9].first_word, got[9].last_word, got[9].base_labels) == (2, 3, 8, "apache,mit")
    assert got[9].labels == "apache,apache-notice,mit" and got[9].score == 1.0
    assert (got[7].n_words, got[7].n_base, got[7].first_word, got[7].labels) == (0, 0, None, "")
    assert license_scan.scan_licenses(empty).count() == 0


def test_license_blocks(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    text = f"{notice} {notice} some other words, then: licensed under the Apache License version 2"
    got = license_scan.find_blocks(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    found = {r.doc_id: [(b.template, b.first_word, b.n_words, b.share) for b in r.blocks] for r in got}
    assert [b for b in found[1] if b[0] == "apache-notice"] == [
        ("apache-notice", 0, 8, 1.0), ("apache-notice", 8, 8, 1.0), ("apache-notice", 20, 7, 0.875)]
    assert [b[1] for b in found[1] if b[0] == "apache"] == [3, 11, 23] and found[2] == []


def test_licenses_told_apart_by_one_word(spark):
    labels = {
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc", "Licensed under CC BY-NC 3.0": "cc-by,cc-by-nc",
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by", "Licensed under CC BY-NC-SA 4.0": "cc-by",
        "This library is licensed under the GNU General Public License, version 2": "gpl,gpl-notice",
        "Licensed under the GNU Lesser General Public License, version 3": "",
        "Licensed under the GNU Affero General Public License, version 3": "",
        "Licensed under the Other License, Version 2.0": "",
    }
    rows = spark.createDataFrame(list(enumerate(labels)), "doc_id long, text string")
    got = license_scan.scan_licenses(rows).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(labels.values())


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(1, 9)] == [1, 1, 1, 4, 4, 6, 7, 8]
    assert [got[i].n_shingles for i in (1, 4, 6, 7, 8, 12)] == [56, 1, 0, 0, 0, 1]
    assert got[1].kept and not got[2].kept
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for g in range(12):
        base = [f"g{g}w{rng.randrange(400)}" for _ in range(80)]
        for _ in range(12):
            rows.append(" ".join(f"e{rng.random()}" if rng.random() < 0.025 else w for w in base))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, rows)]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == label


def test_top_k(spark):
    rng = np.random.default_rng(1)
    plain = [(i, [float(x) for x in rng.normal(0, 0.3, 16)]) for i in range(300)]
    odd = [(300, None), (301, [None] * 16), (302, [float("nan")] * 16), (303, plain[7][1]), (304, [float("inf")] * 16)]
    vectors = spark.createDataFrame([*plain, *odd], "id long, v array<double>")
    got = topk_search.top_k(vectors.where("id % 50 = 0 or id > 300"), vectors).collect()
    v = {i: np.floor(256 * np.array(x)) for i, x in [*plain, odd[3]]}
    for q in (0, 50, 250, 303):
        want = sorted((-int(v[q] @ x), i) for i, x in v.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert {r.query_id for r in got} == {0, 50, 100, 150, 200, 250, 303}
    assert topk_search.top_k(vectors.limit(0), vectors).count() == 0


def test_preferences(spark):
    turn = "array<struct<role:string,text:string>>"
    hello, a, b = ("user", "Hi"), ("assistant", "Yes"), ("assistant", None)
    rows = [(1, [hello, a], [hello, b]), (2, [hello, a], [hello, a]), (3, None, [a]), (4, [], None)]
    got = {r.pair_id: r for r in chat_format.format_preferences(
        spark.createDataFrame(rows, f"pair_id long, chosen {turn}, rejected {turn}")).collect()}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n" and got[1].prompt_turns == 1
    s = got[1].chosen_spans[0]
    assert got[1].chosen[s.start:s.end] == "Yes<|im_end|>\n" and got[1].rejected.endswith("assistant\n<|im_end|>\n")
    assert not got[2].differs and got[2].chosen == "" and got[3].prompt == "" and not got[4].differs


def test_surrogates(docs, empty):
    got = {r.doc_id: r for r in surrogates.replace_entities(docs, "a key").collect()}
    new = got[10].text
    mails = re.findall(r"\S+@\S+\.com", new)
    assert mails[0] == mails[1] and "ann.lee" not in new and "555-0100" not in new and "Maria" not in new
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new) and any(f"Mrs. {n} " in new for n in surrogates.FIRST_NAMES["female"])
    assert all(got[i].text == TEXTS[i] for i in TEXTS if i != 10)
    permute = surrogates.Permuter("k")
    images = [permute.number(x, 1000, "t") for x in range(1000)]
    assert sorted(images) == list(range(1000)) and all(x != y for x, y in enumerate(images))
    assert surrogates.replace_entities(empty, "a key").count() == 0


def test_surrogates_of_secrets_in_any_case(spark):
    # Made-up secrets; the last has no two digits in a row.
    secrets = ["9233A8EC" * 5, "9233a8ec" * 5, "9233A8ec" * 4, "A1B2C3D4" * 4]
    rows = spark.createDataFrame([(i, f'TOKEN = "{s}"') for i, s in enumerate(secrets)], "doc_id long, text string")
    new = [r.text.split('"')[1] for r in surrogates.replace_entities(rows, "a key").orderBy("doc_id").collect()]
    assert all(a != b and len(a) == len(b) for a, b in zip(secrets, new))
    assert re.fullmatch("[0-9A-F]+", new[0]) and re.fullmatch("[0-9A-Fa-f]+", new[2]) and new[0].lower() == new[1]


def test_surrogates_of_numbers_in_a_row():
    # Made-up numbers; each is an entity of its own.
    numbers = {"phone": "+1 (826) 555-4081", "card": "4111 1111 1111 1111", "iban": "ES9121000418450200051332"}
    after = {"ip": "190.137.223.204", "ssn": "123-45-6789", "phone": "826-555-0123"}
    for kind, number in numbers.items():
        for other, follower in after.items():
            text, found = surrogates.Surrogates("a key").replace(f"{number} {follower} end")
            assert found == [(kind, 0, len(number)), (other, len(number) + 1, len(number) + 1 + len(follower))]
            assert number not in text and follower not in text


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_file("byte_bpe_50k.json")
    library, at = Tokenizer.from_str(definition), 0
    token_files.write_shards(docs, definition, str(tmp_path / "ids"))
    rows = token_files.read_documents(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*TEXTS, 4])
    for r in rows:
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, list(r.ids)) == (at, ids) and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    for chosen in ([1, 4, 7, 12, 999], []):
        some = token_files.fetch_documents(spark, str(tmp_path / "ids"), chosen).collect()
        assert sorted((r.doc_id, r.ids) for r in some) == [(r.doc_id, r.ids) for r in rows if r.doc_id in chosen]


def test_elias_fano():
    rng = np.random.default_rng(2)
    for values in ([0], [5, 5, 5], np.cumsum(rng.integers(0, 5000, 3000)), np.cumsum(rng.integers(0, 2, 1000))):
        packed = token_files.EliasFano.of(np.array(values))
        assert packed.values().tolist() == list(values)
        assert [packed.select(i) for i in range(len(values))] == list(values)


def test_automaton_equals_the_library(docs):
    from tokenizers import Tokenizer

    definition = tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_str(definition), bpe_automaton.WordTokenizer(definition)
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choice("aaabeeetthinnn  \n''.,!<|>01éßΣ日́") for _ in range(rng.randint(0, 24)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    encoded = bpe_automaton.encode_texts(docs, definition)
    for r in bpe_automaton.decode_texts(encoded, definition, digests=True).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_overlaps_with_replaced_words(spark, docs, empty):
    item = " ".join(f"b{i}" for i in range(40))
    quoted = " ".join("new" if i in (11, 24) else f"b{i}" for i in range(40))
    rows = [(1, f"before {quoted} after", "", 0), (2, "b1 b2 b3 b4 b5 b6 b7 and then others", "", 0), (3, "Short item here", "", 0)]
    benchmark = spark.createDataFrame([(7, item), (8, "short item, here!"), (9, None), (9, "")], "item_id long, text string")
    got = decontaminate.find_overlaps(spark.createDataFrame(rows, SCHEMA).unionAll(docs), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, r.n_equal) for r in got} == {(1, 7, 1, 40, 38), (3, 8, 0, 3, 3)}
    assert decontaminate.find_overlaps(empty, benchmark).count() == 0
    assert decontaminate.find_overlaps(docs, benchmark.limit(0)).count() == 0


def test_overlaps_of_short_passages(spark):
    # Item length and replaced places, also at the ends.
    cases = [(13, (0, 12)), (13, (6,)), (16, (0, 1)), (16, (5, 14, 15)), (16, (0, 8, 15)), (20, (0, 7, 13, 19)), (20, (4, 9, 14, 18))]
    items = [[f"i{n}w{k}" for k in range(size)] for n, (size, _) in enumerate(cases)]
    texts = ["before it " + " ".join("new" if k in places else w for k, w in enumerate(item)) + " and after"
             for item, (_, places) in zip(items, cases)]
    # Two items in a row, the first only found by a later mask; and too few words of one.
    texts += [" ".join("new" if k in (2, 8, 14) else w for k, w in enumerate(items[2] + items[3])), " ".join(items[6][:9])]
    got = decontaminate.find_overlaps(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {*((n, n) for n in range(7)), (7, 2), (7, 3)}
    assert all(r.n_words >= 13 and r.n_equal >= 0.75 * r.n_words for r in got)


def test_toxicity_chain_on_held_out_rows():
    rng = np.random.default_rng(4)
    rows = [np.unique(rng.integers(100, 5000, 50)) for _ in range(1500)]
    first = rng.random(1500) < 0.2
    second = first & (rng.random(1500) < 0.9)
    rows = [np.append(r, 7) if f else r for r, f in zip(rows, first)]
    chain = toxicity.fit_chain(rows[:1000], {"a": first[:1000].astype(float), "b": second[:1000].astype(float)})
    p = chain.probabilities(rows[1000:])
    assert ((p[:, 0] > 0.5) == first[1000:]).mean() > 0.99 and ((p[:, 1] > 0.5) == second[1000:]).mean() > 0.95


def test_languages_on_held_out_rows(spark, data_dir, docs, empty):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    tagger = language_id.train(rows.where("doc_id % 3 > 0"), rows=60)
    held = language_id.identify(rows.where("doc_id % 3 = 0"), tagger).join(rows.select("doc_id", "lang"), "doc_id")
    assert held.where("lang = lang_pred").count() > 0.97 * held.count()
    got = {r.doc_id: r for r in language_id.identify(docs, tagger).collect()}
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (6, 7, 8))
    assert language_id.identify(empty, tagger).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_languages_differ_late_in_long_words(spark):
    rows = spark.createDataFrame([("日" * 8 + tail * n, lang) for n in range(8, 40) for tail, lang in (("本", "a"), ("語", "b"))],
                                 "text string, lang string").selectExpr("monotonically_increasing_id() doc_id", "*")
    found = language_id.identify(rows, language_id.train(rows), keep=("lang",))
    assert found.where("lang = lang_pred").count() == 64


def test_documents_stay_when_none_has_a_language(spark):
    texts = ["Plain words", "日本", "12 - 34", "", None]
    rows = spark.createDataFrame([(i, t, None, "web", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_languages(spark, rows, "").collect()
    assert {(r.doc_id, r.lang) for r in got} == {(0, None), (1, None)}
