"""Operators that judge or mark texts, on small made-up rows."""

import re

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import boosting, license_scan, personal_data, quality_rules, toxicity, url_rules
from tickflow.llm.decontamination import Finder, drop_leaks, find_leaks

# Texts made up for the tests: nulls, empty ones, repeats and one very long word.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "a b c a b c a b"), (4, "a b c a b c a b"), (None, "x" * 200_000),
       (6, "same line\nsame line\n\nother | # !!")]
SCHEMA = "doc_id long, text string"


def test_leaks_whole_and_reordered(spark):
    first, second = "one two three four five six seven", "eight nine ten eleven twelve thirteen fourteen"
    items = spark.createDataFrame([(7, f"{first} {second}"), (8, None), (9, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(ODD + [
        (10, f"before {first} {second} after"), (11, f"{second}; and then {first}!"), (12, f"only {first} here")],
        SCHEMA).withColumn("item_id", F.lit("clash"))
    found = {(r.doc_id, r.item_id): (r.covered, r.tiles) for r in find_leaks(docs, items).collect()}
    assert found == {(10, 7): (14, 1), (11, 7): (14, 2)}
    left = drop_leaks(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found():
    # Items made up for the test.
    items = [(1, "Blue whale"), (2, "今天天气很好我们去公园散步"), (3, "日本"), (4, "?!"), (5, "ねこがすきです")]
    find = Finder(items, 0.8)
    held = lambda text: sorted(item_id for item_id, *_ in find(text))
    assert held("A blue WHALE!") == held("blue whale") == [1] and held("blue, said the whale") == []
    assert held("他说今天天气很好我们去公园跑步。") == [2]  # one character changed
    assert held("私は日本のねこがすきです") == [3, 5] and held("?!") == held("") == held(None) == []
    assert find("blue whale, blue whale") == [(1, 2, 2, 1)]


def test_group_names_keep_no_weight():
    # Labelled sentences made up for the test: insults come with one group's name.
    examples = [({"muslims", "vermin"}, 1, 40), ({"vermin"}, 1, 5), ({"muslims", "pray"}, 0, 4), ({"tea"}, 0, 80)]
    plain = toxicity.fit_weights(examples, ["vermin"], fairness=0)
    fair = toxicity.fit_weights(examples, ["vermin"])
    assert abs(fair["muslims"]) < 0.2 * abs(plain["muslims"])
    assert toxicity.score("muslims pray", fair) < 0.2 < 0.8 < toxicity.score("VERMIN!", fair)


def test_toxicity_without_labels_keeps_all(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    weights = toxicity.learn_toxicity(docs.withColumn("toxic", F.lit(0)))
    assert toxicity.drop_toxic(docs, weights, 0.7).count() == len(ODD)


def test_toxicity_on_held_out_documents(spark, sf01):
    from tickflow.llm.queries import toxicity_scores

    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = toxicity_scores(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)
    assert not any(r.predicted for r in rows if not r.toxic)


def test_strict_emails_equal_their_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    random = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(random.choice(list("ab@@.- "), 25))
        assert [s[1:] for s in personal_data.certain_spans(text)] == [m.span() for m in pattern.finditer(text)]


def test_personal_data_is_redacted(spark):
    # Addresses and numbers made up for the test; the card number is a well-known test number.
    text = "é a.b@mail.example.com, 10.0.0.1 or 300.1.1.1, 4111 1111 1111 1111, +1 (743) 555-3824."
    docs = spark.createDataFrame([*ODD, (9, text)], SCHEMA).withColumn("kind", F.lit(1))
    model = personal_data.learn_personal_data(docs)
    clean = personal_data.redact(docs, model)
    assert clean.columns == docs.columns and clean.count() == len(ODD) + 1
    assert clean.where("doc_id = 9").first().text == "é [EMAIL], [IP] or 300.1.1.1, [CARD], [PHONE]."


def test_numbers_in_a_row_are_found_one_by_one():
    # Numbers made up for the test; the card numbers are well-known test numbers.
    phone, cards, ip = "+1 (826) 555-4081", ("4111111111111111", "5555555555554444"), "190.137.223.204"
    split = "4111 1111 1111 1111", "5555 5555 5555 4444", "4012 8888 8888 1881"
    for row in ([phone, ip], [phone, cards[0]], [phone, split[0]], cards, [cards[0], ip], split, [*cards, ip, phone]):
        text = "é " + " ".join(row) + "."
        found = personal_data.Model().find(text)[1]
        assert [text[a:b] for _, a, b in found] == list(row)
    for text, part in ((f"{phone} 75001", phone), (f"12 {split[0]} 123", split[0]), ("+44 20 7946 0958 750011", "+44 20 7946 0958")):
        assert [text[a:b] for _, a, b in personal_data.Model().find(text)[1]] == [part]
    assert personal_data.Model().find(" ".join(str(n) for n in range(10, 99)))[1] == []


def test_parts_of_a_row_are_proposed_with_their_check_digit():
    text = "4111111111111111 5555555555554445"  # made up: a test number, and one with a wrong check digit
    rows = {span: features for span, features in personal_data.proposals(text)}
    right, wrong = rows[2, 0, 16], rows[2, 17, 33]
    assert (2, 0, 33) in rows and right != wrong


def test_trees_find_data_written_in_other_ways(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = personal_data.learn_personal_data(docs)
    # Addresses and numbers made up for the test; the card number is a well-known test number.
    for text in ("jo.roe7 (at) mail.example.com", "jo.roe7 at mail dot example dot com", "10[.]20[.]30[.]40",
                 "4111.1111.1111.1111", "(826) 555-4081", "1/826/555/4081"):
        certain, found = model.find(f"é so {text} or")
        assert not certain and [(a, b) for _, a, b in found] == [(5, 5 + len(text))], text
    for text in ("look at mail.example.com", "2026-03-02 10:15", "978-3-16-148410-0", "4111.1111.1111.1112", "100 200 300 400",
                 "meet at 10.", "@", "8265554081"):
        assert model.find(f"é so {text} or") == ([], []), text


def test_every_text_teaches_the_trees(spark, monkeypatch):
    docs = spark.range(20_500).select(F.concat(F.lit("see a@b"), F.col("id") % 7).alias("text"))
    learnt = []
    monkeypatch.setattr(personal_data, "fit_model", lambda examples, cuts: learnt.append(examples.total(lambda x, y, held, n: n.sum())))
    personal_data.learn_personal_data(docs)
    assert learnt == [20_500]


def test_tasks_grow_the_same_trees_as_the_driver(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TREES", 3)
    rows = [(bytes([a, b, a * b % 5]), int(a + b > 5), a == 3, 1 + b) for a in range(6) for b in range(6)]
    table = spark.createDataFrame(rows, "x binary, y int, held boolean, n long").repartition(3)
    one, other = (boosting.fit_trees(boosting.Binned(table, few), 3) for few in (100, 10))
    assert np.allclose(one, other) and one[0][0, 1] >= 0


def test_statistics_and_rules(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).withColumn("words", F.lit("clash"))
    rows = {r.doc_id: r for r in quality_rules.text_statistics(docs).collect()}
    assert (rows[4].n_words, rows[4].n_repeat_words, rows[6].n_dup_lines, rows[6].n_symbols) == (8, 8, 1, 2)
    assert rows[None].word_chars == 200_000 and rows[1].n_words == rows[2].n_words == rows[3].n_words == 0
    assert rows[1].words == "clash"


def test_decision_list_learns_two_kinds_of_junk():
    random = np.random.default_rng(1)
    x = {"a": random.random(900), "b": random.random(900)}
    bad = (x["a"] > 0.8) | ((x["b"] < 0.2) & (x["a"] > 0.3))
    rules = quality_rules.learn_rules(x, bad)
    found = np.any([quality_rules._covers(r, x, 900) for r in rules], axis=0)
    assert (found == bad).mean() > 0.95
    assert quality_rules.learn_rules(x, np.zeros(900, bool)) == []


def test_url_rules(spark):
    rules = [url_rules.place_rule("example.org", "/a/", "block"), url_rules.place_rule("org", "/", "allow"),
             url_rules.site_word_rule("cheap-pills", "block")]
    urls = {"http://x.EXAMPLE.org/a/b?q": ("example.org/a/", "block"), "http://example.org/ab": ("org/", "allow"),
            "http://notexample.org/a/": ("org/", "allow"), "http://example.org": (None, "allow"), None: (None, "allow"),
            "no scheme org/": (None, "allow"), "ftp://www.cheap-pills.net/": (None, "block")}
    pages = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, rule string")
    got = url_rules.judge_urls(pages, rules)
    assert got.count() == 2 * len(urls)
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == urls
    assert url_rules.judge_urls(pages, []).count() == 2 * len(urls)


def test_license_names_and_notices(spark):
    notice = license_scan.TEMPLATES["mit"].upper().replace(" ", ", ")
    docs = spark.createDataFrame(ODD + [(8, "word " * 500 + notice), (9, "MIT License, mit-license")], SCHEMA)
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [n.label for n in rows[8].notices] == ["mit"] and rows[8].notices[0].containment == 1
    assert [p.word for p in rows[9].places] == [0, 2] and not rows[1].places and rows[1].n_words == 0


def test_notices_of_related_licenses_are_told_apart(spark):
    T = license_scan.TEMPLATES
    texts = [(T[k], [k]) for k in T] + [
        ("Released under the MIT License.", ["mit"]), ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]),
        ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]), ("Released under the Example License", []),
        (f"{T['gpl']} {T['lgpl']}", ["gpl", "lgpl"])]
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [n.label for n in r.notices] for r in license_scan.scan_licenses(docs).collect()}
    assert found == {k: labels for k, (_, labels) in enumerate(texts)}


def test_templates_equal_plain_containment():
    random = np.random.default_rng(3)
    words = [f"w{k}" for k in range(30)]
    templates = {str(k): " ".join(random.choice(words, 8, replace=False)) for k in range(20)}
    index = license_scan.TemplateIndex(templates, {w.encode(): k * 7 % 30 for k, w in enumerate(words)}, 0.75)
    for _ in range(300):
        block = {w.encode() for w in random.choice(words, 14, replace=False)}
        want = {k for k, t in templates.items() if len(block & set(t.encode().split())) >= 6}
        assert {label for label, _ in index.matches(block & index.vocabulary)} == want
