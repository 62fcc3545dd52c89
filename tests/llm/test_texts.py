"""Quality rules, licences, language, quality scores, benchmark leaks and secrets."""

from corpus_samples import text
from pyspark.sql import functions as F

from tasklens.llm import decontamination, language_id, license_scan, quality_classifier, quality_rules, secret_scan

# Made-up samples of two languages.
ENGLISH = "the house and the garden were quiet when they came back from the long walk in the hills"
GERMAN = "das haus und der garten waren still als sie von der langen wanderung in den bergen kamen"


def test_rule_ledger_measures_words_and_repeats(spark, text):
    twice = text(12)
    rows = [(1, f"{twice} {twice}"), (2, text(40)), (3, "a# b\na# b\n\n \nc"), (4, None), (5, "Ä b c")]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    judged = quality_rules.apply_policy(ledger, quality_rules.POLICIES["standard"])
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept)
           for r in judged.collect()}
    n = len(twice.replace(" ", ""))
    assert got[1] == (24, 2 * n, 0, 0, 24, True, False)
    assert got[2][3:] == (0, 0, False, True)
    assert got[3] == (5, 7, 2, 1, 0, True, False)
    assert got[4] == (0, 0, 0, 0, 0, True, False)
    assert got[5][:2] == (2, 4)
    report = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(ledger, quality_rules.POLICIES["base"]).collect()}
    assert report == {"few_words": (3, 3), "repeated_passages": (1, 1)}


def test_licenses_are_found_in_long_texts_only_where_they_are(spark, text):
    rows = [(i, f"{text(300, i)}\n{notice}\n{text(50, i)}") for i, (_, notice) in enumerate(license_scan.NOTICES)]
    rows += [(1000, text(300)), (1001, None), (1002, ""), (1003, "the version of a licensed driver")]
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)} <= got
    assert not [d for d, _ in got if d >= 1000]


def test_reserved_rights_need_no_word_copyright(spark, text):
    # Made-up owner.
    lines = ["All rights reserved.", "Copyright 2024 Amber Birch. All rights reserved.", "All the rights are reserved."]
    docs = spark.createDataFrame([(i, f"{text(90, i)}\n{line}\n{text(40, i)}") for i, line in enumerate(lines)], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()} == {(i, "All-rights-reserved") for i in (0, 1)}


def test_related_licenses_are_told_apart(spark, text):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    lines = {
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "This work is licensed under the GNU General Public License, version 9.": set(),
        header.format("General Public License", "2"): {"GPL-2.0"},
        header.format("General Public License", "3"): {"GPL-3.0"},
        header.format("Lesser General Public License", "2.1"): {"LGPL-2.1"},
        header.format("Lesser General Public License", "3"): {"LGPL-3.0"},
        header.format("Affero General Public License", "3"): {"AGPL-3.0"},
        "Licensed under CC BY-SA 3.0.": {"CC-BY-SA-3.0"},
        "Licensed under the MIT license": {"MIT"},
        "# SPDX-License-Identifier: MIT": {"MIT"},
        "// SPDX-License-Identifier: Apache-2.0": {"Apache-2.0"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
        "This code is licensed under the GNU GPL v3": {"GPL-3.0"},
        "Released under the BSD 3-Clause License": {"BSD-3-Clause"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/": set(),
    }
    docs = spark.createDataFrame([(line, f"{text(90, i)}\n{line}\n{text(40, i)}") for i, line in enumerate(lines)], "doc_id string, text string")
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {(line, name) for line, names in lines.items() for name in names}


def test_language_of_short_and_odd_texts(spark):
    words = [("en", ENGLISH), ("de", GERMAN)]
    rows = [(i, " ".join(t.split()[i % 7 :]), lang) for i in range(20) for lang, t in words] + [(99, "x", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = {"THE GARDEN WAS QUIET": "en", "und der garten": "de", "": "und", "12 !": "und", "½² Ⅷ": "und", None: "und"}
    assert {t: model.predict(t)[0] for t in asked} == asked
    docs = spark.createDataFrame([(1, "the house", 3), (2, "123", 4), (3, None, 5)], "doc_id long, text string, score int")
    assert [tuple(r) for r in language_id.known_language(docs, model).collect()] == [(1, "the house", 3)]


def test_rare_languages_teach_with_all_their_documents(spark):
    rows = [(i, ENGLISH, "en") for i in range(2000)] + [(5000 + i, GERMAN, "de") for i in range(3)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=50)
    assert [model.predict(t)[0] for t in (ENGLISH, GERMAN)] == ["en", "de"]


def test_any_number_of_languages_can_be_learned(spark):
    # Made-up languages of one word each.
    letters = "abcdefghijklmnopqrstuvwxyz"
    pairs = [(letters[i % 26], letters[(i // 26 * 7 + i * 3 + 1) % 26]) for i in range(70)]
    texts = {f"x{i:02}": " ".join([f"{a}{b}{a}{a}{b}{b}"] * 5) for i, (a, b) in enumerate(pairs)}
    rows = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())], "doc_id long, text string, lang string")
    model = language_id.train(rows)
    assert {lang: model.predict(t)[0] for lang, t in texts.items()} == {lang: lang for lang in texts}
    for unlabelled, kept in ((rows.limit(0), 0), (rows.withColumn("lang", F.lit(None).cast("string")), 70)):
        model = language_id.train(unlabelled)
        assert model.predict("the house") == ("und", 0.0)
        assert language_id.known_language(unlabelled, model).count() == kept


def test_quality_scores_separate_held_out_rows(spark, text):
    good = [(i, text(30 + i, i), 1) for i in range(120)]
    bad = [(1000 + i, " ".join(f"{w}###" for w in text(30 + i, i).upper().split()), 0) for i in range(120)]
    rows = spark.createDataFrame([*good, *bad, (5000, None, None), (5001, "", None)], "doc_id long, text string, label int")
    measured = quality_classifier.document_statistics(rows).join(rows.select("doc_id", "label"), "doc_id").cache()
    model = quality_classifier.train(measured.filter(F.col("doc_id") % 3 != 1))
    got = {r.doc_id: r.score for r in quality_classifier.score(measured, model).collect()}
    held_out = [(got[i], label) for i, _, label in [*good, *bad] if i % 3 == 1]
    assert sum((s >= 0.5) == label for s, label in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 242
    unlabelled = quality_classifier.train(measured.limit(0))
    assert {r.score for r in quality_classifier.score(measured, unlabelled).collect()} == {0.5}


def test_reordered_benchmark_items_are_leaks(spark, text):
    item = text(40, 9).split()
    swapped = " ".join([*item[20:], "between", *item[:20]])
    rows = [(1, f"{text(50)} {' '.join(item).upper()} {text(9)}"), (2, swapped), (3, " ".join(item[:12])), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    leaks = docs.select("doc_id", F.inline(decontamination.leaks_in(F.col("text"), benchmark))).collect()
    assert {(r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in leaks} == {(1, 7, 1, 1.0), (2, 7, 2, 1.0)}
    assert sorted(r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()) == [3, 4, 5]
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == 5


def test_forest_tells_secrets_from_checksums(spark):
    # Made-up credentials and checksums.
    value = F.sha1(F.col("id").cast("string"))
    made = spark.range(200).select(
        F.lit("src").alias("path"), value.alias("value"), F.lit("").alias("after"), (F.col("id") % 2).cast("int").alias("label"),
        F.when(F.col("id") % 2 == 1, "the token =").otherwise("see commit").alias("before"))
    model = secret_scan.train(made, ["the", "and"], trees=5)
    rows = [(1, f'set token = "{"9f8e7d6c5b4a" * 3}" now', "src"), (2, f"in commit {'9f8e7d6c5b4a' * 3} we", None), (3, None, None), (4, "", "x")]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), model)
    assert [(r.doc_id, r.position, r.length) for r in found.collect()] == [(1, 3, 36)]


def test_secrets_without_blanks_or_digits_are_candidates(spark, text):
    # Made-up credentials.
    password, signed = "kX!vLq_RtZ-mWp", "eyJhbGci0iJ" * 60
    packed = '{"items":["' + '","'.join(text(90).split()) + f'"],"password":"{password}","next":1}}'
    rows = [(1, packed), (2, f"token {signed} end"), (3, f"password: {password}"), (4, "a1,b2:c3;d4=e5"), (5, None), (6, "")]
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("src"))).collect()
    got = {(r.doc_id, r.value): r.before for r in found}
    assert {(1, password), (2, signed), (3, password), (4, "a1,b2:c3;d4=e5")} == set(got)
    assert got[1, password].endswith("password :")
