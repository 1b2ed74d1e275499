"""Corpus operators against brute force and planted cases, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tablewash.llm import languages, licences, mixing, near_documents, near_vectors, quality_rules, sharding


def components(sets: dict[int, frozenset], similar) -> dict[int, int]:
    """The least id that each id reaches over all similar pairs."""
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and similar(sets[a], sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return label


def test_near_copies_equal_brute_force(corpus, prose):
    rng, texts = random.Random(5), [None, "", " \n", "two words", "Two  words", "two other", "É a b c d e", "é a b c d e"]
    for _ in range(6):
        base = prose(rng.choice([40, 200])).split()
        texts += [" ".join(base), " ".join(base)]
        for _ in range(12):
            edited = list(base)
            for _ in range(rng.randint(1, 5)):
                edited[rng.randrange(len(base))] = "edit" + str(rng.random())
            texts.append(" ".join(edited))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [(t or "").translate(lower).split() for t in texts]
    sets = {i: frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset() for i, w in enumerate(words)}
    expected = components(sets, lambda a, b: bool(a and b) and 100 * len(a & b) >= 85 * len(a | b))
    docs = corpus(texts).withColumn("component_id", F.lit("x")).withColumn("n", F.lit(1)).withColumn("id", F.lit(2))
    rows = near_documents.near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), c, c == i) for i, c in expected.items()}


def test_outsiders_are_linked_within_their_block():
    import pyarrow as pa
    block = pa.table({"rep": [1, 2, 3, 3], "component": [1, 1, 3, 3], "query": [False, False, False, True],
                      "elements": pa.array([[1, 2, 3, 4], [2, 3, 4, 5], [3, 4, 5, 6], [3, 4, 5, 6]], pa.list_(pa.int64()))})
    assert near_documents.links_to_outsiders(60)(block).to_pylist() == [{"a": 3, "b": 2}]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 32))
    x = np.concatenate([base, base[:40] + 0.1 * rng.standard_normal((40, 32)), base[:10], 3 * base[:5]])
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32),
                                                         (903, [None, 1.0]), (904, []), (905, x[0].tolist()[:20])]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    label = components({i: i for i in range(len(x))}, lambda a, b: near[a, b])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert found == {i: (int(near[i].sum()) - 1, c, c == i) for i, c in label.items()} | {i: (0, i, True) for i in range(900, 906)}


def test_new_shards_take_rows_only_into_themselves(corpus, prose):
    docs = corpus([prose(3) for _ in range(2000)]).withColumn("slot", F.lit("x"))
    rows = sharding.assign_shards(docs, 7).collect()
    slots = {}
    for r in rows:
        assert r.grown_shard in (r.shard, 7)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 150 < sum(r.grown_shard == 7 for r in rows) < 350 and max(map(len, slots.values())) < 400


def test_sources_reach_their_targets(corpus, prose):
    source = [random.Random(i).choice(["a", "b", "c", None]) for i in range(800)]
    sized = corpus([prose(1 + i % 90) for i in range(800)], source=source).select(
        "doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    first, again = ({r.doc_id: r for r in mixing.mix_sources(sized).collect()} for _ in range(2))
    assert first == again and len(first) == 800
    total = sum(r.size for r in first.values())
    for name, weight in (("a", 5), ("b", 2), ("c", 1), (None, 5)):
        own = [r for r in first.values() if r.source == name]
        assert own[0].target == pytest.approx(min(3 * own[0].source_size, total * weight / 13))
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.03)
        assert {r.copies for r in own} <= {int(own[0].target / own[0].source_size) + k for k in (0, 1)}


def test_targets_stop_at_three_times_a_source(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 0)], "source string, size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    assert targets == pytest.approx({"a": 30, "b": 1480 * 2 / 3, "c": 1480 / 3, None: 0})


def test_page_furniture_goes_and_documents_stay(corpus, prose):
    menu = "Home | About | Contact 2024"
    good, thin = [f"{prose(80)}\n{menu}" for _ in range(40)], [f"{menu}\nx{i}" for i in range(5)]
    copies = [prose(90)] * 60
    docs = corpus([*good, *thin, *copies, None, ""])
    verdicts = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert all(verdicts[i].kept for i in [*range(40), *range(45, 105)])
    assert not any(verdicts[i].kept for i in [*range(40, 45), 105, 106])
    kept = quality_rules.good_documents(docs).collect()
    assert sum(menu in r.text for r in kept) <= 1 and all(r.n_chars == len(r.text) for r in kept)
    lenient = quality_rules.judge_documents(docs, least_words=1).where("doc_id between 40 and 44").collect()
    assert sum(r.kept for r in lenient) <= 1  # nothing but the menu is left of them


def test_figures_and_blank_lines_stay(corpus, prose):
    texts = [f"{prose(80)}\n\n{i}\n3 400\n12 | {i}\n\n{prose(9)}" for i in range(40)]
    assert sorted(r.text for r in quality_rules.good_documents(corpus([*texts, *texts[:5]])).collect()) == sorted([*texts, *texts[:5]])


def test_every_removed_occurrence_counts(corpus, prose):
    pages = [prose(60) + "".join(f"\nRoom {k} of the house has the price {i + k}" for k in range(60)) for i in range(30)]
    rows = quality_rules.judge_documents(corpus([*pages, *pages[:9]]), most_repeated=1).collect()
    lost = {r.doc_id: r.removed_chars for r in rows}
    whole = {i: sum(len(x) for x in t.split("\n")[1:]) for i, t in enumerate([*pages, *pages[:9]])}
    kept = {r.doc_id for r in rows if r.kept}
    assert {lost[i] for i in kept} == {0} and len({i % 30 for i in kept}) == 1
    assert all(lost[i] == whole[i] for i in lost if i not in kept)


def test_furniture_of_one_section_goes_from_a_large_source(corpus, prose):
    notice = "All prices in this section include delivery"
    docs = corpus([*[f"{prose(60)}\n{notice}" for _ in range(25)], *[prose(60) for _ in range(2600)]])
    assert sum(notice in r.text for r in quality_rules.good_documents(docs).collect()) == 1


def test_languages_are_told_apart(corpus):
    rng = random.Random(1)  # three made-up languages
    parts = {"x": ["sha", "ro", "ki", "an"], "y": ["übe", "gst", "ein", "ock"], "z": ["ção", "lho", "ues", "ía"]}
    write = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    labels = [rng.choice("xyz") for _ in range(240)]
    docs = corpus([write(x, 5 + i % 300) for i, x in enumerate(labels)], lang=labels)
    samples = languages.sample_languages(docs.where(~languages.held_out()))
    tested = corpus([*[write(x, 30) for x in labels], None, "", "123 !", "\U0001f600"]).withColumn("score", F.lit("x"))
    rows = sorted(languages.predict_languages(tested, samples).collect())
    assert [r.lang_pred for r in rows] == [*labels, "und", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in languages.predict_languages(tested, {}).collect()} == {"und"}


def test_documents_stay_without_labels_to_learn_from(corpus):
    docs = corpus(["some words", "\u4f60\u597d", "12 !", None, ""])
    assert {r.doc_id for r in languages.known_language(docs).collect()} == {0, 1}


def test_missing_labels_are_filled(corpus):
    texts = ["sharo kian roki", "\u00fcbegst einock"] * 20
    docs = corpus([*texts, *texts[:2], "12 !"], lang=[*["x", "y"] * 20, None, None, None])
    assert [r.lang for r in languages.known_language(docs).orderBy("doc_id").collect()] == ["x", "y"] * 21


def test_automaton_knows_exactly_the_substrings():
    text = b"abcabxabcd"
    automaton = languages.suffix_automaton(text)
    for n in range(1, 6):
        for word in {bytes(random.Random(k).choices(b"abcdx", k=n)) for k in range(200)}:
            state = 0
            for symbol in word:
                state = automaton[state].get(symbol) if state is not None else None
            assert (state is not None) == (word in text)


def test_licence_rules(corpus):
    s = licences.SENTENCES
    docs = corpus([f"Some code.\n{s['apache-name-2']};\n{s['apache-use']}\n{s['apache-copy']}", s["mit-grant"] + "\n\n" + s["mit-notice"].upper(),
                   "It is fun. Licensed under CC BY-NC 4.0.\nAll rights reserved.", "We talk about the MIT License here.", None, ""])
    rows = [(list(r.licences), r.free_to_use) for r in licences.scan_licences(docs).orderBy("doc_id").collect()]
    assert rows == [(["Apache-2.0"], True), (["MIT"], True), (["CC-BY-NC-4.0", "proprietary"], False), ([], None), ([], None), ([], None)]


APACHE = """Copyright 2020 X. All rights reserved.

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GNU = """Copyright (C) 2020 X

This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.
"""


@pytest.mark.parametrize("text, licence", [
    (APACHE, "Apache-2.0"), ("Copyright 2020 X\n\n" + licences.SENTENCES["mit-grant"] + "\n\n" + licences.SENTENCES["mit-notice"], "MIT"),
    (GNU.format("program", ":", "General", ",", 3), "GPL-3.0-or-later"), (GNU.format("program", ";", "General", ";", 2), "GPL-2.0-or-later"),
    (GNU.format("library", ";", "Lesser General", ";", 2.1), "LGPL-2.1-or-later"),
    (GNU.format("program", ":", "Affero General", ",", 3), "AGPL-3.0-or-later"),
    (licences.SENTENCES["isc-grant"], "ISC"), (licences.SENTENCES["mpl"] + ". If a copy of the MPL was not distributed", "MPL-2.0"),
    ("Released under the Apache License 2.0", "Apache-2.0"), ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This project is licensed under the terms of the MIT license.", "MIT"), ("Licensed under the LGPLv3", "LGPL-3.0"),
    ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0")])
def test_licence_headers_in_source_code(corpus, text, licence):
    lines = text.rstrip().split("\n")
    marked = lambda mark: "\n".join((mark + x).rstrip() for x in lines)
    docs = corpus([text, marked("# ") + "\nimport os", marked("// ") + "\nint x;", "/*\n" + marked(" * ") + "\n */\nint x;",
                   "/* " + "\n   ".join(lines) + " */\nint x;", "<!-- " + text + "-->\n<p>", '"""' + text + '"""\nimport os'])
    assert [r.licences for r in licences.scan_licences(docs).orderBy("doc_id").collect()] == [[licence]] * 7


BSD = licences.SENTENCES["bsd-grant"] + "\n\n1. Keep the notice.\n\n3. {}"


@pytest.mark.parametrize("text, found", [
    (BSD.format("Neither the name of Made-Up Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\n"
                "this software without specific prior written permission."), ["BSD-3-Clause"]),
    (BSD.format("The name of Made-Up & Sons may not be used to endorse or promote products derived from this software without specific "
                "prior written permission."), ["BSD-3-Clause"]),
    ("// SPDX-License-Identifier: GPL-2.0+\nint x;", ["GPL-2.0-or-later"]), ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) AND (BSL-1.0 OR Zlib)\nx = 1", ["BSL-1.0", "GPL-2.0", "Zlib"]),
    ("This project is licensed under the Apache License 2.0 - see the LICENSE file for details.", ["Apache-2.0"]),
    ("This project is licensed under the MIT License (see [LICENSE](LICENSE)).", ["MIT"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0"]),
    ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", ["MPL-2.0"]),
    ("Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM", ["EPL-2.0"]), ("Licensed under the EUPL v. 1.2", ["EUPL-1.2"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission", ["BSL-1.0"]), ("SPDX-License-Identifier: 0BSD", ["0BSD"]),
    ("Released under the Artistic License 2.0.", ["Artistic-2.0"]), ("SIL OPEN FONT LICENSE Version 1.1 - 26 February 2007", ["OFL-1.1"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", ["LGPL-2.1"]), ("Licensed under the PostgreSQL License", ["PostgreSQL"]),
    (licences.SENTENCES["zlib-grant"], ["Zlib"]), ("SPDX-License-Identifier: MIT-0", ["MIT-0"]), ("MOZILLA PUBLIC LICENSE\nVersion 1.1", ["MPL-1.1"]),
    ("The name of the game may not matter. See the licence or not, this or that.", [])])
def test_licence_texts_and_notices(corpus, text, found):
    assert sorted(licences.scan_licences(corpus([text])).first().licences) == found


def test_automata_know_the_substrings_of_their_language():
    samples = {"x": "abab abba", "y": "zażółć gęślą", "z": "a"}
    parser = languages.CrossParser(samples)
    for text in ["abba", "ab ab", "żółć", "zab", "q", "aa"]:
        for i, lang in enumerate(parser.languages):
            known, phrases = languages.letters(pa.array([samples[lang]]))[0].astype(np.uint8).tobytes(), 1
            rest, held = languages.letters(pa.array([text]))[0].astype(np.uint8).tobytes(), b""
            for k in range(len(rest)):  # a phrase ends where the sample doesn't hold it with the next symbol
                if held + rest[k:k + 1] in known:
                    held += rest[k:k + 1]
                else:
                    phrases, held = phrases + 1, rest[k:k + 1] if rest[k:k + 1] in known else b""
            assert parser.costs(pa.array([text]))[0, i] == pytest.approx(phrases * np.log2(len(known) + 2) / len(rest))


def test_two_hundred_languages_fit_a_worker():
    rng = np.random.default_rng(3)
    letter = [chr(c) for c in range(0x400, 0x460)]
    sample = lambda: "".join(rng.choice(letter[k:k + 30] + [" "] * 5) for k in [rng.integers(60)] for _ in range(30_000))
    parser = languages.CrossParser({str(i): sample() for i in range(4)})
    held = sum(x.nbytes for x in vars(parser).values() if isinstance(x, np.ndarray))
    assert held / 4 * 200 < 1e9


def test_long_documents_do_not_fill_a_language_sample(corpus):
    docs = corpus(["long " * 20_000, *["word%s " % chr(97 + i) * 400 for i in range(9)]], lang="x")
    sample = languages.sample_languages(docs)["x"]
    assert len(sample) <= 30_000 and all("word" + chr(97 + i) in sample for i in range(9))


def test_stages_accept_any_column_name(spark, corpus, prose):
    texts = [prose(80) for _ in range(12)]
    docs = corpus(texts, lang=["x", "y"] * 5 + [None, "x"]).withColumn("meta.url", F.lit("u")).withColumn("content-type", F.lit(1)).withColumn("a`b", F.lit("c"))
    for stage in (quality_rules.good_documents, languages.known_language, near_documents.without_near_copies, mixing.mix_documents):
        left = stage(docs)
        assert left.columns == docs.columns and {tuple(r)[-3:] for r in left.collect()} == {("u", 1, "c")}


def test_different_texts_that_share_an_id_stay(corpus, prose):
    a, b, c = prose(60), prose(60), prose(60)
    docs = corpus([a, b, a, c, c, c]).withColumn("doc_id", F.element_at(F.array(*map(F.lit, (1, 2, 2, 3, 3, 4))), F.col("doc_id").cast("int") + 1).cast("long"))
    assert sorted((r.doc_id, r.text) for r in near_documents.without_near_copies(docs).collect()) == sorted([(1, a), (2, a), (2, b), (3, c)])


def test_mix_keeps_the_share_of_each_language(spark):
    # Made-up texts of one size, so that the mix differs by language alone.
    rows = [(i, "b" if i % 2 else "a", "one two three four", "defs"[i * i % 11 % 4]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lang string")
    taken = {(r.source, r.lang): r["count"] for r in mixing.mix_documents(docs).groupBy("source", "lang").count().collect()}
    for source in "ab":
        held = [r[3] for r in rows if r[1] == source]
        rate = sum(n for (s, _), n in taken.items() if s == source) / len(held)
        assert all(abs(taken.get((source, lang), 0) - rate * held.count(lang)) < 1.1 for lang in set(held))
