"""Each operator against a plain version of what it promises, over rows made up for the test."""

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from paddock.llm import (
    benchmark_filter, bpe, chat_tree, components, host_reputation, labelled, licence_scan, personal_data, quality_rules, secrets,
    simhash_dedup, toxicity,
)

PROSE = "the small boat left the harbour early and nobody on the quay saw where it went that morning"
TEXTS = [None, "", " \n\t", "one", PROSE, PROSE, PROSE.replace("early", "late"), "Ünïcode naïve ' 's 12ab  x\n\n y " * 40,
         "word " * 3000, "x" * 30000, f"intro words here {PROSE} and an ending", "a\na\nb\na\n\n\n"]
DOCS = "doc_id bigint, text string, lang string, token_ids string, fingerprint string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a NULL id, and columns named like computed ones."""
    rows = [(at, text, "en", "own", "own") for at, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4], (None, PROSE, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_tokens_are_those_of_the_whole_text_and_decode_to_it(docs, empty):
    ranks = bpe.default_ranks()
    with open(ranks, "rb") as file:
        whole = bpe.encoding_of(file.read())
    coded = bpe.encode(docs, ranks)
    for row in bpe.decode(coded, ranks).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == whole.encode_ordinary(row.text or "") and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "").encode()
    assert bpe.encode(empty, ranks).count() == 0


@pytest.mark.parametrize("size", [1, 7, 50])
def test_safe_pieces_keep_the_ids(size):
    with open(bpe.default_ranks(), "rb") as file:
        whole: tiktoken.Encoding = bpe.encoding_of(file.read())
    text = "It's 12ab,  two\n\n lines 'll we've!!! x\u00a0y  \u2003z ünï 99 bottles... \x1c q\r\n end "
    assert [i for piece in bpe.safe_pieces(text, size) for i in whole.encode_ordinary(piece)] == whole.encode_ordinary(text)


def test_long_white_space_is_encoded_by_itself():
    with open(bpe.default_ranks(), "rb") as file:
        ranks = file.read()
    to_ids, whole = bpe.encoder(ranks), bpe.encoding_of(ranks)
    for blank in ("\n", " ", "\u3000 "):
        for text in (blank * 12_000, f"a{blank * 12_000}b", f"{blank * 12_000}!{blank * 15_000}\nx  "):
            assert to_ids(text).tolist() == whole.encode_ordinary(text)
    ids = to_ids("x" + "\n" * 2_000_000 + "y")
    assert whole.decode(ids.tolist()) == "x" + "\n" * 2_000_000 + "y"


def test_samples_stay_near_their_size(spark):
    ids = spark.range(200_000)
    for rows, of in ((10_000, 200_000), (5_000_000_000, 10**11), (300_000, 200_000)):
        assert abs(ids.where(labelled.chosen_by_hash("id", rows, of)).count() - min(1, rows / of) * 200_000) < 600
    assert ids.select(labelled.chosen_by_hash("id", 10_000, 10**11)).distinct().count() == 1
    bound = 2**63 * 10_000 // 10**11
    assert 0 < bound < 2**63  # one row in ten million still has a range of hashes of its own


def test_few_bad_labels_set_a_threshold():
    scores = np.linspace(0, 1, 100)
    assert 0.93 < quality_rules.threshold(scores, scores > 0.945) < 0.96  # five bad rows with the highest scores
    assert quality_rules.threshold(scores, scores == scores.max()) == np.inf  # one may be there by chance
    assert quality_rules.threshold(scores, np.zeros(100, bool)) == np.inf


def test_repeated_words_match_a_count_of_windows():
    for text in [*TEXTS, "a b c d e f a b c d e g", "a " * 12, "a b " * 9]:
        words = (text or "").encode().split()
        windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        covered = {at + i for at, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)} if len(words) < 500 else None
        if covered is not None:
            assert quality_rules.repeated_words(words) == len(covered)


def test_quality_keeps_prose_and_drops_symbol_junk(spark):
    rng = np.random.default_rng(1)
    words = PROSE.split()
    good = [" ".join(rng.permutation(words * 2)) for _ in range(300)]
    junk = [" ### ".join(rng.permutation(words * 2)) for _ in range(60)]
    rows = [(at, text, 1) for at, text in enumerate(good)] + [(1000 + at, text, 0) for at, text in enumerate(junk)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    labels = table.where("doc_id % 2 = 0").select("doc_id", "quality")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(table, labels).collect()}
    held = [at for at in kept if at % 2]
    assert np.mean([kept[at] == (at < 1000) for at in held]) > 0.97


def test_quality_thresholds_count_every_labelled_document(spark, monkeypatch):
    counted, threshold = [], quality_rules.threshold
    monkeypatch.setattr(quality_rules, "DRAWN_ROWS", 40)
    monkeypatch.setattr(quality_rules, "threshold", lambda *a, rows: counted.append((rows.sum(), a[1].sum())) or threshold(*a, rows=rows))
    docs = spark.range(400).selectExpr("id as doc_id", f"concat('{PROSE} ', id, repeat(' #', int(id % 5))) as text")
    quality_rules.learned_rules(docs, docs.selectExpr("doc_id", "int(doc_id % 4 > 0) as quality"))
    assert counted == [(400, 100)] * (len(quality_rules.FEATURES) + 1)


def test_quality_without_labels_uses_the_two_rules(docs, empty):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    rows = quality_rules.judge(docs, labels).collect()
    assert len(rows) == len(TEXTS) + 2 and all(r.kept != r.base_failed for r in rows)
    assert quality_rules.judge(empty, labels).count() == 0


def test_conversations_come_back_from_the_packed_tokens(spark):
    # Made-up chat turns; some hold the marks of the format itself.
    marks = r"</turn> <turn user> <\/turn> \\ <\\turn"
    said = {1: [("user", "hi"), ("assistant", marks)], 2: [("user", "hi"), ("assistant", marks), ("user", None), ("assistant", "b")],
            3: [("user", "hi"), ("assistant", "other")], 4: [("a>b&gt;", "x")], None: [(None, None)],
            5: [("user", "hi"), ("assistant", marks)]}
    turns = spark.createDataFrame([(c, at, r, t) for c, rows in said.items() for at, (r, t) in enumerate(rows)],
                                  "conv_id bigint, turn bigint, role string, text string").repartition(4)
    blocks, conversations = chat_tree.pack_conversations(turns, bpe.default_ranks())
    read = {r.conv_id: r for r in chat_tree.read_conversations(blocks, conversations, bpe.default_ranks()).collect()}
    assert set(read) == set(said)
    for conv, rows in said.items():
        assert [(t.role, t.text) for t in read[conv].turns] == [(r or "", t or "") for r, t in rows]
        assert list(read[conv].learned) == [t or "" for r, t in rows if r == "assistant"]
    packed = sorted(blocks.collect(), key=lambda b: b.start)
    assert len(packed) == 5  # conversations 1 and 5 are one, and 2 only adds its last turns
    assert [b.start for b in packed] == list(np.cumsum([0] + [b.n_tokens for b in packed])[:-1])
    assert all(b.position == sum(s.end - s.start for s in b.sees) for b in packed)
    empty = chat_tree.pack_conversations(turns.limit(0), bpe.default_ranks())
    assert empty[0].count() == 0 and empty[1].count() == 0


def test_toxicity_learns_new_terms_and_leaves_clean_texts(spark):
    rng, words = np.random.default_rng(2), [f"w{chr(97 + a)}{chr(97 + b)}o" for a in range(20) for b in range(10)]

    def text(insults):
        return " ".join(rng.permutation(list(rng.choice(words, 60)) + insults))

    # Invented insults, half of them in no lexicon.
    rows = [(at, text([["idiot", "moron"], [f"zorkel{chr(97 + at % 7)}", "zorkelig"]][at % 2]) if at % 5 == 0 else text([]), int(at % 5 == 0))
            for at in range(1500)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 1000").select("doc_id", "toxic"))
    held = toxicity.score(table.where("doc_id >= 1000"), model).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.toxic == 1) for r in held]) > 0.98


def test_toxicity_sees_how_often_a_stem_occurs(spark):
    rng, words = np.random.default_rng(4), [f"w{chr(97 + a)}{chr(97 + b)}o" for a in range(20) for b in range(10)]
    # Invented words: every text holds one that begins with "zorkel", only toxic texts hold many.
    rows = [(at, " ".join(rng.permutation(list(rng.choice(words, 100)) + [
        f"zorkel{chr(97 + int(end))}" for end in rng.integers(0, 26, 6 if at % 5 == 0 else 1)])), int(at % 5 == 0)) for at in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 600").select("doc_id", "toxic"))
    held = toxicity.score(table.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.toxic == 1) for r in held]) > 0.98


def test_toxicity_without_labels_or_texts(docs, empty):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert toxicity.drop_toxic(docs, labels).count() == len(TEXTS) + 2
    assert toxicity.drop_toxic(empty, labels).columns == empty.columns


def test_url_parts_and_rules(spark):
    urls = {"http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "allow"), "https://example.net": ("example.net", "", "allow"),
            "https://example.net/x": ("example.net", "/x", "block"), None: ("", "", "allow"), "no scheme/de/": ("", "", "allow"),
            "x://www.example.com/de/": ("www.example.com", "/de/", "block"), "x://notexample.com/de/": ("notexample.com", "/de/", "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    none = spark.createDataFrame([], "page_id bigint, good int")
    got = {r.page_id: (r.host, r.path, r.verdict) for r in host_reputation.judge_urls(pages, none).collect()}
    assert got == dict(enumerate(urls.values()))
    assert host_reputation.judge_urls(pages.limit(0), none).count() == 0


def test_domains_of_odd_hosts(spark):
    hosts = {"bad.com:8080": ("com", "bad.com"), "10.0.0.1": ("10.0.0.1",) * 2, "10.0.0.1:80": ("10.0.0.1",) * 2, "www.a.org.": ("org", "a.org"),
             "me:pw@x.y.co.uk": ("co.uk", "y.co.uk"), "[::1]:80": ("[::1]",) * 2, "": ("", ""), "localhost": ("localhost",) * 2, "a.gob.es": ("gob.es", "a.gob.es")}
    rows = host_reputation.with_domains(spark.createDataFrame([(host,) for host in hosts], "host string")).collect()
    assert {row.host: (row.suffix, row.domain) for row in rows} == hosts


def test_repetitive_texts_take_no_longer():
    start = time.monotonic()
    assert {kind for kind, *_ in secrets.candidates("eyJ" * 100_000)} <= {"random"}
    assert toxicity.patterns_in("you" + " " * 200_000 + "there", {"you"}) == []
    assert toxicity.patterns_in("you are   such  an idiot, you are all   losers", {"you"}) == ["address"]
    assert time.monotonic() - start < 5


def test_hosts_with_few_labels_follow_their_domain(spark):
    rows = [("bad.evil.org", 0)] * 40 + [("new.evil.org", None)] + [("old.evil.org", 0)] * 30 + [("fine.good.org", 1)] * 60 + \
        [("once.good.org", 0)] + [("other.good.org", 1)] * 50
    got = {r.host: r for r in host_reputation.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert got["bad.evil.org"].upper < 0.2 and got["new.evil.org"].rate < 0.4
    assert got["once.good.org"].rate > got["new.evil.org"].rate and got["fine.good.org"].lower > 0.8


def test_licence_families_and_unknown(spark, docs):
    lines = {"Released under the MIT License.": "mit", "Licensed under the Apache License, Version 2.0.": "apache-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0", PROSE: None}
    table = spark.createDataFrame([(at, f"{PROSE}\n{line}") for at, line in enumerate(lines)], "doc_id bigint, text string")
    got = {r.doc_id: (r.family, r.paragraph, r.confirmed) for r in licence_scan.licence_notices(table).collect()}
    assert got == {at: (family, 1, True) for at, family in enumerate(lines.values()) if family}
    assert licence_scan.licence_notices(docs).count() == 0


def test_wrapped_licence_notices_are_confirmed(spark):
    mit = ["Permission is hereby granted, free of charge, to any person", "obtaining a copy of this software and associated",
           "documentation files, to deal in the Software without restriction."]
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License",
           "as published by the Free Software Foundation, either version 3 of", "the License, or (at your option) any later version."]
    rows = [(at, "\n".join(["/*", " * " + PROSE, " *", *(" * " + line for line in lines), " */"])) for at, lines in enumerate([mit, gpl])]
    got = licence_scan.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family, r.confirmed) for r in got) == [(0, 3, "mit", True), (1, 3, "gpl-3.0", True)]


GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
       "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


def test_every_notice_has_a_root():
    for text in (text for texts in licence_scan.TEMPLATES.values() for text in texts):
        assert any(root in text.lower() for root in licence_scan.ROOTS)


def test_similar_licences_are_told_apart(spark):
    texts = {GNU.format("", "2"): ["gpl-2.0"], GNU.format("Lesser ", "2.1"): ["lgpl-2.1"], GNU.format("Affero ", "3"): ["agpl-3.0"],
             "This work is licensed under the GNU General Public License, version 2.": ["gpl-2.0"],
             "Licensed under CC BY-NC-ND 4.0.": ["cc-by-nc-nd"], "Licensed under the ISC License.": ["isc"], "SPDX-License-Identifier: MIT": ["mit"],
             "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"], "Licensed under the Foo Corp License 7.": ["unknown"],
             "They left subject to the weather and the license of the driver was lost.": [],
             "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
             "documentation files, to deal in the Software without restriction.\nLicensed under the Apache License, Version 2.0 (the \"License\");\n"
             "you may not use this file except in compliance\nwith the License.": ["apache-2.0", "mit"]}
    found = licence_scan.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for at, families in enumerate(texts.values()):
        own = [row for row in found if row.doc_id == at]
        assert sorted(row.family for row in own) == families and all(row.confirmed == (row.family != "unknown") for row in own)


def test_benchmark_windows_match_a_plain_search(spark, docs, empty):
    items = {"a": PROSE, "b": "early and", "c": None, "d": "...", "e": "harbour early and nobody on the quay saw where it never", "f": "one"}
    table = spark.createDataFrame(list(items.items()) + [("a", PROSE)], "item_id string, text string")
    windows = {}
    for item, text in items.items():
        words = benchmark_filter.words_of(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(item)
    expected = []
    for row in docs.collect():
        words, hit, found = benchmark_filter.words_of(row.text), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        expected.append((row.doc_id, len(words), len(hit), sorted(found)))
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in benchmark_filter.benchmark_overlap(docs, table).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert benchmark_filter.drop_contaminated(docs, table.limit(0)).count() == len(expected)


def test_clean_rows_stay_beside_contaminated_ones_with_their_id(spark):
    rows = [(7, PROSE, "own"), (7, "clean", "own"), (None, PROSE, None), (None, "clean too", None), (None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    items = spark.createDataFrame([("a", PROSE)], "item_id string, text string")
    kept = benchmark_filter.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.where("text is null or text like 'clean%'").collect()))


def test_near_items_allow_an_extra_word(spark):
    docs = spark.createDataFrame([(1, PROSE.replace("early", "very early"))], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", " ".join(PROSE.split()[:10]))], "item_id string, text string")
    row = benchmark_filter.benchmark_overlap(docs, items).first()
    assert row["items"] == [] and row.near_items == ["a"]


def test_phrase_places_match_a_plain_search():
    random = np.random.default_rng(5)
    for _ in range(300):
        text, phrase = random.integers(0, 4, 60), random.integers(0, 5, random.integers(1, 9))
        lists = [np.flatnonzero(text == word).astype("<i4") for word in phrase]
        window = min(4, len(phrase))
        for slack in (0, 1):
            at, size = benchmark_filter.find_phrase(lists, window, slack)
            found = {(start, start + n) for start, n in zip(at.tolist(), size.tolist())}
            plain = set()
            for start in range(-9, 70):
                near = [any(abs(place - start - word) <= slack for place in places) for word, places in enumerate(lists)]
                fits = [all(near[word:word + window]) for word in range(len(phrase) - window + 1)]
                for first in range(len(fits)):
                    if fits[first] and not (first and fits[first - 1]):
                        last = next((end for end in range(first, len(fits)) if not fits[end]), len(fits))
                        plain.add((start + first, start + last + window - 1))
            assert found == plain


def test_phrases_go_only_to_segments_with_their_rarest_words(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(benchmark_filter, "SEGMENT_WORDS", 1)
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b"), (3, "a x")], "doc_id bigint, text string").coalesce(1)
    benchmark_filter.build_index(docs, str(tmp_path / "index"))
    postings = spark.read.parquet(str(tmp_path / "index/kind=postings"))
    items = spark.createDataFrame([("one", "a b c"), ("two", "a b"), ("none", "a nowhere")], "item_id string, text string")
    sent = benchmark_filter._candidates(benchmark_filter._pieces(items, 10, "item_id", "text"), postings, 10)
    assert sorted(row.item for row in sent.collect()) == ["one", "two", "two"]


def test_fingerprint_bits_are_majorities():
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        size = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[at:at + size]), 42) for at in range(len(words) - size + 1)] if words else []
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.fingerprint_of(text) % (1 << 64) == expected


def test_groups_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    values = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)]
    for _ in range(500):  # dense clouds and chains around a few of them
        near = values[int(rng.integers(0, 8)) if rng.random() < 0.7 else int(rng.integers(0, len(values)))]
        for bit in rng.integers(0, 64, int(rng.integers(1, 6))):
            near ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
        values.append(near)
    values, label = sorted(set(values)), {}
    for value in values:
        linked = {label[v] for v in label if ((v ^ value) % (1 << 64)).bit_count() <= 4}
        label[value] = min(linked | {value})
        label.update({v: label[value] for v in label if label[v] in linked})
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    got = {r.fingerprint: r.label for r in simhash_dedup.fingerprint_groups(frame).collect()}
    assert {v: got.get(v, v) for v in values} == label


def test_one_row_of_each_group_stays(docs, empty):
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = simhash_dedup.near_duplicate_groups(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.component_id for r in groups.select("component_id").distinct().collect())
    assert simhash_dedup.keep_one_per_group(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(at, at + 1) for at in range(20)] + [(100, at) for at in range(101, 120)] + [(200, 200), (100, 101)]
    got = {r.node: r.label for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {node: 0 if node < 100 else node // 100 * 100 for pair in links for node in pair}


# Invented addresses and numbers.
PERSONAL = ("Mail jo.doe@mail.example.com or a@b@c.de, ip 10.0.0.256 and 10.0.0.255, card 4539 1488 0343 6467 or 4539148803436468, "
            "+1 (017) 555-7713, tel (017) 555-0199, order 555-010-9999.")


def test_formatted_personal_data_matches_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = personal_data.formatted(PERSONAL)
    for kind, pattern in plain.items():
        assert [s[1:] for s in found if s[0] == kind] == [m.span() for m in re.finditer(pattern, PERSONAL)]
    assert [PERSONAL[s:e] for kind, s, e in found if kind in ("ip", "card")] == ["10.0.0.255", "4539 1488 0343 6467"]


def test_redaction_takes_likely_numbers_and_leaves_the_rest(spark, docs):
    table = spark.createDataFrame([(1, PERSONAL, "x")], "doc_id bigint, text string, redacted string")
    row = personal_data.redact_personal_data(table).first()
    assert "jo.doe" not in row.text and "555-7713" not in row.text and "555-0199" not in row.text
    assert "order 555-010-9999" in row.text and row.redacted == "x"
    assert sorted(personal_data.redact_personal_data(docs).collect(), key=str) == sorted(docs.collect(), key=str)


def test_phone_numbers_and_short_ibans_of_any_grouping_are_found():
    model = personal_data.span_model()
    # Invented numbers.
    for lead, value in [("call me on", "5550101234"), ("phone:", "1-800-555-0199"), ("tel", "030 1234567"), ("tel", "0171/5550123"),
                        ("my mobile number is", "07700 900123"), ("phone:", "4155 550123"), ("tel.", "0301234567"), ("iban", "NO9386011117947")]:
        text = f"please {lead} {value} today"
        assert [text[s:e] for _, s, e in personal_data.personal_spans(text, *model)[1]] == [value]
        assert not personal_data.personal_spans("the order 5550101234 today", *model)[1]


def test_numbers_that_are_no_phone_numbers_stay():
    model = personal_data.span_model()
    for text in ("call me at 2023-10-05", "The number 1234567 is prime", "text 2001 2002 2003 2004", "In 1 234 567 cases", "fax 05.10.1980"):
        assert personal_data.personal_spans(text, *model)[1] == []
    # Invented numbers.
    for text, value in (("Kontakt 0301234567", "0301234567"), ("Ann, 415-555-0123", "415-555-0123"), ("appelez le 01 23 45 67 89", "01 23 45 67 89")):
        assert [text[s:e] for _, s, e in personal_data.personal_spans(text, *model)[1]] == [value]


BASE_PERSONAL = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                 "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
BASE_SECRET = {"assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def plain_luhn(digits):
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def counts_as(kind, match):
    digits = re.sub("[^0-9]", "", match[0])
    return {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in match[0].split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and plain_luhn(digits), "phone": lambda: 9 <= len(digits) <= 15,
            "assign": lambda: len(match[1]) >= 6, "access": lambda: len(match[0]) >= 20, "hex": lambda: len(match[0]) >= 24}[kind]()


@pytest.mark.parametrize("job,patterns", [(personal_data.document_personal_data, BASE_PERSONAL), (secrets.document_secrets, BASE_SECRET)])
def test_formatted_spans_of_documents_match_the_plain_patterns(spark, data_root, job, patterns):
    folder, kinds = os.path.join(data_root, "odd"), list(patterns)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    total = 0
    for row in job(spark, folder).collect():
        spans = sorted((m.start(), at, m.end()) for at, kind in enumerate(kinds) for m in re.finditer(patterns[kind], texts[row.doc_id]) if counts_as(kind, m))
        listed = [f"{kinds[at]}:{start}:{end}" for start, at, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(at == k for _, k, _ in spans) for at in range(len(kinds))]
        assert set(listed) <= set(row.spans.split(","))
        total += len(listed)
    assert total


def test_rule_counts_of_documents_match_plain_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in quality_rules.document_quality(spark, folder).collect():
        text = texts[row.doc_id]
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({at + i for at, window in enumerate(windows) if times[window] > 1 for i in range(5)})
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words)) and not (row.base_failed and row.kept)


def test_secrets_of_many_owners_are_not_live(spark, docs):
    # Invented credentials.
    common, own, key = 'token = "abcdef123456"', "password: hunter2hunter2", "ghp_" + "aB3dE5gH7jK9" * 3
    rows = [(at, f"{at} {common} {key if at == 3 else ''}", f"o{at}", "r") for at in range(4)] + [(9, own, "o9", "r"), (10, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, owner string, repo string")
    got = {r.doc_id: [(s.kind, s.owners, s.live) for s in r.secrets] for r in secrets.find_secrets(table, "repo", "owner").collect()}
    assert got[0] == [("assign", 4, False)] and got[9] == [("assign", 1, True)] and got[10] == []
    assert got[3][:2] == [("assign", 4, False), ("service", 1, True)]
    assert secrets.find_secrets(docs, "lang", "lang").count() == len(TEXTS) + 2


def test_copied_secrets_stay_listed(spark):
    # Invented credentials: one in five copies of a text, one in five different texts.
    mirrored, example = "ghp_" + "aB3dE5gH7jK9" * 3, "ghp_" + "zY8xW6vU4tS2" * 3
    rows = [(at, f"use {mirrored} here", f"o{at}", "r") for at in range(5)] + \
        [(10 + at, f"sample {at}: {example}", f"o{at}", "r") for at in range(5)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, owner string, repo string")
    got = {r.doc_id: {(s.kind, s.owners, s.live) for s in r.secrets} for r in secrets.find_secrets(table, "repo", "owner").collect()}
    assert all(("service", 5, at < 10) in found for at, found in got.items()) and len(got) == 10


def test_document_digests(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in bpe.document_tokens(spark, folder).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
