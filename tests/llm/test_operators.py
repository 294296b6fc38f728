"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from varejo.llm import (
    decontamination, exact_dedup, language, licenses, mixing, quality, repeated_text, simhash, token_counts,
)
from varejo.llm.common import documents
from varejo.llm.suffixes import common_prefix, suffix_order

WORDS = "river stone bright seven walks under morning paper garden silver cloud window table green letter music".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, epoch string"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows and clashing column names."""
    long = prose(9, 30_000)
    texts = [
        (1, prose(1)), (2, prose(1).replace(" ", " \t ")), (3, None), (4, ""), (5, " \n "), (6, prose(2)), (6, prose(2)),
        (None, prose(3)), (7, long), (8, long + " end"), (9, "Ünïcödé \U0001f600\x00 tail"), (10, prose(1)),
    ]
    rows = [(i, t, None if i == 6 else "en", None if i == 7 else f"s{(i or 0) % 3}", None, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return [(r["doc_id"], r["text"]) for r in documents(spark, f"{data_root}/sf0.001").collect()]


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_suffix_order_matches_sorting():
    pick = random.Random(1)
    for _ in range(300):
        base = "".join(pick.choice("ab") for _ in range(30))
        strings = [
            ("xyz" + base[: pick.randrange(30)] + "".join(pick.choice("ab") for _ in range(pick.randrange(6)))).encode()
            for _ in range(pick.randint(1, 30))
        ]
        order, shared = suffix_order(strings, 3, pick.choice([0, 2, 8]))
        found = [strings[i] for i in order]
        assert found == sorted(strings)
        assert shared == [3] + [common_prefix(a, b) for a, b in zip(found, found[1:])]


def test_exact_duplicates_match_grouping(spark, data_root, small):
    groups = {}
    for i, text in small:
        groups.setdefault(squeezed(text), []).append(i)
    want = {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    assert by_id(exact_dedup.documents_exact_duplicates(spark, f"{data_root}/sf0.001")) == want


def test_exact_duplicates_odd_rows(odd_docs, no_docs):
    rows = exact_dedup.exact_duplicates(odd_docs).collect()
    assert len(rows) == 12
    assert {(r["doc_id"], r["keep_id"]) for r in rows if r["group_size"] == 3} == {(1, 1), (2, 1), (10, 1)}
    assert [r["kept"] for r in rows if r["doc_id"] == 6].count(True) == 1
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter([1, 3, 5, 6, None, 7, 8, 9])
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def test_exact_duplicates_survive_small_tries(odd_docs, monkeypatch):
    trie = exact_dedup.PatriciaTrie()
    for member, text in enumerate([b"abcd", b"abce", b"", b"ab", b"abcd", b"xyz"]):
        trie.insert(text, member)
    first = dict(trie.take(ord("a")))
    assert first == {b"abcd": [0, 4], b"abce": [1], b"ab": [3]}
    assert dict(trie.take()) == {b"": [2], b"xyz": [5]}


def test_near_duplicates_match_all_pairs(spark, data_root, small):
    found = by_id(simhash.documents_near_duplicates(spark, f"{data_root}/sf0.001"))
    bits = {i: simhash.fingerprint((t or "").encode()) for i, t in small}
    assert {i: f"{b:016x}" for i, b in bits.items()} == {i: row[0] for i, row in found.items()}
    part = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            low = min(part[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 3)
            changed, part[a] = changed or low < part[a], low
    assert part == {i: row[1] for i, row in found.items()}


def test_covering_masks_miss_no_pair_and_crowded_buckets_split(spark):
    masks = simhash.covering_masks(3)
    pick = random.Random(3)
    for _ in range(2000):
        change = sum(1 << i for i in pick.sample(range(64), 3))
        assert any(change & mask == 0 for mask in masks)
    center = pick.getrandbits(63)
    near = sorted({center ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(12)})
    links = simhash.near_links(spark.createDataFrame([(b,) for b in near], "bits long"), 3, bucket=8)
    joined = {frozenset(r) for r in links.collect()}
    reached, size = {near[0]}, 0
    while size < len(reached):
        size = len(reached)
        reached |= {x for link in joined if link & reached for x in link}
    assert reached == set(near)


def test_near_duplicates_odd_rows(odd_docs, no_docs):
    left = simhash.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter([1, 3, 6, None, 7, 9])
    assert simhash.near_duplicates(no_docs).count() == 0


def test_token_counts_match_the_tokenizer(spark, small, odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = small + [
        (-1, "two  spaces\n\nand lines "), (-2, "a<|endoftext|>b"), (-3, "it's done now\x1c!"), (-4, None), (-5, "\n"),
    ]
    tokenizer = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts}
    found = token_counts.token_counts(spark.createDataFrame(texts, "doc_id long, text string"), path)
    assert by_id(found) == {i: (size, n, n > 1024) for i, (size, n) in want.items()}
    assert token_counts.token_counts(odd_docs, path).count() == 12
    assert token_counts.token_counts(no_docs, path).count() == 0


def test_source_mix_meets_every_target(spark, odd_docs, no_docs):
    sources = ["a"] * 5 + ["b"] * 300 + [None] * 80 + ["c"] * 200
    rows = [(i, " ".join(["w"] * (i % 7)), source) for i, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.source_mix(docs).collect()
    sizes = Counter()
    for i, _, source in rows:
        sizes[source] += i % 7
    assert {r["source"]: r["source_size"] for r in found} == dict(sizes)
    weights, targets, free = {"a": 5, "b": 2, "c": 1, None: 5}, {}, sum(sizes.values())
    while True:  # share by weight, cap, share the excess again
        open_weight = sum(w for s, w in weights.items() if s not in targets)
        capped = [s for s in weights if s not in targets and free * weights[s] / open_weight > 3 * sizes[s]]
        if not capped:
            targets |= {s: free * w / open_weight for s, w in weights.items() if s not in targets}
            break
        targets |= {s: 3.0 * sizes[s] for s in capped}
        free = sum(sizes.values()) - sum(targets.values())
    assert {r["source"]: r["target"] for r in found} == pytest.approx(targets)
    taken = Counter()
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.source_mix(docs).collect()))
    mixed = mixing.mixed_documents(docs)
    used = mixed.groupBy("source").sum("epoch_words").collect()
    assert {r[0]: r[1] for r in used} == {s: n for s, n in taken.items() if n}
    assert mixing.source_mix(no_docs).count() == 0
    assert set(odd_docs.columns) < set(mixing.mixed_documents(odd_docs).columns)


def test_source_targets_of_equal_sources_use_all_words(spark):
    # Each source lands in a file of its own, and larger files are read first: the last source comes before the others.
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        sizes = spark.createDataFrame([(n, 1300) for n in ("a", "b", "c", "d" + prose(1))], "source string, source_size long")
        targets = [r["target"] for r in mixing.source_targets(sizes).collect()]
    finally:
        spark.conf.set(merged, before)
    assert sorted(targets) == pytest.approx([400, 800, 2000, 2000])


def test_language_held_out_accuracy(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.01"
    truth = {r["doc_id"]: r["lang"] for r in documents(spark, folder).collect()}
    held = [r for r in language.documents_language(spark, folder).collect() if r["held_out"]]
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in held) > 0.97 * len(held)
    profiles = language.learn_profiles(odd_docs)
    found = [(r["doc_id"], r["lang_pred"]) for r in language.predict_language(odd_docs, profiles).collect()]
    assert {i for i, lang in found if lang == "und"} == {3, 4, 5}
    nothing = language.learn_profiles(no_docs)
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, nothing).collect()} == {"und"}


def test_quality_held_out_accuracy(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in quality.documents_quality(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    for label in (0, 1):
        own = [r["predicted"] == label for r in held if labels[r["doc_id"]] == label]
        assert sum(own) > 0.95 * len(own)
    net = quality.learn_quality(no_docs, spark.createDataFrame([], "doc_id long, quality int"))
    left = quality.keep_good_documents(odd_docs, net, threshold=0.0)
    assert left.count() == 12 and left.columns == odd_docs.columns


def test_license_notices(spark, odd_docs):
    # Notices made up for the test, between other text and on one very long line.
    texts = [
        (1, "intro\nLicensed under the Apache License, Version 2.0.\nend"), (2, "the driver's license of the clown"),
        (3, prose(4, 5000) + " This work is licensed under the GNU General Public License, version 3. " + prose(5, 5000)),
        (4, "licensed under the GNU General Public License, version 2"), (5, None), (6, "Licensed under CC BY-NC 4.0."),
    ]
    found = licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {
        (1, "Apache-2.0"), (3, "GPL-3.0"), (4, "GPL-2.0"), (6, "CC-BY-NC-4.0"),
    }
    assert licenses.license_notices(odd_docs).count() == 0


def test_every_license_notice_is_found_by_its_own_text():
    for licence, _, notice in licenses.NOTICES:
        assert [r[0] for r in licenses.notices_in(f"Some words. {notice}. Other words.")] == [licence], notice
    # Notices made up for the test.
    texts = {
        "Copyright 2020 Somebody. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR Zlib */": ["GPL-2.0", "Zlib"],
        "This text is under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "All of them had rights, and a table was reserved.": [],
    }
    assert {text: [r[0] for r in licenses.notices_in(text)] for text in texts} == texts


def test_wrapped_license_notices():
    # Public notices, wrapped as in source files.
    opening = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:\n"
    clauses = "1. Redistributions of source code must retain the above copyright notice.\n" * 8
    endorsement = (
        "3. Neither the name of the holder nor the names of its contributors may be\n   used to endorse or promote products"
        " derived from this software without\n   specific prior written permission.\n"
    )
    texts = {
        opening + clauses: ["BSD-2-Clause"],
        opening + clauses + endorsement: ["BSD-3-Clause"],
        (opening + clauses + endorsement).replace("\n", " "): ["BSD-3-Clause"],
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": ["MPL-2.0"],
        " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either"
        " version 3 of the License, or\n * (at your option) any later version.": ["GPL-3.0"],
    }
    assert {text: [r[0] for r in licenses.notices_in(text)] for text in texts} == texts


def test_repeated_text_matches_all_windows(spark, data_root, small, odd_docs, no_docs):
    base = prose(7, 200)
    texts = small[:120] + [
        (1001, base), (1002, "x" + base[:400] + "Q" + base[401:]), (1003, prose(8) + base[100:330] + prose(6)),
        (1004, "ab " * 300), (1005, None), (1006, base[50:249]), (1007, base[50:250]),
    ]
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[k : k + 200] for _, t in data for k in range(len(t) - 199))
    want = {}
    for i, text in data:
        hit = bytearray(len(text))
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                hit[k : k + 200] = b"\x01" * 200
        left = bytes(b for b, h in zip(text, hit) if not h)
        runs = len(re.findall(b"\x01+", bytes(hit)))
        want[i] = (len(text), sum(hit), runs, hashlib.sha256(left).hexdigest())
    found = repeated_text.repeated_text(spark.createDataFrame(texts, "doc_id long, text string"))
    assert by_id(found) == want
    assert repeated_text.repeated_text(odd_docs).count() == 12
    assert repeated_text.repeated_text(no_docs).count() == 0


def test_contaminated_documents(spark, odd_docs, no_docs):
    # A made-up question, copied, re-parameterised, and rewritten with inconsistent values.
    item = "A train leaves with 12 boxes and each of the 12 boxes holds seven red apples for the winter market in town."
    new = item.replace("12", "31")
    texts = [
        (1, prose(1) + "\n" + item + " " + prose(2)), (2, prose(3) + ". " + new + " " + prose(4)),
        (3, item.replace("12", "40", 1).replace("12", "50")), (4, "A train leaves with 12 boxes. " + prose(5)), (5, None),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (None, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["verbatim"]) for r in found} == {(1, 1, True), (2, 1, False)}
    left = decontamination.drop_contaminated(odd_docs, items)
    assert left.count() == 12 and left.columns == odd_docs.columns
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_contaminated_by_copies_with_different_values(spark):
    # A made-up question: two copies with values of their own, and its pieces scattered over a text.
    item = "A train leaves with 12 boxes and each of the 12 boxes holds seven red apples for the winter market in town."
    words = item.split()
    apart = " ".join(" ".join(words[k : k + 6]) + " " + prose(k, 40) for k in range(0, len(words) - 5, 2))
    texts = [(1, item.replace("12", "31") + " " + prose(1) + ". " + item.replace("12", "45")), (2, apart)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r["doc_id"], r["verbatim"]) for r in decontamination.contaminated(docs, items).collect()] == [(1, False)]


def test_contaminated_by_short_items_and_crowded_numbers(spark):
    # Made-up questions.
    texts = [
        (1, "so: Calculate 17 + 25 * 3 - 4. " + prose(2)), (2, "Calculate 17 + 25 * 3 - 5. " + prose(3)),
        (3, prose(4) + " define entropy briefly " + prose(5)), (4, "Calculate 17 + 25 - 3 * 4. " + prose(3)),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = [(1, "Calculate 17 + 25 * 3 - 4."), (2, "Define entropy briefly.")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 1, True), (3, 2, True)}


def test_contaminated_rows_without_an_id_are_dropped(spark):
    item = "A train leaves with some boxes and each of the boxes holds seven red apples for the winter market in town."
    docs = spark.createDataFrame([(None, item), (None, prose(1)), (1, item), (1, prose(2)), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = decontamination.drop_contaminated(docs, items).collect()
    assert {tuple(r) for r in left} == {(None, prose(1)), (1, prose(2)), (2, None)}


def test_passages_shared_with_a_row_without_an_id_are_removed(spark):
    passage = prose(1)
    docs = spark.createDataFrame([(1, "begin " + passage), (None, passage + " end")], "doc_id long, text string")
    found = {r["doc_id"]: r["n_removed"] for r in repeated_text.repeated_text(docs).collect()}
    assert found == {1: len(passage), None: len(passage)}


def test_quality_is_learned_from_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality.ByteNet, "fit", lambda net, texts, labels: seen.extend(map(len, texts)) or net)
    docs = spark.createDataFrame([(1, prose(1, 2000)), (2, prose(2, 10))], "doc_id long, text string")
    quality.learn_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert seen == [len(quality.chunks(prose(1, 2000).encode())), 1]
