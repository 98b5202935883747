"""The corpus operators on small rows, odd ones included, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadstats.llm import (decontamination, exact_dedup, language_model, licences, mixing, near_dedup, quality, repeats,
                           sharding, token_files)
from roadstats.llm.alignment import edit_distance, find
from roadstats.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, shard int, leaks string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(n: int, seed: int) -> list[str]:
    """Invented words, so that texts only share what a test makes them share."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(n)]


BASE = made_up_words(120, 1)
ROWS = [
    (1, " ".join(BASE), "a"), (2, "  ".join(BASE), "a"), (3, " ".join(BASE[:60] + ["changed"] + BASE[61:]), None),
    (4, None, "b"), (5, "", "b"), (6, " \n\t", None), (7, "one", "a"), (8, "ONE,", "c"), (9, " ".join(made_up_words(90, 2)), "c"),
    (10, " ".join(made_up_words(30, 3) + BASE[20:60] + made_up_words(30, 4)), "a"), (11, "é ü \x0b ñandú", "b"),
    (12, " ".join(made_up_words(30000, 5)), "a"), (12, " ".join(made_up_words(30000, 5)), "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, s, None, None, 5, "x") for i, t, s in ROWS], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_edit_distances_match_the_full_table():
    def table(a, b, anywhere):
        row = list(range(len(a) + 1))
        best = row[-1]
        for j, y in enumerate(b, 1):
            new = [0 if anywhere else j]
            for i, x in enumerate(a, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (x != y)))
            row, best = new, min(best, new[-1])
        return best if anywhere else row[-1]

    draw = random.Random(1)
    for _ in range(4000):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(12))] for _ in range(2))
        most, right = draw.randrange(12), table(a, b, False)
        assert edit_distance(a, b, most) == (right if right <= most else None)
        if a:
            assert find(a, b)[0] == table(a, b, True)


def test_exact_duplicates(docs, nothing):
    got = {(r.doc_id, r.kept): (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got[1, True] == (1, 2) and got[2, False] == (1, 2)
    assert got[4, True] == (4, 2) and got[5, False] == (4, 2) and got[6, True] == (6, 1)
    assert got[12, True] == got[12, False] == (12, 2)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


@pytest.mark.parametrize("marks", [64, 1 << 25])
def test_exact_duplicates_match_a_plain_search(spark, monkeypatch, marks):
    monkeypatch.setattr(exact_dedup, "MARKS", marks)
    draw, start = random.Random(4), "the same first words in every text " * 3
    texts = [draw.choice(["", start]) + " ".join(draw.choices(["a", "b", "c  d", "\t"], k=draw.randrange(5))) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text), []).append(i)
    want = {(i, ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(rows).collect()} == want


def test_texts_are_not_shuffled_to_find_exact_duplicates(spark, docs):
    rows = docs.selectExpr("text content", "length(text) size", "xxhash64(substring(text, 1, 64)) prefix")
    plan = exact_dedup.with_shared_marks(rows)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_near_duplicates(docs, nothing):
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got[1] == got[2] == got[3] == 1
    assert got[4] == got[5] == got[6] == 4
    assert got[7] == got[8] == 7
    assert got[9] == 9 and got[10] == 10 and got[12] == 12
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_copies_are_found_up_to_the_least_similarity(spark):
    draw, rows = random.Random(8), []
    for i in range(800):
        words = made_up_words(150, 1000 + i)
        changed = set(draw.sample(range(150), 150 * (5, 10, 15, 20)[i % 4] // 100))
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join("new" + w if j in changed else w for j, w in enumerate(words)))]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = Counter(i % 4 for i in range(800) if got[2 * i + 1] == 2 * i)
    assert min(found[k] for k in range(4)) >= 0.97 * 200


def test_near_copies_meet_though_earlier_texts_share_their_common_passage(spark):
    rows, want = [], {}
    for i in range(0, 220, 22):
        passage, own = made_up_words(66, 9000 + i), made_up_words(34, 20000 + i)
        rests = [made_up_words(34, 30000 + i + k) for k in range(20)] + [own, ["new" + w if j % 2 else w for j, w in enumerate(own)]]
        rows += [(i + k, " ".join(passage + rest)) for k, rest in enumerate(rests)]
        want |= {i + k: (i + k, 0) for k in range(20)} | {i + 20: (i + 20, 1), i + 21: (i + 20, 1)}
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == want


def test_tables_grow_with_the_texts_of_a_bucket_not_with_its_pairs(spark, monkeypatch):
    sizes, write = {}, near_dedup.written

    def counted(df, job):
        table = write(df, job)
        sizes[job] = max(table.count(), sizes.get(job, 0))
        return table

    monkeypatch.setattr(near_dedup, "written", counted)
    passage, n = made_up_words(79, 50), 300
    rows = [(i, " ".join(passage + [f"text{i}word{j}" for j in range(21)])) for i in range(n)]
    rows.append((n, rows[-1][1].replace("word1", "other")))
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i for i in range(n)} | {n: n - 1}
    assert max(sizes.values()) <= near_dedup.SKETCHES * len(rows) < n * (n - 1) / 2


def test_short_near_copies_are_found(spark):
    draw, rows, sizes = random.Random(9), [], (5, 8, 10, 15, 20, 30, 36)
    for i in range(7 * 150):
        n = sizes[i % 7]
        words = made_up_words(n, 5000 + i)
        changed = set(draw.sample(range(n), n // 5))
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join("new" + w if j in changed else w for j, w in enumerate(words)))]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = Counter(sizes[i % 7] for i in range(7 * 150) if got[2 * i + 1] == 2 * i)
    assert min(found[n] for n in sizes) >= 0.97 * 150


def test_repeated_passages_match_a_plain_search(docs, nothing, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 1500)
    got = Counter(map(tuple, repeats.strip_repeats(docs).collect()))
    seen, want = set(), Counter()
    for i, text, _ in sorted(ROWS, key=lambda r: (r[0], r[1] or "")):
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                keep[s:s + 20] = [False] * 20
            seen.add(window)
        want[i, len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep) if k)] += 1
    assert got == want
    assert repeats.strip_repeats(nothing).count() == 0


def test_repeated_passages_in_files_that_several_tasks_could_read(spark):
    rows = [(i, " ".join(made_up_words(60, i % 900))) for i in range(1200)]
    small = {"parquet.block.size": "50000", "spark.sql.files.maxPartitionBytes": "50000", "spark.sql.files.openCostInBytes": "0"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        got = {r.doc_id: r.n_removed for r in repeats.strip_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    finally:
        for name in small:
            spark.conf.unset(name)
    assert got == {i: 60 if i >= 900 else 0 for i in range(1200)}


def test_batches_end_with_the_text_that_fills_them(monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 50)
    rows = pa.RecordBatch.from_pydict({"range": pa.array([1] * 6, pa.int32()), "id": range(6), "text": ["x" * 60, None, "x" * 900, "x", "x" * 20, "x" * 200]})
    numbers = [n - (1 << 32) for b in repeats.numbered(iter([rows.slice(0, 2), rows.slice(2)])) for n in b.column(0).to_pylist()]
    assert numbers == [0, 0, 0, 9, 9, 9]


def test_words_holding_the_mark_keep_their_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read(), 2)
    for words in (["plain", "words", "don't", "42x"], ["a|b", "|", "||", "x|", "y"], ["|"], ["\u200b", "last"]):
        ids, n = encoder.ids_of(words)
        want = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert ids.tolist() == sum(want, []) and n.tolist() == [len(w) for w in want]


def test_token_files_round_trip(spark, docs, nothing):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    tokenizer, at = Tokenizer.from_str(content), 0
    odd = docs.union(docs.limit(1).selectExpr("20L", "'A <|ENDOFTEXT|> b <|endoftext|>c'", *docs.columns[2:]))
    folder = "file://" + new_run_dir(spark, "tokens").removeprefix("file:")
    got = sorted(token_files.read_token_files(spark, folder, token_files.write_token_files(odd, folder, content, 2)).collect(), key=lambda r: r.start)
    texts = sorted([(i, t or "") for i, t, _ in ROWS]) + [(20, "A <|ENDOFTEXT|> b <|endoftext|>c")]
    for row, (i, text) in zip(got, texts, strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    empty = "file://" + new_run_dir(spark, "tokens").removeprefix("file:")
    assert token_files.read_token_files(spark, empty, token_files.write_token_files(nothing, empty, content, 2)).count() == 0


def test_benchmark_leaks_survive_edits(spark, nothing):
    item = made_up_words(40, 7)
    edited = item[:9] + ["other"] + item[10:25] + item[26:]
    rows = spark.createDataFrame([(1, " ".join(BASE + item)), (2, " ".join(BASE[:50] + edited + BASE[50:])), (3, " ".join(BASE)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, ""), (8, "too short")], "item_id long, text string")
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in decontamination.mark(rows, items).collect()}
    assert got == {1: [(5, 0)], 2: [(5, 2)], 3: [], 4: []}
    assert decontamination.mark(nothing, items).count() == 0
    assert decontamination.mark(rows, items.limit(0)).count() == 4


def test_short_benchmark_items_are_found_wherever_they_are_edited(spark):
    draw = random.Random(6)
    items = {n: made_up_words(n, 100 + n) for n in range(8, 24)}
    rows = []
    for n, item in items.items():
        for places in [range(n // 5), *(draw.sample(range(n), n // 5) for _ in range(9))]:
            rows.append((n, " ".join(BASE[:30] + ["other" if i in places else w for i, w in enumerate(item)] + BASE[30:60])))
            rows.append((n, " ".join(w for i, w in enumerate(item) if i not in places)))
    known = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = decontamination.mark(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert [[x.item_id for x in r.leaks] for r in got] == [[r.doc_id] for r in got]


def test_very_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "What is a quark?"), (2, "Name seven rivers of the north coast"), (3, "Count all red boats")], "item_id long, text string")
    rows = spark.createDataFrame([(1, "Well, what is a quark"), (2, "What is the quark?"), (3, "name seven rivers of the north coast."), (4, "name nine rivers of the north coast"),
                                  (5, "What is"), (6, "a quark?"), (7, "name nine lakes of the north coast"), (8, "count all red cars")], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in decontamination.mark(rows, items).collect()}
    assert got == {1: [(1, 0)], 2: [], 3: [(2, 0)], 4: [(2, 1)], 5: [], 6: [], 7: [], 8: []}


def test_mix_meets_targets(docs, nothing):
    assert mixing.targets([100, 100, 10], [5, 2, 1], 150, 2) == pytest.approx([150 * 5 / 8, 150 * 2 / 8, 150 / 8])
    assert mixing.targets([10, 100], [5, 1], 110, 2) == [20, 90]
    rows = mixing.schedule_mix(docs).collect()
    assert len(rows) == len(ROWS) and all(len(r.mix_times) <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.mix_size * len(r.mix_times) for r in own)
        assert abs(taken - own[0].mix_target) <= max(r.mix_size for r in own) / 2 + 1
    assert all(0 < t <= 1 for r in rows for t in r.mix_times)
    assert mixing.training_order(mixing.schedule_mix(docs)).columns == docs.columns
    assert mixing.schedule_mix(nothing).count() == 0


def test_transfers_move_the_fewest_bytes():
    draw = random.Random(3)
    for _ in range(50):
        sizes = {s: draw.randrange(100) for s in range(-1, draw.randrange(1, 8))}
        shards = draw.randrange(1, 8)
        total = sum(sizes.values())
        room = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
        moves = sharding.transfers(sizes, room)
        assert all(sum(n for a, _, n in moves if a == s) == size for s, size in sizes.items())
        assert all(sum(n for _, b, n in moves if b == s) == n_room for s, n_room in enumerate(room))
        assert sum(n for a, b, n in moves if a == b) == sum(min(sizes.get(s, 0), n) for s, n in enumerate(room))


def test_shards_hold_every_row_once(docs, nothing):
    shards = sharding.reshard(docs, 3)
    rows = sharding.with_slots(shards, "doc_id", "text").collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t) for i, t, _ in ROWS)
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.reshard(nothing, 3).count() == 0


def test_quality_grades_held_out_texts(spark, docs, nothing):
    good = [(i, " ".join(made_up_words(40, i)), 2) for i in range(200)]
    shouted = [(i, " ".join(made_up_words(40, i)).upper() + "!!", 1) for i in range(200, 300)]
    harmful = [(i, " ".join(made_up_words(40, i) + ["awfulword"]), 0) for i in range(300, 400)]
    rows = spark.createDataFrame(good + shouted + harmful, "doc_id long, text string, grade int")
    model = quality.fit(rows, rows.where("doc_id % 2 = 0").select("doc_id", "grade"))
    held_out = quality.grade(rows.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.kept == (r.grade == 2) for r in held_out) >= 0.97 * len(held_out)
    assert quality.grade(docs, model).count() == len(ROWS) and quality.grade(nothing, model).count() == 0
    assert quality.grade(docs, quality.fit(docs, rows.limit(0).select("doc_id", "grade"))).where("kept").count() == len(ROWS)


def test_licence_lines(spark, docs):
    rows = spark.createDataFrame(
        [(i, " ".join(made_up_words(30, i)) + "\nNothing to see in this version of the work.", None) for i in range(60)] +
        [(100, "Some text.\nReleased under the MIT License (see file).", None), (101, "(c) 2020 Somebody. All rights reserved.", None), (102, None, None), (103, "", None)],
        "doc_id long, text string, family string")
    got = {r.doc_id: (r.line_no, r.family) for r in licences.find_licences(rows, licences.fit(rows)).collect()}
    assert got == {100: (1, "MIT"), 101: (0, "reserved")}


def test_a_corpus_of_licence_lines_keeps_them_all(spark):
    lines = ["All rights reserved.", "Released under the MIT License.", "All rights reserved."]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: r.family for r in licences.find_licences(rows, licences.fit(rows)).collect()} == {0: "reserved", 1: "MIT", 2: "reserved"}
    nothing = rows.limit(0)
    assert licences.find_licences(nothing, licences.fit(nothing)).count() == 0


def test_licences_are_learnt_from_all_lines(spark):
    ends = ["of this version", "for any purpose", "in the public domain", "under these terms", "by its authors"]
    rows = spark.createDataFrame([(i, f"Line {i} was written {ends[i % 7 % 5]}.") for i in range(3000)], "doc_id long, text string")
    once, twice = licences.fit(rows), licences.fit(rows.union(rows))
    assert twice.intercepts == pytest.approx(once.intercepts, abs=1e-3) and twice.cut == pytest.approx(once.cut, abs=1e-3)


def test_licence_families_are_told_apart(spark):
    lines = {
        "Released under the GNU General Public License, version 2.": "GPL-2.0", "Licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1", "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "MIT", "SPDX-License-Identifier: MIT": "MIT",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "ISC", "SPDX-License-Identifier: CC0-1.0": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Invented Public License, version 2.0.": "unknown",
    }
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)] + [(100 + i, " ".join(made_up_words(30, i)) + " of the work to any") for i in range(60)], "doc_id long, text string")
    got = {r.doc_id: r.family for r in licences.find_licences(rows, licences.fit(rows)).collect()}
    assert {x: got.get(i) for i, x in enumerate(lines)} == lines and len(got) == len(lines)


def test_the_classifier_knows_licences_in_sentences_it_was_not_trained_on(spark):
    lines = {
        "You may redistribute this file under version 3 of the GNU Affero General Public License.": "AGPL-3.0",
        "Published under the Apache 2.0 license by its authors.": "Apache-2.0", "Code is available under GPLv3.": "GPL-3.0",
        "This library is covered by the GNU Lesser General Public License v2.1.": "LGPL-2.1", "Use of this source code is governed by a BSD-style license.": "BSD",
        "Dual-licensed; choose the Mozilla Public License 2.0 if unsure.": "MPL-2.0", "The text is available under the terms of the GNU GPL, version 2.0.": "GPL-2.0",
        "Photos: Creative Commons Attribution-ShareAlike 4.0 International.": "CC-BY-SA-4.0", "The author waived all rights under CC0 1.0 Universal.": "CC0-1.0",
        "Licensed under the GNU General Public License, version 4.": "unknown",
    }
    assert not set(lines) & {x for family in licences.NAMES for x in licences.statements(family)}
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)] + [(100 + i, " ".join(made_up_words(30, i)) + " of the work to any") for i in range(60)], "doc_id long, text string")
    model = licences.fit(rows)
    got = {r.doc_id: r.family for r in licences.find_licences(rows, model).collect()}
    assert {x: got.get(i) for i, x in enumerate(lines)} == lines and len(got) == len(lines)
    likely = rows.where("doc_id < 9").select("doc_id", model.probabilities(licences.words(F.col("text"))).alias("p")).collect()
    assert [licences.CLASSES[int(np.argmax(r.p))] for r in sorted(likely)] == list(lines.values())[:9]


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LOOKUP", 40)
    monkeypatch.setattr(language_model, "SYMBOLS", 30)
    draw = random.Random(2)
    tongues = [made_up_words(60, 11), made_up_words(60, 12)]
    texts = [(i, " ".join(draw.choices(tongues[i % 2], k=draw.randrange(60)))) for i in range(120)] + [(120, None), (121, "Unseen WORDS only")]
    rows = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "doc_id % 5 = 1 held")
    got = {r.doc_id: r for r in language_model.score_texts(rows, "held").collect()}
    split = {i: [*(t or "").lower().split(), None] for i, t in texts}
    counts = Counter(w for i, words in split.items() if i % 5 != 1 for w in words)
    total = sum(counts.values())
    for i, words in split.items():
        assert got[i].n_tokens == len(words) and got[i].n_known == sum(counts[w] > 0 for w in words) and got[i].train_tokens == total
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_forward_recursion_matches_all_paths():
    draw = np.random.default_rng(0)
    k = language_model.STATES
    model = language_model.Model(draw.dirichlet(np.ones(k)), draw.dirichlet(np.ones(k), k), draw.dirichlet(np.ones(5), k).T)
    state = model.start * model.emit[1]
    for symbol in (3, 0, 4):
        state = model.emit[symbol] * np.array([sum(state[a] * model.move[a, b] for a in range(k)) for b in range(k)])
    found = model.forward(np.array([2, 1, 3, 0, 4]), np.array([0, 1, 5]))[0]
    assert found == pytest.approx(np.log([(model.start * model.emit[2]).sum(), state.sum()]))
    expected = model.expected(np.array([2, 1, 3, 0, 4]), np.array([0, 1, 5]))
    assert expected[:k].sum() == pytest.approx(2) and expected[k:k + k * k].sum() == pytest.approx(3) and expected[k + k * k:].sum() == pytest.approx(5)


def test_digest_of_normalised_text(spark, docs):
    row = docs.where("doc_id = 2").select(exact_dedup.normalised("text").alias("t")).first()
    assert hashlib.sha256(row.t.encode()).hexdigest() == hashlib.sha256(" ".join(BASE).encode()).hexdigest()
