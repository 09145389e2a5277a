"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from geoheat.llm.decontamination import benchmark_matches, without_benchmark_items
from geoheat.llm.edit_counts import LEAF_CHARS, count_trees, counts_after_edits, edited_rows, edited_trees
from geoheat.llm.license_scan import NOTICES, scan_licenses
from geoheat.llm.line_templates import without_recurring_lines
from geoheat.llm.mixing import mix, mixed_documents
from geoheat.llm.order_minhash import near_duplicate_classes
from geoheat.llm import order_minhash, toxicity
from geoheat.llm.toxicity import fit_severity, graded_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, source string, n long, size string, key string"


@pytest.fixture
def docs(spark):
    def make(texts, sources=None):
        rows = [(i, t, sources[i] if sources else "s", 1, "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make


def prose(rng, n):
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(n)]


def test_near_duplicates_match_edit_distance(docs):
    rng = random.Random(4)
    base = prose(rng, 120)
    texts = [None, "", "!!", *[" ".join(prose(rng, 80)) for _ in range(5)]]
    for share in (0, 0, 0.03, 0.08, 0.5):
        texts.append(" ".join(w if rng.random() >= share else "new" for w in base))
    texts += ["a b", "A, b!", "word " * 3000, "word " * 2990]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(texts)).collect()}
    assert found == {i: i for i in range(17)} | {9: 8, 10: 8, 11: 8, 14: 13, 16: 15}
    assert near_duplicate_classes(docs([])).count() == 0


@pytest.mark.parametrize("template", [0, 0.7])
def test_edited_copies_are_found(docs, template):
    rng = random.Random(10)
    shared, texts = prose(rng, int(300 * template)), []
    for changed in [30] * 80 + [45] * 80 + [60] * 80:
        words = shared + prose(rng, 300 - len(shared))
        at = set(rng.sample(range(300), changed))
        texts += [" ".join(words), " ".join(f"new{i}" if i in at else w for i, w in enumerate(words))]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(texts)).collect()}
    assert all(found[i] == i for i in range(0, 480, 2))
    shares = [np.mean([found[i + 1] == i for i in range(at, at + 160, 2)]) for at in (0, 160, 320)]
    assert np.all(np.array(shares) >= ([0.98, 0.95, 0.85] if not template else [0.95, 0.9, 0.6])), shares


def test_near_duplicates_are_found_among_texts_with_one_template(docs):
    rng = random.Random(12)
    template, texts = prose(rng, 210), []
    for pair in range(40):
        own = prose(rng, 90)
        edited = [f"new{pair}x{i}" if i % 2 else w for i, w in enumerate(own)]
        texts += [" ".join(template + own), " ".join(template + edited)]
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(texts)).collect()}
    assert found == {i: i - i % 2 for i in range(80)}


def test_many_edits_of_one_text_meet_in_few_links(docs, monkeypatch):
    rng = random.Random(14)
    base, sizes = prose(rng, 300), []
    words = [[f"new{i}x{at}" if rng.random() < 0.12 else w for at, w in enumerate(base)] for i in range(200)] + [base]
    table, words = docs([" ".join(w) for w in words]), np.array(words)
    sketch = np.array([r.sketch for r in order_minhash.sketched(table).orderBy("doc_id").collect()])
    linked = np.array([(words != own).sum(axis=1) <= 60 for own in words])
    linked &= np.array([(sketch == own).any(axis=1) for own in sketch])
    classes = np.arange(201)
    for _ in range(201):
        classes = np.where(linked, classes, 201).min(axis=1)
    written = order_minhash.checkpointed

    def counted(rows, name="stage"):
        rows = written(rows, name)
        sizes.extend([rows.count()] if rows.columns == ["id", "head"] else [])
        return rows

    monkeypatch.setattr(order_minhash, "checkpointed", counted)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()}
    assert found == dict(enumerate(classes.tolist()))
    assert max(sizes) < 20 * 201, sizes


def test_edit_distance_by_bits():
    rng = random.Random(15)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(1, 70))) for _ in range(2))
        row = list(range(len(a) + 1))
        for i, letter in enumerate(b, 1):
            before, row = row, [i]
            for j, other in enumerate(a, 1):
                row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (letter != other)))
        assert order_minhash.edit_distance(order_minhash._places(a), len(a), b) == row[-1]


def test_benchmark_items_are_found_and_others_left(spark, docs):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (30, 90, 4)]
    near = items[1][:20] + ["changed"] + items[1][21:]
    texts = [None, " ".join(prose(rng, 60) + items[0] + prose(rng, 9)), " ".join(near), " ".join(items[2]),
             " ".join(items[0][:15] + prose(rng, 30)), " ".join(items[0]).upper() + "!", ""]
    table = spark.createDataFrame([*[(i, " ".join(x)) for i, x in enumerate(items)], (7, None), (None, "a b c d e")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in benchmark_matches(docs(texts), table).collect()}
    assert found == {(1, 0, 60), (2, 1, 0), (5, 0, 0)}
    assert without_benchmark_items(docs(texts), table).columns == docs([]).columns
    assert benchmark_matches(docs([]), table).count() == 0


def test_mix_meets_targets(docs):
    rng = random.Random(6)
    sources = [rng.choice(["a", "b", "c", "d", None]) for _ in range(3000)]
    texts = [None if i % 50 == 0 else " ".join(["w"] * rng.randrange(1, 40)) for i in range(3000)]
    rows = mix(docs(texts, sources)).collect()
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    size = {s: sum(len((t or "").split()) for t, x in zip(texts, sources, strict=True) if x == s) for s in weights}
    left, open_, target = 1.5 * sum(size.values()), set(weights), {}
    while True:  # reshare what is over, by weight, until no source is above twice its size
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * size[s]}
        if not full:
            break
        target |= {s: 2 * size[s] for s in full}
        left, open_ = left - sum(2 * size[s] for s in full), open_ - full
    target |= {s: weights[s] * level for s in open_}
    for source in weights:
        own = [r for r in rows if sources[r.doc_id] == source]
        assert own[0].target == pytest.approx(target[source])
        assert sum(r.taken for r in own) == pytest.approx(target[source], abs=40)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert mix(docs([])).count() == 0 and mixed_documents(docs(["a b"])).columns == docs([]).columns


def test_recurring_lines_go(docs):
    rng = random.Random(7)
    texts = [f"{' '.join(prose(rng, 9))}\nPage {i} of the big archive\n\nSent by user{i} at noon today" for i in range(25)]
    texts += [None, "", "Page of contents", "\n".join(["only in this one document here"] * 30)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_recurring_lines(docs(texts)).collect()}
    for i, text in enumerate(texts[:25]):
        assert found[i] == (text.split("\n")[0] + "\n", 4, 2)
    assert [found[i] for i in range(25, 29)] == [(None, 0, 0), ("", 1, 0), (texts[27], 1, 0), (texts[28], 30, 0)]


def test_lines_with_a_leading_name_go(docs):
    rng = random.Random(12)
    names = [f"{a}{b}" for a in ("An", "Be", "Cla", "Do", "Emi") for b in ("na", "ra", "lia", "ris", "ta")]
    texts = [f"{name} {name}sen replied to your question\n{' '.join(prose(rng, 6))}\n{name} indeed." for name in names]
    found = {r.doc_id: r.text for r in without_recurring_lines(docs(texts)).collect()}
    assert found == {i: text.split("\n", 1)[1] for i, text in enumerate(texts)}


def test_long_lines_stay_in_their_first_document_only(docs):
    rng = random.Random(11)
    line, own = " ".join(prose(rng, 8)), [" ".join(prose(rng, 12)) for _ in range(3)]
    texts = [f"{own[0]}\n{line}\n{line}", f"{line}\n{own[1]}\nshort one", f"short one\n {line} \n{own[2]}", f"{own[0]}\n{line}"]
    found = {r.doc_id: (r.text, r.n_dropped) for r in without_recurring_lines(docs(texts)).collect()}
    assert found == {0: (texts[0], 0), 1: (f"{own[1]}\nshort one", 1), 2: (f"short one\n{own[2]}", 1), 3: ("", 2)}


def test_counts_after_edits_equal_a_full_count(spark, docs):
    rng = random.Random(8)
    texts = [None, "", *["  \n".join(" ".join(prose(rng, 70)) for _ in range(9)) + " " * rng.randrange(900) for _ in range(6)]]
    edits, want = [], []
    count = lambda t: len(Tokenizer.from_file(TOKENIZER).encode(t, add_special_tokens=False).ids)
    for doc, text in enumerate(texts):
        cuts = sorted(rng.sample(range(len(text or "") + 1), min(12, len(text or "") // 2 * 2)))
        own = [(doc, a, b, rng.choice(["", None, " ", "new'll", "x  y "])) for a, b in zip(cuts[::2], cuts[1::2])]
        new = text or ""
        for _, a, b, put in reversed(own):
            new = new[:a] + (put or "") + new[b:]
        edits += [*own, (doc, 10**6, 10**6, "outside")]
        want.append((doc, count(text or ""), count(new), len(new), len(own), 1))
    table = spark.createDataFrame(edits, "doc_id long, start long, end long, text string")
    rows = counts_after_edits(count_trees(docs(texts), TOKENIZER), table, TOKENIZER).collect()
    assert sorted((r.doc_id, r.n_tokens_before, r.n_tokens, r.n_chars, r.n_edits, r.n_refused) for r in rows) == want


def test_edits_of_many_documents_are_encoded_together():
    calls = []

    def encode(runs):
        calls.append(runs)
        return [len(run.split()) for run in runs]

    edits = [[{"start": 0, "end": 1, "text": "b c"}], None, [{"start": 2, "end": 3, "text": ""}]]
    rows = list(edited_rows(["a a", None, "a a"], [[3], [], [3]], [[2], [], [2]], edits, encode))
    assert calls == [["b c a", "a "]]
    assert rows == [(("b c a", [5], [3]), (2, 3, 5, 5, 1, 0)), ((None, [], []), (0, 0, 0, 0, 0, 0)),
                    (("a ", [2], [1]), (2, 1, 2, 2, 1, 0))]


def test_license_phrases_and_notices(docs):
    texts = [None, "The MIT-License; mit license.", "Permission is hereby granted, free of charge, to any person "
             "obtaining a copy of this software and associated documentation files", "é mit LICENSE" + " x" * 50,
             "general public license", "the license of mit", *["plain text of the software"] * 20]
    rows = {r.doc_id: r for r in scan_licenses(docs(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [k for k in range(len(words)) for p in ("mit license", "apache license", "general public license")
              if words[k : k + len(p.split())] == p.split()]
        ends = (min(at), max(at)) if at else (None, None)
        assert (rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word) == (len(words), len(at), *ends)
    assert rows[2].labels == "mit" and rows[2].base_labels == "" and rows[2].score > 0.9
    assert rows[5].labels == "" and rows[4].base_labels == "gpl"


def test_every_notice_of_a_text_is_found(docs):
    pairs = [(a, b) for a in NOTICES for b in NOTICES if a[0] != b[0]]
    texts = [f"{a[1]} some code {b[1]}" for a, b in pairs] + [" and ".join(text for _, text, _ in NOTICES)]
    rows = {r.doc_id: r.labels.split(",") for r in scan_licenses(docs(texts + ["plain text"] * 20)).collect()}
    assert [p for i, p in enumerate(pairs) if not {p[0][0], p[1][0]} <= set(rows[i])] == []
    assert rows[len(pairs)] == sorted({label for label, _, _ in NOTICES})


def test_severity_on_held_out_texts(spark, docs):
    rng = random.Random(9)
    texts, toxic = [], []
    for i in range(300):
        bad = [] if i % 3 else rng.sample(["vileword", "foulword", "nastyword", "grimword"], 1 + i % 4)
        texts.append(" ".join(["abc", *rng.choices("the of and to in is it on".split(), k=30), *bad]))
        toxic.append(int(bool(bad)))
    labels = spark.createDataFrame([(i, t, None) for i, t in enumerate(toxic[:200])] + [(None, 1, 1), (999, None, 1)],
                                   "doc_id long, toxic int, quality int")
    model = fit_severity(graded_texts(docs(texts), labels))
    rows = {r.doc_id: r for r in model.score(docs([*texts, None])).collect()}
    assert np.mean([rows[i].toxic == bool(toxic[i]) for i in range(200, 300)]) > 0.95
    assert not rows[300].toxic and 0 <= rows[300].expected_severity <= 2
    none = fit_severity(graded_texts(docs(texts), labels.limit(0)))
    assert none.score(docs(["x"])).first().expected_severity == 0


def test_fit_minimises_the_penalised_loss():
    rng = np.random.default_rng(1)
    places = [np.flatnonzero(rng.random(40) < 0.2) for _ in range(400)]
    truth = rng.normal(size=40) * (np.arange(40) % 4 == 0)
    score = np.array([truth[p].sum() for p in places]) + rng.logistic(size=400)
    grades = (score > 0.5).astype(int) + (score > 2)
    weights, offsets = toxicity.fit(places, grades, 0.002)
    # At the minimum no weight or offset has a slope left, apart from the penalty's.
    held = np.array([np.isin(np.arange(40), p) for p in places], float)
    off = 1 / (1 + np.exp(-((held @ weights)[:, None] + offsets))) - (grades[:, None] > np.arange(2))
    slope, used = held.T @ off.sum(1) / off.size, weights != 0
    assert 0 < used.sum() < 40 and np.abs(off.mean(0)).max() < 1e-3
    assert np.abs(slope[used] + 0.002 * np.sign(weights[used])).max() < 2e-4
    assert np.abs(slope[~used]).max() < 0.0022


def test_severity_of_odd_tables(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] * 2, "doc_id long, toxic int")
    table = docs(["vileword here" if i % 2 else "plain words" for i in range(20)] + ["", None, "vileword " * 50_000])
    model = toxicity.fit_severity(toxicity.graded_texts(table, labels))
    assert model.score(table.limit(0)).isEmpty()
    scored = model.score(table.union(table)).collect()
    assert len(scored) == 46 and all(0 <= r.expected_severity <= 2 for r in scored)
    assert toxicity.fit_severity(toxicity.graded_texts(table.limit(0), labels)).offsets == []


def test_empty_documents_come_twice_at_most(docs):
    mixed = mixed_documents(docs(["", None, *["a few words"] * 30, ""], ["s", "s", *"stu" * 10, "t"]))
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2


def test_second_edits_encode_only_what_they_touch(spark, docs):
    rng = random.Random(12)
    text = " ".join(prose(rng, 5000))
    schema = "doc_id long, start long, end long, text string"
    grown = " ".join(prose(rng, 2000))
    first = spark.createDataFrame([(0, 9000, 9010, grown), (1, 0, 10, "")], schema)
    trees = edited_trees(count_trees(docs([text, "ten chars.", None]), TOKENIZER), first, TOKENIZER).cache()
    rows = {r.doc_id: r for r in trees.collect()}
    assert rows[0].text == text[:9000] + grown + text[9010:] and (rows[1].text, rows[1].chars) == ("", []) and rows[2].text is None
    assert sum(rows[0].chars) == len(rows[0].text) and max(rows[0].chars) < 2 * LEAF_CHARS
    second = spark.createDataFrame([(0, 15_000, 15_001, "!"), (1, 0, 0, "back")], schema)
    again = {r.doc_id: r for r in edited_trees(trees.select("doc_id", "text", "chars", "tokens"), second, TOKENIZER).collect()}
    count = lambda t: len(Tokenizer.from_file(TOKENIZER).encode(t or "", add_special_tokens=False).ids)
    assert all(r.n_tokens_before == rows[i].n_tokens and r.n_tokens == count(r.text) for i, r in again.items())
    assert again[0].n_encoded_chars < 4 * LEAF_CHARS and again[1].text == "back"
