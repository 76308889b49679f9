"""Filter audit, shared-shingle groups and resampling against direct versions on small texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from mobilog.llm import minhash
from mobilog.llm.audit import filter_interactions, overlaps
from mobilog.llm.minhash import shared_shingle_groups
from mobilog.llm.resampling import cutoff, resample

WORDS = "a river ran under old stone bridges while children sang about distant mountains and rain".split()


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def rows():
    """Nulls, blanks, copies, near copies, a long text, repeated rows and a repeated id."""
    rnd = random.Random(5)
    chapter = [f"{rnd.choice(WORDS)}{rnd.randint(0, 60)}" for _ in range(300)]
    drafts = []
    for _ in range(25):
        draft = list(chapter)
        for _ in range(rnd.randint(0, 12)):
            draft[rnd.randrange(len(draft))] = f"edit{rnd.randint(0, 999)}"
        drafts.append(" ".join(draft))
    made = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 90))) + rnd.choice(["", ".", " #1", " LOUD WORDS AGAIN"]) for _ in range(60)]
    texts = [None, "", " \n\t", "One", "one", "two WORDS", *drafts, *made, made[0], made[0], drafts[3].upper(), "é😀 naïve text  　x é😀", "long tale " * 20_000]
    rows = [(i * 3, t, ["web", "books", "", None][i % 4], "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[8], rows[8], (rows[9][0], "another text with the same id", "web", "clash", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    columns = "doc_id long, text string, source string, list string, row int"
    return spark.createDataFrame([*rows, (None, rows[40][1], "web", None, None)], columns).repartition(3)


def test_audit_equals_filters_applied_in_every_order(spark, docs, rows):
    rows = [*rows, (None, rows[40][1], "web", None, None)]
    labels = [(i * 3, i % 3 == 0 and 1 or 0, i % 5 == 0 and 1 or None, "clash") for i in range(60)]
    found = filter_interactions(docs, spark.createDataFrame([*labels, labels[0], (None, 1, 1, "x")], "doc_id long, quality int, toxic int, source string"))

    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))

    def fails(doc_id, text):
        words = space_words(text)
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": text in first and (doc_id is None or first[text] < doc_id)}
        return {name for name, failed in checks.items() if failed}

    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    parts = {}
    for doc_id, text, source, *_ in rows:
        parts.setdefault(source or "", []).append((doc_id, fails(doc_id, text or "")))
    expected, removed_by = {}, Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                out = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                removed_by[part, name] += len(out)
                failing = sum(name in m[1] for m in members)
                expected[part, "".join(order), step] = [len(left), len(out), failing - len(out), sum(m[1] == {name} for m in members),
                                                        sum(m[0] in good for m in out), sum(m[0] in toxic for m in out)]
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in found.collect()}
    assert got == {(part, order, step): [*counts, removed_by[part, order[step - 1]]] for (part, order, step), counts in expected.items()}


def test_overlaps_equal_sets():
    rnd = random.Random(1)
    for _ in range(50):
        lists = {1 << i: sorted(rnd.sample(range(60), rnd.randint(0, 40))) for i in range(4)}
        assert overlaps(lists) == Counter(sum(k for k, ids in lists.items() if i in ids) for i in set().union(*lists.values()))


def shingle_groups(rows, length, percent):
    sets = []
    for doc_id, text, *_ in rows:
        words = space_words(lower(text or ""))
        sets.append((doc_id, {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()))
    group = list(range(len(sets)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group[top(i)] = top(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(sets):
        lowest[top(i)] = min(doc_id, lowest.get(top(i), doc_id))
    return Counter((doc_id, len(s), lowest[top(i)], doc_id == lowest[top(i)]) for i, (doc_id, s) in enumerate(sets))


def test_shingle_groups_equal_pairwise_comparison(docs, rows):
    assert Counter(map(tuple, shared_shingle_groups(docs, shingle_words=3, percent=85).collect())) == shingle_groups(rows, 3, 85)
    assert Counter(map(tuple, shared_shingle_groups(docs).collect())) == shingle_groups(rows, 5, 80)


def test_shingle_groups_over_many_tiles(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_ROWS", 4)
    assert Counter(map(tuple, shared_shingle_groups(docs, shingle_words=3, percent=85).collect())) == shingle_groups(rows, 3, 85)


def test_resampling_equals_sorted_scores(spark, docs, rows):
    target = ["rain and rain about mountains", "Rain sang", None]
    rows = [*rows, (None, rows[40][1])]
    found = resample(docs, spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"))

    def features(text):
        return [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))]

    s, t = Counter(), Counter()
    for _, text, *_ in rows:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    scored = []
    for doc_id, text, *_ in rows:
        found_in = features(text)
        weight = math.floor(sum(gain[b] for b in found_in) / len(found_in)) if found_in else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found_in), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = able[:len(able) * 10 // 100]
    got = found.collect()
    assert sorted(((*r[:4],) for r in got), key=str) == sorted(scored, key=str)
    assert [r[:4] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))


def test_cutoff_is_the_wanted_key(spark):
    rnd = random.Random(2)
    keys = [(rnd.randint(-3, 3), rnd.randint(0, 5), i) for i in range(300)]
    held = spark.createDataFrame(keys, "a long, b long, c long").repartition(5).persist()
    for wanted in (1, 2, 150, 299, 300):
        assert cutoff(held, wanted) == sorted(keys)[wanted - 1]
    assert cutoff(held, 0) is None
    assert cutoff(held, 301) is None


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(none, labels).count() == shared_shingle_groups(none).count() == resample(none, docs).count() == 0
    assert resample(docs, none).where("rank is not null").count() > 0
