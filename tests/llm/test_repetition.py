"""Shingle similarity, periodic runs and word statistics against brute force.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickloom.llm import divergence, minhash, runs

SCHEMA = "doc_id long, text string, lang string, source string, component string, entry int, runs string, term string, total int"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", 1, "y", "z", 2) for r in rows], SCHEMA)


def similar(a, b, words):
    one, other = ({*zip(*(t.lower().split()[k:] for k in range(words)))} for t in (a, b))
    return 100 * len(one & other) >= 80 * len(one | other)


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words]


def test_groups_of_similar_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for family in range(8):
        base = [f"w{rng.randrange(60)}f{family}" for _ in range(150)]
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.02, 0.03, 0.05, 0.08]))) for _ in range(25)]
    names = list(range(len(texts)))
    while True:  # the smallest number that each text reaches
        new = [min(names[j] for j in range(len(texts)) if similar(texts[i], texts[j], 4)) for i in range(len(texts))]
        if new == names:
            break
        names = new
    found = minhash.near_duplicates(table(spark, enumerate(texts)), words=4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(names))
    assert {r.doc_id for r in found if r.kept} == {*names}
    assert len({*names}) > 20


def test_similar_documents_of_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(60_000))
    rows = [(5, "A b\tc"), (3, "a B c"), (9, None), (8, " \n"), (4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "alone"), (7, long), (6, long + " more"), (4, "another text")]
    found = minhash.near_duplicates(table(spark, rows), words=4).collect()
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found)
    assert got == Counter([
        (5, 1, 3, False), (3, 1, 3, True), (9, 0, 9, True), (8, 0, 8, True), (4, 1, 4, True), (4, 1, 4, True), (None, 1, 4, False), (None, 1, None, False),
        (7, 59_997, 6, False), (6, 59_998, 6, True), (4, 1, 4, True),
    ])
    assert minhash.near_duplicates(table(spark, rows).limit(0)).count() == 0
    with pytest.raises(ValueError):
        minhash.near_duplicates(table(spark, rows), percent=70)


def plain_runs(words):
    """Every run, by comparing the words with themselves at every distance."""
    out = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(24, 3 * period):
                out.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in out.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [str(rng.randrange(rng.choice([1, 2, 4, 99]))) for _ in range(rng.randint(1, 60))]
        unit += [rng.choice("ab")] * rng.choice([0, 0, rng.randint(1, 70)])  # a long stretch of a small period inside a large one
        words += (unit * 9)[: int(len(unit) * rng.uniform(0.5, 5))]
    return " ".join(words)


def test_runs_equal_brute_force():
    rng = random.Random(5)
    texts = [repetitive(rng) for _ in range(250)] + ["x " * 5000, " ".join(map(str, [*range(700)] * 4))]
    for text, (words, found) in zip(texts, runs.text_runs(texts), strict=True):
        assert words == text.split()
        if len(words) < 3000:
            assert [*map(tuple, found.tolist())] == plain_runs(words)
    assert [f.tolist() for _, f in runs.text_runs(texts[-2:])] == [[[0, 5000, 1]], [[0, 2800, 700]]]


def test_run_digests_of_odd_rows(spark):
    rows = [(1, None), (2, " "), (2, " "), (3, "a b " * 12 + "c"), (4, "x " * 30 + "y " * 60 + "end"), (None, "\u00a0 " * 24)]
    found = runs.periodic_runs(table(spark, rows))
    texts = Counter((r.doc_id, r.collapsed) for r in found.collect())
    assert texts == Counter([(1, ""), (2, ""), (2, ""), (3, "a b c"), (4, "x y end"), (None, "\u00a0")])
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in runs.run_digests(found).collect()}
    assert best == {1: (0, *[None] * 4), 2: (0, *[None] * 4), 3: (1, 0, 24, 2, 12000), 4: (2, 30, 60, 1, 60000), None: (1, 0, 24, 1, 24000)}
    assert runs.run_digests(runs.periodic_runs(table(spark, rows).limit(0))).count() == 0


TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_pointer_sort_counts_words():
    rng = random.Random(1)
    parts = ["a", "B", "b ", "É", "Z9", "abcdefgh", "ü-", "xyz" * 30, " ", "xyz" * 30 + "w"]
    for _ in range(150):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 9))]
        owners = np.array(sorted(rng.choices(range(3), k=len(texts))))
        expected = defaultdict(lambda: [0, 0])
        for owner, text in zip(owners.tolist(), texts):
            for word, n in Counter(TERM.findall(text.translate(LOWER))).items():
                expected[owner, word][0] += n
                expected[owner, word][1] += 1
        owner, terms, hits, docs = divergence.count_slice(pa.array(texts, pa.string()), owners)
        assert {(o, t): [h, d] for o, t, h, d in zip(owner.tolist(), terms.to_pylist(), hits.tolist(), docs.tolist(), strict=True)} == expected


def test_divergence_equals_plain_arithmetic(spark):
    rng = random.Random(8)
    words = ["One", "two", "Ärger", "three", "four", "five"]
    rows = [(k, " ".join(rng.choices(words, range(1, 7) if k % 3 else None, k=12)), "en", f"s{k % 3}") for k in range(30)]
    rows += [(40, None, "en", "silent"), (41, "seldom seldom", "en", None), (42, None, None, "s0"), (43, "12 !", None, "s1"), (44, "aaa", "de", "only")]
    found = {tuple(r) for r in divergence.source_divergence(table(spark, rows), top=2).collect()}

    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update({*terms})
    expected = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        every = sum((c for (place, _), c in counts.items() if place == lang), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[u] for u in kept) + len(kept)) for t in kept}
        p, q = share(own), share(every)
        far = {o: sum((p[t] - x) ** 2 // x for t, x in share(c).items()) for (place, o), c in counts.items() if place == lang and o != source}
        odd = {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if own[t] and p[t] > q[t]}
        for part, values, top in (("pair", far, None), ("term", odd, 2)):
            order = sorted(values, key=lambda i: (-values[i], i.encode()))[:top]
            expected |= {(lang, source, part, i, values[i], k) for k, i in enumerate(order, 1)}
    assert found == expected
    assert divergence.source_divergence(table(spark, rows).limit(0)).count() == 0


def test_marks_never_count_more_than_a_union_holds():
    random = np.random.default_rng(5)
    for n in (0, 1, 40, 600):
        one, other = (random.integers(-(1 << 62), 1 << 62, n) for _ in range(2))
        both = sum(int(w).bit_count() for w in (minhash.marks(one) | minhash.marks(other)).view(np.uint64))
        assert len(minhash.marks(one)) == 4 and both <= len({*one, *other}) and (both > 0) == (n > 0)
