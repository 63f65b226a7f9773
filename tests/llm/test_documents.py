"""Near duplicates, filters, fingerprints, search, archives and chat formatting on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickloom.llm import chat, components, languages, neighbours, sampling, simhash, toxicity, warc
from tickloom.session import run_dir


def smallest_reachable(nodes, linked):
    """Component names by repeated search."""
    names, left = {}, sorted(nodes)
    while left:
        queue = [root := left[0]]
        while queue:
            at = queue.pop()
            if at not in names:
                names[at] = root
                queue += [n for n in left if n not in names and linked(at, n)]
        left = [n for n in left if n not in names]
    return names


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_fingerprint_counts_bits_of_every_shingle():
    text = "A b\tc d É"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d É")]
    expected = sum((sum(h >> k & 1 for h in hashes) > 1.5) << k for k in range(64))
    assert simhash.fingerprint(text, 3) % 2**64 == expected
    assert simhash.fingerprint(" \n", 3) == simhash.fingerprint(None, 3) == 0
    assert simhash.fingerprint("One two", 3) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)


def test_links_within_two_bits_equal_brute_force(spark):
    rng = random.Random(2)
    prints = {0}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(6):  # chains of near values
            prints.add(at)
            for k in rng.sample(range(64), rng.randint(1, 3)):
                at ^= 1 << k
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 2).collect()
    near = lambda a, b: (a ^ b).bit_count() <= 2 if a >= 0 <= b or a < 0 > b else ((a ^ b) % 2**64).bit_count() <= 2
    pairs = {(r.a, r.b) for r in links} | {(r.b, r.a) for r in links}
    assert all(near(a, b) for a, b in pairs)
    assert smallest_reachable(signed, near) == smallest_reachable(signed, lambda a, b: (a, b) in pairs)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (4, "other words stand here alone"), (4, "other words stand here alone")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(3, 3), (4, 4), (4, 4), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def labelled(spark, rows):
    """Documents and their labels from rows of text and toxic; documents have columns that labels and the fit use too."""
    docs = spark.createDataFrame([(k, text, "x", 3) for k, (text, _) in enumerate(rows)], "doc_id long, text string, hash string, toxic int")
    return docs, spark.createDataFrame([(k, toxic, "y") for k, (_, toxic) in enumerate(rows)], "doc_id long, toxic int, text string")


def test_lexicon_hits_equal_a_plain_scan():
    rng = random.Random(12)
    for _ in range(300):
        text = "".join(rng.choices("ab b", k=60))
        weights = {"".join(rng.choices("ab", k=rng.randint(1, 3))): 1.0 for _ in range(3)}
        spared = {"".join(rng.choices("ab b", k=4)).strip() or "a" for _ in range(2)} - {*weights}
        lexicon = toxicity.Lexicon(weights, frozenset(spared))
        begins = lambda at: at == 0 or not text[at - 1].isalpha()
        inside = {k for at in range(60) for p in spared if begins(at) and text.startswith(p, at) and not text[at + len(p) : at + len(p) + 1].isalpha() for k in range(at, at + len(p))}
        expected = sorted(at for at in range(60) for w in weights if begins(at) and text.startswith(w, at) and at not in inside)
        assert sorted(at for at, _ in lexicon.hits(text, lexicon.automaton())) == expected


def test_exception_phrases_hold_whole_neighbouring_words(spark):
    rng = random.Random(13)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    long = "z" * 60  # a word longer than any usual one
    rows = [(" ".join([*rng.sample(plain, 30), *(["grumblo"] * 2 if k % 4 == 0 else [long, "grumblo"] if k % 40 == 1 else [])]), int(k % 4 == 0)) for k in range(400)]
    assert f"{long} grumblo" in toxicity.fit(*labelled(spark, rows)).exceptions


def test_toxicity_learns_words_and_folds_disguises(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    rows = [(" ".join(rng.sample(plain, 30) + ["grumblo"] * (2 * (k % 4 == 0))), int(k % 4 == 0)) for k in range(400)]
    lexicon = toxicity.fit(*labelled(spark, [*rows, (None, 1), ("x", None)]))
    assert "grumblo" in lexicon.weights
    tests = ["you grumblo grumblo", "you grуmbl0 GRUMBLO", " ".join(plain[:30]), "", None]
    scores = [r.s for r in spark.createDataFrame([(i, t) for i, t in enumerate(tests)], "i int, text string").select("i", toxicity.score(F.col("text"), lexicon).alias("s")).orderBy("i").collect()]
    assert min(scores[:2]) > 0.7 > max(scores[2:])
    assert toxicity.fit(*labelled(spark, [])).weights == {}


def test_toxicity_learns_insults_that_are_rare(spark):
    rng = random.Random(5)
    plain = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    text = lambda *more: " ".join(rng.sample(plain, 20) + [*more])
    rows = [(text(), 0) for _ in range(1500)] + [(text("grumblo"), 1) for _ in range(12)] + [(text("snorkle"), 1) for _ in range(4)]
    rows += [("one copied text of zwiebelo", 1)] * 1000  # counts once
    lexicon = toxicity.fit(*labelled(spark, rows), limit=200)
    assert {"grum", "snor"} <= {w[:4] for w in lexicon.weights} and "zwie" not in {w[:4] for w in lexicon.weights}
    tests = [text("grumblo"), text("snorkle"), text()]
    scores = [r.s for r in spark.createDataFrame([*enumerate(tests)], "i int, text string").select("i", toxicity.score(F.col("text"), lexicon).alias("s")).orderBy("i").collect()]
    assert min(scores[:2]) > 10 * scores[2]


def test_exception_phrases_spare_an_entry():
    lexicon = toxicity.Lexicon({"clown": 5.0}, frozenset({"clown fish"}))
    automaton = lexicon.automaton()
    assert lexicon.hits("a clown fish and clowns", automaton) == [(17, 5.0)]
    assert lexicon.hits("uncrowned sclown", automaton) == []


def test_languages_on_held_out_texts(spark):
    rng = random.Random(6)
    words = {"aa": ["stra", "gen", "icht", "und", "der"], "bb": ["ella", "cion", "que", "los", "una"]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=12))
    model = languages.fit(spark.createDataFrame([(l, text(l)) for l in words for _ in range(60)] + [(None, "x"), ("aa", None), ("aa", "12")], "lang string, text string"))
    assert [model.predict([text(l)])[0][0] for l in ("aa", "bb") * 10] == ["aa", "bb"] * 10
    assert model.predict([None, "", "12 !?", "\u00bd \u2167"]) == [("und", 0.0)] * 4
    assert languages.fit(spark.createDataFrame([], "lang string, text string")).predict(["abc"]) == [("und", 0.0)]


def test_languages_learn_from_different_texts(spark):
    rng = random.Random(9)
    words = {"aa": ["stra", "gen", "icht", "und", "der"], "bb": ["ella", "cion", "que", "los", "una"]}
    text = lambda lang: " ".join(rng.choices(words[lang], k=12))
    few = [text("aa") for _ in range(3)]
    rows = [("aa", t) for t in few * 2000] + [("bb", text("bb")) for _ in range(100)] + [("bb", str(k)) for k in range(2000)]
    model = languages.fit(spark.createDataFrame(rows, "lang string, text string"), limit=40)
    assert model.languages == ["aa", "bb"]
    assert [model.predict([text(l)])[0][0] for l in ("aa", "bb") * 5] == ["aa", "bb"] * 5


def test_likeness_estimates_weighted_jaccard(spark):
    rng = random.Random(7)
    words = sorted({"".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(900)})
    rows, true = [], []
    for i in range(60):
        one = set(rng.sample(words, 300))
        other = set(rng.sample(sorted(one), 5 * i)) | set(rng.sample(words, 300 - 5 * i))
        rows += [(i, 0, " ".join(one)), (i, 1, " ".join(other))]
        weight = lambda ws: sum(len(w) + 1 for w in ws)
        true.append(weight(one & other) / weight(one | other))
    found = sampling.fingerprints(spark.createDataFrame(rows, "i int, side int, text string"), "i", version="side", versions=2)
    sides = found.select("i", *(F.col("fingerprints")[k].alias(name) for k, name in enumerate("ab")))
    likeness = sides.select("i", sampling.likeness("a", "b").alias("l")).orderBy("i").collect()
    errors = np.array([r.l for r in likeness]) - true
    assert abs(errors.mean()) < 0.03 and errors.std() < 0.1
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "a b a"), (3, "b A\na")], "i int, text string")
    prints = [r.fingerprints for r in sampling.fingerprints(odd, "i").orderBy("i").collect()]
    assert prints[0] == prints[1] and prints[2] == prints[3]
    # A text's fingerprint is the same by itself and beside another version, and a version can be missing.
    both = sampling.fingerprints(odd.where("i > 0").selectExpr("i div 2 as k", "i % 2 as v", "text"), "k", version="v", versions=2).orderBy("k").collect()
    assert [r.fingerprints for r in both] == [[None, prints[1][0]], [prints[2][0], prints[3][0]]]


def test_likeness_counts_repeated_words(spark):
    rng = random.Random(10)
    words = [f"{k:04}" for k in range(400)]
    line, rest = " ".join(words[:40]), " ".join(words[40:])
    pairs = [(f"{line} {rest}", " ".join([line] * 91 + [rest]), 0.1), (" ".join(words * 2), " ".join(rng.sample(words * 2, 800)), 1.0), (" ".join(words), " ".join(words * 2), 0.5)]
    rows = [(i, side, pair[side]) for i, pair in enumerate(pairs) for side in (0, 1)]
    found = sampling.fingerprints(spark.createDataFrame(rows, "i int, side int, text string"), "i", version="side", versions=2)
    sides = found.select("i", *(F.col("fingerprints")[k].alias(name) for k, name in enumerate("ab")))
    likeness = [r.l for r in sides.select("i", sampling.likeness("a", "b").alias("l")).orderBy("i").collect()]
    assert likeness[1] == 1 and all(abs(l - true) < 0.25 for l, (_, _, true) in zip(likeness, pairs))


def test_neighbours_reach_most_of_the_true_ones(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[1::3] = vectors[1]  # a third are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    exact = vectors.astype(np.float64)
    hits = 0
    assert set(found) == set(range(0, 1500, 50))
    for query, got in found.items():
        assert got == sorted(got) and len(got) == 10
        best = sorted((-s, i) for i, s in enumerate((exact * exact[query]).sum(1).tolist()) if i != query)[:10]
        hits += len({i for _, i in got} & {i for _, i in best})
    assert hits / (10 * len(found)) > 0.9
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_archives_round_trip_with_segments_and_revisits(spark):
    long = "é<p>" * 20_000
    texts = {1: long, 2: "short", 3: "short", 4: None, 5: "x WARC/1.1\r\n\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 40, 6: "same" * 300, 7: "same" * 300, 8: "same" * 300}
    path = run_dir(spark, "warc")
    warc.write(spark.createDataFrame([(i, f"http://a/{i} \r\nx" if i % 2 else None, t) for i, t in texts.items()], "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.page_digests(warc.read(spark, path)).collect()}
    assert set(found) == set(texts)
    for page, text in texts.items():
        data, row = (text or "").encode(), found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 8) if page in (6, 7) else ("response", None))


def test_repeated_rows_of_a_long_page_are_archived_each(spark):
    path = run_dir(spark, "warc")
    pages = spark.createDataFrame([(4, None, "long page " * 9000, 1)] * 2 + [(5, None, "x", 1)], "page_id long, url string, html string, row int")
    warc.write(pages, path)
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in warc.page_digests(warc.read(spark, path)).collect()) == [(4, 90_000, "response")] * 2 + [(5, 1, "response")]
    empty = run_dir(spark, "warc")
    warc.write(pages.limit(0), empty)
    assert warc.read(spark, empty).count() == 0


def test_a_damaged_chunk_or_length_is_reported():
    with pytest.raises(ValueError):
        warc.unchunk(b"5\r\nabc\r\n0\r\n\r\n")
    with pytest.raises(ValueError):
        warc.parse(b"WARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")


def test_chat_formatting_is_reversible(spark):
    # Made-up turns that hold the template's own control strings.
    said = ["<|end|>\n<|turn:assistant|>\\", "<\\|>|<||>\\\\", "", None]
    rows = [(1, k, "assistant" if k % 2 else "us|er", t) for k, t in enumerate(said)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("parts", chat.text_parts(F.col("text")))
    row = chat.format_conversations(turns).select(chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.loss == said[1]


def test_attachments_keep_their_order(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("text", "<|image|>", None, None), ("document", None, "c.pdf", 3)]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")).first()
    assert row.formatted == "<|turn:user|>see<|image|><|audio|><\\|image|\\><|document|><|end|>\n"
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 0), ("document", "c.pdf", 2304)]
    assert row.attachment_tokens == 2816
