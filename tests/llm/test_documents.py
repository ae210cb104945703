"""Operators on documents against brute force, round trips and held-out accuracy, with odd rows.

All texts, names and secrets here are made up for the tests.
"""

import bisect
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from procura.llm import language, mixing, packing, quality, repeats, secrets, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"
WORDS = [f"w{i}" for i in range(400)]


def made_up_documents() -> list[tuple]:
    """Near copies, exact copies, shared passages, nulls, empty, odd and very long texts, a repeated row."""
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices(WORDS, k=n))
    base, passage = text(300), text(60)
    texts = [base, base.replace(" w7 ", " w8 ", 1), base, text(30) + " " + passage, passage + "\n" + text(40), None, "", "  \t", "one two",
             text(20_000), "Ünï çödé Σ İ \x0b x", passage, "ONE two", text(13)]
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, text(50), None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(nothing):
    labels = nothing.select("doc_id", F.lit(1).alias("quality"))
    for result in (
        secrets.secret_digest(nothing), language.identify_languages(nothing), simhash.near_duplicates(nothing),
        packing.pack_documents(nothing), repeats.remove_repeats(nothing), quality.score_quality(nothing, labels),
        mixing.mix_sources(nothing), mixing.mixed_documents(nothing), secrets.without_secrets(nothing), simhash.one_per_group(nothing),
    ):
        assert result.count() == 0


def test_near_duplicates_match_all_pairs(docs):
    rows = made_up_documents()
    prints = [simhash.fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group) if any(r[0] is not None for r, h in zip(rows, group) if h == g)}
    expected = sorted((str(r[0]), f"{p:016x}", str(least.get(g))) for r, p, g in zip(rows, prints, group))
    assert sorted((str(r[0]), r[1], str(r[2])) for r in simhash.near_duplicates(docs).collect()) == expected


def test_links_at_every_distance_up_to_the_limit(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), k % 7)) for k, p in enumerate(prints)]
    prints = sorted(set(prints))
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fingerprint long, first_doc long")
    for limit in (3, 4):
        links = {tuple(sorted(r)) for r in simhash.near_duplicate_links(table, limit).collect()}
        near = {(i, j) for j, b in enumerate(prints) for i, a in enumerate(prints[:j]) if (a ^ b).bit_count() <= limit}
        assert links == near


def test_one_document_of_each_group_stays(docs):
    kept = [r.doc_id for r in simhash.one_per_group(docs).collect()]
    assert simhash.one_per_group(docs).columns == docs.columns
    assert sorted(i for i in kept if i is not None) == sorted(set(kept) - {None}) and 0 in kept and 2 not in kept and None in kept


def test_repeats_match_brute_force(docs, monkeypatch):
    rows = made_up_documents()
    split = [(r[0] if r[0] is not None else repeats.LAST, (r[1] or "").encode().split()) for r in rows]
    first: dict = {}
    for place, words in split:
        for k in range(len(words) - 12):
            run = tuple(words[k : k + 13])
            first[run] = min(first.get(run, place), place)
    expected = []
    for (place, words), row in zip(split, rows):
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < place:
                keep[k : k + 13] = [False] * 13
        expected.append((str(row[0]), len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode()))
    for size in (None, 20_000):
        for name in ("SHARD_BYTES", "PARTITION_BYTES", "SUBTREE_BYTES") if size else ():
            monkeypatch.setattr(repeats, name, size)
        assert sorted((str(r[0]), *r[1:]) for r in repeats.remove_repeats(docs).collect()) == sorted(expected)


def test_passages_with_one_hash_are_told_apart():
    read = repeats.read_suffixes(pa.array(["a b c d", "a b c", "c d a b c", None]), 3)
    spelled = [tuple(read.dictionary[int(w)].as_py() for w in read.words[s : s + 3]) for s in read.starts]
    for hashes in (read.hashes, np.zeros_like(read.hashes)):
        first, group = repeats.equal_windows(read._replace(hashes=hashes), 3)
        assert [spelled[first[g]] for g in group] == spelled and len(first) == len(set(spelled)) == 4


def test_deep_nodes_hold_the_repeats_of_sorted_suffixes():
    assert sorted(repeats.under_deep_nodes([b"b c", b"a b", b"b c", b"b", b"a b", b"b c"])) == [2, 4, 5]


def test_borders_part_suffixes_evenly(spark):
    draw = random.Random(4)
    # A third of all words are the same, so one word is too short to part their suffixes.
    words = [["w", *draw.choices(WORDS, k=2)][i % 3] for i in range(60_000)]
    rows = [(i, " ".join(words[i * 60 : i * 60 + 60])) for i in range(1000)]
    size = sum(len(t) for _, t in rows)
    borders = repeats.subtree_borders(spark.createDataFrame(rows, "doc_id long, text string"), 12, size)
    suffixes = [" ".join(words[i : i + 13]).encode() for i in range(len(words))]
    sizes = np.bincount([bisect.bisect_right(borders, s) for s in suffixes], minlength=12)
    assert borders == sorted(set(borders)) and len({b.count(b" ") for b in borders}) > 1
    assert sizes.max() < 3 * len(suffixes) / 12


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    pieces: dict = {}
    for row in packing.pack_documents(docs.filter("doc_id > 0")).collect():
        assert row.length == len(row.ids) // 4 and row.length & (row.length - 1) == 0 and row.length <= 4096 and row.offset == 0
        pieces.setdefault(row.doc_id, []).append((row.start, row.ids))
    for doc_id, text, *_ in made_up_documents():
        if doc_id:
            ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[doc_id])), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_token_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    draw = random.Random(6)
    ranges = [(33, 127), (160, 0x250), (0x300, 0x370), (0x370, 0x600), (0x900, 0xE00), (0x1100, 0x1200), (0x2000, 0x2100), (0x3000, 0x3100), (0x1F600, 0x1F640)]
    character = lambda: chr(draw.randrange(*draw.choice(ranges[: draw.choice([1, 2, 9])]))) if draw.random() < 0.85 else draw.choice(" ,.!\n")
    texts = ["হয়, পহাড়. पहाड़, बड़ा! שָׁלוֹם, שלום.", "a<|endoftext|>b, <|endoftext|>. <|ENDOFTEXT|>, <|startoftext|>", "it's, We'll! O'S. x²,", "ΑΣ, İi. ŉ, Ǆ!"]
    texts += ["".join(character() for _ in range(200)) for _ in range(300)]
    ids, stops = encoder.encode(pa.array(texts))
    for text, start, stop in zip(texts, [0, *stops], stops):
        assert ids[start:stop].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_sequences_of_one_length_lie_side_by_side(docs):
    packed = packing.pack_documents(docs).persist()
    grouped = packing.grouped_by_length(packed)
    assert sorted(map(tuple, grouped.collect()), key=str) == sorted(map(tuple, packed.collect()), key=str)
    for part in grouped.select("length").withColumn("part", F.spark_partition_id()).groupBy("part").agg(F.collect_list("length").alias("lengths")).collect():
        assert part.lengths == sorted(part.lengths)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(15)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 90)), draw.choice("aaabbc")) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in mixed.join(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")
    ).collect():
        assert abs(row.taken - row.target) <= 1


def test_mix_meets_targets_and_reruns_agree(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(made_up_documents())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert all(r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0 for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_targets_share_what_is_left_over():
    targets = mixing.target_sizes([(None, 600), ("b", 10), ("a", 50)])
    assert targets["b"] == 30 and sum(targets.values()) == pytest.approx(660)
    assert targets[None] / targets["a"] == pytest.approx(3) or targets["a"] == 150


def test_knapsack_finds_the_nearest_sum():
    draw = random.Random(9)
    for _ in range(40):
        lengths = np.array(sorted(draw.sample(range(1, 30), 5)))
        counts = np.array([draw.randint(1, 3) for _ in lengths])
        budget = draw.uniform(0, float((lengths * counts).sum()))
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist()):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        chosen = mixing._knapsack(lengths, counts, budget)
        assert (chosen <= counts).all()
        assert abs((lengths * chosen).sum() - budget) <= min(abs(s - budget) for s in sums) + 0.5


def test_lengths_of_single_documents_are_taken_evenly():
    lengths = np.arange(1, 2001)
    taken = mixing.choose_lengths(lengths, np.ones_like(lengths), 1_000_500)
    assert (lengths * taken).sum() == 1_000_500 and taken.max() == 1
    assert all(0.4 < part.mean() < 0.6 for part in np.split(taken[200:], 9))
    assert (taken != mixing.choose_lengths(lengths, np.ones_like(lengths), 1_000_500, seed=5)).any()


def test_secrets_match_python_patterns_and_masks_hide_them(spark):
    key, digits = "AKIA" + "Q7" * 9, "0a1b2c3d" * 4  # made up
    texts = [f"é😀 PassWord: 'hunter2x' and {key}", f"token:token:abcdef {digits}", "", None, "secret = abc", f"api_key={digits} end", "plain " * 4000 + digits]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, all_spans string")
    kinds = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    for row in secrets.secret_digest(docs).collect():
        text = texts[row.doc_id] or ""
        spans = sorted((m.start(), k, m.end()) for k, (_, p, fits) in enumerate(kinds) for m in re.finditer(p, text) if fits(m))
        listed = ",".join(f"{kinds[k][0]}:{a}:{b}" for a, k, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans.startswith(listed)
    masked = {r.doc_id: r for r in secrets.without_secrets(docs).collect()}
    assert masked[0].text == "é😀 [SECRET]' and [SECRET]" and masked[3].text is None and masked[4].text == texts[4]
    assert masked[5].text == "[SECRET] end" and masked[5].n_chars == len(masked[5].text) and masked[5].all_spans == "x"


def test_random_strings_that_no_pattern_finds_are_added(spark):
    draw = random.Random(1)
    symbols = secrets.ALPHABET[:62]
    string = lambda n: "".join(draw.choices(symbols, k=n))
    texts = [f"token={string(32)} InternationalFrameworkSettings thelongestordinaryname_{w}name" for w in WORDS] + ["see " + string(40) + " here", "see thelongestordinarynamenamename here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secrets.secret_digest(docs).collect()}
    assert spans[400] == "random:4:44" and spans[401] == "" and "random" not in "".join(spans[i] for i in range(400))


def test_one_document_with_secrets_among_many_trains_the_models(spark):
    """The secrets are made up and lie in the document whose id has the largest hash."""
    draw = random.Random(2)
    string = lambda n: "".join(draw.choices(secrets.ALPHABET[:62], k=n))
    many = spark.range(25_000).withColumnRenamed("id", "doc_id")
    last = many.orderBy(F.xxhash64("doc_id").desc()).first()[0]
    labelled, hidden = " ".join(f"token={string(32)}" for _ in range(200)), string(40)
    text = F.when(F.col("doc_id") == last, labelled).when(F.col("doc_id") == -1, "see " + hidden)
    words = F.array(*[F.lit(w) for w in WORDS])
    ordinary = F.concat(F.lit("thelongestordinaryname_"), F.get(words, (F.col("doc_id") % len(WORDS)).cast("int")))
    docs = many.union(spark.createDataFrame([(-1,)], "doc_id long")).withColumn("text", F.coalesce(text, ordinary))
    spans = secrets.secret_digest(docs).filter("spans like '%random%'").collect()
    assert [(r.doc_id, r.spans) for r in spans] == [(-1, "random:4:44")]


def test_held_out_language_accuracy(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = language.identify_languages(docs).join(docs, "doc_id").filter("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(docs):
    """Text 10 has letters, but shares none of its n-grams with a language."""
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {5, 6, 7}
    assert {r.doc_id for r in language.with_known_language(docs).collect()} == set(found) - {5, 6, 7, 10}


def test_held_out_quality_accuracy(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.score_quality(docs, labels).join(labels, "doc_id").filter("held_out and quality is not null")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_factorised_score_equals_all_pairs():
    draw = np.random.default_rng(2)
    machine = quality.Machine(0.1, draw.normal(size=6), draw.normal(size=(6, 3)) / 4)
    x = draw.normal(size=6)
    raw = 0.1 + machine.weights @ x + sum(x[i] * x[j] * machine.vectors[i] @ machine.vectors[j] for j in range(6) for i in range(j))
    assert machine.score(np.arange(6), x) == pytest.approx(1 / (1 + np.exp(-raw)))


def test_languages_match_plain_out_of_place_distances(spark):
    def profile(texts: list[str]) -> list[int]:
        counts: dict = {}
        for text in texts:
            for word in "".join(c.lower()[0] if c.isalpha() else " " for c in text).split(" "):
                for gram in [f" {word} "[i : i + n] for n in (1, 2, 3) for i in range(len(word) + 3 - n)] if word else ():
                    if gram != " ":
                        code = sum(ord(c) << 21 * k for k, c in enumerate(reversed(gram)))
                        counts[code] = counts.get(code, 0) + 1
        return sorted(counts, key=lambda g: (-counts[g], g))[:size]

    size, draw = 60, random.Random(8)
    letters = {"x": "aaabcdeé", "y": "aabbcdfß", "z": "ΑΒγδ abc"}
    rows = [(i, "".join(draw.choices(letters[lang] + " 1", k=80)), lang) for i in range(30) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    profiles = {lang: profile([t for _, t, name in rows if name == lang]) for lang in letters}
    learned = language.learn_profiles(docs, size)
    assert {lang: codes.tolist() for lang, codes in learned.items()} == profiles

    predict = language.predictor(learned, size)
    for row in docs.select("text", predict("text").alias("found")).collect():
        own = profile([row.text])
        distance = {lang: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(own)) for lang, p in profiles.items()}
        best = min(sorted(distance), key=distance.get)
        assert row.found.lang_pred == best and row.found.score == pytest.approx(1 - distance[best] / (size * len(own)))


def test_quality_of_odd_rows(docs, spark):
    """Labels that are null or repeated, or belong to no document, do no harm."""
    marks = [(i, i % 2) for i in range(14)] + [(3, 1), (4, None), (None, 1), (99, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    found = quality.score_quality(docs, labels).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in made_up_documents())
    scores = {r.doc_id: r.score for r in found}
    assert scores[5] == scores[6] and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert len({r.score for r in found if r.doc_id == 0}) == 1 and not any(r.held_out for r in found if r.doc_id is None)


def test_random_strings_match_plain_likelihoods(spark):
    """Made-up keys and identifiers; every model span is found again in plain Python."""
    draw = random.Random(9)
    key = lambda n: "".join(draw.choices(secrets.ALPHABET, k=n))
    name = lambda: "_".join(draw.choices(["customer", "order", "total", "value", "index", "buffer", "reader"], k=4))
    texts = [f"é {name()} {'token=' + key(40) if i % 20 else key(26)} {name()}, {'-' * 30}" for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    pairs, strings = {True: {}, False: {}}, {True: set(), False: set()}
    patterns = [(re.compile(p), group, least) for p, group, least in secrets.PATTERNS.values()]
    for text in texts:
        values = [m[group] for p, group, _ in patterns for m in p.finditer(text)]
        strings[True] |= {v for v in values if re.fullmatch("[A-Za-z0-9+/_=-]{12,}", v)}
        strings[False] |= {s for s in re.findall(secrets.ORDINARY, text) if not any(v in s for v in values)}
    for label, found in strings.items():
        for string in found:
            for pair in zip(string, string[1:]):
                pairs[label][pair] = pairs[label].get(pair, 0) + 1
    chance = {label: secrets._transitions([[n.get((a, b), 0) for b in secrets.ALPHABET] for a in secrets.ALPHABET]) for label, n in pairs.items()}
    at = secrets.ALPHABET.index
    ratio = lambda s: sum(np.log(chance[True][at(a)][at(b)] / chance[False][at(a)][at(b)]) for a, b in zip(s, s[1:])) / (len(s) - 1)

    spans = {r.doc_id: r.spans.split(",") if r.spans else [] for r in secrets.secret_digest(docs).collect()}
    total = 0
    for i, text in enumerate(texts):
        base = [m.span() for p, group, least in patterns for m in p.finditer(text) if len(m[group]) >= least]
        expected = [
            f"random:{m.start()}:{m.end()}" for m in re.finditer(secrets.CANDIDATE, text)
            if not any(a < m.end() and b > m.start() for a, b in base) and len(set(m[0])) >= secrets.LEAST_CHARACTERS and ratio(m[0]) > secrets.THRESHOLD
        ]
        assert [s for s in spans[i] if s.startswith("random")] == expected
        total += len(expected)
    assert total
