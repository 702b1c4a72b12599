"""Fingerprints, vector codes and ranked search against plain versions over a few made-up rows."""

import collections
import math
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from masterkit.llm import fingerprints, language_model, ranked_search, repeated_paragraphs, secret_scan, training_order, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components_of(values, linked):
    """The least place that each value is joined to."""
    place = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if place[i] != place[j] and linked(values[i], values[j]):
                low, high = sorted((place[i], place[j]))
                place = [low if p == high else p for p in place]
    return place


def texts():
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(n)) for n in (5, 80, 300, 700)]
    near = base[3].split()
    near[20] = "changed"
    return [*base, " ".join(near), base[1].upper().replace(" ", "\n\t "), None, "", " \n", "one", "ONE two", "one  two", "é 中\xa0🙂 x y", "long " * 50_000, base[1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, f"clash {i}", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")


def test_fingerprints_and_components(docs):
    want = []
    for text in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = collections.Counter(xxhash.xxh64_intdigest(run.encode(), 42) for run in runs)
        want.append(sum(1 << bit for bit in range(64) if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(runs)))
    place = components_of(want, lambda a, b: (a ^ b).bit_count() <= 3)
    least = {p: min(i for i, q in enumerate(place) if q == p and i != 4) for p in place}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in fingerprints.fingerprint_classes(docs).collect()}
    assert got == {None if i == 4 else i: (want[i], least[place[i]]) for i in range(len(want))}
    assert place[3] == place[4] and place[6] == place[7] == place[8] and place[10] == place[11]
    assert fingerprints.fingerprint_classes(docs.where("false")).count() == 0


@pytest.mark.parametrize("longest", [2, 1024])
def test_long_index_lists_lose_no_link(spark, longest):
    rng = random.Random(8)
    values = {0, 2**64 - 1}
    for centre in (0, rng.getrandbits(64)):
        for bits in [1, 2, 3, 3, 4, 6, 9] * 12:
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values = sorted(values)
    numbers = [v - 2**64 if v >> 63 else v for v in values]
    links = fingerprints.fingerprint_links(spark, spark.createDataFrame([(v,) for v in numbers], "fingerprint long"), longest).collect()
    links = {(r.a, r.b) for r in links}
    assert all(((a ^ b) % 2**64).bit_count() <= 3 for a, b in links)
    assert components_of(numbers, lambda a, b: (a, b) in links or (b, a) in links) == components_of(values, lambda a, b: (a ^ b).bit_count() <= 3)


def test_dot_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(1)
    rows, entries = rng.integers(-(2**28), 2**28, (50, 12)), rng.integers(-(2**28), 2**28, (7, 12))
    plain = [[sum(int(a) * int(b) for a, b in zip(row, entry)) for entry in entries] for row in rows]
    assert vector_codes.exact_dots(rows, entries).tolist() == plain
    assert any(int(float(x)) != x for row in plain for x in row)


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)], i % 3 or None) for i in range(60)]
    vectors += [vectors[5], (None, vectors[6][1], 9), (70, [0.0] * 8, 1)]
    odd = [(71, None, 1), (72, [None] * 8, 1), (73, [math.nan] + [0.0] * 7, 1), (74, [math.inf] + [0.0] * 7, 1)]
    table = spark.createDataFrame([(*v, "clash") for v in vectors + odd], "vec_id long, embedding array<double>, label int, codes string").repartition(5)
    books = vector_codes.train_codebooks(table, parts=4, entries=5, rounds=3)
    whole = [[math.floor(4096 * x) for x in v[1]] for v in vectors]

    def nearest(part, entries):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in entries]
        return distances.index(min(distances)), min(distances)

    want = [[whole[i][2 * p : 2 * p + 2] for i in range(5)] for p in range(4)]
    for _ in range(3):
        for p in range(4):
            near = [(nearest(v[2 * p : 2 * p + 2], want[p])[0], v[2 * p : 2 * p + 2]) for v in whole]
            groups = [[part for code, part in near if code == k] for k in range(5)]
            want[p] = [[sum(x) // len(group) for x in zip(*group)] if group else old for group, old in zip(groups, want[p])]
    assert books.tolist() == want
    codes = [[nearest(v[2 * p : 2 * p + 2], want[p]) for p in range(4)] for v in whole]
    errors = [sum(e for _, e in code) for code in codes]
    of_label = collections.Counter()
    for v, error in zip(vectors, errors):
        of_label[v[2]] += error
    rows = vector_codes.with_group_error(vector_codes.encode_vectors(table, books), "label").collect()
    got = collections.Counter((r.row.vec_id, r.row.codes, bytes(r.codes), r.error, r.group_error) for r in rows)
    assert got == collections.Counter((v[0], "clash", bytes(c for c, _ in code), e, of_label[v[2]]) for v, code, e in zip(vectors, codes, errors))
    empty = table.where("false")
    assert vector_codes.encode_vectors(empty, vector_codes.train_codebooks(empty)).count() == 0


def test_search_equals_plain_scores(docs, spark, monkeypatch):
    # Made-up queries: whole terms only, repeats, a term in no document, none at all.
    queries = ["w1 w2 W3 w3, w44", "changed-one", "one", "é", "\xa0🙂 x", "lon absent", "long ... long", None, "", "w5 " * 40, "one"]
    items = spark.createDataFrame([(min(i, 9), q, i) for i, q in enumerate(queries)], "item_id long, text string, rank int")
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [collections.Counter(term.findall((t or "").translate(LOWER))) for t in texts()]
    n, total = sum(1 for d in held if d), sum(d.total() for d in held)
    want = set()
    for number, query in enumerate(queries):
        scores = []
        for i, d in enumerate(held):
            score = 0
            for t in term.findall((query or "").translate(LOWER)):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in other for other in held) + 1)))
                score += weight * (1000000000 * d[t] // (1000 * d[t] + 12 * (75 + 25 * d.total() * n // total)))
            if score:
                scores.append((-score, i == 4, i))
        want |= {(number, rank, None if i == 4 else i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:3], 1)}
    assert {number for number, *_ in want} == {0, 1, 2, 3, 4, 6, 9, 10}
    for size in (ranked_search.QUERY_BYTES, 50):
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", size)
        rows = ranked_search.ranked_documents(docs.repartition(3), items, top=3).collect()
        assert {(r["item"]["rank"], r["rank"], r["doc_id"], r["score"]) for r in rows} == want and len(rows) == len(want)
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == ranked_search.ranked_documents(docs, items.where("false")).count() == 0


@pytest.mark.parametrize("compared_at_once", [1, 20_000])
def test_repeated_runs_equal_a_plain_count(spark, compared_at_once):
    rng = random.Random(9)
    passages = [[f"w{rng.randrange(40)}" for _ in range(n)] for n in (6, 9, 15, 30)]
    rows = [(None, "a b " * 9)]
    for i in range(40):
        words = [w for _ in range(rng.randrange(5)) for w in (rng.choice(passages) if rng.random() < 0.6 else [f"é{rng.randrange(10**6)}"])]
        rows.append((i // 2, "\n ".join(words).upper() if i % 7 == 0 else " ".join(words)))
    runs, first = collections.defaultdict(list), {}
    for number, (doc, text) in enumerate(rows):
        words = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        for at in range(len(words) - 7):
            runs[tuple(w for w, _, _ in words[at : at + 8])].append((-1 if doc is None else doc, at, number, words[at][1], words[at + 7][2]))
    want = collections.Counter()
    for places in runs.values():
        if len(places) > 1:
            for doc, at, _, start, end in places:
                want.update((doc, p, (doc, at) != min(places)[:2]) for p in range(start, end))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(-1 if r.doc_id is None else r.doc_id, p, r.removed) for r in repeated_paragraphs.repeated_runs(table, 8, compared_at_once).collect() for p in range(r.start, r.end)}
    assert got == set(want) and len(got) > 300


def test_secrets_of_a_long_text_full_of_ids_take_seconds():
    # Made-up ids and a made-up key.
    class Shortener:
        """A vocabulary that shortens nothing."""

        def encode(self, text):
            return text

    rng = random.Random(1)
    line = [f"{rng.getrandbits(80):020x} /srv/data/Part{i % 90:02d}/q7Zk2+Xv9LmT4bRw8NcY1sDf6 " for i in range(120_000)]
    start = time.monotonic()
    spans = secret_scan.secret_spans("".join(line), Shortener(), 1.9)
    assert time.monotonic() - start < 30
    assert collections.Counter(kind for _, kind, _ in spans) == {2: len(line), 3: len(line)}


def test_candidates_touching_known_secrets_are_left_out():
    text = "token=abcdefghijkl0123456789abcdef0123 0123456789abcdef_q7Zk2+Xv9LmT4bRw q7Zk2+Xv9LmT4bRw8NcY1sDf6"
    known = [(m.start(), kind, m.end()) for kind, shape in enumerate((secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)) for m in shape.finditer(text)]
    found = [(m.start(), 3, m.end()) for m in secret_scan.CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in known)]
    assert len(found) == 1 and secret_scan.secret_spans(text, type("Shortener", (), {"encode": staticmethod(list)}), 1.9) == sorted(known + found)


def test_counts_beyond_32_bits_travel_whole():
    keys, counts = np.array([2, 5 << 40, 7 << 41], np.uint64), np.array([3, 2**32 + 1, 2**40], np.int64)
    for some in (counts, counts[:1].repeat(3)):
        got = language_model.unpacked(*language_model.packed(keys, some).values())
        assert got[0].tolist() == keys.tolist() and got[1].tolist() == some.tolist()


def test_repeated_rows_spread_over_the_shards(spark, tmp_path):
    docs = spark.range(3000).select(F.lit(1).alias("doc_id"), F.lit("one row many times").alias("text"))
    index = training_order.write_shards(docs, str(tmp_path), sequence_tokens=8, shards=4)
    sizes = [r["count"] for r in index.groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.3 * min(sizes)
