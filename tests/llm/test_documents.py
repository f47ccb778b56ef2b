"""Document operators against brute-force versions on small made-up rows, odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from shelfcast.llm import code_length, decontaminate, language, mixing, personal, repeats, secrets, simhash, toxicity, vectors
from shelfcast.llm.spans import joined
from shelfcast.llm.text import text_chunks

WORDS = "the a of harbour boat net sail rope tide moon quay crab gull salt foam wind".split()


def prose(seed: int, n: int) -> str:
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, repeated rows, a shared passage, nulls, empty and long ones."""
    passage = prose(99, 40)
    texts = [prose(1, 300), prose(1, 300), prose(1, 300) + " end", None, "", " \t\n", "One", "Été à  la Plage",
             prose(2, 30) + " " + passage + " " + prose(3, 30), passage.upper(), prose(4, 5) + passage, "x" * 5000, prose(5, 9000)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, source string, score int")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_simhash_links_all_prints_within_two_bits(spark, docs):
    def by_hand(text):
        words = lower(text).split()
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == {r["doc_id"]: by_hand(r["text"]) for r in docs.collect()}
    assert found[1]["component_id"] == found[0]["component_id"] == 0
    assert {found[i]["component_id"] for i in (3, 4, 5)} == {3}

    # Chains of prints one or two bits apart, more than fit one tile.
    chooser = random.Random(5)
    prints = [chooser.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << chooser.randrange(64)) ^ (1 << chooser.randrange(64)) for p in prints for _ in range(4)]
    prints += [p ^ (1 << chooser.randrange(20)) for p in prints[:60]]
    label = list(range(len(prints)))
    for _ in range(8):
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    got = simhash.link_fingerprints(rows, max_distance=2, tile_rows=7).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(label))


def test_benchmark_phrases(spark, docs):
    items = spark.createDataFrame([("p", prose(99, 40)), ("short", "One"), ("b", "quay"), ("none", None), ("blank", "!?")], "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in items.collect():
        words = pattern.findall(lower(r["text"]))
        for i in range(max(len(words) - 9, min(1, len(words)))):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(r["item_id"])
    for block in (2, 100):
        for r in decontaminate.benchmark_hits(docs, items, block_items=block, keep_text=True).collect():
            words = pattern.findall(lower(r["text"]))
            hits = [(i, i + n, w) for n in (1, 10) for i in range(len(words) - n + 1) if (w := tuple(words[i:i + n])) in windows]
            covered = {k for a, b, _ in hits for k in range(a, b)}
            assert (r["n_words"], r["n_hit"]) == (len(words), len(covered))
            assert r["item_ids"] == sorted({i for _, _, w in hits for i in windows[w]})
            assert {k for a, b in zip(r["span_starts"], r["span_ends"]) for k in range(a, b)} == covered


def without_repeats(rows, length):
    """By hand, for each (doc_id, text): bytes, removed bytes, removed runs and what is left."""
    seen, found = set(), {}
    for i, text in rows:
        data = text.encode()
        removed = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if data[k:k + length] in seen:
                removed[k:k + length] = b"\1" * length
            seen.add(data[k:k + length])
        found[i] = (len(data), sum(removed), len(re.findall(b"\1+", removed)), bytes(c for c, r in zip(data, removed) if not r))
    return found


def test_a_batch_is_let_go_before_the_next_is_read():
    held = []

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes())
            yield pa.record_batch({"text": pa.array(["x" * 1000] * 1000)})

    for rows, data, offsets in text_chunks(batches(), chunk_bytes=1 << 18):
        del rows, data, offsets
    assert max(held) - held[0] < 100_000


def test_repeated_bytes(docs):
    want = without_repeats(sorted({(r["doc_id"], r["text"] or "") for r in docs.collect()}), 100)
    got = repeats.repeated_bytes(docs).collect()
    assert len(got) == docs.count()
    assert all((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]] for r in got)


def test_repeated_bytes_needs_one_python_worker_a_task(docs):
    plan = repeats.repeated_bytes(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_repeated_bytes_at_the_edges_of_edited_copies(spark):
    chooser = random.Random(8)
    base = ["".join(chooser.choice("abcd") for _ in range(300)) for _ in range(4)]
    texts = []
    for i in range(60):  # copies with replaced letters, pieces of them, and periodic texts
        text = list(chooser.choice(base))
        for _ in range(chooser.randrange(12)):
            text[chooser.randrange(300)] = chooser.choice("abcdé")
        start = chooser.randrange(250)
        texts.append("".join(text)[start:start + chooser.randrange(300)] if i % 9 else "ab" * i)
    got = repeats.repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=20, gram=6, sizes=(4, 1)).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got}
    assert found == without_repeats(list(enumerate(texts)), 20)


def test_repeated_bytes_of_texts_that_share_an_id(spark):
    text = prose(21, 60)
    rows = [(1, text), (1, text + " more"), (1, text), (None, "short")]
    got = repeats.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 4
    by_size = {r["n_bytes"]: r["n_removed"] for r in got}
    size = len(text)
    assert sorted([by_size[size], by_size[size + 5]]) == [0, size] and by_size[5] == 0


def test_mix_meets_its_targets(spark, docs):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix_sources(sized).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 200
    again = mixing.mix_sources(sized.repartition(5)).select("doc_id", "taken").collect()
    assert sorted(again) == sorted((r["doc_id"], r["taken"]) for r in rows)


def test_secrets_and_personal_data(spark):
    # All credentials and personal data here are made up for the test.
    key, token = "AKIA" + "Q7" * 8, "q9Zx3LmP0vKt7RbW2sYc8NdF5hJg1QaE6uTi"
    texts = [(1, f"é password = \"hunter2hunter2\" and token=short {key}"), (2, f"plain {token} words"), (3, None), (4, "deadbeef" * 3),
             (5, "mail a.b@c.example.org or +1 (853) 555-3062; host 10.0.0.256 10.0.0.25; card 4111 1111 1111 1111"), (6, ""),
             *((i, "internationalisationally counterrevolutionaries thunderstruckenly") for i in range(7, 40))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r[0]: r[1] for r in secrets.find_secrets(docs).select("doc_id", joined(F.concat("known", "random"))).collect()}
    assert found[1] == f"assign:2:28,access:46:{46 + len(key)}"
    assert found[2] == f"random:6:{6 + len(token)}" and found[4] == "hex:0:24"
    assert all(found[i] == "" for i in (3, 6, 7, 39))
    masked = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert masked[2] == "plain [SECRET] words" and masked[3] is None and masked[7] == texts[6][1]
    found = {r[0]: r[1] for r in personal.find_personal_data(docs).select("doc_id", joined("known")).collect()}
    assert found[5] == "email:5:22,phone:26:43,ip:61:70,card:77:96"


def test_short_random_tokens_are_secrets(spark):
    # Keys of 12 to 19 characters, made up for the test, among ordinary words of the same lengths.
    chooser = random.Random(7)
    keys = ["".join(chooser.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789") for _ in range(n)) for n in range(12, 20)]
    words = ["construction", "international", "responsibility", "acknowledgement", "responsibilities", "misrepresentation", "telecommunications", "interdenominational"]
    rows = [*((i, f"use {k} here") for i, k in enumerate(keys)), *((100 + i, f"the {words[i % 8]} of it") for i in range(80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: r[1] for r in secrets.find_secrets(docs).select("doc_id", joined("random")).collect()}
    assert found == {i: f"random:4:{4 + len(keys[i])}" if i < 100 else "" for i, _ in rows}
    masked = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert masked == {i: "use [SECRET] here" if i < 100 else text for i, text in rows}


def test_contexts_introduce_unseen_identifiers(spark):
    # Made-up card numbers teach the context "card:", which then introduces a number of another format.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "6011000000000004", "30000000000004", "4012888888881881",
             "5105105105105100", "378282246310005", "4222222222222220", "5555555555554444", "371449635398431", "6011111111111117"]
    docs = spark.createDataFrame([*((i, f"pay with card: {c} today") for i, c in enumerate(cards)), (50, "card: ZX-993812"), (51, "order ZX-100000")],
                                 "doc_id long, text string")
    found = {r[0]: r[1] for r in personal.find_personal_data(docs).select("doc_id", joined("introduced")).collect()}
    assert found[50] == "introduced:6:15" and found[51] == ""


def test_every_known_format_teaches_its_context(spark):
    # Made-up phone numbers with blanks, addresses without a digit and cards in groups of four.
    cards = ["4111 1111 1111 1111", "5500 0055 5555 5559", "6011 0000 0000 0004", "4012 8888 8888 1881", "5105 1051 0510 5100", "5555 5555 5555 4444",
             "6011 1111 1111 1117", "4242 4242 4242 4242", "4000 0566 5566 5556", "5200 8282 8282 8210"]
    texts = [f"phone: +1 (743) 555-38{i} or mail: {chr(97 + i - 10)}nna@example.org or card: {c}" for i, c in enumerate(cards, 10)]
    docs = spark.createDataFrame([*enumerate(texts), (50, "phone: 743-555-3824"), (51, "mail: anna7.example"), (52, "card: ZX-993812"), (53, "box (12) ZX-100000")],
                                 "doc_id long, text string")
    found = {r[0]: r[1] for r in personal.find_personal_data(docs).select("doc_id", joined("introduced")).collect()}
    assert [found[i] for i in range(50, 54)] == ["introduced:7:19", "introduced:6:19", "introduced:6:15", ""]


def test_languages(spark):
    english, greek = "the harbour was quiet and the boats were home", "το λιμάνι ήταν ήσυχο και οι βάρκες ήταν εδώ"
    german = "der Hafen war ruhig und die Boote waren zu Hause"
    model = language.train(spark.createDataFrame([(english, "en"), (german, "de"), (greek, "el"), (None, "en"), ("?", None)], "text string, lang string"), switch_penalty=4.0)
    docs = spark.createDataFrame([(1, "the boats were quiet"), (2, "die Boote waren ruhig"), (3, "βάρκες"), (4, None), (5, "12 !"), (6, "")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.label_languages(docs.withColumn("score", F.lit("clash")), model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 7)] == ["en", "de", "el", "und", "und", "und"]
    mixed = language.label_languages(spark.createDataFrame([(english + " " + greek,)], "text string"), model).first()
    assert [s["lang"] for s in mixed["lang_spans"]] == ["en", "el"] and sum(s["words"] for s in mixed["lang_spans"]) == 18


def test_toxicity_tells_held_out_texts_apart(spark):
    # "blarg" and "zonk" stand for insults.
    rows = [(i, prose(i, 40) + (" blarg zonk" if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs.where("doc_id < 300"), labels)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs.union(spark.createDataFrame([(900, None)], docs.schema)), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400)) and scores[900] < 0.3


def test_vectors_link_exactly(spark):
    chooser = np.random.default_rng(3)
    base = chooser.normal(size=(30, 8))
    rows = [(base[i % 30] + chooser.normal(size=8) * 0.12).tolist() for i in range(300)] + [[1.0] * 8] * 3
    data = [(i, i % 2, v) for i, v in enumerate(rows)] + [(900, 0, None), (901, 0, [0.0] * 8), (902, 0, [float("nan")] * 8), (903, None, rows[0]), (904, 0, [2.0, 1.0])]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, label int, embedding array<float>"),
                                                                   cell_rows=40, block_rows=16).collect()}
    x = np.array(rows, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (np.arange(303)[:, None] % 2 == np.arange(303) % 2)
    assert [got[i]["n_links"] for i in range(303)] == (near.sum(1) - 1).tolist()
    label = np.arange(303)
    for _ in range(20):
        label = np.array([label[n].min() for n in near])
    assert [got[i]["component_id"] for i in range(303)] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 904))


def test_context_tree_gives_probabilities(spark, docs):
    texts = [r["text"] or "" for r in docs.collect()]
    scored = code_length.score_texts(docs, docs).collect()
    words = [w for t in texts for w in [*lower(t).encode().split(), b""]]
    n, v = len(words), len(set(words))
    by_id = {r["doc_id"]: r for r in scored}
    for r in docs.collect():
        tokens = [*lower(r["text"]).encode().split(), b""]
        assert by_id[r["doc_id"]]["n_tokens"] == by_id[r["doc_id"]]["n_known"] == len(tokens)
        assert by_id[r["doc_id"]]["base_score"] == pytest.approx(sum(np.log10((words.count(t) + 1) / (n + v + 1)) for t in set(tokens) for _ in range(tokens.count(t))), rel=1e-9)
    assert all(r["score"] < 0 for r in scored)
    # After contexts seen often, once and never, the chances of all 256 next bytes add up to one.
    counted = {int.from_bytes(b"the t", "big") << 8 | ord("i"): 50, int.from_bytes(b"the t", "big") << 8 | ord("o"): 3, int.from_bytes(b"a net", "big") << 8 | 32: 1}
    contexts = [int.from_bytes(c, "big") for c in (b"the t", b"a net", b"e net", b"zzzzz")]
    keys = {c << 8 | x: 0 for c in contexts for x in range(256)} | counted
    chances = {r["key"]: 10 ** r["value"] for r in code_length.byte_scores(spark.createDataFrame([*keys.items()], "key long, n long")).collect()}
    assert all(sum(chances[c << 8 | x] for x in range(256)) == pytest.approx(1) for c in contexts)


def test_every_counted_context_has_its_weight(spark):
    # A made-up name that is rare among much other text, and texts that training does not have.
    training = [prose(i, 400) for i in range(12)] + ["captain Xyloquint spoke"] * 3
    texts = ["captain Xyloquint spoke", prose(3, 20), "a Xylophone", ""]
    seen = {}
    for text in training:
        data = bytes(5) + lower(text).encode() + b"\0"
        for i in range(5, len(data)):
            for depth in range(6):
                for place in range(8):
                    node = data[i - depth:i], place, data[i] >> (8 - place)
                    seen.setdefault(node, [0, 0])[data[i] >> (7 - place) & 1] += 1
    own = {node: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for node, (a, b) in seen.items()}
    weighted, below = {}, {}
    for node in sorted(seen, key=lambda x: -len(x[0])):
        weighted[node] = own[node] if len(node[0]) == 5 else np.logaddexp(own[node], below[node]) - math.log(2)
        if node[0]:
            parent = node[0][1:], *node[1:]
            below[parent] = below.get(parent, 0) + weighted[node]

    def chance(data, i, place):
        """Of a 1, mixed from the longest context seen to the shortest."""
        nodes = [x for depth in range(6) if (x := (data[i - depth:i], place, data[i] >> (8 - place))) in seen]
        mixed = None
        for node in reversed(nodes):
            estimate, stop = (seen[node][1] + 0.5) / (sum(seen[node]) + 1), math.exp(own[node] - math.log(2) - weighted[node])
            mixed = estimate if mixed is None else stop * estimate + (1 - stop) * mixed
        return 0.5 if mixed is None else mixed

    def by_hand(text):
        data = bytes(5) + lower(text).encode() + b"\0"
        ones = [(chance(data, i, place), data[i] >> (7 - place) & 1) for i in range(5, len(data)) for place in range(8)]
        return sum(math.log10(p if bit else 1 - p) for p, bit in ones)

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    learned = spark.createDataFrame([(t,) for t in training], "text string")
    for most in (1, 1 << 22):
        got = {r["doc_id"]: r["score"] for r in code_length.score_texts(docs, learned, most_grams=most).collect()}
        assert [got[i] for i in range(len(texts))] == pytest.approx([by_hand(t) for t in texts], rel=1e-5)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    results = [simhash.near_duplicates(none), repeats.repeated_bytes(none), code_length.score_texts(none, none), secrets.find_secrets(none),
               personal.find_personal_data(none), mixing.mix_sources(none.withColumn("size", F.lit(1))),
               decontaminate.benchmark_hits(none, none.select(F.col("doc_id").alias("item_id"), "text")),
               language.label_languages(none, language.train(none.select("text", F.col("source").alias("lang")))),
               toxicity.score_toxicity(none, toxicity.train(none, labels)),
               vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_mix_does_not_depend_on_the_layout_of_files(spark, docs, tmp_path):
    def taken(rows, name):
        rows.write.parquet(f"{tmp_path}/{name}")
        mixed = corpus_pipeline.mix(spark, spark.read.parquet(f"{tmp_path}/{name}"), "")
        return sorted((r["doc_id"], r["taken"]) for r in mixed.collect())

    first = taken(docs.repartition(2), "two")
    assert first and first == taken(docs.repartition(7, "text"), "seven")
