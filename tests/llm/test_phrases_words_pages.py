"""Collocations, spelling variants and page texts against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm import pages, phrases, spelling

SMALL = {i: i + 32 for i in range(65, 91)}
TOKENS = "sea Sea salt wind, wind. tide crab boat\tsail sail; net é È \n quay".split(" ")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in three languages, one of them null, with repeated rows, nulls, empty texts and a long one."""
    chooser = random.Random(4)
    text = lambda n: " ".join(chooser.choice(TOKENS) for _ in range(n))
    rows = [(i, text(60), ("en", "fr", None)[i % 3]) for i in range(60)] + [(190, None, "en"), (191, "", "en"), (192, " .,\n", "xx"), (193, text(6000), "en")]
    return spark.createDataFrame([*rows, rows[0], rows[0]], "doc_id long, text string, lang string").withColumnRenamed("doc_id", "phrase")


def collocations_by_hand(rows, least, longest, most):
    counts, totals = Counter(), Counter()
    for r in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (r["text"] or "").translate(SMALL)):
            words = re.findall("[^ \t]+", piece)
            totals[r["lang"] or "und"] += len(words)
            counts.update((r["lang"] or "und", *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {k[0]: {} for k in counts}
    for (lang, *words), n in counts.items():
        if len(words) > 1 and n >= least:
            frequent[lang][tuple(words)] = n
    for lang, found in frequent.items():
        inner = {w[i:j] for w, n in found.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1) if j - i < len(w) and n >= found[w[i:j]]}
        ranked = []
        for w, a in found.items():
            if w not in inner:
                parts = [(counts[lang, *w[:k]], counts[lang, *w[k:]]) for k in range(1, len(w))]
                score, k = min((1000 * a * totals[lang] // (left * right), k) for k, (left, right) in enumerate(parts))
                ranked.append((-score, -a, " ".join(w).encode(), *parts[k]))
        yield from ((lang, i + 1, w.decode(), -a, left, right, totals[lang], -score) for i, (score, a, w, left, right) in enumerate(sorted(ranked)[:most]))


@pytest.mark.parametrize("shard_words", [200, 1 << 22])
def test_collocations(docs, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "MOST_SHARD_WORDS", shard_words)
    got = [tuple(r) for r in phrases.collocations(docs, least=12, longest=4, most=25).collect()]
    want = [*collocations_by_hand(docs.collect(), 12, 4, 25)]
    assert len(want) > 40 and sorted(got) == sorted(want)


def test_phrases_below_their_share_in_every_shard_but_one_are_found(spark):
    # "rare pair" gathers in one part of the texts; "even pair" is spread thinly.
    texts = ["rare pair " * 20] + ["even pair, " + " ".join(f"w{i}x{j}" for j in range(50)) for i in range(20)]
    frame = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(7)
    assert {r["phrase"]: r["a"] for r in phrases.collocations(frame, least=20, longest=2).collect()} == {"rare pair": 20, "even pair": 20}


def test_large_counts_score_exactly(spark):
    row = "cast(1000 * (cast(a as decimal(17,0)) * cast(n as decimal(17,0))) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0))) AS score"
    a, n, left, right = 98_765_432_109_876, 9_876_543_210_987_654, 98_765_432_109_999, 123_456_789_012_345
    got = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").selectExpr(row).first()["score"]
    assert got == 1000 * a * n // (left * right)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    chooser = random.Random(8)
    base = ["harbour", "lighthouse", "aaaaaaaa", "élévation", "seagulls", "tidewater"]
    words = []
    for word in base:
        words += [word] * 400
        for _ in range(12):
            other = word
            for _ in range(chooser.choice((1, 1, 2))):
                i = chooser.randrange(len(other))
                other = other[:i] + chooser.choice(["", "q", "é", other[i] * 2]) + other[i + 1:]
            words += [other] * chooser.choice((1, 2, 3, 30))
    words += ["harbourz"] * 30 + ["harbourzz"] * 2
    chooser.shuffle(words)
    rows = [(" ".join(words[i:i + 50]),) for i in range(0, len(words), 50)] + [(None,), ("",), ("12 short HARBOUR-Harbour",)]
    count = Counter(w for (t,) in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(SMALL)))
    count = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    near, form = defaultdict(list), {}
    for w in count:
        near[w] = sorted((v for v in count if one_edit(v, w)), key=lambda v: (-count[v], v))
        if near[w] and count[near[w][0]] >= 10 * count[w]:
            form[w] = near[w][0]

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling.group_spellings(spark.createDataFrame(rows, "text string")).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == {(w, n, len(near[w]), form.get(w), count.get(form.get(w)), root(w)) for w, n in count.items()}
    assert any(root(w) != form[w] for w in form)


def test_near_pairs_of_words_of_any_length(spark):
    chooser = random.Random(2)
    words = sorted({"".join(chooser.choice("abé") for _ in range(chooser.randrange(1, 7))) for _ in range(150)})
    got = [tuple(r) for r in spelling.near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit(a, b))


ARTICLE = "<h1>Tides &amp; moons</h1><p>The <a href='/sea'>sea</a>  rises\n twice<br>a day.<p>It falls, <b>too.</p>"
TEXT = "Tides & moons\n\nThe sea rises twice a day.\n\nIt falls, too."


@pytest.mark.parametrize("html", [
    f"<body><nav><p>Home</p></nav><article>{ARTICLE}</article><footer>&copy; us</footer>",
    f"<div id=top-menu>Menu</div><div class='post'>{ARTICLE}<div class='share'>Share</div><section id='comments'><p>So true!</p></section></div>",
    f"<header><h1>The Daily Tide</h1></header><main>{ARTICLE}<aside>Read more</aside><form>Mail <button>Go</button></form></main>",
    f"<article class='category-notice'><header>{ARTICLE[:21]}</h1><span>by an author</span></header>{ARTICLE[26:]}</article><script>var t = '</p><p>no';</script>",
    f"<!-- <p>old</p> --><div class='cookie-notice'>We use cookies</div><div role=main>{ARTICLE}</div><style>p {{}}</style>",
])
def test_page_without_its_surroundings(html):
    page = pages.parse(html)
    assert page.text_at(page.places[page.best()[0]]) == TEXT


def test_hosts_agree_on_the_place_of_the_text(spark):
    # The offer is longer than the last page's article; only the host's other pages tell which is which.
    offer = "<div class='box'><p>" + "Order your tide table now. " * 5 + "</p></div>"
    page = lambda text: f"<html><body class='p1'><div class='text t2'><p>{text}</p></div>{offer}</body></html>"
    rows = [(i, "https://Tides.example/a", page("Ebb and flow. " * 200), "x") for i in range(9)]
    rows += [(9, "http://user@tides.example:80/b?c", page("Short."), "x"), (10, None, "<p>No host</p>", "x"), (11, "https://tides.example/", None, "x"), (12, "https://tides.example/", "", "x"),
             (13, "https://other.example", "<article></article><div class='ad'>Buy</div>", "x"), (13, "https://other.example", "<article></article><div class='ad'>Buy</div>", "x")]
    frame = spark.createDataFrame(rows, "host long, url string, html string, text string")
    got = sorted((r["host"], r["text"]) for r in pages.main_text(frame).collect())
    assert [t for i, t in got if i >= 9] == ["Short.", "No host", "", "", "", ""] and len(got) == 15
    assert got[0][1] == ("Ebb and flow. " * 200).strip()


@pytest.mark.parametrize("html", ["<a b=\"" * 20000, "<div>" * 20000 + "</p>" * 20000, "<b>" * 20000 + "<p>" * 9000, "<a " * 30000, "<!--" * 30000, "<a x=" + "= " * 50000])
def test_broken_pages_take_no_long_time(html):
    pages.parse(html).best()


def test_empty_tables(spark, docs):
    none = docs.where("1 = 0")
    empty_pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert [x.count() for x in (phrases.collocations(none), spelling.group_spellings(none), pages.main_text(empty_pages))] == [0, 0, 0]
