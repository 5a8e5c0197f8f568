"""Ranked search, token alignment and URL decisions against plain versions on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from marketsync.llm import ranked_search, token_alignment, url_decisions

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(w.translate(LOWER) for w in TERM.findall(text or ""))


def plain_ranking(docs, items, k=20):
    held = {i: terms(t) for i, t in docs if terms(t)}
    documents, length = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(w for c in held.values() for w in c)
    found = set()
    for item, text in items:
        scores = []
        for i, own in held.items():
            m = 75 + 25 * sum(own.values()) * documents // length
            weigh = lambda w: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1)))
            score = sum(n * weigh(w) * (10**9 * own[w] // (1000 * own[w] + 12 * m)) for w, n in terms(text).items() if w in own)
            scores += [(-score, i)] if score else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_ranked_search_equals_a_plain_ranking(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, weights=range(1, 301), k=n)).replace("a", "A", 3)
    docs = [(i, text(rng.randint(1, 60))) for i in range(400)] + [(400, None), (401, ""), (402, "?! .."), (403, "ab " * 5000 + text(2000))]
    docs += [(k, docs[7][1]) for k in range(500, 540)]  # more ties than ranks
    items = [(0, text(20)), (1, docs[7][1]), (2, None), (3, "unheardof"), (4, "ab,AB;ab"), (5, text(400))]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"id": F.lit("x"), "query": F.lit(0), "score": F.lit(1)})
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in ranked_search.ranked_search(table, asked).collect()} == plain_ranking(docs, items)


def test_ranked_search_in_turns_and_without_rows(spark, monkeypatch):
    docs, items = [(1, "red fox"), (2, "red red hen"), (3, "cow")], [(k, t) for k, t in enumerate(["red", "fox hen", "cow red", "hen"])]
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 1)
    monkeypatch.setattr(ranked_search, "BROADCAST_ROWS", 0)
    assert {tuple(r) for r in ranked_search.ranked_search(table, asked).collect()} == plain_ranking(docs, items)
    none = ranked_search.ranked_search(table.limit(0), asked)
    assert none.columns == ["item_id", "rank", "doc_id", "score"] and none.count() == 0
    assert ranked_search.ranked_search(table, asked.limit(0)).count() == 0


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(rows, files):
    """Walks the tokens of both libraries one by one."""
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    pieces = [token_alignment.ByteTokens(open(files[0], encoding="utf-8").read()).pieces, token_alignment.PieceTokens(open(files[1], "rb").read()).pieces]
    holding, aligned = Counter(), {}
    for doc_id, text in rows:
        ids = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if any(b"".join(p[i] for i in own) != f" {text}".encode() for p, own in zip(pieces, ids)):
            ids = [[], []]
        spans = []
        for p, own in zip(pieces, ids):
            ends = [0]
            for i in own:
                ends.append(ends[-1] + len(p[i]))
            spans.append(list(zip(own, ends, ends[1:])))
        links = [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in own if low < e <= high) for own in spans) for low, high in zip([0, *cuts], cuts)]
        holding.update(set(links))
        aligned[doc_id] = (len(ids[0]), len(ids[1]), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if cuts else "")
    most = defaultdict(int)
    for (a, _), n in holding.items():
        most[a] = max(most[a], n)
    return {(i, a, b, g, len(links), sum(holding[p] == most[p[0]] for p in links), sum(holding[p] for p in links), h) for i, (a, b, g, links, h) in aligned.items()}


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_token_alignment_equals_a_plain_walk(spark, files, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    texts = [None, "", " ", "a", "Hello  world, it's fine.\n\n\tyes", "ünï çödé 日本語 🙂🙂", "<|endoftext|> <s>", "▁changed", "the same text again", "the same text again", "x" * 3000, " two  blanks "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"pair": F.lit(0), "copies": F.lit("x"), "digest": F.lit("x")})
    got = {tuple(r) for r in token_alignment.aligned_tokens(table, *files).collect()}
    assert got == plain_alignment(list(enumerate(texts)), files)
    assert token_alignment.aligned_tokens(table.limit(0), *files).count() == 0


def test_byte_tokens_of_very_long_runs_of_blanks(files):
    encoder = token_alignment.ByteTokens(open(files[0], encoding="utf-8").read())
    text = (" " * 49_000 + "x") * 4 + " " * 1_000_000 + "x"
    assert b"".join(encoder.pieces[i] for i in encoder.encode(text)) == text.encode()


RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("com", "/de/", "block"), ("com", "/de/ok", "allow"), ("com", "/de/ok", "block")]


def judge(spark, pages, **kwargs):
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({"a": F.lit(1), "host": F.lit("x"), "verdict": F.lit("x"), "component": F.lit(0)})
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return {r["page_id"]: tuple(r)[1:] for r in url_decisions.judged_urls(table, rules, **kwargs).collect()}


def test_the_longest_rule_of_a_host_decides(spark):
    urls = [None, "no address", "http://www.EXAMPLE.org/es/1?q#f", "https://notexample.org/es/1", "x://a.com/de/1", "x://com/de/okay", "x://a.com?/de/", "x://a.net/de/", "x://com.net/de/", "x://a.com/fr/", "x://a.com/fr/"]
    got = judge(spark, [(i, u, None) for i, u in enumerate(urls)])
    assert got == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("www.example.org", "/es/1", "example.org/es/", "block"),
        3: ("notexample.org", "/es/1", "org/", "allow"),
        4: ("a.com", "/de/1", "com/de/", "block"),
        5: ("com", "/de/okay", "com/de/ok", "allow"),
        6: ("a.com", "", None, "allow"),
        7: ("a.net", "/de/", None, "allow"),
        8: ("com.net", "/de/", None, "allow"),
        9: ("a.com", "/fr/", None, "allow"),
        10: ("a.com", "/fr/", None, "allow"),
    }


def test_decisions_reach_all_aliases(spark):
    canonical = '<link href="{}" rel=canonical>'.format
    pages = [
        (0, "http://a.net/1", canonical("https://a.net/2#x")),
        (1, "https://a.net/2", "<META http-equiv='Refresh' content='0; URL=//b.com/de/3?a=1&amp;b=2'>"),
        (2, "https://c.net/x/y", canonical("../1")),
        (3, "https://c.net/1", None),
        (4, "https://d.net/", canonical("http://b.com/de/9") + canonical("http://kept.org/")),
        (5, "https://b.com/de/9", ""),
        (6, "https://e.net/", f"<!-- {canonical('http://b.com/de/9')} --><script>'{canonical('http://b.com/de/9')}'</script>"),
        (7, "https://f.net/", '<link rel="stylesheet" href="http://b.com/de/9"><link rel="canonical" href="mailto:x@b.com">'),
        (8, "http://a.net/1", None),
    ]
    got = {i: row[3] for i, row in judge(spark, pages).items()}
    assert got == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "block"}
    logged = spark.createDataFrame([("http://c.net/1", "http://b.com/de/7"), (None, "http://a.net/"), ("http://f.net/", "http://f.net/")], "source string, target string")
    got = {i: row[3] for i, row in judge(spark, pages, redirects=logged).items()}
    assert [got[2], got[3], got[7]] == ["block", "block", "allow"]


def test_links_resolve_like_in_a_browser(spark):
    links = ["/x", "y", "?q=1", "#top", "./z/", "../../up", "a/../b", "..", "HTTP://O.net/P", "//o.net", "", " /t ", "javascript:void(0)"]
    pages = spark.createDataFrame([(f"http://h.net/d/e?k#{i}", f'<link rel="canonical" href="{link}">') for i, link in enumerate(links)], "url string, html string")
    got = {r["b"] for r in url_decisions.page_links(pages).collect()}
    assert got == {"h.net/x", "h.net/d/y", "h.net/d/e?q=1", "h.net/d/z/", "h.net/up", "h.net/d/b", "h.net/", "o.net/P", "o.net", "h.net/t"}


def test_url_decisions_without_pages_and_without_python(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_decisions.judged_urls(pages, rules)
    assert found.count() == 0 and "Python" not in found._jdf.queryExecution().toString()
    assert url_decisions.judged_urls(pages, rules.limit(0)).count() == 0
