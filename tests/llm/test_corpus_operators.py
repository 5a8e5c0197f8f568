"""Corpus operators against plain versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketsync.llm import language, line_quality, main_text, mixing, nearest_vectors, passages, piece_tokenizer, similar_texts, token_files, toxicity
from marketsync.llm.stored import StoredTables
from tests.conftest import plan_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))


def documents(spark, texts):
    """Documents with a column that clashes with internal names; ids follow the order."""
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string")


def test_line_quality_matches_plain_counts(spark):
    rng = random.Random(1)
    base = sentence(rng, 30)
    texts = [None, "", " \n\t", "a b", base, base + "\n" + base, "# x\n# x\n" + "la " * 40, sentence(rng, 3000) + " " + base + " z " + base]
    got = {r["doc_id"]: r for r in line_quality.line_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {p for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for p in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_common_lines_deplete_a_document(spark):
    rng = random.Random(2)
    notice = sentence(rng, 40)
    docs = documents(spark, [sentence(rng, 30) + "\n" + notice for _ in range(8)] + [notice + "\nown words here"])
    got = {r["doc_id"]: r for r in line_quality.line_quality(docs, most_texts=3).collect()}
    assert got[8]["n_common_lines"] == 1 and not got[8]["kept"] and got[0]["kept"]


def test_common_lines_do_not_depend_on_the_size_of_the_host(spark):
    rng = random.Random(9)
    notice = sentence(rng, 10)
    texts = [sentence(rng, 30) + ("\n" + notice if i < 25 else "") for i in range(300)]
    docs = documents(spark, texts).withColumn("source", F.lit(None).cast("string"))
    got = line_quality.line_quality(docs).where("n_common_lines = 1").select("doc_id").collect()
    assert {r["doc_id"] for r in got} == set(range(25))
    common = line_quality.common_lines(line_quality.text_measures(docs, "doc_id", "text", "source"), 20)
    left = {r["doc_id"]: r["text"] for r in line_quality.without_common_lines(docs, common).collect()}
    assert left == {i: text.split("\n")[0] for i, text in enumerate(texts)}


def test_similar_texts_and_repeated_passages(spark):
    rng = random.Random(3)
    base = sentence(rng, 300).split()
    near = base[:150] + ["changed"] + base[151:]
    passage = sentence(rng, 80)
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", "", sentence(rng, 200) + " " + passage, passage + " " + sentence(rng, 200), "one two", "one two"]
    docs = documents(spark, texts)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_texts.similar_texts(docs).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (6, 0), 7: (7, 0), 8: (8, 1), 9: (8, 1)}
    found = passages.repeated_passages(docs)
    spans = {(r["doc_id"], r["first_id"]): (r["start_word"], r["end_word"]) for r in found.collect()}
    assert spans == {(1, 0): (0, 300), (2, 0): (0, 300), (7, 6): (0, 80)}
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, found).collect()}
    assert 2 not in left and left[3] is None and left[6] == texts[6] and len(left[7].split()) == 200


def test_passages_whose_parts_stand_elsewhere_and_second_copies(spark):
    rng = random.Random(10)
    text = lambda *parts: " ".join([sentence(rng, 60), *(x for part in parts for x in (part, sentence(rng, 60)))])
    cases = []
    for _ in range(20):
        words = sentence(rng, 60).split()
        cases += [text(" ".join(words[:35])), text(" ".join(words[25:])), text(" ".join(words)), text(" ".join(words), " ".join(words))]
    found = passages.repeated_passages(documents(spark, cases)).collect()
    got = sorted((r["doc_id"], r["first_id"], r["start_word"], r["end_word"]) for r in found)
    assert got == [(k + 3, k + 2, a, a + 60) for k in range(0, 80, 4) for a in (60, 180)]


def test_edited_passages_are_found(spark):
    rng = random.Random(11)
    passage = [sentence(rng, 60).split() for _ in range(100)]
    edited = [[w if k not in places else "changed" for k, w in enumerate(p)] for p in passage for places in [rng.sample(range(3, 57), 6)]]
    texts = [" ".join([sentence(rng, 80), *p, sentence(rng, 80)]) for p in passage + edited]
    found = {(r["doc_id"], r["first_id"]) for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found <= {(k + 100, k) for k in range(100)} and len(found) >= 95


def test_shared_keys_are_found_with_one_shuffle(spark):
    keys = spark.createDataFrame([(3, 7), (1, 7), (2, 7), (4, 8), (5, 9), (4, 9)], "id long, key long")
    found = passages._with_first(keys)
    assert sorted((r["id"], r["key"], r["other"]) for r in found.collect()) == [(1, 7, 1), (2, 7, 1), (3, 7, 1), (4, 9, 4), (5, 9, 4)]
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text(passages._with_first(keys)), re.M)) == 1


def test_links_through_a_later_text_make_one_class(spark):
    base = sentence(random.Random(7), 300).split()
    changed = lambda places: " ".join("changed" if k in places else w for k, w in enumerate(base))
    docs = documents(spark, [changed(range(10, 60, 10)), changed(range(110, 160, 10)), " ".join(base)])
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_texts.similar_texts(docs).collect()}
    assert got == {0: (0, 1), 1: (0, 1), 2: (0, 2)}


def test_short_similar_texts_are_found(spark):
    rng = random.Random(8)
    starts = [sentence(rng, 12) for _ in range(600)]
    docs = documents(spark, [f"{start} {end}" for start in starts for end in ("one", "two")])
    got = similar_texts.similar_texts(docs).where("n_links = 1 and class_id = doc_id - doc_id % 2").count()
    assert got >= 0.99 * 1200


def test_large_buckets_compare_all_pairs(spark):
    rows = [(path, i, 1, b"x") for path, n in ((1, 30), (2, 5)) for i in range(n)]
    leaves = spark.createDataFrame(rows, "path long, id long, size int, values binary")
    buckets = similar_texts._split(leaves, StoredTables(spark), most=10).groupBy("path").agg(F.collect_list("id").alias("ids")).collect()
    met = {(a, b) for r in buckets for a in r["ids"] for b in r["ids"]}
    assert len(met) == 900 and max(len(r["ids"]) for r in buckets) < 20


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((400, 8)).astype(np.float32)
    points[7] = points[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 40 = 3 or vec_id >= 900"), block_size=150).collect()
    hits = 0
    for q in range(3, 400, 40):
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(400), distance))[:10]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r for r, _, _ in mine] == list(range(1, 11)) and all(abs(s - distance[v]) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(best.tolist()))
    assert hits >= 90 and len(got) == 100


def test_pieces_match_the_library_and_round_trip(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    parts = ["the ", "ing", "é", "日", "😀", "\n", "  ", " ", "▁", "\t", "<s>", "1", "x", "== ", " " * 15, "\x00", "unbelievable"]
    texts = [None, "", " ", " " * 33] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    got = {r["doc_id"]: r for r in piece_tokenizer.token_digests(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[i]["n_tokens"], got[i]["ids_sha256"], got[i]["decoded_sha256"]) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_token_files_are_cut_at_every_end(spark, scratch):
    folder = f"{scratch}/tokens"
    os.mkdir(folder)
    rng = random.Random(6)
    ids = [rng.choice([2, 5, 512, 9]) for _ in range(5001)] + [7]
    np.array(ids, "<u2").tofile(f"{folder}/a.bin")
    open(f"{folder}/empty.bin", "wb").close()
    got = sorted((r["document"], r["first_token"], r["n_tokens"]) for r in token_files.document_lengths(spark, folder, 2, block_bytes=64).collect())
    want, start = [], 0
    for at, i in enumerate([*ids, 2]):
        if i == 2:
            want.append((len(want), start, at - start))
            start = at + 1
    assert got == want


def test_language_and_toxicity_on_odd_texts(spark):
    model = language.LanguageModel({"aa": "banana bandana " * 20, "bb": "kiwi wiki kiki " * 20})
    docs = documents(spark, [None, "123 !", "Banana, BANDANA", "wiki kiwi", "wiki " * 5000])
    got = [r["lang_pred"] for r in language.with_language(docs, model).orderBy("doc_id").collect()]
    assert got == ["und", "und", "aa", "bb", "bb"]
    # Insults and their disguises are made up for the test.
    lexicon = toxicity.ToxicityModel({"idiot": 7.0}, ("idiot savant",))
    texts = [None, "", "you idiot", "you 1d10t", "you іdiоt", "an idiot savant", "no kidiot"]
    scored = toxicity.with_toxicity(documents(spark, texts), lexicon).orderBy("doc_id").collect()
    assert [r["predicted"] for r in scored] == [0, 0, 1, 1, 1, 0, 0] and scored[0]["id"] == "x"


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 50), None if i % 3 == 0 else f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.source_sizes(mixing.sized(docs, "doc_id", "text", "source"))
    targets = mixing.source_targets(sizes, {"s1": 3, "s2": 1, None: 2})
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6 and all(targets[s] <= 2 * sizes[s] + 1e-9 for s in sizes)
    drawn = mixing.drawn(mixing.sized(docs, "doc_id", "text", "source"), mixing.plan_mix(sizes, targets)).collect()
    taken = Counter()
    for r in drawn:
        words = sum(d["words"] for d in r["draws"])
        assert words <= 2 * r["size"]
        taken[r["source"]] += words
    assert len(drawn) == 600 and all(abs(taken[s] - targets[s]) <= 64 for s in sizes)
    quotas = np.array([50, 0, 7])
    dealt = mixing.split_quotas(quotas, 8, 1)
    assert (dealt.sum(axis=0) == quotas).all() and dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 1


def test_main_text_drops_frames_and_shared_lines(spark):
    page = lambda own: f"<html><body><div>Site &amp; name</div><p>{own}</p><div>All rights</div></body></html>"
    marked = "<nav>Menu</nav><article><h1>T&eacute;</h1><p>a  <b>b</b>\n c<br>d<script>x</script></p></article><div class='ad'>Buy</div>"
    rows = [(1, "http://h/a/1", page("one")), (2, "http://h/a/2", page("two")), (3, "http://g/", marked), (4, None, None), (5, "http://x/", "")]
    got = {r["page_id"]: r["text"] for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "one", 2: "two", 3: "Té\n\na b c d", 4: "", 5: ""}


@pytest.mark.parametrize("partitions", [1, 8, 211])
def test_frames_go_however_pages_are_dealt(spark, partitions):
    page = "<html><body><div>Site</div><p>own {0}</p><p>more {0}</p><div>All rights</div></body></html>".format
    rows = [(i, f"http://h{i % 7}/a/{i}", page(i)) for i in range(400)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        got = {r["page_id"]: r["text"] for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == {i: f"own {i}\n\nmore {i}" for i in range(400)}


def test_wrappers_and_inline_names_are_no_frames():
    text = lambda html: main_text.main_text(main_text.page_lines(html), [])
    article = "<article><p>Costs <span class='share-price'>12</span> today.</p><div class='ad'>Buy</div></article>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='sidebar'", "form action=x", "div class='content has-sidebar'"):
        assert text(f"<nav>Menu</nav><{wrapper}>Before{article}</{wrapper.split()[0]}><footer>End</footer>") == "Costs 12 today."
    assert text("<div class='content has-sidebar'><p>One</p></div><div class='sidebar'>Two</div>") == "One"
    assert text("<form><p>One</p></form>") == "One"
    assert text("<article>Main</article><div class=related><article>Other</article></div><aside><article>Third</article></aside>") == "Main"
    assert text("<p title=\"a > b\">5 < 6 and it's</p><p '>so</p>") == "5 < 6 and it's\n\nso"


def test_cut_off_pages_take_no_time():
    start = time.perf_counter()
    for cut in ("<a " + 'x="1" y=\'2\' ' * 1000, "<a " + 'x="' * 5000, "<p>" * 3000 + "<a b='", "<" * 20000, "<!--" * 5000):
        assert main_text.main_text(main_text.page_lines(f"<p>Text</p>{cut}"), []).startswith("Text")
    assert time.perf_counter() - start < 2


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(12)
    for _ in range(200):
        a, b = (rng.choices("abcde", k=rng.randint(0, 12)) for _ in range(2))
        length = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                length[i + 1][j + 1] = length[i][j] + 1 if x == y else max(length[i][j + 1], length[i + 1][j])
        shared, rest = [a[i] for i in sorted(main_text.shared_lines(a, b))], iter(b)
        assert len(shared) == length[-1][-1] and all(x in rest for x in shared)


@pytest.mark.parametrize("operator", [similar_texts.similar_texts, passages.repeated_passages, line_quality.line_quality, language.with_language, main_text.with_main_text])
def test_empty_tables(spark, operator):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, page_id long, url string, html string")
    extra = [language.LanguageModel({"aa": "text"})] if operator is language.with_language else []
    assert operator(docs, *extra).count() == 0
