"""Language and toxicity models: exact phrase counts, odd training texts, long texts, clashing columns."""

import random
import time

from pyspark.sql import functions as F

from marketsync.llm import language, line_quality, mixing, toxicity


def made_up_text(rng, letters, n):
    """Words over the given letters, some letters and words more frequent than others."""
    words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(max(3, n // 20))]
    return " ".join(rng.choices(words, range(1, len(words) + 1), k=n // 5))


def test_phrases_match_a_plain_longest_match_search():
    rng = random.Random(21)
    texts = {"aa": made_up_text(rng, "abcde", 200), "bb": made_up_text(rng, "cdefgé", 200), "cc": "ж日"}
    model = language.LanguageModel(texts, most_symbols=6)
    known = [bytes(model.to_symbols(texts[lang])[0]) for lang in model.languages]
    probes = ["", "1", *(made_up_text(rng, "abcdefgéж日x", 60) for _ in range(40))]
    found, lacking, letters = model.phrases(probes)
    for i, probe in enumerate(probes):
        symbols = bytes(model.to_symbols(probe)[0])
        for k, text in enumerate(known):
            at = phrases = missing = 0
            while at < len(symbols):
                end = at + 1
                missing += symbols[at:end] not in text
                while end < len(symbols) and symbols[at : end + 1] in text:
                    end += 1
                at, phrases = end, phrases + 1
            assert (found[i, k], lacking[i, k]) == (phrases, missing)
        assert (letters[i] > 0) == any(map(str.isalpha, probe))


def test_tiny_training_texts_take_no_foreign_documents():
    rng = random.Random(22)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)] for lang, letters in {"aa": "aeioukrst", "bb": "aeiounmlp"}.items()}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    for tiny in ("123 456", "ok", "a", "", "me too"):
        model = language.LanguageModel({"aa": text("aa", 3000), "bb": text("bb", 3000), "tiny": tiny})
        probes = [text(lang, 40) for lang in ("aa", "bb") for _ in range(50)]
        assert model.predict(probes)[0] == ["aa"] * 50 + ["bb"] * 50


def test_scripts_of_many_letters_are_told_apart():
    rng = random.Random(23)
    scripts = {"aa": [chr(c) for c in range(0x4E00, 0x4E00 + 3000, 2)], "bb": [chr(c) for c in range(0x4E01, 0x4E01 + 3000, 2)]}
    text = lambda lang, n: "".join(rng.choices(scripts[lang], range(1500, 0, -1), k=n))
    model = language.LanguageModel({lang: text(lang, 20_000) for lang in scripts})
    got = model.predict([text(lang, 100) for lang in scripts for _ in range(50)])[0]
    assert got == ["aa"] * 50 + ["bb"] * 50


def test_language_model_learns_from_labelled_rows_only(spark):
    rng = random.Random(24)
    rows = [(i, made_up_text(rng, "abcde" if i % 2 else "fghij", 2000), "aa" if i % 2 else "bb") for i in range(40)]
    rows += [(50, "fghij", None), (51, None, "cc"), (52, "12", "dd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs, "doc_id", "text", "lang", texts_per_language=10)
    assert model.languages == ["aa", "bb"]
    got = {r["doc_id"]: r["lang_pred"] for r in language.with_language(docs, model).collect()}
    assert got == {i: lang for i, _, lang in rows[:40]} | {50: "bb", 51: "und", 52: "und"}
    nothing = language.train_language_model(docs.where("lang is null"), "doc_id", "text", "lang")
    assert {(r["lang_pred"], r["score"]) for r in language.with_language(docs, nothing).collect()} == {("und", 0.0)}


def test_exceptions_cost_linear_time_and_match_a_plain_search():
    # The insults and phrases are made up for the test.
    model = toxicity.ToxicityModel({"zound": 5.0, "zoundwit": 7.0, "grub": 4.0}, ("zoundwit major", "old grub"))
    scorer = toxicity.ToxicityScorer(model)
    rng = random.Random(25)
    for _ in range(200):
        words = rng.choices(["zound", "zoundwit", "major", "old", "grub", "fine"], k=rng.randint(0, 15))
        weights = [{"zound": 5.0, "zoundwit": 7.0, "grub": 4.0}.get(w, 0.0) for w in words]
        for k, pair in enumerate(zip(words, words[1:])):
            if pair in {("zoundwit", "major"), ("old", "grub")}:
                weights[k] = weights[k + 1] = 0.0
        line = " ".join(words)
        assert abs(scorer.density(line) - sum(weights) / (1 + (len(line) + 1) / 1000) ** 0.5) < 1e-9
    start = time.perf_counter()
    assert scorer.density("zoundwit major " * 100_000) == 0.0
    assert time.perf_counter() - start < 3


def test_toxicity_model_is_learned_from_labels(spark):
    rng = random.Random(26)
    texts = [made_up_text(rng, "abcdefgh", 200) + (" you zoundwit" if i % 3 == 0 else "") for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)] + [(80, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    got = {r["doc_id"]: r["predicted"] for r in toxicity.with_toxicity(docs, model).collect()}
    assert got == {i: int(i % 3 == 0) for i in range(120)}
    assert toxicity.with_toxicity(docs.where("false"), model).count() == 0


def test_columns_named_like_results_are_replaced_or_kept(spark):
    names = ["score", "predicted", "shard", "_common", "_host", "_id", "size"]
    docs = spark.createDataFrame([(i, f"own {i}\nshared line", "s") for i in range(6)], "doc_id long, text string, source string")
    docs = docs.withColumns({name: F.lit("x") for name in names})
    scored = toxicity.with_toxicity(docs, toxicity.ToxicityModel({}))
    assert scored.columns[-2:] == ["score", "predicted"] and len(set(scored.columns)) == len(scored.columns) and scored.count() == 6
    mix = mixing.mixed(docs, lambda sources: [1] * len(sources), least_repeats=1.0)
    assert mix.columns.count("shard") == 1 and {r["_id"] for r in mix.collect()} == {"x"}
    common = line_quality.common_lines(line_quality.text_measures(docs, "doc_id", "text", "source"), 3)
    left = line_quality.without_common_lines(docs, common)
    assert left.columns == docs.columns and {(r["text"], r["_common"]) for r in left.collect()} == {(f"own {i}", "x") for i in range(6)}
