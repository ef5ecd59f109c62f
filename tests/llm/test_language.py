"""Cross-parsing: the automaton against a search of substrings, and held-out accuracy."""

import math
import random

from pyspark.sql import functions as F

from matchday.llm import language


def phrases(known, text):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in known:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_equal_search_of_substrings():
    pick = random.Random(6)
    word = lambda n: "".join(pick.choice("abcd") for _ in range(n))
    for _ in range(60):
        known = word(40)
        automaton = language.SuffixAutomaton(known)
        for _ in range(20):
            text = word(12) + pick.choice(["", "x", "xx"]) + word(5)
            assert automaton.phrases(text) == phrases(known, text), (known, text)


def test_held_out_documents_are_told_apart(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    found = language.document_languages(spark, medium).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.count() == documents.count()
    share = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert share.first()[0] > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_odd_rows(spark):
    rows = [(1, "the home side won", "en", 1), (2, "die mannschaft gewann", "de", 1), (3, None, "de", 1), (4, "12 !?", None, 1),
            (5, "THE SIDE", None, 1), (6, "qqqq zzzz " * 9, "en", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.learn_languages(frame.where("score = 1"))
    assert {r.doc_id: r.lang_pred for r in language.predict_languages(frame, model).collect() if r.doc_id < 6} == {
        1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}
    assert [r.doc_id for r in language.keep_known_languages(frame, model, most_bits=5).collect()] == [1, 2, 5]
    empty = frame.where("1 = 0")
    assert language.learn_languages(empty) == () and language.predict_languages(empty, ()).count() == 0
    assert {r.lang_pred for r in language.predict_languages(frame, ()).collect()} == {"und"}


def test_copies_do_not_hide_a_language(spark):
    hot = [f"die mannschaft gewann {i}" for i in range(20)]
    rows = [(t, "de") for t in hot for _ in range(3000)] + [("the home side won", "en")]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    learned = dict(model)
    assert sorted(learned) == ["de", "en"]
    assert sorted(learned["en"].split()) == ["home", "side", "the", "won"]
    # Each of the twenty texts teaches once, however many copies it has.
    assert learned["de"].count("mannschaft") == 20


def test_prediction_equals_fewest_normalised_phrases():
    """Against a plain parse of the whole text, across the borders of words."""
    pick = random.Random(8)
    running = lambda letters, n: " ".join("".join(pick.choice(letters) for _ in range(pick.randrange(1, 6))) for _ in range(n))
    model = (("a", f" {running('abcde', 60)} "), ("b", f" {running('cdefg', 90)} "))
    parser = language.Parser(model)
    for _ in range(60):
        text = running(pick.choice(["abcde", "cdefg", "abcdefgh"]), pick.randrange(1, 15))
        bits = {name: phrases(known, f" {text} ") * math.log2(len(known) + 1) for name, known in model}
        assert parser.predict(text)[0] == min(bits, key=lambda name: (bits[name], name))
        for most in (2.0, 4.0, 6.0):
            assert parser.knows(text, most) == (parser.predict(text)[2] <= most)


def test_a_known_text_is_parsed_no_further():
    parser = language.Parser((("a", " the home side won "), ("b", " die mannschaft gewann ")))
    parser.automata[1].phrases = None
    assert parser.knows("the home side won", 12.0) and not parser.knows("12 !?", 12.0)


def test_all_documents_stay_without_labels(spark):
    frame = spark.createDataFrame([(1, "the home side won", None), (2, None, None)], "doc_id long, text string, lang string")
    assert language.keep_known_languages(frame, language.learn_languages(frame)).count() == 2
