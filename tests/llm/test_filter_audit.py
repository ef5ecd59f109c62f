"""The filter audit against filters applied one by one in every order."""

import random
import re
from itertools import permutations

from matchday.llm import filter_audit


def brute_force(rows, labels):
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(d < doc_id and (t or "") == text for d, t, _ in rows),
        }

    judged = [(doc_id, lang or "", fails(doc_id, text or "")) for doc_id, text, lang in rows]
    found, every = {}, ["".join(p) for p in permutations("ABCDE")]
    for part in {lang for _, lang, _ in judged}:
        total = dict.fromkeys("ABCDE", 0)
        for order in every:
            left = [(d, f) for d, lang, f in judged if lang == part]
            for step, letter in enumerate(order, 1):
                gone = [d for d, f in left if f[letter]]
                left = [(d, f) for d, f in left if not f[letter]]
                total[letter] += len(gone)
                failing = [f for _, lang, f in judged if lang == part and f[letter]]
                found[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
        for order in every:
            for step, letter in enumerate(order, 1):
                found[part, order, step].append(total[letter])
    return found


def invented_rows():
    pick = random.Random(5)
    texts = [None, "", "a", "a b", "AB c", "x\x85y 50%"]
    for n in [99, 100, 130, 130, 400]:
        words = [f"w{pick.randrange(2 * n)}" for _ in range(n)]
        texts += [" ".join(words), " ".join(words) + " end", " ".join(words).upper(), "\n".join(words) + " #"]
    rows = [(i, pick.choice(texts), pick.choice(["en", "fr", None])) for i in range(150)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 150, 2)}
    return rows, labels


def test_figures_equal_filters_applied_in_every_order(spark):
    rows, labels = invented_rows()
    frame = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, lang string, first int")
    marks = spark.createDataFrame([(d, *x) for d, x in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.document_failures(frame), marks).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == brute_force(rows, labels)


def test_first_copies_with_crowded_prefixes_and_full_tries(spark):
    """Many texts agree in their first thousands of characters; a small trie must still do."""
    pick = random.Random(6)
    start = "the same notice " * 400
    texts = [start + str(pick.randrange(40)) for _ in range(200)] + ["b", "", "é", start] * 30
    pick.shuffle(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = sorted(r["first"] for r in filter_audit.first_copies(frame, limit=30_000).collect())
    assert found == sorted(texts.index(t) for t in set(texts))
    crowded = filter_audit.crowded_prefixes(frame.select("text"), 30_000)
    assert [length for length, _ in crowded] == [16, 64, 256, 1024, 4096]


def test_tries_return_what_they_were_given():
    pick = random.Random(7)
    trie, least = filter_audit.Trie(), {}
    for i in range(3000):
        text = "".join(pick.choice("ab") for _ in range(pick.randrange(12)))
        value = (pick.randrange(1000), i)
        trie.insert(text, value)
        least[text] = min(least.get(text, value), value)
    assert dict(trie) == least and len(list(trie)) == len(least)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.document_failures(documents), labels).count() == 0
