import random
import re

from lakesmith.llm.spellings import near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(b) - len(a) == 1 and a[same:] == b[same + 1 :])


def variants(texts, least_length=6, least_count=5, ratio=5):
    """Compares every word with every other."""
    n: dict = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            n[word] = n.get(word, 0) + 1
    n = {w: k for w, k in n.items() if len(w) >= least_length and k >= least_count}
    near = {w: sorted((x for x in n if one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= ratio * n[w] else None for w in n}
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    words = [
        "abcabc", "ABCABD", "abcabcd", "abcabde", "aaaaaa", "aaaaaaa", "aaaaaaaa", "aabaaaa", "Éaaaaa", "éaaaaa", "xyzzyx",
        "colour", "color", "colours", "coloour", "kolour", "short", "a" * 5000, "a" * 5001, "straße", "strasse", "strase",
    ]
    stems = ["".join(rng.choice("ab") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    texts = [None, "", "...", "12 34"]
    for w in words + stems:
        texts += [f"{w}, {w}!"] * int(3 * 6 ** rng.randint(0, 3))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(1, t, "clash", 0) for t in texts], "doc_id long, text string, word string, n int").repartition(6)
    got = spelling_variants(docs)
    assert {tuple(r) for r in got.collect()} == variants(texts)
    assert got.where("form <> root").count() > 0  # some paths have several steps
    assert spelling_variants(docs.limit(0)).count() == 0


def test_near_words_come_once_in_both_directions(spark):
    rows = spark.createDataFrame([("aaaa", 3), ("aaaaa", 2), ("aaba", 1), ("bbbb", 1)], "word string, n long")
    got = sorted(tuple(r) for r in near_words(rows).collect())
    assert got == [("aaaa", "aaaaa", 2), ("aaaa", "aaba", 1), ("aaaaa", "aaaa", 3), ("aaba", "aaaa", 3)]
