import random
import re
from collections import Counter, defaultdict

import pytest

from lakesmith.llm.line_rules import apply_quality_rules
from lakesmith.llm.mixture import mix_sources

WORD = r"[^\x20\x09-\x0D]+"


def expected_targets(sizes, most=3):
    """Share by weight again and again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over


def made_up_sources():
    rng = random.Random(3)
    rows, sources = [], ["b", "a", None, "Z", "é", "", "tiny"]
    for i in range(1500):
        source = rng.choices(sources, [800, 200, 100, 150, 100, 50, 5])[0]
        rows.append((i, source, " ".join(["x"] * rng.randint(0, 60))))
    return [*rows, (9000, "a", None), (9001, None, " \x0b"), (9002, "only empty", ""), (None, "a", "x y")]


def test_mixture_reaches_targets(spark):
    rows = made_up_sources()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    sizes, taken, words = defaultdict(int), defaultdict(int), {i: len(re.findall(WORD, t or "")) for i, _, t in rows}
    for i, source, _ in rows:
        sizes[source] += words[i]
    targets = expected_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.size == words[r.doc_id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source]) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 30 for s in targets)
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixture_prefers_quality(spark):
    from pyspark.sql import functions as F

    rows = [(i, "a" if i % 10 else "b", "x " * 10) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(docs, F.when(F.col("doc_id") % 2 == 1, 4.0).otherwise(0.5), weights=(1, 1)).where("source = 'a'")
    good, bad = (mix.where(f"doc_id % 2 = {k}").agg(F.avg("epochs")).first()[0] for k in (1, 0))
    assert good > bad


def brute_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered |= set(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_plain_python(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "# a $b", "x " * 8, "x " * 9, "é😀 |ü| " * 12]
    for _ in range(150):
        lines = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(0, 14))) for _ in range(6)]
        texts.append("\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))))
    texts.append(" ".join(str(i) for i in range(40000)) + "\n" + " ".join(str(i) for i in range(10)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'h' host", "1 kept")
    for r in apply_quality_rules(docs, "host").collect():
        counts = brute_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])


def test_boilerplate_is_counted_per_host(spark):
    own = lambda i: " ".join(chr(97 + i) * 3 + chr(97 + k) for k in range(25))
    notice = "All rights reserved, page 7. " * 8
    rows = [(i, "a", f"{own(i)}\n{notice.replace('7', str(i))}") for i in range(6)]  # lose the notice, keep enough
    rows += [(10 + i, "a", f"short text {i}\n{notice.upper()}" + " x" * 20) for i in range(2)]
    rows += [(20, "b", f"{notice}\nlittle else"), (21, None, own(21)), (None, "a", own(22)), (6, "a", own(6))]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    got = {r.doc_id: r for r in apply_quality_rules(docs, "host", most_documents=5, most_lost=0.6).collect()}
    assert got[0].lost_chars > 0 and got[20].lost_chars == 0 and got[21].kept and got[None].kept and got[6].kept
    assert apply_quality_rules(docs.limit(0), "host").count() == 0


def test_common_lines_are_removed_from_the_text(spark):
    own = lambda i: " ".join(chr(97 + i) * 3 + chr(97 + k) for k in range(25))
    rows = [(i, "a", f"Home | News {i}\n{own(i)}\n\n12.5\n{own(i + 10)}\nHOME, news\n") for i in range(6)]
    rows += [(6, "b", "Home | News\nelse"), (7, "a", None), (8, "a", "home news"), (8, "b", "home news"), (None, "a", "home news")]
    docs = spark.createDataFrame(rows, "doc_id long, host string, text string")
    got = sorted((r.doc_id or -1, r.text or "", r.lost_chars) for r in apply_quality_rules(docs, "host", most_documents=5).collect())
    assert got == sorted(
        [(i or -1, f"{own(i)}\n\n12.5\n{own(i + 10)}\n", 23) for i in range(6)]
        + [(6, "Home | News\nelse", 0), (7, "", 0), (8, "", 9), (8, "home news", 0), (-1, "home news", 0)]
    )


def test_default_limits_catch_a_repeated_passage(spark):
    own = lambda i: " ".join(chr(97 + i) * 3 + chr(97 + k) for k in range(25))
    passage = " ".join("word" + chr(97 + k // 8) + chr(97 + k % 8) for k in range(60))
    rows = [(i, "a", f"{passage}\nnews of {own(i)[:20]}") for i in range(4)]  # little but the passage
    rows += [(4 + i, "a", f"{own(i)}\n{own(i + 10)}") for i in range(4)]
    rows += [(8 + i, "b", passage) for i in range(3)]  # too few of this source
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.base_failed, r.kept) for r in apply_quality_rules(docs).collect()}
    assert got == {i: (text.split("\n")[1] if i < 4 else text, False, i >= 4) for i, _, text in rows}
