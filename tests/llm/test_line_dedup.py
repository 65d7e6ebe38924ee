import random

from pyspark.sql import functions as F

from lakesmith.llm.line_dedup import NEAR_WORDS, remove_repeated_lines


def distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def brute_force(rows):
    seen, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().split()
            repeat = words and any(
                words == other or min(len(words), len(other)) >= NEAR_WORDS and distance(words, other) <= 1 for other in seen)
            if words:
                seen.append(words)
            if not repeat:
                kept.append(line)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_matches_comparison_with_all_earlier_lines(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abc") for _ in range(3))
    base = [[word() for _ in range(rng.choice([1, 3, 9, 10, 11, 12, 25, 60]))] for _ in range(30)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], [word()]])
            words = words or ["x"]
        return rng.choice([" ", "  "]).join(words) if rng.random() < 0.8 else " ".join(words).upper()

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 8)))) for i in range(90)]
    rows += [(200, None), (201, ""), (202, "\n \n"), (203, "w " * 200), (204, "w " * 201)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark):
    rows = [(None, "same line"), (2, "same line"), (2, "same line"), (3, "Same  line\nown")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.n_removed_lines) for r in got) == [
        (0, "same line", 0), (2, "same line", 0), (2, "same line", 0), (3, "own", 1)]
    long_line = "one two three four five six seven eight nine ten"
    rows = [(1, "first"), (5, "first\nonly here"), (5, "also only here\nfirst"), (5, f"{long_line}\nx"), (7, f"{long_line} more\nonly HERE\ny")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_lines) for r in got) == [
        (1, "first", 1), (5, "also only here", 2), (5, f"{long_line}\nx", 2), (5, "only here", 2), (7, "y", 3)]
    long = [(1, "w " * 30_000), (2, "w " * 30_001), (3, "w " * 30_003)]
    got = remove_repeated_lines(spark.createDataFrame(long, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_removed_lines for r in got] == [0, 1, 0]
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
