"""Repeated line runs against a search of all earlier positions. All texts are made up for the tests."""

import random

from storelens.llm.line_dedup import drop_repeated_lines


def expected(rows, min_words):
    """Lines of all runs of ``min_words`` words or more that an earlier position has too."""
    lines = [(d, i, s.strip()) for d, t in sorted(rows) if t is not None for i, s in enumerate(t.split("\n")) if s.split()]
    ends = {x[0]: i + 1 for i, x in enumerate(lines)}
    deleted = set()
    for i, (d, _, _) in enumerate(lines):
        for j in range(i):
            n = 0
            while i + n < ends[d] and j + n < ends[lines[j][0]] and lines[i + n][2] == lines[j + n][2]:
                n += 1
            if sum(len(x[2].split()) for x in lines[i : i + n]) >= min_words:
                deleted |= {x[:2] for x in lines[i : i + n]}
    return deleted


def kept_texts(rows, deleted):
    return {d: None if t is None else "\n".join(s for i, s in enumerate(t.split("\n")) if (d, i) not in deleted) for d, t in rows}


def test_later_copies_of_runs_go(spark):
    rand = random.Random(5)
    pool = [" ".join(f"w{rand.randrange(90)}" for _ in range(rand.randrange(1, 30))) for _ in range(25)]
    rows = []
    for d in range(30):
        at = rand.randrange(20)
        lines = [f"own {d} {i} line" for i in range(rand.randrange(3))] + pool[at : at + rand.randrange(1, 6)] + ["", f"end {d}"]
        rows.append((d, "\n".join(lines)))
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "\n".join(["again"] * 80)), (54, rows[3][1]), (55, "x " * 5000), (56, "x " * 5000)]
    docs = spark.createDataFrame([(d, t, 7) for d, t in rows], "doc_id long, text string, words int").repartition(4)
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "words", "n_deleted_lines", "n_deleted_words"]
    deleted = expected(rows, 50)
    assert deleted
    assert {r.doc_id: r.text for r in got.collect()} == kept_texts(rows, deleted)


def test_rows_with_shared_or_missing_ids_are_texts_of_their_own(spark):
    run = "\n".join(f"run {i} " + "word " * 20 for i in range(4))
    clean = "\n".join(f"clean line {i}" for i in range(9))
    rows = [(1, f"first\n{run}"), (2, f"{run}\nsecond"), (2, clean), (None, f"{run}\nthird"), (None, clean[:40]), (None, run)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    left = [(1, f"first\n{run}"), (2, "second"), (2, clean), (None, "third"), (None, clean[:40]), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(left, key=str)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
