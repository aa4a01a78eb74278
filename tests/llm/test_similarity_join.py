"""The similarity join against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import pytest

from storelens.llm.components import connected_components
from storelens.llm.similarity_join import similarity_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(i, len(sets[i]), group[i]) for i in sets}


def edited(words, times, rand):
    words = list(words)
    for _ in range(times):
        words[rand.randrange(len(words))] = f"edit{rand.randrange(60)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rand = random.Random(3)
    base = [f"w{rand.randrange(400)}" for _ in range(120)]
    rows = [(i, edited(base, rand.randrange(9), rand)) for i in range(70)]
    rows += [(100 + i, " ".join(f"v{rand.randrange(50)}" for _ in range(rand.randrange(1, 40)))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "One two"), (204, "one TWO"), (205, "one two three"), (206, base[0] * 5000)]
    rows += [(210 + i, "Été à Paris   " + " ".join(base[:20])) for i in range(3)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, class string, n int").repartition(5)
    assert {tuple(r) for r in similarity_groups(docs).collect()} == expected(rows)


def test_repeated_rows_add_no_links(spark):
    """Two texts share 72 percent of their shingles, the rare ones, and stay apart however often they are stored."""
    rand = random.Random(11)
    shared, *ends = [" ".join(f"w{rand.randrange(10**6)}" for _ in range(n)) for n in (840, 160, 160)]
    rows = [(i, f"{shared} {end}") for i, end in enumerate(ends)]
    rows += [(10 + i, ends[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:2] * 3, "doc_id long, text string").repartition(5)
    assert {tuple(r) for r in similarity_groups(docs).collect()} == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (0, "a b c d e f")], "doc_id long, text string")
    assert sorted(tuple(r) for r in similarity_groups(docs).collect()) == [(0, 2, 0), (1, 2, 0), (1, 2, 0)]
    assert similarity_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("links", [[(1, 2), (2, 3), (5, 4), (9, 9)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 50)], []])
def test_components(spark, links):
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert found == set(group.items())
