"""Find passages of benchmark items (test questions and answers) inside documents.

Texts are folded to lower-case words: letters A-Z lose their case, words are
runs of ASCII letters, ASCII digits and non-ASCII characters. Every run of
``window`` consecutive item words is a pattern (an item with fewer words is
one pattern). One Aho-Corasick automaton holds all patterns, and one scan of a
document's words finds them all, with word positions that map back to
character offsets in the original text.

The automaton is built from at most ``max_item_chars`` characters of items, a
few hundred MB of worker memory at most. A larger benchmark is scanned in
several parts, one automaton each, whose findings are merged per row. Neither a
task nor the driver ever holds more than one part.

Defined results: a null or empty text has no words and no findings; null or
wordless items match nothing; an item without an id goes by an empty one;
repeated item ids count once; an empty benchmark
finds nothing. Every row of ``docs`` gives one row, whether or not its id is
unique; the order of columns is (id, n_words, spans, items).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import numbered, stored

WINDOW = 10
MAX_ITEM_CHARS = 10_000_000

FINDINGS = "n_words long, spans array<struct<first_word:int,end_word:int,first_char:int,end_char:int>>, items array<string>"

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
#: Lower-cases ASCII letters and blanks every other ASCII byte but digits; UTF-8 bytes of other characters stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))


def folded_words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


class ItemIndex:
    """Aho-Corasick automaton over word numbers of all item windows."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text))
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(words[at : at + window], set()).add(item)
        self.automaton = None
        if owners:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for words, ids in owners.items():
                self.automaton.add_word(words, (len(words), ids))
            self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
        """Number of words, merged hit spans (words and characters, ends exclusive), item ids."""
        words = folded_words(text)
        if self.automaton is None or not words:
            return len(words), [], []
        spans: list[list[int]] = []
        items: set[str] = set()
        for last, (length, ids) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            first = last - length + 1
            items |= ids
            # Ends never decrease, so a new hit can only extend or swallow the latest spans.
            while spans and spans[-1][1] >= first:
                first = min(first, spans.pop()[0])
            spans.append([first, last + 1])
        if not spans:
            return len(words), [], []
        places = [m.span() for m in _WORD.finditer(text)]
        return len(words), [(a, b, places[a][0], places[b - 1][1]) for a, b in spans], sorted(items)


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[str, str], ...], window: int) -> ItemIndex:
    """Built once per Python worker and reused by its later tasks."""
    return ItemIndex(items, window)


def find_items(text: Column, items: tuple[tuple[str, str], ...], window: int = WINDOW) -> Column:
    """Findings (``FINDINGS``) of each text; ``items`` holds (item id, text) pairs."""

    @F.pandas_udf(FINDINGS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = _index(items, window)
        for batch in batches:
            rows = [index.scan(t) for t in batch]
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan(F.coalesce(text, F.lit("")))


def benchmark_parts(
    benchmark: DataFrame, item_id: str, text: str, max_item_chars: int
) -> tuple[int, Iterator[tuple[tuple[str, str], ...]]]:
    """Number of parts that keep each automaton within its bound, and the items of one part after the other."""
    item = F.coalesce(F.col(item_id).cast("string"), F.lit(""))
    items = benchmark.select(item.alias("item"), F.col(text).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n = -(-chars // max_item_chars) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    return n, (tuple(sorted({tuple(r) for r in items.where(part == i).collect()})) for i in range(n))


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    max_item_chars: int = MAX_ITEM_CHARS,
) -> DataFrame:
    """Per document: its id, word count, hit spans and the items found."""
    n, parts = benchmark_parts(benchmark, item_id, item_text, max_item_chars)
    if n == 1:
        found = find_items(F.col(text), next(parts), window)
        return docs.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
    # Each part's findings are stored before the next part is read.
    rows = numbered(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "row")
    scans = [stored(rows.select("row", "doc_id", find_items(F.col("text"), items, window).alias("found")), "findings") for items in parts]
    union = reduce(DataFrame.unionByName, scans).select("row", "doc_id", "found.*")
    merged = union.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.drop("row").withColumn("spans", _merge_spans(F.col("spans")))


def _merge_spans(spans: Column) -> Column:
    """Join overlapping or touching spans of a list sorted by first word."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(
            last["first_word"].alias("first_word"),
            F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
            last["first_char"].alias("first_char"),
            F.greatest(last["end_char"], span["end_char"]).alias("end_char"),
        )
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"])
        head = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(touches, F.concat(head, F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def words_hit(spans: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0), lambda n, s: n + s["end_word"] - s["first_word"]).cast("long")
