"""Benchmark items that occur in documents, with small edits allowed.

An item that occurs with at most ``k`` edits has, among any ``k + 1`` pieces it
is cut into, one that occurs unchanged.  All pieces of a block of items are
searched for in one pass over each text, and every hit is verified by the edit
distance between the whole item and the text around the hit.  Letter case and
kinds of white space don't matter.  Items too short for edits must stand as
whole words: "yes" doesn't occur in "yesterday".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.staging import documents

# Edits allowed for each hundred characters of an item.
EDITS_PER_HUNDRED = 5
# Items are searched for in blocks of so many characters, one pass over the documents each.
BLOCK_CHARACTERS = 4_000_000
SPACES = re.compile(r"\s")
# Between two characters of a word, in scripts that put blanks between words.
INSIDE_WORD = re.compile(r"(?<=[^\W_\u0E00-\u0EFF\u2E80-\U0003FFFF])(?=[^\W_\u0E00-\u0EFF\u2E80-\U0003FFFF])")


def folded(text: str) -> str:
    """Lower case and plain spaces, each character in its place."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return SPACES.sub(" ", lower) if not lower.isprintable() else lower


def nearest_end(item: str, text: str) -> tuple[int, int]:
    """(edits, end) of the text's substring closest to ``item``, by bit-parallel edit distance."""
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = every, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & every, up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        up, down = right_down | ~(diagonal | right_up) & every, right_up & diagonal
        best = min(best, (score, end))
    return best


class ItemFinder:
    """Finds a block of items in texts."""

    def __init__(self, items: tuple[tuple[object, str], ...]):
        self.items = [(item_id, folded(text)) for item_id, text in items if text and text.strip()]
        self.budgets = [len(text) * EDITS_PER_HUNDRED // 100 for _, text in self.items]
        self.pieces = ahocorasick.Automaton()
        for n, ((_, text), k) in enumerate(zip(self.items, self.budgets, strict=True)):
            cuts = [len(text) * i // (k + 1) for i in range(k + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                self.pieces.add_word(text[a:b], [*self.pieces.get(text[a:b], []), (n, b)])
        if self.items:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[object, int, int, int]]:
        """(item id, start, end, edits) of each occurrence; those of one item don't overlap."""
        if not text or not self.items:
            return []
        text, found, tried = folded(text), [], set()
        latest: dict[int, list[tuple[int, int]]] = {}
        for last, owners in self.pieces.iter(text):
            for n, end_in_item in owners:
                start, k = last + 1 - end_in_item, self.budgets[n]
                near = (n, start // (k + 1))
                # Hits come in the order of their ends, so only an item's latest occurrences can overlap them.
                if near in tried or any(a < start + k + 1 and start < b for a, b in latest.get(n, ())):
                    continue
                tried.add(near)
                item = self.items[n][1]
                if not k and any(INSIDE_WORD.match(text, at) for at in (start, start + len(item))):
                    continue
                low = max(0, start - 2 * k)
                around = text[low:start + len(item) + 2 * k]
                edits, end = nearest_end(item, around)
                if edits <= k:
                    _, length = nearest_end(item[::-1], around[:end][::-1])
                    found.append((n, low + end - length, low + end, edits))
                    latest[n] = [*latest.get(n, ())[-3:], found[-1][1:3]]
        return [(self.items[n][0], a, b, e) for n, a, b, e in found]


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[object, str], ...]) -> ItemFinder:
    """The block's finder, built once for all tasks of a Python worker."""
    return ItemFinder(items)


def _blocks(items: DataFrame) -> Iterator[tuple[tuple[object, str], ...]]:
    block, characters = [], 0
    for r in items.toLocalIterator():
        block.append((r[0], r[1]))
        characters += len(r[1])
        if characters >= BLOCK_CHARACTERS:
            yield tuple(block)
            block, characters = [], 0
    yield tuple(block)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start, end and edits of every benchmark item in every whole text.

    Missing and blank texts and items match nothing.  Items are sent to the
    tasks in blocks of bounded size; each block is one pass over ``docs``.
    """
    spark = docs.sparkSession
    kinds = {n: d.schema[n].dataType.simpleString() for d, n in ((docs, "doc_id"), (benchmark, "item_id"))}
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, start int, end int, edits int"

    def passed(block: tuple[tuple[object, str], ...]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = _finder(sent.value)
            for batch in batches:
                rows = [(d, *hit) for d, t in zip(batch["doc_id"], batch["text"], strict=True) for hit in finder.find(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInPandas(search, schema)

    items = benchmark.where(F.length(F.trim("text")) > 0).select("item_id", "text")
    found = None
    for block in _blocks(items):
        found = passed(block) if found is None else found.unionByName(passed(block))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Each row is judged by its own text, so a missing or shared doc_id makes no
    difference.  Rows without text stay.
    """
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("doc_id")
    found = find_contamination(docs.select(digest, "text"), benchmark).select("doc_id").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), digest)
    return rows.join(found, "doc_id", "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every benchmark item in all documents."""
    return find_contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
