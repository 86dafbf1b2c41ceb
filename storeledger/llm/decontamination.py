"""Finding benchmark items in documents, edited ones too.

A passage with one edit to five characters still has short stretches in common
with its item. Samples of a few characters are taken from every place of every
item and document, in two patterns, so that an edit between the characters of
one sample is passed over. Where samples are equal, the part of the item around
them is compared by edit distance, for many places at once, and what is near
enough there is compared as a whole. No place is left out, so an exact copy is
always found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import read, unused_name

#: Edits allowed for each character of an item.
MAX_EDITS = 0.2
#: Shorter items are not looked for: such texts also arise by chance.
MIN_ITEM_CHARS = 40
#: Which characters from a place on are sampled.
SAMPLES = ((0, 1, 2, 3, 4, 5, 6, 7), (0, 1, 2, 4, 5, 7, 8, 9))
#: Characters of an item that are compared first, at most 64, and the edits allowed for each of them where the item is
#: longer. Edits are spread unevenly, so that is more than MAX_EDITS.
PART = 64
MAX_PART_EDITS = 0.3
#: Items that share an index, so that an index has a bounded size.
ITEM_BLOCK = 5_000
#: Characters of documents that are searched at once.
BATCH_CHARS = 1_000_000
#: Places that are compared at once.
BATCH_PLACES = 65_536
#: Places that are hashed at once: few enough for a processor's cache.
HASHED_PLACES = 16_384
#: Characters between starts of windows that are compared as a whole.
CLOSE = 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def normal(text: str | None) -> str:
    """Lower case, with one blank between words."""
    return " ".join((text or "").lower().split())


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _sampled(chars: np.ndarray, number: int) -> np.ndarray:
    """Hash of the sample from each place on that has enough characters after it."""
    places = max(len(chars) - SAMPLES[number][-1], 0)
    keys = np.full(places, number, np.uint64)
    for begin in range(0, places, HASHED_PLACES):
        part = keys[begin:begin + HASHED_PLACES]
        for i in SAMPLES[number]:
            part *= _MIX
            part += chars[begin + i:begin + i + len(part)]
        part ^= part >> np.uint64(32)
        part *= _MIX
    return keys


def fewest_edits(pattern: str, text: str) -> int:
    """Least edit distance of ``pattern`` to any part of ``text``, with one bit for each character of the pattern."""
    if pattern in text:
        return 0
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    everything, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = everything, 0, len(pattern)
    best = edits
    for c in text:
        same = where.get(c, 0)
        diagonal = same | down
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (everything & ~(across | up)), up & across
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & everything, rise & diagonal
        best = min(best, edits)
    return best


class ItemIndex:
    """Where each sample occurs in a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        keys, numbers, offsets, parts = ([np.empty(0, t)] for t in (np.uint64, np.int64, np.int64, np.int64))
        starts, lengths, allowed, masks = [], [], [], []
        for number, (_, text) in enumerate(items):
            chars, last = _characters(text), max(len(text) - PART, 0)
            begins = np.array([*range(0, last, PART // 2), last])
            for sample in range(len(SAMPLES)):
                keys.append(_sampled(chars, sample))
                at = np.arange(len(keys[-1]))
                numbers.append(np.full(len(at), number))
                offsets.append(at)
                parts.append(len(starts) + np.abs(begins + PART // 2 - at[:, None]).argmin(axis=1))
            for begin in begins.tolist():
                part = chars[begin:begin + PART]
                starts.append(begin)
                lengths.append(len(part))
                allowed.append(int((MAX_PART_EDITS if last else MAX_EDITS) * len(part)))
                # Characters that share a mask only make a part look nearer than it is.
                masks.append(np.zeros(256, np.uint64))
                np.bitwise_or.at(masks[-1], part & 255, _ONE << np.arange(len(part), dtype=np.uint64))
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.numbers, self.offsets, self.parts = (np.concatenate(x)[order] for x in (keys, numbers, offsets, parts))
        self.starts, self.lengths, self.allowed = (np.array(x, np.int64) for x in (starts, lengths, allowed))
        self.masks = np.concatenate([*masks, np.empty(0, np.uint64)])
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.keys >> np.uint64(42)] = True

    def _near(self, chars: np.ndarray, parts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether each part of an item is near enough to the text about the place where it would begin."""
        allowed, last = self.allowed[parts], (self.lengths[parts] - 1).astype(np.uint64)
        slack = int(MAX_PART_EDITS * PART)
        at = at - slack
        edits = self.lengths[parts]
        best, rows = edits.copy(), parts * 256
        up, down = np.full(len(parts), ~np.uint64(0)), np.zeros(len(parts), np.uint64)
        # The steps of fewest_edits, for all places at once.
        for step in range(PART + 2 * slack):
            same = self.masks[rows + chars.take(at + step, mode="clip")]
            diagonal = same | down
            across = (((same & up) + up) ^ up) | same
            rise, fall = down | ~(across | up), up & across
            edits += ((rise >> last) & _ONE).view(np.int64)
            edits -= ((fall >> last) & _ONE).view(np.int64)
            rise <<= _ONE
            fall <<= _ONE
            up, down = fall | ~(diagonal | rise), rise & diagonal
            np.minimum(best, edits, out=best)
        return best <= allowed

    def _windows(self, chars: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text, item and place where the item may begin; ``ends`` are those of the texts in ``chars``."""
        low = (chars & 255).astype(np.int64)
        for sample in range(len(SAMPLES)):
            keys = _sampled(chars, sample)
            places = np.flatnonzero(self.seen[keys >> np.uint64(42)])
            first = np.searchsorted(self.keys, keys[places])
            pairs = np.cumsum(np.searchsorted(self.keys, keys[places], side="right") - first)
            total = int(pairs[-1]) if len(pairs) else 0
            for begin in range(0, total, BATCH_PLACES):
                pair = np.arange(begin, min(begin + BATCH_PLACES, total))
                of = np.searchsorted(pairs, pair, side="right")
                entries = first[of] + pair - np.where(of > 0, pairs[of - 1], 0)
                parts, owners = self.parts[entries], np.searchsorted(ends, places[of], side="right")
                at = places[of] - self.offsets[entries] + self.starts[parts]
                # A longer stretch in common has many equal samples, which all say the same.
                _, once = np.unique((owners * len(self.starts) + parts) * (len(chars) + PART) + at + PART, return_index=True)
                once = once[self._near(low, parts[once], at[once])]
                yield owners[once], self.numbers[entries[once]], at[once] - self.starts[parts[once]]

    def search(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """For each normal text its (item_id, edits), of the items within the allowed edits."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        windows = set()
        for owners, numbers, starts in self._windows(_characters(" ".join(texts)), ends):
            # Starts that are close share a window.
            starts = (starts - np.concatenate(([0], ends))[owners]) // CLOSE * CLOSE
            windows.update(zip(owners.tolist(), numbers.tolist(), starts.tolist(), strict=True))
        best: list[dict[int, int]] = [{} for _ in texts]
        for owner, number, start in sorted(windows):
            item_id, item = self.items[number]
            slack = int(MAX_EDITS * len(item))
            if best[owner].get(item_id) == 0:
                continue
            edits = fewest_edits(item, texts[owner][max(0, start - slack):max(0, start + CLOSE + len(item) + slack)])
            if edits <= slack:
                best[owner][item_id] = min(edits, best[owner].get(item_id, edits))
        return [sorted(found.items()) for found in best]


def benchmark_items(text: Column, benchmark: DataFrame) -> Column:
    """An array of (item_id, edits) of the items of ``benchmark`` that a text column contains.

    Case and the kind of white space don't count. Items that are NULL or
    shorter than MIN_ITEM_CHARS are found nowhere; a NULL or empty text has
    none. The items are the query set: all of them, in blocks, meet every text.
    """
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().collect()
    items = sorted({(r["item_id"], normal(r["text"])) for r in rows})
    items = [i for i in items if len(i[1]) >= MIN_ITEM_CHARS]

    def search(block: list[tuple[int, str]]) -> Column:
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(block)
            for batch in batches:
                found, waiting, size = [], [], 0
                for text in batch:
                    waiting.append(normal(text))
                    size += len(waiting[-1])
                    if size >= BATCH_CHARS:
                        found += index.search(waiting)
                        waiting, size = [], 0
                found += index.search(waiting) if waiting else []
                yield pd.Series([[{"item_id": i, "edits": e} for i, e in row] for row in found], dtype=object)

        return F.pandas_udf(find, "array<struct<item_id: long, edits: int>>")(text)

    blocks = [items[i:i + ITEM_BLOCK] for i in range(0, len(items), ITEM_BLOCK)] or [[]]
    return F.concat(*map(search, blocks)) if len(blocks) > 1 else search(blocks[0])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; nothing is shuffled."""
    found = unused_name(docs, "benchmark_items")
    return docs.withColumn(found, benchmark_items(F.col("text"), benchmark)).where(F.size(found) == 0).drop(found)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document that contains benchmark items, with the item and the number of edits."""
    found = benchmark_items(F.col("text"), read(spark, source_dir, "benchmark"))
    return (read(spark, source_dir, "documents").select("doc_id", F.explode(found).alias("found"))
            .select("doc_id", "found.item_id", "found.edits"))
