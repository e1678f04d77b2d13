"""Documents that contain benchmark items, word for word or paraphrased.

Passages of all documents are weighted by TF-IDF over the benchmark's words,
and a randomised singular value decomposition, summed up over the cluster,
gives a latent space. Passages near an item in that space are candidates; a
candidate counts if the longest common subsequence of words covers most of the
item, and most of its answer too. Items under five words have to occur word for
word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.frames import id_and_bytes, record, schema
from lapsekit.llm.words import run_starts, word_hashes

PASSAGE = 64
MIN_WORDS = 5
MERGED = 8


def common_words(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel rows over the item's words."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in passage:
        hit = row & masks.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


class Vocabulary:
    """The distinct words of the benchmark; every other word gets the number ``len(self)``."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        # the number of a word by its last bits, and which of these places several words share
        bits = len(self.words).bit_length() + 4
        self.mask = np.uint32((1 << bits) - 1)
        self.table = np.zeros(1 << bits, np.int32)
        self.table[self.words & self.mask] = np.arange(len(self.words))
        self.shared = np.bincount(self.words & self.mask, minlength=1 << bits) > 1

    def __len__(self) -> int:
        return len(self.words)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.mask
        at = self.table.take(place)
        again = np.flatnonzero(self.shared.take(place))
        at[again] = np.minimum(np.searchsorted(self.words, hashes[again]), len(self.words) - 1)
        return np.where(self.words.take(at) == hashes, at, len(self.words))


def joined_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in a row, and how many each text has."""
    hashes, starts, _ = word_hashes(b" ".join(t or b"" for t in texts))
    return hashes, np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t or b"") + 1 for t in texts)])))


def text_groups(texts: list[bytes | None], size: int):
    """Runs of neighbouring texts with their first number, each of about ``size`` bytes or one longer text."""
    begin = held = 0
    for end, text in enumerate(texts, 1):
        held += len(text or b"")
        if held > size or end == len(texts):
            yield begin, texts[begin:end]
            begin, held = end, 0


def passage_words(texts: list[bytes | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, int]:
    """Numbers and places of the vocabulary's words in some texts, and how many passages there are.

    Passage i has the places from ``i * PASSAGE`` on."""
    hashes, sizes = joined_words(texts)
    parts = -(-sizes // PASSAGE)
    # moves each text's first word to the start of a passage of its own
    shift = (np.cumsum(parts) - parts) * PASSAGE - (np.cumsum(sizes) - sizes)
    places = np.arange(len(hashes)) + np.repeat(shift, sizes)
    numbers = vocabulary.numbers(hashes)
    known = numbers < len(vocabulary)
    return numbers[known], places[known], int(parts.sum())


def merge_totals(parts: DataFrame) -> DataFrame:
    """Adds up the arrays in ``total`` of every eight neighbouring numbers in ``part``."""

    def merge(frame):
        total = sum(np.frombuffer(t) for t in frame["total"])
        return pd.DataFrame({"total": [total.tobytes()], "part": frame["part"].iloc[:1] // MERGED})

    return parts.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(merge, "total binary, part int")


def _summed(docs: DataFrame, shape: tuple[int, ...], add) -> np.ndarray:
    """Adds up ``add(total, texts)`` over all texts: in each task, then over eight tasks at a time, then here.

    Four rounds leave one total for every 4,096 tasks, and no task holds more than eight.
    """

    def partial(batches):
        total = np.zeros(shape)
        for batch in batches:
            for _, texts in text_groups(batch.column(0).to_pylist(), 1 << 18):
                add(total, texts)
        yield record(["total"], [total.tobytes()])

    parts = docs.mapInArrow(partial, "total binary").withColumn("part", F.spark_partition_id())
    for _ in range(4):
        parts = merge_totals(parts)
    return sum((np.frombuffer(r.total).reshape(shape) for r in parts.collect()), np.zeros(shape))


def _running_sums(rows: np.ndarray, block: int = 16) -> np.ndarray:
    """Row i holds the sum of the first i rows; summed within blocks first, many blocks at a time."""
    count, width = rows.shape
    sums = np.zeros((-(-(count + 1) // block), block, width), rows.dtype)
    flat = sums.reshape(-1, width)
    flat[1:count + 1] = rows
    for i in range(1, block):
        sums[:, i] += sums[:, i - 1]
    sums[1:] += np.cumsum(sums[:-1, -1], axis=0)[:, None]
    return flat


def latent_space(docs: DataFrame, vocabulary: Vocabulary, rank: int, seed: int = 0) -> np.ndarray:
    """Maps a word's number to its coordinates, inverse document frequency included.

    Two passes over all texts: how many passages hold each word, then the
    product of the TF-IDF matrix, its transpose and a random matrix, which
    gives the leading singular vectors and values. Coordinates are divided by
    the singular values; otherwise the most common words would decide.
    """
    size = len(vocabulary)

    def frequency(total, texts):
        numbers, places, count = passage_words(texts, vocabulary)
        pairs = np.sort(places // PASSAGE * size + numbers)
        total[:size] += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % size, minlength=size)
        total[size] += count

    found = _summed(docs, (size + 1,), frequency)
    weight = np.log((found[size] + 1) / (found[:size] + 1)) + 1e-3
    draw = np.random.default_rng(seed).standard_normal((size, rank))
    start = np.vstack([draw * weight[:, None], np.zeros((1, rank))]).astype(np.float32)

    def multiply(total, texts):
        numbers, places, count = passage_words(texts, vocabulary)
        if not len(numbers):
            return
        grid = np.full(count * PASSAGE, size)
        grid[places] = numbers
        passages = np.zeros((count, rank), np.float32)
        for offset in range(PASSAGE):
            passages += start.take(grid[offset::PASSAGE], axis=0)
        order = np.argsort(numbers, kind="stable")
        numbers = numbers[order]
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        columns = np.ascontiguousarray(passages.T).take(places[order] // PASSAGE, axis=1)
        total[:, numbers[first]] += np.add.reduceat(columns, first, axis=1)

    product = _summed(docs, (rank, size), multiply).T * weight[:, None]
    core = draw.T @ product
    values, turn = np.linalg.eigh((core + core.T) / 2)
    some = values > 1e-9 * max(values.max(initial=0), 1e-30)
    basis, singular, _ = np.linalg.svd(product @ (turn[:, some] / np.sqrt(values[some])), full_matrices=False)
    kept = singular > 1e-4 * singular.max(initial=0)
    space = basis[:, kept] / singular[kept] * weight[:, None]
    return np.ascontiguousarray(np.vstack([space, np.zeros((1, space.shape[1]))]), np.float32)


class Matcher:
    """Finds the items of one slice of the benchmark in texts, many texts at a time."""

    def __init__(self, items: list[tuple], vocabulary: Vocabulary, space: np.ndarray, cosine: float, overlap: float):
        self.vocabulary, self.space, self.cosine, self.overlap = vocabulary, space, cosine, overlap
        self.items = [(key, words.tolist(), answer.tolist()) for key, words, answer in items]
        self.numbers = [vocabulary.numbers(words) for _, words, _ in items]
        self.lengths = np.array([len(words) for words in self.numbers])
        self.holds = np.zeros((len(items), len(vocabulary) + 1), bool)
        for row, words in zip(self.holds, self.numbers):
            row[words] = True
        self.widths: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        widths = np.array([1 << max(3, round(np.log2(n))) for n in self.lengths])
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            places = np.array([space[self.numbers[i]].sum(axis=0) for i in at])
            self.widths[int(width)] = at, (places / np.maximum(np.linalg.norm(places, axis=1), 1e-9)[:, None]).T

    def _candidates(self, width: int, numbers: np.ndarray, inside: np.ndarray, sums: np.ndarray, step: int,
                    starts: np.ndarray, sizes: np.ndarray):
        """Text, item and word range of every passage of ``width`` words that is near an item and has enough of its words."""
        at, places = self.widths[width]
        quarter = width // 4
        counts = -(-np.minimum(np.maximum(sizes - width, 0) + quarter, sizes) // quarter)
        text = np.repeat(np.arange(len(sizes)), counts)
        begin = starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * quarter
        end = np.minimum(begin + width, starts[text] + sizes[text])
        # a match needs a good part of the passage's words
        keep = inside[end] - inside[begin] >= 0.55 * self.overlap * np.minimum(width, sizes[text])
        text, begin, end = text[keep], begin[keep], end[keep]
        passages = sums.take(-(-end // step), axis=0)
        passages -= sums.take(begin // step, axis=0)
        limit = self.cosine * np.sqrt(np.einsum("ij,ij->i", passages, passages))
        row, column = np.divmod(np.flatnonzero(passages @ places >= limit[:, None]), len(at))
        text, item, begin, end = text[row], at[column], begin[row], end[row]
        reach = self.lengths[item] // 2
        first = np.maximum(begin - reach, starts[text])
        last = np.minimum(end + reach, starts[text] + sizes[text])
        # no more words can be in order than are there at all
        there = np.zeros(len(item), np.int64)
        for offset in range(int((last - first).max(initial=0))):
            place = first + offset
            there += self.holds[item, numbers.take(place, mode="clip")] & (place < last)
        keep = there >= self.overlap * self.lengths[item]
        return zip(text[keep].tolist(), item[keep].tolist(), first[keep].tolist(), last[keep].tolist())

    def find(self, texts: list[bytes | None]) -> dict[tuple[int, int], tuple[float, int]]:
        """(Text, item) numbers -> (share of the item's words found in order, first word of the passage)."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        hashes, sizes = joined_words(texts)
        step = min(self.widths) // 4
        # every text begins at a multiple of the step, behind words that count for nothing
        room = -(-sizes // step) * step
        starts = np.cumsum(room) - room
        places = np.arange(len(hashes)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        numbers = np.full(int(room.sum()), len(self.vocabulary))
        numbers[places] = self.vocabulary.numbers(hashes)
        words = np.zeros(len(numbers), np.uint32)
        words[places] = hashes
        inside = np.r_[0, np.cumsum(numbers < len(self.vocabulary))]
        steps = self.space.take(numbers[::step], axis=0)
        for offset in range(1, step):
            steps += self.space.take(numbers[offset::step], axis=0)
        sums = _running_sums(steps)
        for width in self.widths:
            for text, number, first, last in self._candidates(width, numbers, inside, sums, step, starts, sizes):
                _, item, answer = self.items[number]
                wanted = max(self.overlap, found.get((text, number), (0,))[0] + 1e-9)
                present = np.zeros(len(self.vocabulary) + 1, bool)
                present[numbers[first:last]] = True
                if np.count_nonzero(present[self.numbers[number]]) < wanted * len(item):
                    continue
                passage = words[first:last].tolist()
                share = common_words(item, passage) / len(item)
                if share >= wanted and common_words(answer, passage) >= 0.5 * len(answer):
                    found[text, number] = share, first - int(starts[text])
        return found


class ShortMatcher:
    """Finds items of a few words in texts, word for word, with most of their answer in or near them."""

    def __init__(self, items: list[tuple]):
        self.items = items

    def find(self, texts: list[bytes | None]) -> dict[tuple[int, int], tuple[float, int]]:
        """(Text, item) numbers -> (1.0, first word of the item)."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        hashes, sizes = joined_words(texts)
        ends = np.cumsum(sizes)
        present = np.unique(hashes)
        heads = np.array([words[0] for _, words, _ in self.items])
        for number in np.flatnonzero(np.isin(heads, present)).tolist():
            _, words, answer = self.items[number]
            places = run_starts(hashes, words)
            reach = len(answer) + 8
            for at, text in zip(places.tolist(), np.searchsorted(ends, places, side="right").tolist()):
                begin, end = int(ends[text] - sizes[text]), int(ends[text])
                if (text, number) in found or at + len(words) > end:
                    continue
                near = hashes[max(at - reach, begin):min(at + len(words) + reach, end)]
                if common_words(answer.tolist(), near.tolist()) >= 0.5 * len(answer):
                    found[text, number] = 1.0, at - begin
        return found


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text: str = "text", answer_col: str | None = None, rank: int = 128, cosine: float = 0.45, overlap: float = 0.7,
    slice_items: int = 1000,
) -> DataFrame:
    """One row per document and benchmark item found in it: ids, ``overlap`` and ``first_word`` of the passage.

    ``overlap`` is the share of the item's words that the passage has in
    order. The answer is ``answer_col`` if given, else the item's last fifth.
    Null texts and items without a word match nothing; items under five words
    match word for word. A large benchmark is searched for in slices, each with
    passes of its own over the documents, so what tasks hold stays bounded.
    """
    spark, source = docs.sparkSession, id_and_bytes(docs, id_col, text_col)
    columns = [F.col(item_col).alias("item"), F.col(item_text).cast("binary").alias("text")]
    columns.append((F.col(answer_col) if answer_col else F.lit(None)).cast("binary").alias("answer"))
    items = benchmark.select(*columns).where("item is not null and text is not null").distinct()
    slices = -(-items.count() // slice_items)
    passages = source.select("text").union(items.select("text"))
    out = schema(source.schema["id"].dataType, id_col, "overlap double, first_word int")
    out.add(item_col, benchmark.schema[item_col].dataType)
    result = spark.createDataFrame([], out)
    for part in range(slices):
        rows, short = [], []
        for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == part).sort("item", "text").collect():
            words = word_hashes(r.text)[0]
            answer = word_hashes(r.answer)[0] if r.answer else words[-max(3, len(words) // 5):]
            if len(words):
                (rows if len(words) >= MIN_WORDS else short).append((r.item, words, answer))
        matchers = [ShortMatcher(short)] if short else []
        if rows:
            vocabulary = Vocabulary(np.concatenate([words for _, words, _ in rows]))
            matchers.append(Matcher(rows, vocabulary, latent_space(passages, vocabulary, min(rank, len(vocabulary))), cosine, overlap))
        if not matchers:
            continue

        def search(batches, matchers=matchers):
            for batch in batches:
                hits = [
                    (begin + i, *hit, matcher.items[k][0])
                    for begin, texts in text_groups(batch.column(1).to_pylist(), 1 << 17)
                    for matcher in matchers
                    for (i, k), hit in matcher.find(texts).items()
                ]
                if hits:
                    at, shares, firsts, keys = zip(*hits)
                    yield record(out.names, batch.column(0).take(pa.array(at)), shares, np.array(firsts, np.int32), keys)

        result = result.union(source.mapInArrow(search, out))
    return result.select(id_col, item_col, "overlap", "first_word")
