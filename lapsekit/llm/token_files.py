"""Token ids of documents in compressed binary files.

A file holds the documents of one range of ids: an index of ids and lengths,
how often each token id occurs, then blocks of tokens. A block is coded by
itself, with models that start afresh, and carries a checksum. The last two
ids and the last one each predict the next id; a block learns how far to trust
them by how often they were right so far. Both guesses and the plain
frequencies are mixed into one distribution, from which a range coder codes
the id in one step. All arithmetic is in whole numbers, so files decode alike
on every machine. The blocks of a file are coded side by side, one id of all
blocks at a time.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsekit.llm.bpe import SPLIT_PATTERN
from lapsekit.llm.frames import stored

BLOCK = 4096
SIDE_BY_SIDE = 2048
SLOTS = 4096
INDEX, COUNTS, TOKENS = 1, 2, 3
HEADER = "<4sBIII"  # magic, kind, items, bytes that follow, their checksum
MAGIC = b"TOK2"
U = np.uint64


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Shares of all 16-bit ids in 65,536 parts; every id that occurs has one at least."""
    counts = np.bincount(ids, minlength=1 << 16)
    seen = counts > 0
    shares = seen + counts * ((1 << 16) - int(seen.sum())) // max(len(ids), 1)
    shares[np.argmax(shares)] += (1 << 16) - shares.sum()
    return shares


class Models:
    """What the blocks know of their next ids, one row a block."""

    def __init__(self, blocks: int, shares: np.ndarray):
        self.row = np.arange(blocks) * SLOTS
        self.pairs, self.singles = np.zeros(blocks * SLOTS, np.int32), np.zeros(blocks * SLOTS, np.int32)  # an id and how sure, 0 to 3
        self.trust = np.full((2, blocks * 16), 1 << 14, np.int32)  # by how sure both are: the pair is right; else the single is
        self.states = np.arange(blocks) * 16
        self.shares, self.below = shares.astype(np.int64), np.cumsum(shares) - shares
        self.before = self.last = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        self.at_pair = self.row + (((self.last * 40503 + self.before * 30011) >> 4) & (SLOTS - 1))
        self.at_single = self.row + (self.last & (SLOTS - 1))
        self.pair, self.single = self.pairs[self.at_pair], self.singles[self.at_single]
        self.state = self.states + ((self.pair & 3) << 2) + (self.single & 3)
        self.first, self.second = self.trust[0][self.state], self.trust[1][self.state]
        self.by_pair = (self.first * 4000 >> 16) + 32
        self.by_single = (self.second * (4032 - self.by_pair) >> 16) + 32

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the share of ``ids`` in 2 ** 28 parts."""
        hit, second = self.pair >> 2 == ids, self.single >> 2 == ids
        guessed = self.by_pair + self.by_single
        start = np.where(hit, 0, np.where(second, self.by_pair << 16, (guessed << 16) + self.below[ids] * (4096 - guessed)))
        return start, np.where(hit, self.by_pair << 16, np.where(second, self.by_single << 16, self.shares[ids] * (4096 - guessed)))

    def find(self, part: np.ndarray, id_at: np.ndarray) -> np.ndarray:
        """The ids whose shares hold ``part``; ``id_at`` names the id of each of the 65,536 parts of the frequencies."""
        guessed = self.by_pair + self.by_single
        plain = np.clip((part - (guessed << 16)) // (4096 - guessed), 0, (1 << 16) - 1)
        return np.where(part >> 16 < self.by_pair, self.pair >> 2, np.where(part >> 16 < guessed, self.single >> 2, id_at[plain]))

    def learn(self, ids: np.ndarray) -> None:
        hit, second = self.pair >> 2 == ids, self.single >> 2 == ids
        self.trust[0][self.state] = self.first + ((hit * 65535 - self.first) >> 5)
        self.trust[1][self.state] = self.second + np.where(hit, 0, (second * 65535 - self.second) >> 5)
        for table, at, old, right in ((self.pairs, self.at_pair, self.pair, hit), (self.singles, self.at_single, self.single, second)):
            sure = old & 3
            table[at] = np.where(right, old + (sure < 3), np.where(sure > 1, old - 1, (ids << 2) + 1))
        self.before, self.last = self.last, ids


def _full(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose upper 16 bits are settled or whose width has become too small."""
    return np.flatnonzero(((low ^ (low + width)) < U(1 << 48)) | (width < U(1 << 32)))


def _shift(low: np.ndarray, width: np.ndarray, rows: np.ndarray) -> None:
    a, w = low[rows], width[rows]
    w = np.where((a ^ (a + w)) < U(1 << 48), w, (~a + U(1)) & U((1 << 32) - 1))
    low[rows], width[rows] = a << U(16), w << U(16)


def encode_blocks(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Codes every row of ``ids`` by itself."""
    blocks, steps = ids.shape
    models, low, width = Models(blocks, shares), np.zeros(blocks, U), np.full(blocks, (1 << 64) - 1, U)
    out, size = np.zeros((blocks, steps * 4 + 4), ">u2"), np.zeros(blocks, np.int64)
    for column in np.ascontiguousarray(ids.T, np.int64):
        models.predict()
        start, share = models.interval(column)
        part = width >> U(28)
        low += part * start.astype(U)
        width = part * share.astype(U)
        while len(rows := _full(low, width)):
            out[rows, size[rows]] = low[rows] >> U(48)
            size[rows] += 1
            _shift(low, width, rows)
        models.learn(column)
    for i in range(4):
        out[np.arange(blocks), size + i] = (low >> U(48 - 16 * i)) & U(0xFFFF)
    return [row[:n + 4].tobytes() for row, n in zip(out, size)]


def decode_blocks(coded: list[bytes], steps: int, shares: np.ndarray) -> np.ndarray:
    """The first ``steps`` ids of every block, one row a block."""
    blocks = len(coded)
    data = np.zeros((blocks, max(map(len, coded), default=0) // 2 + 1), np.int64)
    for i, block in enumerate(coded):
        data[i, :len(block) // 2] = np.frombuffer(block, ">u2")
    models, low, width = Models(blocks, shares), np.zeros(blocks, U), np.full(blocks, (1 << 64) - 1, U)
    code = (data[:, :4].astype(U) << np.array([48, 32, 16, 0], U)).sum(axis=1, dtype=U)
    read, id_at, ids = np.full(blocks, 4), np.repeat(np.arange(1 << 16), shares), np.zeros((steps, blocks), np.int64)
    for step in range(steps):
        models.predict()
        part = width >> U(28)
        found = models.find(np.minimum((code - low) // part, U((1 << 28) - 1)).astype(np.int64), id_at)
        start, share = models.interval(found)
        low += part * start.astype(U)
        width = part * share.astype(U)
        while len(rows := _full(low, width)):
            code[rows] = (code[rows] << U(16)) | data[rows, np.minimum(read[rows], data.shape[1] - 1)].astype(U)
            read[rows] += 1
            _shift(low, width, rows)
        models.learn(found)
        ids[step] = found
    return ids.T


def _framed(kind: int, items: int, body: bytes) -> bytes:
    return struct.pack(HEADER, MAGIC, kind, items, len(body), zlib.crc32(body)) + body


def pack(doc_ids: np.ndarray, documents: list[np.ndarray]) -> list[bytes]:
    """The records of a file: its index, the frequencies of its ids, then its blocks."""
    lengths = np.array([len(d) for d in documents], np.int64)
    flat = np.concatenate(documents) if documents else np.zeros(0, np.uint16)
    shares = frequencies(flat)
    records = [
        _framed(INDEX, len(documents), zlib.compress(doc_ids.astype("<i8").tobytes() + lengths.astype("<i8").tobytes())),
        _framed(COUNTS, len(shares), zlib.compress(shares.astype("<u4").tobytes())),
    ]
    for i in range(0, len(flat), SIDE_BY_SIDE * BLOCK):
        part = flat[i:i + SIDE_BY_SIDE * BLOCK]
        size = min(len(part), BLOCK)
        rows = np.pad(part, (0, -len(part) % size), mode="edge").reshape(-1, size)
        records += [_framed(TOKENS, min(size, len(part) - n * size), body) for n, body in enumerate(encode_blocks(rows, shares))]
    return records


def unpack(data: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    """Document ids and their tokens. Raises ValueError if a checksum or a length is wrong."""
    at, ids, lengths, shares, bodies, sizes, flat = 0, None, None, None, [], [], []
    while at < len(data):
        magic, kind, items, size, check = struct.unpack_from(HEADER, data, at)
        body = data[at + struct.calcsize(HEADER):at + struct.calcsize(HEADER) + size]
        if magic != MAGIC or len(body) != size or zlib.crc32(body) != check:
            raise ValueError(f"damaged record at byte {at}")
        at += struct.calcsize(HEADER) + size + 1
        if kind == INDEX:
            ids, lengths = np.frombuffer(zlib.decompress(body), "<i8").reshape(2, items)
        elif kind == COUNTS:
            shares = np.frombuffer(zlib.decompress(body), "<u4").astype(np.int64)
        else:
            bodies.append(body)
            sizes.append(items)
    for i in range(0, len(bodies), SIDE_BY_SIDE):
        part = sizes[i:i + SIDE_BY_SIDE]
        rows = decode_blocks(bodies[i:i + SIDE_BY_SIDE], max(part), shares).astype(np.uint16)
        flat += [row[:n] for row, n in zip(rows, part)]
    tokens = np.concatenate(flat) if flat else np.zeros(0, np.uint16)
    return ids, np.split(tokens, np.cumsum(lengths)[:-1])


class PartEncoder:
    """Encodes texts with a tokenizer, and each distinct part of them only once.

    Texts are parted by the split pattern of byte-level tokenizers. Where that
    could differ from the tokenizer's own parting, the tokenizer gets the whole
    text: for other kinds of tokenizer, for texts that hold one of its added
    tokens, and for characters that the two classify differently.
    """

    def __init__(self, definition: str, max_parts: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.max_parts = Tokenizer.from_str(definition), max_parts
        made = json.loads(definition)
        parting = made.get("pre_tokenizer") or {}
        self.by_parts = parting.get("type") == "ByteLevel" and parting.get("use_regex", True) and not (
            parting.get("add_prefix_space") or made.get("normalizer") or made.get("truncation") or made.get("padding"))
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.pattern, self.parts, self.seen, self.unlike = regex.compile(SPLIT_PATTERN), {}, set(), set()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(c.ids, np.uint16).tobytes() for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parted_alike(self, character: str) -> bool:
        text = f"a{character}1{character}!{character} "
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] == self.pattern.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as 16-bit numbers."""
        if not self.by_parts:
            return self._ids(texts)
        if len(self.parts) > self.max_parts:
            self.parts = {}
        parted = [self.pattern.findall(text) for text in texts]
        new = list(set(chain.from_iterable(parted)).difference(self.parts))
        self.parts.update(zip(new, self._ids(new)))
        characters = set().union(*new) - self.seen
        self.seen |= characters
        self.unlike.update(c for c in characters if not self._parted_alike(c))
        coded = [b"".join(map(self.parts.__getitem__, parts)) for parts in parted]
        for i, text in enumerate(texts):
            if any(token in text for token in self.added) or self.unlike and not self.unlike.isdisjoint(text):
                coded[i] = self._ids([text])[0]
        return coded


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0, file_bytes: int = 16 << 20
) -> None:
    """Encodes whole texts, each followed by ``end_id``, into files in ascending order of document id.

    Null texts count as empty. Rows without an id are written first, as id -1;
    repeated rows are each written, and an empty table gives no documents. A
    special token's name in a text becomes that token. Ids must fit in 16 bits.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = source.repartitionByRange(-(-total // file_bytes) or 1, "id").sortWithinPartitions("id")

    def encode(frames):
        encoder, end = PartEncoder(definition), np.array([end_id], np.uint16).tobytes()
        ids, documents = [], []
        for frame in frames:
            for i in range(0, len(frame), 256):
                part = frame.iloc[i:i + 256]
                ids.append(part["id"].to_numpy(np.int64))
                documents += [np.frombuffer(coded + end, np.uint16) for coded in encoder.encode(part["text"].tolist())]
        if ids:
            yield pd.DataFrame({"value": pack(np.concatenate(ids), documents)})

    ordered.mapInPandas(encode, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\n").text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers)."""

    def parse(frames):
        for frame in frames:
            for name, data in zip(frame["path"], frame["content"]):
                ids, documents = unpack(data)
                sizes = np.array([len(d) for d in documents], np.int64)
                sums = [zlib.crc32(d.astype("<u4").tobytes()) for d in documents]
                yield pd.DataFrame({"doc_id": ids, "file": name.rsplit("/", 1)[-1], "within": np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": sums})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    rows = stored(files.mapInPandas(parse, "doc_id long, file string, within long, n_tokens long, ids_crc32 long"))
    # one row a file: the only rows that one task orders
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before"))
    return rows.join(before, "file").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
