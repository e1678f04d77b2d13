"""Byte-level BPE encoding and decoding of whole documents.

A text is parted by a split pattern and each part is encoded on its own. Texts
longer than a chunk are cut into overlapping chunks that are parted in
parallel. A chunk may start inside a part, but its boundaries soon fall
together with those of the chunk before it: from the first boundary that both
have in their overlap on, the parts are the same, and the chunks are stitched
there.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable
from itertools import chain

import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lapsekit.llm.frames import schema

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """A rank file: one base64 token and its rank a line. Read where the job is started and sent with its tasks."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as f:
            self.lines = f.read()
        self.pattern = pattern
        self.opened = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": None}

    def open(self) -> tuple[tiktoken.Encoding, dict[int, bytes]]:
        if self.opened is None:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.lines.splitlines())}
            encoding = tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
            self.opened = encoding, {rank: token for token, rank in ranks.items()}
        return self.opened


def chunk_parts(text: str, pattern, encode: Callable[[str], list[int]], start: int, zones: list[tuple[int, int]]):
    """Encodes a chunk; returns its ids and, per zone of absolute offsets, each boundary with the ids before it.

    Only boundaries after a character that is not white space count: the
    pattern looks ahead over white space, so a run of it may part otherwise.
    """
    ids, marks = [], [{} for _ in zones]
    for match in pattern.finditer(text):
        ids += encode(match.group())
        at = start + match.end()
        for (low, high), found in zip(zones, marks):
            if low <= at < high and not text[match.end() - 1].isspace():
                found[at] = len(ids)
    return ids, marks


def stitch(chunks: list[tuple[list[int], dict[int, int], dict[int, int]]]) -> list[int] | None:
    """Joins (ids, boundaries of the head, boundaries of the tail) of successive chunks; None if two don't meet."""
    out, begin = [], 0
    for (ids, _, tail), after in zip(chunks, [*chunks[1:], None]):
        if after is None:
            return out + ids[begin:]
        meet = min(tail.keys() & after[1].keys(), default=None)
        if meet is None:
            return None
        out += ids[begin:tail[meet]]
        begin = after[1][meet]
    return out


def map_ids(
    docs: DataFrame, vocabulary: Vocabulary, columns: str, finish: Callable, id_col: str = "doc_id",
    text_col: str = "text", chunk_chars: int = 65_536, overlap_chars: int = 2_048,
) -> DataFrame:
    """Encodes every document and returns ``finish(ids, tokens)`` as ``columns`` (DDL) beside its id.

    ``tokens`` maps an id to its bytes. Null texts are encoded as empty ones;
    repeated rows are each returned.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    out = schema(source.schema["id"].dataType, id_col, columns)
    names, types = out.names[1:], [to_arrow_type(f.dataType) for f in out.fields[1:]]

    def whole(batches):
        encoding, tokens = vocabulary.open()
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                rows = [finish(encoding.encode_ordinary(t), tokens) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=[id_col, *names]
                )

    def encode_chunks(frames):
        encoding, _ = vocabulary.open()
        pattern, known = regex.compile(vocabulary.pattern), {}

        def encode(part):
            if (ids := known.get(part)) is None:
                if len(known) > 200_000:
                    known.clear()
                ids = known[part] = encoding.encode_ordinary(part)
            return ids

        for frame in frames:
            rows = []
            for text, k in zip(frame["text"], frame["k"]):
                start = k * chunk_chars
                zones = [(start, start + overlap_chars), (start + chunk_chars, start + chunk_chars + overlap_chars)]
                ids, marks = chunk_parts(text, pattern, encode, start, zones)
                rows.append((ids, *(list(chain.from_iterable(m.items())) for m in marks)))
            yield frame.assign(**dict(zip(("ids", "head", "tail"), (pd.Series(c, dtype=object) for c in zip(*rows)))))

    def join_chunks(frame):
        encoding, tokens = vocabulary.open()
        frame = frame.sort_values("k")
        copies = int((frame["k"] == 0).sum())
        frame = frame.iloc[::copies]
        pairs = [[dict(zip(m[::2], m[1::2])) for m in map(list, row)] for row in zip(frame["head"], frame["tail"])]
        ids = stitch([(list(i), *marks) for i, marks in zip(frame["ids"], pairs)])
        if ids is None:  # a part longer than an overlap: encode the text in one piece
            ids = encoding.encode_ordinary("".join(t[:chunk_chars] for t in frame["text"]))
        row = dict(zip(names, finish(ids, tokens)))
        return pd.DataFrame([{id_col: frame["id"].iloc[0]} | row] * copies, columns=out.names)

    short = source.where(F.length("text") <= chunk_chars).mapInArrow(whole, out)
    last = F.floor((F.length("text") - 1) / chunk_chars)
    chunks = (
        source.where(F.length("text") > chunk_chars)
        .select("id", F.xxhash64("text").alias("hash"), "text", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
        .select("id", "hash", "k", F.expr(f"substring(text, int(k * {chunk_chars} + 1), {chunk_chars + overlap_chars})").alias("text"))
    )
    parts = schema(source.schema["id"].dataType, "id", "hash long, k long, text string, ids array<int>, head array<int>, tail array<int>")
    long = chunks.repartition("id", "hash", "k").mapInPandas(encode_chunks, parts).groupBy("id", "hash").applyInPandas(join_chunks, out)
    return short.union(long)


def decode(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    """The bytes that the ids stand for."""
    return b"".join(map(tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", **chunks) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every document."""
    return map_ids(docs, vocabulary, "n_tokens long, token_ids array<int>", lambda ids, _: (len(ids), ids), id_col, text_col, **chunks)


def encoding_digests(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", **chunks) -> DataFrame:
    """Per document: ``n_tokens``, and SHA-256 of its decimal ids joined by spaces and of the bytes decoded from them."""

    def finish(ids, tokens):
        written = " ".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(decode(ids, tokens)).hexdigest()

    return map_ids(docs, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", finish, id_col, text_col, **chunks)
