"""Packing tokenized documents into fixed-length training sequences.

Documents become token ids and a closing separator; overlong ones are first
cut into full windows, and the pieces are packed best-fit decreasing: each
piece, longest first, goes to the open sequence that it fills most tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.frames import Scratch, row_slices
from cardstream.llm.piece_counts import byte_level_pieces

#: Pieces packed together by one task; what a group cannot fill is at most a
#: few half-empty sequences among thousands.
GROUP_PIECES = 8192

#: Documents whose tokens a task holds at once.
ROWS_AT_ONCE = 256

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree.

    Leaf ``c`` counts the sequences with ``c`` free tokens and inner nodes sum
    their leaves, so the tightest fit for a piece is the leftmost non-empty
    leaf from its length on, found in two walks of the tree's height.
    """

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.at: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, change: int) -> None:
        node = self.width + free
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, used: int, free: int) -> None:
        if free:
            self.at[free].append((sequence, used))
            self._add(free, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The sequence with the least room for ``length`` tokens, its used
        and its free tokens; None when no open one has the room."""
        node = self.width + length
        while not self.count[node]:
            while node & 1:  # a right child: go up until a right sibling exists
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.width
        self._add(free, -1)
        sequence, used = self.at[free].pop()
        return sequence, used, free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    numbers, offsets = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64")
    sequences, opened = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        number, used, free = sequences.take(length) or (opened, 0, capacity)
        opened += number == opened
        numbers[i], offsets[i] = number, used
        sequences.put(number, used + length, free - length)
    return numbers, offsets


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, separator: int = 0,
           id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens.

    ``tokenizer`` is a byte-level ``tokenizer.json`` readable by every worker;
    special tokens written out in a text become their ids.  A null text is an
    empty one and has the separator only.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in (part for b in batches for part in row_slices(b, ROWS_AT_ONCE)):
            of, rows, tokens = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), separator).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    of.append(row)
                    rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if keep_ids:
                        tokens.append(piece.astype("int32"))
            columns = [batch.column("id").take(pa.array(of, pa.int64()))]
            columns += [pa.array(column, pa.int64()) for column in np.array(rows, "int64").reshape(-1, 4).T]
            if keep_ids:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, *["ids"] * keep_ids])
    fields = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names)
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")) \
        .mapInArrow(cut, fields + (", ids array<int>" if keep_ids else ""))


def encoder(tokenizer: str):
    """A function from text to token ids (a numpy array).

    ``tiktoken`` is the faster library, but its pattern matching gives up with
    a ValueError on runs of about a million white-space characters; such texts
    are encoded by ``tokenizers``, which gives the same ids.
    """
    import json

    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as file:
        special = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=byte_level_pieces(tokenizer),
                                 special_tokens=special)
    slower: list[Tokenizer] = []  # read once a text needs it

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not slower:
                slower.append(Tokenizer.from_file(tokenizer))
            return np.array(slower[0].encode(text, add_special_tokens=False).ids, "u4")
    return encode


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, separator: int = 0,
         id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """One row per piece with the sequence that holds it.

    Columns of :func:`pieces` and ``sequence_id``, ``offset``: pieces of one
    sequence lie gapless from offset 0, and every token of every document lies
    in exactly one piece.  Sequence ids are unique but not dense.  Pieces are
    dealt to groups of about :data:`GROUP_PIECES` by a hash of their row number,
    each packed by one task, so no task sees more than its group, also where
    many rows are equal.  Rows that repeat an id are
    documents of their own; an empty table gives no sequences.
    """
    with Scratch(docs.sparkSession) as scratch:
        cut = scratch.store(pieces(docs, tokenizer, capacity, separator, id_col, text_col, keep_ids)
                            .withColumn("packed_by", F.monotonically_increasing_id()))
        groups = max(1, round(cut.count() / GROUP_PIECES))

        def fill(key: tuple, group: pa.Table) -> pa.Table:
            numbers, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
            return group.drop_columns("packed_by") \
                .append_column("sequence_id", pa.array((key[0].as_py() << 32) + numbers)) \
                .append_column("offset", pa.array(offsets))
        dealt = cut.withColumn("packed_by", F.pmod(F.xxhash64("packed_by"), F.lit(groups)))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cut.drop("packed_by").schema)
        return scratch.result(dealt.groupBy("packed_by").applyInArrow(
            fill, f"{schema}, sequence_id long, offset long"))
