"""Token counts by greedy longest match, without building the tokens.

Words are cut greedily into the longest vocabulary pieces.  An automaton over
the vocabulary's trie does it in one pass: when the next byte has no edge,
the node's failure link says where reading goes on after the pieces that are
now certain, and a precomputed count says how many pieces that were.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class PieceCounter:
    """Counts the greedy pieces of a word over a vocabulary of byte strings.

    A word that the vocabulary cannot spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        edges: dict[int, int] = {}
        final = {0: False}
        children: dict[int, list[tuple[int, int]]] = {0: []}
        for piece in pieces:
            node = 0
            for byte in piece:
                to = edges.get(node << 8 | byte)
                if to is None:
                    to = edges[node << 8 | byte] = len(final)
                    final[to] = False
                    children[node].append((byte, to))
                    children[to] = []
                node = to
            final[node] = node > 0
        # popped[v] pieces are certain when reading stops at node v, and the
        # bytes left over lead to fail[v]; -1 when v's bytes can't be spelled.
        fail, popped = [-1] * len(final), [0] * len(final)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, to in children[node]:
                queue.append(to)
                if final[to]:
                    fail[to], popped[to] = 0, 1
                    continue
                back, count = fail[node], popped[node]
                while back >= 0 and back << 8 | byte not in edges:
                    back, count = fail[back], count + popped[back]
                if back >= 0:
                    fail[to], popped[to] = edges[back << 8 | byte], count
        self.edges, self.fail, self.popped = edges, fail, popped

    def count(self, word: bytes) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word:
            to = edges.get(node << 8 | byte)
            while to is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
                to = edges.get(node << 8 | byte)
            node = to
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


def byte_level_pieces(path: str) -> dict[bytes, int]:
    """Vocabulary of a byte-level ``tokenizer.json``: the bytes of each piece
    and its id.  Such files write every byte as one printable character:
    itself where it is printable, else the next free one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items()
            if piece not in special}


def piece_counts(text: Column | str, vocabulary: str) -> Column:
    """Struct of ``n_words`` and ``n_tokens`` of a text column.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json`` that every
    worker can read.  Words are the runs between ASCII white space; each is
    read with one leading blank, as such vocabularies store word starts, and
    white space itself counts nothing.  A null or empty text has zero of both.
    """
    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(byte_level_pieces(vocabulary))
        known: dict[bytes, int] = {}
        for texts in batches:
            rows = []
            for t in texts:
                words = t.encode().split() if t else []
                total = 0
                for word in words:
                    n = known.get(word)
                    if n is None:
                        n = counter.count(b" " + word)
                        if len(known) < CACHED_WORDS:
                            known[word] = n
                    total += n
                rows.append((len(words), total))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])
    return count(F.col(text) if isinstance(text, str) else text)


#: Words whose counts a task remembers.
CACHED_WORDS = 500_000
