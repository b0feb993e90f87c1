"""Packing of tokenised documents into training sequences of several lengths.

Windows come in tiers, such as 256, 512 and 1,024 tokens.  A document goes to
the smallest tier that holds it; one longer than the longest tier first fills
whole windows of that tier.  The longest tier is packed first: a window
starts with the longest document left, and shorter ones, also of the tiers
below, fill its gap, the largest that fits first.  If none fits, one document
is cut so that the window is exactly full.  What remains is packed in shorter
windows in the same way.

Documents are dealt by hash into groups of a few megabytes, and each group is
packed on its own, so at most one window of a group needs padding.  The
windows of a tier are then dealt to training steps of equal numbers of tokens
and about equal attention cost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendscope.llm.corpus_counts import in_chunks, text_bytes
from spendscope.llm.token_ids import token_ids

GROUP_BYTES = 8 << 20
_BATCH_CHARS = 4 << 20

#: A run of tokens of one document: document number, first token, number of tokens.
Piece = tuple[int, int, int]


class _Pool:
    """Pieces by length; the largest one of at most a given length is found in constant time."""

    def __init__(self):
        self._by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._lengths = 0  # bit n is set while there are pieces of n tokens

    def __bool__(self) -> bool:
        return self._lengths > 0

    def add(self, piece: Piece) -> None:
        doc, start, length = piece
        self._by_length[length].append((doc, start))
        self._lengths |= 1 << length

    def take(self, length: int) -> Piece:
        pieces = self._by_length[length]
        doc, start = pieces.pop()
        if not pieces:
            self._lengths &= ~(1 << length)
        return doc, start, length

    def largest(self, most: int | None = None) -> int:
        """The length of the largest piece (of at most ``most`` tokens); 0 if there is none."""
        lengths = self._lengths if most is None else self._lengths & ((2 << most) - 1)
        return max(0, lengths.bit_length() - 1)

    def smallest(self) -> int:
        return (self._lengths & -self._lengths).bit_length() - 1


def pack_lengths(lengths: list[int], tiers: tuple[int, ...]) -> list[tuple[int, list[Piece]]]:
    """Windows, each with its tier and its pieces, that hold every token of documents of these lengths once.

    Every window is full, except for the last one.
    """
    tiers = tuple(sorted(set(tiers)))
    top, windows, pool = tiers[-1], [], _Pool()
    for doc, length in enumerate(lengths):
        whole = length - length % top
        windows += [(top, [(doc, start, top)]) for start in range(0, whole, top)]
        if length > whole:
            pool.add((doc, whole, length - whole))
    while pool:
        first = pool.largest()
        tier = tiers[bisect_left(tiers, first)]
        pieces, gap = [pool.take(first)], tier - first
        while gap and pool:
            fits = pool.largest(gap)
            if fits:
                pieces.append(pool.take(fits))
            else:
                doc, start, length = pool.take(pool.smallest())
                pieces.append((doc, start, gap))
                pool.add((doc, start + gap, length - gap))
            gap -= pieces[-1][2]
        windows.append((tier, pieces))
    return windows


def balanced_steps(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """The training step of each window.

    A step has windows of one tier, ``step_tokens`` tokens at most, and as
    many windows as the tier's other steps, give or take one.  Attention costs the square of
    a piece's length; costly windows are dealt out first, back and forth.
    """
    steps, first = [0] * len(windows), 0
    tiers = defaultdict(list)
    for number, (tier, pieces) in enumerate(windows):
        tiers[tier].append((-sum(length * length for _, _, length in pieces), number))
    for tier in sorted(tiers, reverse=True):
        count = -(-len(tiers[tier]) // max(1, step_tokens // tier))
        for rank, (_, number) in enumerate(sorted(tiers[tier])):
            turn, place = divmod(rank, count)
            steps[number] = first + (place if turn % 2 == 0 else count - 1 - place)
        first += count
    return steps


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    tiers: tuple[int, ...] = (256, 512, 1024),
    end_id: int = 0,
    step_tokens: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack the tokens of all documents, each followed by ``end_id``, into windows of the lengths ``tiers``.

    ``vocabulary`` is a file for the library tokenizers that this process can
    read.  Returns one row per piece: the id, ``start`` and ``length`` (the
    piece's place among its document's tokens), ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place in the sequence), ``window`` (the
    sequence's tier), ``step`` (the training step it is dealt to) and ``ids``
    (the tokens, 4 bytes each, lowest byte first).  Pieces of a sequence follow
    each other without gaps.  A sequence is as long as its window, but for one
    in every group of about 8 MB of text, which is to be padded.

    A null text counts as empty: it has only ``end_id``.  Rows with the same id
    are documents of their own.  The result depends on ids and texts alone.
    Other columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        data = file.read()
    groups = max(1, -(-text_bytes(docs, text_col) // GROUP_BYTES))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(id_col, "ascending"), (text_col, "ascending")]).combine_chunks()
        encoder, tokens = token_ids(data), []
        texts = table.column(text_col).cast(pa.large_string()).fill_null("")
        ends = np.cumsum(np.asarray(pa.compute.binary_length(texts)))
        cuts = [0, *(1 + np.flatnonzero(np.diff(ends // _BATCH_CHARS))).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            ids, sizes = encoder.encode(texts.slice(a, b - a).combine_chunks())
            tokens += np.split(ids, np.cumsum(sizes)[:-1])
        lengths = [len(x) + 1 for x in tokens]
        windows = pack_lengths(lengths, tiers)
        steps = balanced_steps(windows, step_tokens)
        group = table.column("_chunk")[0].as_py() << 32
        rows, ids = [], []
        for number, (tier, pieces) in enumerate(windows):
            offset = 0
            for doc, start, length in pieces:
                rows.append((doc, start, length, lengths[doc], group + number, offset, tier, group + steps[number]))
                last = start + length == lengths[doc]
                ids.append(tokens[doc][start : start + length].astype("<u4").tobytes() + last * end_id.to_bytes(4, "little"))
                offset += length
        doc, *others = np.array(rows, dtype=np.int64).T
        names = ["start", "length", "doc_tokens", "sequence_id", "offset", "window", "step"]
        columns = [table.column(id_col).take(pa.array(doc)), *map(pa.array, others), pa.array(ids, pa.binary())]
        return pa.table(columns, names=[id_col, *names, "ids"])

    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset", "window", "step"]
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            *(T.StructField(name, T.LongType()) for name in numbers),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return in_chunks(docs, [id_col, text_col], text_col, groups).groupBy("_chunk").applyInArrow(pack, schema)
