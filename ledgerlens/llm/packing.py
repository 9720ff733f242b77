"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Linear grouping: the large lengths are dealt into groups of equal cardinality and rounded up to
their group's largest, so few sizes remain. The configurations of one sequence are optimised over
those sizes. Actual documents then take the places of the rounded ones, and small documents go
where they fit best. All of this needs only the number of pieces of each length, which is as
small for a petabyte as for a page; documents look up their places by length and rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.pretokens import encoder as shared_encoder
from ledgerlens.llm.shared import kept, map_texts, slices

# Groups of large lengths, and the share of a sequence up to which a length counts as small.
GROUPS = 4096
SMALL_SHARE = 1 / 3


@dataclass
class Place:
    """`times` sequences from `sequence` on, which each take the next piece of this length at `offset`."""

    length: int
    rank: int
    times: int
    sequence: int
    offset: int


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size (descending) fill one sequence best, larger ones first.

    Sets of reachable fills are bit sets, built from the smallest size up.
    """
    fills = [1]
    room = (1 << (capacity + 1)) - 1
    for size, n in zip(reversed(sizes), reversed(left), strict=True):
        reach, step = fills[-1], 1
        n = min(n, capacity // size)
        while n:
            step = min(step, n)
            reach |= (reach << (size * step)) & room
            n, step = n - step, step * 2
        fills.append(reach)
    target, chosen = fills[-1].bit_length() - 1, []
    for i, (size, n) in enumerate(zip(sizes, left, strict=True)):
        below = fills[len(sizes) - i - 1]
        take = next(k for k in range(min(n, target // size), -1, -1) if below >> (target - k * size) & 1)
        chosen.append(take)
        target -= take * size
    return chosen


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> tuple[list[Place], int]:
    """Places for counts[length] pieces of each length, and the number of sequences."""
    large = sorted((x for x in counts if x > capacity * SMALL_SHARE), reverse=True)
    total = sum(counts[x] for x in large)
    each = max(1, -(-total // groups))
    members: list[list[list[int]]] = []  # per group: [length, pieces left], longest first
    room = 0
    for length in large:
        n = counts[length]
        if room < each / 2:
            room = 0  # over half full: better begin a group than round this length up
        while n:
            if not room and not (members and members[-1][0][0] == length):
                members.append([])
            room = room or each
            take = min(n, room)
            members[-1].append([length, take])
            n, room = n - take, room - take
    sizes = [g[0][0] for g in members]
    left = [sum(n for _, n in g) for g in members]
    used: dict[int, int] = defaultdict(int)
    places: list[Place] = []
    open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
    sequences = 0

    def put(length: int, times: int, first: int, offset: int) -> None:
        places.append(Place(length, used[length], times, first, offset))
        used[length] += times

    while any(left):
        alive = [i for i, n in enumerate(left) if n]
        chosen = best_configuration([sizes[i] for i in alive], [left[i] for i in alive], capacity)
        slots = [i for i, k in zip(alive, chosen, strict=True) for _ in range(k)]
        repeats = min(left[i] // k for i, k in zip(alive, chosen, strict=True) if k)
        for i, k in zip(alive, chosen, strict=True):
            left[i] -= k * repeats
        # Actual pieces replace the rounded sizes, as many sequences at a time as have the same lengths.
        while repeats:
            taken: dict[tuple[int, int], int] = defaultdict(int)
            lengths = []
            for i in slots:
                at = next(j for j, (_, n) in enumerate(members[i]) if n - taken[i, j] > 0)
                taken[i, at] += 1
                lengths.append(members[i][at][0])
            times = min(repeats, *(members[i][j][1] // k for (i, j), k in taken.items()))
            for (i, j), k in taken.items():
                members[i][j][1] -= k * times
            for i in {i for i, _ in taken}:
                members[i] = [m for m in members[i] if m[1]]
            offset = 0
            for length in lengths:
                put(length, times, sequences, offset)
                offset += length
            if offset < capacity:
                open_by_room[capacity - offset].append((sequences, times))
            sequences, repeats = sequences + times, repeats - times

    rooms = sorted(open_by_room)
    for length in sorted((x for x in counts if x <= capacity * SMALL_SHARE), reverse=True):
        n = counts[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                first, times, free = sequences, max(1, n // (capacity // length)), capacity
                sequences += times
            else:
                free = rooms[at]
                first, times = open_by_room[free].pop()
                if not open_by_room[free]:
                    rooms.pop(at)
            take = min(n, times)
            put(length, take, first, capacity - free)
            for room, begin, many in ((free - length, first, take), (free, first + take, times - take)):
                if room and many:
                    if not open_by_room[room]:
                        bisect.insort(rooms, room)
                    open_by_room[room].append((begin, many))
            n -= take
    return places, sequences


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document's tokens, with their rank among the equally long ones of their task.

    Tokens of a text end with end_id. Only texts of more than `capacity` tokens are cut, into full
    pieces after a first one that may be shorter.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        described = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(described.value)
        task = TaskContext.get().partitionId()
        ranks: dict[int, int] = defaultdict(int)
        for batch in slices(batches, "text"):
            out = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.ids(text or "") + end
                n = len(ids) // 4
                start, length = 0, n if n <= capacity else n % capacity or capacity
                while start < n:
                    data = ids[4 * start : 4 * (start + length)]
                    out.append((row, start, length, zlib.crc32(data), ranks[length]))
                    ranks[length] += 1
                    start, length = start + length, capacity
            rows, starts, lengths, crcs, rank = (np.array(x, dtype=np.int64) for x in zip(*out, strict=True))
            numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(rows)), pa.array(numbers.astype(np.int32)), pa.array(starts),
                pa.array(lengths), pa.array(crcs), pa.array(np.full(len(rows), task, dtype=np.int64)), pa.array(rank)],
                names=schema.names)

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "task", "rank"))])
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).transform(map_texts, tokenise, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, *, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece (from 0), start (tokens of the document before it), length, ids_crc32
    (of the little-endian 32-bit ids), sequence_id and offset (its place there, without gaps).

    Every row of docs is packed, repeated rows and null ids too. A null or empty text is one end token.
    Other columns are left out; an empty table gives no rows. Texts are read once and never shuffled. The
    driver sees one count per length, at most `capacity` of them.
    """
    pieces = kept(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, _ = plan(counts, capacity)
    places.sort(key=lambda p: (p.length, p.rank))
    table = docs.sparkSession.sparkContext.broadcast(
        np.array([(p.length, p.rank, p.sequence, p.offset) for p in places], dtype=np.int64).reshape(-1, 4))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets = table.value.T
        keys = (lengths << 48) | ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) | rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                names=schema.names)

    ranked = pieces.join(before, ["length", "task"]).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    schema = T.StructType([*ranked.schema.fields[:-1], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.transform(map_texts, place, schema)
