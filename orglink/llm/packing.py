"""Packing of documents into training sequences of several permitted lengths.

Documents are cut where they exceed the longest sequence, and the pieces are packed largest
first.  A piece goes to the open bin that it fills best.  If none has room, a new bin opens
with the length that costs least for each byte that the pieces still waiting can fill; in the
end every bin shrinks to the shortest permitted length that holds its contents.  Pieces are
dealt over independent tasks; a task leaves at most a few bins less than full.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orglink.llm.corpus import partitions, read_corpus, whole_text

# Permitted sequence lengths, in bytes with an end mark after each document.
LENGTHS = (2048, 4096, 8192, 16384)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers, and attention that grows with the square."""
    return length * (1 + length / 65536)


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of the given sizes (1 to the longest length): bin, place in it, and its length.

    Equal sizes are packed in the order given.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    waiting = np.bincount(sizes, minlength=lengths[-1] + 1)
    distinct = [int(s) for s in np.flatnonzero(waiting)]
    bins = np.zeros(len(sizes), dtype=np.int64)
    starts = np.zeros(len(sizes), dtype=np.int64)
    used: list[int] = []
    held: list[int] = []
    rooms: list[int] = []
    open_bins: dict[int, list[int]] = {}

    def filled(length: int, size: int) -> int:
        """What a new bin of this length would hold: the piece, then ever the largest that fits."""
        total, taken = size, {size: 1}
        while (at := bisect_left(distinct, length - total + 1) - 1) >= 0:
            while at >= 0 and waiting[distinct[at]] <= taken.get(distinct[at], 0):
                at -= 1
            if at < 0:
                break
            other = distinct[at]
            count = min((length - total) // other, int(waiting[other]) - taken.get(other, 0))
            taken[other] = taken.get(other, 0) + count
            total += count * other
        return total

    for piece in order:
        size = int(sizes[piece])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        else:
            fitting = [n for n in lengths if n >= size]
            room = min(fitting, key=lambda n: (sequence_cost(n) / filled(n, size), n))
            chosen = len(used)
            used.append(0)
            held.append(room)
        bins[piece], starts[piece] = chosen, used[chosen]
        used[chosen] += size
        waiting[size] -= 1
        if not waiting[size]:
            del distinct[bisect_left(distinct, size)]
        if room > size:
            if room - size not in open_bins:
                open_bins[room - size] = []
                insort(rooms, room - size)
            open_bins[room - size].append(chosen)
    shrunk = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, dtype=np.int64)
    return bins, starts, shrunk[bins]


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place every byte of every document in a sequence of a permitted length.

    Returns one row per piece: doc_id, piece_start and piece_size (UTF-8 bytes of the text; the
    last piece counts one more for the end mark), bin, bin_length and bin_start.  A null text is
    empty and takes the end mark alone.  Rows with the same id, or none, are packed each for
    itself.  Other columns are ignored and an empty table gives an empty result.
    """
    longest = max(lengths)
    size = F.octet_length(whole_text()) + 1
    pieces = docs.select("doc_id", size.cast("long").alias("__size")).select(
        "doc_id", "__size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__size") - 1, F.lit(longest).cast("long"))).alias("piece_start")
    ).select(
        "doc_id", "piece_start", F.least(F.col("__size") - F.col("piece_start"), F.lit(longest)).alias("piece_size"),
        F.pmod(F.xxhash64("doc_id", "piece_start", "__size"), F.lit(partitions(docs.sparkSession))).alias("__task"),
    )

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece_start", "piece_size"], ignore_index=True)
        bins, starts, chosen = pack(rows["piece_size"].to_numpy(), lengths)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "piece_start": rows["piece_start"], "piece_size": rows["piece_size"],
            "bin": bins + (int(key[0]) << 32), "bin_length": chosen, "bin_start": starts,
        })

    doc_type = dict(docs.dtypes)["doc_id"]
    return pieces.groupBy("__task").applyInPandas(
        packed, f"doc_id {doc_type}, piece_start long, piece_size long, bin long, bin_length int, bin_start int"
    )


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences for the ``documents`` table."""
    return pack_documents(read_corpus(spark, folder, "documents"))
