"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and the middle
moves to the end. Cuts fall between units: runs of ASCII letters, or single
other characters. An indexable skip list over the text finds them: its lowest
lane has one node for every ``NODE_BYTES`` of text, each lane above joins
``FANOUT`` nodes of the one below, and all nodes carry how many units and how
many code points they span. Going down the lanes by these widths leads to the
one node that holds a cut; only there are single units looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_PERCENT = 10  # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those whose suffix comes first
NODE_BYTES = 4096
FANOUT = 16
PIECE_NODES = 256

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FIRST_BYTE = np.ones(256, dtype=bool)  # of a code point, in UTF-8
_FIRST_BYTE[128:192] = False


class UnitIndex:
    """A skip list over the units of a UTF-8 text. ``units`` is their number."""

    def __init__(self, text: bytes):
        self.bytes = np.frombuffer(text, dtype=np.uint8)
        size = NODE_BYTES * PIECE_NODES
        pieces = [self._widths(at, at + size) for at in range(0, len(text), size)]
        self.lanes = [np.concatenate(pieces) if pieces else np.zeros((0, 2), dtype=np.int64)]
        while len(self.lanes[-1]) > FANOUT:
            below = self.lanes[-1]
            self.lanes.append(np.add.reduceat(below, np.arange(0, len(below), FANOUT)))
        self.units = int(self.lanes[-1][:, 0].sum())

    def _starts(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Where units and where code points begin within some bytes."""
        part = self.bytes[first:last]
        letter = _LETTER[part]
        goes_on = np.empty_like(letter)
        goes_on[1:] = letter[1:] & letter[:-1]
        goes_on[:1] = letter[:1] & (first > 0 and _LETTER[self.bytes[first - 1]])
        points = _FIRST_BYTE[part]
        return points & ~goes_on, points

    def _widths(self, first: int, last: int) -> np.ndarray:
        """``(units, code points)`` that begin in each node of some bytes."""
        starts = np.stack(self._starts(first, last), axis=1)
        return np.add.reduceat(starts, np.arange(0, len(starts), NODE_BYTES), dtype=np.int64)

    def find(self, rank: int) -> tuple[int, int]:
        """``(byte offset, code points before it)`` of the place after ``rank`` units."""
        if rank >= self.units:
            return len(self.bytes), int(self.lanes[-1][:, 1].sum())
        node, points = 0, 0
        for lane in reversed(self.lanes):
            node *= FANOUT
            while rank >= lane[node, 0]:
                rank -= int(lane[node, 0])
                points += int(lane[node, 1])
                node += 1
        at = node * NODE_BYTES
        units, code_points = self._starts(at, at + NODE_BYTES)
        inside = int(np.flatnonzero(units)[rank])
        return at + inside, points + int(np.count_nonzero(code_points[:inside]))


def rearrange(text: bytes, draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, bytes]:
    """``(units, form, code points of prefix, of middle, output)``; ``draws`` are random numbers for both cuts and the form."""
    index = UnitIndex(text)
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - PLAIN_PERCENT:
        return index.units, "plain", None, None, text
    first, last = sorted(draw % (index.units + 1) for draw in draws[:2])
    (a, before_middle), (b, before_suffix) = index.find(first), index.find(last)
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        form, output = "spm", suffix + prefix + middle
    else:
        form, output = "psm", prefix + suffix + middle
    return index.units, form, before_middle, before_suffix - before_middle, output


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    psm, spm = (F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), marks, 3) for marks in ("<S>|<M>", "<P>|<M>"))
    return (
        F.when(form == "psm", F.concat(psm[0], psm[2], psm[1]))
        .when(form == "spm", F.concat(spm[1], spm[2], spm[0]))
        .otherwise(output)
    )


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs(doc_id, text)``.

    ``n`` counts the text's units; the two lengths are in code points. ``form``
    is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``
    (left as it is, lengths null): a share of all texts, empty or null ones,
    and those that hold a marker already. Cuts and form depend on ``seed`` and
    ``doc_id`` alone, so every run gives the same output.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for at in range(0, len(batch), 500):
                rows = zip(texts.slice(at, 500), batch.column("draws").slice(at, 500).to_pylist())
                done = zip(*[rearrange(text.as_py() or b"", draws) for text, draws in rows])
                columns = [pa.array(list(values), kind) for values, kind in zip(done, kinds)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, 500), *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", draws.alias("draws"))
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged, with digests of the output and of the text rebuilt from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )
