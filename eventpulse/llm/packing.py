"""Pack tokenized documents into sequences of several context sizes, grouped into balanced steps.

This follows hierarchical balance packing (Yao et al., 2025). Short documents avoid the attention
cost of a long window, and work is balanced across the devices in each training step. Each task
packs its own input in bounded pools, so no tokens are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventpulse.llm.batches import Batches, iter_chunks
from eventpulse.llm.corpus import select_texts
from eventpulse.llm.tokenizing import ID_BYTES, Encoder, pack_ids

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "context": pa.int32(),
        "step_id": pa.int64(),
        "device": pa.int32(),
    }
)
_LENGTH_KEY = attrgetter("length")
# Approximate fixed memory overhead of each document in a pool, measured in tokens.
_DOCUMENT_OVERHEAD = 48
# Use large chunks because each distinct word is looked up once per chunk.
_CHUNK_BYTES = 1 << 21


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a document; ``ids`` holds the whole packed document."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = self._replace(
            start=self.start + length, length=self.length - length
        )
        return self._replace(length=length), remainder


@dataclass(frozen=True)
class Window:
    """One training sequence."""

    context: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    devices: int = 8,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence and a training step.

    Reads ``doc_id`` and ``text``. Each document is tokenized and terminated with ``end_id``; null
    text is treated as empty. Every row is packed, including duplicates and rows with a null id.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its ``ids`` as little-endian 32-bit integers. It sits at ``offset`` in
    ``sequence_id``, whose ``context`` is one of ``tiers``. All sequences are full except the last
    of each input partition. Sequences with the same ``step_id`` share a context size and give each
    ``device`` ``max(tiers)`` tokens; a partition's last step in each tier may be incomplete.
    """
    tiers = sorted(tiers)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_documents(batches: Batches) -> Iterator[Piece]:
        # Python workers reuse broadcast values across tasks, preserving the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        encode = tokenizer_bc.value["encoder"]
        end_bytes = pack_ids([end_id])
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encode(chunk["text"]).to_pylist()
            ):
                yield Piece(doc_id, ids + end_bytes, 0, len(ids) // ID_BYTES + 1)

    def pack_partitions(batches: Batches) -> Batches:
        for partition, group in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            steps = plan_steps(tokenize_documents(group), tiers, devices, pool_tokens)
            for rows in batched(
                _iter_piece_rows(steps, devices, first_id=partition << 32), 1024
            ):
                yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)

    texts = select_texts(docs).withColumn("partition", F.spark_partition_id())
    return texts.mapInArrow(pack_partitions, from_arrow_schema(_PIECE_SCHEMA))


def build_training_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Assemble the pieces from ``pack_documents`` into one row per sequence.

    Returns ``step_id``, ``device``, ``sequence_id``, ``context``, the packed ``ids`` right-padded
    with ``pad_id`` to the context size, and the ordered ``doc_ids`` and ``lengths`` of the pieces,
    which a trainer uses to build its attention mask.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    group_keys = ["step_id", "device", "sequence_id", "context"]
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, F.col("context") * ID_BYTES, F.lit(pack_ids([pad_id]))
    )
    return (
        pieces.groupBy(group_keys)
        .agg(sorted_pieces.alias("pieces"))
        .select(*group_keys, padded_ids, "pieces.doc_id", "pieces.length")
        .toDF(*group_keys, "ids", "doc_ids", "lengths")
    )


def plan_steps(
    documents: Iterable[Piece], tiers: Sequence[int], devices: int, pool_tokens: int
) -> Iterator[Sequence[Window]]:
    """Group windows into steps by tier and similar attention cost, highest cost first in a step."""
    pending_by_tier: dict[int, list[Window]] = {context: [] for context in tiers}
    for windows in _pack_pools(documents, tiers, pool_tokens):
        for window in windows:
            pending_by_tier[window.context].append(window)
        for context, pending in pending_by_tier.items():
            pending.sort(key=attrgetter("attention_cost"), reverse=True)
            windows_per_step = devices * (tiers[-1] // context)
            num_ready = len(pending) - len(pending) % windows_per_step
            yield from batched(pending[:num_ready], windows_per_step)
            del pending[:num_ready]
    yield from filter(None, pending_by_tier.values())


def _pack_pools(
    documents: Iterable[Piece], tiers: Sequence[int], pool_tokens: int
) -> Iterator[list[Window]]:
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        if (
            num_tokens := num_tokens + document.length + _DOCUMENT_OVERHEAD
        ) >= pool_tokens:
            *full_windows, last_window = fill_windows(pool, tiers)
            yield full_windows
            pool, num_tokens = last_window.pieces, 0
    yield fill_windows(pool, tiers)


def fill_windows(pool: Iterable[Piece], tiers: Sequence[int]) -> list[Window]:
    """Pack pieces into windows, longest tier first. Every window except the last is full.

    Each piece belongs to the shortest tier that fits it. The longest pending piece starts a window
    in its tier, and the remaining capacity is filled greedily with the longest pieces that fit,
    from that tier or shorter ones. A piece is split to fill a window only when none fits.
    """
    pending = []
    for piece in pool:
        while piece.length > tiers[-1]:
            head, piece = piece.cut(tiers[-1])
            pending.append(head)
        pending.append(piece)
    pending.sort(key=_LENGTH_KEY)

    windows = []
    while pending:
        free_tokens = context = tiers[bisect_left(tiers, pending[-1].length)]
        pieces = []
        while free_tokens and pending:
            if num_fitting := bisect_right(pending, free_tokens, key=_LENGTH_KEY):
                piece = pending.pop(num_fitting - 1)
            else:
                piece, remainder = pending.pop(0).cut(free_tokens)
                insort(pending, remainder, key=_LENGTH_KEY)
            pieces.append(piece)
            free_tokens -= piece.length
        windows.append(Window(context, pieces))
    return windows


def _iter_piece_rows(
    steps: Iterable[Sequence[Window]], devices: int, first_id: int
) -> Iterator[tuple]:
    """Yield piece rows with step and sequence ids, assigning windows to devices in snake order."""
    sequence_ids = count(first_id)
    device_order = [*range(devices), *reversed(range(devices))]
    for step_id, step in enumerate(steps, first_id):
        for window_idx, window in enumerate(step):
            sequence_id, offset = next(sequence_ids), 0
            placement = (
                window.context,
                step_id,
                device_order[window_idx % len(device_order)],
            )
            for doc_id, ids, start, length in window.pieces:
                piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                yield doc_id, start, length, piece_ids, len(
                    ids
                ) // ID_BYTES, sequence_id, offset, *placement
                offset += length
