"""Hierarchical packing of documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each task tokenizes its documents and
packs them in pools of bounded size, so tokens never go through a shuffle.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from curbscore.execution import register_pickle_by_value
from curbscore.llm.tokenizing import TextEncoder
from curbscore.llm.words import RaggedArray, chunks

register_pickle_by_value(__name__)

_INT_COLUMNS = "doc_id start length doc_tokens sequence_id offset context_size step_id device".split()
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_POOL_DOCUMENTS = 50_000
_get_length = attrgetter("length")


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` of the document at index ``row`` in a pool."""

    length: int
    row: int
    start: int


def _assign_to_tiers(lengths: Iterable[int], tiers: Sequence[int]) -> list[list[Piece]]:
    """Split documents into pieces and return them sorted, bucketed by the smallest tier that fits."""
    pieces_by_tier: list[list[Piece]] = [[] for _ in tiers]
    for row, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            piece = Piece(min(tiers[-1], length - start), row, start)
            pieces_by_tier[bisect_left(tiers, piece.length)].append(piece)
    return [sorted(pieces) for pieces in pieces_by_tier]


def _fill_window(
    context_size: int, pending: list[list[Piece]], tiers: Sequence[int]
) -> list[Piece]:
    """Fill one context window with pending pieces from its own tier, then from smaller tiers.

    Greedily takes the longest piece that fits. If none fits, the shortest piece is split to fill
    the remaining space.
    """
    window, remaining = [], context_size
    for pieces in reversed(pending):
        while num_fitting := bisect_right(pieces, remaining, key=_get_length):
            window.append(pieces.pop(num_fitting - 1))
            remaining -= window[-1].length
    if remaining and any(pending):
        length, row, start = next(filter(None, pending)).pop(0)
        window.append(Piece(remaining, row, start))
        insort(
            pending[bisect_left(tiers, length - remaining)],
            Piece(length - remaining, row, start + remaining),
        )
    return window


def _attention_cost(window: list[Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _iter_training_steps(
    lengths: Iterable[int], tiers: Sequence[int], devices: int
) -> Iterator[tuple[int, list[tuple[int, list[Piece]]]]]:
    """Yield ``(context_size, [(device, window), ...])`` for each training step of a pool.

    A step holds windows of the same tier and similar cost. They are assigned to devices in snake
    order, so every device gets the same number of tokens and roughly the same attention cost.
    """
    pending = _assign_to_tiers(lengths, tiers)
    device_order = [*range(devices), *reversed(range(devices))]
    for context_size in reversed(tiers):
        windows = []
        while pending[-1]:
            windows.append(_fill_window(context_size, pending, tiers))
        pending.pop()
        windows.sort(key=_attention_cost, reverse=True)
        for step in batched(windows, devices * (tiers[-1] // context_size)):
            yield context_size, [
                (device_order[i % len(device_order)], window)
                for i, window in enumerate(step)
            ]


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """Tokenize documents and yield them in pools of roughly ``pool_tokens`` tokens."""
    pool, num_tokens = [], 0
    for chunk in chunks(batches):
        token_ids = encoder(chunk["text"])
        ids_with_eos = np.insert(
            token_ids.values, token_ids.offsets[1:], end_id
        ).astype("<u4", copy=False)
        pool += zip(
            chunk["doc_id"].to_pylist(),
            RaggedArray(ids_with_eos, token_ids.offsets + range(len(token_ids) + 1)),
        )
        num_tokens += len(ids_with_eos)
        if num_tokens >= pool_tokens or len(pool) >= _POOL_DOCUMENTS:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike[str],
    tiers: Sequence[int] = (512, 1024, 2048),
    end_id: int = 1,
    devices: int = 8,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences sized by ``tiers``.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the
    sequence's ``context_size``, ``step_id`` and ``device``, and the token ``ids`` as little-endian
    32-bit integers. Every token belongs to exactly one piece, and every sequence except the last
    of a pool is completely full. Sequence and step ids are unique but not consecutive.
    ``tokenizer_file`` only needs to exist on the driver.

    Null or empty text produces only the EOS token, and long text is first split into full windows.
    All rows are packed, including duplicates and rows with a null id. Pieces of equal length are
    ordered by row. Other columns are ignored, and empty input produces empty output.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or devices < 1:
        raise ValueError("packing needs positive context sizes and at least one device")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def iter_piece_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        if "encoder" not in tokenizer_bc.value:
            # Each task has one core, so tokenizer threads would only add memory overhead.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = TextEncoder(
                tokenizer_bc.value["definition"]
            )
        base_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(base_id)
        step_ids = count(base_id)
        for pool in _iter_token_pools(
            batches, tokenizer_bc.value["encoder"], end_id, pool_tokens
        ):
            for context_size, windows in _iter_training_steps(
                (len(ids) for _, ids in pool), tiers, devices
            ):
                step_id = next(step_ids)
                for device, window in windows:
                    sequence_id, offset = next(sequence_ids), 0
                    for length, row, start in window:
                        doc_id, token_ids = pool[row]
                        placement = (sequence_id, offset, context_size, step_id, device)
                        token_bytes = token_ids[start : start + length].tobytes()
                        yield doc_id, start, length, len(
                            token_ids
                        ), *placement, token_bytes
                        offset += length

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_piece_rows(batches), 1024):
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
