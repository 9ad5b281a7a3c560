"""Pack documents, in their stored order, into sequences of a fixed length.

The tokens of a run of documents form one stream, which is cut into windows.
Dynamic programming picks the cuts: a window costs its padding, and a cut
costs nothing between documents, a little after a sentence and more inside
one.  For the best cut before a given position only the cheapest start within
reach matters, and a monotone queue gives it at constant cost.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.tokens import encoder, sentence_closers

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, cut string"
)
# Tokens packed together; each run's last window may stay part empty.
RUN_TOKENS = 2_000_000
SENTENCE_CUT = 8.0
WORD_CUT = 64.0


def choose_cuts(ends: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """Positions that end the windows of a stream, the last of ``ends`` included.

    ``ends`` holds the ascending positions where a cut is possible, at most
    ``window`` apart, and ``costs`` what a cut there costs.  The sum of all
    padding and cut costs is the least possible.
    """
    total = [0.0] * (len(ends) + 1)
    before = [0] * (len(ends) + 1)
    at = [0, *ends.tolist()]
    price = [0.0, *costs.tolist()]
    # Candidate starts, by rising total[i] + at[i]: the front is the cheapest.
    queue: deque[int] = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > window:
            queue.popleft()
        i = queue[0]
        total[j] = total[i] + window - (at[j] - at[i]) + price[j]
        before[j] = i
        key = total[j] + at[j]
        while queue and total[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def possible_cuts(
    ids: np.ndarray, doc_ends: np.ndarray, closes_sentence: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut and at what cost.

    Stretches longer than half a window without any boundary get further
    places to cut, evenly spread.
    """
    sentence_ends = np.flatnonzero(closes_sentence[ids]) + 1
    ends = np.union1d(sentence_ends, doc_ends)
    starts = np.concatenate([[0], ends[:-1]])
    step = max(1, window // 8)
    long = np.flatnonzero(ends - starts > window // 2)
    extra = [np.arange(starts[i] + step, ends[i], step) for i in long]
    places = np.union1d(ends, np.concatenate(extra)) if extra else ends
    costs = np.where(np.isin(places, sentence_ends), SENTENCE_CUT, WORD_CUT)
    costs[np.isin(places, doc_ends)] = 0.0
    return places, costs


def _pack_run(
    docs: list[tuple[int, np.ndarray]], closes: np.ndarray, window: int, first_sequence: int
) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([len(ids) for _, ids in docs])
    doc_ends = np.cumsum(lengths)
    stream = np.concatenate([ids for _, ids in docs])
    places, costs = possible_cuts(stream, doc_ends, closes, window)
    cost_at = dict(zip(places.tolist(), costs.tolist(), strict=True))
    cuts = np.array(choose_cuts(places, costs, window))
    # Pieces lie between neighbouring ends of documents or windows.
    ends = np.union1d(cuts, doc_ends)
    starts = np.concatenate([[0], ends[:-1]])
    doc = np.searchsorted(doc_ends, starts, side="right")
    sequence = np.searchsorted(cuts, starts, side="right")
    window_starts = np.concatenate([[0], cuts[:-1]])
    raw = memoryview(stream.astype("<u4", copy=False)).cast("B")
    kinds = {0.0: "document", SENTENCE_CUT: "sentence", WORD_CUT: "word"}
    rows = pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([docs[d][0] for d in doc], pa.int64()),
            "start": starts - (doc_ends - lengths)[doc],
            "length": ends - starts,
            "ids_crc32": pa.array(
                [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)],
                pa.int64(),
            ),
            "doc_tokens": lengths[doc],
            "sequence_id": first_sequence + sequence,
            "offset": starts - window_starts[sequence],
            "cut": [kinds[cost_at.get(int(e), 0.0)] for e in ends],
        }
    )
    return rows, first_sequence + len(cuts)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """One row per piece of a document: where it starts in its document, its
    length and checksum, and the sequence and offset where it lies.

    Documents keep their stored order and no text is shuffled: each task packs
    the rows it reads, about ``RUN_TOKENS`` at a time, so memory doesn't grow
    with the input.  ``end_id`` follows each document; null and empty texts
    are that id alone.  A repeated row is packed again.  ``cut`` says what ends
    at the end of the piece: a document, a sentence, or neither.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closes = encoder(tokenizer_path).encode, sentence_closers(tokenizer_path)
        run: list[tuple[int, np.ndarray]] = []
        tokens, sequence = 0, None
        for batch in batches:
            for doc_id, text, part in zip(*batch.columns, strict=True):
                if sequence is None:
                    sequence = part.as_py() << 40
                ids = np.append(encode(text.as_py()), np.uint32(end_id))
                run.append((doc_id.as_py(), ids))
                tokens += len(ids)
                if tokens >= RUN_TOKENS:
                    rows, sequence = _pack_run(run, closes, window, sequence)
                    yield rows
                    run, tokens = [], 0
        if run:
            yield _pack_run(run, closes, window, sequence)[0]

    chosen = docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
    return chosen.mapInArrow(pack, PIECES)
