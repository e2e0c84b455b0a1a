"""Remove repeated passages: every byte inside a 100-byte string that also starts earlier.

Tasks cut each text into stretches of neighbouring 100-byte windows that share their least
16-byte hash. Equal windows have equal least hashes, so all places where a string repeats meet
in one bucket, whatever document they come from, and each window is sent once. Equal stretches
are folded where they meet. A bucket then sorts the suffixes of its different stretches in two
stages and compares neighbours: windows whose common prefix reaches 100 bytes are equal, and
all but the earliest are marked. The marks return to their documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.suffixes import shares_prefix, suffix_array, words_at
from reelspark.sources.tables import read_table

WINDOW, GRAM = 100, 16
#: Bytes of text cut at once, and bytes of input per bucket.
CHUNK, BUCKET = 4_000_000, 4_000_000
#: Windows hashed at once: few enough for their hashes to stay in the processor's cache.
BLOCK = 16_384

STRETCHES = "bucket int, n long, key binary, doc binary, start binary, windows binary, loops binary, size long, text binary"
MARKS = "id long, start long, end long"


def _packed(values: np.ndarray | bytes) -> bytes:
    return pa.Codec("zstd", compression_level=5).compress(values, asbytes=True)


def _unpacked(packed: pd.Series, counts: pd.Series, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [pa.decompress(p, decompressed_size=int(n) * size, codec="zstd", asbytes=True) for p, n in zip(packed, counts)]
    return np.frombuffer(b"".join(parts), dtype=kind)


def least_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the data, the least hash of its grams, and whether its first gram has it."""
    words, span = words_at(data), WINDOW - GRAM + 1
    least = np.empty(len(data) - WINDOW + 1, dtype=np.uint64)
    leads = np.empty(len(least), dtype=bool)
    for at in range(0, len(least), BLOCK):
        n = min(BLOCK, len(least) - at) + span - 1
        grams = words[at: at + n] * np.uint64(0x9E3779B97F4A7C15)
        grams = (grams ^ (grams >> np.uint64(32))) + words[at + 8: at + n + 8]
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        first, width = grams, 1
        while 2 * width <= span:
            grams = np.minimum(grams[:-width], grams[width:])
            width *= 2
        part = np.minimum(grams[: n - span + 1], grams[span - width:])
        least[at: at + BLOCK], leads[at: at + BLOCK] = part, first[: len(part)] == part
    return least, leads


def stretches(ids: np.ndarray, offsets: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Key, document, start in the document, number of windows, place in the joined texts, and loops.

    ``offsets`` gives where each text starts in its document. A stretch loops if it goes on after
    a window that starts with the least gram: the gram comes again, so windows of the stretch may
    equal each other.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    keys, leads = least_hashes(data)
    # no window starts in the last 99 bytes of a text
    inside = np.ones(len(data), dtype=bool)
    inside[np.maximum((begins + sizes)[:, None] - np.arange(1, WINDOW), 0)] = False
    inside = inside[: len(keys)]
    new = np.append(True, keys[1:] != keys[:-1])
    new[begins[begins < len(keys)]] = True
    place = np.flatnonzero(new & inside)
    owner = np.searchsorted(begins, place, side="right") - 1
    windows = np.minimum(np.append(place[1:], len(keys)), (begins + sizes)[owner] - WINDOW + 1) - place
    goes_on = leads & inside
    goes_on[place + windows - 1] = False
    return (keys[place], ids[owner], place - begins[owner] + offsets[owner], windows, place, np.logical_or.reduceat(goes_on, place))


def fold_equal(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, windows: np.ndarray,
               places: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of equal stretches, and the others, whose windows all repeat an earlier one."""
    order = np.lexsort((starts, docs, keys))
    shared = np.append(keys[order[1:]] == keys[order[:-1]], False)
    shared |= np.append(False, shared[:-1])
    first, repeats = np.ones(len(keys), dtype=bool), []
    seen: dict[tuple[int, bytes], int] = {}
    for i in order[shared]:
        name = (int(keys[i]), text[places[i]: places[i] + windows[i] + WINDOW - 1])
        if seen.setdefault(name, i) != i:
            first[i] = False
            repeats.append(i)
    return np.flatnonzero(first), np.array(repeats, dtype=np.int64)


def _pieces(ids: Iterator[int], texts: Iterator[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Documents in pieces of at most ``CHUNK`` bytes; a cut text repeats 99 bytes, so no window is lost."""
    for doc_id, text in zip(ids, texts):
        for at in range(0, max(1, len(text) - WINDOW + 1), CHUNK):
            piece = text[at: at + CHUNK + WINDOW - 1]
            if len(piece) >= WINDOW:
                yield doc_id, at, piece


def _cut(buckets: int):
    def send(held: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        texts = [h[2] for h in held]
        keys, docs, starts, windows, places, loops = stretches(
            np.array([h[0] for h in held]), np.array([h[1] for h in held]), texts)
        text = b"".join(texts)
        first, repeats = fold_equal(keys, docs, starts, windows, places, text)
        home = (keys % np.uint64(buckets)).astype(np.int64)
        rows = []
        first = first[np.argsort(home[first], kind="stable")]
        for part in np.split(first, np.flatnonzero(np.diff(home[first])) + 1):
            joined = b"".join([text[a: a + n] for a, n in zip(places[part], windows[part] + WINDOW - 1)])
            # half of the key tells the stretches of a bucket apart; two that agree by chance are compared in vain
            rows.append((home[part[0]], len(part), _packed((keys[part] >> np.uint64(32)).astype(np.uint32)), _packed(docs[part]),
                         _packed(starts[part]), _packed(windows[part]), _packed(loops[part]), len(joined), _packed(joined)))
        # repeats found here need no text, and any bucket can pass them on
        if len(repeats):
            rows.append((int(docs[repeats[0]] % buckets), len(repeats), None, _packed(docs[repeats]), _packed(starts[repeats]),
                         _packed(windows[repeats]), None, 0, None))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STRETCHES.split(", ")])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for piece in _pieces(batch["id"], batch["text"]):
                held.append(piece)
                size += len(piece[2])
                if size >= CHUNK:
                    yield send(held)
                    held, size = [], 0
        if held:
            yield send(held)

    return cut


def _marks(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"id": docs, "start": starts, "end": starts + windows + WINDOW - 1})


def repeated_windows(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray, texts: list[bytes]) -> pd.DataFrame:
    """Marks for all windows of the texts that equal an earlier window, by sorting their suffixes."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = windows + WINDOW - 1
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data, WINDOW)
    same = shares_prefix(order, words_at(data), WINDOW)
    group = np.cumsum(~same)
    kept = same | np.append(same[1:], False)
    order, group = order[kept], group[kept]
    owner = np.searchsorted(begins, order, side="right") - 1
    inside = order - begins[owner] < windows[owner]
    order, group, owner = order[inside], group[inside], owner[inside]
    start = starts[owner] + order - begins[owner]
    by_place = np.lexsort((start, docs[owner], group))
    later = by_place[1:][group[by_place[1:]] == group[by_place[:-1]]]
    marked = np.sort(order[later])
    if not len(marked):
        return _marks(*[np.zeros(0, dtype=np.int64)] * 3)
    owner = np.searchsorted(begins, marked, side="right") - 1
    heads = np.flatnonzero(np.append(True, (np.diff(marked) != 1) | (np.diff(owner) != 0)))
    return _marks(docs[owner[heads]], (starts[owner] + marked - begins[owner])[heads], np.diff(np.append(heads, len(marked))))


def _compare(bucket: pd.DataFrame) -> pd.DataFrame:
    def columns(rows: pd.DataFrame) -> list[np.ndarray]:
        return [_unpacked(rows[c], rows["n"], np.int64) for c in ("doc", "start", "windows")]

    out = [_marks(*columns(bucket[bucket["key"].isna()]))]
    sent = bucket[bucket["key"].notna()]
    if len(sent):
        keys, loops = _unpacked(sent["key"], sent["n"], np.uint32), _unpacked(sent["loops"], sent["n"], np.bool_)
        docs, starts, windows = columns(sent)
        text = _unpacked(sent["text"], sent["size"], np.uint8).tobytes()
        sizes = windows + WINDOW - 1
        places = np.cumsum(sizes) - sizes
        first, repeats = fold_equal(keys, docs, starts, windows, places, text)
        out.append(_marks(docs[repeats], starts[repeats], windows[repeats]))
        # a stretch that is alone under its key has no partner to compare with, unless it loops
        names, count = np.unique(keys[first], return_counts=True)
        open_ = first[np.isin(keys[first], names[count > 1]) | loops[first]]
        if len(open_):
            out.append(repeated_windows(docs[open_], starts[open_], windows[open_],
                                        [text[a: a + n] for a, n in zip(places[open_], sizes[open_])]))
    return pd.concat(out, ignore_index=True)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, start and end (bytes) of repeated passages; spans of a document may overlap."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET))
    sent = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= WINDOW)).mapInPandas(_cut(buckets), STRETCHES)
    return sent.groupBy("bucket").applyInPandas(_compare, MARKS)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_bytes, n_removed, n_spans and the remaining bytes (``kept``) of every document.

    A string counts as repeated if it also starts in a document with a smaller id, or earlier in
    the same one, in the texts as they came in. Ids must be unique. A null text counts as empty;
    a row without an id keeps its whole text.
    """
    spans = repeated_spans(docs, id_col, text_col).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("s"))
    spans = spans.select("id", F.col("s.start").alias("starts"), F.col("s.end").alias("ends"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*[batch[c].to_pylist() for c in ("text", "starts", "ends")]):
                kept, at, spans = [], 0, 0
                for start, end in zip(*([], []) if starts is None else (starts, ends)):
                    if start > at or not spans:
                        kept.append(text[at: start])
                        spans += 1
                    at = max(at, end)
                left = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(left), spans, left))
            *numbers, kept = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch["id"], *[pa.array(n, pa.int64()) for n in numbers], pa.array(kept, pa.binary())],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = texts.join(spans, "id", "left").mapInArrow(
        remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once repeated passages are removed."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
