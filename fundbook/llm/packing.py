"""Best-fit packing: tokenized documents into sequences of a fixed length.

Tokenizing cuts only documents longer than a sequence.  The number of
pieces of each length, at most one row per token of a sequence, is all that
the packing plan needs: :func:`plan_bins` fills bins greedily, then tries to
replace a bin's smallest piece with two that fit its gap more tightly
(best-two-fit), and uses each such bin as often as the counts allow.  The
tasks then look up the place of their own pieces in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from fundbook.sources.storage import materialize

SEQUENCE = 2048
#: The id that ends each document.
END_ID = 0
#: Words whose ids a task keeps (about 100 MB); rarer ones are tokenized again.
CACHED_WORDS = 600_000
#: Bytes of text that a task splits into words at a time.
CHUNK = 16_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"


#: How the tokenizer cuts a lower-case word of Western letters into parts: contractions, letters, one digit, other signs.
_WESTERN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: the byte's
    own if it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class WordTokenizer:
    """Token ids of texts under a byte-level tokenizer that lower-cases and
    drops white space.

    White space separates tokens there, so a text's ids are those of its
    words in turn, and most words repeat: a dictionary gives the ids of known
    ones.  Words with other than Western letters go through the
    whole tokenizer, and so do texts that hold one of its special tokens.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}

    def _ids(self, part: str) -> bytes:
        written = part if part.isascii() else "".join([self.letters[b] for b in part.encode()])
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def _word(self, word: str) -> bytes:
        parts = _WESTERN_PARTS.findall(word)
        if sum(map(len, parts)) != len(word):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif len(parts) == 1:
            ids = self._ids(word)
        else:
            ids = b"".join([self.words.get(p) or self._ids(p) for p in parts])
        if len(self.words) < CACHED_WORDS:
            self.words[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in turn, and where each text's ids start
        (one more entry marks the end).  Each distinct word is looked up once."""
        marked = pc.match_substring_regex(texts, self.special, ignore_case=True).to_pylist() if self.special else []
        if any(marked):
            whole = lambda text: np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            parts = [whole(t) if m else self.encode(pa.array([t]))[0] for t, m in zip(texts.to_pylist(), marked)]
            return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        # One letter's lower case depends on the library.
        lower = texts if pc.any(pc.match_substring(texts, "\u0130")).as_py() else pc.utf8_lower(texts)
        # A comma or full stop after a letter is a part of its own; parted here, fewer words differ.
        clean = pc.replace_substring_regex(pc.replace_substring(lower, "\n", " "), r"([a-zß-öø-ÿ0-9])([,.]) ", r"\1 \2 ")
        split = pc.split_pattern(clean, " ")
        words = split.flatten().dictionary_encode()
        known = self.words.get
        ids = [known(w) or self._word(w) for w in words.dictionary.to_numpy(zero_copy_only=False).tolist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        codes = words.indices.to_numpy()
        counts = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], counts)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return np.frombuffer(b"".join(ids), "<u4")[places], ends[bounds]

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text, in bounded memory."""
        sizes = pc.binary_length(texts).to_numpy()
        first = 0
        while first < len(texts):
            if sizes[first] > CHUNK:
                yield np.concatenate([self.encode(pa.array([part]))[0] for part in _parts(texts[first].as_py())])
                first += 1
                continue
            last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), CHUNK, "right")))
            ids, bounds = self.encode(texts[first:last])
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
            first = last


def _parts(text: str) -> Iterator[str]:
    """A very long text in parts that end at spaces."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + CHUNK // 4)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _cut(batches: Iterator[pa.RecordBatch], path: str, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of each text, numbered per length within the task."""
    tokenizer, task = WordTokenizer(path), TaskContext.get().partitionId()
    seen = [0] * (SEQUENCE + 1)
    end = np.array([END_ID], "<u4")
    for batch in batches:
        rows: list[tuple] = []
        texts = pc.fill_null(batch.column("text"), "")
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.documents(texts)):
            ids = np.concatenate([ids, end])
            for piece, start in enumerate(range(0, len(ids), SEQUENCE)):
                part = ids[start : start + SEQUENCE]
                n = len(part)
                rows.append(
                    (doc_id, piece, start, n, zlib.crc32(part), task, seen[n], part.tobytes() if keep_ids else None)
                )
                seen[n] += 1
        columns = list(zip(*rows)) or [()] * 8
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"]
        used = len(names) if keep_ids else len(names) - 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:used], types)], names[:used])


def plan_bins(counts: np.ndarray) -> np.ndarray:
    """The packing plan for ``counts[length]`` pieces of each length.

    Rows of (length, first rank, first sequence, copies per sequence, offset)
    by length and rank: the pieces of that length from that rank on go,
    ``copies`` each, to consecutive sequences from the first on.
    """
    counts, size = counts.astype(np.int64).copy(), len(counts) - 1
    lengths = np.arange(size + 1)
    used = np.zeros(size + 1, np.int64)
    plan, sequences = [], 0
    while counts.any():
        # largest[g]: the largest length left that fits a gap of g
        left = counts.copy()
        largest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        bin_, gap = [], size
        while fit := int(largest[gap]):
            # All that fit of the same length at once.
            n = int(min(left[fit], gap // fit))
            bin_ += [fit] * n
            left[fit] -= n
            gap -= n * fit
            if not left[fit]:
                largest = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        if gap and len(bin_) > 1:
            smallest = bin_[-1]
            room = gap + smallest
            first = np.flatnonzero(left[: room + 1])
            second = largest[room - first]
            second = np.where((second == first) & (left[first] < 2), 0, second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                bin_[-1:] = [int(first[best]), int(second[best])]
        kinds, copies = np.unique(bin_, return_counts=True)
        times = int((counts[kinds] // copies).min())
        offset = 0
        for length, n in zip(kinds[::-1].tolist(), copies[::-1].tolist()):
            plan.append((length, int(used[length]), sequences, n, offset))
            used[length] += n * times
            counts[length] -= n * times
            offset += n * length
        sequences += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _place(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    width = int(plan[:, 1].max()) + 1 if len(plan) else 1
    for batch in batches:
        length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
        # Per length the plan's rows have rising ranks: the last that starts at or before this one.
        start = np.searchsorted(plan[:, 0] * width + plan[:, 1], length * width + np.minimum(rank, width - 1), "right") - 1
        _, first, sequence, copies, offset = plan[start].T
        bin_, copy = np.divmod(rank - first, np.maximum(copies, 1))
        kept = [c for c in batch.schema.names if c != "rank"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in kept], pa.array(sequence + bin_), pa.array(offset + copy * length)],
            [*kept, "sequence_id", "offset"],
        )


def pack_documents(docs: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document goes: one row per piece of
    (doc_id, piece, start, length, ids_crc32, sequence_id, offset), and with
    ``keep_ids`` the piece's token ids as little-endian 32-bit integers.

    A null or empty text is the end id alone.  Repeated rows are packed like
    any others; an empty table gives an empty result.  Other columns are
    ignored.  ``tokenizer_path`` must be readable on every executor.
    """
    ids = ", ids binary" if keep_ids else ""
    cut = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _cut(batches, tokenizer_path, keep_ids), PIECES + ids
    )
    pieces = materialize(cut, "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    counts = np.zeros(SEQUENCE + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # a row per length: 2048 at most
        counts[length] = n
    plan = plan_bins(counts)
    ranked = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else []),
        (F.col("rank") + F.col("_before")).alias("rank"),
    )
    schema = f"doc_id long, piece int, start long, length long, ids_crc32 long{ids}, sequence_id long, offset long"
    return ranked.mapInArrow(lambda batches: _place(batches, plan), schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
