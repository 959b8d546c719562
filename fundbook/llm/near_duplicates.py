"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word shingles.  Two documents are
linked if their sets' Jaccard similarity reaches a threshold; documents
that links connect form a component.

1. Each text becomes a digest of its set and a SetSketch: registers holding
   exponentially spaced, truncated minima.  Registers merge by maximum, and
   two sets agree in one with a probability close to their similarity.
2. Documents with equal sets are one class; all further work is on classes.
3. Bands of registers are bucket keys.  In each bucket, classes are paired
   with one representative, not with each other.  The joint likelihood of
   two sketches estimates the similarity; likely pairs are confirmed on the
   full sets.
4. Links fold classes into components.  Buckets that still hold several
   components take another representative, and at last all pairs across
   components, so no link is lost to the pairing.

At similarity 0.8, one pair in 300,000 shares no bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.llm.graphs import components
from fundbook.sources.storage import materialize

#: Bands of four 16-bit registers; a band is one 64-bit key.
BANDS, BAND = 24, 4
REGISTERS = BANDS * BAND
#: SetSketch parameters: base, rate and largest register value.
BASE, RATE, LARGEST = 1.001, 20.0, 65534
#: Estimates this far below the threshold are not confirmed: five standard deviations.
MARGIN = 0.2
#: Rows of a bucket that meet in one task at a time.
BLOCK = 512
#: Bytes of text that a task hashes at a time.
CHUNK = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)

SKETCH = "doc_id long, n_shingles long, node binary, registers binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Distinct hashed word shingles of texts, many texts at a time."""

    def __init__(self, words: int):
        self.words = words
        self.powers = np.cumprod(np.full(CHUNK + 1, _ODD))

    def _word_hashes(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words in ``data``, and each text's first word."""
        solid = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.concatenate([[False], solid[:-1]])
        after = np.concatenate([solid[1:], [False]])
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_LOWER[data] * self.powers[: len(data)])])
        hashes = (sums[ends] - sums[starts]) * self.powers[CHUNK - starts]
        return _mix(hashes), np.searchsorted(starts, bounds)

    def _hash_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, offsets, data = texts.cast(pa.string()).buffers()
        bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        text = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return self._word_hashes(text, bounds - bounds[0])

    def _long_text(self, text: bytes) -> np.ndarray:
        """Word hashes of a text longer than a chunk, cut at white space."""
        found, at = [], 0
        data = np.frombuffer(text, np.uint8)
        while at < len(data):
            gap = np.flatnonzero(_SPACE[data[at : at + CHUNK]])
            if len(data) - at > CHUNK and not len(gap):
                word, at = self._long_word(data, at)
                found.append(word)
                continue
            end = len(data) if len(data) - at <= CHUNK else at + int(gap[-1]) + 1
            found.append(self._word_hashes(data[at:end], np.array([0, end - at]))[0])
            at = end
        return np.concatenate(found)

    def _long_word(self, data: np.ndarray, start: int) -> tuple[np.ndarray, int]:
        """Hash and end of a word longer than a chunk, summed up in parts."""
        total, at, ended = np.zeros(1, np.uint64), start, False
        while at < len(data) and not ended:
            part = data[at : at + CHUNK]
            gap = np.flatnonzero(_SPACE[part])
            ended = len(gap) > 0
            part = part[: gap[0]] if ended else part
            shift = np.uint64(pow(int(_ODD), at - start, 2**64))
            total += np.sum(_LOWER[part] * self.powers[: len(part)] * shift, dtype=np.uint64)
            at += len(part)
        return _mix(total * self.powers[CHUNK]), at

    def sets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sorted distinct shingles of the next texts, and their bounds."""
        texts = pc.fill_null(texts, "")
        sizes, first = pc.binary_length(texts).to_numpy(), 0
        while first < len(texts):
            if sizes[first] > CHUNK:
                hashes = self._long_text(texts[first].as_py().encode())
                yield self._shingles(hashes, np.array([0, len(hashes)]))
                first += 1
                continue
            last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), CHUNK, "right")))
            yield self._shingles(*self._hash_texts(texts[first:last]))
            first = last

    def _shingles(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(bounds)
        # A text with fewer words than a shingle is one shingle.
        width = np.minimum(counts, self.words)
        number = np.where(counts > 0, counts - width + 1, 0)
        ends = np.concatenate([[0], np.cumsum(number)])
        text = np.repeat(np.arange(len(counts)), number)
        at = np.arange(ends[-1]) - ends[text] + bounds[text]
        out = hashes[at]
        for k in range(1, self.words):
            more = np.flatnonzero(width[text] > k)
            out[more] = _mix(out[more] * _ODD + hashes[at[more] + k])
        for a, b in zip(ends[:-1], ends[1:]):
            out[a:b].sort()
        new = np.ones(len(out), bool)
        new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
        return out[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _node_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each set, as rows of 16 bytes."""
    parts = [_sums(_mix(shingles ^ np.uint64(salt)), bounds) for salt in (0x5BD1E995, 0xC2B2AE35)]
    return np.stack(parts, 1).view(np.uint8)


def _registers(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets: value k means that the least of
    the set's exponential random numbers lies between BASE**-k and
    BASE**(1-k)."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(bounds) - 1, REGISTERS), np.uint32)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(short * factors[i] + shifts[i], bounds[:-1])
    uniform = (least + 0.5) / 2.0**32
    exponential = -np.log1p(-uniform) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST + 1).astype("<u2")


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(words)
    for batch in batches:
        done = 0
        for shingles, bounds in shingler.sets(batch.column("text")):
            sizes = np.diff(bounds)
            nodes = _node_ids(shingles, bounds)
            some = np.flatnonzero(sizes)
            registers = [b""] * len(sizes)
            if len(some):
                for i, row in zip(some, _registers(shingles, np.append(bounds[some], bounds[-1]))):
                    registers[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(done, len(sizes)),
                    pa.array(sizes.astype(np.int64)),
                    pa.array([row.tobytes() for row in nodes], pa.binary()),
                    pa.array(registers, pa.binary()),
                ],
                ["doc_id", "n_shingles", "node", "registers"],
            )
            done += len(sizes)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64) * _ODD
    for batch in batches:
        joined = b"".join(batch.column("registers").to_pylist())
        keys = _mix(np.frombuffer(joined, "<u8").reshape(-1, BANDS) + band).astype(np.int64)
        rows = np.repeat(np.arange(batch.num_rows), BANDS)
        bands = np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel()), pa.array(bands), batch.column("node").take(pa.array(rows))], ["key", "band", "node"]
        )


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sketches with known set
    sizes, from how often either register is larger (rows are pairs)."""
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - above - below
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    likelihood = lambda j: (
        above * np.log(chance(u - v * j))
        + below * np.log(chance(v - u * j))
        + equal * np.log(np.clip(1 - chance(u - v * j) - chance(v - u * j), 1e-12, 1))
    )
    for _ in range(20):  # the likelihood has one peak
        third = (high - low) / 3
        left = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
        size = lambda c: batch.column(c).to_numpy().astype(float)
        near = estimate_similarity(read("ra"), read("rb"), size("na"), size("nb")) >= least
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _bucket_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (key, i, j) in turn, from rows sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        ids = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("key", "i", "j")])
        cuts = np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(0)) + 1
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and len(rest):
        yield rest


def _across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between classes of different components in one bucket, checked
    on their full sets; one for each class and component it links to."""
    for rows in _bucket_blocks(batches):
        column = lambda name: rows.column(name).combine_chunks()
        nodes, own, band = column("node").to_pylist(), column("own").to_numpy(), rows.column("band")[0].as_py()
        sketches = np.frombuffer(b"".join(column("registers").to_pylist()), "<u8").reshape(-1, BANDS)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in column("shingles")]
        sizes = np.array([len(x) for x in sets])
        roots = pc.index_in(column("root"), pc.unique(column("root"))).to_numpy()
        counts = np.bincount(roots)
        # Nothing is compared inside the largest component, which may hold nearly all rows.
        order = np.argsort(roots == counts.argmax(), kind="stable")
        found = []
        for at, i in enumerate(order[: len(order) - counts.max()]):
            others = order[at + 1 :]
            others = others[(roots[others] != roots[i]) & ((own[others] != own[i]) | (own.min() == own.max()))]
            near = 100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])
            others = others[near]
            # A pair that shares several buckets is compared in the first of them.
            others = others[(sketches[others] == sketches[i]).argmax(1) == band]
            if not len(others):
                continue
            values = np.concatenate([sets[k] for k in others])
            hits = sets[i][np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)] == values
            both = np.add.reduceat(hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            linked = others[100 * both >= percent * (sizes[i] + sizes[others] - both)]
            _, first = np.unique(roots[linked], return_index=True)
            found += [(nodes[i], nodes[k]) for k in linked[first]]
        if found:
            a, b = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The set of each text that still has the digest it is wanted for."""
    shingler = Shingler(words)
    for batch in batches:
        done = 0
        for shingles, bounds in shingler.sets(batch.column("text")):
            wanted = batch.column("node").slice(done, len(bounds) - 1)
            have = pa.array([row.tobytes() for row in _node_ids(shingles, bounds)], pa.binary())
            sets = pa.array([shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            rows = pa.RecordBatch.from_arrays([wanted, sets], ["node", "shingles"])
            yield rows.filter(pc.equal(wanted, have))
            done += len(bounds) - 1


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("sa"), batch.column("sb")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


class _Confirmer:
    """Confirms candidate pairs (a, b) of classes on their full sets."""

    def __init__(self, docs: DataFrame, classes: DataFrame, wanted: DataFrame, words: int, percent: int):
        self.percent, self.least = percent, percent / 100 - MARGIN
        self.sketches = classes.select("node", "n_shingles", "registers")
        of = classes.join(wanted, "node", "left_semi").select("node", F.col("first_doc").alias("_doc"))
        texts = docs.join(of, F.col("doc_id").eqNullSafe(F.col("_doc"))).select("node", "text")
        sets = texts.mapInArrow(lambda b: _full_sets(b, words), "node binary, shingles binary")
        self.sets = materialize(sets.dropDuplicates(["node"]), "shingle_sets")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose sketches, then sets, are near enough."""
        sketched = _with_sides(pairs, self.sketches, ["n", "r"])
        least = self.least
        return self.confirm(sketched.mapInArrow(lambda b: _likely(b, least), "a binary, b binary"))

    def links_across(self, mixed: DataFrame) -> DataFrame:
        """All links between different components of a bucket, from rows of
        (key, band, node, root).  A bucket is compared in blocks of bounded size."""
        blocks = mixed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n"))
        own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
        rows = (
            mixed.join(self.sketches.select("node", "registers"), "node")
            .join(self.sets, "node")
            .join(blocks, "key")
            .select("*", own.alias("own"), other.alias("other"))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
            .select("key", "i", "j", "own", "band", "node", "root", "registers", "shingles")
        )
        percent = self.percent
        near = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
        return near.mapInArrow(lambda b: _across(b, percent), "a binary, b binary")

    def confirm(self, likely: DataFrame) -> DataFrame:
        percent = self.percent
        full = _with_sides(likely, self.sets, ["s"])
        return full.mapInArrow(lambda b: _confirmed(b, percent), "a binary, b binary")


def _with_sides(pairs: DataFrame, table: DataFrame, names: list[str]) -> DataFrame:
    """Join a table by its first column to both sides of the pairs; names
    get the side's letter."""
    for side in ("a", "b"):
        named = [F.col(c).alias(n) for c, n in zip(table.columns, [side, *[n + side for n in names]])]
        pairs = pairs.join(table.select(*named), side)
    return pairs


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id that links reach, itself included) and
    kept (doc_id = component_id).

    Words lie between ASCII white space; A-Z compare like a-z.  A text with
    fewer words than a shingle is one shingle.  Null texts and texts without
    words are empty sets and linked with nothing.  Repeated rows come back
    as often as they stand.  A null doc_id never is a component's id, unless
    the component has no other.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(docs.mapInArrow(lambda b: _sketch(b, shingle_words), SKETCH), "sketches")
    classes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
        ),
        "classes",
    )
    banded = classes.select("node", "registers").mapInArrow(_band_keys, "key long, band int, node binary")
    banded = materialize(banded, "bands")
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    buckets = materialize(banded.join(shared, "key"), "buckets")
    confirmer = _Confirmer(docs, classes, buckets.select("node").distinct(), shingle_words, percent)

    roots = None
    for salt in range(2):
        # Pair each class with its bucket's least one under a salted order.
        order = F.struct(F.xxhash64("node", F.lit(salt)).alias("h"), F.col("node"), F.col("root"))
        mixed = buckets.withColumn("root", F.col("node")) if roots is None else _mixed(buckets, roots)
        centre = mixed.groupBy("key").agg(F.min(order).alias("c"))
        pairs = mixed.join(centre, "key").where(F.col("root") != F.col("c.root"))
        links = confirmer.links(_ordered(pairs, "node", "c.node"))
        stars = links if roots is None else links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = components(stars)
    # What is left across components in one bucket, all of it.
    links = confirmer.links_across(_mixed(buckets, roots))
    roots = components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    rooted = classes.select("node", "first_doc").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labels = rooted.join(least, "root").select("node", "component_id")
    found = sketches.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _mixed(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, band, node, root) of buckets that hold more than one component."""
    placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # The only pair of a bucket of two was compared in the first round.
    several = (
        placed.groupBy("key")
        .agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.count(F.lit(1)).alias("n"))
        .where("lo != hi and n > 2")
    )
    return materialize(placed.join(several.select("key"), "key").select("key", "band", "node", "root"), "mixed_buckets")


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct pairs, the smaller class first."""
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on two-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=2)
