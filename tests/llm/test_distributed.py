"""Mixing, near-duplicates, packing, vector search and page text, against
exact computations on small rows."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundbook.llm import html_text, mixing, near_duplicates, packing, vector_search
from fundbook.llm.graphs import components

DOCS = "doc_id long, text string"


def texts(seed: int, n: int, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(words)) for _ in range(n)]


def test_components_of_a_shuffled_chain(spark):
    nodes = list(range(60))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**{n: 0 for n in nodes}, 100: 100, 101: 100}
    assert components(links.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(3), list(enumerate(texts(3, 40)))
    for i in range(40, 160):
        words = rng.choice(rows)[1].split()
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"e{rng.randint(0, 10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, " \n"), (202, "One"), (203, "one"), (204, "one two"), (205, rows[0][1].upper())]
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if (w := (t or "").lower().split()) else set() for i, t in rows}
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_words_longer_than_a_chunk_stay_whole(monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 16)
    long = "abcdefghijklmnopqrstuvwxyz" * 2
    texts = [f"x {long} {long.upper()} y", f"{long} {long}z", long, f"{long[:32]} a b", f"a b {long[:16]}", long[:16]]
    sets = [set(s.tolist()) for s, _ in near_duplicates.Shingler(1).sets(pa.array(texts[:4]))]
    assert [len(s) for s in sets] == [3, 2, 1, 3] and sets[2] == sets[0] & sets[1]
    first, second = (set(s.tolist()) for s, _ in near_duplicates.Shingler(1).sets(pa.array(texts[4:])))
    assert second < first and len(first) == 3


def test_sketches_estimate_similarity():
    shingles = np.sort(near_duplicates._mix(np.arange(1, 3001, dtype=np.uint64)))
    rng = np.random.default_rng(0)
    mixed = rng.permutation(shingles)
    a, b = np.sort(mixed[:2000]), np.sort(mixed[1000:])
    ra, rb = (near_duplicates._registers(x, np.array([0, len(x)])) for x in (a, b))
    size = np.array([2000.0])
    assert abs(near_duplicates.estimate_similarity(ra, rb, size, size)[0] - 1 / 3) < 0.2


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", "c", None][i % 4 if i % 3 else 0], t) for i, t in enumerate(texts(5, 400))] + [(900, "a", None), (901, "z", "")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got = mixed.toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    sums = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(sums.taken - sums.target) <= 0.02 * sums.target + mixing.BLOCK_WORDS).all()
    assert abs(sums.target.sum() - sums["size"].sum()) < 1 and (sums.target <= 3 * sums["size"] + 1e-6).all()
    words = mixing.mixed_texts(mixed).agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == got.taken.sum()


def test_mix_takes_whole_documents(spark):
    rows = [(i, "ab"[i % 2], t) for i, t in enumerate(texts(6, 3000, 20))]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    assert (got.taken % got["size"] == 0).all()
    sums = got.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums.taken - sums.target) <= 0.02 * sums.target).all()


def first_fit(lengths) -> list[int]:
    """Bins of first-fit decreasing, a good packing."""
    bins: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, used in enumerate(bins) if used + length <= packing.SEQUENCE), len(bins))
        bins[at : at + 1] = [(bins[at] if at < len(bins) else 0) + length]
    return bins


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    special = ["a<|endoftext|>b <|startoftext|>", "<|EndOfText|> <| x |>", "<|endoftext|>" * 3]
    rows = [(i, t) for i, t in enumerate([None, "", "Ünï ΣΑΣ İx don't 12,5.", *special, *texts(7, 30, 300), *texts(8, 2, 3000)])]
    got = packing.pack_documents(spark.createDataFrame(rows, DOCS), path, keep_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = got[got.doc_id == i].sort_values("piece")
        assert b"".join(pieces.ids) == ids.tobytes()
        assert list(pieces.ids_crc32) == [zlib.crc32(x) for x in pieces.ids]
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE
    assert got.sequence_id.nunique() <= len(first_fit(got.length))


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0).collect()
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == expected


def test_page_labeller_on_unseen_layouts(spark):
    labeller = html_text.trained_labeller()
    pages = html_text.labelled_pages(60, seed=77)
    right = [(p >= 0.5) == truth for p, (_, truth) in zip(labeller.label([x for x, _ in pages]), pages)]
    assert np.concatenate(right).mean() > 0.98
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<br>Three.<script>x()</script><p>Four.</article><footer>&copy; me</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_pages(rows).collect()} == {1: "A & B\n\nOne two. Three.\n\nFour.", 2: "", 3: ""}


def test_skipped_elements_end_where_they_should():
    texts = lambda page: [text for text, _, _ in html_text.page_blocks(page)]
    assert texts("<p>One <svg class='a>b' width=\"5\"/>two</p><p>Three <SVG/>four</p>") == ["One two", "Three four"]
    assert texts("<select-menu><p>One</p></select-menu><template-card>Two</template-card><p>Three") == ["One", "Two", "Three"]
    assert texts("<p>One<svg viewBox='0'><path d='M0'/><text>no</text></svg> two<select><option>no</select><script>no</script >") == ["One two"]


def test_every_word_of_a_long_block_counts():
    words = [f"w{i}" for i in range(200)]
    shares = np.zeros(html_text.INPUTS)
    for word in words:
        shares[html_text._word_slot(word)] += 1 / len(words)
    row = html_text.features([(" ".join(words), (), 0)])[0]
    assert np.allclose(row[: -html_text.PLAIN], shares[: -html_text.PLAIN], atol=1e-5)
