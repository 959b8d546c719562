"""Main text of web pages, by a recurrent block labeller.

A page is a sequence of leaf blocks: text between block-level tags.  Each
block has a vector of its tag path (tag names, classes and ids, hashed), of
its words (hashed) and of a few lengths.  A bidirectional LSTM reads the
whole sequence both ways, so a block is judged by what surrounds it, and
labels every block as main text or not.

The network is small and written in numpy.  It is trained on pages that
:func:`training_page` makes up from common layouts; training takes seconds,
and a process trains it once.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: What starts a comment, a declaration or a tag; and what ends a tag or opens a quoted value in it.
_OPEN = re.compile(r"<!--|<[!?]|<(/?)([a-z][a-z0-9:-]*)", re.I)
_STOP = re.compile(r">|=\s*([\"'])")
#: Elements skipped with their content, and their end tags.
_SKIPPED = {
    name: re.compile(rf"</{name}\s*>", re.I)
    for name in "script style noscript template svg iframe title textarea select".split()
}
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags inside a line of text: they don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A new one ends an open one of the same name.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

PATH_SLOTS, WORD_SLOTS, PLAIN = 96, 64, 4
INPUTS = PATH_SLOTS + WORD_SLOTS + PLAIN
HIDDEN = 16


@functools.lru_cache(10_000)
def _marks(name: str, attributes: str) -> tuple[str, ...]:
    """A tag's name, and the words of its classes and ids."""
    named = " ".join(x for m in _NAMED.findall(attributes.lower()) for x in m)
    return (f"<{name}>", *re.findall("[a-z]+", named))


def page_tags(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """(start, end, "/" of an end tag, name, attributes) of each tag.
    Comments and skipped elements come as one tag without a name.

    A quote counts only right after ``=``.  One that does not close, or only
    in another tag, ends with its own tag.  What was not found once is not
    searched again, so the time grows with the page's length.
    """
    missing: set[str] = set()

    def find(what: str, start: int) -> int:
        at = -1 if what in missing else page.find(what, start)
        if at < 0:
            missing.add(what)
        return at

    def tag_end(at: int) -> int:
        while (stop := _STOP.search(page, at)) and stop[1]:
            close = find(stop[1], stop.end())
            if close < 0 or page[close + 1 : close + 2] not in " \t\r\n\f/>" and page.find(">", stop.end(), close) >= 0:
                return find(">", stop.end()) + 1 or len(page)
            at = close + 1
        return stop.end() if stop else len(page)

    at = 0
    while tag := _OPEN.search(page, at):
        name, start = (tag[2] or "").lower(), tag.start()
        if name:
            at = tag_end(tag.end())
            attributes = page[tag.end() : at - 1]
            if name in _SKIPPED and not tag[1]:
                if not (name == "svg" and attributes.endswith("/")):  # a self-closed svg is empty
                    close = _SKIPPED[name].search(page, at)
                    at = close.end() if close else len(page)
                name = ""
            yield start, at, tag[1], name, attributes
        else:
            last = "-->" if tag[0] == "<!--" else ">"
            close = find(last, start + 2 if last == "-->" else start)
            at = close + len(last) if close >= 0 else len(page)
            yield start, at, "", "", ""


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, tag path, characters inside links) of each leaf block with text."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks, pieces, linked, in_link, at = [], [], 0, 0, 0

    def close() -> None:
        nonlocal linked
        if not pieces:
            return
        raw = "".join(pieces)
        text = " ".join((html.unescape(raw) if "&" in raw else raw).split())
        if text:
            blocks.append((text, tuple(x for _, marks in stack for x in marks), linked))
        pieces.clear()
        linked = 0

    for start, end, closing, name, attributes in page_tags(page):
        if start > at:
            piece = page[at:start]
            pieces.append(piece)
            linked += len(piece) if in_link else 0
        at = end
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            if name == "br":
                pieces.append(" ")
            continue
        close()
        in_link = 0
        if closing or name in SIBLINGS:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if open_at is not None and (closing or all(s[0] in SIBLINGS for s in stack[open_at:])):
                del stack[open_at:]
        if not closing and name not in VOID:
            stack.append((name, _marks(name, attributes)))
    pieces.append(page[at:])
    close()
    return blocks


@functools.lru_cache(100_000)
def _word_slot(word: str) -> int:
    return PATH_SLOTS + zlib.crc32(word.encode()) % WORD_SLOTS


@functools.lru_cache(10_000)
def _path_slots(path: tuple[str, ...]) -> list[int]:
    return sorted({zlib.crc32(mark.encode()) % PATH_SLOTS for mark in path})


def features(blocks: list[tuple[str, tuple[str, ...], int]]) -> np.ndarray:
    """One row per block: hashed path, all words hashed, and lengths."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    at, slots, shares, plain = [], [], [], []
    for k, (text, path, linked) in enumerate(blocks):
        found = [_word_slot(w) for w in text.lower().split()]
        marks = _path_slots(path)
        at += [k] * (len(found) + len(marks))
        slots += found + marks
        shares += [1 / len(found)] * len(found) + [1] * len(marks)
        plain.append((len(text) ** 0.5 / 25, linked / max(len(text), linked, 1), text[-1] in ".!?:…", 1))
    np.add.at(x, (at, slots), np.array(shares, np.float32))
    x[:, -PLAIN:] = plain
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, weights: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM direction over (time, page, input); padding leaves the state as it is."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    fixed = x @ weights[:INPUTS]
    for t in range(len(x)):
        gates = fixed[t] + h @ weights[INPUTS:]
        i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        m = mask[t][:, None]
        new_c = m * (f * c + i * g) + (1 - m) * c
        new_h = m * o * np.tanh(new_c) + (1 - m) * h
        kept.append((h, c, i, f, o, g, new_c, m))
        h, c = new_h, new_c
        out[t] = h
    return out, kept


def _back(x: np.ndarray, weights: np.ndarray, kept: list, d_out: np.ndarray) -> np.ndarray:
    """The gradient of one direction's weights."""
    gradient, dh, dc = np.zeros_like(weights), 0.0, 0.0
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, new_c, m = kept[t]
        dh = dh + d_out[t]
        squashed = np.tanh(new_c)
        d_new = dc + dh * m * o * (1 - squashed**2)
        d_gates = np.concatenate(
            [d_new * m * g * i * (1 - i), d_new * m * c * f * (1 - f), dh * m * squashed * o * (1 - o), d_new * m * i * (1 - g**2)], 1
        )
        gradient[:INPUTS] += x[t].T @ d_gates
        gradient[INPUTS:] += h.T @ d_gates
        dh = (1 - m) * dh + d_gates @ weights[INPUTS:].T
        dc = d_new * (m * f + 1 - m)
    return gradient


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, sequences))
    x, mask = np.zeros((longest, len(sequences), INPUTS), np.float32), np.zeros((longest, len(sequences)), np.float32)
    for k, rows in enumerate(sequences):
        x[: len(rows), k], mask[: len(rows), k] = rows, 1
    return x, mask


class BlockLabeller:
    """Weights of both directions and of the output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shape = (INPUTS + HIDDEN, 4 * HIDDEN)
        self.weights = [rng.normal(0, 0.15, shape).astype(np.float32) for _ in range(2)]
        self.weights.append(rng.normal(0, 0.15, 2 * HIDDEN + 1).astype(np.float32))

    def _forward(self, x: np.ndarray, mask: np.ndarray) -> tuple:
        ahead, kept = _run(x, self.weights[0], mask)
        behind, kept_behind = _run(x[::-1], self.weights[1], mask[::-1])
        both = np.concatenate([ahead, behind[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], 2)
        return both, _sigmoid(both @ self.weights[2]), kept, kept_behind

    def label(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of main text for each block of each page."""
        x, mask = _padded(sequences)
        chance = self._forward(x, mask)[1]
        return [chance[: len(rows), k] for k, rows in enumerate(sequences)]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 400, batch: int = 32, rate: float = 0.03) -> None:
        """Adam on the cross-entropy of all blocks; the rate falls in the second half."""
        rng = np.random.default_rng(11)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = [pages[k] for k in rng.integers(0, len(pages), batch)]
            x, mask = _padded([rows for rows, _ in chosen])
            truth = np.zeros(mask.shape, np.float32)
            for k, (_, labels) in enumerate(chosen):
                truth[: len(labels), k] = labels
            both, chance, kept, kept_behind = self._forward(x, mask)
            error = (chance - truth) * mask / mask.sum()
            d_both = error[:, :, None] * self.weights[2]
            gradients = [
                _back(x, self.weights[0], kept, d_both[:, :, :HIDDEN]),
                _back(x[::-1], self.weights[1], kept_behind, d_both[::-1, :, HIDDEN : 2 * HIDDEN]),
                np.einsum("tb,tbh->h", error, both),
            ]
            for w, g, a, b in zip(self.weights, gradients, first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= rate * min(1, 2 - 2 * step / (steps + 1)) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)


#: Layouts of made-up training pages: containers of main text, and of everything else with words typical of it.
MAIN = ("article", "main", 'div class="content"', 'div class="post-body"', 'div class="entry-content"', 'section class="article-body"', 'div id="main-text"')
#: Pages that don't mark their main text: a plain element, a table's cell, or the body itself.
PLAIN_LAYOUTS = ("div", "div", "td", "", "", "")
OTHER_BEFORE = {
    "nav": "home about products contact login", 'ul class="menu"': "home news sports archive search", "header": "welcome site sign in register",
    'div class="ad"': "buy now offer sale sponsored", 'div class="cookie-notice"': "we use cookies accept settings", 'div class="banner"': "subscribe newsletter free trial",
    'form class="search"': "search go email password submit", 'div class="breadcrumbs"': "home category section",
}
OTHER_AFTER = {
    "footer": "copyright © 2020 all rights reserved terms privacy", "aside": "related popular more stories", 'div class="sidebar"': "recent posts tags archive",
    'div class="comments"': "reply great post thanks i agree", 'section id="comments"': "wrote on said reply report", 'div class="related"': "you may also like read more",
    "form": "leave a comment name email submit", 'div class="ad"': "advertisement buy now", 'div class="share"': "share tweet print", 'div class="promo"': "offer sale discount",
}
SYLLABLES = "an ba co de er fo ga hi in jo ka le mi no or pa qu re st ti un ve wa en ou".split()


def training_page(rng: random.Random) -> tuple[str, set[str]]:
    """A made-up page and its main blocks."""
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    prose = lambda most: " ".join(word() for _ in range(rng.randint(2, most))).capitalize() + rng.choice(["."] * 5 + ["", "?"])
    main: set[str] = set()
    container = rng.choice(MAIN + ("article",) * 4 + PLAIN_LAYOUTS)

    def other(tag: str, typical: str) -> str:
        name = tag.split()[0]
        heading = rng.choice(["", "", f"<h3>{' '.join(typical.split()[:2])}</h3>"])
        short = [" ".join(rng.sample(typical.split(), 2)), typical]
        if container in PLAIN_LAYOUTS and rng.random() < 0.6:  # only the words tell
            return f"<div>{rng.choice([' '.join(f'<a href=/>{w}</a>' for w in typical.split()), ' '.join(w for w in typical.split() if rng.random() < 0.8).capitalize()])}</div>"
        texts = [rng.choice([prose(12), prose(40), *short]) for _ in range(rng.randint(1, 5))]
        inner = {
            0: "".join(f"<li><a href='/{word()}'>{t}</a></li>" for t in texts), 1: "".join(f"<p>{t}</p>" for t in texts), 2: texts[0],
        }[rng.randint(0, 2)]
        return f"<{tag}>{heading}{inner}</{name}>"

    def body() -> str:
        out = []
        for _ in range(rng.randint(1, 12)):
            text = prose(rng.choice([8, 60, 90]))
            if rng.random() < 0.05:  # some texts repeat a word or a line
                text = " ".join([word()] * rng.randint(3, 60))
            main.add(text)
            out += rng.choice([1] * 30 + [12]) * [{0: f"<h2>{text}</h2>", 1: f"<li>{text}</li>", 2: f"<p><b>{text}<br>", 3: f"<blockquote>{text}</blockquote>"}.get(rng.randint(0, 14), f"<p>{text}</p>")]
            if rng.random() < 0.06:
                out.append(other('div class="ad"', "advertisement buy now"))
        title = prose(9)
        main.add(title)
        # Comments, related links and notices often stand inside the container.
        inside = [other(*rng.choice(list(OTHER_AFTER.items()))) for _ in range(rng.choice([0, 0, 1, 2]))]
        notice = other(*rng.choice(list(OTHER_BEFORE.items()))) if rng.random() < 0.1 else ""
        return notice + rng.choice([f"<h1>{title}</h1>", f"<h2>{title}</h2>"]) + "".join(out + inside)

    before = [other(*rng.choice(list(OTHER_BEFORE.items()))) for _ in range(rng.randint(0, 4))]
    after = [other(*rng.choice(list(OTHER_AFTER.items()))) for _ in range(rng.randint(0, 4))]
    core = f"<{container}>{body()}</{container.split()[0]}>" if container else body()
    if container == "td":
        side = f"<td>{''.join(before)}</td>" if rng.random() < 0.5 else ""
        core, before = f"<table><tr>{side}{core}</tr></table>", [] if side else before
    if rng.random() < 0.3:
        core = f'<div class="{rng.choice(["wrapper", "container", "page"])}">{core}</div>'
    return f"<html><head><title>{word()}</title></head><body>{''.join(before)}{core}{''.join(after)}</body></html>", main


def labelled_pages(n: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of ``n`` made-up pages."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        page, main = training_page(rng)
        blocks = page_blocks(page)
        out.append((features(blocks), np.array([text in main for text, _, _ in blocks], np.float32)))
    return out


@functools.cache
def trained_labeller() -> BlockLabeller:
    """Fitted on 2,000 made-up pages; the same weights every time."""
    labeller = BlockLabeller()
    labeller.fit(labelled_pages(2000, seed=3))
    return labeller


#: Blocks, padding included, that go through the network at a time.
BATCH_BLOCKS = 20_000


def extract_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """Main text of each page: its main blocks, joined by empty lines."""
    blocks = [page_blocks(page or "") for page in pages]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if blocks[k]), key=lambda k: len(blocks[k]))
    while order:
        size = max(1, min(len(order), BATCH_BLOCKS // len(blocks[order[-1]])))
        group, order = order[-size:], order[:-size]
        for k, chance in zip(group, labeller.label([features(blocks[k]) for k in group])):
            texts[k] = "\n\n".join(text for (text, _, _), p in zip(blocks[k], chance) if p >= 0.5)
    return texts


def _extract(batches: Iterator[pa.RecordBatch], labeller: BlockLabeller) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            texts = extract_texts(rows.column("html").to_pylist(), labeller)
            lengths = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"]
            )


def extract_pages(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of
    ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by two line feeds.  A null or empty page,
    or one without main text, has an empty text.  Repeated rows are treated
    alike; other columns are ignored.
    """
    model = labeller or trained_labeller()
    chosen = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return chosen.mapInArrow(lambda b: _extract(b, model), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
