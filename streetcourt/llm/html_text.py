"""Extracting the main text of web pages with a recurrent block labeller.

A page is read as the sequence of its text blocks.  Each block is described by its tag path
(tags, classes and ids from the root down) and its words, both hashed to learned vectors.  A
bidirectional LSTM reads the whole sequence in both directions and gives every block the
probability of belonging to the article, so a block without telling tags is judged by its
neighbours.

The labeller is trained on a bounded sample of pages.  Blocks whose path names their role (an
``article`` or ``nav`` element, a class such as ``comments``) serve as examples.  Boilerplate
blocks of kinds that the pages lack are added to the sequences, and path names are hidden at
random, so that the network learns to use names, words and neighbours alike.

Defined results for odd rows: a null or blank page has an empty text; broken markup is read as
far as it goes; repeated rows are read one by one; an empty table gives an empty table.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetcourt.llm.batches import small_batches

#: Pages that the labeller is trained on at most.
TRAINING_PAGES = 300

#: Blocks that the labeller reads at a time, with those added to even out the pages.
BLOCKS_AT_A_TIME = 16_384

#: Elements whose content is never shown as text, or not as part of the page.
UNSHOWN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea"}
#: Elements that can stand in a ``head``; any other ends it, as ``</head>`` may be left out.
IN_HEAD = {"html", "head", "title", "base", "link", "meta", "style", "script", "noscript", "noframes", "template"}
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that end an open element of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Path names that tell a block's role.
ARTICLE_NAMES = {"article", "main", "articlebody", "post", "entry", "content", "story"}
OTHER_NAMES = {
    "nav", "menu", "header", "footer", "aside", "sidebar", "form", "dialog", "button", "ad", "ads", "advert",
    "advertisement", "banner", "sponsored", "promo", "cookie", "notice", "consent", "popup", "newsletter", "subscribe",
    "comment", "comments", "reply", "replies", "related", "share", "social", "breadcrumb", "pagination", "copyright",
}

#: Boxes without a telling name that an article may stand in instead.
PLAIN_BOXES = ((), ("div",), ("div", "div"), ("section",), ("table", "tr", "td"), ("div", "span"))
#: Elements that name a block's path at most: those nearest to the root, and those nearest to the block.
OUTER_ELEMENTS, INNER_ELEMENTS = 8, 24

# A tag's attributes are read as browsers do: only a value may be quoted, and an unquoted one ends at white space.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>"
    r"|[^<]+|<",
    re.S,
)
_NAMES = re.compile(r"(?:\bclass|\bid|\brole)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")

Block = tuple[tuple[str, ...], str]


class OpenElements:
    """The elements that are open at a point of the page, innermost last."""

    def __init__(self) -> None:
        self.path: list[tuple[str, tuple[str, ...]]] = []
        self.times: Counter[str] = Counter()
        self.unshown = 0

    def open(self, tag: str, names: tuple[str, ...]) -> None:
        self.path.append((tag, names))
        self.times[tag] += 1
        self.unshown += tag in UNSHOWN

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` and all elements inside it; nothing if none is open."""
        while self.times[tag]:
            closed, _ = self.path.pop()
            self.times[closed] -= 1
            self.unshown -= closed in UNSHOWN
            if closed == tag:
                return

    def leave_head(self, tag: str) -> None:
        """Close the head if ``tag`` cannot stand in it; ``</head>`` may be left out."""
        if self.times["head"] and not self.times["template"] and (self.path[-1][0] == "head" or tag == "body"):
            self.close("head")

    def names(self) -> tuple[str, ...]:
        path = self.path
        if len(path) > OUTER_ELEMENTS + INNER_ELEMENTS:
            path = path[:OUTER_ELEMENTS] + path[-INNER_ELEMENTS:]
        return tuple(name for _, names in path for name in names)


def blocks_of(html: str | None) -> list[Block]:
    """The page's text blocks in order: (names on the path from the root, text)."""
    blocks: list[Block] = []
    elements = OpenElements()
    text: list[str] = []
    html = html or ""
    last_tag_end = html.rfind(">")

    def end_block() -> None:
        words = _SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if words and not elements.unshown:
            blocks.append((elements.names(), words))

    at = 0
    while at < len(html):
        if at > last_tag_end:  # whatever follows is not a tag
            if html[at:].strip():
                elements.leave_head("")
            text.append(html[at:])
            break
        token = _TOKEN.match(html, at)
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            if not token[0].startswith(("<!", "<?")):
                if token[0].strip():
                    elements.leave_head("")
                text.append(token[0])
            continue
        if not token[1] and tag not in IN_HEAD:
            if tag == "body":
                end_block()
            elements.leave_head(tag)
        if tag in VOID:
            text.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if token[1]:
            elements.close(tag)
        elif tag not in INLINE:
            if tag in SELF_CLOSING and tag in [t for t, _ in elements.path[-4:]]:
                elements.close(tag)
            named = " ".join("".join(m) for m in _NAMES.findall(token[3])).lower()
            elements.open(tag, (tag, *(n for n in re.split(r"[^a-z0-9]+", named) if n)))
            if tag in RAW:
                close = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                if tag == "title" or tag == "textarea":
                    text.append(html[at : close.start() if close else len(html)])
                end_block()
                elements.close(tag)
                at = close.end() if close else len(html)
    end_block()
    return blocks


def told_role(names: tuple[str, ...]) -> int | None:
    """1 if the path names an article block, 0 if it names another role, None if neither."""
    if OTHER_NAMES.intersection(names):
        return 0
    return 1 if ARTICLE_NAMES.intersection(names) else None


class BlockLabeller:
    """Hashed path and word vectors, an LSTM in each direction, and a logistic output."""

    SLOTS = 4096
    VECTOR = 8
    STATE = 12

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        size = 2 * self.VECTOR + 2
        self.weights = {
            "slots": random.normal(0, 0.1, (self.SLOTS, self.VECTOR)),
            "output": np.zeros(2 * self.STATE + 1),
            **{
                f"{side}_{part}": random.normal(0, 0.25, (rows, 4 * self.STATE))
                for side in ("ahead", "back")
                for part, rows in (("input", size + 1), ("state", self.STATE))
            },
        }

    def slots(self, kind: str, names: list[str]) -> list[int]:
        """Places of hashed names in the table of vectors; paths use its first half, words the other."""
        half = self.SLOTS // 2
        return [zlib.crc32(n.encode()) % half + half * (kind == "word") for n in names] or [half * (kind == "word")]

    def describe(self, blocks: list[Block]) -> list[tuple[list[int], list[int], float, float]]:
        """Each block's path slots, word slots, length and share of capital letters and signs."""
        rows = []
        for names, text in blocks:
            words = text.lower().split()
            plain = sum(c.islower() or c == " " for c in text) / len(text)
            rows.append((self.slots("path", list(names)), self.slots("word", words), np.log1p(len(words)) / 4, plain))
        return rows

    def _inputs(self, pages: list[list[tuple]]) -> tuple[np.ndarray, np.ndarray, list]:
        """Inputs as (longest page, pages, features), which steps are real, and the slots behind them."""
        steps = max(map(len, pages))
        size = 2 * self.VECTOR + 2
        inputs, real = np.zeros((steps, len(pages), size + 1)), np.zeros((steps, len(pages)), bool)
        behind = []
        for column, page in enumerate(pages):
            for kind in (0, 1):
                flat = np.concatenate([row[kind] for row in page]).astype(int)
                sizes = np.array([len(row[kind]) for row in page])
                means = np.add.reduceat(self.weights["slots"][flat], np.cumsum(sizes) - sizes) / sizes[:, None]
                inputs[: len(page), column, kind * self.VECTOR : (kind + 1) * self.VECTOR] = means
                behind.append((column, kind, flat, sizes))
            inputs[: len(page), column, size - 2 : size] = [row[2:] for row in page]
            real[: len(page), column] = True
        inputs[..., -1] = 1
        return inputs, real, behind

    def _run(self, side: str, inputs: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """The states of one direction and what its gradient needs."""
        order = range(len(inputs)) if side == "ahead" else range(len(inputs) - 1, -1, -1)
        drive = inputs @ self.weights[f"{side}_input"]
        states = np.zeros((len(inputs), inputs.shape[1], self.STATE))
        state, cell, tape = states[0] * 0, states[0] * 0, []
        for t in order:
            gates = drive[t] + state @ self.weights[f"{side}_state"]
            keep, write, show = (1 / (1 + np.exp(-gates[:, i * self.STATE : (i + 1) * self.STATE])) for i in range(3))
            new = np.tanh(gates[:, 3 * self.STATE :])
            now = real[t][:, None]
            next_cell = np.where(now, keep * cell + write * new, cell)
            next_state = np.where(now, show * np.tanh(next_cell), state)
            tape.append((t, state, cell, next_cell, keep, write, show, new))
            state, cell = next_state, next_cell
            states[t] = state
        return states, tape

    def probabilities(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, the probability that each of its blocks belongs to the article.

        Pages of similar length are read together, so few steps are padding and a very long page
        is read on its own.
        """
        found = [np.zeros(0)] * len(pages)
        by_length = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]), reverse=True)
        while by_length:
            size = max(1, BLOCKS_AT_A_TIME // len(pages[by_length[0]]))
            together, by_length = by_length[:size], by_length[size:]
            inputs, real, _ = self._inputs([self.describe(pages[i]) for i in together])
            states = np.concatenate([self._run(s, inputs, real)[0] for s in ("ahead", "back")], axis=2)
            score = 1 / (1 + np.exp(-(states @ self.weights["output"][:-1] + self.weights["output"][-1])))
            for column, i in enumerate(together):
                found[i] = score[: len(pages[i]), column]
        return found

    def fit(self, pages: list[list[Block]], steps: int = 400, batch: int = 24, rate: float = 0.02) -> None:
        """Adam on the logistic loss of the blocks whose path tells their role."""
        random = np.random.default_rng(3)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        pages = [page for page in pages if any(told_role(names) == 1 for names, _ in page)]
        words = [word for page in pages for _, text in page for word in text.split()[:50]]
        for step in range(1, steps + 1 if pages else 0):
            shown, roles = [], []
            for i in random.integers(len(pages), size=batch):
                page = _with_more_kinds(pages[i], words, random)
                roles.append([told_role(names) for names, _ in page])
                shown.append(self.describe(_less_telling(page, random)))
            for name, slope in self._slopes(shown, roles).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
                self.weights[name] -= size * mean / (np.sqrt(square) + 1e-8)

    def _slopes(self, pages: list[list[tuple]], roles: list[list[int | None]]) -> dict[str, np.ndarray]:
        """The gradient of the mean loss, through both directions back to the vectors."""
        inputs, real, behind = self._inputs(pages)
        runs = {side: self._run(side, inputs, real) for side in ("ahead", "back")}
        states = np.concatenate([states for states, _ in runs.values()], axis=2)
        score = 1 / (1 + np.exp(-(states @ self.weights["output"][:-1] + self.weights["output"][-1])))
        error = np.zeros(real.shape)
        for column, page in enumerate(roles):
            for row, role in enumerate(page):
                if role is not None:
                    error[row, column] = score[row, column] - role
        error /= max(np.count_nonzero(error), 1)
        slopes = {"output": np.append(np.einsum("tp,tps->s", error, states), error.sum())}
        into = np.zeros_like(inputs)
        for half, (side, (_, tape)) in enumerate(runs.items()):
            outer = self.weights["output"][half * self.STATE : (half + 1) * self.STATE]
            weights_in, weights_state = self.weights[f"{side}_input"], self.weights[f"{side}_state"]
            slope_in, slope_state = np.zeros_like(weights_in), np.zeros_like(weights_state)
            d_state = np.zeros((inputs.shape[1], self.STATE))
            d_cell = np.zeros_like(d_state)
            for t, state, cell, next_cell, keep, write, show, new in reversed(tape):
                d_state = d_state + error[t][:, None] * outer
                now = real[t][:, None]
                squashed = np.tanh(next_cell)
                d_next = d_cell + d_state * show * (1 - squashed**2)
                d_gates = np.concatenate(
                    [
                        d_next * cell * keep * (1 - keep),
                        d_next * new * write * (1 - write),
                        d_state * squashed * show * (1 - show),
                        d_next * write * (1 - new**2),
                    ],
                    axis=1,
                ) * now
                slope_in += inputs[t].T @ d_gates
                slope_state += state.T @ d_gates
                into[t] += d_gates @ weights_in.T
                d_state = np.where(now, d_gates @ weights_state.T, d_state)
                d_cell = np.where(now, d_next * keep, d_cell)
            slopes |= {f"{side}_input": slope_in, f"{side}_state": slope_state}
        slopes["slots"] = np.zeros_like(self.weights["slots"])
        for column, kind, flat, sizes in behind:
            part = into[: len(sizes), column, kind * self.VECTOR : (kind + 1) * self.VECTOR] / sizes[:, None]
            np.add.at(slopes["slots"], flat, np.repeat(part, sizes, axis=0))
        return slopes


def _less_telling(page: list[Block], random: np.random.Generator) -> list[Block]:
    """``page`` with some names left out; mostly its article, and at times all else, stands in plain boxes."""
    boxes = {}
    for telling, share in ((ARTICLE_NAMES, 0.7), (OTHER_NAMES, 0.1)):
        if random.random() < share:
            unknown = [f"name{random.integers(10**6)}" for _ in range(random.integers(3))]
            boxes |= dict.fromkeys(telling, (*PLAIN_BOXES[random.integers(len(PLAIN_BOXES))], *unknown))
    return [
        (tuple(shown for n in names if random.random() > 0.1 for shown in boxes.get(n, (n,))), text) for names, text in page
    ]


def _with_more_kinds(page: list[Block], words: list[str], random: np.random.Generator) -> list[Block]:
    """``page`` with a few blocks of other roles between its own, made of words from the pages.

    The article's element gets another of the names that articles have.
    """
    others, name = sorted(OTHER_NAMES), sorted(ARTICLE_NAMES)[random.integers(len(ARTICLE_NAMES))]
    page = [(tuple(name if n in ARTICLE_NAMES else n for n in names), text) for names, text in page]
    for _ in range(random.integers(6)):
        path = ("html", "body", "div", others[random.integers(len(others))], ("p", "li", "div", "label", "h1", "h2")[random.integers(6)])
        article = [i for i, (names, _) in enumerate(page) if told_role(names) == 1]
        outside = (article[0], article[-1] + 1, len(page))[random.integers(3)]
        for _ in range(random.integers(1, 5)):
            text = " ".join(words[i] for i in random.integers(len(words), size=random.integers(1, 40)))
            page.insert(outside, (path, text))
    return page


def train(pages: DataFrame, most_pages: int = TRAINING_PAGES, html_column: str = "html") -> BlockLabeller:
    """A labeller trained on at most ``most_pages`` pages, picked by the hash of their markup."""
    picked = pages.select(F.col(html_column).alias("html")).where("html IS NOT NULL")
    sample = picked.orderBy(F.xxhash64("html"), "html").limit(most_pages)
    labeller = BlockLabeller()
    labeller.fit([blocks_of(row["html"]) for row in sample.toLocalIterator()])
    return labeller


def article_of(blocks: list[Block], chances: np.ndarray) -> str:
    """The text of the blocks that belong to the article, in order.

    Neighbours with the same path, such as the paragraphs of a section, are judged together by
    their mean log odds, so a very short one does not get lost among them.
    """
    odds = np.log(np.maximum(chances, 1e-9)) - np.log(np.maximum(1 - chances, 1e-9))
    kept, at = [], 0
    for _, run in groupby(blocks, key=lambda block: block[0]):
        texts = [text for _, text in run]
        if odds[at : at + len(texts)].mean() > 0:
            kept += texts
        at += len(texts)
    return " ".join(kept)


def main_text(
    pages: DataFrame, labeller: BlockLabeller, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: page_id, url, text of the blocks labelled as article, n_chars."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            read = [blocks_of(html) for html in batch.column("html").to_pylist()]
            texts = [article_of(*page) for page in zip(read, labeller.probabilities(read), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    chosen = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html")
    )
    extracted = chosen.mapInArrow(extract, "page_id long, url string, text string")
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))
