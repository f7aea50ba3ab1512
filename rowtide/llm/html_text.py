"""Main text of web pages by a recurrent labeller of text blocks.

A page becomes the sequence of its text blocks. Each block is described by a
vector of its tag path (tags, classes and ids of the elements around it), a
vector of its words and a few sizes. A bidirectional LSTM reads the whole
sequence in both directions, so what stands before and after a block bears on
whether it counts as article text.

No page comes with labels, so the network is trained on page layouts composed
here: articles between menus, headers, sidebars, adverts, notices, forms,
comments and footers in many markups. Training is small, runs once in a process
and always gives the same weights.
"""

from __future__ import annotations

import functools
import html
import random
import re
import zlib
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from rowtide.llm.batches import append_columns

PATH_SIZE, WORD_SIZE, SIZES = 128, 16, 3
HIDDEN = 16
STEP_BLOCKS = 40_000    # blocks that the network reads at once, with padding

OPENING = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>"']*+)((?:"[^"]*"|'[^']*'|[^'">]++)*+)>""")
QUOTE_OR_END = re.compile("[\"'>]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")
# Elements without text of their own to show; their content is skipped as it stands.
SILENT = {"script", "style", "template", "noscript", "title", "iframe", "svg", "object", "textarea"}
# Elements of a formula; annotations repeat it in another notation that is not shown.
ANNOTATION = {"annotation", "annotation-xml"}
MATH = {"math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mlabeledtr", "mmultiscripts", "mn", "mo", "mover",
        "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup",
        "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "none", "semantics"} | ANNOTATION
# Elements that a slash at the end of their start tag closes, unless it belongs to a value without quotes.
CLOSED_BY_SLASH = {"svg"} | MATH
# Elements inside a line of text. All others end a block.
INLINE = MATH | {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that a new one of the same kind closes.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Block:
    text: str
    names: np.ndarray   # hashed counts of the names on its tag path
    depth: int          # number of names on that path, repeated ones included
    linked: float       # share of the characters that stand in links


class _Markup:
    """Finds the tags and comments of a page from any place on, in time that grows with the length of the page only."""

    def __init__(self, page: str):
        self.page = page
        self.last_end = page.rfind(">")
        self.ends: tuple[list[int], list[bool]] | None = None       # worked out when a tag without an end is met

    def find(self, at: int) -> tuple[int, int, re.Match | None] | None:
        """Start and end of the next markup, with its match if it is a tag. What only looks like a tag is text."""
        while found := OPENING.search(self.page, at):
            start, at = found.span()
            if found[0] == "<!--":
                end = self.page.find("-->", at)
                return start, len(self.page) if end < 0 else end + 3, None
            if start > self.last_end:
                continue
            if found[0] in ("<!", "<?"):
                return start, self.page.index(">", start) + 1, None
            if self.ends and not self.ends[1][bisect_left(self.ends[0], start)]:
                continue
            if tag := TAG.match(self.page, start):
                return start, tag.end(), tag
            self.ends = self._ends()
        return None

    def _ends(self) -> tuple[list[int], list[bool]]:
        """The places of all quotes and ">", and whether a tag that comes to each one outside of quotes has an end."""
        places = [m.start() for m in QUOTE_OR_END.finditer(self.page)]
        ends = [False] * (len(places) + 1)
        partner: dict[str, int] = {}        # where each kind of quote stands next
        for i in range(len(places) - 1, -1, -1):
            mark = self.page[places[i]]
            if mark == ">":
                ends[i] = True
            else:
                ends[i] = mark in partner and ends[partner[mark] + 1]
                partner[mark] = i
        return places, ends


class _OpenElements:
    """The elements around a place. Each one keeps the description of its whole path, so none is ever built anew."""

    def __init__(self):
        self.stack: list[tuple[str, tuple[str, ...], np.ndarray, int]] = []
        self.tags: Counter[str] = Counter()
        self.names: Counter[str] = Counter()

    def path(self) -> tuple[np.ndarray, int]:
        return self.stack[-1][2:] if self.stack else (_name_vector(()), 0)

    def last(self) -> str:
        return self.stack[-1][0] if self.stack else ""

    def push(self, tag: str, own: tuple[str, ...]) -> None:
        vector, depth = self.path()
        new = tuple(n for n in dict.fromkeys(own) if not self.names[n])
        for name in own:
            self.names[name] += 1
        self.tags[tag] += 1
        self.stack.append((tag, own, vector + _name_vector(new) if new else vector, depth + len(own)))

    def pop(self) -> str:
        tag, own, *_ = self.stack.pop()
        for name in own:
            self.names[name] -= 1
        self.tags[tag] -= 1
        return tag

    def close(self, tag: str) -> None:
        """End the innermost element of a kind, and all that are open in it; without one, nothing ends."""
        while self.tags[tag] and self.pop() != tag:
            pass


def _closed_by_slash(inside: str) -> bool:
    """Whether the slash at the end of a start tag closes the element, and is not part of a value without quotes."""
    if not inside.endswith("/"):
        return False
    gap = max(map(inside.rfind, " \t\n\r\f\"'"))
    after_equals = gap >= 0 and inside[gap].isspace() and inside[:gap].rstrip().endswith("=")
    return not after_equals and "=" not in inside[gap + 1:]


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space made single, character references decoded."""
    blocks: list[Block] = []
    around = _OpenElements()
    pieces: list[str] = []
    linked = [0, 0]
    endless: set[str] = set()       # annotations that nothing ends from here on, so their text stays
    page = page or ""

    def close_block() -> None:
        if pieces:
            text = SPACE.sub(" ", html.unescape("".join(pieces))).strip()
            if text:
                blocks.append(Block(text, *around.path(), linked[1] / max(1, sum(linked))))
            pieces.clear()
            linked[:] = 0, 0

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            linked[any(element[0] == "a" for element in around.stack[-3:])] += len(text)

    at, markup = 0, _Markup(page)
    while found := markup.find(at):
        add(page[at:found[0]])
        at, found = found[1:]
        if not found:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            close_block()
        if found[1]:
            around.close(tag)
            continue
        if tag in CLOSED_BY_SLASH and _closed_by_slash(found[3]):
            continue
        if tag in ANNOTATION - endless and around.tags["math"]:
            end = re.compile(rf"</{tag}\s*>|(?=</math\s*>)", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            else:
                endless.add(tag)
            continue
        if tag in SILENT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:       # an inline element left open ends with its block
            while around.last() in INLINE:
                around.pop()
        if around.last() in SELF_CLOSING.get(tag, ()):
            around.pop()
        names = " ".join(next(filter(None, x), "") for x in NAMES.findall(found[3])) if found[3] else ""
        own = tuple(re.findall(r"[a-z]+", names.lower())) if names else ()
        around.push(tag, own if tag in INLINE else (f"<{tag}", *own))
    add(page[at:])
    close_block()
    return blocks


class _WordPlaces(dict):
    """The place of each word in a block's word vector, hashed when first met."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 200_000:
            self.clear()
        place = self[word] = zlib.crc32(word.encode()) % WORD_SIZE
        return place


WORD_PLACES = _WordPlaces()


@functools.lru_cache(maxsize=50_000)
def _name_vector(names: tuple[str, ...]) -> np.ndarray:
    """Hashed counts of different names; each name has two places, so chance overlaps matter little."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for name in names:
        code = zlib.crc32(name.encode())
        vector[code % PATH_SIZE] += 1
        vector[(code >> 16) % PATH_SIZE] += 1
    return vector


def features(blocks: list[Block]) -> np.ndarray:
    made = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + SIZES), np.float32)
    if not blocks:
        return made
    words = [b.text.lower().split() for b in blocks]
    lengths = np.array([len(w) for w in words])
    places = np.fromiter(map(WORD_PLACES.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
    counts = np.bincount(np.repeat(np.arange(len(blocks)), lengths) * WORD_SIZE + places, minlength=len(blocks) * WORD_SIZE)
    made[:, :PATH_SIZE] = [b.names for b in blocks]
    made[:, PATH_SIZE:-SIZES] = counts.reshape(-1, WORD_SIZE) / lengths[:, None]
    made[:, -3] = np.log1p(lengths) / 5
    made[:, -2] = [b.linked for b in blocks]
    made[:, -1] = [b.depth / 10 for b in blocks]
    return made


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one sigmoid output for each block."""

    def __init__(self, seed: int = 7):
        noise = np.random.default_rng(seed)
        width = PATH_SIZE + WORD_SIZE + SIZES
        self.weights = {"out": noise.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32)}
        for way in ("ahead", "back"):
            self.weights[way] = noise.normal(0, 0.15, (width + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32)
            self.weights[way][-1, HIDDEN:2 * HIDDEN] = 1     # remember by default

    def _read(self, inputs: np.ndarray, real: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden states of one direction; padding leaves the state as it is."""
        steps, pages, _ = inputs.shape
        table, width = self.weights[way], inputs.shape[2]
        ready = inputs.reshape(steps * pages, -1) @ table[:width] + table[-1]
        ready = ready.reshape(steps, pages, -1)
        hidden = np.zeros((pages, HIDDEN), np.float32)
        cell = np.zeros_like(hidden)
        states = np.zeros((steps, pages, HIDDEN), np.float32)
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            gates = ready[t] + hidden @ table[width:-1]
            take, hold, show = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            here = real[t][:, None]
            if trace is not None:
                trace.append((t, hidden, cell, take, hold, show, new, here))
            cell = np.where(here, hold * cell + take * new, cell)
            hidden = np.where(here, show * np.tanh(cell), hidden)
            states[t] = hidden
        return states

    def probabilities(self, inputs: np.ndarray, real: np.ndarray) -> np.ndarray:
        out = self.weights["out"]
        both = np.concatenate([self._read(inputs, real, way) for way in ("ahead", "back")], axis=2)
        return _sigmoid(both @ out[:-1] + out[-1])

    def gradients(self, inputs: np.ndarray, real: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, back through every step of both directions."""
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = {way: self._read(inputs, real, way, traces[way]) for way in traces}
        out = self.weights["out"]
        both = np.concatenate([states["ahead"], states["back"]], axis=2)
        error = (_sigmoid(both @ out[:-1] + out[-1]) - wanted) * real / max(1, real.sum())
        made = {"out": np.append(np.einsum("tp,tph->h", error, both), error.sum()).astype(np.float32)}
        for k, way in enumerate(traces):
            table, width = self.weights[way], inputs.shape[2]
            grown = np.zeros_like(table)
            from_out = error[:, :, None] * out[k * HIDDEN:(k + 1) * HIDDEN]
            d_hidden = np.zeros(states[way].shape[1:], np.float32)
            d_cell = np.zeros_like(d_hidden)
            for t, hidden, cell, take, hold, show, new, here in reversed(traces[way]):
                d_hidden = d_hidden + from_out[t]
                bent = np.tanh(np.where(here, hold * cell + take * new, cell))
                into = np.where(here, d_cell + d_hidden * show * (1 - bent ** 2), 0)
                d_gates = np.concatenate([into * new * take * (1 - take), into * cell * hold * (1 - hold),
                                          np.where(here, d_hidden * bent * show * (1 - show), 0), into * take * (1 - new ** 2)], 1)
                grown[:width] += inputs[t].T @ d_gates
                grown[width:-1] += hidden.T @ d_gates
                grown[-1] += d_gates.sum(0)
                d_hidden = np.where(here, 0, d_hidden) + d_gates @ table[width:-1].T
                d_cell = np.where(here, into * hold, d_cell)
            made[way] = grown
        return made

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over shuffled batches of (features, labels)."""
        order = np.random.default_rng(3)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(rounds):
            places = order.permutation(len(pages))
            for first in range(0, len(pages), batch):
                chosen = [pages[i] for i in places[first:first + batch]]
                inputs, real = padded([x for x, _ in chosen])
                wanted = np.zeros(real.shape, np.float32)
                for i, (_, labels) in enumerate(chosen):
                    wanted[:len(labels), i] = labels
                step += 1
                for k, g in self.gradients(inputs, real, wanted).items():
                    g = np.clip(g, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= (rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block is main text, for pages of any length; pages of like length are read together."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        waiting: list[int] = []
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        for place, i in enumerate(order):
            waiting.append(i)
            following = len(pages[order[place + 1]]) if place + 1 < len(order) else None
            if following is None or following * (len(waiting) + 1) > STEP_BLOCKS:
                chances = self.probabilities(*padded([pages[k] for k in waiting]))
                for column, k in enumerate(waiting):
                    result[k] = chances[:len(pages[k]), column] >= 0.5
                waiting = []
        return result


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Feature sequences side by side as (step, page, feature), and which places are real."""
    steps = max(map(len, pages))
    inputs = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros((steps, len(pages)), bool)
    for i, page in enumerate(pages):
        inputs[:len(page), i] = page
        real[:len(page), i] = True
    return inputs, real


# Words that name the parts of a page in class and id attributes.
ARTICLE_NAMES = ("article", "content", "post", "entry", "story", "main", "body", "text", "post content", "article body", "entry content")
OTHER_NAMES = {
    "menu": ("nav", "menu", "navbar", "navigation", "breadcrumb", "topbar", "links", "pagination"),
    "header": ("header", "masthead", "site header", "banner", "branding", "logo"),
    "footer": ("footer", "site footer", "copyright", "bottom", "legal", "colophon"),
    "sidebar": ("sidebar", "aside", "widget", "related", "recommended", "popular", "rail", "tags", "archive"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "banner ad", "promotion"),
    "notice": ("cookie", "notice", "consent", "gdpr", "alert", "popup", "modal", "overlay", "privacy banner", "message"),
    "form": ("form", "newsletter", "subscribe", "signup", "login", "search", "contact form"),
    "comments": ("comments", "comment", "replies", "discussion", "disqus", "comment list", "reader comments", "responses"),
    "share": ("share", "social", "share buttons", "follow", "author bio", "byline tools"),
}
OTHER_TAGS = {"menu": ("nav", "ul", "div"), "header": ("header", "div"), "footer": ("footer", "div"), "sidebar": ("aside", "div", "section"),
              "advert": ("div", "aside", "ins", "section"), "notice": ("div", "section", "aside", "dialog"), "form": ("form", "form", "div"),
              "comments": ("section", "div", "ol"), "share": ("div", "ul")}
TYPICAL_WORDS = {"menu": "home about news contact products login", "header": "welcome search menu sign in",
                 "footer": "copyright all rights reserved terms privacy", "sidebar": "related popular latest read more archive",
                 "advert": "buy now sponsored offer sale free", "notice": "we use cookies accept agree policy",
                 "form": "email name subscribe send submit password", "comments": "reply says comment posted thanks agree",
                 "share": "share tweet like follow print"}


def invented_page(rng: random.Random) -> tuple[str, set[str]]:
    """A made-up page in a random layout, and the texts of its article blocks."""
    main: set[str] = set()

    def words(few: int, many: int, typical: str = "") -> str:
        known = typical.split()
        return " ".join(rng.choice(known) if known and rng.random() < 0.4 else
                        "".join(rng.choice("aeioubcdfghlmnprst") for _ in range(rng.randint(2, 9)))
                        for _ in range(rng.randint(few, many)))

    def named(tag: str, names: str | None, inner: str) -> str:
        kind = rng.choice(("class", "class", "id"))
        return f'<{tag} {kind}="{names.replace(" ", rng.choice("- _"))}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"

    def other(kind: str) -> str:
        tag = rng.choice(OTHER_TAGS[kind])
        plain = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        inner = ""
        for _ in range(rng.choice((1, 1, 2, 4, 6))):
            text = words(1, rng.choice((3, 12, 40)) if kind not in ("menu", "share") else 3, TYPICAL_WORDS[kind])
            if kind in ("menu", "share", "sidebar") and rng.random() < 0.8:
                text = f'<a href="/x">{text}</a>'
            inner += f"<li>{text}</li>" if tag in ("ul", "ol") else rng.choice((f"<p>{text}</p>", f"<div>{text}</div>", f"<li>{text}</li>", f"<h3>{text}</h3>", text + "<br>"))
        if tag == "nav" and rng.random() < 0.6:
            inner = f"<ul>{inner}</ul>"
        return named(tag, None if plain else rng.choice(OTHER_NAMES[kind]), inner)

    def block(tag: str, few: int, many: int) -> str:
        text = words(few, many)
        main.add(text)
        if rng.random() < 0.15:
            first, _, rest = text.partition(" ")
            return f'<{tag}><a href="/y">{first}</a> {rest}</{tag}>'
        return f"<{tag}>{text}</{tag}>"

    body = block("h1", 2, 14) if rng.random() < 0.8 else ""
    for _ in range(rng.choice((1, 2, 4, 7, 12))):
        draw = rng.random()
        body += block("h2", 1, 8) if draw < 0.08 else block("li", 1, 20) if draw < 0.16 else block(
            "blockquote", 4, 40) if draw < 0.2 else block("td", 1, 8) if draw < 0.24 else block("p", 1, 90)
        if rng.random() < 0.07:
            body += other(rng.choice(("advert", "share", "sidebar", "form")))
    if rng.random() < 0.1:
        body = f"<b>{body}"
    if rng.random() < 0.15:
        body += other("comments")
    frame = rng.random()
    article = f"<article>{body}</article>" if frame < 0.4 else f"<main>{body}</main>" if frame < 0.5 else named(
        rng.choice(("div", "section", "article", "main")), rng.choice(ARTICLE_NAMES), body)
    if rng.random() < 0.3:
        article = named("div", rng.choice(("wrapper", "container", "page", "row", "site")), article)
    before = [k for k in ("notice", "header", "menu", "advert", "sidebar", "form") if rng.random() < 0.45]
    after = [k for k in ("share", "advert", "comments", "sidebar", "form", "menu", "notice", "footer") if rng.random() < 0.4]
    return "<html><body>" + "".join(map(other, before)) + article + "".join(map(other, after)) + "</body></html>", main


@functools.lru_cache(maxsize=1)
def trained_labeller(pages: int = 1500) -> BlockLabeller:
    """The labeller after training on invented layouts."""
    rng = random.Random(11)
    examples = []
    for _ in range(pages):
        page, main = invented_page(rng)
        blocks = blocks_of(page)
        examples.append((features(blocks), np.array([b.text in main for b in blocks], np.float32)))
    labeller = BlockLabeller()
    labeller.fit(examples)
    return labeller


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    blocks = [blocks_of(page) for page in pages]
    chosen = labeller.label([features(b) for b in blocks])
    return [" ".join(b.text for b, main in zip(page, labels) if main) for page, labels in zip(blocks, chosen)]


def main_text_column(df: DataFrame, page: str = "html", name: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the main text of a column of web pages; null and pages without any give an empty text."""
    labeller = trained_labeller()       # trained once here and sent to the tasks: some 80 kB

    def start():
        return lambda pages: [main_texts(pages.to_pylist(), labeller)]

    return append_columns(df, [page], start, [StructField(name, StringType())], keep)
