"""Byte-pair encoding with a deterministic automaton compiled from the merge list.

The automaton reads token sequences: its language holds exactly those sequences
that byte-pair merging can produce. It starts as one state with an arc for each
single symbol, and every merge (a, b) adds one gadget:

* the new token gets an arc wherever ``a`` could be followed by ``b``, and leads
  to a copy of the state that ``b`` leads to at that moment;
* the arc ``b`` leaves the state after ``a``, since that pair no longer stays apart.

So the state depends on the last token alone. Copies share their history
instead of repeating tens of thousands of arcs: a gadget stores the merge's two
parts and its rank, and a transition is looked up by walking those gadgets back
to the moment a copy was made. Transitions that were used stay in a table.

A word has one path through the automaton, so encoding walks the arcs that spell
the word and decoding prints their labels.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from rowtide.llm.batches import append_columns

END = "Ā"  # stands for the end of a word in the automaton's alphabet; bytes are U+0000 to U+00FF
TABLE_LIMIT = 300_000    # transitions, and words, that a process keeps before it starts afresh


def byte_letters() -> dict[str, str]:
    """The printable letter of each byte in byte-level vocabularies, to that byte as a character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Deterministic automaton of the token sequences that a merge list produces.

    ``symbols`` maps single symbols to ids; ``merges`` lists (left, right, new)
    token texts in order of priority, with the id of each new token.
    """

    def __init__(self, symbols: dict[str, int], merges: Iterable[tuple[str, str, int]]):
        self.arcs: dict = {}                 # texts of the arcs, letter by letter; the token stands under ""
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.rank: dict[int, int] = {}
        self.removed: dict[tuple[int, int], int] = {}   # (token, next token) -> rank of the merge that cut the arc
        self.table: dict[int, bool] = {}     # known transitions, by token << 20 | next token
        ids, live = dict(symbols), set(symbols.values())    # live: tokens that merging can reach
        for text, token in symbols.items():
            self.rank[token] = -1
            self._add_arc(text, token)
        for rank, (a, b, token) in enumerate(merges):
            x, y = ids[a], ids[b]
            if x in live and y in live and self._follows(x, y):
                self._add_arc(a + b, token)
                live.add(token)
            ids[a + b] = token
            self.left[token], self.right[token], self.rank[token] = x, y, rank
            self.removed[x, y] = rank
        self._list_arcs(self.arcs)
        self.longest = max(map(len, ids))

    def _add_arc(self, text: str, token: int) -> None:
        node = self.arcs
        for letter in text:
            node = node.setdefault(letter, {})
        node[""] = token

    def _list_arcs(self, node: dict, above: tuple = (), depth: int = 0) -> None:
        """Let every place in ``arcs`` name all arcs on the way there as (length, token), the longest first."""
        token = node.get("")
        own = above if token is None else ((depth, token), *above)
        for letter, below in node.items():
            if letter:
                self._list_arcs(below, own, depth + 1)
        node[""] = own

    def _follows(self, x: int, y: int) -> bool:
        """Whether the state after token ``x`` has an arc for token ``y``."""
        moment = len(self.removed) + 1
        while True:
            cut = self.removed.get((x, y))
            if cut is not None and cut < moment:
                return False
            made_x, made_y = self.rank[x], self.rank[y]
            if made_x < 0 and made_y < 0:
                return True
            if made_x >= made_y:    # the state after x copies the one after its right part, before this merge
                moment, x = min(moment, made_x), self.right[x]
            else:                   # arc y was added beside the arc of its left part, after this merge's cut
                moment, y = min(moment, made_y + 1), self.left[y]

    def follows(self, x: int, y: int) -> bool:
        known = self.table.get(x << 20 | y)
        if known is None:
            if len(self.table) >= TABLE_LIMIT:
                self.table.clear()
            known = self.table[x << 20 | y] = self._follows(x, y)
        return known

    def _spelled(self, word: str, at: int) -> tuple[tuple[int, int], ...]:
        """(length, token) of the arcs that spell the word from a position, longest first."""
        node = self.arcs
        for letter in word[at:at + self.longest]:
            below = node.get(letter)
            if below is None:
                break
            node = below
        return node[""]

    def encode(self, word: str) -> list[int]:
        """The tokens of the word's only path; each position is left for good once all its arcs have failed."""
        path, choices = [], [iter(self._spelled(word, 0))]
        ends, dead = [0], set()
        while ends[-1] < len(word):
            for length, token in choices[-1]:
                end = ends[-1] + length
                if end not in dead and (not path or self.follows(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    choices.append(iter(self._spelled(word, end)))
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a symbol of this word")
                dead.add(ends.pop())
                choices.pop()
                path.pop()
        return path


# Characters whose lower case, composition and class are plain: Latin letters and common punctuation.
OTHER_SCRIPTS = re.compile("[^\x00-ſ‐-…€]")
PLAIN_WORDS = re.compile("[a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ſ]+|'(?:[stmd]|re|ve|ll)|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                         "|[^\t-\r \x85\xa0a-zA-Z0-9\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xc0-\xd6\xd8-\xf6\xf8-ſ]+")


class _Words(dict):
    """Token ids of words as 32-bit little-endian bytes, encoded when first met."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_LIMIT:
            self.clear()
        ids = self.encode(word)
        if len(word) > 100:     # such words hardly come again
            return ids
        self[word] = ids
        return ids


class WordBpe:
    """Encoder and decoder for a word-level BPE file in the ``tokenizers`` JSON format.

    The file must describe lower-cased text, split into words whose last symbol
    carries an end-of-word suffix, with byte-level symbols. Jobs that only count
    tokens or need them on the way can do without the ``automaton``; the library
    then encodes new words, to the same ids and in less time.
    """

    def __init__(self, path: str, automaton: bool = True):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = str.maketrans(byte_letters())

        def plain(token: str) -> str:
            inner = token.removesuffix(suffix)
            return inner.translate(letters) + END * (inner != token)

        if automaton:
            merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
            made = {a + b for a, b in merges}
            self.automaton = MergeAutomaton({plain(t): i for t, i in vocab.items() if t not in made},
                                            ((plain(a), plain(b), vocab[a + b]) for a, b in merges))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = _Words(self._encode_word if automaton else self._encode_word_by_library)
        self.letters = letters
        self.printed = str.maketrans({b: a for a, b in byte_letters().items()})
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model

    def _encode_word(self, word: str) -> bytes:
        return array("i", self.automaton.encode(word.encode().decode("latin-1") + END)).tobytes()

    def _encode_word_by_library(self, word: str) -> bytes:
        if not (word.isascii() and word.isalnum()):
            word = word.encode().decode("latin-1").translate(self.printed)
        return array("i", [t.id for t in self.model.tokenize(word)]).tobytes()

    def split(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if OTHER_SCRIPTS.search(text):
            pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [p.translate(self.letters).encode("latin-1").decode() for p, _ in pieces]
        return PLAIN_WORDS.findall(text.lower())

    def encode_bytes(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers in one byte string."""
        if self.special_pattern and "<|" in text:
            parts = self.special_pattern.split(text)
            return b"".join(array("i", [self.special[p]]).tobytes() if i % 2 else self.encode_bytes(p)
                            for i, p in enumerate(parts)) if len(parts) > 1 else self._encode_plain(text)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<i4").tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """Labels of the arcs, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def load_bpe(path: str, automaton: bool = True) -> WordBpe:
    """One encoder for each file and process."""
    return WordBpe(path, automaton)


def word_bpe_path(path: str | None = None) -> str:
    """The given vocabulary file, or the word-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _id_lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(p) // 4 for p in parts]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_column(df: DataFrame, text: str = "text", ids: str = "token_ids", path: str | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of a text column; null and empty texts get an empty list."""
    def start():
        encode = load_bpe(word_bpe_path(path)).encode_bytes
        return lambda texts: [_id_lists([encode(t) if t else b"" for t in texts.to_pylist()])]

    return append_columns(df, [text], start, [StructField(ids, ArrayType(IntegerType()))], keep)


def decode_column(df: DataFrame, ids: str = "token_ids", text: str = "decoded", path: str | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """Add the text of a column of token ids; null becomes the empty text."""
    def start():
        bpe = load_bpe(word_bpe_path(path))
        return lambda lists: [[bpe.decode(x.values.to_pylist() if x.is_valid else ()) for x in lists]]

    return append_columns(df, [ids], start, [StructField(text, StringType())], keep)


def round_trip_columns(df: DataFrame, text: str = "text", ids: str = "token_ids", decoded: str = "decoded",
                       path: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add both the token ids of a text column and the text that they decode to, in one pass."""
    def start():
        bpe = load_bpe(word_bpe_path(path))

        def run(texts):
            parts = [bpe.encode_bytes(t) if t else b"" for t in texts.to_pylist()]
            return [_id_lists(parts), [bpe.decode(np.frombuffer(p, "<i4").tolist()) for p in parts]]
        return run

    return append_columns(df, [text], start, [StructField(ids, ArrayType(IntegerType())),
                                              StructField(decoded, StringType())], keep)
