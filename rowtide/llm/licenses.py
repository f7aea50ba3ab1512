"""Licence statements in texts: identifier tags with their expressions, and notice phrases.

One Aho-Corasick pass over the words of a text finds every phrase. Where it
meets an identifier tag, the expression behind the tag is parsed with a
shunting-yard parser and evaluated.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField

from rowtide.llm.batches import append_columns

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices: phrase, label and how surely it is a licence statement.
NOTICES = {
    "licensed under": ("", 0.4), "released under the": ("", 0.3), "all rights reserved": ("proprietary", 0.5),
    "mit license": ("", 0.6), "apache license": ("", 0.6), "general public license": ("", 0.6),
    "lesser general public license": ("lgpl", 0.8), "affero general public license": ("agpl", 0.8),
    "mozilla public license": ("mpl", 0.8), "bsd license": ("bsd", 0.8), "creative commons": ("cc", 0.7),
    "licensed under cc by": ("cc", 0.8), "cc0 1 0": ("cc0", 0.8), "boost software license": ("bsl", 0.8),
    "permission is hereby granted free of charge to any person": ("mit", 0.8),
    "redistribution and use in source and binary forms": ("bsd", 0.8),
    "permission to use copy modify and or distribute this software": ("isc", 0.8),
    "this is free and unencumbered software released into the public domain": ("unlicense", 0.9),
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
# Beginnings of licence identifiers, their label, and whether others may use the work in closed products.
FAMILIES = {
    "mit": ("mit", True), "apache": ("apache", True), "gpl": ("gpl", False), "lgpl": ("lgpl", False),
    "agpl": ("agpl", False), "bsd": ("bsd", True), "mpl": ("mpl", False), "cc-by-nc": ("cc", False),
    "cc-by": ("cc", True), "cc0": ("cc0", True), "isc": ("isc", True), "bsl": ("bsl", True),
    "unlicense": ("unlicense", True),
}
PRIORITY = {"or": 1, "and": 2, "with": 3}

# Letters A-Z in lower case; every ASCII character that is no letter or digit becomes a space.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def parse_expression(text: str) -> list[str]:
    """A licence expression in postfix order, by the shunting-yard method.

    The expression ends where the text stops being one. Unbalanced brackets
    close at the end, and operators without both operands are left out.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = False     # whether the last thing read was an operand

    for token in re.findall(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*|\S", text):
        low = token.lower()
        if low in PRIORITY and operand:
            while waiting and waiting[-1] != "(" and PRIORITY[waiting[-1]] >= PRIORITY[low]:
                output.append(waiting.pop())
            waiting.append(low)
            operand = False
        elif token == "(" and not operand:
            waiting.append(token)
        elif token == ")" and operand and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif not operand and low not in PRIORITY and low[0].isalnum():
            output.append(low)
            operand = True
        else:
            break
    if not operand and waiting:     # an operator at the end, or an open bracket, has nothing behind it
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return output + [w for w in reversed(waiting) if w != "("]


def evaluate(postfix: list[str]) -> tuple[set[str], bool] | None:
    """Labels of an expression, and whether it lets others use the work in closed products.

    ``or`` leaves the choice, ``and`` binds to both, and an exception behind
    ``with`` lifts the terms of a copyleft licence. None for an empty expression.
    """
    stack: list[tuple[set[str], bool]] = []
    for token in postfix:
        if token in PRIORITY:
            (more, free), (labels, ours) = stack.pop(), stack.pop()
            stack.append((labels, True) if token == "with" else
                         (labels | more, ours or free if token == "or" else ours and free))
        else:
            name = max((f for f in FAMILIES if token.startswith(f)), key=len, default=None)
            label, free = FAMILIES.get(name, (token, False))
            stack.append(({label}, free))
    return stack[-1] if stack else None


@functools.lru_cache(maxsize=1)
def phrases() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score, permissive) of one text."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, doubt, closed = [], set(), set(), 1.0, None
    at = word = 0
    matches = sorted((end + 1 - len(phrase) - 2, phrase) for end, phrase in phrases().iter(line))
    for start, phrase in matches:
        word += line.count(" ", at, start)
        at = start
        if phrase in BASE_PHRASES:
            starts.append(word)
            base.add(BASE_PHRASES[phrase])
        if phrase in NOTICES:
            label, sure = NOTICES[phrase]
            doubt *= 1 - sure
            labels |= {label} - {""}
    if any(phrase == TAG for _, phrase in matches):
        for expression in TAGGED.findall(text):
            if result := evaluate(parse_expression(expression)):
                labels |= result[0]
                closed = result[1] if closed is None else closed and result[1]
                doubt = 0.0
    return (len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
            ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 - doubt, closed)


def license_columns(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add what ``scan`` finds in a text column.

    Words are runs of letters and digits (all characters beyond ASCII count as
    letters). ``n_base``, ``first_word`` and ``last_word`` tell where the base
    phrases stand; ``labels`` adds what other notices and identifier tags say,
    ``score`` how surely the text states a licence, and ``permissive`` what its
    tags allow (null without a tag). Null counts as empty.
    """
    def start():
        return lambda texts: [list(x) for x in zip(*map(scan, texts.to_pylist()))] or [[]] * 8

    names = [("n_words", LongType()), ("n_base", LongType()), ("first_word", LongType()), ("last_word", LongType()),
             ("base_labels", StringType()), ("labels", StringType()), ("score", DoubleType()),
             ("permissive", BooleanType())]
    return append_columns(df, [text], start, [StructField(n, t) for n, t in names], keep)
