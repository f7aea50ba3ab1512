"""Text repairs expressed as built-in column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a safe identifier; everything else becomes "_".
UNSAFE_CHARS = r"[^A-Za-z0-9_]"


def sanitize_name(name: Column) -> Column:
    """A safe identifier: unsafe characters become ``_``; a leading digit gains a ``_`` prefix."""
    cleaned = F.regexp_replace(name, UNSAFE_CHARS, "_")
    return F.when(cleaned.rlike("^[0-9]"), F.concat(F.lit("_"), cleaned)).otherwise(cleaned)


def sanitize_names(names: list[str]) -> list[str]:
    """The same rule for a schema's column names; a collision is an error."""
    out = []
    for n in names:
        s = re.sub(UNSAFE_CHARS, "_", n)
        out.append("_" + s if s[:1].isdigit() else s)
    seen: dict[str, str] = {}
    for original, safe in zip(names, out):
        if safe in seen and seen[safe] != original:
            raise ValueError(f"columns {seen[safe]!r} and {original!r} both sanitize to {safe!r}")
        seen[safe] = original
    return out


def _single_byte_pattern(charset: str) -> str:
    if charset.upper() in ("ISO-8859-1", "LATIN1", "ISO8859-1"):
        return r"^[\x{00}-\x{FF}]*$"
    raise ValueError(f"unsupported stored code page {charset}")


def transcode(text: Column, stored_as: str = "ISO-8859-1", meant_as: str = "UTF-8") -> Column:
    """Repair text whose bytes were read under the wrong code page.

    When every character encodes in ``stored_as`` and the resulting bytes are
    valid ``meant_as`` text, return that decoding; otherwise the text unchanged.
    Pure ASCII never changes, and repaired text is left alone by a second pass
    unless it again spells valid mis-decoded bytes.
    """
    if meant_as.upper() not in ("UTF-8", "UTF8"):
        raise ValueError(f"unsupported target code page {meant_as}")
    encodable = text.rlike(_single_byte_pattern(stored_as))
    raw = F.when(encodable, F.encode(text, stored_as))
    as_utf8 = raw.cast("string")
    return F.when(encodable & F.is_valid_utf8(as_utf8), as_utf8).otherwise(text)


class CodePage:
    """A single-byte code page, as column expressions.

    Its 256 characters come from Python's codec of that name. A text's characters
    are swapped for those that have the wanted byte in Latin-1, whose codes are
    bytes already.
    """

    SUBSTITUTE = 0x3F       # byte for a character that the page lacks

    def __init__(self, name: str):
        self.letters = bytes(range(256)).decode(name)
        latin = bytes(range(256)).decode("latin-1")
        moved = [(own, plain) for own, plain in zip(self.letters, latin) if own != plain]
        if any("\0" in pair for pair in moved):
            raise ValueError(f"code page {name} moves the null character")
        self._own, self._plain = ("".join(side) for side in zip(*moved))
        self._missing = "[^" + "".join(f"\\x{{{ord(c):X}}}" for c in self.letters) + "]"

    def missing(self, text: Column) -> Column:
        """How many characters of a text the page lacks."""
        return F.regexp_count(text, F.lit(self._missing))

    def encode(self, text: Column) -> Column:
        """The text as bytes of this page, one for each character."""
        known = F.regexp_replace(text, F.lit(self._missing), F.lit(self.letters[self.SUBSTITUTE]))
        return F.encode(F.translate(known, self._own, self._plain), "ISO-8859-1")

    def decode(self, stored: Column) -> Column:
        """The text of bytes of this page."""
        return F.translate(F.decode(stored, "ISO-8859-1"), self._plain, self._own)
