"""Groups of spelling variants: words that differ by one inserted, deleted or replaced character.

Two tries hold the vocabulary, one of the words and one of the words reversed,
and every node has a number. A word with a gap at one place is then two
integers: the node of what stands before the gap and the node of what follows.
Two words that share such a pair differ at that one place, and a word that is
cut at a pair without a gap lacks just the other's character. So equal pairs
give exactly the neighbours, and nothing has to be compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from rowtide.llm.batches import column
from rowtide.llm.staging import written

LEAST_LENGTH = 7        # characters of a word
LEAST_COUNT = 2         # occurrences of a word
TIMES = 10              # how much more often a word's form occurs than the word
TYPO_PERIOD = 31        # one in so many words of a document loses a character
NEAR_ROOT = 3           # characters whose trie nodes are numbered by the characters themselves
CODE_BITS = 21          # of a Unicode code point
STEP = 200              # documents that are counted together

# In UTF-8, the letters U+00C0 to U+00FF are C3 with 80 to BF.
WORD = re.compile(rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+")


def _without_character(word: bytes, place: int) -> bytes:
    text = word.decode()
    place %= len(text)
    return (text[:place] + text[place + 1:]).encode()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of some documents at a time with their number; A-Z are in lower case."""
    for batch in batches:
        for first in range(0, batch.num_rows, STEP):
            part, counts = batch.slice(first, STEP), Counter()
            for row_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                seed = zlib.crc32(f"{row_id}:".encode())
                for word, n in Counter(WORD.findall(text.encode("utf-8", "replace").lower())).items():
                    if len(word) >= LEAST_LENGTH:
                        mark = zlib.crc32(word, seed)
                        counts[word if mark % TYPO_PERIOD else _without_character(word, mark)] += n
            words = pa.array(counts.keys(), "binary").cast("string")
            yield pa.RecordBatch.from_arrays([words, pa.array(counts.values(), "int64")], names=["word", "n"])


def vocabulary(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words with at least ``LEAST_LENGTH`` characters and ``LEAST_COUNT`` occurrences.

    Words are runs of Latin letters. So that rare spellings occur in any corpus,
    one in ``TYPO_PERIOD`` words of a document loses one character, chosen by a
    checksum of id and word. Null texts hold no words.
    """
    rows = df.select(column(id_column), column(text)).where(column(text).isNotNull())
    return rows.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        (F.char_length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))


def _numbered(words: DataFrame, spelled: Column, out: str) -> DataFrame:
    """Add the trie nodes on the way to each word, from the root (0) to the whole word.

    Words that share their first characters meet in one task, sorted, which
    numbers each node when its first word comes. The few nodes near the root, which
    many tasks share, are numbered by their characters.
    """
    start = F.substring(spelled, 1, NEAR_ROOT + 1)
    dealt = words.withColumn("spelled", spelled).repartition(start).sortWithinPartitions("spelled")
    names, width = [*words.columns, out], len(words.columns)
    dealt = dealt.withColumn("task", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, made = "", [0], 0
        for batch in batches:
            nodes = []
            base = batch.column(width + 1)[0].as_py() + 1 << 36 if batch.num_rows else 0
            for word in batch.column(width).to_pylist():
                same = 0
                while same < len(word) and same < len(last) and word[same] == last[same]:
                    same += 1
                del path[same + 1:]
                for place in range(same, len(word)):
                    if place < NEAR_ROOT:
                        path.append(path[-1] << CODE_BITS | ord(word[place]))
                    else:
                        made += 1
                        path.append(-base - made)
                last = word
                nodes.append(path.copy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(nodes, pa.list_(pa.int64()))], names=names)

    return dealt.mapInArrow(run, StructType([*words.schema.fields, StructField(out, ArrayType(LongType()))]))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` of every word with neighbours, from ``word`` and ``n``.

    ``best`` is the neighbour that occurs most often (``n``), then the first in
    code-point order. Words that share a pair differ in one character, so a pair
    never has more of them than there are letters.
    """
    tries = _numbered(_numbered(words, F.col("word"), "before"), F.reverse("word"), "after")
    length = F.char_length("word")

    def pair(i: Column, after: Column, role: Column) -> Column:
        return F.struct(F.get("before", i).alias("left"), F.get("after", after).alias("right"), role.alias("role"))

    def gap(i: Column) -> Column:
        # Of equal neighbouring characters only the first counts as the inserted one, so each neighbour is met once.
        repeated = (i > 0) & (F.substring("word", i, F.lit(1)) == F.substring("word", i + 1, F.lit(1)))
        return pair(i, length - i - 1, F.when(repeated, REPLACED).otherwise(LONGER))

    places = F.sequence(F.lit(0), length)
    pairs = F.concat(F.transform(F.slice(places, F.lit(1), length), gap), F.transform(places, lambda i: pair(i, length - i, F.lit(SHORTER))))
    met = tries.select("word", "n", F.explode(pairs).alias("p")).groupBy("p.left", "p.right").agg(
        F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "p.role")).alias("all")).where("size(all) > 1")

    def others(own: Column) -> Column:
        return F.filter("all", lambda o: (o["word"] != own["word"]) & F.when(own["role"] == SHORTER, o["role"] == LONGER).when(
            own["role"] == LONGER, F.lit(True)).otherwise(o["role"] != SHORTER))

    found = met.select(F.explode(F.transform("all", lambda own: F.struct(own["word"].alias("word"), others(own).alias("near")))).alias("f"))
    return found.select("f.word", F.size("f.near").alias("k"), F.array_min("f.near").alias("first")).where("k > 0").groupBy("word").agg(
        F.sum("k").alias("n_near"), F.min(F.struct("first.rank", "first.word")).alias("first")).select(
        "word", "n_near", F.struct(F.col("first.word").alias("word"), (-F.col("first.rank")).alias("n")).alias("best"))


REPLACED, LONGER, SHORTER = 0, 1, 2     # how a word takes part in a pair


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word that the chain of forms leads to. Each round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every word with the common form that it is a variant of.

    ``words`` has ``word`` and ``n``, each word once. ``form`` is the neighbour that
    occurs most often, if it occurs ``TIMES`` as often as the word, else null;
    ``root`` is where the forms lead, the word itself without one. ``n_near``
    counts the neighbours, and ``form_n`` is the form's number. An empty table gives
    an empty result.
    """
    words = written(words.select("word", "n"), "vocabulary")
    near = written(near_words(words), "near_words")
    joined = words.join(near, "word", "left")
    has_form = F.col("best.n") >= TIMES * F.col("n")
    forms = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, F.col("best.n")).alias("form_n"))
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
