"""The merge automaton against the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from rowtide.llm.bpe import MergeAutomaton, decode_column, encode_column, load_bpe, round_trip_columns, word_bpe_path


@pytest.fixture(scope="module")
def pair():
    return load_bpe(word_bpe_path()), Tokenizer.from_file(word_bpe_path())


ODD = ["", " ", "a", "Don't STOP", "it's we'll they'd", "déjà vu İstanbul ΣΑΣ", "1234 ½ ²", "<|endoftext|>x<|startoftext|>",
       "<|no|>", "\x00\x1f\x85 ", "日本語 текст 🙂🙂", "é", "a" * 5000, "ab" * 2000, "!?!?...", "the\nthe\tthe"]


def test_same_ids_and_text_as_the_library(pair):
    own, library = pair
    quick = load_bpe(word_bpe_path(), automaton=False)
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("aabcdeehilnorsttu' éß12.,!?\n") for _ in range(rng.randint(0, 80))) for _ in range(3000)]
    texts += ["".join(chr(rng.randrange(0x20, 0x3000)) for _ in range(40)) for _ in range(500)]
    for text, wanted in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text) == quick.encode(text) == wanted.ids, text
        assert own.decode(wanted.ids) == library.decode(wanted.ids, skip_special_tokens=False)


def test_automaton_equals_plain_merging():
    """Random merge lists, one merge after the other from left to right."""
    rng = random.Random(1)
    for _ in range(200):
        tokens, merges, seen = list("abc"), [], set()
        for _ in range(12):
            a, b = rng.choice(tokens), rng.choice(tokens)
            if a + b not in tokens and (a, b) not in seen:
                seen.add((a, b))
                merges.append((a, b, len(tokens)))
                tokens.append(a + b)
        automaton = MergeAutomaton({t: i for i, t in enumerate("abc")}, merges)
        for _ in range(30):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
            parts = list(word)
            for a, b, _ in merges:
                i = 0
                while i < len(parts) - 1:
                    if parts[i] == a and parts[i + 1] == b:
                        parts[i:i + 2] = [a + b]
                    i += 1
            assert [tokens[t] for t in automaton.encode(word)] == parts


def test_columns(spark, pair):
    rows = [(i, t, "x", i) for i, t in enumerate([None, *ODD])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, decoded int")
    got = decode_column(encode_column(df)).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = pair[1].encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == ids
        assert r["decoded"] == pair[1].decode(ids, skip_special_tokens=False)
    both = round_trip_columns(df, keep=["doc_id"])
    assert sorted(map(tuple, both.collect())) == sorted((r["doc_id"], r["token_ids"], r["decoded"]) for r in got)
    assert encode_column(df.limit(0)).count() == 0
