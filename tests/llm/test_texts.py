"""Page text, licences, toxicity, URL verdicts and chat repair on rows made up for these tests."""

import random
import re
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from rowtide.llm import chat, url_filter
from rowtide.llm.addresses import labelled_addresses
from rowtide.llm.html_text import blocks_of, features, invented_page, main_text_column, trained_labeller
from rowtide.llm.licenses import BASE_PHRASES, evaluate, license_columns, parse_expression
from rowtide.llm.toxicity import Lexicon, learn_lexicon, score_column


def test_block_labels_on_unseen_layouts():
    labeller, rng, right, total = trained_labeller(), random.Random(77), 0, 0
    for _ in range(200):
        page, main = invented_page(rng)
        blocks = blocks_of(page)
        found = labeller.label([features(blocks)])[0]
        right += sum(bool(f) == (b.text in main) for f, b in zip(found, blocks))
        total += len(blocks)
    assert right / total > 0.99


def test_page_text(spark):
    body = "<h1>A &amp; B</h1><p><b>First  <i>wo</i>rd,\n second.<br>third <p>&copy; fourth block here"
    page = f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
        <div class="ad">Buy it now</div><article>{body}</article><footer>All rights reserved</footer></body></html>"""
    rows = [(1, page, "x"), (2, None, "x"), (3, "", None), (4, "<", ""), (5, "<nav><a href='/'>Home</a></nav>", "")]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text_column(df).collect()}
    assert got[1] == "A & B First word, second. third © fourth block here"
    assert got[2] == got[3] == got[5] == ""
    assert main_text_column(df.limit(0)).count() == 0


@pytest.mark.parametrize("inner, texts", [
    ("so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds", ["so x=2 holds"]),
    ("a <math><semantics><mi>x</mi><annotation encoding='TeX'>\\x</annotation></semantics></math> b", ["a x b"]),
    ("a <math><mi>x</mi><annotation>\\x</math> b", ["a x b"]),
    ("a <math/> b", ["a b"]), ("a <svg class='i' /> b <p>c", ["a", "b", "c"]), ("a <svg/> b <svg><text>t</text></svg> c", ["a", "b", "c"]),
    ("a <svg width=1/><text>t</text></svg> c", ["a", "c"])])
def test_formulas_and_drawings(inner, texts):
    assert [b.text for b in blocks_of(f"<article>{inner}</article>")] == texts


def test_what_only_looks_like_a_tag_is_text():
    page = "<p>1 <a b='>' c=\"x>2</p><p>3 <b title='y' \"z\">4</b> < 5 <i <!-- 6 --> 7 <!-- 8"
    assert [b.text for b in blocks_of(page)] == ["1 <a b='>' c=\"x>2", "3 4 < 5 7"]


@pytest.mark.parametrize("part, blocks", [
    ("<a ", 1), ("<a b='", 1), ("<div>x", 170_000), ("<div>x</p>", 100_000), ("<p class=c{}>x<ul>", 60_000), ("<!x", 1), ("<svg a=", 1)])
def test_long_broken_pages(part, blocks):
    """Pages of a megabyte, made up for the test. Time that grew with the square of their length would be hours."""
    page = "".join(part.replace("{}", "qwertyuiop"[i % 10] * (i % 7)) for i in range(1_000_000 // len(part)))
    assert len(blocks_of(page)) >= min(blocks, 50_000)


@pytest.mark.parametrize("text, labels, permissive", [
    ("MIT", {"mit"}, True), ("GPL-2.0-only OR MIT", {"gpl", "mit"}, True), ("GPL-2.0 AND MIT", {"gpl", "mit"}, False),
    ("MIT AND (GPL-3.0 OR Apache-2.0)", {"mit", "gpl", "apache"}, True), ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, True),
    ("MIT OR GPL-2.0 AND GPL-3.0", {"mit", "gpl"}, True), ("(MIT", {"mit"}, True), ("MIT OR", {"mit"}, True), ("MIT */", {"mit"}, True)])
def test_licence_expressions(text, labels, permissive):
    assert evaluate(parse_expression(text)) == (labels, permissive)


def test_licence_scan(spark):
    texts = [None, "", "MIT License", "the mit-license; MIT LICENSE mit license", "permit license", "émit license",
             "GNU General\nPublic License and Apache License", "x " * 9000 + "Apache License", "mit", "a",
             "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode", "SPDX-License-Identifier:", "SPDX-License-Identifier: ) and"]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    for r in license_columns(df).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} and 0 <= r["score"] <= 1
        if r["doc_id"] == 10:
            assert r["labels"] == "apache,mit" and r["permissive"]


def test_toxicity_learns_from_labels(spark):
    """Invented slurs in invented sentences; a quarter of the labels is held out."""
    rng = random.Random(3)
    slurs = ["blorf", "zankish", "quibbler"]
    rows = []
    for i in range(400):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(rng.randint(5, 80))]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(slurs) + rng.choice(["", "s"])
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = df.select("doc_id", df["score"].alias("toxic")).where("doc_id % 16 not in (0, 1, 2, 3)").union(
        spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int"))
    lexicon = learn_lexicon(df, labels)
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0), (1002, "you ZАNK1SH", 1), (1003, "x " * 50_000, 0)], df.schema)
    got = {r["doc_id"]: r["predicted"] for r in score_column(df.union(odd), lexicon, keep=["doc_id"]).collect()}
    wanted = {i: t for i, _, t in rows} | {1000: 0, 1001: 0, 1002: 1, 1003: 0}
    assert got == wanted
    assert learn_lexicon(df, labels.limit(0)) == Lexicon()


def test_toxicity_of_stems_that_clean_texts_use_once(spark):
    """An invented stem: toxic texts use it in several endings, every fourth clean text in one of them."""
    rng = random.Random(5)
    endings = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    rows = []
    for i in range(800):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(rng.randint(40, 60))]
        toxic = i % 8 == 0
        uses = rng.randint(2, 4) if toxic else int(i % 4 == 1)
        rows.append((i, " ".join(words + ["vrolk" + e for e in rng.sample(endings, uses)]), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(df, df.select("doc_id", "toxic").where("doc_id % 5 > 0"))
    got = {r["doc_id"]: r["predicted"] for r in score_column(df, lexicon, keep=["doc_id"]).collect()}
    assert got == {i: t for i, _, t in rows}


def test_url_rules_and_model(spark):
    urls = [None, "", "no address", "http://com/", "https://A.Example.COM/en/1?x#y", "http://www.example.com/en/", "http://badexample.com/en/",
            "http://shop.net/es/1", "http://net/fr/", "http://x.net", "http://x.net?q=/es/", "ftp://h/é"]
    urls += [f"http://good{i}.org/news/{i}" for i in range(40)] + [f"http://casino{i}.org/win/{i}" for i in range(40)]
    df = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    known = spark.createDataFrame([(u, "block" if "casino" in u else "allow") for u in urls[12:] if not u.endswith("7")], "url string, verdict string")
    model = url_filter.train(known)
    for r in url_filter.judge(df, model).collect():
        url = urls[r["page_id"]] or ""
        rest = url.partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fitting = [(len(x), v, x) for v, x in url_filter.RULES if path.startswith("/" + x.split("/", 1)[1])
                   and f".{host}".endswith("." + x.split("/", 1)[0])]
        assert (r["host"], r["path"]) == (host, path)
        assert r["rule"] == (max(fitting)[2] if fitting else None)
        assert r["verdict"] == (max(fitting)[1] if fitting else r["verdict"]) in ("allow", "block")
        if "org" in host:
            assert (r["verdict"] == "block") == ("casino" in host)
    assert url_filter.train(known.limit(0)) == "allow" and url_filter.judge(df.limit(0), "block").count() == 0


def test_address_model_on_unseen_words(spark):
    """A fifth of the labelled words is held out; addresses of invented names and numbers are ordinary."""
    known = labelled_addresses(spark)
    held = F.pmod(F.xxhash64("word"), F.lit(5)) == 0
    model = url_filter.train(known.where(~held))
    judged = url_filter.judge(known.where(held).withColumnRenamed("verdict", "label"), model, (), keep=["url", "label"])
    right = judged.groupBy("label").agg(F.avg((F.col("label") == F.col("verdict")).cast("int"))).collect()
    assert dict(right)["allow"] > 0.9
    plain = spark.createDataFrame([(i, f"https://{a}{b}.{t}/en/{i}") for i, (a, b, t) in enumerate(
        product(("tion", "ther", "lamo", "rin"), ("ble", "sh", "gar"), ("net", "example.net", "org")))], "page_id long, url string")
    assert url_filter.judge(plain, url_filter.train(known), ()).where("verdict = 'block'").count() == 0
    spoiled = spark.createDataFrame([(1, "http://casino-jackpot.net/en/1"), (2, "http://m.pokerbonus.org/")], "page_id long, url string")
    assert url_filter.judge(spoiled, url_filter.train(known), ()).where("verdict = 'allow'").count() == 0


def cheapest(roles):
    """The least cost of a repair, by trying every sequence of states."""
    best = float("inf")
    for states in product(range(1, 4), repeat=len(roles)):
        cost, last = 0.0, 0
        for role, state in zip(roles, states):
            move = chat.MOVES[role][last][state]
            cost, last = cost + (move[0] if move else float("inf")), state
        best = min(best, cost + chat.ENDING[last])
    return best


def test_repairs_are_cheapest_and_legal(spark):
    rng = random.Random(6)
    rows, roles = [], ["user", "assistant", "system", None, "GPT ", "narrator"]
    for conversation in range(120):
        rows += [(conversation, t, rng.choice(roles), f"t{t}", 0) for t in range(rng.randint(1, 6))]
    rows += [(500, t, "user" if t % 3 else "assistant", None if t % 5 else "hello", 0) for t in range(3000)]     # spans tasks
    rows += [(None, None, None, None, 0), (501, 1, "user", "a", 0), (501, 1, "user", "a", 0), (502, 0, "system", "", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int").repartition(7)
    got = sorted(chat.format_conversations(df).collect(), key=lambda r: r["place"])
    assert len(got) == len(rows)
    seen = set()
    for conversation, turns in groupby(got, key=lambda r: r["conv_id"]):
        turns = list(turns)
        assert conversation not in seen
        seen.add(conversation)
        text = "".join(r["rendered"] for r in turns)
        order = re.findall(r"<\|(system|user|assistant)\|>", text)
        assert text.count("<|end|>") == len(order)
        assert re.fullmatch("(system )?(user assistant )*(user )?", " ".join(order) + " ") and order != ["system"]
        source = sorted((r for r in rows if r[0] == conversation), key=lambda r: (r[1] or 0, r[2] is not None, r[2] or ""))
        if len(source) <= 6:
            numbers = [chat.role_number(r[2]) for r in source]
            codes = [chat.STATES.index(r["role"]) + 4 * r["action"].endswith("merge") for r in turns]
            cost, last = 0.0, 0
            for number, code, r in zip(numbers, codes, turns):
                named = 0 if code & 3 == number else chat.RELABEL if number else chat.UNKNOWN
                cost += named + chat.MERGE * (code > 3) + chat.INSERT * r["action"].startswith("insert")
                last = code & 3
            assert cost + chat.ENDING[last] == cheapest(numbers)
    assert chat.format_conversations(df.limit(0)).count() == 0
