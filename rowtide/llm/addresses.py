"""A small table of web addresses labelled by what their words promise, to train the address filter with.

The addresses are composed from two word lists. Endings, prefixes and paths are
dealt alike to both, so that only the words tell the verdicts apart; most
addresses are ordinary, as on the web.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDINARY = (
    "archive atlas bakery biology bridge calendar chess city climate code coffee college cooking council craft data design docs "
    "drama economy family field film forum garden geography health history hotel journal kitchen language law library local map "
    "market math medicine museum music nature news notes opera paper park philosophy photo physics poetry press radio recipe "
    "research review river school science shop society sport story street studio teacher theatre travel tree university valley "
    "video village weather wiki winter world writer youth")
UNWANTED = (
    "adult baccarat bets bingo bonus bride cash casino cheap clicks crack crypto escort fakes forex gamble hacked jackpot keygen "
    "loans lottery malware nude payday pills poker porn prize replica roulette sexy slots steroid torrent viagra warez xxx")
PREFIXES = ("", "www.", "m.", "blog.")
ENDINGS = ("com", "net", "org", "info", "example.com", "example.net", "example.org")
PATHS = ("/", "/en/2145.html", "/de/77/", "/fr/9662", "/about", "/2024/05/17/", "/es/518.html")


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """``url``, ``verdict`` (allow or block) and ``word``, the one that an address is made for."""
    def composed(names: str, verdict: str, partners: int) -> DataFrame:
        words = F.split(F.lit(names), " ")
        rows = spark.range(1).select(F.posexplode(words).alias("i", "word")).select("*", F.explode(F.sequence(F.lit(1), F.lit(partners))).alias("k"))

        def dealt(choices, step: int):
            return F.element_at(F.array(*map(F.lit, choices)), ((F.col("i") * step + F.col("k")) % len(choices) + 1).cast("int"))

        partner = F.element_at(words, ((F.col("i") + F.col("k") * 11) % F.size(words) + 1).cast("int"))
        url = F.concat(F.lit("https://"), dealt(PREFIXES, 3), "word", F.when(F.col("k") % 2 == 0, partner).otherwise(""), F.lit("."),
                       dealt(ENDINGS, 5), dealt(PATHS, 2))
        return rows.select(url.alias("url"), F.lit(verdict).alias("verdict"), "word")

    return composed(ORDINARY, "allow", 16).union(composed(UNWANTED, "block", 8))
