"""The operators applied to whole landed tables; every function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import bpe, chat, embedding_dedup, exact_dedup, html_text, licenses, manifest, packing, quality, \
    simhash, spelling, toxicity, url_filter
from rowtide.llm.addresses import labelled_addresses
from rowtide.llm.staging import written

HELD_OUT = 2    # of the four parts that crc32(doc_id) deals labelled rows to, the one kept for testing


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and back: their number, and SHA-256 digests of the ids and the decoded text."""
    both = bpe.round_trip_columns(read(spark, data_dir, "documents"), keep=["doc_id"])
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    found = html_text.main_text_column(read(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in every document."""
    return licenses.license_columns(read(spark, data_dir, "documents"), keep=["doc_id"])


def _in_test_part(doc_id: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT, F.lit(False))


def document_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A toxicity lexicon from the labelled documents outside the test part."""
    return toxicity.learn_lexicon(docs, labels.where(~_in_test_part("doc_id")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out for testing."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_column(docs, document_lexicon(docs, read(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select("doc_id", _in_test_part("doc_id").alias("held_out"), "score", "predicted")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for every document's text, white space aside."""
    return exact_dedup.exact_groups(read(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address; where no rule fits, by a model of labelled addresses."""
    return url_filter.judge(read(spark, data_dir, "pages"), url_filter.train(labelled_addresses(spark)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link up within two bits."""
    return simhash.near_duplicate_components(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles in legal order, rendered turn by turn."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))

GOOD = 0.7      # probability from which a document counts as good


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out for testing."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    described = written(quality.add_statistics(docs, keep=["doc_id"]), "statistics")
    labels = read(spark, data_dir, "labels").where(~_in_test_part("doc_id")).select("doc_id", F.col("quality").alias("label"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    labelled = written(described.join(labels, "doc_id").select("statistics", "label", part.alias("part")), "labelled")
    scored = quality.score(described, quality.train(labelled), ["doc_id"])
    return scored.select("doc_id", _in_test_part("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents, rare spellings with the common form they stand for."""
    return spelling.spelling_variants(spelling.vocabulary(read(spark, data_dir, "documents")))


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, with every document checked against its root.

    To show what a check finds, documents whose id has a CRC-32 divisible by 7
    are checked with a character count that is one too high.
    """
    docs = read(spark, data_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    values = {c: F.col(c) for c in MANIFEST_COLUMNS}
    leaf = manifest.row_digest(list(values.values()))
    altered = manifest.row_digest(list((values | {"n_chars": F.col("n_chars") + 1}).values()))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, altered).alias("altered"))
    return manifest.verify_rows(rows.withColumn("claimed", F.coalesce("altered", "leaf")), "lang", "doc_id", keep=["doc_id"])
