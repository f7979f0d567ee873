"""The corpus jobs over whole tables: each function takes a session and the
folder that holds the tables, and returns one row per record it judged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm import language_model, toxicity
from sieve.llm.byte_pairs import decode_texts, encode_texts
from sieve.llm.mixing import mix_sources
from sieve.llm.neighbours import near_duplicate_vectors
from sieve.llm.packing import pack_pieces
from sieve.llm.passages import shared_passages
from sieve.llm.quality import learn_rules, text_statistics, verdict
from sieve.llm.text_join import join_similar_texts
from sieve.llm.token_store import read_token_store, write_token_store
from sieve.llm.tokens import token_pieces, tokenizer_path
from sieve.llm.url_rules import judge_urls
from sieve.session import scratch_path
from sieve.sources.tables import Tables

# Tokens of a training sequence, and the id that ends a document in it.
SEQUENCE_TOKENS = 2048
SEQUENCE_END = 0

# The id that ends a document in the token store.
STORE_END = 2

# Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

# Of so many documents, one is kept from learning, by a checksum of its key.
TOXICITY_FOLDS = 5
LANGUAGE_FOLDS = 10

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, the rule that decides and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(Tables(spark, root).pages.select("page_id", "url"), rules).drop("url")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = token_pieces(Tables(spark, root).documents, tokenizer_path(), SEQUENCE_TOKENS,
                          SEQUENCE_END)
    digests = pieces.select("doc_id", "piece", "start", "length",
                            F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests, SEQUENCE_TOKENS)


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store, and read back where each lies
    and a checksum of its ids."""
    path = scratch_path(spark, "tokens")
    write_token_store(Tables(spark, root).documents, path, tokenizer_path(), STORE_END)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", F.get(
        weights, place % len(SOURCE_WEIGHTS)).alias("weight"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = Tables(spark, root).documents
    mixed = mix_sources(docs.select("doc_id", "text", "source"), source_weights(docs), MAX_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: how many each is linked with, and the
    class it belongs to."""
    return join_similar_texts(Tables(spark, root).documents).drop("text_key")


def find_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passages of others, and which copy stays."""
    return shared_passages(Tables(spark, root).documents).drop("text_key")


def link_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_duplicate_vectors(Tables(spark, root).embeddings)


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its key as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, by what the labels of the folds
    other than 0 teach."""
    t = Tables(spark, root)
    model = toxicity.train(t.documents, t.labels.where(fold(TOXICITY_FOLDS) != 0))
    return toxicity.score(t.documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(TOXICITY_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counted statistics of every text, whether fixed limits reject it, and
    whether it stays by rules learnt from the quality labels."""
    t = Tables(spark, root)
    found = text_statistics(t.documents.select("doc_id", "text")).withColumn("base_failed", (
        F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    labelled = found.where(~F.col("base_failed")).join(t.labels.select("doc_id", "quality"), "doc_id")
    rules = learn_rules(labelled, "quality")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & verdict(rules)).alias("kept"))


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely every text is, by a model of the folds other than 0."""
    docs = Tables(spark, root).documents.select("doc_id", "text")
    held_out = fold(LANGUAGE_FOLDS) == 0
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text byte by byte and decode it again: how many ids it has,
    and checksums of both results."""
    vocabulary = tokenizer_path("byte_bpe_50k.json")
    ids = encode_texts(Tables(spark, root).documents.select("doc_id", "text"), vocabulary).drop("text")
    return decode_texts(ids, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
