"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that its predecessor
kept, and the folder that holds the tables.  ``run`` writes what a stage
returns as a Parquet table in the session's shared folder and hands it to the
next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import toxicity
from sieve.llm.mixing import mix_sources
from sieve.llm.packing import pack_pieces
from sieve.llm.passages import cut_shared_passages
from sieve.llm.queries import MAX_EPOCHS, SEQUENCE_END, SEQUENCE_TOKENS, source_weights
from sieve.llm.text_join import drop_similar_texts
from sieve.llm.tokens import token_pieces, tokenizer_path
from sieve.session import scratch_path
from sieve.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, by what the
    labels teach.  Documents without a text stay."""
    tables = Tables(spark, root)
    model = toxicity.train(tables.documents, tables.labels)
    return toxicity.score(docs, model, column="toxicity").where(
        F.col("text").isNull() | (F.col("toxicity") < 0.5)).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar_texts(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds too; the rest of each
    document stays, and so does every document."""
    cut = cut_shared_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as its source's weight asks for."""
    mixed = mix_sources(docs, source_weights(docs), MAX_EPOCHS).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, SEQUENCE_END)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                     F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("shared passages", cut_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = Tables(spark, root).documents
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
