"""One function per corpus job: each takes a session and the folder of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm.benchmark_leaks import benchmark_leaks
from carespark.llm.language_id import identify_languages, learn_languages
from carespark.llm.language_model import score_texts
from carespark.llm.licences import licence_notices
from carespark.llm.main_text import main_text
from carespark.llm.near_duplicates import near_duplicate_groups
from carespark.llm.packing import pack
from carespark.llm.repeated_lines import repeated_lines
from carespark.llm.scratch import Scratch
from carespark.llm.token_alignment import align_tokens
from carespark.llm.token_counts import token_counts
from carespark.llm.vector_search import nearest, scaled_vectors
from carespark.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document with the group of near copies it belongs to."""
    return near_duplicate_groups(_table(spark, corpus_dir, "documents"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack(_table(spark, corpus_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of 4096 tokens."""
    return token_counts(_table(spark, corpus_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def leaked_benchmark_items(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and how much of it was found."""
    return benchmark_leaks(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"))


def _fold(folds: int) -> Column:
    """A fixed split of documents by id, to hold some out from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, corpus_dir, "documents")
    languages = learn_languages(documents.where(_fold(3) != 1).select("text", "lang"))
    found = identify_languages(documents, languages)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Probability of every document under a language model learned from nine tenths of them."""
    documents = _table(spark, corpus_dir, "documents")
    scores = score_texts(documents, documents.where(_fold(10) != 0))
    return scores.withColumn("held_out", _fold(10) == 0)


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by inner product."""
    vectors = scaled_vectors(_table(spark, corpus_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all web pages to archives, read them back, and describe each page's record."""
    scratch = Scratch(spark)
    folder = scratch.folder("archives")
    write_archives(_table(spark, corpus_dir, "pages"), folder)
    read = read_archives(spark, folder).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
    records = scratch.store(read, "records")
    responses = records.where("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes").join(originals, "refers_to", "left")
    page_of = {c: F.regexp_extract(c, r"page:(-?\d*):", 1).try_cast("long").alias(c) for c in ("record_id", "refers_to")}
    return responses.unionByName(revisits).select(
        page_of["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of["refers_to"]
    )


def stated_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The licences that documents state, and in how many places."""
    return licence_notices(_table(spark, corpus_dir, "documents"))


def repeated_document_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The lines of each document that repeat earlier ones of the corpus, exactly or nearly."""
    return repeated_lines(_table(spark, corpus_dir, "documents")).select("doc_id", "removed")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(_table(spark, corpus_dir, "pages"))


def aligned_document_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece tokenizer lie on each document."""
    files = map(_tokenizer_file, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(_table(spark, corpus_dir, "documents"), *files)
