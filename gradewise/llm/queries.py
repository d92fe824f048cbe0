"""The corpus operators with production parameters, over the Parquet tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.exact_topk import exact_top_k
from gradewise.llm.genetic_packing import pack_whole_documents
from gradewise.llm.html_text import extract_text
from gradewise.llm.line_dedup import drop_boilerplate
from gradewise.llm.mixing import mix_sources
from gradewise.llm.ngram_join import similar_documents
from gradewise.llm.packing import pack_documents
from gradewise.llm.pivot_dedup import near_duplicate_vectors
from gradewise.llm.quality import grade_documents, train_quality_model
from gradewise.llm.token_files import read_token_files, write_token_files
from gradewise.llm.url_filter import judge_urls, labelled_urls, train_url_model
from gradewise.session import new_path
from gradewise.sources import read_table

END_OF_TEXT = 2
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from the labels table: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, its probability of being good, and whether it is accepted."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, document_ratings(spark, folder))
    graded = grade_documents(docs, model, reach=2)
    return graded.select("doc_id", "expected_grade", "tail_probability", "accepted")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on ten sources or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "text", "n_lines", "n_removed")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, train_url_model(labelled_urls(spark))).drop("url")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 % takes from each document, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3)
    mixed = mix_sources(docs, docs.select("source").distinct().select("source", weight.alias("weight")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    docs = read_table(spark, folder, "documents")
    manifest = write_token_files(docs, new_path(spark, "token-ids"), tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 4,096 ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in as few sequences of at most 2,048 ids as possible; only longer ones are cut."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_whole_documents(docs, tokenizer_file("byte_bpe_50k.json"), end=0)
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
