"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on;
``folder`` holds the other tables a stage needs.  ``run`` writes what each stage
returns to shared storage and hands the written table to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.line_dedup import drop_boilerplate
from gradewise.llm.mixing import mix_sources, word_count
from gradewise.llm.ngram_join import similar_documents
from gradewise.llm.packing import pack_documents
from gradewise.llm.quality import grade_documents, train_quality_model
from gradewise.llm.queries import END_OF_TEXT, document_ratings, tokenizer_file
from gradewise.llm.stored import stored
from gradewise.sources import read_table

# Documents without id are numbered from here on, after all others.
_NO_ID = 1 << 62


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality model accepts as good."""
    model = train_quality_model(docs, document_ratings(spark, folder))
    return grade_documents(docs, model, reach=2).where("accepted").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand on many sources; a document left with blank lines only goes."""
    return drop_boilerplate(docs).where((F.col("n_removed") == 0) | (word_count("text") > 0)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of each id.

    Of rows that share an id, the one with the smallest values stays.  A document
    without id is known by its text, and goes if a copy of it has an id.
    """
    by_text = F.xxhash64("text").bitwiseAND(F.lit(_NO_ID - 1)).bitwiseOR(F.lit(_NO_ID))
    keyed = docs.withColumn("#key", F.coalesce(F.col("doc_id").cast("long"), by_text))
    groups = similar_documents(keyed, id_col="#key", width=5, percent=80)
    others = groups.where("component_id < `#key`").select("#key").distinct()
    single = keyed.join(others, "#key", "left_anti").groupBy("#key").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return single.select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Use every document once, and repeat some so that small sources weigh more.

    Half as many words again are shared equally among the sources, none of which
    is used more than twice.
    """
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1))
    uses = F.col("copies") + (F.col("part") >= 0.5).cast("int")
    mix = mix_sources(docs, weights, share=1.5, max_epochs=2, min_epochs=1).where("doc_id is not null")
    again = mix.where(uses > 1).select("doc_id").distinct()
    return docs.unionByName(docs.join(again, "doc_id", "left_semi").select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in training sequences of at most 4,096 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
