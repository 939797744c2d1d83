"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet and read again, so that a job that loses
executors, or stops, goes on from whole tables. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeat.llm.lines import without_shared_lines
from sparkfeat.llm.packing import pack_documents
from sparkfeat.llm.passages import repeated_passages
from sparkfeat.llm.quality import held_out, score_documents
from sparkfeat.llm.similar import similar_documents
from sparkfeat.llm.tokens import tokenizer_path
from sparkfeat.session import run_dir, stage_table
from sparkfeat.sources.tables import table_path

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = score_documents(docs, labels, ~held_out("doc_id", 5, 0))
    rejected = stage_table(spark, scored.groupBy("doc_id").agg(F.max("score").alias("score")).where(F.col("score") < LEAST_QUALITY).select("doc_id"), "pipeline")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete lines that align with an earlier document, and documents of which nothing is left."""
    return _with_text(docs, without_shared_lines(docs, carry=_others(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies: four fifths of their five-word shingles are common.

    Rows are told apart by id and text, since ids may be missing or repeat; rows without an id come last. Of rows equal in
    both, one stays. Texts without words resemble nothing and all stay.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("version"))
    groups = similar_documents(docs.select(row.alias("row"), "text"), id="row")
    first = groups.where("n_shingles = 0 or row <=> component_id").groupBy("row").agg(F.sum(F.when(F.col("n_shingles") > 0, 1).otherwise(0)).alias("copies"))
    first = stage_table(spark, first, "pipeline")
    repeated = first.where("copies > 1")
    if repeated.isEmpty():
        return docs.join(first, row.eqNullSafe(first["row"]), "left_semi")
    single = first.where("copies <= 1")
    one = docs.join(repeated, row.eqNullSafe(repeated["row"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(single, row.eqNullSafe(single["row"]), "left_semi").unionByName(one)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages of twenty words or more that stand earlier in the corpus, and documents of which nothing is left."""
    return _with_text(docs, repeated_passages(docs, carry=_others(docs)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = f"{run_dir(spark, 'pipeline')}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The documents' columns with the changed texts and their lengths; texts that lost all their words go."""
    left = changed.where((F.col("n_removed") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    values = {c: F.col("rest")[c] for c in _others(docs)} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in values:
        values["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[values[c].alias(c) for c in docs.columns])
