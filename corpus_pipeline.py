"""From raw documents to packed training sequences.

Five stages, each reading what the one before wrote: documents in an unknown language go,
then repeated lines, near-duplicate documents and documents that hold benchmark items; the
rest is packed. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontamination import find_passages
from spendlens.llm.jobs import few_texts_at_once, read
from spendlens.llm.language_id import label_languages, learn_languages
from spendlens.llm.line_dedup import remove_repeated_lines
from spendlens.llm.packing import pack_documents
from spendlens.llm.simhash import near_duplicates
from spendlens.llm.tokens import vocabulary
from spendlens.session import run_dir


#: Languages to keep; where empty, all that the corpus names.
LANGUAGES: tuple[str, ...] = ()


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of ``LANGUAGES``, as predicted; null ones and those without a letter have none and go.

    Where no document names its language, none can be told, and every text with a letter stays.
    """
    few_texts_at_once(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = label_languages(docs.withColumnsRenamed({"score": "_score", "lang_pred": "_lang_pred"}), model)
    return labelled.where(F.col("lang_pred").isin(*(LANGUAGES or model.languages))).drop("lang_pred", "score").withColumnsRenamed({"_score": "score", "_lang_pred": "lang_pred"})


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those of which nothing is left go."""
    few_texts_at_once(spark)
    left = remove_repeated_lines(docs)
    left = left.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def row_key() -> Column:
    """Text that tells documents apart and sorts by id, null ids last; only repeated rows share one."""
    number = F.lpad((F.col("doc_id").cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")).cast("string"), 20, "0")
    return F.concat(F.coalesce(number, F.lit("~")), F.lit(" "), F.sha2(F.coalesce("text", F.lit("")), 256))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id."""
    few_texts_at_once(spark)
    keyed = docs.withColumn("_row", row_key())
    groups = near_duplicates(keyed, shingle=3, max_distance=2, id_col="_row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    found = find_passages(docs, read(spark, data_dir, "benchmark"))
    return found.where(F.size("passages") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's pieces with their places in 4,096-token sequences."""
    few_texts_at_once(spark)
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage applied to ``documents``; what each returns is written to the shared folder and read again."""
    docs, folder = read(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
