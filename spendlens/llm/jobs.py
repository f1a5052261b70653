"""Jobs over a data folder: each applies one operator, with production settings, to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontamination import find_passages
from spendlens.llm.html_text import Extractor, extract_text
from spendlens.llm.infilling import fill_in_middle, restored
from spendlens.llm.language_id import label_languages, learn_languages
from spendlens.llm.line_dedup import remove_repeated_lines
from spendlens.llm.packing import pack_documents
from spendlens.llm.pieces import decode_pieces, encode_pieces
from spendlens.llm.simhash import near_duplicates
from spendlens.llm.token_files import read_token_files, write_token_files
from spendlens.llm.tokens import vocabulary
from spendlens.llm.toxicity import learn_toxicity, score_toxicity
from spendlens.llm.web_archives import mark_revisits, read_archives, write_archives
from spendlens.session import run_dir
from spendlens.sources.tables import table_path


def few_texts_at_once(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers ``rows`` texts at a time where the session has no smaller setting: whole texts are long."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    few_texts_at_once(spark)
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from; null ids are not among them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into as few 4,096-token training sequences as best fit finds."""
    return pack_documents(read(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to compact files and read back, with a checksum of each."""
    docs = read(spark, data_dir, "documents")
    files = write_token_files(docs, run_dir(spark, "token_ids"), vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_token_files(files)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to packaged web archives, repeated payloads once, and read back."""
    records = mark_revisits(read(spark, data_dir, "pages"), "page_id", "url", "html")
    packages = write_archives(records, run_dir(spark, "web_archives"))
    return read_archives(packages, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text, without menus, adverts, notices, forms and comments."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, Extractor()).drop("html").withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one of any document."""
    return remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items found in it."""
    found = find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.drop("text").withColumn("contaminated", F.size("passages") > 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles, and the group linked to it within two bits."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_distance=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by a network that learns from the documents that are not held out."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out())
    model = learn_languages(docs.where("not held_out"))
    return label_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a network that learns from labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out())
    known = docs.where("not held_out")
    languages = learn_languages(known)
    net = learn_toxicity(known, read(spark, data_dir, "labels"), languages)
    texts = label_languages(docs.select("doc_id", "held_out", "text"), languages).drop("score")
    return score_toxicity(texts, net).drop("text")


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and the text that they decode to, as digests."""
    model = vocabulary("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
