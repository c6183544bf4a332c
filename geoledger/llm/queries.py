"""Jobs over a folder of Parquet tables: each takes the session and that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm import bestfit, contamination, counts, licenses, packing, quality, records, similarity, urls, vectors, warc
from geoledger.session import new_work_dir


#: Pages of these hosts and paths are blocked or allowed.
URL_RULES = [
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
    urls.Rule("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 1,024 tokens: where each piece lies, and its checksum."""
    docs = table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(digests, packing.packing_groups(docs))


def full_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in as few sequences of 4,096 tokens as possible: where each piece lies, and its checksum."""
    docs = table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, length=4096).select(
        "doc_id", F.floor(F.col("start") / 4096).cast("int").alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return bestfit.pack_tightly(pieces, packing.packing_groups(docs, bestfit.GROUP_BYTES))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written as binary token records, then read back: its place, length and checksum."""
    files = records.write_records(
        table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), 2, new_work_dir(spark, "token-records")
    )
    return records.read_records(spark, files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the rule that fits its url, and whether it is blocked."""
    return urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size, digest and kind of record."""
    chunks = warc.payload_chunks(table(spark, folder, "pages"))
    archives = warc.write_archives(chunks, new_work_dir(spark, "archives"))
    return (
        warc.read_archives(spark, archives)
        .where("is_last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from labels of four fifths of the ids; the others are held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles there."""
    return contamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row_key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of word shingles and the group of near copies it belongs to."""
    return similarity.link_documents(table(spark, folder, "documents")).drop("row_key", "group_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vectors.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in a document, with its line and how its wording differs."""
    return licenses.find_notices(table(spark, folder, "documents"))
