"""The corpus operators applied to whole tables: one function (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm import exact_dedup, language, lexical, licenses, line_dedup, mixing, near_dedup, packing, sentencepieces, topk, warc, wordpiece
from layerline.session import stored
from layerline.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lines_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages of several lines that an earlier document has."""
    return line_dedup.remove_repeated_lines(read_table(spark, base, "documents"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.scan_notices(read_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, the sources weighted 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, base, "documents"))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_dedup.near_duplicate_groups(read_table(spark, base, "documents"), words=4)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Web pages written to archives and read back: payload size and digest, and which records revisit others."""
    records = stored(warc.archive_pages(read_table(spark, base, "pages")).select(
        "record_id", "record_type", "refers_to", "payload_sha1", F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("sha1")), "archived-records")
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    whole = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("_whole")).agg(F.max("bytes").alias("_bytes"))
    again = F.col("record_type") == "revisit"
    # Responses look themselves up, so that every row has a key and no task gets all of them.
    return records.join(whole, F.coalesce("refers_to", "record_id") == F.col("_whole"), "left").select(
        page("record_id").alias("page_id"), F.when(again, F.col("_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(again, F.col("payload_sha1")).otherwise(F.col("sha1")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Equal texts among all documents; the earlier half of the ids is the snapshot, the later half arrives."""
    docs = read_table(spark, base, "documents")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    earlier = F.coalesce(F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2), F.lit(False))
    snapshot = exact_dedup.take_snapshot(docs.where(earlier))
    return exact_dedup.mark_duplicates(docs, exact_dedup.match_batch(docs.where(~earlier), snapshot))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    apart = language.held_out()
    profiles = language.learn_profiles(docs.where(~apart))
    return language.identify_languages(docs, profiles).select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, base, "embeddings", ["vec_id", "embedding"])
    return topk.search_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word-piece token counts of each document."""
    pieces = wordpiece.sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return wordpiece.count_tokens(read_table(spark, base, "documents"), pieces, start=wordpiece.WORD_START)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.tokenize_pieces(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    digests = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "piece-digests")
    return packing.pack_pieces(digests, SEQUENCE_TOKENS)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepieces.encode_texts(read_table(spark, base, "documents"), model)
    kept = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return sentencepieces.decode_texts(kept, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical.rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
