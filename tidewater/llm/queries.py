"""The corpus operators applied to the stored tables.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (bpe, decontamination, simhash, spelling, token_counts, token_files, toxicity,
                           vector_codes, warc)
from tidewater.llm.embeddings import near_duplicate_vectors
from tidewater.llm.language_model import score_texts
from tidewater.llm.licences import find_licences
from tidewater.session import ensure_checkpoint_dir, scratch_path
from tidewater.sources.tables import read_table

#: Expected severity from which a text is rejected.
REJECT_SEVERITY = 0.3
#: Tokens that fit into one training context.
CONTEXT_TOKENS = 4096
#: Id put behind every document in token files.
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    coded = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.ids_digest("ids").alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    tokens = token_counts.count_tokens("text", tokenizer_file("piece_bpe_32k.model"))
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item found in it."""
    items = decontamination.questions_and_answers(read_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), items)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives that it was written to."""
    ensure_checkpoint_dir(spark)
    return warc.archived_pages(read_table(spark, data_dir, "pages"), scratch_path(spark, "archives"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxic severity of every document and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", toxicity.severity("text", severity_model(spark, docs, data_dir)).alias("severity")
                       ).withColumn("rejected", F.col("severity") >= REJECT_SEVERITY)


def severity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.SeverityModel:
    """Model fitted on the labelled documents, whose grade is the label ``toxic``."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_severity(docs, labels)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and licence whose notice or text it holds."""
    return find_licences(read_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one in seven is held out, by a checksum of its id."""
    return score_texts(read_table(spark, data_dir, "documents"),
                       F.expr("crc32(cast(doc_id AS string)) % 7 <> 2"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of each label and a digest of the codebooks."""
    ensure_checkpoint_dir(spark)
    coded = vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings"),
                                        scratch_path(spark, "vector-codes"), keep=("vec_id", "label"))
    labels = coded.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document's token ids, read back from the files that they were written to."""
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(stored.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling, judged on words that lost a letter in one of 97 places."""
    words = spelling.count_words(read_table(spark, data_dir, "documents"), least_letters=5, noise=97)
    return spelling.spelling_variants(words.where("n >= 3"))
