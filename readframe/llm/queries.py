"""The operators applied to a folder's whole tables.

Each function takes ``(spark, folder)`` and returns its operator's full result.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readframe.llm import language_id
from readframe.llm.impact_search import highest_integer_scores
from readframe.llm.line_dedup import remove_shared_blocks
from readframe.llm.mixing import mix_sources
from readframe.llm.one_bit_search import nearest_by_inner_product
from readframe.llm.packing import pack_documents
from readframe.llm.phrases import collocations
from readframe.llm.pieces import encode_texts
from readframe.llm.pseudonyms import pseudonymise
from readframe.llm.quality import score_quality
from readframe.llm.simhash import near_duplicates
from readframe.llm.token_alignment import align_tokens, count_links
from readframe.llm.token_counts import count_tokens
from readframe.sources.tables import table
from readframe.workspace import stored

# The key of the pseudonyms; set PSEUDONYM_KEY to a secret one for data that leaves the house.
DEFAULT_KEY = "readframe"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and sentencepiece tokens of each document, and which pass 4,096 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language under a model that learns from four fifths of the documents.

    ``held_out`` marks the last fifth, on which predictions can be held against
    the given languages.
    """
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.predict(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint of three-word shingles and its group within 3 differing bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), max_tokens=2048)
    return pieces.select("doc_id", F.col("piece"), "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source gives the same amount of text."""
    return mix_sources(table(spark, folder, "documents"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms of the same form."""
    return pseudonymise(table(spark, folder, "documents"), os.environ.get("PSEUDONYM_KEY", DEFAULT_KEY))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth one."""
    return nearest_by_inner_product(table(spark, folder, "embeddings"), k=20, query_every=20)


def best_integer_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest integer inner products of every hundredth embedding."""
    return highest_integer_scores(table(spark, folder, "embeddings"), k=10, query_every=100, scale=1024)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from 0 to 1, and whether the classifier keeps it."""
    return score_quality(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality", "keep")


def documents_without_repeated_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without text blocks that an earlier document has."""
    return remove_shared_blocks(table(spark, folder, "documents"))


def documents_in_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's sentencepiece ids, its end id included, and of the text they give back."""
    rows = encode_texts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), add_end=True)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_under_two_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level BPE's and a sentencepiece model's tokens lie on each document, and how usual its links are in all documents."""
    aligned = align_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    counted = count_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations(table(spark, folder, "documents"))
