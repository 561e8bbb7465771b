"""The operators applied to whole tables, with the parameters that production uses.

Each job takes the session and the folder with the tables ``documents``,
``labels`` and ``embeddings``, and returns one row per document or vector, or
per piece where a document is cut.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (bpe, merge_tree, near_texts, near_vectors, packing, quality, repeated_bytes, repeated_words, spelling, token_counts,
                         top_products, toxicity, whitening)


DECISION = 0.7  # least score of a document that counts as toxic, or as good


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def hash_class(classes: int) -> Column:
    """A number below ``classes`` from the document's id, to keep some labelled documents aside."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(classes))


def judged(held_out: Column, *scores: Column) -> list[Column]:
    """A document's id, whether it was kept aside, its score, and the decision at 0.7."""
    return [F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores, (F.col("score") >= DECISION).cast("int").alias("predicted")]


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is kept aside to judge the scores by."""
    docs, held_out = table(spark, data_dir, "documents"), hash_class(3) == 1
    scorer = toxicity.toxicity_scorer(docs, table(spark, data_dir, "labels"), ~held_out)
    return docs.select("doc_id", scorer(F.col("text")).alias("found")).select("doc_id", "found.*").select(*judged(held_out, F.col("score")), "evidence")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labelled ones is kept aside to judge the scores by."""
    docs, held_out = table(spark, data_dir, "documents"), hash_class(4) == 2
    scorer = quality.quality_scorer(docs, table(spark, data_dir, "labels"), ~held_out)
    return docs.select("doc_id", scorer(F.col("text")).alias("score")).select(*judged(held_out, F.col("score")))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others, by the inner product of components in 256ths."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", top_products.whole_vectors(F.col("embedding"), 256).alias("vector"))
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the vectors of each label: cosine 0.98 or more."""
    return near_vectors.near_vectors(table(spark, data_dir, "embeddings"), 0.98)


def count_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document; a token across a line end counts where it begins."""
    docs = table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, F.split(F.coalesce("text", F.lit("")), r"(?<=\n)"), tokenizer_file("byte_bpe_50k.tiktoken"))


def pack_pieces(docs: DataFrame) -> DataFrame:
    """Documents as sequences of 1024 tokens, each document closed by token 2."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 1024, 2), 1024)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_pieces(table(spark, data_dir, "documents"))


def drop_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document when each passage of 35 words that occurs twice goes everywhere."""
    kept = repeated_words.remove_repeated_words(table(spark, data_dir, "documents"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the strings of 50 bytes that an earlier one holds."""
    kept = repeated_bytes.remove_repeated_bytes(table(spark, data_dir, "documents"), 50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are similar to 75 per cent or more."""
    return near_texts.near_texts(table(spark, data_dir, "documents"), 75, 5)


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 4 whitened components of every vector, in 256ths.

    ``deviation`` is the vector's squared distance from the mean times the
    squared number of fitted vectors, a whole number; null beyond a long.
    """
    vectors = table(spark, data_dir, "embeddings").select("vec_id", top_products.whole_vectors(F.col("embedding"), 256).alias("vector"))
    found = whitening.whiten(vectors, 4, vector_col="vector")
    count = F.lit(found.count).cast("long")
    sums = F.array(*[F.lit(int(total)) for total in found.sums]).cast("array<bigint>")
    gaps = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, total: F.try_subtract(F.try_multiply(count, x), total))
    deviation = F.aggregate(gaps, F.lit(0).cast("long"), lambda sum_, gap: F.try_add(sum_, F.try_multiply(gap, gap)))
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    rows = found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), count.alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(found.identity_error).cast("double").alias("identity_error"))


def encode_by_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids by the tokenizer description, and of the text they decode to."""
    description = tokenizer_file("byte_bpe_50k.json")
    encoded = merge_tree.encode_by_merges(table(spark, data_dir, "documents"), description)
    decoded = merge_tree.decode_by_vocabulary(encoded, description)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def group_spellings(words: DataFrame) -> DataFrame:
    """Words of 6 letters or more that occur 5 times or more, each with the common word it is a variant of."""
    return spelling.spelling_variants(spelling.count_words(words, 6, 5), 5)
