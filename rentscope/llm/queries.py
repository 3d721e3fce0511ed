"""Named results of the corpus operators, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import bpe, chat, collocations, licences, line_dedup, metric_search, near_duplicates, ngram_model
from rentscope.llm import packing, quality, token_counts, token_files, whitening
from rentscope.session import work_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shards(spark: SparkSession) -> int:
    """As many hash ranges as the session deals a shuffle to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mounted_work_folder(spark: SparkSession) -> str:
    """A new folder under the shared checkpoint folder, as a path that Python can open."""
    parts = urlparse(work_root(spark))
    if parts.scheme not in ("", "file"):
        raise ValueError("memory-mapped models need spark.checkpoint.dir to be mounted on every machine")
    return parts.path


def encoded_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_texts(table(spark, folder, "documents"), "doc_id", "text", tokenizer)
    decoded = bpe.decode_ids(encoded, "doc_id", "ids", tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model that learns from four fifths of them."""
    documents = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = ngram_model.train(documents.where(~held_out), "text", mounted_work_folder(spark), shards(spark))
    return ngram_model.score(documents, "doc_id", "text", model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    packed = packing.pack_documents(
        table(spark, folder, "documents"), "doc_id", "text", tokenizer_file("byte_bpe_50k.json")
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a 4,096-token context."""
    counted = token_counts.count_tokens(
        table(spark, folder, "documents"), "doc_id", "text", tokenizer_file("piece_bpe_32k.model")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict."""
    ledger = quality.quality_ledger(table(spark, folder, "documents"), "doc_id", "text")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("prose").alias("kept"), "failures",
    )


def recurring_line_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that recur across the corpus and would be removed from it."""
    documents = table(spark, folder, "documents")
    removed = line_dedup.positions_by_document(documents, "doc_id", "text")
    lines = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    return lines.join(removed, lines["doc_id"].eqNullSafe(removed["doc_id"]), "left").select(
        lines["doc_id"], "n_lines", F.coalesce(F.size("positions"), F.lit(0)).alias("n_removed"),
        F.coalesce("positions", F.array().cast("array<int>")).alias("removed_lines"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, with the sentences that say so."""
    return licences.licence_notices(table(spark, folder, "documents"), "doc_id", "text")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations' turns and learned text, read back from their training texts.

    `turns` has one row per turn: conv_id, turn, role and text.
    """
    records = chat.canonical_turns(chat.gather_turns(turns, "conv_id", "turn", "role", "text"), "conv_id")
    formatted = chat.format_turns(records, "conv_id")
    read = formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and its number of links."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), "doc_id", "text")


def whole_number_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings without missing or endless components, in steps of 1/256: `id` and `vector`."""
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    return table(spark, folder, "embeddings").where(usable).select(F.col("vec_id").alias("id"), steps.alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, in steps of 1/256."""
    vectors = whole_number_vectors(spark, folder)
    found = metric_search.top_products(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, fitted to each distinct vector once."""
    found = whitening.whiten(whole_number_vectors(spark, folder), "id", "vector", work_root(spark))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place and digest of every document's token ids, read back from files written in document order."""
    files, tokenizer = work_root(spark), tokenizer_file("byte_bpe_50k.json")
    token_files.write_tokens(table(spark, folder, "documents"), "doc_id", "text", tokenizer, files, end=2)
    return token_files.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations.top_collocations(table(spark, folder, "documents"), "lang", "text", work_root(spark))
