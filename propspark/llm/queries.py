"""The text operators applied to whole tables with production settings.

Each function takes the session and the folder that holds ``{table}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.llm import byte_bpe, chat_log, decontamination, disclosure, html_blocks, jaccard_join, language_id, line_dedup, quality_rules, source_mixing, token_alignment, url_model, whitening
from propspark.sources.tables import table_path


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without later copies of passages that the corpus already has."""
    return line_dedup.drop_repeated_lines(_read(spark, root, "documents")).select("doc_id", "text", "n_lines_removed")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules per document."""
    verdicts = quality_rules.judge(_read(spark, root, "documents"))
    return verdicts.drop("body").withColumnRenamed("doc", "doc_id")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) and digest what the output says when read back.

    Every row is one message of its own; rows of a conversation follow each
    other by turn, then role and text.
    """
    row = F.struct("turn", "role", "text")
    events = conversations.select("conv_id", F.struct(F.col("turn").isNull().alias("last"), row.alias("row"), F.monotonically_increasing_id().alias("n")).alias("message"), F.lit(0).alias("seq"), F.lit(chat_log.DELTA).alias("kind"), "role", "text")
    chats = chat_log.format_chats(events)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    mixed = source_mixing.mix(_read(spark, root, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose three-word shingles are at least 90 % alike."""
    linked = jaccard_join.link_documents(_read(spark, root, "documents"), shingle=3, similarity=0.9)
    return linked.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item and the covered share."""
    found = decontamination.contaminated(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "coverage")


ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per page from the URL rules, and from the URL model where none fits."""
    judged = url_model.judge(_read(spark, root, "pages").select("page_id", "url"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document; a third of the documents, by checksum of the id, teaches nothing."""
    docs = _read(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    docs = docs.withColumn("id", F.struct("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out")))
    found = language_id.predict(docs, docs.where(~F.col("id.held_out")), id_col="id")
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = html_blocks.extract(_read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the base spans, and all spans."""
    found = disclosure.personal_spans(_read(spark, root, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(F.col("doc").alias("doc_id"), *map(count, disclosure.KINDS[:4]), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    decoded = byte_bpe.decode(byte_bpe.encode(_read(spark, root, "documents")))
    tokens = (F.octet_length("tokens") / 4).cast("bigint")
    return decoded.select(F.col("doc").alias("doc_id"), tokens.alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Digests are taken before the groups are stored: they are longer than the texts.
    aligned = token_alignment.align(_read(spark, root, "documents")).withColumn("groups_sha256", digest).drop("groups")
    found = token_alignment.weigh_links(aligned)
    return found.select(F.col("doc").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the leading components of all distinct ones, scaled to unit variance."""
    return whitening.whiten(_read(spark, root, "embeddings")).withColumnRenamed("vec", "vec_id")
