"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import (
    decontamination,
    embeddings,
    language,
    main_text as pages,
    mixing,
    nearest,
    personal_data as pii,
    repeated_passages as repeats,
    sharding,
    simhash,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), words=3, radius=3)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of 150% of the corpus, sources weighing 3, 1, 2."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, weights=(3.0, 1.0, 2.0), share=1.5, most=2.0)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def shards_of_equal_size(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal bytes; equal texts stay together."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")))
    docs = docs.withColumn("text_crc32", text_crc32)
    return sharding.shard_by_size(docs, shards=40, columns=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _fold(id: str, of: int) -> Column:
    """The fold of a row, 0 to of - 1, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(id).cast("string"), F.lit(""))) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 3) == 1
    model = language.fit(docs.where(~held_out), label="lang")
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop(
        "text"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside a passage of 10 words that a benchmark item holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic")
    held_out = _fold("doc_id", 4) == 2
    model = toxicity.fit(docs.join(labels.where(~held_out), "doc_id"))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "score", predicted)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit(docs)).select("doc_id", "found")
    names = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
        return F.array_join(each, ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("found", lambda s: s["kind"] < 4)
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, found by the vote of its host's pages."""
    found = pages.extract_main_text(_table(spark, folder, "pages"))
    text = F.col("main_text").alias("text")
    return found.select("page_id", "url", text, F.length("main_text").cast("long").alias("n_chars"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding: cosine of 0.95 or more."""
    return embeddings.embedding_groups(_table(spark, folder, "embeddings"), least=0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 50 bytes that an earlier one holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lengths = F.transform("removed", lambda s: (s[1] - s[0]).cast("long"))
    n_removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
    return repeats.remove_repeats(docs, length=50, columns=["doc_id"]).select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
