"""The operators of this package applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import alignment, byte_bpe, grammar, language, licenses, neighbours, packing, rules, simhash, toxicity, vector_search, web_text
from stratus.llm.tokens import tokenizer_file
from stratus.session import materialize, scratch_path

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 4
FINGERPRINT_RADIUS = 4
LEAST_SCORE = 0.3  # from which a document counts as having the label


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the remainder of its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def neighbour_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document by the votes of its nearest labelled documents; a fifth is held out."""
    documents, labels, out = table(spark, tables, "documents"), table(spark, tables, "labels"), held_out(5, 0)
    model = neighbours.fit_neighbours(documents, labels.filter(~out))
    scored = documents.select("doc_id", out.alias("held_out"), neighbours.quality_score(model, documents, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def toxic_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document and its toxic passages; a quarter is held out."""
    documents, labels, out = table(spark, tables, "documents"), table(spark, tables, "labels"), held_out(4, 2)
    model = toxicity.fit_toxicity(documents, labels.filter(~out))
    scored = documents.select("doc_id", out.alias("held_out"), model.column("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= LEAST_SCORE).cast("int").alias("predicted"), "found.passages")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a quarter is held out."""
    documents, out = table(spark, tables, "documents"), held_out(4, 2)
    model = language.fit_languages(documents.filter(~out))
    return documents.select("doc_id", out.alias("held_out"), model.column("text").alias("found")).select("doc_id", "held_out", "found.*")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule statistics of every document and whether the rules and the isolation forest keep it."""
    documents = table(spark, tables, "documents").select("doc_id", rules.rule_counts("text").alias("counts"))
    counts = materialize(documents, "rule-counts")
    model = rules.fit_rules(counts, table(spark, tables, "labels"))
    return counts.select("doc_id", *[f"counts.{name}" for name in rules.COUNTS[:5]],
                         rules.base_failed("counts").alias("base_failed"), model.kept("counts").alias("kept"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by exact search over all."""
    return vector_search.top_k(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables, "pages")
    model = web_text.fit_pages(pages)
    texts = pages.select("page_id", "url", model.column("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids and list what the files hold."""
    path = scratch_path(spark, "token-files")
    grammar.write_token_files(table(spark, tables, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return grammar.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    coded = byte_bpe.round_trip_column(spark, "text", tokenizer_file("byte_bpe_50k.tiktoken"))
    return table(spark, tables, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.scan_licenses(table(spark, tables, "documents"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.align_tokens(table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(table(spark, tables, "documents"), SHINGLE_WORDS, FINGERPRINT_RADIUS)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every piece of every document in training sequences of one length."""
    return pack_documents(table(spark, tables, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    pieces = packing.cut_documents(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS)
    listed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(listed, SEQUENCE_TOKENS, keys=["doc_id", "piece"])
