"""Each operator applied to its whole table in one data folder, as f(spark, data_dir)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.llm import attribution, bpe, fingerprints, html, mixing, neighbours, quality, simhash, toxicity, warc
from pantry.sources.workdir import new_output_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, and digests of its token ids and of the text decoded
    from them, so that two encoders can be compared without moving texts."""
    vocabulary = bpe.default_vocabulary()
    numerals = list(map(str, range(len(vocabulary.bytes))))

    def digests(encoder, text):
        ids = encoder.encode(text)
        decimal = ",".join(map(numerals.__getitem__, ids)).encode()
        return len(ids), sha256(decimal).hexdigest(), sha256(encoder.decode(ids)).hexdigest()

    return bpe.with_encoder(_table(spark, data_dir, "documents"), ["doc_id"], digests,
                            "n_tokens bigint, ids_sha256 string, decoded_sha256 string", vocabulary)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of documents and of edited copies, with likenesses."""
    return fingerprints.edit_sensitivity(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it is in."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every section of every document, from one encoding of each."""
    return attribution.section_token_counts(_table(spark, data_dir, "documents"), ["doc_id"],
                                            bpe.default_vocabulary())


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the source mix takes from every document, beside its source's target."""
    counted = mixing.copy_counts(_table(spark, data_dir, "documents"), ["doc_id"])
    return counted.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without its site's template."""
    found = html.extract_main_text(_table(spark, data_dir, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of toxicity of every document; one label in four is held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = lambda: toxicity.fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, ["doc_id"], model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document, learnt without labels."""
    found = quality.score_quality(_table(spark, data_dir, "documents"), ["doc_id"])
    return found.withColumn("keep", F.col("score") >= 0.5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all web pages say of every page, read back after writing them."""
    folder = f"{new_output_dir(spark, 'archives')}/pages"
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    found = warc.read_archives(spark, folder, payloads=False).where("record_type <> 'gap'")
    number = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).try_cast("bigint").alias(c)
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number("refers_to"))
