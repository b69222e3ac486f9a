"""Jobs over a folder of tables: each applies one operator to its whole table.

Every job takes ``(spark, tables_dir)`` and returns one row per document or vector.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synclog.llm import bpe, fingerprints, language, mixing, neardup, repeated_bytes, secrets, spelling, substrings, toxicity, vector_codes, vectors
from synclog.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_json(name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id's decimal text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def language_model(docs: DataFrame) -> language.LanguageModel | None:
    """A model learned from the labelled four fifths of ``docs``."""
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return language.train(docs.filter(~held_out(5, 0)), pieces)


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one in five is held out from training."""
    docs = documents(spark, tables_dir)
    found = language.identify("text", language_model(docs))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn."""
    mixed = mixing.mix(documents(spark, tables_dir))
    taken = (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "source", "mix.copies")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = documents(spark, tables_dir)
    return docs.select("doc_id", bpe.round_trip("text", tokenizer_json()).alias("trip")).select("doc_id", "trip.*")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness of every document's fingerprint to those of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(documents(spark, tables_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % shared five-word runs."""
    return neardup.near_duplicates(documents(spark, tables_dir))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled vectors linked by a cosine of at least 0.98."""
    return vectors.near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 13 words or more that an earlier one has."""
    kept = substrings.remove_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one in four is held out from training."""
    docs, apart = documents(spark, tables_dir), held_out(4, 2)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    found = toxicity.toxicity("text", toxicity.train(docs, labels.filter(~apart)))
    scored = docs.select("doc_id", apart.alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.spans")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed pattern, and all spans with what the network adds."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", secrets.secret_spans("text", secrets.train(docs)).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["kind"] != "learned")
    return found.select("doc_id", *map(of_kind, secrets.KINDS[:3]), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    kept = repeated_bytes.remove_repeated_bytes(documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word with the more frequent word that it is a variant of; one word in 97 loses a letter first."""
    return spelling.spelling_variants(spelling.word_counts(documents(spark, tables_dir), damage_one_in=97))


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all vectors with their errors, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = vector_codes.with_label_errors(coded)
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
