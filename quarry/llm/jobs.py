"""Ready-made jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os
import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, credentials, divergence, exact_copies, licences, manifest, near_copies, neighbours, packing, repeated_lines, repeated_passages, surrogates, toxicity
from quarry.llm.tables import stored
from quarry.session import scratch_path
from quarry.sources.tables import load

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

# From this score on a text counts as toxic.
TOXIC_SCORE = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that earlier documents have."""
    cleaned = repeated_lines.without_repeated_runs(load(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", F.size("removed").cast("bigint").alias("n_removed"), "removed", "text")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, decided by a digest index that takes the table as two loads.

    The documents with smaller ids arrive first, so they are the ones kept;
    the second load is matched with the index that the first one left.
    """
    rows = stored(exact_copies.digests(load(spark, tables_dir, "documents")))
    index = exact_copies.DigestIndex(spark, scratch_path(spark, "digests"), expected=rows.count())
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    first = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    index.add(rows.where(first))
    index.add(rows.where(~first))
    decided = exact_copies.decide(rows, index)
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return pack_documents(load(spark, tables_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, known_words: int = packing.KNOWN_WORDS) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), known_words=known_words)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Documents with surrogates for personal data. Without ``secret`` each run draws its own key."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    done = surrogates.replace_personal_data(docs, secret or secrets.token_bytes(32))
    return done.select("doc_id", "text", F.size("replaced").cast("bigint").alias("n_replaced"), F.col("replaced.kind").alias("kinds"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document when passages of 400 bytes that occur more than once are removed.

    ``text`` is that rest; a character cut in half shows as a replacement mark there, but counts as it is in the hash.
    """
    cut = repeated_passages.cut_repeats(load(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of the documents, by id, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_network(docs: DataFrame, labels: DataFrame) -> toxicity.Network:
    """Train on labelled documents that are not held out; a document labelled more than once is toxic if any label says so."""
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.fit(docs, known)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_network(docs, load(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of four words."""
    return near_copies.near_copy_groups(load(spark, tables_dir, "documents")).drop("text_key")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of each document and where licence phrases stand."""
    found = licences.scan(load(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "licence.n_words",
        "licence.n_base",
        "licence.first_word",
        "licence.last_word",
        F.array_join("licence.base_labels", ",").alias("base_labels"),
        F.array_join("licence.labels", ",").alias("labels"),
        "licence.score",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = load(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level tokens of each document, as digests of the ids and of the text decoded from them."""
    ranks = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, tested by folding leaves with changed letters for a fifth of them.

    A changed document must not lead to the manifest's root, an unchanged one must.
    """
    docs = load(spark, tables_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = manifest.row_digest(*others, F.col("text"))
    leaves = docs.select("source", "doc_id", leaf.alias("leaf"), F.when(tampered, manifest.row_digest(*others, lowered)).alias("changed"))
    proved = manifest.prove(leaves.withColumn("replacement", F.coalesce("changed", "leaf")))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of a language use other words than the rest, and which words those are."""
    return divergence.audit(load(spark, tables_dir, "documents"))


def credentials_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: how many of each known kind, and where all of them stand."""
    found = credentials.find(load(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("credentials", lambda span: span["kind"] != "format")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    count = lambda kind: F.size(F.filter("credentials", lambda span: span["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("credentials")).alias("spans"),
    )
