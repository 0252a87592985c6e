"""Jobs that apply this subpackage's operators to the tables of a data folder.

Each job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole and returns a DataFrame.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlabel.llm import bpe_codec, chat_format, contamination, exact_dedup, jaccard_join, language_id, line_dedup, packing, ranked_search, surrogates, token_counts, url_rules, whitening
from fleetlabel.llm.url_rules import ALLOW, BLOCK, HostPathRule
from fleetlabel.session import bound_python_batches, new_run_dir
from fleetlabel.sources.tables import read_table

#: Sites of the crawl that are taken or left as a whole.
SITE_RULES = [
    HostPathRule("org/", ALLOW),
    HostPathRule("example.org/es/", BLOCK),
    HostPathRule("example.org/en/1", BLOCK),
    HostPathRule("com/fr/", ALLOW),
    HostPathRule("com/de/", BLOCK),
]
#: Texts above this many tokens do not fit one training sequence.
SEQUENCE_TOKENS = 1024
#: What a worker may remember of words while it does nothing but encode and decode.
CODEC_BYTES = 128 << 20


def byte_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its loss text, read back from the formatted text."""
    read = chat_format.format_chats(turns).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return (read.withColumn("loss", chat_format.loss_text(F.col("segments")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    digest(F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.find_exact_copies(spark, read_table(spark, root, "documents"), new_run_dir(spark, "exact_dedup"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return contamination.find_contaminated(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
                                           new_run_dir(spark, "contamination"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    bound_python_batches(spark)
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_language_model(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier line of any document, exactly or nearly."""
    return line_dedup.repeated_lines(spark, read_table(spark, root, "documents"), new_run_dir(spark, "line_dedup"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(spark, read_table(spark, root, "documents"), new_run_dir(spark, "near_duplicates"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds one training sequence."""
    bound_python_batches(spark)
    return (token_counts.with_token_counts(read_table(spark, root, "documents"), byte_vocabulary())
            .withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS))


def pseudonymous_documents(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Every document with surrogates for its personal data, and where they stand.

    ``key`` defaults to ``SURROGATE_KEY`` in the environment, else to a new random one: then the
    surrogates of two runs have nothing in common."""
    key = key or os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    found = read_table(spark, root, "documents").select("doc_id", surrogates.with_surrogates(key).alias("found"))
    return found.select("doc_id", "found.text", F.size("found.entities").cast("long").alias("n_entities"),
                        F.transform("found.entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"),
                                                                         e["surrogate"].alias("surrogate"))).alias("surrogates"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page's URL may be used, and the site rule that says so."""
    return (url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), SITE_RULES)
            .select("page_id", "host", "path", "rule", "verdict"))


def document_bpe_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    bound_python_batches(spark)
    return bpe_codec.round_trip_digests(read_table(spark, root, "documents"), byte_vocabulary(), remembered_bytes=CODEC_BYTES)


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most in their words."""
    return ranked_search.search(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), new_run_dir(spark, "ranked_search"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(spark, read_table(spark, root, "embeddings"), new_run_dir(spark, "whitening"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and place in it of every document, or of its pieces."""
    return packing.pack_documents(spark, read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                  new_run_dir(spark, "packing"))
