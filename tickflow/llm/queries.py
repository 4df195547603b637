"""Ready-made corpus jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickflow.llm.decontamination import find_leaks
from tickflow.llm.encoding import default_tokenizer
from tickflow.llm.license_scan import scan_licenses
from tickflow.llm.near_duplicates import near_duplicates
from tickflow.llm.packing import pack_documents
from tickflow.llm.periodic_runs import periodic_runs
from tickflow.llm.personal_data import KINDS, find_personal_data, learn_personal_data
from tickflow.llm.pieces import default_model, encode_pieces
from tickflow.llm.quality_rules import keep_column, learn_quality_rules, text_statistics
from tickflow.llm.resharding import reshard, with_slots
from tickflow.llm.token_store import read_token_store, write_token_store
from tickflow.llm.toxicity import learn_toxicity, score_toxicity
from tickflow.llm.url_rules import JUNK_SITES, judge_urls, place_rule
from tickflow.session import work_dir
from tickflow.sources.tables import read_table

SHINGLE_WORDS = 3
TOXIC_FROM = 0.7
SHARDS = 8
PLACES = (
    place_rule("org", "/", "allow"),
    place_rule("example.org", "/es/", "block"),
    place_rule("example.org", "/en/1", "block"),
    place_rule("com", "/fr/", "allow"),
    place_rule("com", "/de/", "block"),
)


def token_planes(spark: SparkSession, root: str) -> DataFrame:
    """The corpus written as a token store of bit planes, read back and summed up by document."""
    path = work_dir(spark, "token-store")
    write_token_store(read_table(spark, root, "documents"), path, default_tokenizer(), end_id=2)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = near_duplicates(read_table(spark, root, "documents"), SHINGLE_WORDS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages to keep, judged by URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, PLACES + JUNK_SITES).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), default_tokenizer(), end_id=0)


def held_out() -> Column:
    """Whether a document's label is kept for measuring, not learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def toxicity_weights(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Weights learnt from the labelled documents that aren't held out."""
    learnt = labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return learn_toxicity(docs.select("doc_id", "text").join(learnt, "doc_id"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, root, "documents")
    scores = score_toxicity(docs, toxicity_weights(docs, read_table(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind and where it stands."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, learn_personal_data(docs))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = learn_quality_rules(docs, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & keep_column(rules)).alias("kept"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = scan_licenses(read_table(spark, root, "documents"))
    named, quoted = F.col("places.label"), F.col("notices.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, quoted)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The corpus over eight shards of equal bytes; the writers' part files are the old shards."""
    number = F.regexp_extract("_metadata.file_name", r"part-(\d{1,9})", 1)
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.when(number != "", number.cast("long") % SHARDS).otherwise(0).alias("old_shard"))
    rows = reshard(docs, "old_shard", SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "old_shard", "block", "before")
    return with_slots(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids and the text they decode to, as digests."""
    encoded = encode_pieces(read_table(spark, root, "documents"), default_model())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most often repeated one, and digests of all runs and of the collapsed text."""
    def order(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, -F.signum(more)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"])).cast("int")

    top = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    return periodic_runs(docs).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
