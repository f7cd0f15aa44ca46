"""Corpus jobs over the tables of one folder: ``job(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.decontaminate import find_benchmark_text
from churnwise.llm.language import fit_languages, text_language
from churnwise.llm.line_chunks import drop_repeated_lines
from churnwise.llm.mixing import mix_sources
from churnwise.llm.ngram_join import similar_texts
from churnwise.llm.passages import drop_repeats
from churnwise.llm.private_data import KINDS, fit_trees, private_spans
from churnwise.llm.quality import fit_quality, quality_score
from churnwise.llm.sharding import add_shards
from churnwise.llm.token_alignment import align_tokens, with_link_strength
from churnwise.llm.url_filter import Rule, judge_pages
from churnwise.llm.vectors import near_duplicates
from churnwise.session import freeze

QUALITY_THRESHOLD = 0.3
SHARDS = 40
ROW_BYTES = 16  # what a shard file needs for a row besides its text


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def word_count() -> Column:
    return F.regexp_count("text", F.lit(r"\S+")).cast("long")


def stored_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def quality_weights(spark: SparkSession, data_dir: str):
    """Quality model learned from the labelled documents that aren't held out."""
    labels = read(spark, data_dir, "labels").where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with 1 for those good enough to train on."""
    score = quality_score(F.col("text"), quality_weights(spark, data_dir))
    scored = read(spark, data_dir, "documents").select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = find_benchmark_text(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    got = F.col("benchmark_text")
    return found.select("doc_id", got["n_words"].alias("n_words"), got["n_hit"].alias("n_hit"), got["items"].alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order of the documents, small sources read up to twice: one row for each time a document is read."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("n_words"))
    return mix_sources(docs, F.col("source"), F.col("n_words"), F.col("doc_id"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, equal texts together, shards of near equal size."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id", stored_bytes().alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("same_text")
    )
    dealt = add_shards(freeze(docs), SHARDS, group=F.col("same_text"), size=F.col("size"), order=F.col("doc_id"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in groups that share nine tenths of their three-word shingles."""
    return similar_texts(read(spark, data_dir, "documents"), n=3, similarity=(90, 100))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without blocks of lines that another one already has."""
    kept = drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed_lines", F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    kept = drop_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = read(spark, data_dir, "documents")
    languages, weights = fit_languages(docs, docs.where(~held_out(4, 2)).select("doc_id", F.col("lang").alias("label")))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), text_language(F.col("text"), languages, weights).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def _span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined, by start and then by kind in the order of KINDS."""
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the checked kinds, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", private_spans(F.col("text"), fit_trees(docs)).alias("found")).select("doc_id", "found.*")
    count = [F.expr(f"cast(size(filter(checked, s -> s.kind = '{kind}')) as bigint) as n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *count, F.sha2(_span_list(F.col("checked")).cast("binary"), 256).alias("base_sha256"), _span_list(F.concat("checked", "added")).alias("spans"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in groups of near-duplicates with one label, and which of each group to keep."""
    return near_duplicates(read(spark, data_dir, "embeddings"))


def token_alignment(spark: SparkSession, data_dir: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in all documents."""
    docs = align_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), a, b).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = with_link_strength(docs.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str, rules: list[Rule] = URL_RULES) -> DataFrame:
    """Which web pages to keep, judged by their addresses alone."""
    return judge_pages(read(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
