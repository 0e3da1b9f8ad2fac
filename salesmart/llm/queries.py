"""The corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    bpe, chat, collocations, divergence, mixing, neighbours, quality, reputation, rules, scoring, sharding, simhash, toxicity,
)
from salesmart.llm.labelled import sample, split_of

SHARDS = 16
# Labelled documents a classifier learns from, at most.
TRAINING_DOCUMENTS = 6000
# Scores from which a classifier's answer is yes.
CUTOFF = 0.3
# Verdicts on hosts and paths that stand above any host's reputation.
URL_RULES = (
    reputation.Rule("allow", "org", "/"),
    reputation.Rule("block", "example.org", "/es/"),
    reputation.Rule("block", "example.org", "/en/1"),
    reputation.Rule("allow", "com", "/fr/"),
    reputation.Rule("block", "com", "/de/"),
)
# Share of bad pages that a host must exceed, with confidence, to be blocked.
BAD_SHARE = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, the rules it fails and whether the standard policy keeps it."""
    ledger = rules.rule_ledger(_table(spark, root, "documents"))
    base = rules.rejected_by(rules.BASE)
    return ledger.withColumns({"base_failed": base, "kept": ~base & ~rules.rejected_by(rules.STANDARD)})


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among 16, its slot there, and its shard if one more is added."""
    assigned = sharding.assign_shards(_table(spark, root, "documents"), SHARDS)
    return sharding.number_slots(assigned).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, fitted on a sample of the labels outside fold 0 of 5."""
    learn = split_of(F.col("doc_id"), 5) != 0
    return quality.train(*sample(docs, labels, "quality", learn, TRAINING_DOCUMENTS))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity classifier, fitted on a sample of the labels outside fold 2 of 4."""
    learn = split_of(F.col("doc_id"), 4) != 2
    return toxicity.train(*sample(docs, labels, "toxic", learn, TRAINING_DOCUMENTS))


def _scored(docs: DataFrame, model, held_out) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept from the classifier."""
    docs, held_out = _table(spark, root, "documents"), split_of(F.col("doc_id"), 5) == 0
    return _scored(docs, quality_model(docs, _table(spark, root, "labels")), held_out)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from the classifier."""
    docs, held_out = _table(spark, root, "documents"), split_of(F.col("doc_id"), 4) == 2
    return _scored(docs, toxicity_model(docs, _table(spark, root, "labels")), held_out)


def _ranks(spark: SparkSession, ranks_file: str | None) -> list[tuple[bytes, int]]:
    return bpe.read_ranks(spark, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_ids(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's number of byte-level BPE tokens, with digests of its ids and of the text
    decoded from them. The rank file is one of the folder TOKENIZER_DIR by default."""
    ranks = _ranks(spark, ranks_file)
    decoded = bpe.decode(bpe.encode(_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Conversations (`conv_id`, `turn`, `role`, `text`) as training text, with what is read back from
    it: the number and digest of the turns, and the length and digest of the text under the loss mask."""
    log = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    read = chat.render(chat.fold_events(log)).select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("loss")
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    mixed = mixing.mix(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Every document's log10 probability by the language model and by word counts alone, both learned
    from the documents outside fold 2 of 7."""
    docs, held_out = _table(spark, root, "documents"), split_of(F.col("doc_id"), 7) == 2
    scored = scoring.score_documents(docs, ~held_out, _ranks(spark, ranks_file))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """`host` and `bad` of every page: whether the document it holds is labelled poor or toxic, null
    without a label. A page's path ends in its document's id."""
    path = reputation.path_of(F.col("url"))
    held = pages.select(
        reputation.host_of(F.col("url")).alias("host"),
        F.regexp_extract(path, r"([0-9]{1,18})(?:\.[a-z]+)?/?\z", 1).try_cast("long").alias("doc_id"),
    )
    bad = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return held.join(bad, "doc_id", "left").select("host", "bad")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the URL rule that decides on it, and whether it is allowed or blocked."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    outcomes = page_outcomes(pages, _table(spark, root, "labels"))
    return reputation.judge(pages, outcomes, URL_RULES, limit=BAD_SHARE)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source stands from the others of its language, and the words that set it apart."""
    return divergence.audit_sources(_table(spark, root, "documents"), least_docs=3, top_terms=200)


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to four words."""
    return collocations.collocations(_table(spark, root, "documents"), least=30, top=2000)
