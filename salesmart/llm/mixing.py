"""Mix sources to target weights by copying whole documents.

Each source should contribute a share of all words. A document is taken `target / source size`
times on average; the whole part of that factor is certain, and the fraction is decided by pivotal
rounding: two documents trade probability, weighed by their size, until one of them is certainly in
or out, and the other meets the next. The words taken thus stay constant at each step. Documents are
rounded in small groups whose undecided rests meet in the next level of a reduction tree, up to one
rest for each source. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.rows import free_name, text_column
from salesmart.session import materialize, work_dir

WORD = r"[^\x20\x09-\x0D]++"
# Documents, or rests, rounded in one group on average.
GROUP = 32
SURE = 1e-9

# Rounds the documents of one group in turn. `open` is the document not yet decided; after each
# trade one of the two is certain and goes to `done`. `up` and `down` are the words that the open
# document can gain from or lose to the next; choosing by their ratio keeps every expectation.
_ROUND = f"""
aggregate(slice(members, 2, size(members)),
  named_struct('open', members[0], 'done', filter(members, m -> false)),
  (s, b) -> transform(array(named_struct(
      'up', least(s.open.size * (1 - s.open.p), b.size * b.p),
      'down', least(s.open.size * s.open.p, b.size * (1 - b.p)),
      'draw', pmod(xxhash64(s.open.key, b.key, s.open.p, b.p), 1000000007) / 1000000007D)), t ->
    transform(array(if(t.draw * (t.up + t.down) < t.down, t.up, -t.down)), move ->
      transform(array(named_struct(
          'a', named_struct('key', s.open.key, 'id', s.open.id, 'size', s.open.size, 'p', s.open.p + move / s.open.size),
          'b', named_struct('key', b.key, 'id', b.id, 'size', b.size, 'p', b.p - move / b.size))), n ->
        if(n.a.p < {SURE} OR n.a.p > 1 - {SURE},
          named_struct('open', n.b, 'done', array_append(s.done, n.a)),
          named_struct('open', n.a, 'done', array_append(s.done, n.b))))[0])[0])[0])
"""


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """`source`, `source_size`, `documents`, `target` for a table of `source` and `size`.

    Sources in code point order, null last, take the weights in turn and share the total size by
    them. No target exceeds `most` times its source's size: what is left over goes to the others by
    weight. With the sources sorted by how soon they reach that limit, the common level is the
    largest one that any tail of them can reach. Windows run over the table of sources alone.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(named) - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", given).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    tail = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest, every = tail.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(tail.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before) / F.sum("weight").over(rest)
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
    target = F.least("limit", F.col("level") * F.col("weight"))
    return levelled.select("source", "source_size", "documents", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """`doc_id`, `source`, `size` (words), `source_size`, `target`, `copies` for every row of `docs`.

    A source's copies add up to its target but for less than one document. No document is taken more
    than `most` times. Texts without words, null ones included, are taken as often as the whole part
    of the factor says. The same rows give the same mix. Rows that repeat an id, or have none, are
    rounded apart. An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(text_column(docs, text_col), F.lit(WORD)), F.lit(0)).cast("long")
    folder = work_dir(docs.sparkSession, "mix")
    chosen = docs.select(
        text_column(docs, id_col).alias("doc_id"), text_column(docs, source_col).alias("source"), size.alias("size")
    )
    sized = materialize(chosen, f"{folder}/sizes")
    targets = materialize(source_targets(sized, weights, most), f"{folder}/targets")
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Factors within rounding error of a whole number are whole.
    whole = F.floor(factor + SURE)
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target", "documents", whole.alias("whole"),
        F.greatest(factor - whole, F.lit(0.0)).alias("p"),
    )
    split = (F.col("p") > SURE) & (F.col("size") > 0)
    # Equal rows are counted and numbered anew, so that a crowded id is dealt over many groups.
    alike = known.where(split).groupBy("source", "doc_id", "size", "p", "documents").agg(F.count("*").alias("rows"))
    numbered = alike.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    member = F.struct(
        F.xxhash64("doc_id", "size", "number").alias("key"), F.col("doc_id").alias("id"), F.col("size").cast("double").alias("size"), "p"
    )
    groups = F.ceil(F.col("documents") / GROUP)
    dealt = F.pmod(F.xxhash64("doc_id", "size", F.floor(F.col("number") / GROUP)), groups)
    open_ = numbered.select("source", dealt.alias("group"), member.alias("member"))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    decided, level = [], 0
    while True:
        rounded = open_.groupBy("source", "group").agg(F.sort_array(F.collect_list("member")).alias("members"))
        rounded = materialize(rounded.select("source", "group", F.expr(_ROUND).alias("r")), f"{folder}/level-{level}")
        decided.append(rounded.select("source", F.explode("r.done").alias("member")))
        rests = rounded.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("r.open").alias("member"))
        largest, level = -(-largest // GROUP), level + 1
        if largest <= 1:
            break
        open_ = rests
    # One rest for each source: its own probability decides.
    draw = F.pmod(F.xxhash64("member.key", F.lit("last")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    last = rests.select("source", F.col("member").withField("p", (draw < F.col("member.p")).cast("double")).alias("member"))
    settled = last
    for part in decided:
        settled = settled.unionByName(part)
    facts = F.broadcast(targets) if targets.count() <= 100_000 else targets
    extra = settled.select(
        F.col("member.id").alias("doc_id"), "source", F.col("member.size").cast("long").alias("size"), F.round("member.p").alias("more")
    )
    rounded_docs = extra.join(facts, extra["source"].eqNullSafe(facts["source"])).select(
        "doc_id", extra["source"], "size", "source_size", "target", (F.floor(factor + SURE) + F.col("more")).cast("int").alias("copies")
    )
    rest = known.where(~split).select("doc_id", "source", "size", "source_size", "target", F.col("whole").cast("int").alias("copies"))
    return rounded_docs.unionByName(rest)


def take(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs`, each as often as `mixed` says, all columns kept.

    Rows that repeat an id are taken as often as the first of them; so are rows without an id.
    """
    copies = mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    joined, copy = docs.join(copies, text_column(docs, id_col).eqNullSafe(copies["_id"])), free_name(docs, "_copy")
    return joined.select(docs["*"], F.explode(F.sequence(F.lit(1), copies["_copies"])).alias(copy)).drop(copy)
