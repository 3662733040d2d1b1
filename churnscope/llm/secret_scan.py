"""Find secrets in texts and tell live ones from widely copied examples.

Patterns give candidates. The hash of each candidate value is then counted over
the whole corpus by the distinct owners and repositories that hold it: a value
that many owners share is a documentation example, one that stays with few is
taken for live. Everything is SQL functions on Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import checkpointed, read_table

# kind: (pattern, group that holds the value, least length of that value).
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# Kinds that count only where the corpus shows them to be live.
EXTRA_KINDS = {
    "forge": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
}
KINDS = BASE_KINDS | EXTRA_KINDS
MASK = "[SECRET]"
RUN = 256  # matches whose places are gathered at a time


def running_starts(steps: Column) -> Column:
    """Where each match starts, from an array of (gap, size): the text before a match and its own length.

    An array that grows is copied each time, so starts are gathered in runs of ``RUN`` matches and joined at the end.
    """
    none = F.expr("cast(array() as array<bigint>)")

    def place(acc: Column, step: Column) -> Column:
        start = acc["at"] + step["gap"]
        return F.struct((start + step["size"]).alias("at"), F.concat(acc["starts"], F.array(start)).alias("starts"))

    def in_runs(steps: Column) -> Column:
        def run(done: Column, number: Column) -> Column:
            before = F.coalesce(F.try_element_at(done, F.lit(-1))["at"], F.lit(0).cast("long"))
            return F.concat(done, F.array(F.aggregate(F.slice(steps, number * RUN + 1, RUN), F.struct(before.alias("at"), none.alias("starts")), place)))

        numbers = F.sequence(F.lit(0), F.floor(F.size(steps) / RUN).cast("int"))
        runs = F.aggregate(numbers, F.expr("cast(array() as array<struct<at:bigint,starts:array<bigint>>>)"), run)
        return F.flatten(F.transform(runs, lambda r: r["starts"]))

    return F.transform(F.array(steps), in_runs)[0]  # as a lambda's argument the steps are worked out once


def kind_spans(kind: str) -> Column:
    """The candidates of one kind in column text: array of (start, kind_no, end, kind, value_hash, value), in code points."""
    pattern, group, least = KINDS[kind]
    text, regex, number = F.col("text"), F.lit(pattern), list(KINDS).index(kind)
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(group)) if group else matches
    gaps = F.split(text, pattern, -1)  # what stands before, between and after the matches
    steps = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, gap: F.struct(F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("size")))
    starts = running_starts(steps)
    spans = F.transform(
        F.arrays_zip(starts.alias("start"), matches.alias("match"), values.alias("value")),
        lambda x: F.struct(
            x["start"].alias("start"), F.lit(number).alias("kind_no"), (x["start"] + F.length(x["match"])).cast("long").alias("end"),
            F.lit(kind).alias("kind"), F.xxhash64(x["value"]).alias("value_hash"), x["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), F.filter(spans, lambda x: F.length(x["value"]) >= least))


def find_candidates(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Per document: id, owner, repository and all candidates sorted by start, then kind. A null text has none."""
    found = F.array_compact(F.array(*[kind_spans(kind) for kind in KINDS]))
    return docs.select(
        "doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
        F.array_sort(F.flatten(found)).alias("candidates"),
    )


def value_ownership(candidates: DataFrame, example_owners: int = 5) -> DataFrame:
    """Per value hash: distinct owners and repositories, and whether it is a widely copied example.

    Values are first counted per owner and repository, so that one held by a third
    of all documents is merged before it is shuffled. A null owner counts as one.
    """
    held = candidates.select(F.explode("candidates.value_hash").alias("value_hash"), F.coalesce("owner", F.lit("")).alias("owner"), "repository")
    per_owner = held.distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return per_owner.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")).withColumn(
        "example", F.col("owners") >= example_owners
    )


def judged_candidates(docs: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """All documents with their candidates, and one row per candidate with its ownership."""
    found = checkpointed(find_candidates(docs, **columns))  # small rows; texts are searched once for all uses
    spans = found.select("doc_id", F.explode("candidates").alias("span")).select("doc_id", "span.*")
    return found, spans.join(value_ownership(found), "value_hash")


def scan_secrets(docs: DataFrame, **columns: str) -> DataFrame:
    """One row per document: base candidates, and ``judged``: live ones of every kind with the number of examples.

    Documents without candidates have empty arrays; repeated ids share their verdicts.
    """
    found, judged = judged_candidates(docs, **columns)
    span = F.struct("start", "kind_no", "end", "kind")
    verdicts = judged.groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("example"), span)).alias("live"), F.sum(F.col("example").cast("long")).alias("n_examples")
    )
    base = F.transform(
        F.filter("candidates", lambda x: x["kind_no"] < len(BASE_KINDS)),
        lambda x: F.struct(x["start"].alias("start"), x["kind_no"].alias("kind_no"), x["end"].alias("end"), x["kind"].alias("kind")),
    )
    none = F.expr("cast(array() as array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>)")
    return found.select("doc_id", F.coalesce(base, none).alias("base")).join(verdicts, "doc_id", "left").select(
        "doc_id", "base", F.coalesce("live", none).alias("live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples")
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the base spans, all spans, and how many look live."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_union("base", "live")).alias("spans"), F.size("live").cast("long").alias("n_live"), "n_examples",
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with every live secret masked in ``text``; other columns stay as they are."""
    _, judged = judged_candidates(docs)
    live = judged.where(~F.col("example")).groupBy("doc_id").agg(F.collect_set("value").alias("live_values"))
    longest_first = F.reverse(F.array_sort(F.transform("live_values", lambda v: F.struct(F.length(v).alias("n"), v.alias("value")))))
    masked = F.aggregate(longest_first, F.col("text"), lambda text, v: F.replace(text, v["value"], F.lit(MASK)))
    return docs.join(live, "doc_id", "left").withColumn("text", F.when(F.col("live_values").isNull(), F.col("text")).otherwise(masked)).select(docs.columns)
