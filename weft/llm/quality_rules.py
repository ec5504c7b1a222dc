"""Quality rules as a ledger: measure every text once, keep one failure bit per rule.

The ledger stores measurements and bits. A policy is a named list of rules that count, so
a new policy version, or the effect of leaving a rule out, needs no second look at the
texts: both are bit operations on the ledger. Everything is built from Spark's own column
expressions, and a text is measured inside its own row, so no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Rule name -> condition on the measurements under which a text fails. A rule's bit is its
# place in this list, so new rules go at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 2 * word_chars",
    "repeated_lines": "10 * n_dup_lines > 7 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
# The rules whose failure rejects a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "long_words"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_LEDGER = "_ledger"


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_ledger`` of the measurements and ``failed_rules``.

    Words are runs of anything but ASCII white space; characters are code points.
    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words covered by a run of three words that the text has more than
    once (runs are compared by 64-bit hashes). Null counts as an empty text, which has 0 of
    everything and fails ``few_words``. Other columns pass through untouched, but for an
    earlier ``_ledger``, which is replaced.
    """
    return _measured(docs.drop(_LEDGER), text).select("doc.*", _LEDGER)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``(doc, text, _ledger)``: all columns of ``docs`` lie in the struct ``doc``, so none clashes
    with those made on the way."""
    docs, text = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), "text"
    inner = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_RUN))
    # A generator computes the word array once; a plain column would be pasted into every use.
    split = docs.withColumn("_words", F.explode(F.array(words)))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    runs = F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(runs)
    hashed = split.withColumn("_runs", F.explode(F.array(runs)))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.size(F.split(F.coalesce(F.col(text), F.lit("")), SYMBOL)) - 1,
        "n_repeat_words": F.when(F.size(F.array_distinct("_runs")) == F.size("_runs"), 0).otherwise(_covered(F.col("_runs"))),
    }
    listed = hashed.withColumn("_lines", F.explode(F.array(lines)))
    counted |= {"n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines"))}
    measured = F.struct(*[counted[m].cast("bigint").alias(m) for m in MEASURES])
    ledger = listed.withColumn(_LEDGER, F.explode(F.array(measured)))
    bits = [F.when(F.expr(_on_ledger(rule)), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = reduce(Column.bitwiseOR, bits).cast("bigint")
    return ledger.withColumn(_LEDGER, F.col(_LEDGER).withField("failed_rules", failed)).drop("_words", "_runs", "_lines")


def _on_ledger(rule: str) -> str:
    return " ".join(f"{_LEDGER}.{word}" if word in MEASURES else word for word in rule.split())


def _covered(runs: Column) -> Column:
    """Words covered by runs of three that occur more than once, from the runs in text order."""
    ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(o: Column) -> Column:
        same = lambda r, k: F.coalesce(r["h"] == F.get(o, k)["h"], F.lit(False))
        return F.filter(o, lambda r, k: same(r, k + 1) | same(r, k - 1))

    # The array around it has the sorted runs computed once, not at each use.
    starts = F.sort_array(F.flatten(F.transform(F.array(ordered), repeated))["i"])
    begin = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    step = lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last"))
    return F.aggregate(starts, begin, step, lambda s: s["n"])


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str = "v1") -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col(f"{_LEDGER}.failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_good(docs: DataFrame, text: str = "text", policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that the policy accepts, with their columns unchanged."""
    return _measured(docs, text).where(passes(policy)).select("doc.*")


def rule_ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only it rejects
    (those a policy without the rule would keep): ``rule, failed, only_by_rule``."""
    mask = F.lit(policy_mask(policy))
    failed = F.col(f"{_LEDGER}.failed_rules").bitwiseAND(mask)
    counts = ledger.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << b).cast("bigint").alias("bit")) for b, r in enumerate(RULES) if r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"), F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_by_rule"))
    )


def quality_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", policy: str = "v1") -> DataFrame:
    """One row per document: its id, the measurements, the failed rules as bits, whether it
    fails the base policy (``base_failed``) and whether ``policy`` keeps it (``kept``)."""
    ledger = quality_ledger(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    return ledger.select(
        "doc_id",
        *[F.col(f"{_LEDGER}.{m}").alias(m) for m in (*MEASURES, "failed_rules")],
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
    )
