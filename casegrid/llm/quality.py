"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once. The ledger stores the measurements and one bit per failed rule;
policies (sets of rules with a version) are then applied to the stored bits, and the effect of
each rule on a policy is counted from them without reading a text again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.text import read_documents, words

#: Rules by name, in bit order (the first is bit 0). Append new rules; a stored ledger keeps its meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Rules that reject a document, by version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in rules)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read; columns of the same names are replaced.

    A null text counts as an empty one: no words, no lines, every count 0. ``n_repeat_words``
    counts the words inside three-word windows that occur twice or more in the document.
    """
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumns({"__words": words(text), "__lines": lines})
    windows = F.expr(
        "transform(slice(__words, 1, greatest(size(__words) - 2, 0)), (word, i) -> xxhash64(word, __words[i + 1], __words[i + 2]))"
    )
    counted = counted.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.concat_ws("", "__words")).cast("long"),
            "n_symbols": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__windows": windows,
        }
    ).drop("__words", "__lines")
    # Sorted by hash, equal windows are neighbours.
    counted = counted.withColumn("__sorted", F.expr("sort_array(transform(__windows, (hash, i) -> struct(hash, i)))"))
    pairs = F.expr(
        "transform(filter(sequence(1, greatest(size(__sorted) - 1, 1)), k -> get(__sorted, k).hash = get(__sorted, k - 1).hash),"
        " k -> array(__sorted[k - 1].i, __sorted[k].i))"
    )
    starts = F.array_distinct(F.flatten(pairs))
    covered = F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    return counted.withColumn("n_repeat_words", covered.cast("long")).drop("__windows", "__sorted")


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with their measurements and ``failed_rules``, a number with one bit per failed rule."""
    bits = [F.expr(f"if({failed}, {1 << bit}L, 0L)") for bit, failed in enumerate(RULES.values())]
    total: Column = F.lit(0).cast("long")
    for bit in bits:
        total = total + bit
    return measured(docs, text).withColumn("failed_rules", total)


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a row of the ledger fails none of the rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule does within each policy: ``policy, rule, n_failed, n_failed_alone``.

    ``n_failed_alone`` counts the documents that only this rule rejects, so those that come back
    when it is left out. The ledger is first reduced to one row per pattern of bits.
    """
    patterns = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    kinds = []
    for policy, rules in policies.items():
        for rule in rules:
            kinds.append(f"named_struct('policy', '{policy}', 'rule', '{rule}', 'mask', {policy_mask(rules)}L, 'bit', {policy_mask((rule,))}L)")
    each = patterns.select("failed_rules", "n", F.inline(F.expr(f"array({', '.join(kinds)})")))
    return each.groupBy("policy", "rule").agg(
        F.sum(F.expr("if(failed_rules & bit != 0, n, 0L)")).alias("n_failed"),
        F.sum(F.expr("if(failed_rules & mask = bit, n, 0L)")).alias("n_failed_alone"),
    )


def keep_good(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that a policy accepts, with their own columns only."""
    own = F.struct(*docs.columns).alias("__own")
    ledger = quality_ledger(docs.select(own, F.col(text).alias("__text")), "__text")
    # A plain filter would be pushed below the measurements, which then multiply in its condition.
    kept = F.explode_outer(F.when(passes(POLICIES[policy]), F.array("__own"))).alias("__kept")
    return ledger.select(kept).where("__kept is not null").select("__kept.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    ledger = quality_ledger(read_documents(spark, folder).select("doc_id", "text"))
    return ledger.select(
        "doc_id", *MEASURES, "failed_rules", (~passes(POLICIES["base"])).alias("base_failed"), passes(POLICIES["v1"]).alias("kept")
    )
