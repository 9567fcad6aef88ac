"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit, beside the
measurements it was judged on. A policy is a versioned set of rules: applying
one, or asking what a policy would keep without one of its rules, only reads
the bits, so thresholds and policies can be compared without touching the
texts again.

Words are runs of characters other than the ASCII blanks (0x20, 0x09-0x0D).
A null text has no words. Rows are judged one by one, so repeated rows, null
or repeated ids and further columns need no special care; very long texts are
measured whole; an empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Characters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"
WINDOW = 5

#: Rule name -> condition under which a document fails it. The position is the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "little_text": "n_words < 10 AND 2 * n_words + n_unspaced < 20",
    "odd_spaced_words": "word_chars - n_unspaced > 20 * n_words OR word_chars < 2 * n_words",
}

#: Policy version -> the rules it applies. A published version never changes; add a new one.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "2027-01": ("few_words", "repeated_passages", "repeated_lines", "odd_word_length", "symbols", "shouting"),
    # For corpora that also hold languages written without blanks: there, two characters count as a word.
    "2027-01-any-script": ("little_text", "repeated_passages", "repeated_lines", "odd_spaced_words", "symbols", "shouting"),
}
LATEST = "2027-01"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_unspaced", "n_lines", "n_dup_lines", "n_repeat_words"]


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def rule_mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` (default: all) of every document, with its measurements in a struct `m`.

    n_repeat_words counts the words inside five-word windows that occur at
    least twice in the text, the first occurrence included. Only texts with
    such a window pay for finding its positions.
    """
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]
    names = [f"k{i}" for i in range(len(kept))]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    k = [F.col(n) for n in names]

    split = docs.select(*(c.alias(n) for c, n in zip(kept, names)), body.alias("text"), words(body).alias("w"),
                        F.filter(F.split(body, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.select(
        *k,
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        (F.length("text") - F.length(F.regexp_replace("text", UNSPACED, ""))).cast("long").alias("n_unspaced"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("w") >= WINDOW,
               F.transform(F.sequence(F.lit(0), F.size("w") - WINDOW),
                           lambda i: F.xxhash64(*(F.get("w", i + j) for j in range(WINDOW))))).alias("h"))
    ordered = hashed.select(
        *k, *MEASURES[:-1],
        F.when(F.size(F.array_distinct("h")) < F.size("h"),
               F.sort_array(F.transform("h", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))).alias("s"))
    found = ordered.select(
        *k, *MEASURES[:-1],
        F.sort_array(F.transform(
            F.filter("s", lambda x, i: F.coalesce(x["h"] == F.get("s", i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("s", i + 1)["h"], F.lit(False))),
            lambda x: x["i"])).alias("at"))
    covered = F.aggregate(
        F.transform("at", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b)
    full = found.select(*k, *MEASURES[:-1], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return full.select(*(F.col(n).alias(c) for n, c in zip(names, docs.columns if keep is None else keep)),
                       F.struct(*MEASURES).alias("m"))


def ledger(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns `keep` of every document with its measurements `m` and failure bits `failed` (bigint)."""
    measured = measure(docs, text, keep)
    # A filter on the bits would be pushed down and repeat the whole computation for every use of a
    # measurement. Spark leaves it above a column that depends on the partition; this part is always 0.
    bits = F.when(F.spark_partition_id() < 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    for i, condition in enumerate(RULES.values()):
        holds = F.expr("transform(array(m), m -> " + _on_struct(condition) + ")[0]")
        bits = bits.bitwiseOR(F.when(holds, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return measured.withColumn("failed", bits)


def _on_struct(condition: str) -> str:
    return " ".join(f"m.{w}" if w in MEASURES else w for w in condition.split(" "))


def passes(policy: str = LATEST, failed: str = "failed") -> Column:
    """Whether a ledger row breaks none of a policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def passing(docs: DataFrame, policy: str = LATEST, text: str = "text") -> DataFrame:
    """The documents that break none of a policy's rules, with all their columns whatever their names."""
    plain = docs.columns
    named = docs.toDF(*(f"c{i}" for i in range(len(plain))))
    return ledger(named, f"c{plain.index(text)}").where(passes(policy)).select(*named.columns).toDF(*plain)


def ablation(rows: DataFrame, policy: str = LATEST) -> DataFrame:
    """For each rule of a policy: documents failing it, and documents that only this rule removes.

    One bit pattern per combination of failures is counted first, so the
    comparison itself works on at most 2^rules rows whatever the corpus.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = (rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                .agg(F.count("*").alias("n")))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit"))
                      for r in POLICIES[policy]))
    return (patterns.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_by_this_rule")))
