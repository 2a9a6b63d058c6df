"""Quality rules kept as a ledger of failure bits.

Each document is measured once. Every rule then sets one bit of ``failed`` where the document breaks
it. A policy is a set of rules, that is a bit mask: whether a document passes any policy, old or new,
and what each rule alone costs, follows from the stored bits without reading the text again.

Words are runs of characters other than blanks (space, tab to carriage return). A null text has no
words. Rows are judged one by one, so repeated rows and ties change nothing; an empty table gives an
empty ledger. The ledger is one struct column, so other columns of any name pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightline.llm.columns import computed_once, unused_prefix

BLANKS = r"[ \t-\r]+"
#: Words in the windows that are compared when looking for repeated passages.
WINDOW = 8

#: Rules in bit order. New rules go to the end, so that stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
}

#: Policy versions: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}


def policy_mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def passes(failed: Column, policy: str) -> Column:
    """Whether stored failure bits pass a policy version."""
    return failed.bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("long")) == 0


def quality_ledger(documents: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """Add the struct column ``into``: every measurement, and the bits of the rules that failed.

    A column called ``into`` is replaced; all others are returned as they are.
    """
    p = unused_prefix(documents)
    words, lines, windows, repeats = (F.col(p + x) for x in ("words", "lines", "windows", "repeats"))
    n = F.size(words)
    measured = (
        documents.withColumn(p + "text", F.coalesce(F.col(text).cast("string"), F.lit("")))
        .withColumns(
            {
                p + "words": F.array_remove(F.split(p + "text", BLANKS), ""),
                p + "lines": F.filter(F.split(p + "text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")),
                p + "symbols": F.regexp_count(p + "text", F.lit(r"[#*$%&|<>]")),
                p + "capitals": F.regexp_count(p + "text", F.lit(r"\p{Lu}")),
            }
        )
        .withColumn(p + "hash1", F.transform(words, lambda w: F.xxhash64(w)))
    )
    for k in (1, 2, 4):  # hashes of runs of 2, 4 and 8 words, each from two of half the length
        half = F.col(f"{p}hash{k}")
        measured = measured.withColumn(f"{p}hash{2 * k}", F.transform(half, _pair_with(half, k)))
    full = F.greatest(n - (WINDOW - 1), F.lit(0))
    measured = measured.withColumn(p + "windows", F.slice(f"{p}hash{WINDOW}", 1, full)).withColumn(
        p + "repeats", _repeated_windows(windows)
    )
    numbers = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.col(p + "symbols").cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        _covered_words(repeats).alias("n_repeat_words"),
        F.col(p + "capitals").cast("long").alias("n_capitals"),
    )
    measured = measured.select(*[F.col(c) for c in documents.columns if c.lower() != into.lower()], computed_once(numbers).alias(p))
    bits = [f"if({_on(rule, p)}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values())]
    return measured.withColumn(into, F.col(p).withField("failed", F.expr(" | ".join(bits)))).drop(p)


def ablations(ledger: DataFrame, policy: str, column: str = "ledger") -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those that only it rejects.

    Rows are first counted per combination of bits, of which there are few, so the table is read once
    and almost nothing is shuffled. An empty ledger gives no rows.
    """
    mask = policy_mask(POLICIES[policy])
    seen = ledger.groupBy(F.col(f"{column}.failed").alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).cast("long").alias("bit")) for r in POLICIES[policy]])
    return (
        seen.select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.expr("if((failed & bit) != 0, n, 0L)")).alias("n_failed"),
            F.sum(F.expr(f"if((failed & {mask}L) = bit, n, 0L)")).alias("n_only_this"),
            F.sum("n").alias("n_documents"),
        )
        .withColumn("policy", F.lit(policy))
    )


def _on(rule: str, struct: str) -> str:
    """A rule's condition over the fields of a struct column."""
    names: Mapping[str, str] = {w: f"`{struct}`.{w}" for w in rule.replace(",", " ").split() if w.startswith(("n_", "word_"))}
    return " ".join(names.get(w, w) for w in rule.split())


def _pair_with(hashes: Column, apart: int) -> Callable[[Column, Column], Column]:
    """Combine each hash with the one ``apart`` places on."""
    return lambda h, i: F.xxhash64(h, F.get(hashes, i + apart))


def _repeated_windows(hashes: Column) -> Column:
    """Ascending positions of the windows found twice or more. Most texts have none and are not sorted."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twice(pairs: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(pairs, j)["h"] == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    found = F.flatten(F.transform(F.array(ordered), twice))  # one element: the pairs are sorted once, then reused
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(F.array().cast("array<int>"))


def _covered_words(starts: Column) -> Column:
    """Words inside at least one of the windows that begin at ``starts`` (ascending)."""
    fold = F.aggregate(
        starts,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(s.alias("last"), (a["n"] + F.least(F.lit(WINDOW), s - a["last"])).alias("n")),
    )
    return fold["n"]
