"""Quality rules for documents, and verdicts on the hosts that they come from.

A host that mostly serves junk is blocked, with those of its documents that slip through the
rules. Its failure rate is first shrunk towards that of the corpus, by a beta prior fitted to all
hosts, so that a few bad pages do not condemn a small host. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.arrays import index_range, let
from basketlens.llm.corpus import WORD_PATTERN, text_or_empty, split_words
from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
# The prior weighs as much as so many documents, at least and at most.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Limits for a document, mostly those of Rae and others (2021), and for a host.

    A share of a handful of lines says little, so ``free_duplicate_lines`` are always allowed. A
    host is blocked if its shrunk failure rate passes ``max_host_rate`` and lies
    ``host_deviations`` standard deviations above the corpus's.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    free_duplicate_lines: int = 2
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_capital_share: float = 0.5
    max_host_rate: float = 0.5
    host_deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Each rule's name, and whether a row of :func:`measure` breaks it."""
        n_words = F.col("n_words")
        chars = F.col("word_chars")
        shortest, longest = self.mean_word_length
        by_share = self.max_duplicate_line_share * F.col("n_lines")
        allowed_copies = F.greatest(by_share, F.lit(self.free_duplicate_lines))
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines") > allowed_copies,
            "word_length": ~chars.between(shortest * n_words, longest * n_words),
            "capitals": F.col("n_capitals") > self.max_capital_share * chars,
        }


def extract_host(url: Column) -> Column:
    """A URL's host in lower case and without ``www.``; null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.|\.$", ""
    )


def assess_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each row's :func:`measure`, ``failed_rules``, ``host_rate``, ``host_blocked`` and ``kept``.

    A row is kept if it breaks no rule and its host is not blocked. Texts are measured whole and
    never shuffled. A null or empty text has no words and is short. Rows without a host have no
    rate and are judged alone. Every row gives one row and counts for its host, also where ids are
    null or rows repeat. An empty table gives no rows, and other columns are ignored.
    """
    names = (F.when(broken, name) for name, broken in rules.failures().items())
    measured = materialize(measure(docs, host))
    judged = measured.withColumn("failed_rules", F.array_compact(F.array(*names)))
    verdicts = assess_hosts(judged, rules).select("host", "host_rate", "host_blocked")
    joined = lookup_join(judged, verdicts, ["host"], "left").fillna(
        {"host_blocked": False}
    )
    kept = (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    return joined.select(
        *judged.columns, "host_rate", "host_blocked", kept.alias("kept")
    )


def measure(docs: DataFrame, host: Column) -> DataFrame:
    """Each row's ``doc_id`` and ``host`` with the counts that the rules read.

    Lines count only if they have a word, and as duplicates if they equal an earlier line.
    """
    text = text_or_empty()
    parts = docs.select(
        "doc_id",
        host.alias("host"),
        "text",
        split_words(text).alias("words"),
        F.filter(F.split(text, r"\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return parts.select(
        "doc_id", "host", *(n.cast("long").alias(k) for k, n in counts.items())
    )


def assess_hosts(judged: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """From rows with ``host`` and ``failed_rules``, each host's counts, shrunk rate and verdict."""
    by_host = judged.filter("host IS NOT NULL").groupBy("host")
    failed = F.count_if(F.size("failed_rules") > 0)
    hosts = materialize(
        by_host.agg(F.count("*").alias("documents"), failed.alias("failures"))
    )
    mean, strength = fit_beta_prior(hosts)
    evidence = F.col("documents") + strength
    rate = (F.col("failures") + mean * strength) / evidence
    deviation = F.sqrt(rate * (1 - rate) / (evidence + 1))
    blocked = (rate > rules.max_host_rate) & (
        rate - rules.host_deviations * deviation > mean
    )
    return hosts.withColumns({"host_rate": rate, "host_blocked": blocked})


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and strength of the hosts' failure rates, by the moments of Kleinman (1973).

    The less the rates vary beyond chance, the stronger the prior.
    """
    n = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    count, documents, failed, squares, spread = hosts.agg(
        F.count("*"),
        F.sum(n),
        F.sum(failures),
        F.sum(n * n),
        F.sum(failures * failures / n),
    ).first()
    weakest, strongest = PRIOR_STRENGTH_BOUNDS
    if not count:
        return 0.0, strongest
    mean = failed / documents
    variance = mean * (1 - mean)
    beyond_chance = spread - failed * mean - variance * (count - 1)
    most = variance * (documents - squares / documents - (count - 1))
    if beyond_chance <= 0 or most <= 0:
        return mean, strongest
    return mean, min(max(most / beyond_chance - 1, weakest), strongest)


def _count_repeated_words(text_words: Column) -> Column:
    """How many words lie in a window that occurs more than once; sorting brings those together."""
    count = F.size(text_words) - (REPEAT_WINDOW - 1)
    windows = F.transform(
        index_range(F.lit(0), count),
        lambda i: F.struct(
            F.concat_ws(" ", *(text_words[i + k] for k in range(REPEAT_WINDOW))).alias(
                "words"
            ),
            i.alias("start"),
        ),
    )

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda window, i: (window["words"] == F.get(ordered, i - 1)["words"])
            | (window["words"] == F.get(ordered, i + 1)["words"]),
        )

    starts = let(F.sort_array(windows), repeated)["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))
