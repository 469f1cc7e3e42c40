"""Text quality by weak supervision: rules vote, and their accuracies are learnt.

Hard rules reject fragments and texts that mostly repeat themselves. All other
texts are judged by several rules that each vote "good" or "bad" or abstain.
How often a rule is right is estimated by expectation-maximisation from how the
rules agree over the whole corpus; no labels are needed. A text stays if it is
probably good given all its votes.

Everything that touches texts is a Spark column expression. The driver sees
only how many texts gave each combination of votes: at most 3 to the power of
the number of rules, whatever the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomwise.llm.batches import read_documents
from bomwise.session import scratch_dir

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Frequent short words of English, French, German and Spanish.
COMMON_WORDS = ("the", "of", "and", "to", "in", "that", "is", "for", "de", "la", "le", "les", "et", "un", "que", "en",
                "der", "die", "und", "das", "zu", "ist", "el", "los", "una", "por")
# Pseudo-counts: before any data, a rule that votes is right four times in five.
PRIOR_RIGHT, PRIOR_WRONG, PRIOR_ABSTAIN = 8.0, 2.0, 5.0
PRIOR_GOOD = 0.8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeat_words(words: Column) -> Column:
    """Words covered by 8-word windows that the text holds twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda k, x: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
            starts = F.array_sort(F.transform(F.filter(rows, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["i"]))
            reach = lambda at: _total(F.transform(at, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - s, F.lit(WINDOW)))))
            return _let(starts, reach)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(placed, repeated))

    # Hashes of 2, 4 and 8 words, each made of two of half the length.
    joined = lambda hashes, step: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))
    windows = _let(F.transform(words, lambda word: F.xxhash64(word)), lambda one: _let(joined(one, 1), lambda two: _let(
        joined(two, 2), lambda four: F.slice(joined(four, 4), 1, F.size(words) - (WINDOW - 1)))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(windows, covered))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def quality_features(text: Column) -> Column:
    """One struct with the counts that the rules read; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    long = lambda value, name: value.cast("long").alias(name)
    word_facts = _let(_words(text), lambda words: F.struct(
        long(F.size(words), "n_words"), long(F.length(F.array_join(words, "")), "word_chars"), long(_repeat_words(words), "n_repeat_words"),
        long(F.size(F.array_intersect(words, F.array(*map(F.lit, COMMON_WORDS)))), "n_common")))
    line_facts = _let(_lines(text), lambda lines: F.struct(
        long(F.size(lines), "n_lines"), long(F.size(lines) - F.size(F.array_distinct(lines)), "n_dup_lines")))
    # Finding no symbol is much cheaper than taking symbols out, and most texts have none.
    symbols = F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0)
    return F.struct(word_facts.alias("w"), line_facts.alias("l"), long(symbols, "n_symbols"))


def _votes(c: dict[str, Column]) -> dict[str, Column]:
    """1 (good), -1 (bad) or 0 (abstain) of each rule."""
    vote = lambda bad, good: F.when(bad, -1).when(good, 1).otherwise(0)
    words, lines = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["n_lines"], F.lit(1))
    mean = c["word_chars"] / words
    return {
        "length": vote(c["n_words"] < 30, c["n_words"] >= 50),
        "word_length": vote((mean < 3) | (mean > 12), (mean >= 4) & (mean <= 9)),
        "symbols": vote(c["n_symbols"] > 0.1 * words, c["n_symbols"] <= 0.02 * words),
        "marked": vote(c["n_symbols"] > 0.25 * words, F.lit(False)),
        "lines": vote(c["n_dup_lines"] > 0.3 * lines, c["n_dup_lines"] <= 0.05 * lines),
        "repeats": vote(c["n_repeat_words"] > 0.2 * words, c["n_repeat_words"] <= 0.05 * words),
        "common_words": vote((c["n_common"] < 1) & (c["n_words"] >= 50), c["n_common"] >= 2),
    }


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over counted vote combinations.

    Gives the log-odds of a good text before any vote, and for each rule the
    log-odds that each of its votes adds. Pseudo-counts keep a rule that the
    corpus says little about near its starting accuracy. Without patterns, the
    starting values come back.
    """
    start = {True: {1: PRIOR_RIGHT, -1: PRIOR_WRONG, 0: PRIOR_ABSTAIN}, False: {1: PRIOR_WRONG, -1: PRIOR_RIGHT, 0: PRIOR_ABSTAIN}}
    seen = {good: [dict(start[good]) for _ in range(n_rules)] for good in (True, False)}
    total = {True: 10 * PRIOR_GOOD, False: 10 * (1 - PRIOR_GOOD)}
    for _ in range(rounds):
        prior = math.log(total[True] / total[False])
        share = {good: [{v: n / sum(rule.values()) for v, n in rule.items()} for rule in seen[good]] for good in seen}
        weights = [{v: math.log(share[True][r][v] / share[False][r][v]) for v in (1, -1, 0)} for r in range(n_rules)]
        seen = {good: [dict(start[good]) for _ in range(n_rules)] for good in (True, False)}
        total = {True: 10 * PRIOR_GOOD, False: 10 * (1 - PRIOR_GOOD)}
        for votes, n in patterns:
            odds = prior + sum(weights[r][v] for r, v in enumerate(votes))
            good = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            for is_good, part in ((True, good * n), (False, (1 - good) * n)):
                total[is_good] += part
                for r, v in enumerate(votes):
                    seen[is_good][r][v] += part
    return prior, weights


def score_quality(docs: DataFrame, text_col: str = "text", out_col: str = "quality", keep: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` with a struct of counts, ``base_failed``, ``p_good`` and ``kept``.

    Counts are written once to the session's shared folder with the columns
    ``keep`` (all by default); learning and judging read them from there.
    A null or empty text has no words and fails; repeated rows count as often as
    they occur; an empty table stays empty. ``out_col`` must be a new name.
    """
    if out_col in docs.columns:
        raise ValueError(f"{out_col} is a column already")
    counted = scratch_dir(docs.sparkSession, "quality-counts")
    kept = docs.columns if keep is None else keep
    docs.select(*(F.col(f"`{name}`") for name in kept), quality_features(F.col(text_col)).alias(out_col)).write.parquet(counted)
    found = docs.sparkSession.read.parquet(counted)
    q = F.col(out_col)
    counts = {name: q["w"][name] for name in ("n_words", "word_chars", "n_repeat_words", "n_common")}
    counts |= {name: q["l"][name] for name in ("n_lines", "n_dup_lines")} | {"n_symbols": q["n_symbols"]}
    votes = _votes(counts)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    patterns = found.select(*(vote.alias(name) for name, vote in votes.items())).groupBy(*votes).count().collect()
    prior, weights = learn_accuracies([(tuple(row[name] for name in votes), row["count"]) for row in patterns], len(votes))
    odds = F.lit(prior)
    for vote, weight in zip(votes.values(), weights, strict=True):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    return found.withColumn(out_col, F.struct(*(value.alias(name) for name, value in counts.items()), failed.alias("base_failed"),
                                              (1 / (1 + F.exp(-odds))).alias("p_good"), (~failed & (odds >= 0)).alias("kept")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    scored = score_quality(read_documents(spark, sf_dir), keep=["doc_id"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")
    return scored.select("doc_id", *(F.col("quality")[name].alias(name) for name in names))
