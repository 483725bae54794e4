"""Quality rules per document, judged together with the record of the document's host.

Each text is measured by plain rules.  Each rule's failures are summed by host, and
the host's failure rate is shrunk towards a beta prior that is fitted to all hosts,
so a host with a few documents is not judged by chance.  A document stays if it is
neither short nor repetitive itself and its host's shrunk rates are all low enough.

Everything is a built-in SQL function.  Null and empty texts have no words and
fail.  Documents without a host share one host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
#: What a text fails by.  The first two count against the text itself, all of them against its host.
RULES = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repeated_words": f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "symbols": "2 * n_symbols > n_words",
    "spaced_letters": "word_chars < 2 * n_words",
}


def repeated_windows(words: str) -> Column:
    """Sorted keys of all three-word windows: the upper bits hash the words, the lower bits hold the position."""
    return F.expr(f"""
        sort_array(transform(sequence(0, greatest(size({words}) - 3, 0)),
            i -> (xxhash64(get({words}, i), get({words}, i + 1), get({words}, i + 2)) & ~(span - 1)) | i))""")


def with_text_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed to each row.

    n_repeat_words counts the words that lie in a three-word window which the text has more than once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    columns = docs.columns
    out = (docs.withColumn("_text", text)
           .withColumn("_words", F.array_remove(F.split("_text", SPACES), ""))
           .withColumn("_lines", lines)
           # A power of two above every position in this text.
           .withColumn("span", F.expr("shiftleft(1L, length(bin(size(_words))))"))
           .withColumn("_windows", F.when(F.size("_words") >= 3, repeated_windows("_words"))
                       .otherwise(F.array().cast("array<bigint>"))))
    # Windows with equal words are neighbours in the sorted keys; the words themselves decide.
    out = out.withColumn("_again", F.expr("""
        filter(transform(_windows, (x, k) -> if(
            k > 0 and (x & ~(span - 1)) = (get(_windows, k - 1) & ~(span - 1)), k, -1)), k -> k > 0)"""))
    same = " and ".join(f"get(_words, int(get(_windows, k) & (span - 1)) + {d}) = "
                        f"get(_words, int(get(_windows, k - 1) & (span - 1)) + {d})" for d in range(3))
    out = out.withColumn("_covered", F.expr(f"""
        array_distinct(flatten(transform(filter(_again, k -> {same}), k -> array(
            get(_windows, k) & (span - 1), (get(_windows, k) & (span - 1)) + 1, (get(_windows, k) & (span - 1)) + 2,
            get(_windows, k - 1) & (span - 1), (get(_windows, k - 1) & (span - 1)) + 1,
            (get(_windows, k - 1) & (span - 1)) + 2))))"""))
    measured = out.select(
        *columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_covered").cast("long").alias("n_repeat_words"))
    return measured.withColumn("base_failed", F.expr(f"{RULES['few_words']} or {RULES['repeated_words']}"))


def beta_priors(hosts: DataFrame) -> dict[str, tuple[float, float]]:
    """For each rule the beta distribution with the mean and variance of the hosts' failure rates.

    Chance alone makes small hosts' rates vary, so that part of the variance is taken off first.  Hosts
    that then don't differ give a firm prior, and a rule that no text or every text fails a flat one.
    """
    figures = [F.struct((F.sum(rule) / F.sum("n_docs")).alias("mean"), F.var_pop(F.col(rule) / F.col("n_docs")).alias("var"))
               .alias(rule) for rule in RULES]
    found = hosts.agg(F.avg(F.lit(1.0) / F.col("n_docs")).alias("chance"), *figures).first()
    priors = {}
    for rule in RULES:
        mean, var = found[rule]
        if mean is None or not 0 < mean < 1:
            priors[rule] = 1.0, 1.0
            continue
        spread = mean * (1 - mean)
        between = min(max(var - spread * found["chance"], spread / 1000), spread / 2)
        strength = spread / between - 1
        priors[rule] = mean * strength, (1 - mean) * strength
    return priors


def host_verdicts(measured: DataFrame, host_col: str, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: n_docs, its worst rule and that rule's shrunk failure rate, and host_kept."""
    hosts = measured.groupBy(host_col).agg(F.count(F.lit(1)).alias("n_docs"),
                                           *[F.count_if(F.expr(test)).alias(rule) for rule, test in RULES.items()])
    rates = [F.struct(((F.col(rule) + a) / (F.col("n_docs") + a + b)).alias("rate"), F.lit(rule).alias("rule"))
             for rule, (a, b) in beta_priors(hosts).items()]
    worst = F.greatest(*rates)
    return hosts.select(host_col, "n_docs", worst["rule"].alias("host_rule"), worst["rate"].alias("host_rate"),
                        (worst["rate"] <= max_rate).alias("host_kept"))


def judge(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Every document's measures, its host's worst rule and shrunk failure rate, and the joint verdict ``kept``."""
    docs = docs.select(F.col(id_col), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    # The measures are few numbers a document, but dear to find; they are stored for the sums and the join.
    rules = with_text_rules(docs).drop("text").checkpoint()
    hosts = host_verdicts(rules, "host").withColumnRenamed("host", "of_host")
    return (rules.join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left")
            .select(id_col, "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "host_rule", "host_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept")))
