"""Quality rules per document and per host, in DataFrame functions only.

Documents fail on their own text.  Failures are then added up by host, each
host's failure rate is shrunk towards the corpus with a beta prior estimated
from all hosts, and the host's verdict is joined back to its documents, so a
host with three unlucky pages is not judged like one with three million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import row_key
from starmart.session import checkpoint_root, scratch_dir

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body``: Spark would otherwise
    recompute an expression for each element of a lambda that mentions it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a ``window``-word run that occurs twice or more.

    Runs are compared by a 64-bit hash, their words' hashes shifted by place and combined.  Most texts have none twice, which a set
    shows.  In the others, each run becomes one long: the upper hash bits and
    its place.  Sorted, equal runs lie side by side; the few candidates are then
    compared by their full hash, and their places add the words each newly covers.
    """
    place = (1 << 30) - 1  # a string holds at most 2^30 words
    upper = (1 << 63) - 1 - place

    def hashes(w: Column) -> Column:
        def run(h: Column, x: Column, i: Column) -> Column:
            for k in range(1, window):
                x = x.bitwiseXOR(F.shiftleft(F.get(h, i + k), k))
            return x

        one = F.transform(w, lambda x: F.xxhash64(x))
        return _let(one, lambda h: F.transform(F.slice(h, 1, F.size(h) - (window - 1)), lambda x, i: run(h, x, i)))

    def repeated_places(runs: Column) -> Column:
        packed = F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(upper)).bitwiseOR(i))
        near = lambda s: F.filter(
            s, lambda x, i: (x.bitwiseXOR(F.get(s, i + 1)) <= place) | (x.bitwiseXOR(F.get(s, i - 1)) <= place)
        )
        full = lambda c: F.sort_array(
            F.transform(
                c,
                lambda x: _let(
                    x.bitwiseAND(F.lit(place)).cast("int"), lambda at: F.struct(F.get(runs, at).alias("h"), at.alias("at"))
                ),
            )
        )
        same = lambda s, i, j: F.get(s, i)["h"] == F.get(s, j)["h"]
        twice = lambda s: F.transform(
            F.filter(s, lambda x, i: same(s, i, i - 1) | same(s, i, i + 1)), lambda x: x["at"]
        )
        return _let(_let(F.sort_array(packed), near), lambda c: _let(full(c), twice))

    def covered(runs: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last"))
        step = lambda acc, p: F.struct((acc["n"] + F.least(F.lit(window), p - acc["last"])).alias("n"), p.alias("last"))
        return F.aggregate(F.sort_array(repeated_places(runs)), start, step, lambda acc: acc["n"])

    none = F.lit(0).cast("long")
    of_runs = lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), none).otherwise(covered(runs))
    return F.when(F.size(words) <= window, none).otherwise(_let(hashes(words), of_runs))


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space; ``word_chars`` counts their code
    points, ``n_dup_lines`` the lines with a word that equal an earlier line.  A
    null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit("[^\\x20\\x09-\\x0D]")))
    return docs.withColumn("__words", words).select(
        *docs.columns,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("__words")).alias("n_repeat_words"),
    )


def base_failed(min_words: int = 50, max_repeat_percent: int = 50, counts: Column | None = None) -> Column:
    """True for a text too short, or made mostly of repeated three-word runs.

    The counts are columns, or fields of the struct ``counts``.
    """
    n_words, n_repeat = (F.col(c) if counts is None else counts[c] for c in ("n_words", "n_repeat_words"))
    return (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words)


def text_fails(text_col: str) -> Column:
    """``base_failed`` of a text as one expression, which a filter evaluates once."""
    words = F.array_remove(F.split(F.coalesce(text_col, F.lit("")), WHITE_SPACE), "")
    counts = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words"))
    return _let(_let(words, counts), lambda c: base_failed(counts=c))


def host_verdicts(checked: DataFrame, host_col: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_kept``.

    The beta prior has the mean and spread of the hosts' own failure rates
    (method of moments, hosts weighted by documents); with one host, or hosts
    that do not differ more than chance, it is as strong as the corpus allows
    and every host takes the corpus rate.  A null host is a host of its own.
    """
    hosts = checked.groupBy(host_col).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")
    )
    n, x, mean = F.col("documents"), F.col("failures"), F.col("mean")
    corpus = hosts.agg(
        F.sum(n).alias("all"), F.count(F.lit(1)).alias("hosts"), F.sum(n * n).alias("squares"),
        (F.sum(x) / F.sum(n)).alias("mean"), F.sum(x * x / n).alias("moment"),
    )
    # Expected between-host sum of squares: (all - squares/all) * variance + (hosts - 1) * binomial noise.
    noise = mean * (1 - mean)
    between = (F.col("moment") - F.col("all") * mean * mean - (F.col("hosts") - 1) * noise) / F.nullif(
        F.col("all") - F.col("squares") / F.col("all") - F.col("hosts") + 1, F.lit(0.0)
    )
    strength = F.when(between > 0, F.greatest(noise / between - 1, F.lit(1.0))).otherwise(F.col("all").cast("double"))
    prior = corpus.select("mean", F.coalesce(strength, F.lit(1.0)).alias("strength"))
    rate = (x + F.col("strength") * mean) / (n + F.col("strength"))
    # The prior is one row.
    return hosts.join(F.broadcast(prior)).select(
        host_col, "documents", "failures", rate.alias("failure_rate"), (rate <= max_rate).alias("host_kept")
    )


def check_documents(docs: DataFrame, host_col: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Each row's id, host and counts with ``base_failed``, ``failure_rate`` and ``kept``.

    A document is kept when it passes itself and its host's shrunk failure rate
    is at most ``max_host_rate``.  Repeated rows are judged one by one.
    """
    checkpoint_root(docs.sparkSession)
    slim = docs.select("doc_id", F.col(host_col).alias("host"), "text", row_key(host_col).alias("row"))
    checked = text_counts(slim).drop("text").withColumn("base_failed", base_failed()).checkpoint()
    hosts = host_verdicts(checked, "host", max_host_rate).select(F.col("host").alias("of"), "failure_rate", "host_kept")
    return checked.join(hosts, checked.host.eqNullSafe(hosts.of)).select(
        *checked.columns, "failure_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept")
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Null and empty texts fail.  Documents that share an id, or have none, are
    judged one by one; repeated rows go or stay together.  Texts are judged
    twice, once for their host and once for themselves, and the list of rejected
    hosts, mostly short, comes to them: no text is shuffled or stored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    judged = docs.select("source", text_fails("text").alias("base_failed")).checkpoint()
    hosts = host_verdicts(judged).where(~F.col("host_kept")).select(F.col("source").alias("__rejected"))
    # Stored, its size is known: a short list is broadcast and a long one is not.
    path = scratch_dir(spark, "rejected-hosts")
    hosts.write.parquet(path)
    rejected = spark.read.schema(hosts.schema).parquet(path)
    passed = docs.where(~text_fails("text"))
    return passed.join(rejected, passed.source.eqNullSafe(F.col("__rejected")), "left_anti").select(docs.columns)


def document_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    return check_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failure_rate",
    )
