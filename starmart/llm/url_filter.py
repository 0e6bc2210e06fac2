"""Allow or block URLs: written rules first, a small learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, trained in seconds on a small table of labelled URLs.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 1 << 15

#: Example labels, made up on reserved domains: names of hosts that advertise
#: gambling, pills, adult content, tracking, spam, loans and fakes, and ordinary ones.
BLOCKED_NAMES = (
    "online-casino casino-bonus casino-royal poker-bonus slots-jackpot betting-odds free-betting best-bets lucky-spins "
    "win-prizes win-cash buy-pills pills-online cheap-meds cheap-viagra cialis-shop pharmacy-discount diet-pills "
    "adult-video adult-chat xxx-tube porn-hd sex-chat hot-girls escort-service nude-cams "
    "ads-server banner-ads ads-click click-tracker user-tracking track-pixel spam-links spam-mail link-farm farm-clicks "
    "payday-loan fast-cash crypto-doubler get-rich-quick replica-watches fake-ids free-iphone "
    "cracked-software warez-download keygen-free torrent-movies"
).split()
ALLOWED_NAMES = (
    "news daily-times library city-museum history science-weekly university school-district garden recipes "
    "travel-notes weather health-institute hospital open-data docs developer forum photography music-review "
    "football chess mathematics physics books poetry theatre parliament court railway bicycle hiking "
    "the-herald northern-star inner-city theatre-guide weather-station stationery hearing nation thirteen other-voices "
    "breathing southern-shore lighthouse anthology mathematician lettering teaching gathering handmade"
).split()


def labelled_urls() -> pd.DataFrame:
    """The example table: url and blocked (0 or 1), each name on several hosts and paths."""
    rows = []
    for blocked, names in ((1, BLOCKED_NAMES), (0, ALLOWED_NAMES)):
        for i, name in enumerate(names):
            for k, host in enumerate(("{}.example.com", "www.{}.example.net", "m.{}.example.org", "blog.{}.example.com")):
                path = ("/en/{}", "/de/{}.html", "/fr/{}/", "/{}")[(i + k) % 4].format(37 * i + 1001 * k)
                rows.append((f"https://{host.format(name)}{path}", blocked))
    return pd.DataFrame(rows, columns=["url", "blocked"])


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased, and then up to ``?``, ``#`` or the end.  Both are empty without ``://``."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(parts(1), capitals, capitals.lower()), parts(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, else null: the host is the rule's
    or one of its subdomains, and the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ngram_slots(host: str, path: str) -> list[int]:
    """Slots of the 3- to 5-character runs of the host and of the path."""
    texts = (f"h^{host}$", f"p^{path}$")
    return sorted({crc32((t[0] + t[i : i + n]).encode()) % SLOTS for t in texts for n in (3, 4, 5) for i in range(1, len(t) - n + 1)})


def fit_url_model(hosts: list[str], paths: list[str], blocked: np.ndarray, passes: int = 40, decay: float = 1e-3) -> np.ndarray:
    """Weights by slot and a bias at the end, by gradient steps scaled per slot."""
    rows = [np.array([*ngram_slots(h, p), SLOTS]) for h, p in zip(hosts, paths, strict=True)]
    weights, seen = np.zeros(SLOTS + 1), np.full(SLOTS + 1, 1e-6)
    rng = np.random.default_rng(5)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            size = np.sqrt(len(at))
            error = 1 / (1 + np.exp(-weights[at].sum() / size)) - blocked[i]
            change = error / size + decay * weights[at]
            seen[at] += change * change
            weights[at] -= 0.3 * change / np.sqrt(seen[at])
    return weights


def judge_urls(
    pages: DataFrame, rules: dict[str, str], labelled: pd.DataFrame | None = None, url_col: str = "url", cut: float = 0.5
) -> DataFrame:
    """Add host, path, rule, block_score and verdict (``allow`` or ``block``) to every row.

    ``rules`` maps ``host/path`` to a verdict.  ``labelled`` has columns url and
    blocked and is trained on whole; by default the example table.  A null URL or one
    without ``://`` has an empty host and path, which no rule fits, and is allowed.
    """
    labelled = labelled_urls() if labelled is None else labelled
    parts = labelled["url"].str.extract(r"^.*?://([^/?#]*)([^?#]*)").fillna("")
    weights = fit_url_model(parts[0].str.lower().tolist(), parts[1].tolist(), labelled["blocked"].to_numpy())

    @F.pandas_udf("double")
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        def one(h: str, p: str) -> float:
            at = [*ngram_slots(h, p), SLOTS]
            return float(1 / (1 + np.exp(-weights[at].sum() / np.sqrt(len(at)))))

        return pd.Series([one(h, p) if h or p else 0.0 for h, p in zip(host, path, strict=True)], dtype="float64")

    host, path = split_url(F.col(url_col))
    kept = [c for c in pages.columns if c not in {"host", "path", "rule", "block_score", "verdict"}]
    judged = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("block_score", score("host", "path"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_model = F.when(F.col("block_score") >= cut, F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("verdict", F.coalesce(by_rule, by_model))


#: Verdicts by host and path prefix for the page report.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every row of ``pages``."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")
