"""Text analytics over tags, reviews and listing descriptions.

Terms are maximal runs of Unicode letters and digits, lower-cased; words are
maximal runs of non-white-space characters.  Counting is done with staged
aggregations (per document, then per term), each aggregated partially before
its shuffle, so frequent terms never gather their rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import city_from_address, normalize_tag, terms, word_count
from starmart.plans import staging
from starmart.sources import keyed_docs
from starmart.plans.listings import current_listings, listed_rating_per_name
from starmart.session import checkpoint_root
from starmart.sources.raw import read_keyed_docs, read_listing_lines


def normalized_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged tags trimmed and lower-cased, empty and null tags dropped."""
    tags = staging.staged_tags(spark, source_dir).select("museum", normalize_tag("tag").alias("tag"))
    return tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))


def tag_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uses of each normalised tag and the number of names using it."""
    per_name = normalized_tags(spark, source_dir).groupBy("tag", "museum").agg(F.count(F.lit(1)).alias("__n"))
    return per_name.groupBy("tag").agg(F.sum("__n").alias("occurrences"), F.count(F.lit(1)).alias("museums"))


def tag_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per name with a non-empty basket: its distinct normalised tags, sorted."""
    return normalized_tags(spark, source_dir).groupBy("museum").agg(F.array_sort(F.collect_set("tag")).alias("items"))


def tag_pair_support(spark: SparkSession, source_dir: str, min_museums: int = 2) -> DataFrame:
    """Unordered tag pairs found together in at least ``min_museums`` baskets.

    Tags used by fewer than ``min_museums`` names cannot be part of such a
    pair, so they are dropped before pairs are formed (Apriori pruning).
    A basket holds one museum's tag cloud, so its pairs are bounded by the
    cloud's size, not by the data size.
    """
    tags = normalized_tags(spark, source_dir).distinct()
    frequent = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_museums)
    kept = tags.join(frequent.select("tag"), "tag")
    baskets = kept.groupBy("museum").agg(F.array_sort(F.collect_list("tag")).alias("items"))
    n = F.size("items")
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                    lambda i: F.transform(
                        F.sequence(i + 1, F.greatest(n, i + 1)),
                        lambda j: F.when(j <= n, F.struct(F.element_at("items", i).alias("tag_a"), F.element_at("items", j).alias("tag_b"))),
                    ),
                )
            )
        ).alias("p")
    ).where(F.col("p").isNotNull())
    counted = pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("museums"))
    return counted.where(F.col("museums") >= min_museums)


def tag_trend_between_scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each tag's use changes between tag-document deliveries.

    A delivery is the date folder after ``tag/`` in src_file.  Within one
    delivery each name keeps its last entry by (src_file, position); its
    basket is its distinct normalised tags.  Per delivery and tag: the names
    whose basket holds the tag, their share of the delivery's names, the
    share in the previous delivery (0 when the tag was absent there, null for
    the first delivery) and the change.  Deliveries are few (one per landing
    date), so numbering them is a small window over distinct dates."""
    entries = keyed_docs.entries(read_keyed_docs(spark, source_dir, "tag"))
    with_delivery = entries.withColumn("delivery", F.regexp_extract("src_file", r"^tag/([^/]+)/", 1))
    latest = with_delivery.groupBy("delivery", "name").agg(
        F.max_by("items", F.struct("src_file", "pos")).alias("items")
    )
    tags = latest.select("delivery", "name", F.explode("items").alias("tag")).select(
        "delivery", "name", normalize_tag("tag").alias("tag")
    ).where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct()
    names = latest.groupBy("delivery").agg(F.count(F.lit(1)).alias("__names"))
    order = names.select("delivery", F.dense_rank().over(Window.orderBy("delivery")).alias("__seq"))
    per_tag = tags.groupBy("delivery", "tag").agg(F.count(F.lit(1)).alias("museums"))
    shares = per_tag.join(names, "delivery").join(order, "delivery").withColumn(
        "share", F.col("museums") / F.col("__names")
    )
    prev = shares.select("tag", (F.col("__seq") + 1).alias("__seq"), F.col("share").alias("__prev"))
    has_prev = F.col("__seq") > 1
    out = shares.join(prev, ["tag", "__seq"], "left").withColumn(
        "previous_share", F.when(has_prev, F.coalesce("__prev", F.lit(0.0)))
    )
    return out.select(
        "delivery", "tag", "museums", "share", "previous_share", (F.col("share") - F.col("previous_share")).alias("change")
    )


def _fp_growth(spark: SparkSession, source_dir: str, min_support: float, min_confidence: float):
    from pyspark.ml.fpm import FPGrowth

    # FP-growth passes over the baskets more than once; parse the documents once.
    checkpoint_root(spark)
    baskets = tag_baskets(spark, source_dir).checkpoint(eager=True)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    total = baskets.count()
    return model, total


def frequent_tag_sets(spark: SparkSession, source_dir: str, min_support: float = 0.01) -> DataFrame:
    """Every tag set contained in at least ``min_support`` of the baskets
    (parallel FP-growth from Spark MLlib)."""
    model, total = _fp_growth(spark, source_dir, min_support, 0.5)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.col("freq").alias("support_count"),
        (F.col("freq") / F.lit(float(total))).alias("support") if total else F.lit(None).cast("double").alias("support"),
    )


def tag_association_rules(
    spark: SparkSession, source_dir: str, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Rules X -> y between tags with support, confidence and lift."""
    model, _ = _fp_growth(spark, source_dir, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support",
        "confidence",
        "lift",
    )


def review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """(museum, position, term) for every term occurrence of every review."""
    reviews = staging.staged_reviews(spark, source_dir).where(F.col("review").isNotNull())
    return reviews.select("museum", "position", F.explode(terms("review")).alias("term"))


def terms_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """(museum, reviews): the terms of each review of a name, one list per non-null review.

    A name's reviews lie in one row, so what repeats in them is found inside the
    row: no task holds the terms of all its names at once.
    """
    latest = staging.latest_doc_entries(spark, source_dir, "review")
    texts = F.filter("items", lambda text: text.isNotNull())
    return latest.select(F.col("name").alias("museum"), F.transform(texts, terms).alias("reviews"))


def distinct_terms_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """(museum, terms): the distinct terms of each name whose reviews hold any."""
    used = terms_per_name(spark, source_dir).select("museum", F.array_distinct(F.flatten("reviews")).alias("terms"))
    return used.where(F.size("terms") > 0)


def review_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences, reviews and names per review term."""
    once = lambda found, *counts: F.transform(
        found, lambda t: F.struct(t.alias("term"), *[F.lit(c).alias(f"__{i}") for i, c in enumerate(counts)])
    )
    uses = F.concat(
        once(F.flatten("reviews"), 1, 0, 0),
        once(F.flatten(F.transform("reviews", F.array_distinct)), 0, 1, 0),
        once(F.array_distinct(F.flatten("reviews")), 0, 0, 1),
    )
    return terms_per_name(spark, source_dir).select(F.inline(uses)).groupBy("term").agg(
        F.sum("__0").alias("occurrences"), F.sum("__1").alias("reviews"), F.sum("__2").alias("museums")
    )


def approx_top_review_terms(spark: SparkSession, source_dir: str, k: int = 100, eps: float = 0.001) -> DataFrame:
    """The ``k`` most frequent review terms with their counts.

    Counts are exact (a partial-then-final aggregation), which meets any
    error bound ``eps``; the top-k is a per-partition bounded heap merge.
    """
    counts = review_terms(spark, source_dir).groupBy("term").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.orderBy(F.col("estimated_count").desc(), F.col("term")).limit(k)


def keyword_rating_effect(spark: SparkSession, source_dir: str, min_museums: int = 20) -> DataFrame:
    """Mean listed rating of names whose reviews use a term against the rest."""
    rated = listed_rating_per_name(spark, source_dir)
    used = distinct_terms_per_name(spark, source_dir)
    reviewed = staging.staged_reviews(spark, source_dir).where(F.col("review").isNotNull()).select("museum")
    population = rated.join(reviewed, rated["museum_name"] == reviewed["museum"], "left_semi")
    totals = population.agg(F.count(F.lit(1)).alias("__n"), F.sum("listed_rating").alias("__s"))
    with_rating = used.join(population, used["museum"] == population["museum_name"])
    per_term = with_rating.select("listed_rating", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("museums_with"), F.sum("listed_rating").alias("__sum_with")
    ).where(F.col("museums_with") >= min_museums)
    n = totals.select("__n").scalar()
    s = totals.select("__s").scalar()
    others = n - F.col("museums_with")
    return per_term.select(
        "term",
        "museums_with",
        (F.col("__sum_with") / F.col("museums_with")).alias("mean_with"),
        F.when(others > 0, (s - F.col("__sum_with")) / others).alias("mean_without"),
    ).withColumn("effect", F.col("mean_with") - F.col("mean_without"))


def review_keyword_by_city(spark: SparkSession, source_dir: str, min_museums: int = 5, k: int = 10) -> DataFrame:
    """Review terms that set a city apart.

    A name's cities are the non-null cities of its current listings (a name
    listed in several cities counts in each).  Among the names whose reviews
    hold at least one term and that have a city: per (city, term), museums_with is the names
    of the city whose reviews use the term, city_share their share of the
    city's reviewed names, overall_share the share of all reviewed names
    using the term, and lift the ratio of the two.  Per city the k terms with
    the highest lift among those used by at least ``min_museums`` names are
    kept (ties by term).  A city's candidates are bounded by the vocabulary,
    so the per-city window stays small even for a city with a third of the
    museums."""
    cities = current_listings(read_listing_lines(spark, source_dir)).select(
        F.col("museum_name").alias("museum"), city_from_address("address").alias("city")
    ).where(F.col("city").isNotNull()).distinct()
    used = distinct_terms_per_name(spark, source_dir)
    reviewed = cities.join(used.select("museum"), "museum")
    per_city_names = reviewed.groupBy("city").agg(F.count(F.lit(1)).alias("__city_names"))
    total_names = reviewed.select("museum").distinct().select(F.count(F.lit(1))).scalar()
    of_listed = used.join(reviewed.select("museum").distinct(), "museum")
    overall = of_listed.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("__term_names")
    )
    of_city = used.join(reviewed, "museum").select("city", F.explode("terms").alias("term"))
    per_city = of_city.groupBy("city", "term").agg(F.count(F.lit(1)).alias("museums_with"))
    scored = (
        per_city.where(F.col("museums_with") >= min_museums)
        .join(per_city_names, "city")
        .join(overall, "term")
        .select(
            "city",
            "term",
            "museums_with",
            (F.col("museums_with") / F.col("__city_names")).alias("city_share"),
            (F.col("__term_names") / total_names).alias("overall_share"),
        )
        .withColumn("lift", F.col("city_share") / F.col("overall_share"))
    )
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.col("lift").desc(), F.col("term")))
    return scored.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)


def review_length_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per name and their lengths in words."""
    reviews = staging.staged_reviews(spark, source_dir).where(F.col("review").isNotNull())
    words = reviews.select("museum", word_count("review").cast("bigint").alias("__w"))
    return words.groupBy("museum").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("__w").alias("total_words"),
        F.max("__w").alias("longest_words"),
        (F.sum("__w") / F.count(F.lit(1))).alias("mean_words"),
    )


def description_top_terms(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest tf-idf terms of each current listing description."""
    current = current_listings(read_listing_lines(spark, source_dir), with_description=True)
    docs = current.where(F.col("description").isNotNull()).select("museum_name", "address", "description")
    # In a sorted list equal terms lie together, so each is counted inside its own row.
    found = docs.select("museum_name", "address", F.array_sort(terms("description")).alias("found"))
    fresh = F.transform("found", lambda t, i: F.when((i == 0) | (F.get("found", i - 1) != t), i))
    starts = found.select("*", F.filter(fresh, lambda i: i.isNotNull()).alias("starts"))
    runs = F.transform(
        "starts",
        lambda i, n: F.struct(
            F.get("found", i).alias("term"), (F.coalesce(F.get("starts", n + 1), F.size("found")) - i).cast("long").alias("tf")
        ),
    )
    tf = starts.select("museum_name", "address", F.inline(runs))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    scored = tf.join(df, "term").withColumn("tfidf", F.col("tf") * F.log(n_docs / F.col("df")))
    ranked = scored.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("museum_name", "address").orderBy(F.col("tfidf").desc(), F.col("term"))),
    )
    return ranked.where(F.col("rank") <= k).select(
        "museum_name", "address", F.col("rank").cast("int").alias("rank"), "term", "tfidf"
    )


# ---------------------------------------------------------------- results stated in SQL
# Plain SQL (DuckDB dialect) stating what the exact text reports return, over
# the raw tables registered as views under their names.


def _text_sql():
    from starmart.plans.listings import CURRENT_LISTINGS_SQL
    from starmart.plans.staging import STAGED_REVIEWS_SQL, STAGED_TAGS_SQL

    tags = rf"""
    WITH t AS (
      SELECT museum, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag FROM ({STAGED_TAGS_SQL}) WHERE tag IS NOT NULL)
    """
    terms = rf"""
    WITH rev AS (SELECT * FROM ({STAGED_REVIEWS_SQL}) WHERE review IS NOT NULL),
    raw_terms AS (SELECT museum, position, unnest(regexp_extract_all(review, '[\p{{L}}\p{{N}}]+')) AS term FROM rev),
    terms AS (SELECT museum, position, lower(term) AS term FROM raw_terms)
    """
    frequency = tags + "SELECT tag, count(*) AS occurrences, count(DISTINCT museum) AS museums FROM t WHERE tag <> '' GROUP BY tag"
    pairs = tags + """
    , b AS (SELECT DISTINCT museum, tag FROM t WHERE tag <> '')
    SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS museums
    FROM b x JOIN b y ON x.museum = y.museum AND x.tag < y.tag GROUP BY x.tag, y.tag HAVING count(*) >= 2
    """
    term_counts = terms + """
    SELECT term, count(*) AS occurrences, count(DISTINCT (museum, position)) AS reviews, count(DISTINCT museum) AS museums
    FROM terms GROUP BY term
    """
    # Unicode white space, spelled out: the regular expressions of this SQL
    # dialect treat only ASCII as \s.
    space = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
    lengths = f"""
    WITH rev AS (SELECT museum, len(regexp_extract_all(review, '[^{space}]+')) AS w FROM ({STAGED_REVIEWS_SQL}) WHERE review IS NOT NULL)
    SELECT museum, count(*) AS reviews, sum(w) AS total_words, max(w) AS longest_words, sum(w) / count(*) AS mean_words
    FROM rev GROUP BY museum
    """
    keyword = terms + f"""
    , cur AS ({CURRENT_LISTINGS_SQL}),
    listed AS (SELECT museum_name, avg(rating) AS listed_rating FROM cur
               WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY museum_name),
    pop AS (SELECT * FROM listed WHERE museum_name IN (SELECT museum FROM rev)),
    used AS (SELECT DISTINCT museum, term FROM terms),
    w AS (SELECT u.term, count(*) AS museums_with, sum(p.listed_rating) AS s FROM used u JOIN pop p ON u.museum = p.museum_name
          GROUP BY u.term),
    tot AS (SELECT count(*) AS n, sum(listed_rating) AS s FROM pop)
    SELECT term, museums_with, w.s / museums_with AS mean_with,
           CASE WHEN tot.n > museums_with THEN (tot.s - w.s) / (tot.n - museums_with) END AS mean_without,
           w.s / museums_with - CASE WHEN tot.n > museums_with THEN (tot.s - w.s) / (tot.n - museums_with) END AS effect
    FROM w, tot WHERE museums_with >= 20
    """
    tfidf = r"""
    WITH lines AS (
      SELECT MuseumName AS museum_name, Address AS address, Description AS description,
             row_number() OVER (PARTITION BY MuseumName, Address
                                ORDER BY loaded_at DESC, src_file DESC, TRY_CAST(mid AS BIGINT) DESC) AS rn
      FROM museum_listings WHERE MuseumName IS NOT NULL AND Address IS NOT NULL),
    docs AS (SELECT museum_name, address, description FROM lines WHERE rn = 1 AND description IS NOT NULL),
    raw_terms AS (SELECT museum_name, address, unnest(regexp_extract_all(description, '[\p{L}\p{N}]+')) AS term FROM docs),
    tf AS (SELECT museum_name, address, lower(term) AS term, count(*) AS tf FROM raw_terms GROUP BY ALL),
    df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
    n AS (SELECT count(*) AS d FROM docs),
    scored AS (SELECT tf.museum_name, tf.address, tf.term, tf.tf * ln(n.d / df.df) AS tfidf FROM tf JOIN df USING (term), n)
    SELECT museum_name, address, CAST(rank AS INTEGER) AS rank, term, tfidf FROM (
      SELECT *, row_number() OVER (PARTITION BY museum_name, address ORDER BY tfidf DESC, term) AS rank FROM scored)
    WHERE rank <= 5
    """
    return frequency, pairs, term_counts, lengths, keyword, tfidf


(
    TAG_FREQUENCY_SQL,
    TAG_PAIR_SUPPORT_SQL,
    REVIEW_TERM_COUNTS_SQL,
    REVIEW_LENGTH_STATS_SQL,
    KEYWORD_RATING_EFFECT_SQL,
    DESCRIPTION_TOP_TERMS_SQL,
) = _text_sql()


def _trend_and_city_sql():
    from starmart.plans.listings import CURRENT_LISTINGS_SQL

    trend = r"""
    WITH docs AS (
      SELECT src_file, body, regexp_extract(src_file, '^tag/([^/]+)/', 1) AS delivery FROM tag_docs
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
    members AS (SELECT d.src_file, d.delivery, e.id AS pos, e.key AS name, e.value AS list, e.type AS kind
                FROM docs d, json_each(d.body) e),
    bad AS (SELECT src_file FROM members WHERE kind NOT IN ('ARRAY', 'NULL')
            UNION SELECT m.src_file FROM members m, json_each(m.list) i
            WHERE m.kind = 'ARRAY' AND i.type NOT IN ('VARCHAR', 'NULL')),
    latest AS (SELECT delivery, name, list FROM (
                 SELECT *, row_number() OVER (PARTITION BY delivery, name ORDER BY src_file DESC, pos DESC) AS rn
                 FROM members WHERE src_file NOT IN (SELECT src_file FROM bad)) WHERE rn = 1),
    tags AS (SELECT DISTINCT l.delivery, l.name, lower(regexp_replace(i.value ->> '$', '^\s+|\s+$', '', 'g')) AS tag
             FROM latest l, json_each(l.list) i WHERE json_type(l.list) = 'ARRAY'),
    names AS (SELECT delivery, count(*) AS n FROM latest GROUP BY delivery),
    seq AS (SELECT delivery, dense_rank() OVER (ORDER BY delivery) AS s FROM names),
    shares AS (SELECT t.delivery, t.tag, count(*) AS museums, count(*) / any_value(n.n) AS share, any_value(q.s) AS s
               FROM tags t JOIN names n USING (delivery) JOIN seq q USING (delivery)
               WHERE t.tag IS NOT NULL AND t.tag <> '' GROUP BY t.delivery, t.tag)
    SELECT a.delivery, a.tag, a.museums, a.share,
           CASE WHEN a.s > 1 THEN coalesce(b.share, 0.0) END AS previous_share,
           a.share - CASE WHEN a.s > 1 THEN coalesce(b.share, 0.0) END AS change
    FROM shares a LEFT JOIN shares b ON a.tag = b.tag AND b.s = a.s - 1
    """
    by_city = REVIEW_TERM_COUNTS_SQL.split("SELECT term, count(*) AS occurrences")[0] + f"""
    , cur AS ({CURRENT_LISTINGS_SQL}),
    cities AS (SELECT DISTINCT museum_name AS museum,
                      CASE WHEN len(string_split(address, ', ')) >= 2 THEN string_split(address, ', ')[-2] END AS city
               FROM cur),
    used AS (SELECT DISTINCT museum, term FROM terms),
    reviewed AS (SELECT c.museum, c.city FROM cities c WHERE c.city IS NOT NULL AND c.museum IN (SELECT museum FROM used)),
    city_names AS (SELECT city, count(*) AS n FROM reviewed GROUP BY city),
    total AS (SELECT count(DISTINCT museum) AS n FROM reviewed),
    overall AS (SELECT term, count(*) AS n FROM used WHERE museum IN (SELECT museum FROM reviewed) GROUP BY term),
    per AS (SELECT r.city, u.term, count(*) AS museums_with FROM used u JOIN reviewed r ON u.museum = r.museum
            GROUP BY r.city, u.term HAVING count(*) >= 5),
    scored AS (SELECT p.city, p.term, p.museums_with, p.museums_with / c.n AS city_share, o.n / t.n AS overall_share,
                      (p.museums_with / c.n) / (o.n / t.n) AS lift
               FROM per p JOIN city_names c USING (city) JOIN overall o USING (term), total t)
    SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY lift DESC, term) AS INTEGER) AS rank
                   FROM scored) WHERE rank <= 10
    """
    return trend, by_city


TAG_TREND_SQL, REVIEW_KEYWORD_BY_CITY_SQL = _trend_and_city_sql()
