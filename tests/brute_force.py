"""Plain-Python versions of the keyed-document rules and the star schema,
written from the definitions, for checking the Spark jobs on small tables."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TYPES = ["families", "couples", "solo", "business", "friends"]


def table(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def parse_body(body: str):
    """List of (name, items) in body order, or None for an invalid body."""
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except (ValueError, RecursionError):
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return None
    out = []
    for name, value in pairs[1]:
        if value is None:
            out.append((name, None))
            continue
        if not isinstance(value, list) or not all(v is None or isinstance(v, str) for v in value):
            return None
        out.append((name, value))
    return out


def latest_entries(source_dir: str, dataset: str) -> dict[str, list | None]:
    docs = sorted(table(source_dir, f"{dataset}_docs"), key=lambda d: d["src_file"])
    latest = {}
    for d in docs:
        parsed = parse_body(d["body"])
        if parsed is None:
            continue
        for name, items in parsed:
            latest[name] = items
    return latest


def parse_count(item):
    if item is None:
        return None
    s = item.strip().replace(",", "")
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if -(2**31) <= n < 2**31 else None


def staged_categories(source_dir):
    return [(n, (items[0] if items else None)) for n, items in latest_entries(source_dir, "category").items()]


def staged_travelers(source_dir):
    rows = []
    for n, items in latest_entries(source_dir, "traveler").items():
        items = items or []
        for i, t in enumerate(TYPES):
            rows.append((n, t, parse_count(items[i]) if i < len(items) else None))
    return rows


def exploded(source_dir, dataset):
    rows = []
    for n, items in latest_entries(source_dir, dataset).items():
        for i, v in enumerate(items or []):
            rows.append((n, i + 1, v))
    return rows


def city_of(address):
    if address is None:
        return None
    parts = address.split(", ")
    return parts[-2] if len(parts) >= 2 else None


def staged_museums(source_dir):
    out = set()
    for r in table(source_dir, "museum_listings"):
        name, rating, addr = r["MuseumName"], r["Rating"], r["Address"]
        city = city_of(addr)
        if name is None or rating is None or math.isnan(rating) or city is None or addr is None:
            continue
        out.add((name, rating, city, addr))
    return sorted(out)


def staged_weather(source_dir, country, since):
    out = set()
    for r in table(source_dir, "weather_readings"):
        if r["Country"] == country and r["dt"] is not None and r["dt"] >= since:
            t = r["AverageTemperature"]
            out.add((r["dt"], "NaN" if t is not None and math.isnan(t) else t, r["City"], r["Country"]))
    return [(d, float("nan") if t == "NaN" else t, c, k) for d, t, c, k in out]


def _nulls_last(v):
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


def star(source_dir, country, run_date):
    museums = staged_museums(source_dir)
    cats = dict(staged_categories(source_dir))
    trav = staged_travelers(source_dir)
    weather = staged_weather(source_dir, country, run_date)
    city_names = sorted({m[2] for m in museums})
    city_id = {c: i + 1 for i, c in enumerate(city_names)}
    cat_values = sorted({c for c in cats.values() if c is not None})
    cat_id = {c: i + 1 for i, c in enumerate(cat_values)}
    by_name = defaultdict(list)
    for n, t, num in trav:
        by_name[n].append((t, num))
    top = {}
    for n, pairs in by_name.items():
        nums = [v for _, v in pairs if v is not None]
        if not nums:
            top[n] = [None]
        else:
            m = max(nums)
            top[n] = [t for t, v in pairs if v == m]
    rows = []
    for name, rating, city, addr in museums:
        cat = cats.get(name)
        if cat is None:
            continue
        for t in top.get(name, [None]):
            rows.append((name, cat_id[cat], addr, city_id[city], rating, t))
    rows.sort(key=lambda r: tuple(_nulls_last(v) for v in r))
    museum = [(i + 1, *r) for i, r in enumerate(rows)]
    weather_dim = [(city_id[c], d, t) for d, t, c, _ in weather if d == run_date and c in city_id]
    wx = defaultdict(list)
    for cid, _, t in weather_dim:
        wx[cid].append(t)
    type_id = {t: i + 1 for i, t in enumerate(TYPES)}
    facts = []
    for mid, name, cid_cat, addr, cid, rating, t in museum:
        for w in wx.get(cid, [None]):
            facts.append((mid, cid_cat, cid, rating, w, type_id.get(t), run_date))
    facts.sort(key=lambda f: (f[0], _nulls_last(f[4])))
    fact = [(i + 1, *f) for i, f in enumerate(facts)]
    return {
        "city": [(city_id[c], c, country) for c in city_names],
        "category": [(cat_id[c], c) for c in cat_values],
        "weather": weather_dim,
        "museum": museum,
        "museum_fact": fact,
    }


# ---------------------------------------------------------------- text and reports

TERM_RE = re.compile(r"[^\W_]+")


def terms(text):
    return [t.lower() for t in TERM_RE.findall(text)]


def norm_tag(t):
    return None if t is None else t.strip().lower()


def tag_baskets(source_dir):
    baskets = defaultdict(set)
    for name, _, tag in exploded(source_dir, "tag"):
        n = norm_tag(tag)
        if n:
            baskets[name].add(n)
    return baskets


def tag_frequency(source_dir):
    occ, names = Counter(), defaultdict(set)
    for name, _, tag in exploded(source_dir, "tag"):
        n = norm_tag(tag)
        if n:
            occ[n] += 1
            names[n].add(name)
    return [(t, occ[t], len(names[t])) for t in occ]


def tag_pairs(source_dir, min_museums=2):
    pairs = Counter()
    for items in tag_baskets(source_dir).values():
        s = sorted(items)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pairs[(s[i], s[j])] += 1
    return [(a, b, n) for (a, b), n in pairs.items() if n >= min_museums]


def review_term_counts(source_dir):
    occ, reviews, names = Counter(), Counter(), defaultdict(set)
    for name, pos, review in exploded(source_dir, "review"):
        if review is None:
            continue
        ts = terms(review)
        for t in ts:
            occ[t] += 1
            names[t].add(name)
        for t in set(ts):
            reviews[t] += 1
    return [(t, occ[t], reviews[t], len(names[t])) for t in occ]


def review_length_stats(source_dir):
    per = defaultdict(list)
    for name, pos, review in exploded(source_dir, "review"):
        if review is not None:
            per[name].append(len(review.split()))
    return [(n, len(w), sum(w), max(w), sum(w) / len(w)) for n, w in per.items()]


def current_listings(source_dir):
    best = {}
    for r in table(source_dir, "museum_listings"):
        if r["MuseumName"] is None or r["Address"] is None:
            continue
        key = (r["MuseumName"], r["Address"])
        mid = int(r["mid"]) if r["mid"] is not None and re.fullmatch(r"[+-]?[0-9]+", r["mid"].strip()) else None
        rank = (r["loaded_at"], r["src_file"], (mid is not None, mid if mid is not None else 0))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def valid(x):
    return x is not None and not math.isnan(x)


def listed_rating(source_dir):
    per = defaultdict(list)
    for (name, _), r in current_listings(source_dir).items():
        if valid(r["Rating"]):
            per[name].append(r["Rating"])
    return {n: sum(v) / len(v) for n, v in per.items()}


def category_rating_leaders(source_dir, k=3):
    cats = {n: c for n, c in staged_categories(source_dir) if c is not None}
    groups = defaultdict(list)
    for (name, addr), r in current_listings(source_dir).items():
        if name in cats and valid(r["Rating"]):
            groups[cats[name]].append((name, addr, r["Rating"]))
    out = []
    for cat, rows in groups.items():
        for name, addr, rating in rows:
            rank = 1 + sum(1 for _, _, x in rows if x > rating)
            if rank <= k:
                out.append((cat, name, addr, rating, rank))
    return out


def traveler_type_by_category(source_dir):
    cats = {n: c for n, c in staged_categories(source_dir) if c is not None}
    totals = defaultdict(int)
    seen = set()
    for name, t, num in staged_travelers(source_dir):
        if name in cats:
            seen.add((cats[name], t))
            totals[(cats[name], t)] += num or 0
    cat_sum = defaultdict(int)
    for (c, t), v in totals.items():
        cat_sum[c] += v
    return [(c, t, totals[(c, t)], (totals[(c, t)] / cat_sum[c]) if cat_sum[c] else None) for c, t in seen]


def staged_ratings(source_dir):
    rows = []
    for n, items in latest_entries(source_dir, "rating").items():
        items = items or []
        rows.append((n, *[parse_count(items[i]) if i < len(items) else None for i in range(5)]))
    return rows


def traveler_wide(source_dir):
    rows = []
    for n, items in latest_entries(source_dir, "traveler").items():
        items = items or []
        rows.append((n, *[parse_count(items[i]) if i < len(items) else None for i in range(5)]))
    return rows


def rating_histogram_mean(source_dir):
    listed = listed_rating(source_dir)
    out = []
    for n, *counts in staged_ratings(source_dir):
        if any(c is None for c in counts) or sum(counts) <= 0:
            continue
        total = sum(counts)
        stars = sum(c * s for c, s in zip(counts, (5, 4, 3, 2, 1))) / total
        lr = listed.get(n)
        out.append((n, total, stars, lr, None if lr is None else stars - lr))
    return out


def keyword_rating_effect(source_dir, min_museums=20):
    listed = listed_rating(source_dir)
    name_terms = defaultdict(set)
    reviewed = set()
    for name, pos, review in exploded(source_dir, "review"):
        if review is not None:
            reviewed.add(name)
            name_terms[name].update(terms(review))
    population = {n: listed[n] for n in reviewed if n in listed}
    users = defaultdict(list)
    for n in population:
        for t in name_terms[n]:
            users[t].append(n)
    out = []
    for t, names in users.items():
        if len(names) < min_museums:
            continue
        with_ = [population[n] for n in names]
        without = [population[n] for n in population if n not in set(names)]
        mw = sum(with_) / len(with_)
        mo = sum(without) / len(without) if without else None
        out.append((t, len(names), mw, mo, None if mo is None else mw - mo))
    return out


def description_top_terms(source_dir, k=5):
    docs = {}
    best = {}
    for r in table(source_dir, "museum_listings"):
        if r["MuseumName"] is None or r["Address"] is None:
            continue
        key = (r["MuseumName"], r["Address"])
        mid = int(r["mid"]) if r["mid"] is not None and re.fullmatch(r"[+-]?[0-9]+", r["mid"].strip()) else None
        rank = (r["loaded_at"], r["src_file"], (mid is not None, mid if mid is not None else 0))
        if key not in best or rank > best[key]:
            best[key] = rank
            docs[key] = r["Description"]
    docs = {k: v for k, v in docs.items() if v is not None}
    tfs = {k: Counter(terms(v)) for k, v in docs.items()}
    df = Counter(t for c in tfs.values() for t in c)
    out = []
    for key, c in tfs.items():
        scored = sorted(((-(n * math.log(len(docs) / df[t])), t) for t, n in c.items()))
        for rank, (neg, t) in enumerate(scored[:k], start=1):
            out.append((*key, rank, t, -neg))
    return out


def weather_delivery_lag(source_dir):
    import datetime as _dt

    groups = defaultdict(list)
    for r in table(source_dir, "weather_readings"):
        m = re.match(r"^weather/([^/]+)/", r["src_file"])
        feed = m.group(1) if m else ""
        at = r["loaded_at"].astimezone(_dt.timezone.utc)
        delivered = _dt.date(at.year, at.month, 1)
        lag = None if r["dt"] is None else (at.year * 12 + at.month) - (r["dt"].year * 12 + r["dt"].month)
        groups[(feed, delivered)].append(lag)
    out = []
    for (feed, month), lags in groups.items():
        dated = [x for x in lags if x is not None]
        out.append((feed, month, len(lags), len(dated), sum(1 for x in dated if x > 1),
                    max(dated) if dated else None, sum(dated) / len(dated) if dated else None))
    return out


def scrape_coverage(source_dir):
    lines = table(source_dir, "museum_listings")
    per_scrape = defaultdict(list)
    for r in lines:
        m = re.match(r"^museums/([^/]+)/", r["src_file"])
        per_scrape[m.group(1) if m else ""].append(r)
    first = {}
    for scrape, rows in per_scrape.items():
        for r in rows:
            if r["MuseumName"] is None or r["Address"] is None:
                continue
            key = (r["MuseumName"], r["Address"])
            cand = (r["loaded_at"], scrape)
            if key not in first or cand < first[key]:
                first[key] = cand
    out = []
    for scrape, rows in per_scrape.items():
        keyed = Counter((r["MuseumName"], r["Address"]) for r in rows if r["MuseumName"] is not None and r["Address"] is not None)
        new = sum(1 for k in keyed if first[k][1] == scrape)
        out.append((scrape, min(r["loaded_at"] for r in rows), len(rows), len(keyed), new, sum(keyed.values()) - len(keyed)))
    return out


def tag_trend(source_dir):
    per = defaultdict(dict)
    for d in sorted(table(source_dir, "tag_docs"), key=lambda d: d["src_file"]):
        parsed = parse_body(d["body"])
        if parsed is None:
            continue
        m = re.match(r"^tag/([^/]+)/", d["src_file"])
        delivery = m.group(1) if m else ""
        for name, items in parsed:
            per[delivery][name] = items
    deliveries = sorted(per)
    shares = {}
    out = []
    for i, dlv in enumerate(deliveries):
        names = per[dlv]
        counts = Counter()
        for items in names.values():
            counts.update({t for t in (norm_tag(x) for x in (items or [])) if t})
        shares[dlv] = {t: c / len(names) for t, c in counts.items()}
        for t, c in counts.items():
            prev = None if i == 0 else shares[deliveries[i - 1]].get(t, 0.0)
            share = c / len(names)
            out.append((dlv, t, c, share, prev, None if prev is None else share - prev))
    return out


def review_keyword_by_city(source_dir, min_museums=5, k=10):
    cities = defaultdict(set)
    for (name, addr), _ in current_listings(source_dir).items():
        c = city_of(addr)
        if c is not None:
            cities[name].add(c)
    name_terms = defaultdict(set)
    for name, pos, review in exploded(source_dir, "review"):
        if review is not None:
            name_terms[name].update(terms(review))
    reviewed = {n for n in name_terms if n in cities and name_terms[n]}
    city_names = Counter(c for n in reviewed for c in cities[n])
    term_names = Counter(t for n in reviewed for t in name_terms[n])
    per = Counter((c, t) for n in reviewed for c in cities[n] for t in name_terms[n])
    out = defaultdict(list)
    for (c, t), m in per.items():
        if m >= min_museums:
            cs = m / city_names[c]
            os_ = term_names[t] / len(reviewed)
            out[c].append((c, t, m, cs, os_, cs / os_))
    rows = []
    for c, items in out.items():
        items.sort(key=lambda r: (-r[5], r[1]))
        rows.extend((*r, i + 1) for i, r in enumerate(items[:k]))
    return rows
