"""Ranked search, phrases and personal data against plain rebuilds on small rows."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import collocations, lexical_search, personal_data

WORDS = "the of River stone walks Über façade, naïve. old & new 12 3,4 don't x|y red brick wall one_two".split()
TO_LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += [texts[0], texts[0], None, "", " \t\n", "only", "stone " * 20_000, "a\x0bb  c\r\n\x00d"]
    return [(i if i % 50 else None, t, rng.choice(["en", "fr", None]), i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(5)


def expected_phrases(rows, top, min_count):
    uses, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(TO_LOWER)):
            run = [w for w in re.split("[ \t]", piece) if w]
            words[lang] += len(run)
            for k in (1, 2, 3):
                uses[lang].update(tuple(run[i : i + k]) for i in range(len(run) - k + 1))
    out = set()
    for lang, f in uses.items():
        long = {p: a for p, a in f.items() if len(p) == 3 and a >= min_count}
        absorbed = {q for p, a in long.items() for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        found = []
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and p not in absorbed:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize(("top", "min_count"), [(3, 2), (40, 10), (2000, 1)])
def test_phrases(docs, rows, top, min_count):
    found = collocations.phrase_collocations(docs, top=top, min_count=min_count).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected_phrases(rows, top, min_count)


def test_phrases_of_an_empty_table(docs):
    assert collocations.phrase_collocations(docs.where("false")).collect() == []


def expected_matches(rows, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(i, term.findall((t or "").translate(TO_LOWER))) for i, t, *_ in rows]
    counted = [(i, Counter(w), len(w)) for i, w in counted if w]
    total, held = sum(n for *_, n in counted), Counter(t for _, c, _ in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df + 1))) for t, df in held.items()}
    out = []
    for item, text in items:
        scores = []
        for doc_id, uses, n in counted:
            m = 25 + 75 * n * len(counted) // total
            query = term.findall((text or "").translate(TO_LOWER))
            score = sum(weight[t] * (10**9 * uses[t] // (1000 * uses[t] + 8 * m)) for t in query if t in uses)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, r, None if f[1] else f[2], -f[0]) for r, f in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block_queries", [3, 100])
def test_ranked_search(spark, docs, rows, block_queries):
    items = [(1, "River stone"), (2, "the the old façade"), (3, None), (4, "zzz"), (5, "12 naïve walks one two"), (5, "brick"), (None, "new d")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search_documents(docs, queries, k=7, block_queries=block_queries)
    order = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected_matches(rows, items, 7), key=order)


def test_search_in_empty_tables(docs, spark):
    queries = spark.createDataFrame([(1, "stone")], "item_id long, text string")
    assert lexical_search.search_documents(docs.where("false"), queries).collect() == []
    assert lexical_search.search_documents(docs, queries.where("false")).collect() == []


def test_long_lists_are_cut_into_blocks(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS[:9], k=rng.randint(1, 9))) + f" w{rng.randint(0, 40)}", "en", 0) for i in range(4000)]
    items = [(i, " ".join(rng.choices(WORDS[:9], k=3)) + f" w{i}") for i in range(30)]
    found = lexical_search.search_documents(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, x int").coalesce(2),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected_matches(rows, items, 10))


# Every address, number and name below is made up for the tests.
PLAIN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return {
        "email": [m.span() for m in PLAIN[0].finditer(text)],
        "ip": [m.span() for m in PLAIN[1].finditer(text) if all(int(p) < 256 for p in m.group().split("."))],
        "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and personal_data.passes_checksum(digits(m))],
        "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15],
    }


def test_patterns_match_their_plain_form():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "+1", "4111111111111111", "255", "256", "1.2.3.4", "(", ")", "12", "%", "é", "\n", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_checksum():
    assert personal_data.passes_checksum("4111111111111111")
    assert not personal_data.passes_checksum("4111111111111112")


def test_model_on_new_examples():
    model, rng, right, found, true = personal_data.trained_model(), random.Random(1234), 0, 0, 0
    for _ in range(150):
        text, spans = personal_data.made_up_example(rng)
        got = {s for a, b in personal_data.regions(text) for s in model.best(personal_data.candidates(text, a, b))}
        right, found, true = right + len(got & set(spans)), found + len(got), true + len(spans)
    assert right / found > 0.9
    assert right / true > 0.9


def test_personal_data_of_documents(spark):
    texts = [None, "", "plain words only", "write to jo.li@mail.example now", "write to jo [at] mail.example now", "5" * 200_000, "@" * 50_000]
    texts += ["Version 3.1 of 2019, pages 12-14.", "a b " * 100_000 + "+1 (212) 555-0100 end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert [found[i].spans for i in (0, 1, 2, 5, 6, 7)] == [""] * 6
    assert (found[3].n_email, found[3].spans) == (1, "email:9:27")
    assert (found[4].n_email, found[4].spans) == (0, "email:9:29")
    assert (found[8].n_phone, found[8].spans) == (1, "phone:400000:400017")
    assert personal_data.find_personal_data(rows.where("false")).collect() == []
