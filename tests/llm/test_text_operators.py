"""Each operator against a plain rebuild of its result on small invented rows,
odd ones included: null, empty and very long texts, repeats and ties."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import decontamination, packing, quality, sharding, simhash, token_files, tokenizing, url_filter

WORDS = "the a of river stone walks Über façade, naïve. old & new # 12 3,4 don't <b> x|y ... end".split()


def invented_texts(n: int = 120) -> list[str | None]:
    rng = random.Random(4)
    line = lambda: " ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 30)))
    texts = ["\n".join(line() for _ in range(rng.randint(1, 5))) for _ in range(n)]
    return [*texts, texts[0], texts[0], None, "", "  \n\t ", "one", "a\x0bb  c\r\n", "<|endoftext|> x", "ab " * 30_000]


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_text_counts(docs, texts):
    for row in quality.text_counts(docs.select("doc_id", "text")).collect():
        text = texts[row.doc_id] or ""
        words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        uses = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if uses[r] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip("\x20\x09\x0b\x0c\x0d")]
        expected = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_bad_host_rejects_its_passing_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short" if i % 10 else good, "bad") for i in range(200)] + [(200 + i, good, "fine") for i in range(200)]
    rows.append((999, "short", "fine"))
    found = {r.doc_id: r.kept for r in quality.check_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, kept in found.items() if kept} == set(range(200, 400))


def groups_by_brute_force(prints: dict[int, int], bits: int) -> dict[int, int]:
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return smallest


def test_near_duplicate_groups(docs, texts):
    def plain(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    assert prints == {i: plain(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == groups_by_brute_force(prints, 4)


def test_near_pairs_lose_no_link(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(5)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in base + near})
    found = {tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 4}


def test_near_pairs_are_not_gathered_for_a_broadcast(spark, capsys):
    pairs = simhash.near_pairs(spark.range(50).select(F.xxhash64("id").alias("fingerprint")), 4)
    pairs.collect()
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def classes(pairs) -> set[frozenset]:
    """The sets of nodes that links join."""
    of = {}
    for a, b in pairs:
        joined = of.get(a, frozenset([a])) | of.get(b, frozenset([b]))
        of.update(dict.fromkeys(joined, joined))
    return set(of.values())


def test_reordered_benchmark_item_is_found(spark):
    item = [f"word{i}" for i in range(40)]
    moved = " ".join([*item[20:], "between", *item[:20]])
    rows = [(1, "Before. " + " ".join(item).upper() + "!"), (2, moved), (3, " ".join(item[:25])), (4, None), (5, " ".join(item[::-1]))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (9, " ".join(item)), (8, None), (10, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.coverage, len(r.tiles)) for r in found} == {(1, 7, 1.0, 1), (2, 7, 1.0, 2)}


def test_shards_are_exactly_balanced_and_move_little(spark, docs, texts):
    rows = sharding.assign_shards(docs.select("doc_id", "text"), 16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(ids, n).collect()} for n in (16, 17))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def expected_ids(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect())
    ids = expected_ids(texts, "word_bpe_49k.json", 2)
    assert [r.ids for r in rows] == ids
    assert [r.start for r in rows] == [0, *np.cumsum([len(x) for x in ids])[:-1].tolist()]


def test_packed_pieces_rebuild_every_document(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_texts(docs, path, end_id=1).collect()
    ids = expected_ids(texts, "byte_bpe_50k.json", 1)
    for i, whole in enumerate(ids):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert [x for _, piece in pieces for x in piece] == whole
    windows = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, (0, 0))[0] and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        windows[r.sequence_id] = (r.offset + r.length, r.window)
    assert sum(filled != window for filled, window in windows.values()) <= docs.rdd.getNumPartitions()


def test_rules_and_model_judge_urls(spark):
    urls = ["https://a.example.net/en/1?x#y", "http://EXAMPLE.com/de/2", "x://notexample.com/de/2", "http://shop.org/fr/#q", None,
            "no scheme", "https://best-online-casino.example.org/en/1", "https://village-library.example.org/en/1"]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("example.com", "/de/2", "example.com/de/", "block")
    assert found[2][2] is None and found[3] == ("shop.org", "/fr/", "org/fr/", "allow")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert (found[6][3], found[7][3]) == ("block", "allow")


def test_quality_rules_shuffle_no_text(docs):
    kept = quality.keep_good_documents(docs)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan
    passed = quality.check_documents(docs).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in passed.collect())


def test_white_space_of_any_length_is_encoded():
    texts = [" " * 1_000_000 + "x", "a  b", "\n" * 1000, "", "<|endoftext|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        ids, starts = tokenizing.WordwiseTokenizer(path).encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
        assert found == [x[:-1] for x in expected_ids(texts, name, 0)]
