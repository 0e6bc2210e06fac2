"""Personal data in text: fixed patterns, and a semi-Markov model for looser forms.

The patterns find plainly written e-mail addresses, IP addresses, card and phone
numbers.  People also write ``jane [at] mail.example``, leave out the country code
or mistype a digit.  A semi-Markov conditional random field finds those: it scores
whole candidate spans by features of the entire span (shape, digit groups, checksum,
surroundings), and dynamic programming over spans of bounded length picks boundaries
and kinds together.  It is trained here on examples made up by rule, and runs only
near digits and at-signs, so plain prose costs one search per text.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

#: No match can begin inside a run of its own characters, so each run is tried once and time stays linear.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

ANCHOR = re.compile(r"[0-9@]|[(\[{] ?at ?[)\]}]")
TOKEN = re.compile(r"\w+|[^\w\s]")
MAX_TOKENS, MAX_CHARS, MARGIN = 13, 80, 48


def passes_checksum(digits: str) -> bool:
    """The Luhn rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """Plainly written personal data: per kind, leftmost spans that don't overlap, end exclusive."""
    emails, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            emails.append((start, end))
        else:
            end = max(end, at)
        at = text.find("@", at + 1)
    ips = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    cards, phones = [], []
    for m in CARD.finditer(text):
        digits = only_digits(m.group())
        if 13 <= len(digits) <= 19 and passes_checksum(digits):
            cards.append(m.span())
    phones = [m.span() for m in PHONE.finditer(text) if 9 <= len(only_digits(m.group())) <= 15]
    return dict(zip(KINDS, (emails, ips, cards, phones), strict=True))


# ---------------------------------------------------------------- candidates and features


def regions(text: str) -> Iterator[Span]:
    """Stretches of text around digits and at-signs, cut at white space where there is some."""
    start = end = None
    for m in ANCHOR.finditer(text):
        if end is not None and m.start() > end + 2 * MARGIN:
            yield start, end
            start = None
        start, end = m.start() if start is None else start, m.end()
    if end is not None:
        yield start, end


def span_features(text: str, start: int, end: int) -> list[str]:
    """What a whole candidate span looks like, and what stands around it."""
    span = text[start:end]
    shape = re.sub(r"\s+", " ", re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", re.sub(r"\w*[^\W\d]\w*", "a", span))))
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    before, after = text[max(0, start - 24) : start], text[end : end + 2]
    word = re.findall(r"\w+", before)
    found = [
        f"shape {shape}",
        f"digits {min(len(digits), 20)}",
        f"marks {''.join(sorted(set(re.sub(r'[a9 ]', '', shape))))}",
        f"before {before[-1:] if not before[-1:].isalnum() else 'a'}",
        f"after {after[:1] if not after[:1].isalnum() else 'a'}{after[1:].isdigit()}",
        f"word {word[-1].lower() if word else ''}",
    ]
    if "a" not in shape:
        found.append(f"groups {' '.join(str(len(g)) for g in groups)}")
        found.append(f"octets {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}")
        found.append(f"checksum {13 <= len(digits) <= 19 and passes_checksum(digits)} {digits[:1] in '3456'} {len(digits)}")
    return found


@dataclass
class Candidates:
    """The tokens of a region and its candidate spans, by first token and token after the last."""

    tokens: list[Span]
    spans: list[Span]
    features: list[list[str]]


def candidates(text: str, start: int, end: int) -> Candidates:
    """Spans of at most ``MAX_TOKENS`` tokens on one line that hold enough to be personal data."""
    low, high = max(0, start - MARGIN), min(len(text), end + MARGIN)
    while low and low > start - 2 * MARGIN and text[low - 1].isalnum():
        low -= 1
    tokens = [m.span() for m in TOKEN.finditer(text, low, high)]
    spans, features = [], []
    for i, (first, _) in enumerate(tokens):
        if not (text[first].isalnum() or text[first] in "+("):
            continue
        digits, at = 0, False
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            a, b = tokens[j]
            if b - first > MAX_CHARS or (j > i and "\n" in text[tokens[j - 1][1] : a]):
                break
            digits += sum("0" <= c <= "9" for c in text[a:b])
            at = at or text[a:b] in ("@", "at")
            if text[b - 1].isalnum() and (digits >= 4 or (at and j > i + 1 and text[a:b] != "at")):
                spans.append((i, j + 1))
                features.append(span_features(text, first, b))
    return Candidates(tokens, spans, features)


# ---------------------------------------------------------------- the model


@dataclass
class SpanModel:
    """Weights of span features by kind, and of each kind (or none, at 0) following another."""

    places: dict[str, int]
    weights: np.ndarray
    follows: np.ndarray

    def known(self, found: Candidates) -> list[list[int]]:
        """Feature numbers per span; features never seen in training say nothing."""
        return [[self.places[f] for f in fs if f in self.places] for fs in found.features]

    def scores(self, known: list[list[int]]) -> np.ndarray:
        """A score for each span and kind."""
        return np.array([self.weights[k].sum(axis=0) for k in known]).reshape(-1, len(KINDS))

    def best(self, found: Candidates) -> list[tuple[str, int, int]]:
        """The best joint choice of spans and kinds, as (kind, first character, end)."""
        scores, n = self.scores(self.known(found)), len(found.tokens)
        ending: dict[int, list[int]] = {}
        for s in np.flatnonzero(scores.max(axis=1, initial=-np.inf) > -self.follows.max() * 2).tolist():
            ending.setdefault(found.spans[s][1], []).append(s)
        value = np.full((n + 1, len(KINDS) + 1), -np.inf)
        value[0, 0] = 0
        back: list[dict] = [{} for _ in range(n + 1)]
        for j in range(1, n + 1):
            step = value[j - 1] + self.follows[:, 0]
            value[j, 0], back[j][0] = step.max(), (j - 1, int(step.argmax()), None)
            for s in ending.get(j, ()):
                i = found.spans[s][0]
                step = value[i][:, None] + self.follows[:, 1:] + scores[s]
                for k in np.flatnonzero(step.max(axis=0) > value[j, 1:]).tolist():
                    value[j, k + 1], back[j][k + 1] = step[:, k].max(), (i, int(step[:, k].argmax()), s)
        chosen, j, label = [], n, int(value[n].argmax())
        while j:
            i, before, s = back[j][label]
            if s is not None:
                chosen.append((KINDS[label - 1], found.tokens[i][0], found.tokens[j - 1][1]))
            j, label = i, before
        return chosen[::-1]

    def gradient(self, found: Candidates, known: list[list[int]], gold: dict[Span, int]) -> tuple[np.ndarray, np.ndarray]:
        """Right minus expected uses of each (span, kind) and of each step between labels."""
        scores, n = self.scores(known), len(found.tokens)
        starting, ending = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for s, (i, j) in enumerate(found.spans):
            starting[i].append(s)
            ending[j].append(s)
        ahead = np.full((n + 1, len(KINDS) + 1), -np.inf)
        ahead[0, 0] = 0
        for j in range(1, n + 1):
            ahead[j, 0] = np.logaddexp.reduce(ahead[j - 1] + self.follows[:, 0])
            if ending[j]:
                ways = [np.logaddexp.reduce(ahead[found.spans[s][0]][:, None] + self.follows[:, 1:]) + scores[s] for s in ending[j]]
                ahead[j, 1:] = np.logaddexp.reduce(np.array(ways))
        behind = np.full((n + 1, len(KINDS) + 1), -np.inf)
        behind[n] = 0
        total = np.logaddexp.reduce(ahead[n])
        uses, steps = np.zeros_like(scores), np.zeros_like(self.follows)
        for i in range(n - 1, -1, -1):
            onward = np.full((1 + len(starting[i]), len(KINDS) + 1), -np.inf)
            onward[0, 0] = behind[i + 1, 0]
            for row, s in enumerate(starting[i], 1):
                onward[row, 1:] = scores[s] + behind[found.spans[s][1], 1:]
                uses[s] -= np.exp(np.logaddexp.reduce(ahead[i][:, None] + self.follows[:, 1:]) + onward[row, 1:] - total)
            onto = np.logaddexp.reduce(onward)
            steps -= np.exp(ahead[i][:, None] + self.follows + onto - total)
            behind[i] = np.logaddexp.reduce(self.follows + onto, axis=1)
        label, i, place = 0, 0, {span: s for s, span in enumerate(found.spans)}
        ends = {i: (j, kind) for (i, j), kind in gold.items()}
        while i < n:
            j, kind = ends.get(i, (i + 1, -1))
            steps[label, kind + 1] += 1
            if kind >= 0:
                uses[place[i, j], kind] += 1
            i, label = j, kind + 1
        return uses, steps


# ---------------------------------------------------------------- made-up examples


def _card_number(rng: random.Random) -> str:
    digits = rng.choice("3456") + "".join(rng.choices("0123456789", k=rng.choice([14, 14, 14, 13])))
    return next(digits + d for d in "0123456789" if passes_checksum(digits + d))


def made_up_entity(rng: random.Random, kind: str) -> str:
    """An invented piece of personal data in one of the ways people write it."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwy", k=rng.randint(2, 8)))
    if kind == "email":
        local = name() + rng.choice(["", ".", "_", "-"]).join(["", rng.choice([name(), number(2)])])
        at = rng.choice(["@", "@", "@", " @ ", " [at] ", "[at]", " (at) ", "(at)", " {at} "])
        return local + at + rng.choice([".", ".", ".", " . " if at == " @ " else "."]).join([*(name() for _ in range(rng.randint(1, 2))), rng.choice(["example", "test", "invalid"])])
    if kind == "ip":
        return rng.choice([".", ".", ".", "[.]", " . "]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        digits = _card_number(rng)
        gap = rng.choice(["", "", " ", "-", ".", "/"])
        if gap and rng.random() < 0.3:
            place = rng.randrange(1, len(digits))
            digits = digits[:place] + rng.choice("0123456789") + digits[place + 1 :]
        return gap.join(re.findall(".{1,4}", digits))
    a, b, c = number(3), number(3), number(4)
    return rng.choice(["+1 ", "+44 ", "+33-", "001 ", "", ""]) + rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"({a}){b} {c}", f"{a}.{b}.{c}"])


def made_up_number(rng: random.Random) -> str:
    """An invented number, date, version, code or amount that is nobody's data."""
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    if rng.random() < 0.15:
        serial = number(rng.randint(12, 19))
        return serial if not passes_checksum(serial) else serial[:-1] + str((int(serial[-1]) + 1) % 10)
    day = (rng.randint(1, 28), rng.randint(1, 12), rng.randint(1900, 2030))
    return rng.choice([
        number(rng.randint(1, 11)), f"{number(1)}.{number(1)}", f"{number(1)}.{number(2)}.{number(1)}", f"{day[2]}-{day[1]:02}-{day[0]:02}",
        f"{day[0]}.{day[1]}.{day[2]}", f"{day[0]}/{day[1]}/{day[2]}", f"{rng.randint(0, 23)}:{number(2)}", f"{number(2)},{number(3)}.{number(2)}",
        f"{day[2]}-{day[2] + 3}", "%040x" % rng.getrandbits(160), f"{number(4)} {number(2)} {number(3)}", f"v{number(1)}.{number(1)}.{number(2)}.{number(4)}",
        number(rng.randint(20, 30)), f"{number(3)}-{number(1)}-{number(2)}-{number(6)}-{number(1)}", f"{number(5)}-{number(4)}", f"@{'abcdefg'[: rng.randint(2, 7)]}",
        f"{number(3)}, {number(3)}, {number(4)}", f"{number(2)} {number(2)} {number(2)}",
    ])


def made_up_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """A line of invented words with entities and harmless numbers, and where the entities are."""
    text, spans = "", []
    for _ in range(rng.randint(3, 9)):
        draw = rng.random()
        if draw < 0.25:
            kind = rng.choice(KINDS)
            piece = made_up_entity(rng, kind)
            spans.append((kind, len(text), len(text) + len(piece)))
        elif draw < 0.5:
            piece = made_up_number(rng)
        else:
            piece = "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(1, 9)))
            spans.append(("", 0, 0))
        text += piece + rng.choice([" ", " ", " ", ", ", ". ", "\n", "!! ", " | "])
        if draw < 0.5:
            text += "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) + " "
    return text, [s for s in spans if s[0]]


@cache
def trained_model(examples: int = 500, epochs: int = 3, seed: int = 7) -> SpanModel:
    """Fit the model to made-up examples by its exact likelihood, with small weights preferred."""
    rng, cases = random.Random(seed), []
    while len(cases) < examples:
        text, spans = made_up_example(rng)
        for start, end in regions(text):
            found = candidates(text, start, end)
            first = {a: i for i, (a, _) in enumerate(found.tokens)}
            last = {b: j + 1 for j, (_, b) in enumerate(found.tokens)}
            gold = {(first[a], last[b]): KINDS.index(k) for k, a, b in spans if a in first and b in last}
            if set(gold) <= set(found.spans):
                cases.append((found, gold))
    held = Counter(f for found, _ in cases for fs in found.features for f in fs)
    names = sorted(f for f, n in held.items() if n > 2)
    model = SpanModel({f: i for i, f in enumerate(names)}, np.zeros((len(names), len(KINDS))), np.zeros((len(KINDS) + 1,) * 2))
    known = [model.known(found) for found, _ in cases]
    seen, seen_steps = np.full_like(model.weights, 1e-6), np.full_like(model.follows, 1e-6)
    for _ in range(epochs):
        for case in rng.sample(range(len(cases)), len(cases)):
            uses, steps = model.gradient(cases[case][0], known[case], cases[case][1])
            if len(uses):
                rows, place = np.unique(np.concatenate(known[case]).astype(np.int64), return_inverse=True)
                slope = -1e-3 * model.weights[rows]
                np.add.at(slope, place, np.repeat(uses, [len(k) for k in known[case]], axis=0))
                seen[rows] += slope**2
                model.weights[rows] += 0.3 * slope / np.sqrt(seen[rows])
            seen_steps += steps**2
            model.follows += 0.1 * steps / np.sqrt(seen_steps)
    return model


# ---------------------------------------------------------------- documents


def personal_spans(text: str, model: SpanModel) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """(pattern spans, all spans) per kind; the model adds spans that touch no pattern's."""
    plain = pattern_spans(text)
    taken = sorted(span for spans in plain.values() for span in spans)
    every = {kind: list(spans) for kind, spans in plain.items()}
    starts = np.array([a for a, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([b for _, b in taken], np.int64)) if taken else starts
    for start, end in regions(text):
        for kind, a, b in model.best(candidates(text, start, end)):
            before = int(np.searchsorted(starts, b))
            if not before or ends[before - 1] <= a:
                every[kind].append((a, b))
    return plain, {kind: sorted(set(spans)) for kind, spans in every.items()}


def _written(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id``, ``text``) with the personal data of its whole text.

    ``n_email`` to ``n_phone`` count the spans found by pattern, ``base_sha256`` is the
    SHA-256 of those spans written as ``kind:start:end``, and ``spans`` lists them with
    the model's.  Places count code points, ends exclusive.  A null text counts as
    empty and has no spans; repeated ids keep a row each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    model = trained_model()
    counts = [f"n_{kind}" for kind in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = {kind: [] for kind in KINDS}
        for batch in text_slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                plain, every = personal_spans(text, model) if text and ANCHOR.search(text) else (nothing, nothing)
                digest = hashlib.sha256(_written(plain).encode()).hexdigest()
                rows.append((*(len(plain[kind]) for kind in KINDS), digest, _written(every)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *counts, "base_sha256", "spans"])

    schema = ", ".join([f"doc_id {id_type}", *(f"{c} long" for c in counts), "base_sha256 string", "spans string"])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
