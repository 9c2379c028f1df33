"""Personal data: patterns, and a skip-chain conditional random field over mentions.

Patterns find e-mail addresses, IPv4 addresses, card numbers (with a valid check
digit) and phone numbers. The field then labels every mention, that is every
number-like or address-like string of a document, from its shape and the words
beside it. Neighbouring mentions share potentials, and so do distant ones that are
repeated or similar; loopy message passing makes their labels agree across the
document. Mentions it is sure of are added, such as a mistyped card number.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.llm.corpus import drawn, read_corpus
from saleslens.session import materialize

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Strings around an @: what may stand before it, and what must follow.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]*"), re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[^\s@,;<>]*"), re.compile(r"@[^\s@,;<>]+")
NUMBER = re.compile(r"\+?\(?[0-9][0-9().\x20-]{4,}[0-9]")
# Documents that training reads at most (in expectation: they are drawn by hash).
TRAINING_DOCUMENTS = 20_000
# Different kinds of mentions in them that it learns from at most, likewise.
TRAINING_MENTIONS = 500_000
SURE = 0.97
_OTHER = len(KINDS)
_SEEN_BY_PATTERN = 6.0
Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(int(part[-10:]) <= 255 and len(part.lstrip("0")) <= 3 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15


def _around_at(text: str, begin: int, parts: tuple[re.Pattern, re.Pattern]) -> tuple[int, int] | None:
    """The first string around an @ that starts at ``begin`` or later.

    Looks back from each @ that has the right string after it, so a long text
    without any is passed over once.
    """
    before, after = parts
    at = text.find("@", begin)
    while at >= 0:
        if at > begin and before.match(text[at - 1]).end() and (end := after.match(text, at)):
            low = at
            while low > begin:
                low = max(at - 4 * (at - low) - 64, begin)
                start = at - before.match(text[low:at][::-1]).end()
                if start > low:
                    break
            return start, end.end()
        at = text.find("@", at + 1)
    return None


def _emails(text: str) -> Iterator[tuple[int, int]]:
    found = _around_at(text, 0, EMAIL)
    while found:
        yield found
        found = _around_at(text, found[1], EMAIL)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that pass its check, by kind and start (code points)."""
    needs = {"ip": ".", "card": "", "phone": "+"}
    return [("email", *found) for found in _emails(text)] + [
        (kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() if needs[kind] in text
        for m in pattern.finditer(text) if _holds(kind, m.group())]


def _mention_spans(text: str) -> Iterator[tuple[int, int]]:
    """Address-like and number-like strings: always the one that starts first, an address before a number."""
    address, number, begin = _around_at(text, 0, ADDRESS), NUMBER.search(text), 0
    while address or number:
        if address and (not number or address[0] <= number.start()):
            found = address
        else:
            found = number.span()
        yield found
        begin = found[1]
        if address and address[0] < begin:
            address = _around_at(text, begin, ADDRESS)
        if number and number.start() < begin:
            number = NUMBER.search(text, begin)


@dataclass(frozen=True)
class Mention:
    start: int
    end: int
    features: tuple[str, ...]
    keys: tuple[str, str]  # the string itself and what similar strings have in common
    label: int  # kind that a pattern has found, or other


def mentions(text: str, spans: list[Span]) -> list[Mention]:
    """Number-like and address-like strings in order of appearance."""
    label_at = sorted((start, end, KINDS.index(kind)) for kind, start, end in spans)
    found, k = [], 0
    for start, end in _mention_spans(text):
        while k < len(label_at) and label_at[k][1] <= start:
            k += 1
        label = label_at[k][2] if k < len(label_at) and label_at[k][0] < end else _OTHER
        own = text[start:end]
        shape = re.sub(r"(.)\1+", r"\1", re.sub("[^\\W\\d_]", "a", re.sub("[0-9]", "9", own)))[:12]
        before = text[max(0, start - 20):start].lower().split()
        after = text[end:end + 20].lower().split()
        digits = re.sub("[^0-9]", "", own)
        features = ("", f"shape {shape}", f"digits {min(len(digits), 20)}",
                    f"after {before[-1] if before else ''}", f"before {after[0] if after else ''}")
        plain = re.sub(r"[\s().-]", "", own.lower())
        found.append(Mention(start, end, features, (plain, own.rpartition("@")[2] if "@" in own else digits[:6]), label))
    return found


def links(found: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbouring mentions, and each mention with the next one that is equal or similar."""
    last: dict[tuple[int, str], int] = {}
    skips = set()
    for i, mention in enumerate(found):
        for which, key in enumerate(mention.keys):
            if (j := last.get((which, key))) is not None and j < i - 1:
                skips.add((j, i))
            last[which, key] = i
    return [(i - 1, i) for i in range(1, len(found))], sorted(skips)


@dataclass(frozen=True)
class MentionField:
    """Potentials of the field: per feature and label, and per pair of labels for both kinds of link."""

    weights: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, found: list[Mention], rounds: int = 8) -> np.ndarray:
        """Label probabilities of every mention after loopy sum-product message passing."""
        nothing = np.zeros(_OTHER + 1)
        own = np.array([sum((self.weights.get(f, nothing) for f in m.features), nothing) for m in found])
        for i, mention in enumerate(found):
            if mention.label != _OTHER:
                own[i, mention.label] += _SEEN_BY_PATTERN
        near, far = links(found)
        if near:
            ends = np.array(near + far)
            pair = np.exp(np.concatenate([np.repeat(self.chain[None], len(near), 0), np.repeat(self.skip[None], len(far), 0)]))
            source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
            pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(ends))
            message = np.zeros((len(source), _OTHER + 1))
            for _ in range(rounds):
                belief = own.copy()
                np.add.at(belief, target, message)
                sent = belief[source] - message[back]
                sent = np.einsum("ea,eab->eb", np.exp(sent - sent.max(axis=1, keepdims=True)), pair)
                message = 0.5 * message + 0.5 * np.log(sent / sent.sum(axis=1, keepdims=True))
            np.add.at(own, target, message)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return own / own.sum(axis=1, keepdims=True)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Spans found by patterns, and the further ones that the field is sure of."""
        base = pattern_spans(text)
        found = mentions(text, base)
        if all(m.label != _OTHER for m in found):
            return base, []
        sure = self.marginals(found)
        return base, [(KINDS[p.argmax()], m.start, m.end) for m, p in zip(found, sure)
                      if m.label == _OTHER and p.argmax() != _OTHER and p.max() >= SURE]


def _pair_potentials(counts: np.ndarray) -> np.ndarray:
    """How much more often two labels meet on a link than by chance, as a bounded logarithm."""
    both = counts + counts.T
    alone = (both.sum(axis=1) + 1) / (both.sum() + len(both))
    chance = np.outer(alone, alone)
    return np.clip(np.log((both + 10 * chance) / (both.sum() + 10) / chance), -2, 2)


def train(docs: DataFrame, expected_documents: int = TRAINING_DOCUMENTS) -> MentionField:
    """Fit the field piecewise on mentions that the patterns have labelled.

    Feature weights come from a softmax regression, link potentials from how
    often labels meet on links. Training reads a drawn sample of the documents.
    """
    def collect(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = mentions(text, pattern_spans(text))
                rows += [("mention", "\t".join(m.features), m.label) for m in found]
                for name, pairs in zip(("chain", "skip"), links(found)):
                    rows += [(name, str(found[i].label), found[j].label) for i, j in pairs]
            yield pd.DataFrame(rows, columns=["part", "value", "label"])

    sample = drawn(docs.where("text is not null"), "doc_id", expected_documents, "text").select("text")
    counted = materialize(sample.where(F.col("text").rlike("[0-9@]")).mapInPandas(collect, "part string, value string, label int")
                                .groupBy("part", "value", "label").count(), "mentions")
    is_mention = F.col("part") == "mention"
    seen = [*counted.where(~is_mention).collect(), *drawn(counted.where(is_mention), "value", TRAINING_MENTIONS).collect()]
    pairs = {"chain": np.zeros((_OTHER + 1, _OTHER + 1)), "skip": np.zeros((_OTHER + 1, _OTHER + 1))}
    known: Counter[str] = Counter()
    for row in seen:
        if row["part"] == "mention":
            known.update({feature: row["count"] for feature in row["value"].split("\t")})
        else:
            pairs[row["part"]][int(row["value"]), row["label"]] += row["count"]
    place = {f: i for i, f in enumerate(sorted(f for f, n in known.items() if n >= 3))}
    rows = [([place[f] for f in r["value"].split("\t") if f in place], r["label"], r["count"])
            for r in seen if r["part"] == "mention"]
    weights = np.zeros((len(place), _OTHER + 1))
    if rows and place:
        row_of = np.repeat(np.arange(len(rows)), [len(f) for f, _, _ in rows])
        feature = np.concatenate([f for f, _, _ in rows]).astype(int)
        truth = np.eye(_OTHER + 1)[[label for _, label, _ in rows]]
        times = np.array([n for _, _, n in rows], float)[:, None]
        scale = np.bincount(feature, times[row_of, 0], len(place))[:, None] + 1.0
        for _ in range(100):
            score = np.zeros_like(truth)
            np.add.at(score, row_of, weights[feature])
            score = np.exp(score - score.max(axis=1, keepdims=True))
            gap = (truth - score / score.sum(axis=1, keepdims=True)) * times
            step = np.zeros_like(weights)
            np.add.at(step, feature, gap[row_of])
            weights += (step - 0.01 * weights) / scale
    return MentionField({f: weights[i] for f, i in place.items()},
                        _pair_potentials(pairs["chain"]), _pair_potentials(pairs["skip"]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


def scan_column(spark: SparkSession, field: MentionField, text: Column) -> Column:
    """Struct column: number of pattern spans per kind, their digest, and all spans."""
    shared = spark.sparkContext.broadcast((field.weights, field.chain, field.skip))
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        field, rows = MentionField(*shared.value), []
        for text in texts:
            base, more = field.spans(text or "")
            number = Counter(kind for kind, _, _ in base)
            rows.append((*(number[k] for k in KINDS), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + more)))
        return pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans"])

    return scanned(text)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one, named by the first."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document; a null text counts as empty.

    Columns doc_id, n_email, n_ip, n_card, n_phone (spans found by patterns),
    base_sha256 (digest of those) and spans (those and the added ones).
    """
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    return docs.select("doc_id", scan_column(spark, train(docs), F.col("text")).alias("found")).select("doc_id", "found.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same documents with personal data masked in ``text`` and ``n_chars`` brought up to date.

    Null texts stay null. Other columns, and the number of rows, stay as they are.
    """
    field = train(docs)
    shared = spark.sparkContext.broadcast((field.weights, field.chain, field.skip))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        field = MentionField(*shared.value)
        return pd.Series([None if t is None else redact(t, sum(field.spans(t), [])) for t in texts], dtype=object)

    docs = docs.withColumn("text", masked("text"))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs
