"""Personal data in texts, found by weak supervision.

Spans in the four strict formats (e-mail, IP address, payment card, international phone number) always count.
Looser candidates are judged: a pattern labeler, a gazetteer labeler and a context labeler each vote yes, no or
abstain.  Spark counts the vote patterns of all documents; expectation-maximisation on these counts estimates
how reliable each labeler is, and for each kind a logistic span classifier is fitted to the resulting
probabilities.  The number of patterns is bounded by the votes and shapes that exist, not by the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipfolio.llm.texts import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = 3
SHAPES = 4
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NATIONAL = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")
SPELLED_EMAIL = re.compile(r"(?i)(?<![\w.])[a-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[a-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,63}){1,4}")
OPAQUE = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*[0-9])[A-Za-z0-9_/+-]{20,}")

# Beginnings of known issuers' card numbers, access keys and area codes never given to subscribers, and ends of
# common mail domains.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = ("AKIA", "ghp_", "gho_", "sk-", "sk_", "xoxb-", "xoxp-", "glpat-", "AIza", "eyJ")
UNUSED_AREAS = ("0", "1")
MAIL_ENDS = ("com", "de", "edu", "es", "fr", "gov", "net", "org", "uk")
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|write|reach)\b"),
    "ip": re.compile(r"(?i)\b(ip|address|host|server|from)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|credit|payment|cvv)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|mobile|cell|fax|whatsapp)\b"),
    "secret": re.compile(r"(?i)(token|secret|passw(or)?d|pwd|api[_-]?key|access[_-]?key|credential)\b[\"']?\s*[:=]"),
}
OTHER_MEANING = re.compile(r"(?i)\b(isbn|issn|version|order|invoice|part|serial|sha-?(1|256)|md5|commit|checksum|digest)\b")
CONTEXT_CHARS = 32
PENALTY = 0.01


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in DOMAIN.finditer(text):
        before = text[max(done, text.rfind("@", done, m.start()) + 1):m.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local:
            yield m.start() - local, m.end()
            done = m.end()


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                yield at, end
            at = end + 1


def _strict(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans in the strict formats.  Matches run from left to right for each kind; one that fails its check is
    dropped and not searched again."""
    yield from (("email", *s) for s in _emails(text))
    yield from (("ip", *s) for s in _addresses(text))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                yield "card", m.start(), m.end()
    for m in INTERNATIONAL.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()


def _vote(yes: bool, no: bool) -> int:
    """0 abstain, 1 no, 2 yes."""
    return 2 if yes else int(no)


def _judge(kind: str, found: str, before: str) -> int:
    """Pattern number of a candidate: kind, the labelers' votes and a coarse shape."""
    digits = sum(c.isdigit() for c in found)
    if kind == "secret":
        mixed = digits >= 4 and len(found) - digits >= 4
        pattern, gazetteer = _vote(mixed and len(set(found)) >= 10, digits < 3 and not found.isupper()), _vote(found.startswith(KEY_PREFIXES), False)
    elif kind == "card":
        plain = re.sub(r"\D", "", found)
        pattern, gazetteer = _vote(_luhn(plain), True), _vote(False, not plain.startswith(CARD_PREFIXES))
    elif kind == "phone":
        area = found.lstrip("(")[:1]
        pattern, gazetteer = _vote("(" in found or found.count("-") == 2, found.count(".") == 1), _vote(False, area in UNUSED_AREAS)
    else:
        pattern, gazetteer = _vote("dot" in found.lower(), False), _vote(found.lower().endswith(MAIL_ENDS), True)
    context = _vote(bool(CONTEXT[kind].search(before)), bool(OTHER_MEANING.search(before)))
    number = KINDS.index(kind)
    for vote in (pattern, gazetteer, context):
        number = 3 * number + vote
    return SHAPES * number + min(len(found) // 16, SHAPES - 1)


def _loose(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int]]:
    """Candidates beyond the strict formats, with their pattern numbers; none overlaps a span before it."""
    used = sorted((a, b) for _, a, b in taken)
    starts = [a for a, _ in used]
    for kind, pattern in (("secret", OPAQUE), ("phone", NATIONAL), ("card", DIGITS), ("email", SPELLED_EMAIL)):
        for m in pattern.finditer(text) if kind != "email" or "at" in text and re.search(r"(?i)[\[(]at[\])]", text) else ():
            a, b = m.span()
            if kind == "card" and not 13 <= b - a - m[0].count(" ") - m[0].count("-") <= 19:
                continue
            at = bisect_left(starts, b)
            if at and max(e for _, e in used[max(0, at - len(KINDS)):at]) > a:
                continue
            used.insert(at, (a, b))
            starts.insert(at, a)
            yield kind, a, b, _judge(kind, m[0], text[max(0, a - CONTEXT_CHARS):a])


HINT = re.compile(r"[0-9@]|(?i:[\[(]at[\])])")


def vote_patterns(text: Column) -> Column:
    """Pattern numbers of the candidates that need a judgement."""
    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([[c[3] for c in _loose(t, list(_strict(t)))] if HINT.search(t) else []
                         for t in (x.as_py() or "" for x in texts)], pa.list_(pa.int32()))

    return of(text)


@dataclass(frozen=True)
class SpanModel:
    """``accepted``: pattern numbers that count as personal data; ``reliability``: for each kind and labeler the
    estimated share of right votes."""

    accepted: frozenset[int]
    reliability: dict[tuple[str, int], float]


def _votes(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shape, rest = patterns % SHAPES, patterns // SHAPES
    votes = np.stack([rest // 9 % 3, rest // 3 % 3, rest % 3], axis=1)
    return rest // 27, votes, shape


def _estimate(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote counts of one kind: the probability of each row to be personal data, and
    each labeler's share of right votes.  Abstaining says nothing, and no labeler is taken to be worse than chance, so a
    yes never counts against a candidate; nor does it help one that most others of its kind are personal data."""
    sign = (votes == 2).astype(float) - (votes == 1)
    truth = 1 / (1 + np.exp(0.5 - sign.sum(1)))
    for _ in range(rounds):
        agreed = (n[:, None] * np.where(sign > 0, truth[:, None], 1 - truth[:, None]) * (sign != 0)).sum(0)
        right = np.maximum((agreed + 2) / ((n[:, None] * (sign != 0)).sum(0) + 2.5), 0.5)
        prior = ((n * truth).sum() + 1) / (n.sum() + 2)
        logit = np.minimum(np.log(prior / (1 - prior)), 0) + sign @ np.log(right / (1 - right))
        truth = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
    return truth, right


def _classify(votes: np.ndarray, shape: np.ndarray, truth: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic regression on votes and shape for the candidates of one kind, fitted to the estimated probabilities by
    Newton steps.  The penalty is worth a fixed part of one candidate, so frequent patterns do not outweigh rare ones."""
    x = np.concatenate([np.ones((len(n), 1)), *[np.eye(3)[votes[:, k]][:, 1:] for k in range(LABELERS)], np.eye(SHAPES)[shape][:, 1:]], axis=1)

    def loss(w: np.ndarray) -> float:
        return float((n * (np.logaddexp(0, x @ w) - truth * (x @ w))).sum() + PENALTY / 2 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (n * (p - truth)) + PENALTY * w
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + PENALTY * np.eye(len(w)), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))


def train_span_model(docs: DataFrame) -> SpanModel:
    """The classifier of loose candidates, from the votes in all of ``docs`` (text)."""
    counts = (docs.select(F.explode(vote_patterns(F.col("text"))).alias("pattern")).groupBy("pattern").count()
              .orderBy("pattern").toPandas())
    if counts.empty:
        return SpanModel(frozenset(), {})
    patterns, n = counts["pattern"].to_numpy(), counts["count"].to_numpy(float)
    kind, votes, shape = _votes(patterns)
    voted = votes.any(1)  # nothing speaks for the other candidates
    accepted, reliability = [], {}
    for k in np.unique(kind[voted]):
        own = voted & (kind == k)
        truth, right = _estimate(votes[own], n[own])
        accepted += patterns[own][_classify(votes[own], shape[own], truth, n[own]) > 0.5].tolist()
        reliability.update({(KINDS[k], i): float(r) for i, r in enumerate(right)})
    return SpanModel(frozenset(accepted), reliability)


def _spans(text: str, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """All spans by start, then kind."""
    if not HINT.search(text):
        return []
    strict = list(_strict(text))
    found = [(*s, True) for s in strict] + [(*c[:3], False) for c in _loose(text, strict) if c[3] in model.accepted]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Spans of personal data in code points, end exclusive.  ``strict`` marks the four strict formats.  A null text
    has none."""
    @F.arrow_udf(SPANS)
    def of(texts: pa.Array) -> pa.Array:
        spans = [[dict(zip(("kind", "start", "end", "strict"), s, strict=True)) for s in _spans(t.as_py() or "", model)] for t in texts]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                   ("strict", pa.bool_())])))

    return of(text)


def _redact(text: str | None, model: SpanModel) -> str | None:
    out, done = [], 0
    for kind, start, end, _ in _spans(text or "", model):
        if end > done:
            out += [text[done:start], f"[{kind.upper()}]"]
            done = end
    return "".join([*out, text[done:]]) if out else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by the kind in brackets, such as ``[EMAIL]``; all rows and columns stay,
    and n_chars follows the text."""
    model = train_span_model(docs)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([_redact(t.as_py(), model) for t in texts], pa.string())

    out = docs.withColumn("text", redacted("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), train_span_model(docs)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("doc_id", *map(count_of, KINDS[:4]),
                        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
