"""Personal data in texts: fixed patterns, completed by a skip-chain conditional random field.

Patterns find well-formed email addresses, IP addresses, card and phone numbers.
They miss mentions that are cut up or written loosely, such as a phone number that
is repeated without its plus.  The random field labels every token with a digit or
an at sign (other tokens cannot be any of the four).  Neighbouring tokens share a
potential, and so do tokens of a document, however far apart, that are equal or end
in the same digits, so that all mentions of one number tend to get one label.  Loopy
message passing gives the probabilities.

Where two items stand side by side, a pattern can match both at once and reject
them as too long.  The well-formed items within such a match are features of the
field, by checksum and number of digits, and count as found when it learns.

The field is trained on what the patterns find in a sample of documents.  Half of
these mentions are hidden from it, so form, neighbours and links have to tell what
they are.  It also practises on known numbers repeated in looser writing, beside
unrelated numbers of the same form: only the link tells these apart.  Its spans are
added to those of the patterns and never replace them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import read_table
from weatherlake.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1            # 0 is none
FEATURES = 4096
TRAINING_DOCUMENTS = 5_000         # about as many documents are used, whatever the corpus holds
SURE = 0.9                         # least probability of a span that is added
WELL_FORMED = 6.0                  # weight of a well-formed item before anything is learned
AGREEMENT = 6.0                    # potential of linked tokens with one label before anything is learned
TRAINING_STEPS, ROUNDS = 120, 6

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9@]\S*")
CARD_GROUPS = ((4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4))
LIKE_DIGITS = 8                    # numbers that end in as many equal digits are alike
OTHER_GROUPS = 2                   # short numbers that may stand beside cards written in groups
EDGES = ".,;:!?\"'*#$%&|[]{}<>"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield "email", start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by start, then kind."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _cards_within(match: re.Match) -> list[Span]:
    """The cards in a row of digit groups that is no card as a whole: those that cover most groups."""
    groups = [(match.start() + g.start(), match.start() + g.end(), g[0]) for g in re.finditer("[0-9]+", match[0])]
    sizes = [len(g[2]) for g in groups]
    best, step = [0] * (len(groups) + 1), [0] * len(groups)
    for i in reversed(range(len(groups))):
        best[i] = best[i + 1]
        for n in [1] * (12 <= sizes[i] <= 19) + [len(c) for c in CARD_GROUPS if tuple(sizes[i:i + len(c)]) == c]:
            if n + best[i + n] > best[i] and _luhn("".join(g[2] for g in groups[i:i + n])):
                best[i], step[i] = n + best[i + n], n
    cards, i = [], 0
    while i < len(groups):
        # a long list of short numbers passes the checksum here and there by chance
        if step[i] == 1 or step[i] and len(groups) - best[0] <= OTHER_GROUPS:
            cards.append(("card", groups[i][0], groups[i + step[i] - 1][1]))
        i += max(1, step[i])
    return cards


class Covered:
    """The places that spans cover, for looking up many others among them."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        k = bisect_right(self.ends, start)
        return k < len(self.starts) and self.starts[k] < end


def swallowed_spans(text: str, found: list[Span]) -> list[Span]:
    """Well-formed cards and phones within longer matches that the patterns reject, by start."""
    whole, covered = set(found), Covered(found)
    spans = [s for m in CARD.finditer(text) if m.end() - m.start() > 12 and ("card", *m.span()) not in whole
             for s in _cards_within(m) if not covered.meets(*s[1:])]
    covered = Covered(found + spans)
    for m in PHONE.finditer(text):
        if sum(c.isdigit() for c in m[0]) > 15:
            # as many whole words as can belong to one number, up to the next item
            end, digits = 0, 0
            for word in re.finditer(r"\S+", m[0]):
                digits += sum(c.isdigit() for c in word[0])
                if digits > 15 or covered.meets(m.start() + word.start(), m.start() + word.end()):
                    break
                end = m.start() + word.start() + len(word[0].rstrip("().-")) if digits >= 9 else 0
            if end:
                spans.append(("phone", m.start(), end))
    return sorted(spans, key=lambda s: s[1])


@dataclass
class Graph:
    """Tokens of several documents and the pairs that share a potential."""
    spans: np.ndarray      # (tokens, 3): document, start, end
    features: np.ndarray   # (tokens, features of each)
    chain: np.ndarray      # (pairs, 2): neighbours in a text
    skip: np.ndarray       # (pairs, 2): a token and the last one like it
    labels: np.ndarray     # what the patterns say
    within: np.ndarray | None = None               # labels of items within rejected matches
    items: list[list[Span]] | None = None          # these items, by document


def _spans_at(spans: list[Span], first: int, start: int, end: int) -> tuple[Span | None, int]:
    """The span that the token from ``start`` to ``end`` lies in, and the first one that does not end before it."""
    while first < len(spans) and spans[first][2] <= start:
        first += 1
    return next((s for s in spans[first:first + 4] if s[1] < end and s[2] > start), None), first


def _label(span: Span | None) -> int:
    return KINDS.index(span[0]) + 1 if span else 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def build_graph(texts: list[str], found: list[list[Span]]) -> Graph:
    tokens, features, chain, skip, labels, within, items = [], [], [], [], [], [], []
    for doc, (text, spans) in enumerate(zip(texts, found)):
        last: dict[str, int] = {}
        done, k, j = 0, 0, 0
        items.append(swallowed_spans(text, spans) if TOKEN.search(text) else [])
        for m in TOKEN.finditer(text):
            start, end = m.span()
            while start > done and not text[start - 1].isspace():
                start -= 1
            gap, done = text[done:start], end
            core = text[start:end].strip(EDGES)
            if not core:
                continue
            start = text.index(core, start)
            here, shape = len(tokens), re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core[:40]))
            brief = re.sub(r"(.)\1+", r"\1", shape)
            tokens.append((doc, start, start + len(core)))
            known, k = _spans_at(spans, k, start, start + len(core))
            item, j = _spans_at(items[doc], j, start, start + len(core))
            label, inner = _label(known), _label(item)
            labels.append(label)
            within.append(0 if label else inner)
            features.append([crc32(f"{n}{x}".encode()) % (FEATURES - LABELS) for n, x in enumerate(
                (shape, brief, f"{brief[:2]}{min(len(core), 40)}", "@" in core))] + [FEATURES - LABELS + (label or inner)])
            if here and tokens[here - 1][0] == doc and not gap.strip():
                chain.append((here - 1, here))
            # a number in several words counts as one for its likeness to others
            number = known or item
            number = number if number and number[0] in ("card", "phone") else ("", start, start + len(core))
            digits = "" if known and known[0] in ("email", "ip") else _digits(text[number[1]:number[2]])
            alike = {core.lower(), digits[-LIKE_DIGITS:] if len(digits) > 4 else core.lower()}
            skip += [(t, here) for t in {last[key] for key in alike if key in last} if tokens[t][2] <= number[1]]
            last |= dict.fromkeys(alike, here)
    pairs = lambda x: np.array(x, dtype=np.int64).reshape(-1, 2)
    return Graph(np.array(tokens, dtype=np.int64).reshape(-1, 3), np.array(features, dtype=np.int64).reshape(-1, 5),
                 pairs(chain), pairs(skip), np.array(labels, dtype=np.int64), np.array(within, dtype=np.int64), items)


@dataclass
class Field:
    weights: np.ndarray    # (features, labels)
    chain: np.ndarray      # (labels, labels)
    skip: np.ndarray


def _shares(x: np.ndarray, axes=-1) -> np.ndarray:
    x = np.exp(x - x.max(axis=axes, keepdims=True))
    return x / x.sum(axis=axes, keepdims=True)


def _messages(field: Field, graph: Graph) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loopy message passing: beliefs of tokens, and what each pair's second token told the first and the reverse."""
    own = field.weights[graph.features].sum(axis=1)
    a, b = np.concatenate((graph.chain, graph.skip)).T
    n, chain, skip = len(graph.chain), np.exp(field.chain), np.exp(field.skip)
    passed = lambda x, chain, skip: np.log(np.concatenate((x[:n] @ chain, x[n:] @ skip)) + 1e-30)
    to_a, to_b = np.zeros((len(a), LABELS)), np.zeros((len(a), LABELS))
    belief = own
    for _ in range(ROUNDS if len(a) else 0):
        new_b = passed(_shares(belief[a] - to_a), chain, skip)
        new_a = passed(_shares(belief[b] - to_b), chain.T, skip.T)
        to_a, to_b = (to_a + new_a) / 2, (to_b + new_b) / 2
        belief = own.copy()
        np.add.at(belief, a, to_a)
        np.add.at(belief, b, to_b)
    return belief, to_a, to_b


def marginals(field: Field, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of tokens and of pairs (chain pairs first)."""
    belief, to_a, to_b = _messages(field, graph)
    a, b = np.concatenate((graph.chain, graph.skip)).T
    both = (belief[a] - to_a)[:, :, None] + (belief[b] - to_b)[:, None, :]
    both[:len(graph.chain)] += field.chain
    both[len(graph.chain):] += field.skip
    return _shares(belief), _shares(both, (1, 2)) if len(a) else both


def practice(texts: list[str], found: list[list[Span]]) -> tuple[list[str], list[list[Span]]]:
    """Short texts that repeat each known number in looser writing, with the place of the repeat.

    An unrelated number of the same form follows, twice.
    """
    numbers = sorted({(kind, text[start:end]) for text, spans in zip(texts, found) for kind, start, end in spans
                      if kind in ("card", "phone")})
    short, repeats = [], []
    for k, (kind, number) in enumerate(numbers):
        digits = _digits(number)
        groups = re.findall("[0-9]+", number) if " " in number or "-" in number else re.findall("[0-9]{1,4}", digits)
        for loose in {digits, digits[-10:] if kind == "phone" else digits, ".".join(groups), "/".join(groups)}:
            other = re.sub("[0-9]", lambda d: str((int(d[0]) * 7 + d.start() + k) % 10), loose)
            short.append(f"{number} or {loose} but {other} and {other}")
            repeats.append([(kind, len(number) + 4, len(number) + 4 + len(loose))])
    return short, repeats


def fit(docs: DataFrame) -> Field:
    """Learn from a sample of the different texts that hold a digit or an at sign."""
    docs = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    share = TRAINING_DOCUMENTS / max(1, docs.count())
    texts = (docs.where(F.crc32("text") % 1_000_000 < share * 1_000_000).distinct()
             .toArrow().column("text").to_pylist())
    return learn(sorted(texts))


def learn(texts: list[str]) -> Field:
    """The random field that fits what the patterns find in the texts, half of it hidden."""
    true_spans = [pattern_spans(t) for t in texts]
    shown = [[s for s in spans if " " in text[s[1]:s[2]] or crc32(f"{s[1]}{text[s[1]:s[2]]}".encode()) % 2]
             for text, spans in zip(texts, true_spans)]
    short, repeats = practice(texts, true_spans)
    known_short = [pattern_spans(t) for t in short]
    graph = build_graph(texts + short, shown + known_short)
    known = np.zeros((FEATURES, LABELS))   # what holds for kinds that the sample lacks
    known[FEATURES - LABELS + 1:, 1:] = WELL_FORMED * np.eye(LABELS - 1)
    field = Field(known.copy(), np.zeros((LABELS, LABELS)), AGREEMENT * np.eye(LABELS))
    if not len(graph.labels):
        return field
    answers, at, doc_before = true_spans + [sorted(a + b, key=lambda s: s[1]) for a, b in zip(known_short, repeats)], 0, -1
    labels = graph.labels + graph.within
    for i, (doc, start, end) in enumerate(graph.spans.tolist()):
        span, at = _spans_at(answers[doc], at if doc == doc_before else 0, start, end)
        labels[i], doc_before = labels[i] or _label(span), doc
    true, pairs = np.eye(LABELS)[labels], np.concatenate((graph.chain, graph.skip))
    true_pairs = true[pairs[:, 0]][:, :, None] * true[pairs[:, 1]][:, None, :]
    squares = [np.full_like(x, 1e-8) for x in (field.weights, field.chain, field.skip)]
    for _ in range(TRAINING_STEPS):
        one, two = marginals(field, graph)
        rise = np.zeros_like(field.weights)
        np.add.at(rise, graph.features.ravel(), np.repeat(true - one, graph.features.shape[1], axis=0))
        miss, n = true_pairs - two, len(graph.chain)
        # links say only that labels agree: no kind gains by being repeated often, as dates in a log are
        agree = np.trace(miss[n:].sum(axis=0)) * np.eye(LABELS)
        for k, (x, g, rest) in enumerate(((field.weights, rise, known), (field.chain, miss[:n].sum(axis=0), 0),
                                          (field.skip, agree, 0))):
            g = g - 0.02 * (x - rest)
            squares[k] += g * g
            x += 0.3 * g / np.sqrt(squares[k])
    return field


def added_spans(field: Field, texts: list[str], found: list[list[Span]]) -> list[list[Span]]:
    """What the random field finds beside the patterns' spans.

    Well-formed items keep their own bounds; other equal neighbours form one span.
    """
    graph = build_graph(texts, found)
    more: list[list[Span]] = [[] for _ in texts]
    if not len(graph.labels):
        return more
    chance = _shares(_messages(field, graph)[0])
    label, joined, last, at, doc_before = chance.argmax(axis=1), set(graph.chain[:, 1].tolist()), -2, 0, -1
    for i in np.flatnonzero((label > 0) & (chance.max(axis=1) >= SURE) & (graph.labels == 0)).tolist():
        doc, start, end = graph.spans[i].tolist()
        kind = KINDS[label[i] - 1]
        if graph.within[i] == label[i]:
            items = graph.items[doc]
            _, at = _spans_at(items, at if doc == doc_before else 0, start, end)
            doc_before = doc
            more[doc] += [s for s in takewhile(lambda s: s[1] < end, (items[k] for k in range(at, len(items))))
                          if s[0] == kind and s[2] > start and s not in more[doc][-4:]]
            continue
        if last == i - 1 and i in joined and more[doc] and more[doc][-1][0] == kind:
            start = more[doc].pop()[1]
        more[doc].append((kind, start, end))
        last = i
    return more


def find_spans(field: Field, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
    """The patterns' spans and the added ones of each text."""
    texts = [t or "" for t in texts.to_pylist()]
    found = [pattern_spans(t) if TOKEN.search(t) else [] for t in texts]
    return found, added_spans(field, texts, found)


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_data(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Spans of personal data: ``doc_id``, ``found`` by patterns and ``added`` by the random field.

    Places count code points from 0, ends are exclusive.  A null or empty text
    has no spans, repeated rows have the same ones, other columns are ignored.
    """
    field = field or fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found, added = find_spans(field, batch.column("text"))
                rows = lambda spans: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x]
                                               for x in spans], _SPANS)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows(found), rows(added)],
                                                 names=["doc_id", "found", "added"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, found {SPANS}, added {SPANS}")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with each span in ``text`` replaced by its kind, such as ``<email>``.

    Of overlapping spans the first, then longest, is named and all are removed.
    ``n_chars``, if there, is set to the new length.
    """
    field = fit(docs)

    def cleaned(text: str | None, spans: list[Span]) -> str | None:
        if not spans:
            return text
        parts, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                found, added = find_spans(field, batch.column("text"))
                texts = [cleaned(t, a + b) for t, a, b in zip(batch.column("text").to_pylist(), found, added)]
                yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    clean = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.length("text").cast(kind))
    return clean


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of the patterns' spans, and all spans."""
    spans = personal_data(read_table(spark, sf_dir, "documents"))
    rank = F.array(*[F.lit(k) for k in KINDS])
    merged = F.array_sort(F.transform(F.concat("found", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return spans.select(
        "doc_id", *[_number("found", k).alias(f"n_{k}") for k in KINDS],
        F.sha2(_joined(F.col("found")), 256).alias("base_sha256"), _joined(merged).alias("spans"))
