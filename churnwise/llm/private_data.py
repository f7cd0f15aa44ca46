"""Personal data in texts: certain formats by rule, loosely written ones by boosted trees.

Email addresses, IP addresses, payment cards and international phone numbers that pass
their checks are always reported. Wider generators propose every run of digits and every
address-like span; boosted trees score them by their format and surroundings. They learn from the proposals that the
checks confirm, and from the same data written in ways that no check accepts. Proposals above a threshold, set on rows kept
from training so that ``PRECISION`` of those above it are confirmed, are reported as well.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.session import freeze, ship_package

KINDS = ("email", "ip", "card", "phone", "number", "address")
PRECISION = 0.95
TREES, DEPTH = 10, 3

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Everything with digits that is looked for lies in such a run.
DIGIT_RUN = re.compile(r"[0-9+(][0-9 ().+-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])+")
AT = re.compile(r"@|[(\[]at[)\]]")
NAME = re.compile(r"[\w.%+-]")
HOST = re.compile(r" ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]++)*+")


class Span(NamedTuple):
    start: int
    end: int
    kind: int


class Trees(NamedTuple):
    """Boosted trees as (feature, threshold, left, right) or leaf values, with their weights."""

    trees: list
    weights: list[float]
    threshold: float


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[Span]:
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            out.append(Span(start, done, 0))
        at = text.find("@", max(at + 1, done))
    return out


def checked_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans that pass their format's check, by start and kind, and the runs of digits they were sought in."""
    out, runs = emails(text), []
    for run in DIGIT_RUN.finditer(text):
        begin, end = run.span()
        runs.append((begin, end))
        for m in IP.finditer(text, begin, end):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                out.append(Span(*m.span(), 1))
        for m in CARD.finditer(text, begin, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                out.append(Span(*m.span(), 2))
        for m in PHONE.finditer(text, begin, end):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append(Span(*m.span(), 3))
    return sorted(out, key=lambda s: (s.start, s.kind)), runs


def proposals(text: str, runs: list[tuple[int, int]]) -> list[Span]:
    """Runs of at least 7 digits however written, and anything around an at sign."""
    out = [Span(*m.span(), 4) for begin, end in runs for m in NUMBER.finditer(text, begin, end) if sum(map(str.isdigit, m[0])) >= 7]
    for at in AT.finditer(text):
        host = HOST.match(text, at.end())
        end = start = at.start() - (text[at.start() - 1 : at.start()] == " ")
        while host and start > 0 and NAME.match(text, start - 1):
            start -= 1
        if start < end:
            out.append(Span(start, host.end(), 5))
    return out


def rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """``text`` with its confirmed addresses and telephone numbers in forms that no check accepts, and where these are.

    An address gets words for its signs; a number loses its plus sign and, every second time, has its first digits in brackets.
    """
    parts, places, done, size = [], [], 0, 0
    for k, span in enumerate(s for s in spans if s.kind in (0, 3)):
        if span.start < done:
            continue
        own = text[span.start : span.end]
        if span.kind == 0:
            own = own.replace("@", (" [at] ", "(at)")[k % 2]).replace(".", (" [dot] ", ".")[k % 2])
        else:
            own = own[1:] if k % 2 else re.sub("^([0-9]{1,3})", r"(\1) ", own[1:])
        parts += [text[done : span.start], own]
        size += span.start - done
        places.append(Span(size, size + len(own), span.kind))
        size += len(own)
        done = span.end
    return "".join([*parts, text[done:]]), places


def span_features(text: str, span: Span) -> list[float]:
    """Format of the span and of the characters next to it."""
    own, before, after = text[span.start : span.end], text[max(0, span.start - 12) : span.start], text[span.end : span.end + 2]
    groups = [len(g) for g in re.findall("[0-9]+", own)] or [0]
    return [
        float(x) for x in (
            span.kind, min(len(own), 200), sum(groups), len(groups), max(groups), groups[0], groups[-1], own[0] == "+", own.count("("), own.count("-"), own.count("."),
            own.count(" "), sum(map(str.isalpha, own)), "@" in own, before[-1:].isalnum(), before[-1:].isspace(), any(c in before for c in ":=#"), after[:1].isalnum(), after[:1].isspace(),
        )
    ]


class Cover:
    """Which characters some spans, given by their start, cover."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for span in spans:
            if self.ends and span.start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], span.end)
            else:
                self.starts.append(span.start)
                self.ends.append(span.end)

    def meets(self, span: Span) -> bool:
        at = bisect_right(self.ends, span.start)
        return at < len(self.ends) and self.starts[at] < span.end


def _training_rows(batches):
    for batch in batches:
        features, label, kept = [], [], []
        for text in batch.column("text"):
            text = text.as_py()
            checked, runs = checked_spans(text)
            changed, places = rewritten(text, checked)
            for source, spans, known in ((text, proposals(text, runs), Cover(checked)), (changed, proposals(changed, checked_spans(changed)[1]) if places else [], Cover(places))):
                for span in spans:
                    if source is text or known.meets(span):
                        features.append(span_features(source, span))
                        label.append(float(known.meets(span)))
                        kept.append(crc32(text.encode()) % 4 == 0)
        yield pa.RecordBatch.from_pydict({"features": pa.array(features, pa.list_(pa.float64())), "label": pa.array(label, pa.float64()), "kept": pa.array(kept, pa.bool_())})


def fit_trees(docs: DataFrame) -> Trees | None:
    """Trees for the proposals in all texts.

    Proposals that the checks confirm are examples of personal data, and so are the same addresses and numbers :func:`rewritten`.
    A quarter of the texts is kept from the trees, to set the threshold on. Examples with the same features are counted and
    learned as one with that weight.
    None if the checks confirm all of the proposals or none, or there are too few to learn from.
    """
    ship_package(docs.sparkSession)
    examples = docs.select("text").where(F.col("text").isNotNull()).mapInArrow(_training_rows, "features array<double>, label double, kept boolean")
    rows = freeze(examples.groupBy("features", "label", "kept").agg(F.count(F.lit(1)).cast("double").alias("n")))
    rows = rows.withColumn("vector", array_to_vector("features"))
    counts = {(r.kept, r.label): r["count"] for r in rows.groupBy("kept", "label").count().collect()}
    if min(counts.get((kept, label), 0) for kept in (True, False) for label in (0.0, 1.0)) < 1:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(rows.where(~F.col("kept")))
    level = F.round(vector_to_array("probability")[1], 2)
    levels = model.transform(rows.where("kept")).groupBy(level.alias("level")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    threshold, right, total = 2.0, 0.0, 0
    for row in levels:
        right, total = right + row.right, total + row.n
        if right >= PRECISION * total:
            threshold = row.level - 0.005
    return Trees([_tree(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights), threshold)


def _tree(node):
    if node.subtreeDepth() == 0:
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def probability(model: Trees, features: list[float]) -> float:
    """Chance that a proposal is personal data: the logistic function of twice the trees' sum."""
    total = 0.0
    for node, weight in zip(model.trees, model.weights):
        while isinstance(node, tuple):
            feature, threshold, left, right = node
            node = left if features[feature] <= threshold else right
        total += weight * node
    return 1 / (1 + 2.718281828459045 ** max(-60.0, min(60.0, -2 * total)))


def find_spans(text: str, model: Trees | None) -> tuple[list[Span], list[Span]]:
    """Checked spans, and those that the trees add."""
    checked, runs = checked_spans(text)
    added: list[Span] = []
    known = Cover(checked)
    for span in proposals(text, runs) if model else ():
        apart = not added or span.start >= added[-1].end or span.end <= added[-1].start
        if apart and not known.meets(span) and probability(model, span_features(text, span)) >= model.threshold:
            added.append(span)
    return checked, added


def private_spans(text: Column, model: Trees | None) -> Column:
    """Struct of ``checked`` and ``added``, arrays of (start, end, kind) in characters, end exclusive.

    The whole text is searched. A null or empty text has no spans.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    @F.arrow_udf("struct<checked: array<struct<start: int, end: int, kind: string>>, added: array<struct<start: int, end: int, kind: string>>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [find_spans(t.as_py() or "", model) for t in texts]
        columns = [pa.array([[{"start": s.start, "end": s.end, "kind": KINDS[s.kind]} for s in f[k]] for f in found], span) for k in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["checked", "added"])

    return find.asNondeterministic()(text)
