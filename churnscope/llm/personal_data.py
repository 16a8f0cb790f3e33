"""Personal data in texts: strict patterns, and boosted trees for what is written in other ways.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
form are always found. Looser generators also propose spans that only resemble
one, such as a phone number without its country code or an address with
"(at)". Boosted trees judge each proposal by its format and surroundings.

No text comes with marked personal data, so the trees learn from what the
strict patterns found: each such span, rewritten in one of the other ways, is
an example of personal data, and the proposals of ordinary text are examples of
the opposite. Proposals that may well be personal data are no examples: those
that are in the usual form once the disguise is undone, and numbers laid out
like a phone number without its country code. The trees learn from four fifths
of all examples. On the other fifth, the lowest threshold is chosen for each kind
of data at which ``LEAST_PRECISION`` of the accepted examples are personal data.

Spans are counted in code points, ends are exclusive. Defined results: a null
text is empty and holds no span. Repeated rows are judged each; further
columns are ignored. No proposal is accepted of a kind without strict spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.linking import saved, sized
from churnscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LEAST_PRECISION = 0.98
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_PROPOSALS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}( ?(\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,5}"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}( ?[(\[]?(\.|dot)[)\]]? ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}([ ./_-]{0,2}[0-9]{3,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(00[ (]{0,2}|\( ?)?[0-9]{2,4}[ )./-]{0,3}[0-9]{3,4}[ ./-]?[0-9]{3,4}(?![0-9])"),
}
_HINTS = re.compile(r"(?i)mail|phone|tel|call|card|visa|contact|server|host|address")
_SPAN = "struct<kind:int,start:int,end:int,features:array<double>,disguised:boolean>"
_LAYOUT = (1, 2, 4, 5, 6, 9, 10, 11, 12, 13, 14)   # the features that tell how a number is written


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything in its usual form, by kind and start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _NAME:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            found.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


def _apart(spans: list[tuple[int, int, int]], from_spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of the spans (kind, start, end) that share no character with any of the others."""
    others = sorted((start, end) for _, start, end in from_spans)
    starts, reached = [start for start, _ in others], list(accumulate((end for _, end in others), max))
    before = ((span, bisect_left(starts, span[2])) for span in spans)
    return [span for span, n in before if not n or reached[n - 1] <= span[1]]


def _features(kind: int, before: str, span: str, after: str) -> list[float]:
    digits = re.sub("[^0-9]", "", span)
    groups = re.findall("[0-9]+", span)
    return [float(x) for x in (
        kind, len(span), len(digits), len(set(digits)), len(groups), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        max((int(group[-4:]) for group in groups), default=0), len(digits) > 1 and _luhn(digits), "(" in span, span.count("-"), span.count("."), span.count(" "),
        before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "=:#/_-\"'" and before != "", bool(_HINTS.search(before)))]


def _rewritten(kind: int, span: str) -> str:
    """The same data in a form that the strict patterns miss."""
    if kind == 0:
        return span.replace("@", " (at) ")
    if kind == 1:
        return span.replace(".", "[.]")
    if kind == 2:
        digits = re.sub("[^0-9]", "", span)
        return ".".join(digits[k:k + 4] for k in range(0, len(digits), 4))
    return re.sub(r"^\+[0-9]{1,3}[ .-]?(?=.{7})", "", span)


def _disguised(kind: int, span: str) -> bool:
    """Whether a proposal is in the usual form once its disguise is undone; phone numbers have none to undo."""
    if kind == 0:
        span = re.sub(r" ?[(\[]dot[)\]] ?", ".", re.sub(r" ?[(\[]at[)\]] ?", "@", span))
    elif kind == 1:
        span = re.sub(r" ?([(\[](\.|dot)[)\]]|dot) ?", ".", span)
    elif kind == 2:
        span = re.sub("[^0-9]", "", span)
    return any(found == kind for found, *_ in strict_spans(span))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, strict spans, proposals and rewritten examples of each text."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("features", pa.list_(pa.float64())), ("disguised", pa.bool_())]))
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            block, columns = batch.slice(first, 500), ([], [], [])
            for text in block.column(1).to_pylist():
                text = text or ""
                strict = strict_spans(text)
                context = lambda a, b: (text[max(0, a - 20):a], text[a:b], text[b:b + 5])
                proposed = [(k, *match.span()) for k, name in enumerate(KINDS) for match in _PROPOSALS[name].finditer(text)]
                columns[0].append([(k, a, b, None, None) for k, a, b in strict])
                columns[1].append([(k, a, b, _features(k, *context(a, b)), _disguised(k, text[a:b])) for k, a, b in _apart(proposed, strict)])
                columns[2].append([(k, a, b, _features(k, before, _rewritten(k, span), after), True) for k, a, b in strict for before, span, after in [context(a, b)]])
            rows = [[[dict(zip(("kind", "start", "end", "features", "disguised"), span)) for span in spans] for spans in column] for column in columns]
            yield pa.RecordBatch.from_arrays([block.column(0), *(pa.array(column, kind) for column in rows)], ["doc_id", "strict", "proposed", "rewritten"])


def _accepted(found: DataFrame) -> DataFrame | None:
    """row and span of the proposals that the trees take for personal data."""
    def examples(spans: DataFrame, label: float) -> DataFrame:
        return spans.select("span.kind", "span.features", F.lit(label).alias("label"), F.xxhash64("row", "span.start", "span.kind").alias("order"))

    spans = lambda column: found.select("row", F.explode(column).alias("span"))
    layout = lambda features: F.concat_ws(" ", *(F.get(features, F.lit(k)).cast("string") for k in _LAYOUT)).alias("layout")
    right = examples(spans("rewritten"), 1.0)
    phones = saved(right.where(F.col("kind") == KINDS.index("phone")).select("kind", layout("features")).distinct(), "phone-layouts")
    wrong = (spans("proposed").where("not span.disguised").select("*", "span.kind", layout("span.features"))
             .join(sized(phones, 100), ["kind", "layout"], "left_anti"))
    both = saved(right.union(examples(wrong, 0.0)).withColumn("features", array_to_vector("features")), "examples")
    fitted, judged = both.where("order % 5 <> 0"), both.where("order % 5 = 0")
    if fitted.where("label = 1").isEmpty():
        return None
    model = GBTClassifier(maxIter=15, maxDepth=4, minInstancesPerNode=10, seed=1).fit(fitted)
    chance = vector_to_array("probability")[1]
    counts = (model.transform(judged).groupBy("kind", F.floor(chance * 100).alias("percent")).agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect())
    thresholds = []
    for kind in range(len(KINDS)):
        threshold, right, n = 101, 0, 0
        for row in sorted((row for row in counts if row.kind == kind), key=lambda row: -row.percent):
            right, n = right + row.right, n + row.n
            if right >= LEAST_PRECISION * n and row.percent >= 50:
                threshold = row.percent
        thresholds.append(threshold)
    return (model.transform(spans("proposed").withColumn("features", array_to_vector("span.features")))
            .where(chance * 100 >= F.get(F.lit(thresholds), F.col("span.kind"))).select("row", "span"))


def personal_data(documents: DataFrame) -> DataFrame:
    """documents (doc_id, text) with strict and added: arrays of kind, start and end."""
    found = saved(documents.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(_find, f"doc_id long, strict array<{_SPAN}>, proposed array<{_SPAN}>, rewritten array<{_SPAN}>")
                  .withColumn("row", F.monotonically_increasing_id()), "spans")
    plain = lambda spans: F.transform(spans, lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    accepted = _accepted(found)
    if accepted is None:
        return found.select("doc_id", plain("strict").alias("strict"), F.slice(plain("strict"), 1, 0).alias("added"))
    added = accepted.groupBy("row").agg(F.collect_list("span").alias("added"))   # no more than one text's proposals
    return (found.join(added, "row", "left")
            .select("doc_id", plain("strict").alias("strict"), plain(F.coalesce("added", F.slice("proposed", 1, 0))).alias("added")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a checksum of the strict spans, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda span: F.concat_ws(
        ":", F.get(F.lit(list(KINDS)), span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")
    counts = [F.expr(f"bigint(size(filter(strict, span -> span.kind = {k})))").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(written(F.col("strict")), 256).alias("base_sha256"), written(F.concat("strict", "added")).alias("spans"))
