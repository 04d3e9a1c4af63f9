"""Credentials in texts, with weak evidence reported only where its parts meet.

Assignments, access ids and long hex strings are reported wherever they stand.
A bare secret key or an endpoint says little by itself: it is reported only when
an interval join finds a complementary part of the credential nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.storage import checkpointed

SCOPE_CHARS = 500

# Kind, pattern, the group whose length counts, and its least length.
STRONG_KINDS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
WEAK_KINDS = [
    # 40 letters and digits of mixed kinds, as issued together with an access id.
    (
        "secret_key",
        r"(?<![A-Za-z0-9/+=])(?=[a-z0-9/+]{0,39}[A-Z])(?=[A-Z0-9/+]{0,39}[a-z])(?=[A-Za-z/+]{0,39}[0-9])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
        0,
        40,
    ),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 10),
]
# A weak kind counts when one of these kinds lies within the scope.
COMPLEMENTS = {"secret_key": ["access"], "endpoint": ["access", "assign", "secret_key"]}
KINDS = [kind for kind, *_ in STRONG_KINDS + WEAK_KINDS]

_SPANS = "array<struct<start:int,rank:int,end:int>>"


def find_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start and end (exclusive) of each match in code points, from the lengths of matches and of the gaps between."""
    found = lambda g: F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(g)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    sizes = F.zip_with(found(0), found(group), lambda size, own: F.struct(size.alias("size"), own.alias("own")))
    steps = F.zip_with(gaps, sizes, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    rank = F.lit(KINDS.index(kind))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + item["match"]["size"]
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        spans = F.when(item["match"]["own"] >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def link_parts(found: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """The weak spans of each ``doc_id`` that have a complementary part with at most ``scope`` characters between.

    Positions are cut into cells as wide as the scope. A part stands in every cell
    it touches and looks for others in those and one more on either side.
    """
    pairs = [(KINDS.index(weak), KINDS.index(other)) for weak, others in COMPLEMENTS.items() for other in others]
    # Texts without both kinds of any pair have nothing to link.
    parts = found.select("doc_id", F.concat("strong", "weak").alias("parts"))
    parts = parts.where(" or ".join(f"array_contains(parts.rank, {weak}) and array_contains(parts.rank, {other})" for weak, other in pairs))
    parts = parts.select("doc_id", F.inline("parts"))
    reach = F.array(*[F.struct(F.lit(weak).alias("weak"), F.lit(other).alias("other")) for weak, other in pairs])
    near = parts.select(
        "doc_id",
        F.col("rank").alias("other"),
        F.col("start").alias("other_start"),
        F.col("end").alias("other_end"),
        F.explode(F.expr(f"sequence(start div {scope} - 1, end div {scope} + 1)")).alias("cell"),
    )
    weak = parts.where(F.col("rank") >= len(STRONG_KINDS)).withColumn("pair", F.explode(F.filter(reach, lambda p: p["weak"] == F.col("rank"))))
    cells = F.explode(F.expr(f"sequence(start div {scope}, end div {scope})")).alias("cell")
    weak = weak.select("doc_id", "start", "rank", "end", F.col("pair.other").alias("other"), cells)
    keys = [weak[key] == near[key] for key in ("doc_id", "cell", "other")]
    gap = F.greatest(near["other_start"] - weak["end"], weak["start"] - near["other_end"])
    linked = weak.join(near, [*keys, gap <= scope], "left_semi")
    return linked.groupBy("doc_id").agg(F.collect_set(F.struct("start", "rank", "end")).alias("linked"))


def find_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per document: ``doc_id``, ``strong`` and ``linked`` spans, each sorted by start and kind.

    A span is (start, rank, end) in code points, ``rank`` being the kind's place
    in ``KINDS``. Null and empty texts have none. Rows that share a ``doc_id``
    share their linked spans. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    strong = F.array_sort(F.concat(*[find_spans(text, *kind) for kind in STRONG_KINDS]))
    rows = docs.select("doc_id", text.alias("text"), strong.alias("strong"))
    weak = F.concat(*[find_spans(F.col("text"), *kind) for kind in WEAK_KINDS])
    found = checkpointed(rows.select("doc_id", "strong", weak.alias("weak")))
    linked = link_parts(found.where("size(weak) > 0"), scope)
    linked = linked.select("doc_id", F.array_sort("linked").alias("linked"))
    return found.drop("weak").join(linked, "doc_id", "left").withColumn("linked", F.coalesce("linked", F.array().cast(_SPANS)))
