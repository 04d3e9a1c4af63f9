"""Entity search and the anonymisation registry.

Matches are found with Spark's own regular expressions (Java syntax). Spark
returns the matched texts but not where they start, so positions come from
``split`` with the same pattern: match ``i`` starts after the gaps ``0..i``
and the matches ``0..i-1``. Lengths and substrings count Unicode code points.
Patterns that can match the empty string are rejected, because their
positions cannot be recovered this way.

Literal values are searched all at once instead, see :mod:`tyrelens.operators.literals`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.functions.values import strip_blank
from tyrelens.operators.literals import folded, locate_values, registered_values, replace_values

# E-mail addresses, matched ignoring case.
EMAIL_PATTERN = "(?i)[a-z0-9._]+@[a-z0-9-]+[.][a-z]+"

CONTEXT_WINDOW = 40

def _check_pattern(pattern: str) -> None:
    if not pattern:
        raise ValueError("empty search pattern")
    try:
        py = re.compile(pattern)
    except re.error:
        return
    if py.fullmatch("") is not None:
        raise ValueError(f"pattern {pattern!r} matches the empty string")


def find_matches(
    texts: DataFrame,
    pattern: str,
    id_col: str = "doc_id",
    text_col: str = "body",
    window: int = CONTEXT_WINDOW,
) -> DataFrame:
    """Every non-overlapping match of the pattern in every non-null text.

    Returns ``<id>, pos, token, context`` (``pos`` 0-based). Matches and gaps
    are found once per text; one fold over them adds up where each match ends.
    """
    _check_pattern(pattern)
    present = texts.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col).alias("_body"))
    pieces = present.select(
        id_col, "_body",
        F.regexp_extract_all("_body", F.lit(pattern), F.lit(0)).alias("_m"),
        F.split("_body", pattern, -1).alias("_g"),
    ).where("size(_m) > 0")
    lengths = pieces.withColumn("_n", F.expr("transform(_m, (x, i) -> char_length(_g[i]) + char_length(x))"))
    ends = lengths.withColumn("_e", F.expr("aggregate(_n, array(0), (e, n) -> array_append(e, e[size(e) - 1] + n))"))
    found = ends.select(id_col, "_body", "_e", F.posexplode("_m").alias("_i", "token"))
    found = found.withColumn("pos", F.expr("_e[_i + 1] - char_length(token)"))
    start = f"greatest(pos - {window}, 0)"
    context = f"substring(_body, {start} + 1, pos + char_length(token) + {window} - {start})"
    return found.select(id_col, "pos", "token", F.expr(context).alias("context"))


def group_matches(matches: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``<keys>, nb_occurrences, contextes``: contexts in ``order`` order."""
    return matches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_occurrences"),
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col("context")))).alias("_c"),
    ).select(*keys, "nb_occurrences", F.transform("_c", lambda s: s["context"]).alias("contextes"))


def entity_search(texts: DataFrame, pattern: str = EMAIL_PATTERN, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``doc_id, token, nb_occurrences, contextes``: matches grouped by exact text per document."""
    found = find_matches(texts, pattern, id_col, text_col)
    return group_matches(found, [id_col, "token"], ["pos"])


def clean_aliases(aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split alias requests into usable ones (alias stripped) and rejected ones with a reason."""
    stripped = strip_blank(F.col("alias"))
    reason = F.when(F.col("alias").isNull(), F.lit("null alias")).when(stripped == "", F.lit("blank alias")).when(
        F.col("token").isNull() | (F.col("token") == ""), F.lit("empty token")
    )
    tagged = aliases.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(stripped.alias("alias"), "token")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def alias_matches(texts: DataFrame, aliases: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """Matches of every alias's tokens: ``alias, <id>, pos, token, context``.

    ``aliases`` holds cleaned ``alias, token`` rows. Tokens equal ignoring case
    are one value; a body position found for two tokens of one alias with the
    same text counts once. All values are searched in one pass.
    """
    pairs = aliases.select("alias", folded("token").alias("value")).distinct()
    found = locate_values(texts, pairs.select("value").distinct(), CONTEXT_WINDOW, id_col, text_col)
    return found.join(pairs, "value").select("alias", id_col, "pos", "token", "context").dropDuplicates(["alias", id_col, "pos", "token"])


def anonymise(texts: DataFrame, registry: DataFrame) -> DataFrame:
    """``doc_id, body, replacements``: texts with every registered entity replaced by its alias."""
    return replace_values(texts, registered_values(registry))


def entity_store(matches: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Entity store records: ``token, valeur_anonymisation, nb_occurrences, contextes``.

    One record per alias and matched text, contexts ordered by document then position.
    """
    grouped = group_matches(matches, ["token", "alias"], [id_col, "pos"])
    return grouped.select("token", F.col("alias").alias("valeur_anonymisation"), "nb_occurrences", "contextes")


def registry_rows(matches: DataFrame) -> DataFrame:
    """Registry rows to append: the alias, its type, the count, the matched text and three false flags."""
    counts = matches.groupBy("alias", "token").agg(F.count(F.lit(1)).alias("Occurrences"))
    alias = F.col("alias")
    kind = F.when(alias.contains("_"), F.substring_index(alias, "_", 1)).otherwise(F.lit("N/A"))
    return counts.select(
        alias.alias("Token"),
        kind.alias("Type"),
        "Occurrences",
        F.col("token").alias("Valeurs"),
        F.lit(False).alias("Supprimer"),
        F.lit(False).alias("Modifier"),
        F.lit(False).alias("Fusionner"),
    )


def batch_delete(registry: DataFrame) -> DataFrame:
    """Registry rows not flagged for deletion; edit and merge flags change nothing."""
    return registry.where(~F.coalesce(F.col("Supprimer"), F.lit(False)))
