"""Search for many literal values in one pass over the texts.

The values form a trie in which every node also links to the longest beginning
of another value that the text read so far ends with. So each character of a text is
looked at once, however many values there are. Case is ignored, character by
character (``É`` equals ``é``); accents and white space are exact, and values also
match inside longer words. Positions count Unicode code points.

The trie is built in every task from a broadcast list of at most
``LETTERS_AT_ONCE`` letters of values. More values than that take further
passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.functions.values import strip_blank
from tyrelens.session import fresh_folder

LETTERS_AT_ONCE = 2_000_000
SPANS = "array<struct<start: int, end: int, alias: string>>"


class _Cases(dict):
    """Each character's lower-case form, if that is a single character too."""

    def __missing__(self, code: int) -> str:
        upper = chr(code).upper()
        lower = (upper if len(upper) == 1 else chr(code)).lower()
        self[code] = lower if len(lower) == 1 else chr(code)
        return self[code]


_CASES = _Cases()


def fold_case(text: str) -> str:
    """The text with case removed; its length stays the same."""
    return text.lower() if text.isascii() else text.translate(_CASES)


def folded(column: str) -> F.Column:
    """The column's values with case removed."""
    return F.pandas_udf(lambda values: values.map(fold_case, na_action="ignore"), "string")(column)


def value_blocks(values: DataFrame) -> Iterator[tuple[Broadcast, bool]]:
    """The rows of ``values`` (first column: distinct folded values) in blocks of bounded size, and whether it is the last."""
    name = values.columns[0]
    letters = values.agg(F.sum(F.length(name))).first()[0] or 0
    count = max(1, -(-letters // LETTERS_AT_ONCE))
    for block in range(count):
        rows = values.where(F.pmod(F.xxhash64(name), F.lit(count)) == block).collect()
        yield values.sparkSession.sparkContext.broadcast([tuple(row) for row in rows]), block == count - 1


def build_trie(rows: list[tuple]) -> ahocorasick.Automaton:
    trie = ahocorasick.Automaton()
    for row in rows:
        if row[0]:
            trie.add_word(row[0], row)
    if len(trie):
        trie.make_automaton()
    return trie


def find_values(trie: ahocorasick.Automaton, text: str) -> list[tuple]:
    """(start, end, row of the value) of every occurrence, also of overlapping ones."""
    return [(end + 1 - len(row[0]), end + 1, row) for end, row in trie.iter(fold_case(text))] if len(trie) else []


def replace_spans(text: str, spans: list[tuple[int, int, str]]) -> tuple[str, int]:
    """The text with spans replaced from left to right, the longest of those that start together, and their number."""
    parts, at = [], 0
    for start, end, alias in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= at:
            parts += [text[at:start], alias]
            at = end
    return "".join([*parts, text[at:]]), len(parts) // 2


def replace_values(texts: DataFrame, values: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``<id>, <text>, replacements``: texts in which each occurrence of a value gives way to its alias.

    ``values`` holds distinct folded ``value`` and ``alias``. Occurrences are taken
    from left to right without overlap; of those that start together the longest
    one counts. Aliases are not searched again. A null text stays null. Repeated
    texts and ids come back as they are; other columns are ignored.
    """
    id_type = texts.schema[id_col].dataType.simpleString()
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast(SPANS).alias("spans"))

    def search(held: Broadcast, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = build_trie(held.value)
            for batch in batches:
                texts, found = batch["text"].to_pylist(), []
                for text, before in zip(texts, batch["spans"].to_pylist()):
                    spans = [(span["start"], span["end"], span["alias"]) for span in before or []]
                    found.append(spans + [(start, end, row[1]) for start, end, row in find_values(trie, text or "")])
                if last:
                    done = [(None, 0) if text is None else replace_spans(text, spans) for text, spans in zip(texts, found)]
                    columns = [pa.array([text for text, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]
                    yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "text", "replacements"])
                else:
                    spans = [[dict(zip(("start", "end", "alias"), span)) for span in own] for own in found]
                    yield pa.RecordBatch.from_arrays([batch["id"], batch["text"], pa.array(spans, batch["spans"].type)], ["id", "text", "spans"])

        return run

    for held, last in value_blocks(values.select("value", "alias")):
        if last:
            result = rows.mapInArrow(search(held, last), f"id {id_type}, text string, replacements bigint")
        else:  # stored, so that no two tries are in memory together
            path = fresh_folder(texts.sparkSession, "literal_spans")
            rows.mapInArrow(search(held, last), f"id {id_type}, text string, spans {SPANS}").write.parquet(path)
            rows = texts.sparkSession.read.parquet(path)
    return result.toDF(id_col, text_col, "replacements")


def locate_values(texts: DataFrame, values: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """``value, <id>, pos, token, context`` of every occurrence of each value.

    ``values`` holds distinct folded ``value``. Occurrences of one value do not overlap
    each other, those of different values may. ``token`` is the text found, ``context`` the same with up
    to ``window`` characters on either side.
    """
    id_type = texts.schema[id_col].dataType.simpleString()
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def search(held: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trie = build_trie(held.value)
            for batch in batches:
                found = []
                for number, text in enumerate(batch["text"].to_pylist()):
                    ends: dict[str, int] = {}
                    for start, end, (value, *_) in find_values(trie, text):
                        if start >= ends.get(value, 0):
                            ends[value] = end
                            found.append((number, value, start, text[start:end], text[max(0, start - window) : end + window]))
                number, value, pos, token, context = zip(*found) if found else ((),) * 5
                columns = [pa.array(value, pa.string()), batch["id"].take(pa.array(number, pa.int64())), pa.array(pos, pa.int32())]
                columns += [pa.array(token, pa.string()), pa.array(context, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["value", "id", "pos", "token", "context"])

        return run

    parts = [rows.mapInArrow(search(held), f"value string, id {id_type}, pos int, token string, context string") for held, _ in value_blocks(values.select("value"))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out.withColumnRenamed("id", id_col)


def registered_values(registry: DataFrame) -> DataFrame:
    """``value, alias``: the latest alias of each registered value not flagged for deletion.

    Values that differ only in case are one. Of aliases edited at the same time the
    first by code point counts. Blank values and aliases are left out.
    """
    kept = registry.where("not coalesce(Supprimer, false)").where((strip_blank("Valeurs") != "") & (strip_blank("Token") != ""))
    newest = F.struct(-F.coalesce(F.unix_micros("edited_at"), F.lit(-(2**62))), "Token")
    return kept.groupBy(folded("Valeurs").alias("value")).agg(F.min(newest)["Token"].alias("alias"))
