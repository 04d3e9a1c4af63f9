"""Replacement of registered entities, against a search for every value at every position.

All names and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from tests.conftest import data_root
from tyrelens.operators import entities, literals
from tyrelens.plans import entities as jobs


def brute_force(text: str | None, aliases: dict[str, str]) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    lower, out, at, count = literals.fold_case(text), "", 0, 0
    while at < len(text):
        here = max((v for v in aliases if lower.startswith(v, at)), key=len, default="")
        out += aliases[here] if here else text[at]
        count += bool(here)
        at += len(here) or 1
    return out, count


def chosen(rows: list[tuple]) -> dict[str, str]:
    """The latest alias of each value; rows are (Token, Valeurs, Supprimer, edited_at)."""
    best: dict[str, tuple] = {}
    for token, value, deleted, edited in rows:
        if not deleted and (token or "").strip() and (value or "").strip():
            key = literals.fold_case(value)
            old = best.get(key)
            if old is None or edited > old[0] or edited == old[0] and token < old[1]:
                best[key] = edited, token
    return {value: alias for value, (_, alias) in best.items()}


@pytest.mark.parametrize("letters", [literals.LETTERS_AT_ONCE, 60])
def test_overlapping_values_equal_brute_force(spark, letters, monkeypatch):
    monkeypatch.setattr(literals, "LETTERS_AT_ONCE", letters)
    rng = random.Random(8)
    word = lambda size: "".join(rng.choice("aAbBéÉ ") for _ in range(size))
    day = dt.datetime(2024, 1, 1)
    registry = [(f"{rng.choice('NOP')}_{i % 9}", word(rng.randint(1, 6)), rng.choice([None, False, True]), day + dt.timedelta(days=rng.randint(0, 3))) for i in range(80)]
    registry += [("", "aa", None, day), (None, "ab", None, day), ("X_1", "  ", None, day), ("a", "Éa", False, day)] + registry[:20]
    texts = [None, "", *(word(rng.randint(1, 60)) for _ in range(200)), "b" * 5000]
    schema = "Token string, Valeurs string, Supprimer boolean, edited_at timestamp"
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, body string, replacements int")
    found = entities.anonymise(docs.repartition(3), spark.createDataFrame(registry, schema)).collect()
    aliases = chosen(registry)
    assert {r["doc_id"]: (r["body"], r["replacements"]) for r in found} == {i: brute_force(t, aliases) for i, t in enumerate(texts)}


def test_case_is_ignored_but_not_accents(spark):
    registry = spark.createDataFrame([("T_1", "Été", None, None), ("T_2", "ΟΔΟΣ", None, None)], "Token string, Valeurs string, Supprimer boolean, edited_at timestamp")
    docs = spark.createDataFrame([(1, "été ÉTÉ Ete İété οδος straße")], "doc_id long, body string")
    row = entities.anonymise(docs, registry).first()
    assert row["body"] == "T_1 T_1 Ete İT_1 T_2 straße" and row["replacements"] == 4
    assert entities.anonymise(docs, registry.limit(0)).first()["replacements"] == 0
    assert entities.anonymise(docs.limit(0), registry).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_texts_equal_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    read = lambda table, columns: duckdb.sql(f"SELECT {columns} FROM read_parquet('{data_dir}/{table}.parquet')").fetchall()
    aliases = chosen(read("entity_registry", "Token, Valeurs, Supprimer, edited_at"))
    expected = sorted((doc, *brute_force(body, aliases)) for doc, body in read("search_texts", "doc_id, body"))
    found = [tuple(row) for row in jobs.anonymised_texts(spark, data_dir).collect()]
    assert sorted(found) == expected
