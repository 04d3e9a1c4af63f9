"""Entity jobs against a brute-force Python scan of the same texts."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from tests.conftest import data_root
from tyrelens.plans import entities

EMAIL = re.compile(r"[a-z0-9._]+@[a-z0-9-]+[.][a-z]+", re.I)


def _texts(d):
    rows = duckdb.sql(f"SELECT doc_id, body FROM read_parquet('{d}/search_texts.parquet')").fetchall()
    return sorted((doc, body) for doc, body in rows if body is not None)


def _context(body, start, end):
    return body[max(0, start - 40):min(len(body), end + 40)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_email_search_matches_python(spark, folder):
    d = os.path.join(data_root(), folder)
    expected = {}
    for doc, body in _texts(d):
        for m in EMAIL.finditer(body):
            expected.setdefault((doc, m.group(0)), []).append(_context(body, *m.span()))
    got = {(r["doc_id"], r["token"]): (r["nb_occurrences"], list(r["contextes"])) for r in entities.entity_search(spark, d).collect()}
    assert got == {k: (len(v), v) for k, v in expected.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alias_records_match_python(spark, folder):
    d = os.path.join(data_root(), folder)
    texts = _texts(d)
    aliases = duckdb.sql(f"SELECT token, alias FROM read_parquet('{d}/entity_aliases.parquet')").fetchall()
    tokens = {}
    for tok, alias in aliases:
        if alias is None or alias.strip() == "" or not tok:
            continue
        tokens.setdefault(alias.strip(), {}).setdefault(tok.lower(), tok)
    expected = {}
    for alias, toks in tokens.items():
        seen = set()
        for low in sorted(toks):
            pattern = re.compile(re.escape(low), re.I)
            for doc, body in texts:
                for m in pattern.finditer(body):
                    key = (doc, m.start(), m.group(0))
                    if key in seen:
                        continue
                    seen.add(key)
                    expected.setdefault((m.group(0), alias), []).append((doc, m.start(), _context(body, *m.span())))
    want = {k: (len(v), [c for _, _, c in sorted(v)]) for k, v in expected.items()}
    got = {
        (r["token"], r["valeur_anonymisation"]): (r["nb_occurrences"], list(r["contextes"]))
        for r in entities.entity_register(spark, d).collect()
    }
    assert got == want
