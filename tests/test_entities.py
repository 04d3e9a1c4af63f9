"""Entity search and registry rows.

All texts, names and addresses below are made up for the tests.
"""

from __future__ import annotations

import pytest

from tyrelens.operators import entities as ent


def texts(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies, start=1)), "doc_id bigint, body string")


def test_reference_example(spark):
    df = texts(spark, "Paris est belle. Paris est grande.")
    r = ent.entity_search(df, "(?i)Paris").collect()
    assert len(r) == 1 and r[0]["nb_occurrences"] == 2
    assert all("Paris" in c for c in r[0]["contextes"])


def test_case_variants_are_separate_tokens(spark):
    got = {r["token"]: r["nb_occurrences"] for r in ent.entity_search(texts(spark, "Paris PARIS paris"), "(?i)paris").collect()}
    assert got == {"Paris": 1, "PARIS": 1, "paris": 1}


def test_contexts_count_code_points(spark):
    body = "é" * 50 + " jo@x.example 😀 " + "ü" * 50
    r = ent.entity_search(texts(spark, body)).first()
    start = body.index("jo@x.example")
    assert r["contextes"] == [body[start - 40:start + len("jo@x.example") + 40]]


def test_null_and_blank_bodies_give_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "   ")], "doc_id bigint, body string")
    assert ent.entity_search(df).count() == 0


def test_zero_length_pattern_is_rejected(spark):
    with pytest.raises(ValueError):
        ent.entity_search(texts(spark, "baab"), "a*")


def test_alias_types_and_rejections(spark):
    aliases = spark.createDataFrame(
        [("Lyon", "FR"), ("Lyon", "ORG_1_2"), ("lyon", "_X"), ("Lyon", "  "), ("Lyon", None)], "token string, alias string"
    )
    good, bad = ent.clean_aliases(aliases)
    assert bad.count() == 2
    matches = ent.alias_matches(texts(spark, "Lyon et LYON, puis lyon."), good)
    rows = {(r["Token"], r["Valeurs"]): (r["Type"], r["Occurrences"]) for r in ent.registry_rows(matches).collect()}
    assert rows[("FR", "Lyon")] == ("N/A", 1)
    assert rows[("ORG_1_2", "LYON")] == ("ORG", 1)
    assert rows[("_X", "lyon")] == ("", 1)
    store = {(r["token"], r["valeur_anonymisation"]): r["nb_occurrences"] for r in ent.entity_store(matches).collect()}
    assert store[("Lyon", "FR")] == 1 and len(store) == 9


def test_batch_delete(spark):
    reg = spark.createDataFrame(
        [("A", True, False), ("B", False, True), ("C", None, None), ("C", None, None)], "Token string, Supprimer boolean, Modifier boolean"
    )
    assert sorted(r["Token"] for r in ent.batch_delete(reg).collect()) == ["B", "C", "C"]


def test_signs_in_tokens_are_literal(spark):
    texts = spark.createDataFrame([(1, "see a* and B| or c?")], "doc_id long, body string")
    aliases = spark.createDataFrame([("X_1", "a*"), ("X_2", "B|"), ("X_3", "C?")], "alias string, token string")
    found = {(r["alias"], r["token"]) for r in ent.alias_matches(texts, aliases).collect()}
    assert found == {("X_1", "a*"), ("X_2", "B|"), ("X_3", "c?")}
    assert ent.alias_matches(texts, aliases.where("alias is null")).count() == 0
