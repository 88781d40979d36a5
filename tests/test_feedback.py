from adega.plans.chain import resolve_feedback_users
from adega.sources import feedback


# Submissions below are made up for the test.
BODIES = [
    ("p1", '{"email": "a@example.com", "comentarios": "Bom", "classificacao": 7}'),
    ("p2", '{"email": "A@EXAMPLE.COM ", "comentarios": "  ", "classificacao": "8"}'),
    ("p3", '{"email": "x", "comentarios": "ok", "ratingvalue": 6, "notas": 6, "from": "form"}'),
    ("p4", '{"email": "b@example.com", "comentarios": "ok", "classificacao": 7.0}'),
    ("p5", '{"email": "b@example.com", "comentarios'),
    ("p6", ""),
    ("p7", '{"email": 5, "comentarios": "' + "z" * 501 + '", "classificacao": 11}'),
    ("p8", '[1, 2]'),
    ("p9", '{"email": "c@ex.pt", "comentarios": "ok", "classificacao": "-3", "extracted": true}'),
]


def test_parse_and_validate(spark):
    posts = spark.createDataFrame([(p, None, b) for p, b in BODIES], "post_id string, recebido_em timestamp_ntz, corpo string")
    out = {r["post_id"]: r for r in feedback.validate_feedback(feedback.parse_feedback(posts)).collect()}
    assert out["p1"]["valid"] and out["p1"]["classificacao"] == 7
    assert out["p2"]["reasons"] == ["comentarios"] and out["p2"]["classificacao"] == 8
    assert out["p3"]["classificacao"] == 6 and out["p3"]["reasons"] == ["email"]
    assert set(out["p3"]["extra"]) == {"ratingvalue", "notas", "from"} and out["p3"]["extra"]["from"] == '"form"'
    assert out["p4"]["classificacao"] is None and out["p4"]["reasons"] == ["classificacao"]
    assert out["p5"]["reasons"] == ["body"] and out["p6"]["reasons"] == ["body"] and out["p8"]["reasons"] == ["body"]
    assert out["p5"]["extra"] == {} and out["p5"]["email"] is None
    assert out["p7"]["email"] is None and out["p7"]["reasons"] == ["classificacao", "comentarios", "email"]
    assert out["p9"]["classificacao"] == -3 and out["p9"]["source"] == "website feedback" and not out["p9"]["extracted"]
    assert len(out) == len(BODIES)


def test_users_are_not_broadcast_to_find_them_by_email(spark):
    rows = spark.createDataFrame([("a", "x@example.com"), ("b", "x@example.com"), ("c", ""), ("d", None), ("e", "X@example.com")], "object_id string, email string")
    users = spark.sql("select * from values (7L, 'x@example.com'), (5L, 'x@example.com'), (9L, ''), (8L, null) as t(utilizador_id, email)")
    found = resolve_feedback_users(rows, users)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["object_id"], r["utilizador_id"]) for r in found.collect()) == [("a", 5), ("b", 5), ("c", 1), ("d", 1), ("e", 1)]
