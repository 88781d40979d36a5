"""Web feedback submissions: raw JSON bodies to typed rows, then validation.

A body is parsed once into ``map<string, variant>``; the variant keeps each
value's JSON type, so a string e-mail is told apart from a number and every
unknown key keeps its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.functions.text import WS, normalize_spaces
from adega.operators.quality import reasons

SOURCE_NAME = "website feedback"
KNOWN_KEYS = ["email", "comentarios", "classificacao"]
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# one non-empty run of characters other than @ and white space, an @, and a
# domain of such characters with a dot that is neither first nor last
EMAIL_SHAPE = rf"^[^@{WS}]+@[^@{WS}]+\.[^@{WS}]+\z"
MAX_COMMENT = 500


def _json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def _json_integer(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    as_text = F.variant_get(value, "$", "string")
    from_string = F.when((kind == "STRING") & as_text.rlike(r"^[+-]?[0-9]+\z"), as_text.try_cast("int"))
    from_number = F.when(kind.isin(INTEGER_TYPES), F.try_variant_get(value, "$", "int"))
    return F.coalesce(from_number, from_string)


def parse_feedback(posts: DataFrame) -> DataFrame:
    """One typed row per submission (post_id, recebido_em, parsed, email, ...).

    ``parsed`` is true when ``corpo`` is one JSON object; ``classificacao`` takes
    an integer ``classificacao`` else an integer ``notas`` (the older form);
    ``source`` and ``extracted`` are always set here, whatever the body says;
    ``extra`` keeps every other top-level key with its JSON text.
    """
    # The parser stops after the first value of a text; in an array it reads all of them.
    values = F.from_json(F.concat(F.lit("["), F.col("corpo"), F.lit("]")), "array<map<string,variant>>")
    one_object = (F.size(values) == 1) & F.col("corpo").rlike(r"(?s)^\s*\{.*\}\s*\z")
    parsed = posts.select("post_id", "recebido_em", F.when(one_object, F.get(values, F.lit(0))).alias("_m"))
    m = F.col("_m")
    ok = m.isNotNull()
    extra = F.transform_values(F.map_filter(m, lambda k, v: ~k.isin(*KNOWN_KEYS)), lambda k, v: F.to_json(v))
    return parsed.select(
        "post_id", "recebido_em",
        ok.alias("parsed"),
        F.when(ok, _json_string(m["email"])).alias("email"),
        F.when(ok, _json_string(m["comentarios"])).alias("comentarios"),
        F.when(ok, F.coalesce(_json_integer(m["classificacao"]), _json_integer(m["notas"]))).alias("classificacao"),
        F.lit(SOURCE_NAME).alias("source"),
        F.lit(False).alias("extracted"),
        F.when(ok, extra).otherwise(F.create_map().cast("map<string,string>")).alias("extra"),
    )


def valid_email(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.trim(c).rlike(EMAIL_SHAPE), F.lit(False))


def validate_feedback(parsed: DataFrame) -> DataFrame:
    """Adds ``reasons`` (sorted; 'body' alone when unparsed) and ``valid``."""
    comment = F.col("comentarios")
    rating = F.col("classificacao")
    body_ok = F.col("parsed")
    checks = reasons(
        (~valid_email("email"), "email"),
        (comment.isNull() | (normalize_spaces(comment) == "") | (F.char_length(comment) > MAX_COMMENT), "comentarios"),
        (rating.isNull() | ~rating.between(1, 10), "classificacao"),
    )
    why = F.when(body_ok, checks).otherwise(F.array(F.lit("body")))
    return parsed.withColumn("reasons", why).withColumn("valid", F.size("reasons") == 0)


def accepted_feedback(validated: DataFrame) -> DataFrame:
    """The silver feedback rows of the valid submissions."""
    return validated.where("valid").select(
        F.col("post_id").alias("object_id"), "email", "comentarios", "classificacao",
        F.col("recebido_em").alias("datahora"), F.lit(SOURCE_NAME).alias("source"))
