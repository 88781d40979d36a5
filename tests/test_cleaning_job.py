"""Whole-source cleaning compared with the same steps written in plain Python."""
import re

from adega import jobs
from adega.functions.cells import NA_TOKENS
from adega.plans.cleaning import portuguese_stopwords
from adega.tables import RawTables

from test_text import python_basic


def python_clean_for_scoring(s, stop):
    tokens = [t for t in python_basic(s).split() if t not in stop]
    return re.sub(r"\s+", " ", re.sub(r"[^\w\s]", " ", " ".join(tokens))).strip()


def test_clean_comments_matches_python(spark, odd_dir):
    stop = set(portuguese_stopwords())
    got = {r.r_id: (r.texto, r.idioma) for r in jobs.clean_comments(spark, odd_dir).collect()}
    accepted = {r.bronze_id for r in jobs.load_comments(spark, odd_dir).collect() if not r.reasons}
    raw = {r["_id"]: r["texto"] for r in RawTables(spark, odd_dir).comentario_bronze.collect()}
    assert set(got) == accepted
    for r_id, (texto, idioma) in got.items():
        source = raw[r_id]
        empty = source is None or source.strip(" \t") == "" or source in NA_TOKENS
        assert texto == python_clean_for_scoring("" if empty else source, stop)
        assert idioma is not None
