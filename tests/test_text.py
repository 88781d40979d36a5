import html
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from adega.functions import text

CASES = [
    ("<p>Ótimo &amp; barato!</p>", "ótimo & barato!", "ótimo barato"),
    ("&lt;b&gt;Bom&lt;/b&gt; vinho", "bom vinho", "bom vinho"),
    ("&amp;lt;b&amp;gt;", "&lt;b&gt;", "lt b gt"),
    ("ver https://example.com/a?b=1, já", "ver já", "ver já"),
    ("HTTP://EXAMPLE.COM", "http://example.com", "http example com"),
    ("www.example.com&nbsp;fim", "fim", "fim"),
    ("3 < 5 e 7 > 2", "3 2", "3 2"),
    ("<script>var x=1;</script>ok", "var x=1; ok", "var x 1 ok"),
    ("meio-seco_2020 ½", "meio-seco_2020 ½", "meio seco_2020 ½"),
    ("N/A", "n/a", "n a"),
]


def python_basic(s):
    """Reference of the first cleaning steps with Python's html and re modules."""
    if not s:
        return ""
    s = html.unescape(s)
    s = re.sub(r"<[^>]+>", " ", s)
    s = re.sub(r"https?://\S+|www\.\S+", " ", s)
    return re.sub(r"\s+", " ", s.lower()).strip()


def python_clean(s):
    return re.sub(r"\s+", " ", re.sub(r"[^\w\s]", " ", python_basic(s))).strip()


def test_fixture_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES] + [(None,)], "t string")
    rows = df.select(text.basic_clean("t").alias("b"), text.clean_basic_text("t").alias("c")).collect()
    assert [(r.b, r.c) for r in rows] == [(c[1], c[2]) for c in CASES] + [("", "")]


# Made-up text built from letters, marks, spaces of several kinds, tags, entities and URLs.
ALPHABET = st.sampled_from(list("aZçÃé ½²_-,.!<>/&;#x\t\n  ́ 　") +
                           ["&amp;", "&lt;", "&#233;", "<b>", "</p>", "http://a.b/c", "www.x.y", "&nbsp;", "&copy"])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=8))
def test_cleaning_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.b, r.c) for r in df.select(text.basic_clean("t").alias("b"), text.clean_basic_text("t").alias("c")).collect()]
    assert got == [(python_basic(t), python_clean(t)) for t in texts]


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["de", "de,", "vinho", "vinho", "De"],)], "t array<string>")
    assert df.select(text.remove_stopwords("t", ["de"])).first()[0] == ["de,", "vinho", "vinho", "De"]


def test_tokenize_empty(spark):
    df = spark.createDataFrame([("",), ("a  b",)], "t string")
    assert [r[0] for r in df.select(text.tokenize("t")).collect()] == [[], ["a", "b"]]


def test_fold_accents(spark):
    samples = ["ação", "º", "straße", "vinho 🍷", None, "plain", "ﬁne ½"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(text.fold_accents("t")).collect()]
    want = [None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode() for s in samples]
    assert got == want
    assert got[:3] == ["acao", "o", "strae"]
