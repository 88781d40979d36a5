"""Language resources as tables: detection, code normalisation, translation, word forms.

Nothing here calls an outside service.  The detector is a token model learned
from labelled text; translation and lemmatisation read caller-supplied tables
``(src_lang, target_lang, text, translated)`` and ``(lang, token, lemma, stem)``
and fall back to the input when an entry is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions.text import normalize_spaces, word_tokens
from adega.operators import keys
from adega.plans import token_model

AUTO = "auto"
MIN_CHARS = 3

# Tags that map straight to a code, compared in upper case.
LANG_ALIASES = {"PT": "pt", "PT-PT": "pt", "PT-BR": "pt", "EN": "en", "EN-GB": "en", "EN-US": "en",
                "ZH": "zh-CN", "ZH-CN": "zh-CN", "ZH-TW": "zh-TW"}

# Default supported languages (lower-case name, code); callers may pass their own table.
DEFAULT_LANGUAGES = [
    ("arabic", "ar"), ("bulgarian", "bg"), ("catalan", "ca"), ("chinese (simplified)", "zh-CN"),
    ("chinese (traditional)", "zh-TW"), ("croatian", "hr"), ("czech", "cs"), ("danish", "da"),
    ("dutch", "nl"), ("english", "en"), ("estonian", "et"), ("finnish", "fi"), ("french", "fr"),
    ("galician", "gl"), ("german", "de"), ("greek", "el"), ("hebrew", "iw"), ("hindi", "hi"),
    ("hungarian", "hu"), ("icelandic", "is"), ("indonesian", "id"), ("irish", "ga"), ("italian", "it"),
    ("japanese", "ja"), ("korean", "ko"), ("latvian", "lv"), ("lithuanian", "lt"), ("norwegian", "no"),
    ("polish", "pl"), ("portuguese", "pt"), ("romanian", "ro"), ("russian", "ru"), ("serbian", "sr"),
    ("slovak", "sk"), ("slovenian", "sl"), ("spanish", "es"), ("swedish", "sv"), ("turkish", "tr"),
    ("ukrainian", "uk"), ("vietnamese", "vi"),
]


def languages_table(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or DEFAULT_LANGUAGES, "name string, code string")


def normalize_lang_code(tag, languages: DataFrame) -> Column:
    """Expression mapping a tag or name to a supported code, or 'auto'.

    First that applies: empty -> auto; an alias; a supported code; the part
    before '-' when supported; a language name; else auto.  ``languages`` is
    small by nature (one row per supported language) and becomes a literal map.
    """
    rows = languages.collect()
    codes = {r["code"].lower(): r["code"] for r in rows}
    names = {r["name"].lower(): r["code"] for r in rows}

    def lookup(mapping: dict, key: Column) -> Column:
        if not mapping:
            return F.lit(None).cast("string")
        m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        return F.try_element_at(m, key)

    tag = F.col(tag) if isinstance(tag, str) else tag
    low = F.lower(tag)
    base = F.substring_index(low, "-", 1)
    result = F.coalesce(
        lookup(LANG_ALIASES, F.upper(tag)),
        lookup(codes, low),
        F.when(F.instr(low, "-") > 0, lookup(codes, base)),
        lookup(names, low),
        F.lit(AUTO),
    )
    return F.when(tag.isNull() | (tag == ""), F.lit(AUTO)).otherwise(result)


class LanguageDetector:
    """Token weights per language learned from (text, language) samples."""

    def __init__(self, weights: DataFrame, langs: list[str]):
        self.weights = weights
        self.langs = langs

    @classmethod
    def fit(cls, sample: DataFrame, text_col: str = "texto", lang_col: str = "idioma") -> "LanguageDetector":
        langs = sorted(r[0] for r in sample.select(lang_col).where(F.col(lang_col).isNotNull())
                       .distinct().collect())
        names = [f"w_{x}" for x in langs]
        weights = token_model.train_weights(sample, text_col, lang_col, langs, names).cache()
        return cls(weights, langs)

    @property
    def names(self) -> list[str]:
        return [f"w_{x}" for x in self.langs]

    def detect(self, df: DataFrame, text_cols: list[str], out_cols: list[str]) -> DataFrame:
        """Add one language column per text column: a code, or 'auto' when the
        trimmed text has fewer than 3 characters or no known token."""
        if not self.langs:
            return df.withColumns({o: F.lit(AUTO) for o in out_cols})
        codes = F.array(*[F.lit(x) for x in self.langs])
        for c, o in zip(text_cols, out_cols):
            logits = f"_logits_{o}"
            df = df.withColumn(logits, token_model.text_logits(word_tokens(c), self.weights, self.names))
            best = F.element_at(codes, F.array_position(logits, F.array_max(logits)).cast("int"))
            short = F.char_length(F.trim(F.coalesce(F.col(c), F.lit("")))) < MIN_CHARS
            df = df.withColumn(o, F.when(short | F.col(logits).isNull(), F.lit(AUTO)).otherwise(best)).drop(logits)
        return df


def first_known_language(cols: list[str]) -> Column:
    """The first language other than 'auto' across a row's fields, else 'auto'."""
    return F.coalesce(*[F.nullif(F.col(c), F.lit(AUTO)) for c in cols], F.lit(AUTO))


def translate(df: DataFrame, text_col: str, lang_col: str, translations: DataFrame | None,
              target: str = "pt") -> DataFrame:
    """Replace non-target text by its translation: by (language, text), then by
    ('auto', text), else keep it.  Empty and target-language text passes through.

    Adds ``_untranslated`` true where a translation was wanted but missing, so
    the caller can collect the distinct misses and fill the table.  The table may be
    long: it is shuffled, never broadcast.
    """
    wanted = (F.col(text_col) != "") & (F.col(lang_col) != target)
    if translations is None:
        return df.withColumn("_untranslated", wanted)
    entries = (translations.where((F.col("target_lang") == target) & F.col("src_lang").isNotNull() & F.col("text").isNotNull())
               .dropDuplicates(["src_lang", "text"]))
    by_text = (entries.groupBy(F.col("text").alias("_wanted"))
               .agg(F.map_from_entries(F.collect_list(F.struct("src_lang", "translated"))).alias("_by_lang")))
    # Most rows want no translation, and some texts are frequent, so neither may meet in one task.
    row = F.xxhash64(*[c for c, kind in df.dtypes if "map<" not in kind])
    out = keys.spread_lookup(df.withColumn("_wanted", F.when(wanted, F.col(text_col))), by_text, "_wanted", row)
    found = F.coalesce(F.try_element_at("_by_lang", F.col(lang_col)), F.try_element_at("_by_lang", F.lit(AUTO)))
    return (out.withColumn("_untranslated", wanted & found.isNull())
            .withColumn(text_col, F.when(wanted, F.coalesce(found, F.col(text_col))).otherwise(F.col(text_col)))
            .drop("_wanted", "_by_lang"))


def translation_memory(memory: DataFrame) -> DataFrame:
    """Usable entries of a ``traducao`` table as ``translate`` reads them: of several for
    one text the lowest id, without those where the translator failed."""
    usable = memory.where(normalize_spaces(F.coalesce("traduzido", F.lit(""))) != "")
    return (usable.groupBy("idioma_origem", "idioma_destino", "texto").agg(F.min_by("traduzido", "traducao_id").alias("translated"))
            .toDF("src_lang", "target_lang", "text", "translated"))


def word_forms(forms: DataFrame) -> DataFrame:
    """A ``forma_palavra`` table as ``lemmatize`` reads it: the first entry of each word counts."""
    first = forms.groupBy("idioma", "palavra").agg(F.min_by(F.struct("lema", "raiz"), "forma_id").alias("f"))
    return first.select(F.col("idioma").alias("lang"), F.col("palavra").alias("token"), F.nullif("f.lema", F.lit("")).alias("lemma"),
                        F.nullif("f.raiz", F.lit("")).alias("stem"))


def _look_up_words(df: DataFrame, tokens_col: str, lang: Column, entries: DataFrame) -> DataFrame:
    """Add ``_entries``, a map with the entry of each word of the row that ``entries (lang, token, entry)`` has; NULL without any.

    The dictionary is joined to the distinct words of each distinct text, so it may be of any size and
    the order of the tokens is never lost.
    """
    tokens = F.col(tokens_col)
    text = F.when(F.size(tokens) > 0, F.struct(F.xxhash64(lang, tokens).alias("a"), F.xxhash64(F.lit(1), lang, tokens).alias("b")))
    keyed = df.withColumn("_text", text)
    words = keyed.where("_text is not null").select("_text", lang.alias("lang"), F.explode(F.array_distinct(tokens)).alias("token"))
    entry = F.struct("token", "entry")
    found = words.join(entries, ["lang", "token"]).groupBy("_text").agg(F.map_from_entries(F.collect_set(entry)).alias("_entries"))
    return keyed.join(found, "_text", "left").drop("_text")


def lemmatize(df: DataFrame, tokens_col: str, lang_col: str, forms: DataFrame | None) -> DataFrame:
    """Replace each token of a Portuguese or English row by its lemma, else its stem, in place.

    Tokens without either stay, as do those of other languages.
    """
    if forms is None:
        return df
    known = forms.where(F.col("lang").isin("pt", "en")).select("lang", "token", F.coalesce("lemma", "stem").alias("entry")).where("entry is not null")
    found = _look_up_words(df, tokens_col, F.col(lang_col), known)
    form = F.transform(tokens_col, lambda t: F.coalesce(F.try_element_at("_entries", t), t))
    return found.withColumn(tokens_col, F.when(F.col("_entries").isNull(), F.col(tokens_col)).otherwise(form)).drop("_entries")


def stop_lists(forms: DataFrame) -> DataFrame:
    """The stop words of a ``forma_palavra`` table, as ``remove_stopwords`` reads them."""
    return forms.where("vazia and idioma in ('en', 'pt')").select(F.col("idioma").alias("lang"), F.col("palavra").alias("token")).distinct()


def remove_stopwords(df: DataFrame, tokens_col: str, lang_col: str, stops: DataFrame) -> DataFrame:
    """Drop the stop words of each row's language: the English list ``(lang, token)`` for 'en', the Portuguese one for all others.

    Words are compared exactly; the others keep their order and repeats.
    """
    lang = F.when(F.col(lang_col).eqNullSafe("en"), "en").otherwise("pt")
    found = _look_up_words(df, tokens_col, lang, stops.withColumn("entry", F.lit(True)))
    kept = F.filter(tokens_col, lambda t: F.try_element_at("_entries", t).isNull())
    return found.withColumn(tokens_col, F.when(F.col("_entries").isNull(), F.col(tokens_col)).otherwise(kept)).drop("_entries")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
