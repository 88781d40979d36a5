"""Cleaning of free text before sentiment scoring, one function for all sources.

Per text field: entities decoded, tags and URLs removed, lower case, spaces
normalised; the language detected; non-Portuguese text translated when a
translation exists; tokens lemmatised when word forms exist; stop words
removed (case-sensitive, order and repeats kept); tokens joined; punctuation
turned into spaces and spaces normalised again.  Stop words go before
punctuation, so a token such as 'de,' survives the stop word 'de'.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adega.functions import text
from adega.operators import keys
from adega.plans import language
from adega.warehouse import Warehouse


def portuguese_stopwords() -> list[str]:
    """Spark's built-in Portuguese stop-word list."""
    from pyspark.ml.feature import StopWordsRemover
    return list(StopWordsRemover.loadDefaultStopWords("portuguese"))


@dataclass
class TextResources:
    detector: language.LanguageDetector
    stopwords: list[str] = field(default_factory=list)
    translations: DataFrame | None = None
    word_forms: DataFrame | None = None
    target_lang: str = "pt"

    @classmethod
    def from_sample(cls, spark: SparkSession, sample: DataFrame, stopwords: list[str] | None = None,
                    translations: DataFrame | None = None, word_forms: DataFrame | None = None) -> "TextResources":
        detector = language.LanguageDetector.fit(sample)
        words = portuguese_stopwords() if stopwords is None else stopwords
        return cls(detector, words, translations, word_forms)


def clean_fields(df: DataFrame, fields: list[str], res: TextResources, lang_col: str = "idioma") -> DataFrame:
    """Replace each field of ``fields`` by its cleaned text and add ``lang_col``,
    the first detected language other than 'auto' across the fields."""
    basics, langs = [f"_b{i}" for i in range(len(fields))], [f"_l{i}" for i in range(len(fields))]
    staged = df.withColumns({b: text.basic_clean(f) for b, f in zip(basics, fields)}).drop(*fields)
    staged = res.detector.detect(staged, basics, langs)
    for i, f in enumerate(fields):
        staged = language.translate(staged, basics[i], langs[i], res.translations, res.target_lang).drop("_untranslated")
        staged = staged.withColumn(f"_t{i}", text.tokenize(basics[i]))
        staged = language.lemmatize(staged, f"_t{i}", langs[i], res.word_forms)
        tokens = text.remove_stopwords(f"_t{i}", res.stopwords)
        staged = staged.withColumn(f, text.normalize_spaces(text.strip_punctuation(F.array_join(tokens, " "))))
    return (staged.withColumn(lang_col, language.first_known_language(langs))
            .drop(*basics, *langs, *[f"_t{i}" for i in range(len(fields))]))


SOURCES = {
    # source: (cleaned table, id column, text fields, parent table)
    "feeds": ("feeds_rss_processada", "id", ["titulo", "sumario"], "feeds_rss"),
    "comentarios": ("file_csv_comentarios_processada", "id", ["texto"], "file_csv_comentarios"),
    "feedback": ("website_feedback_processada", "id", ["comentarios"], "website_feedback"),
    "vendas": ("venda_processada", "venda_processada_id", ["comentario"], "venda"),
}


def cleaned_rows(parents: DataFrame, parent_key: str, fields: list[str], res: TextResources,
                 keep: list[str] | None = None) -> DataFrame:
    """r_id plus cleaned fields and idioma for every parent row (and ``keep`` columns)."""
    keep = keep or []
    base = parents.select(F.col(parent_key).alias("r_id"), *fields, *keep)
    return clean_fields(base, fields, res).select("r_id", *fields, "idioma", *keep)


def append_cleaned(wh: Warehouse, source: str, cleaned: DataFrame, run_ts) -> int:
    """Append cleaned rows, whose parents must not be cleaned yet, with new unique ids."""
    table, id_col, fields, _ = SOURCES[source]
    rows = keys.assign_unique_keys(cleaned, id_col, keys.current_max(wh.read(table), id_col))
    from pyspark.sql import Observation
    obs = Observation(f"clean-{source}-{run_ts}")
    out = rows.select(id_col, "r_id", *fields, "idioma",
                      F.lit(run_ts).cast("timestamp_ntz").alias("processed_on"),
                      F.lit(False).alias("applied_tas"))
    wh.append(out.observe(obs, F.count(F.lit(1)).alias("n")), table)
    return int(obs.get.get("n", 0))


def mark_done(wh: Warehouse, table: str, ids: DataFrame, run_ts) -> None:
    """Add ``ids (r_id)`` to the finished rows of ``table``, kept beside it as ids and stamps alone.

    A run writes only the ids that it finished itself.
    """
    name = f"{table}_estado"
    new = ids.select("r_id").distinct().withColumn("feito_em", F.lit(run_ts).cast("timestamp_ntz"))
    if wh.exists(name):
        new = keys.insert_if_absent(new, wh.read(name), ["r_id"])
    wh.extend(new, name)
