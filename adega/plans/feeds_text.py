"""News-feed headlines and words: what is still to be translated, and what is written about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adega.functions import cells, text
from adega.plans import language
from adega.sources.bronze import feed_entry_dedup
from adega.sources.feeds import ABSENT


def configured_language(c: str) -> Column:
    """The main part of a feed's configured language if it is one of the four in use, else 'auto'."""
    main = F.substring_index(F.lower(c), "-", 1)
    return F.when(main.isin("pt", "en", "es", "fr"), main).otherwise(language.AUTO)


def translated_headlines(feeds: DataFrame, memory: DataFrame) -> DataFrame:
    """Distinct foreign headlines with their number of rows and stored Portuguese translation, NULL without one."""
    lines = (feeds.where(F.col("titulo") != ABSENT)
             .select(configured_language("idioma").alias("idioma"), text.basic_clean("titulo").alias("texto"))
             .where((F.col("texto") != "") & (F.col("idioma") != "pt")).groupBy("idioma", "texto").agg(F.count("*").alias("linhas")))
    known = language.translation_memory(memory).where("target_lang = 'pt'")
    own = known.select(F.col("src_lang").alias("idioma"), F.col("text").alias("texto"), F.col("translated").alias("_own"))
    auto = known.where(F.col("src_lang") == language.AUTO).select(F.col("text").alias("texto"), F.col("translated").alias("_auto"))
    return (lines.join(own, ["idioma", "texto"], "left").join(auto, "texto", "left")
            .select("idioma", "texto", "linhas", F.coalesce("_own", "_auto").alias("traduzido")))


def feed_keywords(feeds: DataFrame, forms: DataFrame) -> DataFrame:
    """Words of the feed entries per month and language, by lemma or stem and without stop words."""
    kept = feeds.join(feed_entry_dedup(feeds).select(F.col("bronze_id").alias("_id")), "_id", "left_semi")
    words = F.concat(*[text.tokenize(text.clean_basic_text(F.when(F.col(c) != ABSENT, F.col(c)))) for c in ("titulo", "sumario")])
    entries = kept.select("_id", cells.month_start(cells.parse_ingest_time("datahora")).alias("mes"),
                          configured_language("idioma").alias("idioma"), words.alias("palavras"))
    entries = language.lemmatize(entries, "palavras", "idioma", language.word_forms(forms))
    entries = language.remove_stopwords(entries, "palavras", "idioma", language.stop_lists(forms))
    rows = entries.select("_id", "mes", "idioma", F.explode("palavras").alias("palavra"))
    per_entry = rows.groupBy("mes", "idioma", "palavra", "_id").agg(F.count("*").alias("n"))
    return per_entry.groupBy("mes", "idioma", "palavra").agg(F.sum("n").alias("vezes"), F.count("*").alias("entradas"))
