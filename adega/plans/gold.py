"""Star schema loads: seven dimensions, two facts, daily grain and roll-ups.

Every dimension load is the same step: project candidate members, keep the
lowest-id source row per natural key, drop members already present
(anti-join), give the rest increasing surrogate keys after the current
maximum, and append.  Existing members are never updated, so keys never
change and a rerun adds nothing.

Facts resolve each dimension key with one left join per dimension against a
(natural key -> surrogate key) map, reject rows whose day or member is
missing with a reason, and append only facts whose source id is new.  Facts
are partitioned by year (``ano``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adega.functions import cells
from adega.operators import keys
from adega.operators.quality import reasons
from adega.sources.feedback import SOURCE_NAME
from adega.warehouse import Warehouse

VAT_RATE = 0.23
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


@dataclass
class Dimension:
    table: str
    key: str
    natural: list[str]


DIMENSIONS = {
    "dim_date": Dimension("dim_date", "date_key", ["date_key"]),
    "dim_metodo_pagamento": Dimension("dim_metodo_pagamento", "metodo_pagamento_key", ["tipo_metodo"]),
    "dim_regiao": Dimension("dim_regiao", "regiao_key", ["nome_regiao"]),
    "dim_produto": Dimension("dim_produto", "produto_key", ["nome"]),
    "dim_source": Dimension("dim_source", "source_key", ["nome"]),
    "dim_tipo_sentimento": Dimension("dim_tipo_sentimento", "tipo_sentimento_key", ["sentimento"]),
    "dim_utilizador": Dimension("dim_utilizador", "utilizador_key", ["nome", "data_nascimento"]),
}


def _append_counted(wh: Warehouse, df: DataFrame, table: str, partition_by=None) -> int:
    obs = Observation(f"{table}-append")
    wh.append(df.observe(obs, F.count(F.lit(1)).alias("n")), table, partition_by)
    return int(obs.get.get("n", 0))


# -- candidate members ------------------------------------------------------------
def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    iso_weekday = F.weekday("d") + 1
    return days.select(
        cells.date_key("d").alias("date_key"), F.dayofmonth("d").alias("dia"),
        iso_weekday.alias("dia_da_semana"), F.month("d").alias("mes"),
        F.date_format("d", "MMMM").alias("nome_do_mes"), F.quarter("d").alias("semestre"),
        F.when(F.month("d") <= 6, 1).otherwise(2).alias("half_year"), F.year("d").alias("ano"),
        F.lit(False).alias("flag_feriado"), (iso_weekday >= 6).alias("flag_fim_de_semana"),
        (iso_weekday < 6).alias("flag_dia_de_semana"))


def payment_members(metodo: DataFrame) -> DataFrame:
    return metodo.select(F.col("metodo_pagamento").alias("tipo_metodo")).where("tipo_metodo is not null").distinct()


def region_members(produto: DataFrame) -> DataFrame:
    return produto.select(F.col("regiao").alias("nome_regiao")).where("nome_regiao is not null").distinct()


def product_members(produto: DataFrame) -> DataFrame:
    first = keys.first_per_key(produto.select("produto", "produto_id", "safra", "regiao"),
                               ["produto"], ["produto_id"])
    return first.select(F.col("produto").alias("nome"), F.lit("NA").alias("categoria"), "safra", "regiao")


def source_members(spark: SparkSession, feedback_rows: DataFrame) -> DataFrame:
    extra = spark.range(1).select(F.lit(SOURCE_NAME).alias("nome"))
    return feedback_rows.select(F.col("source").alias("nome")).unionByName(extra).distinct()


def sentiment_type_members(log: DataFrame) -> DataFrame:
    return (log.select("sentimento").where("sentimento is not null").distinct()
            .withColumn("classificacao", F.lit("")))


def user_natural_key(users: DataFrame) -> DataFrame:
    """Users with a complete natural key: nome and the date of data_nascimento."""
    return (users.where(F.col("nome").isNotNull() & F.col("data_nascimento").isNotNull()
                        & F.col("genero").isNotNull())
            .withColumn("_nasc", F.to_date("data_nascimento")))


def user_members(users: DataFrame) -> DataFrame:
    complete = user_natural_key(users).select("nome", "_nasc", "utilizador_id", "regiao", "genero")
    first = keys.first_per_key(complete, ["nome", "_nasc"], ["utilizador_id"])
    return first.select("nome", "regiao", F.col("_nasc").alias("data_nascimento"), F.col("genero").alias("sexo"))


# -- loads --------------------------------------------------------------------------
def load_dimension(wh: Warehouse, name: str, members: DataFrame) -> int:
    """Append members whose natural key is absent, with new surrogate keys."""
    dim = DIMENSIONS[name]
    existing = wh.read(dim.table)
    fresh = keys.insert_if_absent(members, existing, dim.natural)
    if name == "dim_date":
        return _append_counted(wh, fresh, dim.table)
    start = keys.current_max(existing, dim.key)
    keyed = keys.assign_serial_keys(fresh, dim.key, dim.natural, start)
    cols = [f.name for f in existing.schema.fields]
    return _append_counted(wh, keyed.select(*cols), dim.table)


def user_key_map(wh: Warehouse, users: DataFrame) -> DataFrame:
    """utilizador_id -> utilizador_key through the user's natural key; NULL for a user without a member."""
    dim = wh.read("dim_utilizador").select("utilizador_key", "nome", F.col("data_nascimento").alias("_nasc"))
    return (users.select("utilizador_id", "nome", F.to_date("data_nascimento").alias("_nasc"))
            .join(dim.hint("shuffle_hash"), ["nome", "_nasc"], "left").groupBy("utilizador_id").agg(F.min("utilizador_key").alias("utilizador_key")))


def member_segments(wh: Warehouse, users: DataFrame, segs: DataFrame) -> DataFrame:
    """Each member of the user dimension with the segment of its lowest user id; tables as long as ``users`` are shuffled, never broadcast."""
    firsts = keys.first_per_key(user_natural_key(users).select("nome", "_nasc", "utilizador_id"), ["nome", "_nasc"], ["utilizador_id"])
    dim = wh.read("dim_utilizador").select("utilizador_key", "nome", F.col("data_nascimento").alias("_nasc"))
    return (dim.join(firsts.hint("shuffle_hash"), ["nome", "_nasc"]).join(segs.hint("shuffle_hash"), "utilizador_id")
            .select("utilizador_key", "nome", F.col("_nasc").alias("data_nascimento"), "cluster", "atualizado_em"))


def fact_sales_rows(wh: Warehouse, sales: DataFrame, users: DataFrame, produto: DataFrame,
                    metodo: DataFrame, vat_rate: float = VAT_RATE) -> DataFrame:
    """Accepted sales with their keys and measures, and ``reasons`` for misses.

    Sales of users that ``users`` lacks are not accepted ones and are left out.  One buyer may have a large
    part of all sales, so the sales of each are looked up in several tasks.
    """
    dates = wh.read("dim_date").select(F.col("date_key").alias("venda_date_key"), F.lit(True).alias("_day"))
    products = (produto.select("produto_id", F.col("produto").alias("nome"), F.col("regiao").alias("nome_regiao"))
                .join(wh.read("dim_produto").select("nome", "produto_key"), "nome", "left")
                .join(wh.read("dim_regiao").select("nome_regiao", "regiao_key"), "nome_regiao", "left")
                .select("produto_id", "produto_key", "regiao_key"))
    methods = (metodo.select("metodo_pagamento_id", F.col("metodo_pagamento").alias("tipo_metodo"))
               .join(wh.read("dim_metodo_pagamento"), "tipo_metodo")
               .select("metodo_pagamento_id", "metodo_pagamento_key"))
    valor = F.col("quantidade") * F.col("valor_unitario")
    rows = (sales.withColumn("venda_date_key", cells.date_key("datahora"))
            .join(dates, "venda_date_key", "left"))
    rows = (keys.spread_lookup(rows, user_key_map(wh, users), "utilizador_id", "bronze_id", "inner")
            .join(products, "produto_id", "left")
            .join(methods, "metodo_pagamento_id", "left"))
    why = reasons((F.col("_day").isNull(), "date"), (F.col("utilizador_key").isNull(), "user"),
                  (F.col("produto_key").isNull(), "product"), (F.col("regiao_key").isNull(), "region"),
                  (F.col("metodo_pagamento_key").isNull(), "payment_method"))
    return rows.select("bronze_id", "venda_date_key", "utilizador_key", "produto_key", "regiao_key",
                       "metodo_pagamento_key", valor.alias("valor_venda"), F.lit(0.0).alias("valor_desconto"),
                       (valor * F.lit(vat_rate)).alias("valor_iva"),
                       F.year("datahora").alias("ano"), why.alias("reasons"))


def load_fact_sales(wh: Warehouse, rows: DataFrame) -> tuple[int, int]:
    """Append new facts (by bronze_id) and new rejects; returns (added, rejected)."""
    done = wh.read("ft_vendas").select("bronze_id")
    fresh = keys.insert_if_absent(rows, done, ["bronze_id"]).checkpoint(eager=True)
    cols = [f.name for f in wh.read("ft_vendas").schema.fields]
    added = _append_counted(wh, fresh.where(F.size("reasons") == 0).select(*cols), "ft_vendas", ["ano"])
    old_rejects = wh.read("ft_vendas_rejeitada").select("bronze_id")
    new_rejects = keys.insert_if_absent(fresh.where(F.size("reasons") > 0), old_rejects, ["bronze_id"])
    rejected = _append_counted(wh, new_rejects.select("bronze_id", "reasons"), "ft_vendas_rejeitada")
    return added, rejected


def fact_sentiment_rows(wh: Warehouse, log: DataFrame, users: DataFrame, source_name: str = SOURCE_NAME,
                        source_col: str | None = None) -> DataFrame:
    """One candidate fact per log row; every row gets the 'website feedback'
    source unless ``source_col`` names a column with the true source."""
    dates = wh.read("dim_date").select(F.col("date_key").alias("sentimento_date_key"), F.lit(True).alias("_day"))
    types = wh.read("dim_tipo_sentimento").select("sentimento", "tipo_sentimento_key")
    sources = wh.read("dim_source").select(F.col("nome").alias("_source"), "source_key")
    src = F.col(source_col) if source_col else F.lit(source_name)
    rows = (log.withColumn("sentimento_date_key", cells.date_key("datahora")).withColumn("_source", src)
            .join(dates, "sentimento_date_key", "left"))
    rows = (keys.spread_lookup(rows, user_key_map(wh, users), "utilizador_id", "origin_id")
            .join(types, "sentimento", "left")
            .join(sources, "_source", "left"))
    why = reasons((F.col("_day").isNull(), "date"), (F.col("utilizador_key").isNull(), "user"),
                  (F.col("tipo_sentimento_key").isNull(), "sentiment_type"),
                  (F.col("source_key").isNull(), "source"))
    return rows.select("origin", "origin_id", F.col("sentimento_id").alias("sentimento_key"),
                       "sentimento_date_key", "utilizador_key", "tipo_sentimento_key", "source_key", "score",
                       F.year("datahora").alias("ano"), why.alias("reasons"))


def load_fact_sentiment(wh: Warehouse, rows: DataFrame) -> tuple[int, int]:
    done = wh.read("ft_sentimento").select("sentimento_key")
    fresh = keys.insert_if_absent(rows, done, ["sentimento_key"]).checkpoint(eager=True)
    cols = [f.name for f in wh.read("ft_sentimento").schema.fields]
    added = _append_counted(wh, fresh.where(F.size("reasons") == 0).select(*cols), "ft_sentimento", ["ano"])
    old = wh.read("ft_sentimento_rejeitada").select("origin", "origin_id")
    new_rejects = keys.insert_if_absent(fresh.where(F.size("reasons") > 0), old, ["origin", "origin_id"])
    rejected = _append_counted(wh, new_rejects.select("origin", "origin_id", "reasons"), "ft_sentimento_rejeitada")
    return added, rejected


# -- reporting over facts ---------------------------------------------------------------
def daily_grain(facts: DataFrame) -> DataFrame:
    """Facts summed per day and dimension keys, money rounded half up to cents per fact."""
    keys_ = ["venda_date_key", "utilizador_key", "produto_key", "regiao_key", "metodo_pagamento_key"]
    cents = {c: F.round(F.col(c), 2).cast("decimal(18,2)") for c in ("valor_venda", "valor_desconto", "valor_iva")}
    return (facts.groupBy(*keys_)
            .agg(*[F.sum(v).cast("decimal(18,2)").alias(c) for c, v in cents.items()],
                 F.count(F.lit(1)).alias("n_vendas")))


def sales_rollup(facts: DataFrame, dim_date: DataFrame, dim_regiao: DataFrame) -> DataFrame:
    """Sums by (ano, mes, regiao), (ano, regiao), (ano) and (); nivel counts rolled-up columns."""
    joined = (facts.join(dim_date.select(F.col("date_key").alias("venda_date_key"), "ano", "mes"),
                         "venda_date_key", "left").drop(facts["ano"])
              .join(dim_regiao, "regiao_key", "left"))
    g = joined.groupingSets([["ano", "mes", "nome_regiao"], ["ano", "nome_regiao"], ["ano"], []],
                            "ano", "mes", "nome_regiao")
    return g.agg(F.sum("valor_venda").alias("valor_venda"), F.sum("valor_desconto").alias("valor_desconto"),
                 F.sum("valor_iva").alias("valor_iva"), F.count(F.lit(1)).alias("n_vendas"),
                 (F.grouping("ano") + F.grouping("mes") + F.grouping("nome_regiao")).cast("int").alias("nivel")) \
        .select("ano", "mes", "nome_regiao", "nivel", "valor_venda", "valor_desconto", "valor_iva", "n_vendas")


def sentiment_rollup(facts: DataFrame, dim_date: DataFrame, dim_tipo: DataFrame) -> DataFrame:
    joined = (facts.drop("ano").join(dim_date.select(F.col("date_key").alias("sentimento_date_key"), "ano", "mes"),
                                     "sentimento_date_key", "left")
              .join(dim_tipo.select("tipo_sentimento_key", "sentimento"), "tipo_sentimento_key", "left"))
    g = joined.groupingSets([["ano", "mes", "sentimento"], ["ano", "sentimento"], ["ano"], []],
                            "ano", "mes", "sentimento")
    return g.agg(F.sum("score").alias("soma_score"), F.count(F.lit(1)).alias("n"),
                 (F.grouping("ano") + F.grouping("mes") + F.grouping("sentimento")).cast("int").alias("nivel")) \
        .select("ano", "mes", "sentimento", "nivel", "soma_score", "n")
