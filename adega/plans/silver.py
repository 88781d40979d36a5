"""Bronze to silver: typing landed rows, rejecting bad ones with reasons.

Each ``type_*`` function is a pure DataFrame transform giving one row per
bronze row with typed columns (NULL where a value does not parse) and a sorted
``reasons`` array; an empty array means the row is accepted.  The ``load_*``
functions append accepted rows to silver and rejected rows to a reject table,
skipping bronze ids already loaded, so a rerun adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adega.functions import cells
from adega.operators import keys
from adega.operators.quality import reasons
from adega.warehouse import Warehouse

SALES_IDS = ["utilizador_id", "loja_id", "produto_id", "metodo_pagamento_id"]
SALES_MASTERS = {
    "utilizador_id": ("utilizador", "utilizador_id"),
    "loja_id": ("loja", "loja_id"),
    "produto_id": ("produto", "produto_id"),
    "metodo_pagamento_id": ("metodo_pagamento", "metodo_pagamento_id"),
}
SALES_COLUMNS = ["bronze_id", "utilizador_id", "datahora", "loja_id", "produto_id", "quantidade",
                 "valor_unitario", "metodo_pagamento_id", "comentario", "reasons"]


def typed_sales_values(venda_bronze: DataFrame) -> DataFrame:
    """Parsed sales columns, with ``_bad`` listing the columns that did not parse."""
    typed = venda_bronze.select(
        F.col("_id").alias("bronze_id"),
        *[cells.parse_integer(c).alias(c) for c in ("utilizador_id", "loja_id", "produto_id")],
        cells.parse_timestamp("datahora").alias("datahora"),
        cells.parse_integer("quantidade", "int").alias("quantidade"),
        cells.parse_decimal("valor_unitario").alias("valor_unitario"),
        cells.parse_integer("metodo_pagamento_id").alias("metodo_pagamento_id"),
        cells.cell_or_empty("comentario").alias("comentario"),
    )
    parsed = ["utilizador_id", "datahora", "loja_id", "produto_id", "quantidade", "valor_unitario",
              "metodo_pagamento_id"]
    return typed.withColumn("_bad", reasons(*[(F.col(c).isNull(), c) for c in parsed]))


def type_sales(venda_bronze: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """load_sales rows: typed values plus reasons, 'orphan_<col>' for unknown ids.

    Each master lookup is a left join against the distinct master keys, so a
    sale never fans out; the sales of a hot buyer are spread over several tasks.  Ids of tables
    that ``masters`` lacks are not looked up.
    """
    typed = typed_sales_values(venda_bronze)
    orphan_checks = []
    for col, (table, key) in SALES_MASTERS.items():
        if table not in masters:
            continue
        known = masters[table].select(F.col(key).alias(col)).where(F.col(col).isNotNull()).distinct()
        flag = f"_known_{col}"
        known = known.withColumn(flag, F.lit(True))
        # Only users are many; the other tables are small enough to be broadcast.
        typed = keys.spread_lookup(typed, known, col, "bronze_id") if table == "utilizador" else typed.join(known, col, "left")
        orphan_checks.append((F.col(col).isNotNull() & F.col(flag).isNull(), f"orphan_{col}"))
    orphans = reasons(*orphan_checks)
    return typed.select(*[c for c in SALES_COLUMNS if c != "reasons"],
                        F.array_sort(F.concat("_bad", orphans)).alias("reasons"))


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.size("reasons") == 0)


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.size("reasons") > 0)


def type_comments(comentario_bronze: DataFrame) -> DataFrame:
    """load_comments rows: ids and time parsed, texto kept, reasons per bad column."""
    typed = comentario_bronze.select(
        F.col("_id").alias("bronze_id"),
        *[cells.parse_integer(c).alias(c) for c in ("utilizador_id", "produto_id", "loja_id")],
        cells.parse_timestamp("datahora").alias("datahora"),
        cells.cell_or_empty("texto").alias("texto"),
    )
    checks = [(F.col(c).isNull(), c) for c in ("utilizador_id", "produto_id", "loja_id", "datahora")]
    return typed.withColumn("reasons", reasons(*checks))


def type_feeds(feed_bronze: DataFrame) -> DataFrame:
    """load_feeds rows: text copied, ingest time and publication tuple parsed."""
    return feed_bronze.select(
        F.col("_id").alias("bronze_id"), "fonte_nome", "fonte_url", "idioma", "titulo", "link", "sumario",
        cells.parse_ingest_time("datahora").alias("datahora"),
        cells.time_tuple_to_timestamp("data_publicacao").alias("data_publicacao"),
    )


@dataclass
class LoadCounts:
    read: int
    written: int
    rejected: int
    typed: DataFrame


def _observed_append(wh: Warehouse, df: DataFrame, table: str, name: str) -> int:
    """Append and return the number of rows written, measured by the write itself."""
    from pyspark.sql import Observation
    obs = Observation(name)
    wh.append(df.observe(obs, F.count(F.lit(1)).alias("n")), table)
    return int(obs.get.get("n", 0))


def load_typed(wh: Warehouse, typed: DataFrame, silver_table: str, reject_table: str,
               id_col: str, silver_cols: list, reject_cols: list,
               run_ts) -> LoadCounts:
    """Append new accepted rows with new unique ids and new rejected rows with reasons.

    Rows whose bronze id is already in silver or in the reject table are skipped.
    """
    typed = typed.checkpoint(eager=True)
    done = wh.read(silver_table).select("bronze_id").unionByName(wh.read(reject_table).select("bronze_id"))
    fresh = keys.insert_if_absent(typed, done, ["bronze_id"])
    good = keys.assign_unique_keys(accepted(fresh), id_col, keys.current_max(wh.read(silver_table), id_col))
    written = _observed_append(wh, good.select(*silver_cols), silver_table, f"{silver_table}-{run_ts}-w")
    bad = _observed_append(wh, rejected(fresh).select(*reject_cols), reject_table, f"{reject_table}-{run_ts}-r")
    return LoadCounts(written + bad, written, bad, typed)


def load_sales(wh: Warehouse, typed_sales: DataFrame, run_ts) -> LoadCounts:
    silver = ["venda_id", "bronze_id", "utilizador_id", "datahora", "loja_id", "produto_id", "quantidade",
              "valor_unitario", "metodo_pagamento_id", "comentario", F.lit(False).alias("extracted")]
    return load_typed(wh, typed_sales, "venda", "venda_rejeitada", "venda_id",
                      silver, SALES_COLUMNS, run_ts)


def load_comments(wh: Warehouse, typed_comments: DataFrame, run_ts) -> LoadCounts:
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    silver = ["id", "bronze_id", "utilizador_id", "produto_id", "loja_id", "datahora", "texto",
              stamp.alias("extracted_on"), F.lit(False).alias("processed")]
    reject = ["bronze_id", "utilizador_id", "produto_id", "loja_id", "datahora", "texto", "reasons"]
    return load_typed(wh, typed_comments, "file_csv_comentarios", "file_csv_comentarios_rejeitado",
                      "id", silver, reject, run_ts)


def load_feeds(wh: Warehouse, typed_feeds: DataFrame, run_ts) -> LoadCounts:
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    typed = typed_feeds.withColumn("reasons", F.array().cast("array<string>"))
    silver = ["id", "bronze_id", "fonte_nome", "fonte_url", "idioma", "titulo", "link", "sumario", "datahora",
              "data_publicacao", stamp.alias("extracted_on"), F.lit(False).alias("processed")]
    return load_typed(wh, typed, "feeds_rss", "feeds_rss_rejeitado", "id", silver,
                      ["bronze_id", "reasons"], run_ts)


def load_feedback(wh: Warehouse, accepted_rows: DataFrame, run_ts) -> LoadCounts:
    """Append valid feedback not yet loaded (matched on object_id) with new unique ids."""
    existing = wh.read("website_feedback").select("object_id")
    fresh = keys.insert_if_absent(accepted_rows, existing, ["object_id"])
    rows = keys.assign_unique_keys(fresh, "id", keys.current_max(wh.read("website_feedback"), "id"))
    cols = ["id", "object_id", "email", "comentarios", "classificacao", "datahora", "source",
            F.lit(False).alias("extracted")]
    written = _observed_append(wh, rows.select(*cols), "website_feedback", f"website_feedback-{run_ts}")
    return LoadCounts(written, written, 0, accepted_rows)


def reject_feedback(wh: Warehouse, validated: DataFrame, run_ts) -> int:
    """Append the submissions that are not valid and not there yet to quarantine, with their reasons; returns how many."""
    rows = validated.where(~F.col("valid")).select("post_id", "reasons")
    rows = keys.insert_if_absent(rows, wh.read("website_feedback_rejeitado"), ["post_id"])
    return _observed_append(wh, rows, "website_feedback_rejeitado", f"website_feedback_rejeitado-{run_ts}")


def with_latest_flags(df: DataFrame, flag_table: DataFrame | None) -> DataFrame:
    """Bronze rows with the flag and stamp of ``flag_table``; a row that it lacks keeps its own."""
    if flag_table is None:
        return df
    latest = flag_table.select("_id", F.struct("extracted", "extracted_on").alias("_latest"))
    own = F.struct("extracted", "extracted_on")
    return (df.join(latest, "_id", "left").withColumn("_latest", F.coalesce("_latest", own))
            .withColumns({c: F.col(f"_latest.{c}") for c in ("extracted", "extracted_on")}).drop("_latest"))


# -- reference SQL (DuckDB) of the typing rules --------------------------------------
def _sql_empty(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in cells.NA_TOKENS)
    return f"({c} IS NULL OR trim({c}, ' ' || chr(9)) = '' OR {c} IN ({tokens}))"


def _sql_int(c: str, type_name: str = "BIGINT") -> str:
    t = f"trim({c}, ' ' || chr(9))"
    return (f"CASE WHEN NOT {_sql_empty(c)} AND regexp_full_match({t}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({t} AS {type_name}) END")


def _sql_decimal(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9))"
    return (f"CASE WHEN NOT {_sql_empty(c)} AND regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def _sql_timestamp(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9))"
    text = f"CASE WHEN length({t}) = 10 THEN {t} || ' 00:00:00' ELSE replace({t}, 'T', ' ') END"
    return (f"CASE WHEN NOT {_sql_empty(c)} AND regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")


TYPED_SALES_SQL = f"""
SELECT _id AS bronze_id,
       {_sql_int('utilizador_id')} AS utilizador_id,
       {_sql_timestamp('datahora')} AS datahora,
       {_sql_int('loja_id')} AS loja_id,
       {_sql_int('produto_id')} AS produto_id,
       {_sql_int('quantidade', 'INTEGER')} AS quantidade,
       {_sql_decimal('valor_unitario')} AS valor_unitario,
       {_sql_int('metodo_pagamento_id')} AS metodo_pagamento_id,
       CASE WHEN {_sql_empty('comentario')} THEN '' ELSE comentario END AS comentario
FROM venda_bronze"""

# Accepted sales: every column parsed and every id known to its master table.
ACCEPTED_SALES_SQL = f"""
SELECT t.* FROM ({TYPED_SALES_SQL}) t
WHERE t.utilizador_id IS NOT NULL AND t.datahora IS NOT NULL AND t.loja_id IS NOT NULL
  AND t.produto_id IS NOT NULL AND t.quantidade IS NOT NULL AND t.valor_unitario IS NOT NULL
  AND t.metodo_pagamento_id IS NOT NULL
  AND t.utilizador_id IN (SELECT utilizador_id FROM utilizador)
  AND t.loja_id IN (SELECT loja_id FROM loja)
  AND t.produto_id IN (SELECT produto_id FROM produto)
  AND t.metodo_pagamento_id IN (SELECT metodo_pagamento_id FROM metodo_pagamento)"""

ACCEPTED_COMMENTS_SQL = f"""
SELECT * FROM (
  SELECT _id AS bronze_id, {_sql_int('utilizador_id')} AS utilizador_id, {_sql_int('produto_id')} AS produto_id,
         {_sql_int('loja_id')} AS loja_id, {_sql_timestamp('datahora')} AS datahora
  FROM comentario_bronze) c
WHERE utilizador_id IS NOT NULL AND produto_id IS NOT NULL AND loja_id IS NOT NULL AND datahora IS NOT NULL"""

LOAD_SALES_SQL = f"""
SELECT t.*, list_sort(list_filter([
         CASE WHEN t.utilizador_id IS NULL THEN 'utilizador_id' END,
         CASE WHEN t.datahora IS NULL THEN 'datahora' END,
         CASE WHEN t.loja_id IS NULL THEN 'loja_id' END,
         CASE WHEN t.produto_id IS NULL THEN 'produto_id' END,
         CASE WHEN t.quantidade IS NULL THEN 'quantidade' END,
         CASE WHEN t.valor_unitario IS NULL THEN 'valor_unitario' END,
         CASE WHEN t.metodo_pagamento_id IS NULL THEN 'metodo_pagamento_id' END,
         CASE WHEN t.utilizador_id IS NOT NULL AND t.utilizador_id NOT IN (SELECT utilizador_id FROM utilizador) THEN 'orphan_utilizador_id' END,
         CASE WHEN t.loja_id IS NOT NULL AND t.loja_id NOT IN (SELECT loja_id FROM loja) THEN 'orphan_loja_id' END,
         CASE WHEN t.produto_id IS NOT NULL AND t.produto_id NOT IN (SELECT produto_id FROM produto) THEN 'orphan_produto_id' END,
         CASE WHEN t.metodo_pagamento_id IS NOT NULL AND t.metodo_pagamento_id NOT IN (SELECT metodo_pagamento_id FROM metodo_pagamento) THEN 'orphan_metodo_pagamento_id' END
       ], lambda x: x IS NOT NULL)) AS reasons
FROM ({TYPED_SALES_SQL}) t"""

# Non-null typed sales ids with no master row, counted per column and value.
SALES_FOREIGN_KEY_ORPHANS_SQL = f"WITH t AS ({TYPED_SALES_SQL}) " + " UNION ALL ".join(
    f"SELECT '{col}' AS coluna, {col} AS valor, count(*) AS n FROM t "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {table}) GROUP BY 1, 2"
    for col, (table, key) in SALES_MASTERS.items())
