"""Row checks in place of database constraints: reasons, key rules, orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adega.functions.cells import NA_TOKENS
from adega.functions.text import normalize_spaces


def reasons(*checks: tuple[Column, str]) -> Column:
    """Sorted array of the names whose condition holds; [] when none does."""
    flagged = [F.when(cond, F.lit(name)) for cond, name in checks]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def key_violations(tables: dict[str, tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """Rows breaking a not-null or unique id rule, or a not-null column rule.

    ``tables`` maps a table name to (DataFrame, id column, required columns).
    Output: tabela, id, regra ('null_key', 'duplicate_key', 'null_<col>'), n.
    """
    parts = []
    for name, (df, id_col, required) in tables.items():
        key = F.col(id_col).cast("bigint")
        null_key = (df.where(F.col(id_col).isNull())
                    .agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > 0)
                    .select(F.lit(name).alias("tabela"), F.lit(None).cast("bigint").alias("id"),
                            F.lit("null_key").alias("regra"), "n"))
        duplicates = (df.where(F.col(id_col).isNotNull()).groupBy(key.alias("id"))
                      .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                      .select(F.lit(name).alias("tabela"), "id", F.lit("duplicate_key").alias("regra"), "n"))
        parts += [null_key, duplicates]
        for col in required:
            parts.append(df.where(F.col(col).isNull()).groupBy(key.alias("id"))
                         .agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(name).alias("tabela"), "id", F.lit(f"null_{col}").alias("regra"), "n"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_orphans(child: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-null child key values with no parent row (NULL keys pass).

    ``references`` maps a child column to (parent DataFrame, parent key column).
    The child is first reduced to (value, count) per column, so the anti-join
    works on distinct values only.
    """
    parts = []
    for col, (parent, parent_key) in references.items():
        counts = (child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("valor"))
                  .agg(F.count(F.lit(1)).alias("n")))
        keys = parent.select(F.col(parent_key).alias("valor")).where(F.col("valor").isNotNull())
        parts.append(counts.join(keys, "valor", "left_anti").select(F.lit(col).alias("coluna"), "valor", "n"))
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB) over the master tables ------------------------------------------
MASTER_KEY_VIOLATIONS_SQL = """
SELECT 'produto' AS tabela, NULL::BIGINT AS id, 'null_key' AS regra, count(*) AS n FROM produto
  WHERE produto_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'loja', NULL, 'null_key', count(*) FROM loja WHERE loja_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'metodo_pagamento', NULL, 'null_key', count(*) FROM metodo_pagamento
  WHERE metodo_pagamento_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'utilizador', NULL, 'null_key', count(*) FROM utilizador WHERE utilizador_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'produto', produto_id, 'duplicate_key', count(*) FROM produto WHERE produto_id IS NOT NULL
  GROUP BY produto_id HAVING count(*) > 1
UNION ALL SELECT 'loja', loja_id, 'duplicate_key', count(*) FROM loja WHERE loja_id IS NOT NULL
  GROUP BY loja_id HAVING count(*) > 1
UNION ALL SELECT 'metodo_pagamento', metodo_pagamento_id, 'duplicate_key', count(*) FROM metodo_pagamento
  WHERE metodo_pagamento_id IS NOT NULL GROUP BY metodo_pagamento_id HAVING count(*) > 1
UNION ALL SELECT 'utilizador', utilizador_id, 'duplicate_key', count(*) FROM utilizador WHERE utilizador_id IS NOT NULL
  GROUP BY utilizador_id HAVING count(*) > 1
UNION ALL SELECT 'produto', produto_id, 'null_produto', count(*) FROM produto WHERE produto IS NULL GROUP BY produto_id
UNION ALL SELECT 'utilizador', utilizador_id, 'null_nome', count(*) FROM utilizador WHERE nome IS NULL
  GROUP BY utilizador_id"""



def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, nulls, blank and NA cells, distinct values (within a few percent), longest text."""
    out = None
    for name, df in tables.items():
        columns = []
        for field in df.schema.fields:
            c = F.col(field.name)
            is_text = field.dataType == StringType()

            def texts(value: Column, kind: str = "bigint", is_text: bool = is_text) -> Column:
                return value.cast(kind) if is_text else F.lit(None).cast(kind)

            columns.append(F.struct(
                F.lit(name).alias("tabela"), F.lit(field.name).alias("coluna"), F.count(F.lit(1)).alias("linhas"),
                F.count_if(c.isNull()).alias("nulos"),
                texts(F.count_if(normalize_spaces(c.cast("string")) == "")).alias("vazios"),
                texts(F.count_if(c.cast("string").isin(NA_TOKENS))).alias("tokens_na"),
                F.approx_count_distinct(F.when(c.isNotNull(), F.xxhash64(c)), 0.02).cast("double").alias("distintos"),
                texts(F.max(F.char_length(c.cast("string"))), "int").alias("comprimento_max")))
        rows = df.agg(F.array(*columns).alias("c")).select(F.explode("c").alias("c")).select("c.*")
        out = rows if out is None else out.unionByName(rows)
    return out
